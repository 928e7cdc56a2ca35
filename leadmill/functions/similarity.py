"""String similarity: 200 x longest common subsequence (LCS) length / total length, in code points.

These functions take column names because each string is referenced several times.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding character (a Unicode noncharacter), and the maximum run length at which padding is faster than DP.
_PADDING_CHAR = chr(0xFFFF)
_MAX_PADDING = 100

# The two strings ordered by length, and an upper bound on the shorter one's characters outside the LCS.
_PAIR_SQL = """
    named_struct(
        'longer', if(length({a}) < length({b}), {b}, {a}),
        'shorter', if(length({a}) < length({b}), {a}, {b}),
        'unmatched', levenshtein({a}, {b}) - abs(length({a}) - length({b})))
"""

_LCS_BY_PADDING_SQL = f"""
    length(pair.longer) + (length(pair.longer) + 1) * pair.unmatched - levenshtein(
        array_join(
            array('') || split(pair.longer, '') || array(''), repeat('{_PADDING_CHAR}', pair.unmatched)),
        pair.shorter)
"""

# Standard dynamic programming (DP) table for LCS, filled one anti-diagonal at a time. Each cell depends
# only on the previous two diagonals, so each step is a single transform.
_LCS_BY_DP_SQL = """
    transform(
        array(named_struct('a', split(pair.shorter, ''), 'b', split(pair.longer, ''))),
        chars -> aggregate(
            sequence(2, size(chars.a) + size(chars.b)),
            named_struct(
                'older', array_repeat(0, size(chars.a) + 1),
                'newer', array_repeat(0, size(chars.a) + 1)),
            (done, diagonal) -> named_struct(
                'older', done.newer,
                'newer', transform(done.newer, (cell, i) -> CASE
                    WHEN i = 0 OR diagonal - i < 1 OR diagonal - i > size(chars.b) THEN cell
                    WHEN chars.a[i - 1] = chars.b[diagonal - i - 1] THEN done.older[i - 1] + 1
                    ELSE greatest(cell, done.newer[i - 1]) END)),
            done -> element_at(done.newer, -1)))[0]
"""

_LCS_LENGTH_SQL = f"""
    CASE
        WHEN pair.unmatched IS NULL THEN NULL
        WHEN pair.unmatched <= 1 THEN length(pair.shorter) - pair.unmatched
        WHEN pair.unmatched <= {_MAX_PADDING} AND NOT contains(pair.shorter, '{_PADDING_CHAR}')
            THEN {_LCS_BY_PADDING_SQL}
        ELSE {_LCS_BY_DP_SQL}
    END
"""

_LETTER_MASK_SQL = """
    coalesce(aggregate(
        transform(array_remove(split({text}, ''), ''), letter -> shiftleft(1L, ascii(letter) % 32)),
        0L,
        (seen, bit) -> seen | bit | shiftleft(seen & bit, 32)), 0L)
"""


def lcs_length(left_col: str, right_col: str) -> Column:
    """Return the length of the longest common subsequence of ``left_col`` and ``right_col``.

    Spark only provides ``levenshtein``, which also allows substitutions. That is sufficient in the
    common case, where the distance exceeds the length difference by at most one. Otherwise, every
    character of the longer string is padded so that each character of the shorter can be matched or
    substituted in place, making the distance the padded length minus the LCS length. Long, dissimilar
    strings would need too much padding and fall back to quadratic dynamic programming.
    """
    pair_sql = _PAIR_SQL.format(a=f"`{left_col}`", b=f"`{right_col}`")
    return F.expr(f"transform(array({pair_sql}), pair -> {_LCS_LENGTH_SQL})[0]")


def match_score(lcs_len: Column, left_col: str, right_col: str) -> Column:
    """Return the similarity score (0 to 100) of two string columns given their ``lcs_length``."""
    return F.try_divide(lcs_len * 200.0, F.length(left_col) + F.length(right_col))


def letter_mask(text: str) -> Column:
    """Return a 64-bit mask of which of 32 character buckets occur at least once and at least twice.

    Deleting a character clears at most one bit. The number of bits set for one string but not for
    another is therefore a lower bound on the first string's characters outside their LCS.
    """
    return F.expr(_LETTER_MASK_SQL.format(text=f"`{text}`"))
