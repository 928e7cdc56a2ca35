"""Bloom filter pruning, to avoid shuffling a large table when only some of its keys are needed.

When those keys are too many to broadcast, Spark shuffles the whole table for the join. A Bloom filter
of the keys, represented as a table of 64-bit words, has a bounded size, so it can always be
broadcast and can filter out most non-matching rows before the shuffle.

There are no false negatives, and rows with equal keys always get the same result. False positives
are handled by the exact operation that follows, so the filter never changes the output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.parallel import exceeds_broadcast_threshold
from leadmill.scratch import materialize

# Maximum number of words (rows) in a Bloom filter. The false positive rate is about 3% with
# 4 million keys and about 30% with 12 million.
WORDS = 2**19


class BloomFilter:
    """A Bloom filter built from ``keys``. Set ``stored`` to materialize it for reuse across actions."""

    def __init__(self, keys: DataFrame, stored: bool = False) -> None:
        word_index, bit_mask = _bloom_word_and_bits(
            [f"`{name}`" for name in keys.columns]
        )
        words = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
        self._words = F.broadcast(materialize(words, "sieve") if stored else words)

    def passing(self, df: DataFrame, *on: str) -> DataFrame:
        """Return rows whose ``on`` expressions may be in the filter. Their types must match the keys'."""
        return self._join(df, on, "left_semi")

    def passing_or(self, df: DataFrame, condition: str, *on: str) -> DataFrame:
        """Return rows that pass the filter or satisfy ``condition``, in a single scan."""
        joined = self._join(df, on, "left")
        return joined.filter(f"_word IS NOT NULL OR ({condition})").drop(
            "_word", "_bits"
        )

    def others(self, df: DataFrame, *on: str) -> DataFrame:
        """Return rows that are definitely not in the filter, the complement of ``passing``."""
        return self._join(df, on, "left_anti")

    def _join(self, df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        word_index, bit_mask = _bloom_word_and_bits(on)
        return df.join(
            self._words,
            F.expr(f"_word = {word_index} AND ({bit_mask} & ~_bits) = 0"),
            how,
        )


def _bloom_word_and_bits(key: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and the mask of the three bits it sets."""
    hash_expr = f"xxhash64({', '.join(key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    return f"pmod({hash_expr}, {WORDS})", f"({' | '.join(bit_exprs)})"


def _should_use_bloom_filter(df: DataFrame, keys: DataFrame, *on: str) -> bool:
    """Return whether ``df`` exceeds the broadcast threshold and ``on`` has the same types as ``keys``.

    Equal values of different types can hash differently.
    """
    if not exceeds_broadcast_threshold(df):
        return False
    return [dtype for _, dtype in df.selectExpr(*on).dtypes] == [
        dtype for _, dtype in keys.dtypes
    ]


def apply_to_candidates(
    df: DataFrame,
    keys: DataFrame,
    on: str,
    transform: Callable[[DataFrame], DataFrame],
    stored: bool = False,
) -> DataFrame:
    """Compute ``transform(df)``, letting most non-matching rows of a large ``df`` bypass the transform.

    ``transform`` must leave a row unchanged unless its ``on`` value is in ``keys``.
    """
    if not _should_use_bloom_filter(df, keys, on):
        return transform(df)
    bloom_filter = BloomFilter(keys, stored)
    return transform(bloom_filter.passing(df, on)).unionByName(
        bloom_filter.others(df, on)
    )


def narrowed(
    df: DataFrame, keys: DataFrame, on: str, keeping: str | None = None
) -> DataFrame:
    """Prefilter a large ``df`` before a join, dropping most rows whose ``on`` value is not in ``keys``.

    Rows that satisfy the ``keeping`` condition are always kept. Small inputs are returned unchanged.
    """
    if not _should_use_bloom_filter(df, keys, on):
        return df
    bloom_filter = BloomFilter(keys)
    return (
        bloom_filter.passing(df, on)
        if keeping is None
        else bloom_filter.passing_or(df, keeping, on)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on the columns of ``keys``. Large inputs may retain false positives."""
    if _should_use_bloom_filter(df, keys, *keys.columns):
        return BloomFilter(keys).passing(df, *keys.columns)
    return df.join(keys, keys.columns, "left_semi")


def repeated(keys: DataFrame) -> DataFrame:
    """Return the ``keys`` that occur more than once."""
    return (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of the ``key`` column. For most rows, only that column is shuffled."""
    return apply_to_candidates(
        df,
        repeated(df.select(key)),
        key,
        lambda candidates: candidates.dropDuplicates([key]),
        stored=True,
    )
