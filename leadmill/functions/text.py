"""General-purpose text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. By default, Spark's trim only removes U+0020.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(_WHITESPACE))


def strip_and_lower(text: Column | str) -> Column:
    """Strip and lowercase ``text``, giving the canonical form for comparing addresses and hosts."""
    return F.lower(strip(text))


def squeeze(text: Column | str) -> Column:
    """Strip ``text`` and collapse each internal run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"[{_WHITESPACE}]+", " "))


def normalize_words(text: Column | str) -> Column:
    """Lowercase ``text`` and keep only runs of letters, numbers and ``_``, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}_]+", " "))


def split_words(text: Column | str) -> Column:
    """Split ``text`` into an array of normalized words. Null produces an empty array."""
    return F.array_remove(F.split(normalize_words(null_to_empty(text)), " "), "")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace ``''`` with null. Whitespace is not stripped, so ``' '`` is preserved."""
    return F.nullif(text, F.lit(""))
