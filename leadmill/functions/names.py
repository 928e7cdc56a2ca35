"""Normalization and parsing of company and person names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.config import LEGAL_SUFFIXES
from leadmill.functions.text import null_to_empty, normalize_words, squeeze, strip


def display_name(company: Column | str) -> Column:
    """Return the company name with surrounding whitespace stripped, or ``''`` for null."""
    return strip(null_to_empty(company))


def company_key(
    company: Column | str, suffixes: Sequence[str] = LEGAL_SUFFIXES
) -> Column:
    """Build the company match key: the normalized name without trailing legal suffixes.

    ``Brelvo Holdings, L.L.C.`` becomes ``brelvo``. Null or suffix-only names become ``''``.
    """
    # Reverse the name so the regex is anchored at the start and is tried once, not at every word.
    suffix_pattern = "|".join(rf"\Q{suffix[::-1]}\E" for suffix in suffixes)
    reversed_name = F.reverse(normalize_words(null_to_empty(company)))
    return F.reverse(
        F.regexp_replace(reversed_name, rf"\A(?:(?:{suffix_pattern})(?: |\z))++", "")
    )


def first_name(full_name: Column | str) -> Column:
    """Return the first word of ``full_name``, or ``''``."""
    return F.substring_index(squeeze(null_to_empty(full_name)), " ", 1)


def last_name(full_name: Column | str) -> Column:
    """Return all words of ``full_name`` after the first, joined by single spaces, or ``''``."""
    return F.regexp_replace(squeeze(null_to_empty(full_name)), r"\A[^ ]* ?", "")
