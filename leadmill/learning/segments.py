"""Derive market segments from companies' free-text industry descriptions.

A description such as "Provider of low-cost meal delivery for farms" is a sequence of noun phrases
separated by connectives. An English noun phrase starts with modifiers and ends in its head noun, so
companies in one market share a noun phrase *suffix*, wherever it appears in their descriptions.
Suffixes are singularized and counted across the whole registry. A company's segment is its shortest
suffix that is a standalone term: "meal delivery", but not "editing tools" if that almost always
occurs within "video editing tools".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.text import normalize_words
from leadmill.operators.relational import skew_join, first_per_group
from leadmill.scratch import materialize

UNKNOWN_SEGMENT = "unknown"
OTHER_SEGMENT = "other"

# Connectives, grouped by what they introduce: an audience, a modifier, or more of the main activity.
_AUDIENCE_PREPOSITIONS = "for|serving"
_MODIFIER_PREPOSITIONS = "at|by|from|in|on|that|through|to|using|via|with"
_CONNECTIVES = f"{_AUDIENCE_PREPOSITIONS}|{_MODIFIER_PREPOSITIONS}|and|of"

# Matches generic noun phrases that could describe any business.
_FILLER_PATTERN = "^(related|other|more)( |$)|(^| )(provider|maker|supplier|specialist|expert|leader)s?$"


def assign_industry_segments(
    companies: DataFrame, min_companies: int = 2, dominance: float = 0.8
) -> DataFrame:
    """Return each company's ``segment`` and ``audience``, with the segment's total and passed company counts.

    Args:
        companies: The company registry.
        min_companies: Minimum number of companies that must share a suffix for it to be a segment.
            Companies with no such suffix get ``OTHER_SEGMENT``, and those with no description get
            ``UNKNOWN_SEGMENT``.
        dominance: A suffix is not a standalone term if a single longer suffix accounts for at least
            this fraction of its occurrences.
    """
    phrases = companies.select(
        F.col("id").alias("company_id"),
        "industry",
        F.expr("lower(passed_lookup) = 'yes' AS passed"),
        normalize_words("industry").alias("phrase"),
    )
    phrases = materialize(phrases, "phrases")
    suffixes = materialize(
        _extract_phrase_suffixes(
            phrases.filter("phrase <> ''").groupBy("phrase").count()
        ),
        "endings",
    )
    candidates = skew_join(
        suffixes,
        _find_frequent_terms(suffixes, min_companies, dominance),
        ["ending"],
        "inner",
    )
    # A single word such as "services" is too broad, so it is only a fallback when no longer suffix qualifies.
    order_by = [
        "aside",
        F.expr("NOT stands_alone"),
        F.expr("words = 1"),
        "part_no",
        "words",
    ]
    best_suffixes = first_per_group(candidates, ["phrase"], order_by)
    variant_counts = best_suffixes.groupBy("ending", "wording").agg(
        F.sum("count").alias("uses")
    )
    labels = first_per_group(
        variant_counts, ["ending"], [F.expr("-uses"), "wording"]
    ).select("ending", "wording")
    segments = skew_join(best_suffixes.select("phrase", "ending"), labels, ["ending"])

    assigned = phrases.join(
        materialize(segments, "segments"), "phrase", "left"
    ).selectExpr(
        "company_id",
        "industry",
        f"coalesce(wording, if(phrase <> '', '{OTHER_SEGMENT}', '{UNKNOWN_SEGMENT}')) AS segment",
        f"nullif(regexp_extract(phrase, ' (?:{_AUDIENCE_PREPOSITIONS}) (.+)', 1), '') AS audience",
        "passed",
    )
    segment_counts = assigned.groupBy("segment").agg(
        F.count("*").alias("segment_companies"),
        F.count_if("passed").alias("segment_passed"),
    )
    return skew_join(assigned, segment_counts, ["segment"]).select(
        "company_id",
        "industry",
        "segment",
        "audience",
        "segment_companies",
        "segment_passed",
    )


def _extract_phrase_suffixes(phrases: DataFrame) -> DataFrame:
    """Return every suffix of each noun phrase, both singularized (``ending``) and as written (``wording``).

    ``aside`` flags noun phrases that name an audience or a modifier. The single word before "and" or
    "of" is excluded because it means little on its own, as in "oil and gas drilling".
    """
    noun_phrases = phrases.selectExpr(
        "*", f"split(phrase, ' (?=(?:{_CONNECTIVES}) )') AS parts"
    ).selectExpr("*", "posexplode(parts) AS (part_no, part)")
    return (
        noun_phrases.selectExpr(
            "phrase",
            "count",
            "part_no",
            f"part RLIKE '^(?:{_AUDIENCE_PREPOSITIONS}|{_MODIFIER_PREPOSITIONS}) ' AS aside",
            f"regexp_replace(part, '^(?:{_CONNECTIVES}) ', '') AS part",
            "coalesce(get(parts, part_no + 1) RLIKE '^(?:and|of) (?!related |other |more)', false) AS open",
        )
        .filter(~F.col("part").rlike(_FILLER_PATTERN))
        .selectExpr("*", "explode(sequence(1, size(split(part, ' ')))) AS words")
        .filter("words > 1 OR NOT open")
        .selectExpr(
            "* EXCEPT (part, open)", "substring_index(part, ' ', -words) AS wording"
        )
        .withColumn("ending", _singularize("wording"))
    )


def _singularize(column: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(column, r"(?<=\w\w)ies\b", "y"), r"(?<=\w\w[^\Wsu])s\b", ""
    )


def _find_frequent_terms(
    suffixes: DataFrame, min_companies: int, dominance: float
) -> DataFrame:
    """Return the frequent suffixes, with ``stands_alone`` false for those dominated by a longer suffix."""
    suffix_counts = suffixes.groupBy("ending", "words").agg(
        F.sum("count").alias("uses")
    )
    stacked_counts = suffix_counts.selectExpr(
        "stack(2, ending, uses, 0L, substring_index(ending, ' ', 1 - words), 0L, uses)"
        " AS (ending, uses, extended)"
    )
    return (
        stacked_counts.groupBy("ending")
        .agg(F.sum("uses").alias("uses"), F.max("extended").alias("extended"))
        .filter(F.col("uses") >= min_companies)
        .selectExpr("ending", f"extended < uses * {dominance} AS stands_alone")
    )
