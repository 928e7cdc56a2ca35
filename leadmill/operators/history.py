"""Job history: append a run's postings, compare adverts and compact duplicates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.times import timestamp_literal
from leadmill.operators.numbering import assign_ids
from leadmill.operators.postings import blank_to_null, filter_named_postings
from leadmill.operators.relational import first_per_group

# Maps posting columns to their names in the history table.
HISTORY_COLUMNS = {
    "title": "title",
    "job_url": "url",
    "location": "location",
    "site": "source",
    "search_role": "search_role",
}


def new_job_rows(resolved: DataFrame, last_id: int, run_time: datetime) -> DataFrame:
    """Build a history row for each resolved posting, regardless of verdict, with IDs after ``last_id``.

    The posting's ``seq`` and ``status`` columns are passed through.
    """
    renamed = resolved.select(
        "seq", "status", "company_id", *HISTORY_COLUMNS
    ).withColumnsRenamed(HISTORY_COLUMNS)
    with_ids = assign_ids(
        blank_to_null(renamed, list(HISTORY_COLUMNS.values())), ["seq"], last_id
    )
    return with_ids.withColumn("run_timestamp", timestamp_literal(run_time))


def _normalize_url(url: str) -> Column:
    """Strip the query string and fragment, which job boards use for per-visit tracking."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1).alias("advert_url")


def find_new_adverts(postings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the first occurrence of each advert in ``postings`` that is not in the history."""
    occurrences = postings.select(
        _normalize_url("job_url"),
        "search_role",
        F.col("seq").alias("first_seq"),
        "company",
        "title",
    ).filter("advert_url <> ''")
    adverts = first_per_group(
        occurrences,
        ["advert_url"],
        ["first_seq"],
        sightings=F.count("*"),
        roles=F.count_distinct("search_role"),
    )
    history_urls = jobs.select(_normalize_url("url")).distinct()
    return adverts.join(history_urls, "advert_url", "left_anti").select(
        "advert_url", "sightings", "roles", "first_seq", "company", "title"
    )


def reposted_name_pairs(
    postings: DataFrame, jobs: DataFrame, companies: DataFrame
) -> DataFrame:
    """Pair each posting's ``name_key`` with the companies that have the same URL in the history."""
    posting_urls = filter_named_postings(postings.filter("job_url <> ''")).selectExpr(
        "job_url AS url", "name_key"
    )
    history_urls = jobs.filter("url <> ''").select("url", "company_id")
    pairs = (
        posting_urls.distinct()
        .join(history_urls.distinct(), "url")
        .select("name_key", "company_id")
    )
    registry = companies.selectExpr(
        "id AS company_id", "normalized_key AS registry_key"
    )
    return pairs.distinct().join(registry, "company_id")


def compact_history(jobs: DataFrame) -> DataFrame:
    """Deduplicate to one row per company and URL, with the latest non-null title and location.

    Rows without a URL cannot be identified as duplicates, so each is kept as a separate advert.
    """
    sort_key = "struct(run_timestamp, id)"

    def last_non_null(column: str) -> Column:
        return F.expr(
            f"max_by({column}, CASE WHEN {column} IS NOT NULL THEN {sort_key} END)"
        )

    fallback_key = F.expr("CASE WHEN coalesce(url, '') = '' THEN id END AS alone")
    return (
        jobs.groupBy("company_id", "url", fallback_key)
        .agg(
            F.expr(f"min({sort_key}).id AS id"),
            last_non_null("title").alias("title"),
            last_non_null("location").alias("location"),
            F.min("run_timestamp").alias("first_seen_at"),
            F.max("run_timestamp").alias("last_seen_at"),
            F.count("*").alias("sightings"),
        )
        .drop("alone")
    )
