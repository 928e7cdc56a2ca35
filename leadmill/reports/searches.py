"""Search performance reports: data quality, overlap and lead conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import LOOKBACK_HOURS
from leadmill.functions.times import HOUR_MICROS, micros_between
from leadmill.operators.postings import (
    SEARCH_KEY,
    filter_named_postings,
    normalize_company_names,
    add_search_key,
)
from leadmill.operators.relational import first_per_group, union_all
from leadmill.scratch import materialize


def posting_quality(
    postings: DataFrame, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Count postings with name, URL or date quality issues, per scrape and search."""
    return (
        add_search_key(normalize_company_names(postings))
        .withColumn("age", micros_between("posted_at", "scraped_at"))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.expr("count(*) AS posting_count"),
            F.expr("count_if(name = '') AS no_name"),
            F.expr("count_if(name <> '' AND NOT usable) AS empty_key"),
            F.expr("count_if(coalesce(job_url, '') = '') AS no_url"),
            F.expr(
                "count_if(job_url <> '') - count(DISTINCT nullif(job_url, '')) AS repeated_url"
            ),
            F.expr("count_if(age IS NULL) AS undated"),
            F.expr(f"count_if(age >= {lookback_hours * HOUR_MICROS}) AS stale"),
            F.expr("count_if(age < 0) AS future_dated"),
        )
    )


def search_overlap(postings: DataFrame) -> DataFrame:
    """Compute the shared employer count and Jaccard index for each overlapping pair of searches.

    Employers are first counted per *set* of searches that found them. Only the distinct sets are
    exploded into pairs, and the size of a set is bounded by the number of searches.
    """
    search_sets = (
        add_search_key(filter_named_postings(postings))
        .groupBy("name_key")
        .agg(F.expr("sort_array(collect_set(struct(search_role, site))) AS searches"))
        .groupBy("searches")
        .count()
    )
    pair_counts = materialize(
        search_sets.selectExpr("*", "posexplode(searches) AS (place, a)")
        .selectExpr(
            "a", "explode(slice(searches, place + 1, size(searches))) AS b", "count"
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared")),
        "shared-employers",
    )
    employer_counts = pair_counts.filter("a = b").select("a", "shared")
    return (
        pair_counts.filter("a <> b")
        .join(employer_counts.toDF("a", "employers_a"), "a")
        .join(employer_counts.toDF("b", "employers_b"), "b")
        .selectExpr(
            "a.search_role AS role_a",
            "a.site AS site_a",
            "b.search_role AS role_b",
            "b.site AS site_b",
            "employers_a",
            "employers_b",
            "shared",
            "shared / (employers_a + employers_b - shared) AS jaccard",
        )
    )


def lead_funnel(
    companies: DataFrame, jobs: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Count companies per funnel stage by first-touch search, with role subtotals and a grand total."""
    first_jobs = first_per_group(
        jobs.select("company_id", "run_timestamp", "id", "search_role", "source"),
        ["company_id"],
        ["run_timestamp", "id"],
    )
    sync_status = (
        contacts.filter("email_status = 'ok'")
        .groupBy("company_id")
        .agg(F.expr("count(synced_at) > 0 AS any_synced"))
    )
    is_passed = "passed_lookup = 'yes'"
    is_searched = f"{is_passed} AND contacts_discovered_at IS NOT NULL"
    stages = {
        "company_count": "true",
        "passed": is_passed,
        "searched": is_searched,
        "with_contact": f"{is_searched} AND any_synced IS NOT NULL",
        "synced": f"{is_searched} AND any_synced",
    }
    by_search = materialize(
        companies.withColumnRenamed("id", "company_id")
        .join(first_jobs, "company_id", "left")
        .join(sync_status, "company_id", "left")
        .fillna("", ["search_role", "source"])
        .groupBy("search_role", "source")
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {stage}")
                for stage, predicate in stages.items()
            )
        ),
        "funnel",
    )
    # Unlike rollup, a global aggregate returns the total row even when the registry is empty.
    stage_sums = [F.expr(f"coalesce(sum({stage}), 0) AS {stage}") for stage in stages]
    rollup_levels = {
        "search": by_search,
        "role": by_search.groupBy("search_role").agg(*stage_sums),
        "all": by_search.agg(*stage_sums),
    }
    return (
        union_all(
            df.selectExpr(f"'{level}' AS rollup_level", "*")
            for level, df in rollup_levels.items()
        )
        .fillna("", ["search_role", "source"])
        .withColumn("conversion", F.try_divide("synced", "company_count"))
    )
