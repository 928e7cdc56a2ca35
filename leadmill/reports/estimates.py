"""Single-pass market size estimates from mergeable summaries, without shuffling raw rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.times import utc_day
from leadmill.operators.postings import filter_named_postings
from leadmill.reports.quantiles import contains_rank, build_ranked_histogram

# Pre-aggregate partial sketches into this many groups to cap how many the final task must merge.
_MERGE_GROUPS = 256


def estimate_distinct_employers(postings: DataFrame, precision: int = 14) -> DataFrame:
    """Count postings and estimate distinct employers for each role, per UTC day and for ``all`` days.

    The daily HyperLogLog sketches are merged for the total. With 2 ** ``precision`` registers the
    standard error is at most 1.04 / 2 ** (``precision`` / 2), or 0.8% by default.
    """
    return (
        filter_named_postings(postings)
        .groupBy("search_role", utc_day("scraped_at").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("name_key", precision).alias("sketch"),
        )
        .selectExpr("*", "explode(array(string(day), 'all')) AS scrape_period")
        .groupBy("search_role", "scrape_period")
        .agg(
            F.sum("rows").alias("posting_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("employers"),
        )
    )


def estimate_frequent_employers(
    postings: DataFrame, min_share: float = 0.003, tolerance: float = 0.0005
) -> DataFrame:
    """Return the employers estimated to account for at least ``min_share`` of all named postings.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total, so m is
    derived from ``tolerance`` using that bound.
    """
    num_counters = ceil(3.5 / tolerance)
    top_k = ceil(1 / (min_share - tolerance))
    return (
        filter_named_postings(postings)
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"approx_top_k_accumulate(name_key, {num_counters}) AS sketch"),
        )
        .groupBy(F.lit("all groups, if there are any"))
        .agg(
            F.expr("sum(rows) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .toDF("name_key", "posting_count", "total")
        .filter(F.col("posting_count") >= F.col("total") * min_share)
    )


def headcount_quantiles(
    jobs: DataFrame,
    companies: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute company headcount quantiles per role, weighted by advert count.

    Adverts are counted per company before the join, and the counts weight a headcount histogram.
    Headcount has low cardinality, so the histogram is as compact as a sketch while being exact.
    """
    advert_counts = (
        jobs.filter("search_role IS NOT NULL")
        .groupBy("search_role", "company_id")
        .count()
    )
    headcounts = companies.filter("employee_count IS NOT NULL").selectExpr(
        "id AS company_id", "employee_count"
    )
    weighted_headcounts = advert_counts.join(headcounts, "company_id")
    return (
        build_ranked_histogram(
            weighted_headcounts, ["search_role"], "employee_count", F.col("count")
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(contains_rank("greatest((known * pct + 99) div 100, 1)"))
        .selectExpr("search_role", "pct", "known AS job_rows", "employee_count")
    )
