"""Rule outcome reports and threshold sweeps for tuning matching and qualification."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.functions.times import utc_day
from leadmill.operators import dedupe, enrichment
from leadmill.operators.floods import has_dense_matches
from leadmill.operators.matching import best_matches
from leadmill.operators.postings import filter_named_postings
from leadmill.operators.relational import union_all
from leadmill.operators.similarity_join import similar_pairs
from leadmill.parallel import run_concurrently
from leadmill.reports.quantiles import contains_rank, build_ranked_histogram
from leadmill.scratch import materialize


def match_threshold_sweep(
    postings: DataFrame,
    companies: DataFrame,
    thresholds: Sequence[int] = (85, 90, 95, 100),
) -> DataFrame:
    """Count matching pairs and deduplication survivors (known and new) for each threshold.

    Both similarity joins run once at the lowest threshold, and higher thresholds filter the results.
    When matches are dense, the pairs are counted by score instead of being materialized, and fuzzy
    deduplication runs separately for each threshold.
    """
    spark = postings.sparkSession
    min_threshold = min(thresholds)
    first_seen = dedupe.first_sightings(
        filter_named_postings(postings).select("name_key", "seq")
    )
    keys = first_seen.select("name_key")
    is_dense = has_dense_matches(keys, min_threshold)

    def find_pairs() -> DataFrame:
        scored_pairs = similar_pairs(keys, min_threshold)
        pair_counts = (
            scored_pairs.groupBy("score").count()
            if is_dense
            else scored_pairs.withColumn("count", F.lit(1))
        )
        return materialize(pair_counts, "pairs")

    pairs, company_matches = run_concurrently(
        spark,
        find_pairs,
        lambda: materialize(
            best_matches(keys, companies, min_threshold), "best-matches"
        ),
    )

    def evaluate_threshold(threshold: int) -> DataFrame:
        matches = pairs.filter(F.col("score") >= threshold)
        deduped = (
            dedupe.fuzzy_dedupe(first_seen, threshold)
            if is_dense
            else dedupe.select_survivors(first_seen, matches)
        )
        classified = deduped.join(company_matches, "name_key", "left").selectExpr(
            f"if(score >= {threshold}, 'known', 'new') AS item", "0L AS pairs"
        )
        return classified.union(matches.selectExpr("'pair'", "count")).selectExpr(
            f"{threshold} AS threshold",
            "coalesce(sum(pairs), 0) AS pairs",
            "count_if(item <> 'pair') AS survivors",
            "count_if(item = 'known') AS known_survivors",
            "count_if(item = 'new') AS new_survivors",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(evaluate_threshold, value) for value in thresholds)
        )
    )


def size_limit_sweep(
    responses: DataFrame, limits: Sequence[int] = (10, 25, 50, 100, 250)
) -> DataFrame:
    """Count looked-up companies by qualification outcome under each headcount limit."""
    outcome = F.when(F.expr("status <> 'ok'"), "failed").otherwise(
        F.coalesce(enrichment.rejection_reason(F.col("max_employees")), F.lit("passed"))
    )
    total_companies = F.sum("company_count").over(Window.partitionBy("max_employees"))
    return (
        enrichment.parse_latest_records(responses)
        .withColumn("max_employees", F.explode(F.lit(list(limits))))
        .groupBy("max_employees", outcome.alias("outcome"))
        .agg(F.count("*").alias("company_count"))
        .withColumn("company_share", F.col("company_count") / total_companies)
    )


def rejection_breakdown(companies: DataFrame) -> DataFrame:
    """Count companies by first-seen month, verdict and reason, with their exact median headcount."""
    group_cols = ["first_month", "verdict", "reason"]
    verdicts = companies.select(
        F.trunc(utc_day("first_seen_at"), "month").alias("first_month"),
        F.expr(
            "if(lower(passed_lookup) IN ('yes', 'no'), lower(passed_lookup), 'pending') AS verdict"
        ),
        F.expr(
            "if(lower(passed_lookup) = 'no', coalesce(rejection_reason, ''), '') AS reason"
        ),
        "employee_count",
    )
    is_median_row = contains_rank("(known + 1) div 2") | contains_rank(
        "known div 2 + 1"
    )
    monthly_total = F.sum("company_count").over(Window.partitionBy("first_month"))
    return (
        build_ranked_histogram(verdicts, group_cols, "employee_count", F.lit(1))
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("company_count"),
            F.avg(F.when(is_median_row, F.col("employee_count"))).alias(
                "median_employees"
            ),
        )
        .select(
            *group_cols,
            "company_count",
            (F.col("company_count") / monthly_total).alias("company_share"),
            "median_employees",
        )
    )
