"""Hiring activity reports built from the job history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.functions.text import null_to_empty
from leadmill.functions.times import (
    DAY_MICROS,
    timestamp_literal,
    micros_between,
    utc_day,
)
from leadmill.scratch import materialize


def top_hiring_companies(
    jobs: DataFrame,
    companies: DataFrame,
    as_of: datetime,
    days: int = 90,
    limit: int = 100,
) -> DataFrame:
    """Return the top qualified companies per role by distinct adverts in the ``days`` up to ``as_of``."""
    stored_at = F.col("run_timestamp")
    recent_jobs = jobs.filter(
        (stored_at > timestamp_literal(as_of - timedelta(days=days)))
        & (stored_at <= timestamp_literal(as_of))
    )
    activity = (
        recent_jobs.filter("search_role IS NOT NULL AND url <> ''")
        .groupBy("search_role", "company_id")
        .agg(
            F.count_distinct("url").alias("adverts"),
            F.max(stored_at).alias("last_seen_at"),
        )
    )
    qualified = companies.filter("passed_lookup = 'yes'").withColumnRenamed(
        "id", "company_id"
    )
    rank_window = Window.partitionBy("search_role").orderBy(
        F.desc("adverts"), F.desc("last_seen_at"), "company_id"
    )
    return (
        activity.join(qualified, "company_id")
        .select(
            "search_role",
            "company_id",
            F.row_number().over(rank_window).alias("hiring_rank"),
            "name",
            "employee_count",
            "adverts",
            "last_seen_at",
        )
        .filter(F.col("hiring_rank") <= limit)
    )


def weekly_trend(jobs: DataFrame) -> DataFrame:
    """Count adverts and companies per role and UTC week, zero-filling empty weeks.

    Also adds the week-over-week change and four-week moving average of the advert count.
    """
    week_start = F.next_day(F.date_sub(utc_day("run_timestamp"), 7), "Monday")
    first_week = F.min("week_start").over(
        Window.partitionBy("search_role", "company_id")
    )
    weekly_counts = materialize(
        jobs.groupBy(
            null_to_empty("search_role").alias("search_role"),
            "company_id",
            week_start.alias("week_start"),
        )
        .count()
        .withColumn("first_week", first_week)
        .groupBy("search_role", "week_start")
        .agg(
            F.expr("sum(count) AS job_rows"),
            F.expr("count(*) AS company_count"),
            F.expr("count_if(week_start = first_week) AS first_time_companies"),
        ),
        "weekly",
    )
    weeks = weekly_counts.selectExpr(
        "sequence(unix_date(min(week_start)), unix_date(max(week_start)), 7)"
    )
    date_spine = (
        weekly_counts.select("search_role")
        .distinct()
        .withColumn("weeks", weeks.scalar())
        .selectExpr(
            "search_role",
            "explode(transform(weeks, d -> date_from_unix_date(d))) AS week_start",
        )
    )
    role_window = Window.partitionBy("search_role").orderBy("week_start")
    return (
        date_spine.join(weekly_counts, ["search_role", "week_start"], "left")
        .fillna(0)
        .withColumns(
            {
                "job_rows_change": F.col("job_rows")
                - F.lag("job_rows").over(role_window),
                "job_rows_avg4": F.avg("job_rows").over(role_window.rowsBetween(-3, 0)),
            }
        )
    )


def hiring_spells(jobs: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each company's job history on gaps longer than ``max_gap_days`` (at least 1).

    Such a gap cannot occur within a day, so rows are pre-aggregated by day and role. This limits
    skew: the window processes a few rows per day even for a company with a third of all job rows.
    """
    if max_gap_days < 1:
        raise ValueError(f"max_gap_days must be at least 1, got {max_gap_days}")
    daily_activity = jobs.groupBy(
        "company_id", utc_day("run_timestamp"), "search_role"
    ).agg(
        F.min("run_timestamp").alias("first_at"),
        F.max("run_timestamp").alias("last_at"),
        F.count("*").alias("job_rows"),
    )
    company_window = Window.partitionBy("company_id").orderBy("first_at", "search_role")
    active_until = F.max("last_at").over(
        company_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spell_start = F.expr(f"gap IS NULL OR gap > {max_gap_days * DAY_MICROS}")
    return (
        daily_activity.withColumn("gap", micros_between(active_until, "first_at"))
        .withColumn(
            "spell_no", F.count_if(is_spell_start).over(company_window).cast("int")
        )
        .groupBy("company_id", "spell_no")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("job_rows").alias("job_rows"),
            F.count_distinct("search_role").alias("roles"),
        )
    )


def lead_profiles(
    companies: DataFrame, jobs: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Build one lead profile per company, with its stage, hiring activity and contact counts."""
    job_stats = jobs.groupBy("company_id").agg(
        F.expr("count(*) AS job_rows"),
        F.expr("sort_array(collect_set(search_role)) AS roles"),
        F.expr("max_by(title, struct(run_timestamp, id)) AS last_title"),
        F.expr("max(run_timestamp) AS last_job_at"),
    )
    contact_stats = contacts.groupBy("company_id").agg(
        F.count("*").alias("contact_rows"),
        F.count("synced_at").alias("synced_contacts"),
    )
    return (
        companies.withColumnRenamed("id", "company_id")
        .join(job_stats, "company_id", "left")
        .join(contact_stats, "company_id", "left")
        .selectExpr(
            "company_id",
            "name",
            """CASE
                WHEN synced_contacts > 0 THEN 'synced'
                WHEN contact_rows > 0 THEN 'has_contact'
                WHEN contacts_discovered_at IS NOT NULL THEN 'searched'
                WHEN lower(passed_lookup) = 'yes' THEN 'passed'
                WHEN lower(passed_lookup) = 'no' THEN 'rejected'
                ELSE 'pending'
            END AS stage""",
            "coalesce(job_rows, 0) AS job_rows",
            "coalesce(roles, array()) AS roles",
            "last_title",
            "last_job_at",
            "coalesce(contact_rows, 0) AS contact_rows",
            "coalesce(synced_contacts, 0) AS synced_contacts",
        )
    )


def add_row_counts(
    df: DataFrame, join_key: str, jobs: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add ``job_rows`` and ``contact_rows`` counts, joining on the company id in ``join_key``."""
    for child_df, count_col in ((jobs, "job_rows"), (contacts, "contact_rows")):
        counts = child_df.groupBy("company_id").count().toDF(join_key, count_col)
        df = df.join(counts, join_key, "left").fillna({count_col: 0})
    return df
