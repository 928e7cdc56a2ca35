"""Pipeline health reports: queue backlogs, paid service usage and audit log reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.times import (
    DAY_MICROS,
    timestamp_literal,
    micros_between,
    utc_day,
)
from leadmill.operators import discovery, enrichment
from leadmill.operators.export import unsynced_leads
from leadmill.operators.numbering import number_rows
from leadmill.operators.relational import union_all
from leadmill.schemas import STATE_TABLES, Table
from leadmill.sources.store import Snapshot


def backlog_aging(
    companies: DataFrame, contacts: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the items pending lookup, contact search or export, bucketed by age in whole days."""
    queues = (
        ("lookup", companies.filter("passed_lookup IS NULL"), "first_seen_at"),
        (
            "discovery",
            companies.filter(discovery.NEEDS_CONTACT_SEARCH),
            "coalesce(last_looked_up_at, first_seen_at)",
        ),
        ("export", unsynced_leads(contacts, companies), "created_at"),
    )
    backlog = union_all(
        df.selectExpr(f"'{name}' AS queue_name", f"{since} AS since")
        for name, df, since in queues
    )
    age_micros = micros_between("since", timestamp_literal(as_of))
    age_band = (
        F.when(age_micros < 7 * DAY_MICROS, "0-6")
        .when(age_micros < 30 * DAY_MICROS, "7-29")
        .when(age_micros < 90 * DAY_MICROS, "30-89")
        .otherwise("90+")
    )
    return backlog.groupBy("queue_name", age_band.alias("age_band")).agg(
        F.count("*").alias("waiting"), F.min("since").alias("oldest_since")
    )


def service_usage(
    enrichment_responses: DataFrame,
    finder_responses: DataFrame,
    verifications: DataFrame,
) -> DataFrame:
    """Count total, failed, useful and repeated responses per service and UTC day."""
    day = utc_day("received_at").alias("reply_day")
    has_error = F.expr("error IS NOT NULL")

    def classify_responses(
        service: str, df: DataFrame, is_failed: Column, is_useful: Column
    ) -> DataFrame:
        outcome_cols = is_failed.alias("failed"), is_useful.alias("useful")
        return df.select(
            F.lit(service).alias("service"), day, "response_id", *outcome_cols
        )

    def get_first_response_days(
        service: str, df: DataFrame, *request_cols: str
    ) -> DataFrame:
        first_responses = df.groupBy(*request_cols).agg(
            F.min("received_at").alias("received_at")
        )
        return first_responses.select(F.lit(service).alias("service"), day)

    records = enrichment.parse_records(enrichment_responses)
    responses = union_all(
        [
            classify_responses(
                "enrichment",
                records,
                F.expr("status = 'error'"),
                F.expr("status = 'ok'"),
            ),
            classify_responses(
                "finder", finder_responses, has_error, F.expr(discovery.HAS_VALID_EMAIL)
            ),
            classify_responses(
                "verifier",
                verifications,
                has_error,
                discovery.verifier_status() == "ok",
            ),
        ]
    )
    first_response_days = [
        get_first_response_days("enrichment", enrichment_responses, "request_key"),
        get_first_response_days(
            "finder", finder_responses, *discovery.REQUEST_KEY, "category"
        ),
        get_first_response_days("verifier", verifications, "email"),
    ]
    # Every response counts as a repeat, except one per request on the day it was first answered.
    return (
        union_all([responses.distinct(), *first_response_days])
        .groupBy("service", "reply_day")
        .agg(
            F.expr("count(response_id) AS replies"),
            F.expr("count_if(failed) AS failed"),
            F.expr("count_if(useful) AS useful"),
            F.expr("count(response_id) - count_if(response_id IS NULL) AS repeats"),
        )
        .selectExpr("*", "failed / replies AS failure_rate")
    )


def reconcile_run_counters(
    runs: DataFrame, companies: DataFrame, jobs: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compare each run's counters with the number of rows timestamped during that run."""
    timestamps = {
        "companies_stored": companies.select("first_seen_at"),
        "jobs_stored": jobs.select("run_timestamp"),
        "contacts_stored": contacts.select("created_at"),
        "contacts_stamped": contacts.select("synced_at"),
    }
    event_counts = (
        union_all(
            df.toDF("moment").withColumn("kind", F.lit(kind))
            for kind, df in timestamps.items()
        )
        .filter("moment IS NOT NULL")
        .groupBy("moment", "kind")
        .count()
    )
    actual_counts = (
        _assign_run_id(event_counts, runs)
        .groupBy("run_id")
        .agg(
            *(
                F.expr(f"sum(count) FILTER (WHERE kind = '{kind}') AS {kind}")
                for kind in timestamps
            )
        )
    )
    return (
        runs.withColumnRenamed("id", "run_id")
        .join(actual_counts, "run_id", "left")
        .fillna(0, list(timestamps))
        .selectExpr(
            "run_id",
            """CASE
                WHEN error IS NOT NULL THEN 'failed'
                WHEN finished_at IS NULL THEN 'unfinished'
                WHEN jobs_scraped = 0 THEN 'empty'
                ELSE 'ok'
            END AS status""",
            *timestamps,
            "companies_new - companies_stored AS companies_gap",
            "contacts_found - contacts_stored AS contacts_gap",
            "contacts_synced - contacts_stamped AS synced_gap",
        )
    )


def _assign_run_id(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``run_id`` active at each event's ``moment``, dropping events outside any run.

    A run is active until it finishes or the next one starts. Exploding each run into one row per
    day turns this range join into an equi-join. The last run may be open-ended, so all later
    events use its start day as their join key.
    """
    ordered_runs = number_rows(
        runs.select("id", "started_at", "finished_at"), ["started_at", "id"], "n"
    )
    next_runs = ordered_runs.selectExpr("n - 1 AS n", "started_at AS next_start")
    range_end = F.expr(
        "if(next_start IS NULL, started_at, least(next_start, finished_at))"
    )
    days = F.sequence(
        F.unix_date(utc_day("started_at")), F.unix_date(utc_day(range_end))
    )
    run_days = ordered_runs.join(next_runs, "n", "left").withColumn(
        "day", F.explode(days)
    )

    last_start = ordered_runs.select(F.max("started_at")).scalar()
    keyed_events = events.withColumn(
        "day", F.unix_date(utc_day(F.least("moment", last_start)))
    )
    return (
        keyed_events.join(run_days, "day")
        .filter("moment >= started_at")
        .filter("(next_start IS NULL OR moment < next_start)")
        .filter("(finished_at IS NULL OR moment <= finished_at)")
        .selectExpr(*events.columns, "id AS run_id")
    )


def diff_state_tables(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each state table's row counts in both snapshots and how many existing rows changed."""

    def diff_table(table: Table) -> DataFrame:
        before_df = before.read(table).selectExpr("id", "struct(*) AS old")
        after_df = after.read(table).selectExpr("id", "struct(*) AS new")
        return before_df.join(after_df, "id", "full").selectExpr(
            f"'{table.name}' AS table_name",
            "count(old) AS rows_before",
            "count(new) AS rows_after",
            "count_if(old IS NOT NULL AND old IS DISTINCT FROM new) AS rows_changed",
            "max(new.id) AS max_id",
        )

    return union_all(map(diff_table, STATE_TABLES))


def compare_leads_across_runs(
    first_manifest: DataFrame, second_manifest: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return each contact in either run's manifest, with its position in each and its sync status."""
    first_positions, second_positions = (
        manifest.selectExpr(
            "contact_id", f"batch_no AS {prefix}_batch_no", f"int(idx) AS {prefix}_idx"
        )
        for prefix, manifest in (("first", first_manifest), ("second", second_manifest))
    )
    sync_status = contacts.selectExpr(
        "id AS contact_id", "synced_at", "external_lead_id"
    )
    return first_positions.join(second_positions, "contact_id", "full").join(
        sync_status, "contact_id", "left"
    )
