"""Audit log with one row per run attempt."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.times import timestamp_literal
from leadmill.operators.numbering import get_max_id
from leadmill.operators.relational import union_all
from leadmill.schemas import RUN_COUNTERS, RUNS
from leadmill.sources.store import Snapshot, Store, Transaction

# Counters for a run in which no posting names an employer. Such a run does not process the backlogs.
EMPTY_RUN_COUNTERS = {"jobs_scraped": 0}


def run_part_name(run_id: int) -> str:
    """Return the name of the part that a run writes to each table it appends to."""
    return f"run-{run_id}"


def run_totals(
    postings: DataFrame,
    resolved: DataFrame,
    outcomes: DataFrame,
    synced_entries: DataFrame,
) -> DataFrame:
    """Aggregate the ``RUN_COUNTERS`` into one row. Previously stored contacts still count as found."""
    events = union_all(
        [
            postings.selectExpr("'scraped' AS event"),
            resolved.selectExpr("status AS event"),
            outcomes.selectExpr("outcome AS event"),
            synced_entries.selectExpr("'synced' AS event"),
        ]
    )
    return events.selectExpr(
        "count_if(event = 'scraped') AS jobs_scraped",
        "count_if(event = 'new') AS companies_new",
        "count_if(event = 'cached_yes') AS companies_cached_yes",
        "count_if(event = 'cached_no') AS companies_cached_no",
        "count_if(event = 'verified') AS contacts_found",
        "count_if(event = 'verified') AS contacts_verified_ok",
        "count_if(event = 'synced') AS contacts_synced",
    )


def next_run_id(state: Snapshot) -> int:
    return (state.marks.get("last_run_id") or get_max_id(state.read(RUNS))) + 1


def open_run(store: Store, started_at: datetime) -> int:
    """Allocate the next run id and record the start of the run.

    If the process is killed, the row remains with a null ``finished_at``.
    """
    with store.transaction() as state:
        run_id = state.marks["last_run_id"] = next_run_id(state)
        _record(state, run_id, started_at=timestamp_literal(started_at))
    return run_id


def close_run(
    state: Transaction,
    run_id: int,
    run_time: datetime,
    counters: Mapping[str, int] | None = None,
    error: str | None = None,
) -> None:
    """Finalize the run's audit row. Omitted counters stay null and unknown ones are ignored."""
    known_counters = {
        name: count for name, count in (counters or {}).items() if name in RUN_COUNTERS
    }
    run_timestamp = timestamp_literal(run_time)
    _record(
        state,
        run_id,
        started_at=run_timestamp,
        finished_at=run_timestamp,
        error=error,
        **known_counters,
    )


def run_row(spark: SparkSession, run_id: int, **values: object) -> DataFrame:
    """Build a single-row DataFrame with the run's ``id`` and the given column values."""
    return spark.range(run_id, run_id + 1, numPartitions=1).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )


def _record(state: Transaction, run_id: int, **values: object) -> None:
    state.put(RUNS, run_part_name(run_id), run_row(state.spark, run_id, **values))
