"""Backfill job that runs the full pipeline once for each unprocessed scrape day."""

import logging
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import Settings
from leadmill.functions.times import utc_day
from leadmill.operators.history import HISTORY_COLUMNS
from leadmill.operators.matching import Employers, find_employers
from leadmill.plans.audit import run_part_name
from leadmill.plans.intake import filter_unprocessed_postings
from leadmill.plans.lead_run import run_leads
from leadmill.plans.signatures import current_signatures
from leadmill.plans.steps import filter_configured_searches
from leadmill.schemas import (
    COMPANIES,
    EXPORT_MANIFEST,
    LATE_POSTINGS,
    RUN_COUNTERS,
    RUNS,
    Table,
)
from leadmill.scratch import materialize, scratch_scope
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Snapshot, Store, Transaction

SCRAPE_DAYS = Table(
    "scrape_days",
    {"scrape_day": "date", "run_id": "bigint", "leads_exported": "bigint"},
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_log = logging.getLogger(__name__)


def backfill(
    store: Store, inputs: Inputs, postings: DataFrame, settings: Settings = Settings()
) -> list[date]:
    """Process each unprocessed UTC day of ``postings``, oldest first, and return those days.

    Each run uses that day's postings from the configured searches, with the day's last search as its
    run time. The day is marked as processed in the run's own transaction, so an interrupted backfill
    resumes at the first unprocessed day. Late-arriving postings for processed days are quarantined
    in ``LATE_POSTINGS``.
    """
    snapshot = store.snapshot()
    search_times = _last_search_times(postings)
    run_times = {
        day: time
        for day, time in search_times
        if not snapshot.has(SCRAPE_DAYS, str(day))
    }
    dated_postings = postings.withColumn("scrape_day", utc_day("scraped_at"))
    if processed_days := [day for day, _ in search_times if day not in run_times]:
        _quarantine_unprocessed(
            store, dated_postings.filter(F.col("scrape_day").isin(processed_days))
        )
    if not run_times:
        return []

    base_snapshot = store.snapshot()
    pending_postings = dated_postings.filter(F.col("scrape_day").isin(list(run_times)))
    # Hold exclusive access: a company added by a concurrent job would be missing from the precomputed matches.
    with scratch_scope(store.spark, compact=True), store.exclusive(
        base_snapshot.version
    ):
        with store.transaction() as state:
            staged_postings, employers = _prepare_days(
                state, pending_postings, settings
            )
        for day, run_time in run_times.items():
            day_filter = F.col("scrape_day") == day
            run_leads(
                store,
                inputs,
                filter_configured_searches(
                    staged_postings.filter(day_filter), settings
                ),
                run_time,
                settings,
                before_publish=[partial(_record_day, day)],
                employers=replace(
                    employers, survivors=employers.survivors.filter(day_filter)
                ),
                taken=staged_postings.filter(day_filter),
            )
    return list(run_times)


def daily_runs(state: Snapshot) -> DataFrame:
    """Return each processed day with its run's counters and the number of leads exported."""
    runs = state.read(RUNS).withColumnRenamed("id", "run_id")
    days = state.read(SCRAPE_DAYS).join(runs, "run_id")
    return days.select("scrape_day", "run_id", *RUN_COUNTERS, "leads_exported")


def _last_search_times(postings: DataFrame) -> list[tuple[date, datetime]]:
    """Return the latest ``scraped_at`` for each UTC day, in date order."""
    days = postings.groupBy(utc_day("scraped_at")).agg(
        F.unix_micros(F.max("scraped_at"))
    )
    return sorted(
        (day, _EPOCH + timedelta(microseconds=micros)) for day, micros in days.collect()
    )


def _prepare_days(
    state: Transaction, postings: DataFrame, settings: Settings
) -> tuple[DataFrame, Employers]:
    """Materialize the postings and each day's employers, both partitioned by ``scrape_day``.

    Deduplication within a day does not depend on the stored state, so any number of days can share
    one input scan, one similarity join and one traversal of the matches.
    """
    partition_cols = ["scrape_day"]
    staged_postings = materialize(
        postings, "scrapes", state.spark, partition_by=partition_cols
    )
    search_postings = filter_configured_searches(staged_postings, settings).select(
        *partition_cols, "seq", "company", *HISTORY_COLUMNS
    )
    get_signatures = partial(current_signatures, state, settings.match_threshold)
    employers = find_employers(
        search_postings,
        state.read(COMPANIES),
        settings.match_threshold,
        partition_cols,
        get_signatures,
    )
    survivors = materialize(
        employers.survivors, "survivors", partition_by=partition_cols
    )
    return staged_postings, replace(employers, survivors=survivors)


def _quarantine_unprocessed(store: Store, postings: DataFrame) -> None:
    """Append unprocessed postings to ``LATE_POSTINGS``, skipping existing rows so that replays are idempotent."""
    with store.transaction() as state:
        late_postings = filter_unprocessed_postings(state, postings)
        new_late_postings = late_postings.join(
            state.read(LATE_POSTINGS), "seq", "left_anti"
        ).dropDuplicates(["seq"])
        if not new_late_postings.isEmpty():
            count = state.append(LATE_POSTINGS, new_late_postings).count()
            _log.warning(
                "%d postings came after their day's run; see %s",
                count,
                LATE_POSTINGS.name,
            )


def _record_day(day: date, state: Transaction, run_id: int) -> None:
    day_summary = state.read(EXPORT_MANIFEST, run_part_name(run_id)).agg(
        F.lit(day).alias("scrape_day"),
        F.lit(run_id).alias("run_id"),
        F.count("*").alias("leads_exported"),
    )
    state.put(SCRAPE_DAYS, str(day), day_summary)
