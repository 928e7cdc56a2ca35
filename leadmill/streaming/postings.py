"""Streaming jobs over postings. Each returns a writer for ``run_stream``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadmill.config import LOOKBACK_HOURS, Settings
from leadmill.functions.names import company_key
from leadmill.functions.times import utc_day
from leadmill.operators.matching import link_to_registry
from leadmill.operators.postings import filter_named_postings, filter_by_lookback
from leadmill.operators.relational import first_per_group, union_all
from leadmill.operators.sieve import deduplicate_by_key
from leadmill.plans.backfill import backfill
from leadmill.plans.signatures import current_signatures
from leadmill.schemas import COMPANIES, HIRING_ALERTS, STAGED_POSTINGS, Table
from leadmill.scratch import scratch_scope
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Snapshot, Store, Transaction
from leadmill.streaming.sink import (
    BatchTracker,
    BufferedStreamWriter,
    build_store_writer,
)

# Key of the progress marker that maps each staged part to its latest scrape day.
_STAGED_TABLE_NAME = "staged_postings"
# Key of the progress marker for the first day that may have pending postings. Earlier days are processed.
_FIRST_PENDING_DAY_KEY = "first_waiting_day"

ADVERTS = Table(
    "adverts",
    {
        "job_url": "string",
        "first_seq": "bigint",
        "company": "string",
        "title": "string",
        "first_scraped_at": "timestamp",
        "last_scraped_at": "timestamp",
        "sightings": "bigint",
    },
    key=("job_url",),
)

POSTING_COUNTS = Table(
    "posting_counts",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "search_role": "string",
        "posting_count": "bigint",
        "named_count": "bigint",
    },
    key=("window_start", "search_role"),
)


def daily_lead_runs(
    store: Store, inputs: Inputs, postings: DataFrame, settings: Settings = Settings()
) -> BufferedStreamWriter:
    """Run the full pipeline once per scrape day, however many files and micro-batches it spans.

    Batches are staged in the store. A day is processed when a later day appears, when the available
    input ends or, for a polling stream, after the idle timeout passed to ``run_stream``. Replays are
    idempotent, and new postings for a completed day go to ``LATE_POSTINGS``. Fuzzy matches span keys
    and verdicts never expire, so state is kept in the stored tables rather than Spark's keyed state.

    If the scraper writes completion markers, ``run_completed_scrapes`` avoids this wait.
    """
    scrape_day = utc_day("scraped_at")

    def stage_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        part = f"batch-{batch_id}"
        staged_df = txn.put(
            STAGED_POSTINGS, part, batch_df.withColumn("scrape_day", scrape_day)
        )
        first_day, last_day = staged_df.agg(
            F.min("scrape_day"), F.max("scrape_day")
        ).first()
        txn.marks.setdefault(_STAGED_TABLE_NAME, {})[part] = str(last_day or date.min)
        txn.marks[_FIRST_PENDING_DAY_KEY] = min(
            _get_first_pending_day(txn), str(first_day or date.max)
        )

    def process_days_before(cutoff_day: str) -> None:
        first_day = _get_first_pending_day(store.snapshot())
        if first_day < cutoff_day:
            complete_days_df = store.read(STAGED_POSTINGS).filter(
                _is_staged_between(str(date.min), cutoff_day)
            )
            with scratch_scope(store.spark):
                pending_df = deduplicate_by_key(complete_days_df, "seq").filter(
                    _is_staged_between(first_day, cutoff_day)
                )
                backfill(store, inputs, pending_df, settings)
        with store.transaction() as txn:
            txn.marks[_FIRST_PENDING_DAY_KEY] = max(first_day, cutoff_day)
            for part, last_day in list(txn.marks.get(_STAGED_TABLE_NAME, {}).items()):
                if last_day < cutoff_day:
                    txn.remove_part(STAGED_POSTINGS, part)
                    del txn.marks[_STAGED_TABLE_NAME][part]

    def process_complete_days() -> None:
        process_days_before(
            max(
                store.snapshot().marks[_STAGED_TABLE_NAME].values(),
                default=str(date.min),
            )
        )

    tracker = BatchTracker()
    writer = build_store_writer(
        postings,
        store,
        "lead_runs",
        stage_batch,
        "append",
        process_complete_days,
        tracker,
    )
    return BufferedStreamWriter(
        writer, lambda: process_days_before(str(date.max)), tracker
    )


def _get_first_pending_day(snapshot: Snapshot) -> str:
    return snapshot.marks.get(_FIRST_PENDING_DAY_KEY, str(date.min))


def _is_staged_between(first_day: str, cutoff_day: str) -> Column:
    """Return a predicate for staged postings whose scrape day is in ``[first_day, cutoff_day)``."""

    def in_range(day: Column) -> Column:
        return (day >= F.lit(first_day).cast("date")) & (
            day < F.lit(cutoff_day).cast("date")
        )

    # Only the predicate on the stored scrape_day column can be pushed down to Parquet.
    stored_day = F.col("scrape_day")
    return (stored_day.isNull() | in_range(stored_day)) & in_range(
        utc_day("scraped_at")
    )


def track_adverts(store: Store, postings: DataFrame) -> DataStreamWriter:
    """Maintain one row per URL in ``ADVERTS`` with its earliest posting, even if that arrives late.

    No watermark could evict an advert, so adverts are merged into the table, not kept in streaming state.
    """
    sightings_df = postings.filter("job_url <> ''").selectExpr(
        "job_url",
        "seq AS first_seq",
        "company",
        "title",
        "scraped_at AS first_scraped_at",
        "scraped_at AS last_scraped_at",
        "1L AS sightings",
    )

    def upsert_adverts(txn: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = txn.read(ADVERTS).join(
            batch_df.select("job_url").distinct(), "job_url", "left_semi"
        )
        adverts_df = first_per_group(
            union_all([existing_df, batch_df]),
            ["job_url"],
            ["first_scraped_at", "first_seq"],
            latest=F.max("last_scraped_at"),
            total=F.sum("sightings"),
        )
        txn.upsert(
            ADVERTS,
            adverts_df.withColumns(
                {"last_scraped_at": F.col("latest"), "sightings": F.col("total")}
            ),
        )

    return build_store_writer(sightings_df, store, "adverts", upsert_adverts)


def count_postings(
    store: Store, postings: DataFrame, slide: str = "6 hours"
) -> DataStreamWriter:
    """Maintain posting counts per role and sliding lookback window in ``POSTING_COUNTS``.

    Scrape days must arrive in order. A posting can be late by one day of scraping plus the lookback,
    so that is the watermark delay. Open windows are also upserted as their counts change.
    """
    counts_df = (
        filter_by_lookback(postings)
        .withWatermark("posted_at", f"{24 + LOOKBACK_HOURS} hours")
        .select(
            "posted_at", "search_role", (company_key("company") != "").alias("named")
        )
        .groupBy(F.window("posted_at", f"{LOOKBACK_HOURS} hours", slide), "search_role")
        .agg(
            F.count("*").alias("posting_count"),
            F.count_if("named").alias("named_count"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )

    def upsert_counts(txn: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        txn.upsert(POSTING_COUNTS, batch_df)

    return build_store_writer(
        counts_df, store, "posting_counts", upsert_counts, "update"
    )


def raise_hiring_alerts(
    store: Store, postings: DataFrame, settings: Settings = Settings()
) -> DataStreamWriter:
    """Append to ``HIRING_ALERTS`` each posting whose best match in the current registry passed lookup."""
    named_df = filter_named_postings(postings).select(
        "seq", "name_key", "title", "job_url", "search_role"
    )

    def append_alerts(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        linked_df = link_to_registry(
            batch_df,
            txn.read(COMPANIES),
            settings.match_threshold,
            carry=["name", "passed_lookup"],
            signed=current_signatures(txn, settings.match_threshold),
        )
        alerts_df = linked_df.filter("lower(passed_lookup) = 'yes'")
        txn.put(
            HIRING_ALERTS,
            f"batch-{batch_id}",
            alerts_df.withColumnRenamed("name", "company_name"),
        )

    return build_store_writer(named_df, store, "hiring_alerts", append_alerts)
