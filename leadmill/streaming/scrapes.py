"""Trigger a pipeline run for each scrape as soon as it is complete.

A scrape is one UTC day of ``scraped_at``. The scraper ends it by writing an end marker, a ``SCRAPE_ENDS``
row with the number of postings written. Markers and postings may arrive out of order and more than
once. Until a day has its marker and that many distinct postings, its postings are buffered in the
store, where they survive restarts and do not block other days.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadmill.config import Settings
from leadmill.functions.times import utc_day
from leadmill.operators.relational import union_all
from leadmill.operators.sieve import repeated, apply_to_candidates
from leadmill.plans.backfill import SCRAPE_DAYS, backfill
from leadmill.schemas import POSTINGS, Table
from leadmill.scratch import materialize
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Snapshot, Store, Transaction
from leadmill.streaming.sink import build_store_writer

HELD_POSTINGS = Table("held_postings", {**POSTINGS.types, "scrape_day": "date"})

_OPEN_SCRAPES_KEY = "open_scrapes"


@dataclass
class ScrapeProgress:
    """A day's expected (``announced``) and received (``arrived``) posting counts, and the parts storing them."""

    announced: int | None = None
    arrived: int = 0
    parts: list[str] = field(default_factory=list)

    @property
    def complete(self) -> bool:
        return self.announced is not None and self.arrived >= self.announced


def open_scrapes(state: Snapshot) -> dict[str, ScrapeProgress]:
    """Return the progress of each buffered scrape, keyed by ISO date."""
    return {
        day: ScrapeProgress(**scrape)
        for day, scrape in sorted(state.marks.get(_OPEN_SCRAPES_KEY, {}).items())
    }


def run_completed_scrapes(
    store: Store,
    inputs: Inputs,
    postings: DataFrame,
    scrape_ends: DataFrame,
    settings: Settings = Settings(),
) -> DataStreamWriter:
    """Run the full pipeline for each scrape in the micro-batch that completes it.

    Scrapes that complete together run oldest first, each as one ``backfill`` day. If markers
    conflict, the highest count is used. Empty scrapes trigger no run. A posting that arrives
    after its day's run goes to ``LATE_POSTINGS``. If a scraper failed before writing its marker, run
    ``backfill`` for that day, and the stream evicts the day on its next batch.
    """
    dated_postings = postings.withColumn("scrape_day", utc_day("scraped_at"))
    arrivals = union_all([dated_postings, scrape_ends]).filter("scrape_day IS NOT NULL")

    def run_ready_days() -> None:
        state = store.snapshot()
        scrapes = open_scrapes(state)
        ready_days = [
            day
            for day, scrape in scrapes.items()
            if scrape.complete or state.has(SCRAPE_DAYS, day)
        ]
        # A processed day's postings can remain in a shared part. A marker alone must not reprocess them.
        if due := [day for day in ready_days if scrapes[day].arrived]:
            backfill(
                store,
                inputs,
                POSTINGS.conform(state.read(HELD_POSTINGS).filter(_scrape_day_in(due))),
                settings,
            )
        if ready_days:
            with store.transaction() as txn:
                _evict_days(txn, ready_days)

    return build_store_writer(
        arrivals, store, "scrape_runs", _buffer_postings, afterwards=run_ready_days
    )


def _buffer_postings(state: Transaction, arrivals: DataFrame, batch_no: int) -> None:
    """Record the batch's end markers, then store and count the postings that are not already buffered."""
    scrapes = open_scrapes(state)
    part = f"batch-{batch_no}"
    day_col = F.col("scrape_day").cast("string")
    daily_stats = (
        arrivals.groupBy(day_col).agg(F.max("posting_count"), F.count("seq")).collect()
    )
    for day, expected_count, _ in daily_stats:
        scrape = scrapes.setdefault(day, ScrapeProgress())
        if expected_count is not None:
            scrape.announced = max(expected_count, scrape.announced or 0)
    if counts := {
        day: posting_count for day, _, posting_count in daily_stats if posting_count
    }:
        batch_postings = arrivals.filter("seq IS NOT NULL")
        buffered_keys = (
            state.read(HELD_POSTINGS).filter(_scrape_day_in(list(counts))).select("seq")
        )
        duplicates = materialize(
            repeated(batch_postings.select("seq").union(buffered_keys)), "repeats"
        )
        if duplicates.isEmpty():
            state.put(HELD_POSTINGS, part, batch_postings)
        else:
            added = state.put(
                HELD_POSTINGS,
                part,
                _deduplicate_new_postings(batch_postings, buffered_keys, duplicates),
            )
            counts = dict(added.groupBy(day_col).count().collect())
        for day, count in counts.items():
            scrapes[day].arrived += count
            scrapes[day].parts.append(part)
        if not counts:
            state.remove_part(HELD_POSTINGS, part)
    _save_scrape_progress(state, scrapes)


def _deduplicate_new_postings(
    postings: DataFrame, buffered_keys: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return one posting per ``seq`` not in ``buffered_keys``. Full rows are shuffled only for ``duplicates``."""

    def deduplicate(candidates: DataFrame) -> DataFrame:
        return candidates.dropDuplicates(["seq"]).join(
            buffered_keys, "seq", "left_anti"
        )

    return apply_to_candidates(postings, duplicates, "seq", deduplicate)


def _evict_days(state: Transaction, days: Sequence[str]) -> None:
    """Stop tracking ``days`` and remove their parts, except those that contain another open day's postings."""
    scrapes = open_scrapes(state)
    candidate_parts = {part for day in days for part in scrapes.pop(day).parts}
    for part in candidate_parts.difference(
        *(scrape.parts for scrape in scrapes.values())
    ):
        state.remove_part(HELD_POSTINGS, part)
    _save_scrape_progress(state, scrapes)


def _save_scrape_progress(
    state: Transaction, scrapes: dict[str, ScrapeProgress]
) -> None:
    state.marks[_OPEN_SCRAPES_KEY] = {
        day: asdict(scrape) for day, scrape in scrapes.items()
    }


def _scrape_day_in(days: Sequence[str]) -> Column:
    return F.col("scrape_day").isin([F.lit(day).cast("date") for day in days])
