"""Incremental detection of unprocessed postings, at a cost that scales with the new data.

The postings table retains every scrape, and ``TAKEN_POSTINGS`` grows with it. Joining the two would
shuffle the full history on every run. Two small tracking tables prune the input first:

- ``FINISHED_FILES`` lists the fully processed files. These are not read again.
- ``TAKEN_DAYS`` holds the row count, maximum ``seq`` and checksum of the processed postings per run
  and day. A posting above its day's maximum ``seq`` is new. The rest are aggregated map-side, and if
  their count and checksum match the recorded values, none of them is new.

Only days with a mismatch, such as from a late-arriving posting with an old ``seq``, are anti-joined,
and only against the postings processed by the runs that covered those days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.times import utc_day
from leadmill.parallel import run_concurrently
from leadmill.plans.audit import run_part_name
from leadmill.schemas import FINISHED_FILES, TAKEN_DAYS, TAKEN_POSTINGS
from leadmill.sources.store import Snapshot, Transaction

# Include size and modification time so that a file overwritten at the same path counts as new.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_DIGEST = "bit_xor(xxhash64(seq))"


def exclude_processed_files(state: Snapshot, scan: DataFrame) -> DataFrame:
    """Filter fully processed files out of a file ``scan``. Spark prunes them during file listing.

    Collects one id per file, which takes less driver memory than the file listing itself.
    """
    processed_ids = state.read(FINISHED_FILES).toArrow()["file_id"].to_pylist()
    id_literals = ", ".join(f"{file_id}L" for file_id in processed_ids)
    return scan.filter(f"{_FILE_ID} NOT IN ({id_literals})") if processed_ids else scan


def mark_files_processed(
    state: Transaction, scan: DataFrame, is_processed: Column
) -> None:
    """Record the files in ``scan`` in which every row satisfies ``is_processed``."""
    files = scan.groupBy(F.expr(_FILE_ID).alias("file_id")).agg(
        F.every(is_processed).alias("whole")
    )
    state.upsert(FINISHED_FILES, files.filter("whole"))


def filter_unprocessed_postings(state: Snapshot, postings: DataFrame) -> DataFrame:
    """Return the ``postings`` that no run has processed. A redelivered posting must keep its scrape day."""
    processed = state.read(TAKEN_POSTINGS)
    run_count = len(state.folders(TAKEN_POSTINGS))
    if not run_count:
        return postings
    if len(state.folders(TAKEN_DAYS)) < run_count:
        # Some runs predate TAKEN_DAYS, so its stats are incomplete. Fall back to a full anti-join.
        return postings.join(processed, "seq", "left_anti")

    daily_stats = (
        state.read(TAKEN_DAYS)
        .groupBy("scrape_day")
        .agg(
            F.max("last_seq").alias("last_seq"),
            F.sum("postings").alias("postings"),
            F.bit_xor("digest").alias("digest"),
        )
    )
    # The stats have one row per calendar day, so they are small enough to broadcast.
    with_stats = postings.withColumn("scrape_day", utc_day("scraped_at"))
    with_stats = with_stats.join(F.broadcast(daily_stats), "scrape_day", "left")
    unprocessed = with_stats.filter("(seq <= last_seq) IS NOT TRUE")
    older = with_stats.filter("seq <= last_seq")
    mismatched_days = (
        older.groupBy("scrape_day", "postings", "digest")
        .agg(F.expr(f"count(*) <> postings OR {_DIGEST} <> digest AS differs"))
        .filter("differs")
    )
    if (
        run_days := state.read(TAKEN_DAYS)
        .join(mismatched_days, "scrape_day", "left_semi")
        .collect()
    ):
        candidates = older.filter(
            F.col("scrape_day").isin({row.scrape_day for row in run_days})
        )
        seen = processed.filter(F.col("run_id").isin({row.run_id for row in run_days}))
        unprocessed = unprocessed.unionByName(candidates.join(seen, "seq", "left_anti"))
    return unprocessed.select(*postings.columns)


def record_processed_postings(
    state: Transaction,
    run_id: int,
    processed: DataFrame,
    history: DataFrame | None = None,
) -> None:
    """Record a run's processed postings, with the ``history`` outcome of those kept after deduplication."""
    run_id_col = F.lit(run_id).alias("run_id")
    part_name = run_part_name(run_id)
    rows = processed.select("seq", run_id_col)
    if history is not None:
        rows = rows.join(
            history.selectExpr("seq", "company_id", "status", "id AS job_id"),
            "seq",
            "left",
        )
    daily_stats = processed.groupBy(utc_day("scraped_at").alias("scrape_day")).agg(
        run_id_col,
        F.count("*").alias("postings"),
        F.max("seq").alias("last_seq"),
        F.expr(_DIGEST).alias("digest"),
    )
    run_concurrently(
        state.spark,
        lambda: state.put(TAKEN_POSTINGS, part_name, rows),
        lambda: state.put(TAKEN_DAYS, part_name, daily_stats),
    )
