"""The cost of a scheduled run scales with its new postings, not with the full history."""

import os
from contextlib import contextmanager
from itertools import count

import pytest

from leadmill.plans import intake
from leadmill.plans.lead_run import run_new_postings
from leadmill.queries.trial import create_temp_store, trial
from leadmill.schemas import POSTINGS, TAKEN_DAYS, TAKEN_POSTINGS
from tests.scenario import posting
from tests.support import (
    configured,
    june_datetime,
    append_input_file,
    collect_tuples,
    write_input_tables,
)

_job_group_counter = count()


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    job_group = f"counted-{next(_job_group_counter)}"
    record_counts = []
    sc.setJobGroup(job_group, job_group)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield record_counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    record_counts.extend(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def scraped(spark, seqs):
    """Create one posting per ``seq``, scraped on day ``seq // 10000`` of June."""
    df = spark.range(seqs.start, seqs.stop, seqs.step, numPartitions=2)
    scraped_at_expr = "make_timestamp(2025, 6, int(id div 10000), 9, 0, 0, 'UTC')"
    return df.selectExpr("id AS seq", f"{scraped_at_expr} AS scraped_at")


@pytest.fixture
def store(spark):
    """A store with three days of even-numbered postings processed; day two is split across two runs."""
    temp_store = create_temp_store(spark)
    with temp_store.transaction() as state:
        for run_id, bounds in enumerate(
            [(10_000, 20_000), (20_000, 25_000), (25_000, 40_000)]
        ):
            intake.record_processed_postings(
                state, run_id, scraped(spark, range(*bounds, 2))
            )
    return temp_store


@pytest.mark.parametrize(
    "landed, most_shuffled",
    [
        (range(40_000, 40_010), 50),
        (range(19_999, 40_000, 10_000), 50),
        (range(10_001, 10_004, 2), 10_050),
    ],
    ids=["a new day", "late with new numbers", "late with old numbers"],
)
def test_finds_late_postings_without_shuffling_processed_days(
    spark, store, landed, most_shuffled
):
    postings = scraped(spark, range(10_000, 40_000, 2)).union(scraped(spark, landed))
    with shuffled_rows(spark) as shuffle_counts:
        unprocessed = collect_tuples(
            intake.filter_unprocessed_postings(store.snapshot(), postings), "seq"
        )
    assert unprocessed == [(seq,) for seq in landed]
    assert 0 < sum(shuffle_counts) <= most_shuffled


def test_detects_replaced_posting_with_or_without_daily_ledger(spark, store):
    postings = scraped(spark, range(10_000, 40_000, 2)).replace(20_002, 20_001, "seq")
    assert collect_tuples(
        intake.filter_unprocessed_postings(store.snapshot(), postings), "seq"
    ) == [(20_001,)]
    with store.transaction() as state:
        state.remove_part(TAKEN_DAYS, "run-0")
    assert collect_tuples(
        intake.filter_unprocessed_postings(store.snapshot(), postings), "seq"
    ) == [(20_001,)]


def test_fully_processed_file_is_not_reread(spark, tmp_path):
    store, inputs = trial(
        spark,
        write_input_tables(tmp_path, {POSTINGS: [posting(2, None), posting(4, None)]}),
    )
    append_input_file(tmp_path, POSTINGS, [posting(6, None), posting(8, None, day=3)])
    run_new_postings(
        store, inputs, inputs.read(POSTINGS), june_datetime(3), whole_files=True
    )

    # Deliberately corrupt the file, preserving its size and mtime, so that any attempt to read it fails.
    processed_file = tmp_path / "postings.parquet" / "00000.parquet"
    file_stat = processed_file.stat()
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    append_input_file(tmp_path, POSTINGS, [posting(3, None), posting(4, None)])
    run_new_postings(
        store, inputs, inputs.read(POSTINGS), june_datetime(4), whole_files=True
    )
    assert collect_tuples(store.read(TAKEN_POSTINGS), "seq", "run_id") == [
        (2, 1),
        (3, 2),
        (4, 1),
        (6, 1),
        (8, 2),
    ]
