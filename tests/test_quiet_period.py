"""Without end markers, a polling stream treats a scrape as complete after a quiet period with no new files."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, timedelta

import pytest

from leadmill.cli import main
from leadmill.plans.backfill import SCRAPE_DAYS, daily_runs
from leadmill.queries.trial import trial
from leadmill.schemas import LATE_POSTINGS, POSTINGS, STAGED_POSTINGS
from leadmill.streaming.sink import (
    BatchTracker,
    BufferedStreamWriter,
    build_store_writer,
    run_stream,
)
from tests.scenario import posting
from tests.support import append_input_file, collect_tuples, write_input_tables


@contextmanager
def running(spark, job, *arguments):
    """Run a polling ``job`` in the background until the block exits, yielding a ``wait_until`` helper."""

    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.05)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, *arguments)
        try:
            yield wait_until
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
            future.result()


def test_quiet_period_flushes_complete_scrape_across_restart(spark, tmp_path):
    postings = [
        posting(seq, name, day=6)
        for seq, name in enumerate(["Acme", "Globex", "Initech"])
    ]
    input_dir = write_input_tables(tmp_path, {POSTINGS: postings[:1]})
    store, _ = trial(spark, input_dir)
    command = [
        "stream",
        "runs",
        "--input",
        input_dir,
        "--state",
        store.root,
        "--every",
        "100 milliseconds",
    ]

    with running(spark, main, [*command, "--quiet-minutes", "60"]) as wait_until:
        wait_until(lambda: store.snapshot().folders(STAGED_POSTINGS))
    assert not store.snapshot().has(SCRAPE_DAYS)

    append_input_file(input_dir, POSTINGS, postings[1:2])
    append_input_file(input_dir, POSTINGS, postings[2:])
    with running(
        spark, main, [*command, "--quiet-minutes", "0.001", "--files-per-batch", "1"]
    ) as wait_until:
        wait_until(lambda: not store.snapshot().folders(STAGED_POSTINGS))
    assert collect_tuples(
        daily_runs(store.snapshot()), "scrape_day", "jobs_scraped"
    ) == [(date(2025, 6, 6), 3)]
    assert store.read(LATE_POSTINGS).isEmpty()


def test_file_pending_next_trigger_resets_quiet_period(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, {POSTINGS: [posting(1, "Acme")]})
    events = []
    store, inputs = trial(spark, input_dir)

    def record_batch(_state, batch_df, batch_id):
        events.extend(seq for (seq,) in collect_tuples(batch_df, "seq"))
        if batch_id == 0:
            append_input_file(input_dir, POSTINGS, [posting(2, "Globex")])

    tracker = BatchTracker()
    writer = build_store_writer(
        inputs.stream(POSTINGS), store, "noted", record_batch, deliveries=tracker
    )
    buffered_writer = BufferedStreamWriter(
        writer, lambda: events.append("release"), tracker
    )
    with running(
        spark, run_stream, buffered_writer, "2 seconds", timedelta(milliseconds=10)
    ) as wait_until:
        wait_until(lambda: "release" in events)
    assert events == [1, 2, "release"]


@pytest.mark.parametrize("job", [["runs"], ["scrapes", "--every", "1 minute"]])
def test_rejects_quiet_period_when_it_has_no_effect(job, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "stream",
                *job,
                "--input",
                "in",
                "--state",
                "state",
                "--quiet-minutes",
                "5",
            ]
        )
    assert "--quiet-minutes would have no effect" in capsys.readouterr().err
