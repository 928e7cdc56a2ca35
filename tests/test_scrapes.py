"""Test that a polling stream processes a scrape once it is complete, without waiting for the next one."""

from contextlib import contextmanager
from datetime import date

from leadmill.cli import main
from leadmill.plans.backfill import backfill, daily_runs
from leadmill.queries.trial import trial
from leadmill.schemas import LATE_POSTINGS, POSTINGS, SCRAPE_ENDS
from leadmill.streaming.scrapes import (
    HELD_POSTINGS,
    open_scrapes,
    run_completed_scrapes,
)
from tests.scenario import posting
from tests.support import append_input_file, collect_tuples, write_input_tables

THURSDAY, FRIDAY, MONDAY = (date(2025, 6, day) for day in (5, 6, 9))


@contextmanager
def polling(store, inputs):
    writer = run_completed_scrapes(
        store, inputs, inputs.stream(POSTINGS), inputs.stream(SCRAPE_ENDS)
    )
    query = writer.trigger(processingTime="100 milliseconds").start()
    try:
        yield query.processAllAvailable
    finally:
        query.stop()


def make_scrape_end(day, count):
    return {"scrape_day": day, "posting_count": count}


def test_processes_each_scrape_once_on_completion(spark, tmp_path, capsys):
    friday_postings = [
        posting(seq, name, day=6)
        for seq, name in enumerate(["Acme", "Globex", "Initech"], 11)
    ]
    input_dir = write_input_tables(
        tmp_path, {POSTINGS: [posting(1, None, day=5), *friday_postings[:2] * 2]}
    )
    store, inputs = trial(spark, input_dir)

    def get_progress():
        snapshot = store.snapshot()
        pending_counts = {
            day: (scrape.arrived, scrape.announced)
            for day, scrape in open_scrapes(snapshot).items()
        }
        return (
            collect_tuples(
                daily_runs(snapshot), "run_id", "scrape_day", "jobs_scraped"
            ),
            pending_counts,
        )

    with polling(store, inputs) as process_all_available:
        process_all_available()
        append_input_file(
            input_dir,
            SCRAPE_ENDS,
            [
                make_scrape_end(FRIDAY, 3),
                make_scrape_end(FRIDAY, 2),
                make_scrape_end(MONDAY, 0),
                make_scrape_end(None, 1),
            ],
        )
        append_input_file(input_dir, POSTINGS, friday_postings[:1])
        process_all_available()
    assert get_progress() == ([], {"2025-06-05": (1, None), "2025-06-06": (2, 3)})
    main(["status", "--state", store.root])
    assert "holding 2025-06-06: 2 postings, 3 announced" in capsys.readouterr().out

    with polling(store, inputs) as process_all_available:
        append_input_file(input_dir, POSTINGS, friday_postings)
        process_all_available()
        assert get_progress() == ([(1, FRIDAY, 3)], {"2025-06-05": (1, None)})

    append_input_file(
        input_dir,
        SCRAPE_ENDS,
        [make_scrape_end(THURSDAY, 1), make_scrape_end(FRIDAY, 3)],
    )
    append_input_file(
        input_dir, POSTINGS, [*friday_postings, posting(9, "Latecomer", day=6)]
    )
    main(["stream", "scrapes", "--input", input_dir, "--state", store.root])
    assert get_progress() == ([(1, FRIDAY, 3), (2, THURSDAY, 0)], {})
    assert collect_tuples(store.read(LATE_POSTINGS), "seq") == [(9,)]
    assert not store.snapshot().folders(HELD_POSTINGS)


def test_duplicate_end_marker_does_not_reread_completed_scrape(
    spark, tmp_path, monkeypatch
):
    # Synthetic data. Thursday's postings stay buffered because they share a part with Friday's pending ones.
    postings = [
        posting(1, None, day=5),
        posting(2, None, day=6),
        posting(3, None, scraped_at=None),
    ]
    input_dir = write_input_tables(tmp_path, {POSTINGS: postings * 2})
    backfilled_seqs = []
    store, inputs = trial(spark, input_dir)

    def spy_backfill(*args):
        backfilled_seqs.append([seq for (seq,) in collect_tuples(args[2], "seq")])
        return backfill(*args)

    monkeypatch.setattr("leadmill.streaming.scrapes.backfill", spy_backfill)
    with polling(store, inputs) as process_all_available:
        for days in ([THURSDAY], [THURSDAY], [THURSDAY, FRIDAY]):
            append_input_file(
                input_dir, SCRAPE_ENDS, [make_scrape_end(day, 1) for day in days]
            )
            process_all_available()
    assert backfilled_seqs == [[1], [2]]
    assert collect_tuples(daily_runs(store.snapshot()), "run_id", "scrape_day") == [
        (1, THURSDAY),
        (2, FRIDAY),
    ]
    assert store.read(LATE_POSTINGS).isEmpty() and not open_scrapes(store.snapshot())
