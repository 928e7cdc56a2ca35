import json

import pyarrow.parquet as pq
import pytest

from leadmill.cli import main
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    EXPORT_ACKS,
    EXPORT_PAYLOADS,
    JOBS,
    POSTINGS,
    RUNS,
)
from leadmill.sources.store import Store
from tests import scenario
from tests.support import (
    june_datetime,
    append_input_file,
    collect_tuples,
    write_input_tables,
)


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_daily_workflow_end_to_end(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in", scenario.TABLES)
    state_args = ("--state", tmp_path / "state")
    job_args = ("--input", input_dir, *state_args, "--output", tmp_path / "out")
    store = Store(spark, tmp_path / "state")

    run_args = ("run", "--all-postings", "--run-time", "2025-06-02")
    assert (
        run_cli(*run_args, *job_args, "--max-employees", 20, "--campaign-id", "c9") == 0
    )
    assert collect_tuples(store.read(RUNS), "id", "finished_at", "contacts_found") == [
        (1, june_datetime(2), 1)
    ]
    assert (
        json.loads(store.read(EXPORT_PAYLOADS).first().payload)["campaign_id"] == "c9"
    )

    append_input_file(input_dir, EXPORT_ACKS, [scenario.make_ack(1, 0, (0, "L1"))])
    run_cli("stream", "acks", *job_args)
    assert collect_tuples(store.read(CONTACTS), "email", "external_lead_id") == [
        ("bo@globex.example", "L1")
    ]

    run_cli("delete", *state_args, "--where", "passed_lookup = 'no'")
    run_cli("step", "compact-history", *job_args)
    assert collect_tuples(store.read(JOBS), "company_id") == [(2,), (4,), (5,)]
    assert run_cli("check", *state_args) == 0


def test_fresh_install_requires_only_landed_postings(spark, tmp_path):
    partition_dir = tmp_path / "landed" / "search_role=data engineer" / "site=linkedin"
    partition_dir.mkdir(parents=True)
    (partition_dir / "results.json").write_text(
        json.dumps(scenario.posting(1, "Acme"), default=str)
    )
    state_args = ("--state", tmp_path / "state")
    run_cli("ingest", tmp_path / "landed", *state_args)
    run_cli(
        "backfill", "--ingested", "--input", tmp_path / "no replies yet", *state_args
    )
    assert collect_tuples(
        Store(spark, tmp_path / "state").read(COMPANIES), "id", "name"
    ) == [(1, "Acme")]


def test_daily_runs_do_not_duplicate_postings(spark, tmp_path):
    partition_dir = tmp_path / "landed" / "search_role=data engineer" / "site=linkedin"
    partition_dir.mkdir(parents=True)
    state_args = ("--state", tmp_path / "state")
    for day in (2, 3):
        (partition_dir / f"{day}.json").write_text(
            json.dumps(scenario.posting(day, "Acme", day), default=str)
        )
        run_cli("ingest", tmp_path / "landed", *state_args)
        run_cli(
            "run",
            "--ingested",
            "--run-time",
            f"2025-06-0{day}T23:00",
            "--input",
            tmp_path / "in",
            *state_args,
        )
    urls = collect_tuples(Store(spark, tmp_path / "state").read(JOBS), "url")
    assert urls == [("https://board.example/2",), ("https://board.example/3",)]


@pytest.mark.parametrize(
    "words",
    [
        ("backfill", "--results-per-search", 5),
        ("stream", "runs", "--results-per-search", 5),
        ("stream", "acks", "--max-employees", 5),
        ("run", "--results-per-search", 5),
        ("step", "compact-history", "--run-time", "2025-06-02"),
        ("export", "--run-id", 1, "--match-threshold", 80),
    ],
)
def test_rejects_inapplicable_options(tmp_path, words):
    with pytest.raises(SystemExit, match="2"):
        run_cli(*words, "--input", tmp_path, "--state", tmp_path)
    assert not list(tmp_path.iterdir())


def test_check_fails_on_missing_or_invalid_state(spark, tmp_path, awkward_dir, capsys):
    with pytest.raises(SystemExit, match="no state"):
        run_cli("check", "--state", tmp_path)
    run_cli("init", "--state", tmp_path, "--seed", awkward_dir)
    assert run_cli("check", "--state", tmp_path) == 1
    assert "jobs foreign_key" in capsys.readouterr().out
    run_cli("status", "--state", tmp_path)
    assert f"{awkward_dir}/jobs.parquet" in capsys.readouterr().out


def test_query_writes_result_without_overwriting_existing_output(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in", scenario.TABLES)
    query_args = (
        "query",
        "normalize_company_names",
        "--input",
        input_dir,
        "--output",
        tmp_path / "result",
    )
    run_cli(*query_args)
    assert pq.read_table(tmp_path / "result").num_rows == len(scenario.TABLES[POSTINGS])
    with pytest.raises(Exception, match="already exists"):
        run_cli(*query_args)


@pytest.mark.parametrize("command", ["step", "stream", "query"])
def test_help_describes_every_choice(command, capsys):
    with pytest.raises(SystemExit):
        run_cli(command, "--help")
    assert capsys.readouterr().out.count(": ") > 7
