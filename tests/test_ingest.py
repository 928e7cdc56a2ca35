"""Tests for ingesting landed files. All test data, including the malformed lines, is synthetic."""

import csv
import json

import pytest

from leadmill.plans import ingest
from leadmill.schemas import POSTINGS
from leadmill.sources.landed import REJECTED_LINES, CsvSet
from leadmill.sources.store import Store
from tests.scenario import posting
from tests.support import create_df, june_datetime, collect_dicts, collect_tuples

BASE_FIELDS = {"scraped_at": "2025-06-02T13:00:00.000001Z", "result_pos": 0}
EDGE_CASE_TEXTS = [
    'a, "b"',
    '"',
    '""',
    "two\nlines\r\n",
    "\r",
    " padded ",
    " ",
    "back\\",
    '\\"',
    "#x",
    "𠮷",
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "state")


def write_search_file(root, role, site, lines):
    partition_dir = root / f"search_role={role}" / f"site={site}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "results.json").write_text("\n".join(lines), encoding="utf-8")


def line(seq, **fields):
    return json.dumps({"seq": seq, **BASE_FIELDS, **fields})


def write_csv_source(source_dir, rows, line_separator="\n"):
    source_dir.mkdir()
    with open(source_dir / "results.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]), lineterminator=line_separator)
        writer.writeheader()
        writer.writerows(rows)
    return CsvSet(str(source_dir), list(rows[0]), line_separator)


def test_json_ingest_adds_partition_columns_and_quarantines_malformed_lines(
    store, tmp_path
):
    root = tmp_path / "landed"
    malformed_lines = [
        line(3)[:20],
        line("four"),
        '{"company": "Nameless"}',
        line(5) + " and more",
        f"[{line(6)}]",
    ]
    write_search_file(
        root, "data engineer", "indeed", [line(1, company=""), *malformed_lines]
    )
    write_search_file(root, "AI engineer", "007", [line(2, company=" two\nlines ")])
    (root / "search_role=data analyst" / "site=indeed").mkdir(parents=True)
    ingest.ingest_search_folders(store, str(root))

    scraped_at = june_datetime(2, 13, microseconds=1)
    assert collect_tuples(
        store.read(POSTINGS), "seq", "search_role", "site", "company", "scraped_at"
    ) == [
        (1, "data engineer", "indeed", "", scraped_at),
        (2, "AI engineer", "007", " two\nlines ", scraped_at),
    ]
    rejected_rows = collect_dicts(store.read(REJECTED_LINES))
    assert sorted(row["raw_text"] for row in rejected_rows) == sorted(malformed_lines)
    assert all(
        row["file"].endswith("site=indeed/results.json") for row in rejected_rows
    )


def test_reingesting_a_directory_replaces_its_rows(store, tmp_path):
    monday_dir = tmp_path / "monday"
    tuesday_dir = tmp_path / "tuesday"
    write_search_file(monday_dir, "data engineer", "indeed", [line(1), "{"])
    write_search_file(tuesday_dir, "data engineer", "indeed", [line(3)])
    for landing_dir in (monday_dir, tuesday_dir, tmp_path / "never landed"):
        ingest.ingest_search_folders(store, str(landing_dir))
    write_search_file(monday_dir, "data engineer", "indeed", [line(1), line(2)])
    ingest.ingest_search_folders(store, f"{monday_dir}/")
    assert collect_tuples(store.read(POSTINGS), "seq") == [(1,), (2,), (3,)]
    assert store.read(REJECTED_LINES).isEmpty()


def test_csv_ingest_unions_sources_by_name_and_preserves_text(store, tmp_path):
    title_rows = [
        {"seq": seq, **BASE_FIELDS, "title": text}
        for seq, text in enumerate([*EDGE_CASE_TEXTS, ""])
    ]
    company_rows = [
        {"company": "Acme", **BASE_FIELDS, "seq": seq} for seq in (100, "not a number")
    ]
    sources = [
        write_csv_source(tmp_path / "one", title_rows),
        write_csv_source(tmp_path / "other", company_rows, "\r\n"),
        CsvSet(str(tmp_path / "missing")),
    ]
    ingest.ingest_csv_sets(store, sources)
    expected = [(seq, text, None) for seq, text in enumerate([*EDGE_CASE_TEXTS, None])]
    assert collect_tuples(store.read(POSTINGS), "seq", "title", "company") == [
        *expected,
        (100, None, "Acme"),
    ]
    assert collect_tuples(store.read(REJECTED_LINES), "problem") == [("malformed",)]


def test_csv_ingest_fails_on_header_mismatch(store, tmp_path):
    source = write_csv_source(
        tmp_path / "one", [{"seq": 1, **BASE_FIELDS, "title": "x"}]
    )
    with pytest.raises(Exception, match="header does not conform"):
        ingest.ingest_csv_sets(
            store, [CsvSet(source.folder, [*source.columns[:-1], "company"])]
        )
    assert store.snapshot().version == 0
    with pytest.raises(ValueError, match="salary"):
        CsvSet(source.folder, [*source.columns, "salary"])


def test_postings_without_usable_company_name_are_quarantined_with_reason(spark, store):
    names = ["Acme", None, "\xa0", "Group Inc"]
    ingest.quarantine_nameless(
        store, create_df(spark, POSTINGS, map(posting, range(4), names))
    )
    assert collect_tuples(store.read(ingest.NAMELESS_POSTINGS), "seq", "reason") == [
        (1, "no_name"),
        (2, "no_name"),
        (3, "empty_key"),
    ]
