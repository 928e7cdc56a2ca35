"""Tests for operator behaviour not covered by the reference SQL comparisons."""

from random import Random

import pytest

from leadmill.operators import contacts, integrity
from leadmill.operators.domains import Blocklist, clean_domains
from leadmill.operators.numbering import assign_ids, number_rows
from leadmill.operators.postings import blank_to_null
from leadmill.operators.relational import skew_join, union_all
from leadmill.schemas import CONTACTS, STATE_TABLES
from leadmill.sources.inputs import Inputs
from tests.scenario import company, make_contact
from tests.support import (
    columns,
    configured,
    create_df,
    june_datetime,
    get_physical_plan,
    collect_tuples,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_contiguous_across_partitions_with_skewed_leading_key(spark):
    ids = Random(0).sample(range(10**12), 3000)
    keys = [
        (0 if position % 2 else value % 7, value) for position, value in enumerate(ids)
    ]
    df = columns(spark, day=[day for day, _ in keys], id=ids)
    with configured(spark, NO_COALESCE_CONFIG):
        numbered_df = number_rows(df, ["day", "id"], "n", start=2**40)
    assert len(numbered_df.inputFiles()) == 8
    assert collect_tuples(numbered_df, "n", "day", "id") == [
        (n, *key) for n, key in enumerate(sorted(keys), 2**40)
    ]


def test_assigns_ids_only_to_rows_matching_condition(spark):
    df = columns(spark, seq=[4, 3, 2, 1], new=[True, None, True, False])
    with configured(spark, NO_COALESCE_CONFIG):
        numbered_df = assign_ids(df, ["seq"], 10, where="new")
    assert collect_tuples(numbered_df, "seq", "id") == [
        (1, None),
        (2, 11),
        (3, None),
        (4, 12),
    ]


def test_skew_join_splits_hot_key_when_lookup_is_aggregated(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = (
        spark.range(90_000)
        .selectExpr("shiftright(id, 1) AS key")
        .groupBy("key")
        .count()
    )
    scaled_down_skew_config = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, scaled_down_skew_config):
        baseline_df = skewed_df.join(lookup_df, "key", "left")
        skew_join_df = skew_join(skewed_df, lookup_df, ["key"])
        assert sorted(skew_join_df.collect()) == sorted(baseline_df.collect())
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert "skew=true" not in get_physical_plan(baseline_df)


def test_union_all_aligns_columns_by_name_and_keeps_duplicates(spark):
    left_df = columns(spark, a=[1, 1], b=["x", "x"])
    right_df = columns(spark, c=[True], a=[2])
    expected = [(1, "x", None), (1, "x", None), (2, None, True)]
    assert collect_tuples(union_all([left_df, right_df]), "a", "b", "c") == expected


def test_blank_to_null(spark):
    df = columns(
        spark, n=[0, 1, 2], text=["", " ", None], real=[float("nan"), 1.5, None]
    )
    cleaned_df = blank_to_null(df, df.columns)
    assert collect_tuples(cleaned_df, *df.columns) == [
        ("0", None, None),
        ("1", " ", "1.5"),
        ("2", None, None),
    ]


@pytest.mark.parametrize("inline_limit", [1, 1000], ids=["joined", "inlined"])
def test_clean_domains(spark, inline_limit):
    cases = [
        (" Acme.Example\n", "ok", "acme.example"),
        ("www.acme.example", "ok", "www.acme.example"),
        ("notboard.example", "ok", "notboard.example"),
        ("https://board.example", "ok", "https://board.example"),
        ("Board.example", "blocked", None),
        ("eu.jobs.board.example", "blocked", None),
        ("a b.example", "has_space", None),
        ("localhost", "no_dot", None),
        ("\t", "empty", None),
        (None, "empty", None),
    ]
    blocked_df = columns(spark, domain=["board.example", "jobs.board.example", None])
    df = columns(spark, n=range(len(cases)), raw=[case[0] for case in cases])
    cleaned_df = clean_domains(df, "raw", Blocklist(blocked_df, inline_limit))
    assert [
        row[1:]
        for row in collect_tuples(cleaned_df, "n", "raw", "domain_status", "domain")
    ] == cases


def test_blocklist_defaults_to_known_job_boards(spark, tmp_path):
    df = columns(spark, raw=["acme.example", "jobs.lever.co"])
    cleaned_df = clean_domains(df, "raw", Inputs(spark, tmp_path).blocklist)
    assert [row.domain for row in cleaned_df.collect()] == ["acme.example", None]


def test_emails_conflict_only_on_exact_match(spark):
    existing_df = create_df(
        spark, CONTACTS, [make_contact(5, 1, "a@x.example"), make_contact(6, 1, None)]
    )
    emails = ["a@x.example", "A@x.example", "A@x.example", None, None]
    incoming_df = contacts.flag_duplicates(
        columns(spark, n=range(5), company_id=[1] * 5, email=emails), ["n"]
    )
    planned_df = contacts.plan_inserts(
        existing_df, incoming_df, ["n"], wanted="NOT repeated"
    )
    assert collect_tuples(planned_df, "n", "contact_id") == [
        (0, None),
        (1, 7),
        (2, None),
        (3, 8),
        (4, 9),
    ]


def create_state_dfs(spark, **rows_by_table):
    return {
        table: create_df(spark, table, rows_by_table.get(table.name, []))
        for table in STATE_TABLES
    }


def test_reports_primary_key_and_not_null_violations(spark):
    state = create_state_dfs(
        spark,
        companies=[
            company(1, "A"),
            company(1, "B"),
            company(2, "C", first_seen_at=None),
        ],
        jobs=[
            {"id": 1, "company_id": 1, "run_timestamp": june_datetime(1)},
            {"id": 2, "run_timestamp": june_datetime(1)},
        ],
        runs=[{"id": 7}],
    )
    violations = integrity.integrity_violations(state).collect()
    assert sorted(map(tuple, violations)) == [
        ("companies", 1, "primary_key"),
        ("companies", 2, "not_null"),
        ("jobs", 2, "not_null"),
        ("runs", 7, "not_null"),
    ]


def test_existing_violations_are_tolerated_unless_they_increase(spark):
    companies = [company(1, "A", "Yes")]
    contact_rows = [
        make_contact(1, 1, "a@x.example"),
        make_contact(2, 1, "a@x.example"),
        make_contact(3, 9, None),
    ]
    before = create_state_dfs(spark, companies=companies, contacts=contact_rows)
    valid_after = create_state_dfs(
        spark,
        companies=companies,
        contacts=[*contact_rows, make_contact(4, 1, "b@x.example")],
    )
    assert integrity.find_new_violations(before, valid_after).isEmpty()

    invalid_rows = [make_contact(4, 1, "a@x.example"), make_contact(5, 9, None)]
    invalid_after = create_state_dfs(
        spark, companies=companies, contacts=contact_rows + invalid_rows
    )
    assert collect_tuples(
        integrity.find_new_violations(before, invalid_after),
        "kind",
        "number",
        "before",
        "after",
    ) == [
        ("companies.id", 9, 1, 2),
        ("contacts.email", 1, 2, 3),
    ]
