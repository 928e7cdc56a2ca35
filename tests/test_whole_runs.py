"""End-to-end tests that compare runs on full datasets with a SQL oracle applying the same stages in sequence."""

import pytest

from leadmill.operators import enrichment
from leadmill.plans import backfill
from leadmill.plans.lead_run import exported_leads, run_leads
from leadmill.queries import registry, runs, streams
from leadmill.queries.enrichment import outstanding_requests
from leadmill.queries.trial import trial
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    ENRICHMENT_REQUESTS,
    POSTINGS,
    RUN_COUNTERS,
    STATE_TABLES,
)
from tests.expected import SqlOracle
from tests.support import RUN_TIME, assert_same_rows

SENT_LEADS_SQL = """
    SELECT contact_id, company_id, batch_no, idx, coalesce(b.email, '') AS email,
        coalesce(b.first_name, '') AS first_name, coalesce(b.last_name, '') AS last_name,
        company_name, coalesce(b.title, '') AS job_title
    FROM export_batching b JOIN contacts ON id = contact_id
"""


@pytest.fixture(scope="module")
def usual_dir(data_root):
    return str(data_root / "sf0.01")


def build_oracle_after_one_run(data_dir):
    oracle = SqlOracle(data_dir)
    oracle.replace(
        **{f"old_{table.name}": f"FROM {table.name}" for table in STATE_TABLES}
    )
    oracle.run()
    return oracle


@pytest.fixture(scope="module")
def usual_run(usual_dir):
    return build_oracle_after_one_run(usual_dir)


def assert_same_state(store, oracle):
    for table in STATE_TABLES:
        assert_same_rows(store.read(table), oracle.table(f"FROM {table.name}"))


def test_run_on_edge_case_data_produces_expected_state(spark, awkward_dir):
    store, inputs = trial(spark, awkward_dir)
    run_id = run_leads(store, inputs, inputs.read(POSTINGS), RUN_TIME)
    oracle = build_oracle_after_one_run(awkward_dir)
    assert_same_state(store, oracle)
    assert_same_rows(
        exported_leads(store.snapshot(), run_id), oracle.table(SENT_LEADS_SQL)
    )


def test_exported_leads(spark, usual_dir, usual_run):
    assert_same_rows(runs.lead_run(spark, usual_dir), usual_run.table(SENT_LEADS_SQL))


def test_audit_log(spark, usual_dir, usual_run):
    assert_same_rows(runs.run_audit(spark, usual_dir), usual_run.table("FROM runs"))


def test_run_totals_match_audit_counters(spark, usual_dir, usual_run):
    expected = usual_run.table(
        f"SELECT {', '.join(RUN_COUNTERS)} FROM runs ORDER BY id DESC LIMIT 1"
    )
    assert_same_rows(runs.run_totals(spark, usual_dir), expected)


def test_change_feed_lists_inserts_and_updates_from_full_run(
    spark, usual_dir, usual_run
):
    changed_columns_sql = ", ".join(
        f"CASE WHEN o.{column} IS DISTINCT FROM n.{column} THEN '{column}' END"
        for column in COMPANIES.columns[1:]
    )
    expected = usual_run.table(
        f"""SELECT id AS company_id, if(o.id IS NULL, 'insert', 'update') AS change_type,
            list_sort(list_distinct([{changed_columns_sql}])) AS changed_columns,
            o.passed_lookup AS old_verdict, n.passed_lookup AS new_verdict,
            o.domain AS old_domain, n.domain AS new_domain
        FROM companies n LEFT JOIN old_companies o USING (id) WHERE len(changed_columns) > 0"""
    )
    assert_same_rows(registry.registry_change_feed(spark, usual_dir), expected)


def test_restart_matches_single_run_with_extra_audit_row(spark, usual_dir, usual_run):
    summary_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM old_{name}) AS rows_before,
            count(*) + {extra_rows} AS rows_after,
            (SELECT count(*) FROM (FROM old_{name} EXCEPT FROM {name})) AS rows_changed,
            max(id) + {extra_rows} AS max_id FROM {name}"""
        for name, extra_rows in [
            ("companies", 0),
            ("jobs", 0),
            ("contacts", 0),
            ("runs", 1),
        ]
    )
    assert_same_rows(
        runs.lead_run_restart(spark, usual_dir), usual_run.table(summary_sql)
    )


def test_first_run_populates_empty_state_tables(spark, usual_dir):
    oracle = SqlOracle(usual_dir)
    tables_to_truncate = ("companies", "jobs", "contacts", "runs", "export_manifest")
    oracle.replace(**{name: f"FROM {name} LIMIT 0" for name in tables_to_truncate})
    oracle.run()
    expected = oracle.table(
        """SELECT c.id, name, normalized_key, passed_lookup, rejection_reason, domain, outcome,
            p.id AS contact_id, p.email, (p.id - 1) // 1000 AS batch_no
        FROM companies c
        LEFT JOIN contact_discovery_outcomes o ON o.company_id = c.id
        LEFT JOIN contacts p ON p.company_id = c.id"""
    )
    assert_same_rows(runs.lead_run_first(spark, usual_dir), expected)


def test_backfill_carries_state_across_days(spark, awkward_dir):
    oracle = SqlOracle(awkward_dir)
    export_counts = oracle.run_each_day()
    store, inputs = trial(spark, awkward_dir)
    assert backfill.backfill(store, inputs, inputs.read(POSTINGS)) == list(
        export_counts
    )
    assert_same_state(store, oracle)
    expected = oracle.table(
        f"""SELECT started_at::DATE AS scrape_day, id AS run_id, {", ".join(RUN_COUNTERS)},
            {list(export_counts.values())}[row_number() OVER (ORDER BY id)] AS leads_exported
        FROM (FROM runs ORDER BY id DESC LIMIT {len(export_counts)})"""
    )
    assert_same_rows(backfill.daily_runs(store.snapshot()), expected)


def test_streaming_final_state_matches_daily_batch_runs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    oracle = SqlOracle(data_dir)
    oracle.run_each_day()
    expected = oracle.table(
        """SELECT *, (SELECT count(*) FROM jobs WHERE company_id = c.id) AS job_rows,
            (SELECT count(*) FROM contacts WHERE company_id = c.id) AS contact_rows
        FROM companies c"""
    )
    assert_same_rows(streams.lead_run_stream(spark, data_dir), expected)


def test_incremental_runs_process_each_posting_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    oracle = SqlOracle(data_dir)
    null_columns = "NULL::INT8 AS run_id, NULL::INT8 AS company_id, NULL::TEXT AS status, NULL::INT8 AS job_id"
    oracle.replace(
        waiting="FROM postings",
        traced=f"SELECT seq, {null_columns} FROM postings LIMIT 0",
    )
    for run_time in runs.TRIAL_SCHEDULE:
        is_due = f"scraped_at <= TIMESTAMPTZ '{run_time}'"
        oracle.replace(
            postings=f"FROM waiting WHERE {is_due}",
            waiting=f"FROM waiting WHERE NOT {is_due}",
        )
        oracle.compute("company_resolution")
        oracle.replace(traced="""FROM traced UNION ALL
            SELECT seq, (SELECT max(id) + 1 FROM runs), company_id, status, job_id FROM postings LEFT JOIN (
                SELECT *, (SELECT max(id) FROM jobs) + row_number() OVER (ORDER BY seq) AS job_id
                FROM company_resolution) USING (seq)""")
        oracle.run(run_time)
    expected = oracle.table(
        f"FROM traced UNION ALL SELECT seq, {null_columns} FROM waiting"
    )
    assert_same_rows(runs.lead_run_incremental(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["usual", "awkward"])
def test_run_after_purge_does_not_reuse_ids_and_late_acks_update_only_existing_rows(
    spark, data_root, awkward_dir, tables
):
    data_dir = str(data_root / "sf0.001") if tables == "usual" else awkward_dir
    oracle = SqlOracle(data_dir)
    purge_start = f"TIMESTAMPTZ '{registry.PURGE_START}'"
    oracle.replace(
        purged=f"""SELECT id FROM companies WHERE first_seen_at >= {purge_start}
            OR id IN (SELECT company_id FROM jobs WHERE run_timestamp >= {purge_start})
            OR id IN (SELECT company_id FROM contacts WHERE created_at >= {purge_start})""",
        late_acks="FROM export_acks",
        export_acks="FROM export_acks LIMIT 0",
    )
    table_specs = [("companies", "id", "normalized_key"), ("jobs", "company_id", "url")]
    table_specs.append(("contacts", "company_id", "email"))
    # A sentinel row at max(id) + 1 makes the oracle's new IDs exactly one too high, whichever rows are purged.
    for name, company_col, _ in table_specs:
        remaining_sql = f"FROM {name} WHERE {company_col} NOT IN (FROM purged) UNION ALL BY NAME FROM inert_{name}"
        oracle.replace(
            **{
                f"inert_{name}": f"SELECT max(id) + 1 AS id FROM {name}",
                name: remaining_sql,
            }
        )
    oracle.run()
    oracle.replace(export_acks="FROM late_acks")
    oracle.compute("contact_mark_synced")

    def is_new(column, table_name):
        return f"(t.{column} > (FROM inert_{table_name}))"

    expected_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, id - {is_new("id", name)}::INT AS row_id,
            t.{company_col} - ({is_new("id", name)} AND {is_new(company_col, "companies")})::INT AS company_id,
            {value_col} AS row_value, {is_new("id", name)} AS is_new,
            if({name == "contacts"} AND NOT {is_new("id", name)}, m.external_lead_id, NULL) external_lead_id
        FROM {name} t ANTI JOIN inert_{name} USING (id) LEFT JOIN contact_mark_synced m USING (id)"""
        for name, company_col, value_col in table_specs
    )
    assert_same_rows(
        registry.company_purge_and_resume(spark, data_dir), oracle.table(expected_sql)
    )


def test_outstanding_requests_match_requests_pending_after_run(spark, usual_dir):
    oracle = SqlOracle(usual_dir)
    oracle.compute("company_enrichment")
    oracle.replace(asked="FROM enrichment_join", companies="FROM company_enrichment")
    oracle.compute("contact_discovery_outcomes")
    expected = oracle.table(
        """SELECT * EXCLUDE (company_id), count(*) AS waiting_companies, min(company_id) AS first_company_id
        FROM (
            SELECT 'enrichment' AS service, 'company_key' AS request_type, request_key AS request_value,
                name, lookup_status = 'failed' AS is_retry, company_id
            FROM asked WHERE lookup_status <> 'judged'
            UNION ALL SELECT 'finder', lookup_type, lookup_value, NULL, false, company_id
            FROM contact_discovery_outcomes NATURAL JOIN contact_request_build
            WHERE outcome = 'awaiting_finder'
            UNION ALL SELECT 'verifier', 'email', email, NULL, false, company_id
            FROM contact_discovery_outcomes WHERE outcome = 'awaiting_verifier')
        GROUP BY ALL"""
    )
    assert_same_rows(outstanding_requests(spark, usual_dir), expected)


def test_small_run_parses_only_requested_responses_and_writes_only_changed_rows(
    spark, data_root, monkeypatch
):
    store, inputs = trial(spark, str(data_root / "sf0.1"))
    before = store.snapshot()
    parsed_rows = []
    original_records = enrichment._records
    monkeypatch.setattr(
        enrichment,
        "_records",
        lambda responses_df: parsed_rows.extend(responses_df.collect())
        or original_records(responses_df),
    )
    run_leads(store, inputs, inputs.read(POSTINGS).orderBy("seq").limit(10), RUN_TIME)
    after = store.snapshot()

    queued_keys = {row.request_key for row in after.read(ENRICHMENT_REQUESTS).collect()}
    assert (
        0
        < len(parsed_rows)
        == len({row.request_key for row in parsed_rows} & queued_keys)
    )
    for table in (COMPANIES, CONTACTS):
        new_paths = {*after.live_folders()} - {*before.live_folders()}
        written_df = spark.read.parquet(
            *(path for path in new_paths if f"/{table.name}/" in path)
        )
        assert_same_rows(written_df, after.read(table).exceptAll(before.read(table)))
