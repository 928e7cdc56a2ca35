"""Every query with a reference SQL implementation must return exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from leadmill.queries import catalogue, sql
from leadmill.scratch import materialize
from tests.expected import SqlOracle
from tests.support import (
    INPUT_TABLES,
    assert_only_equi_joins,
    assert_same_rows,
    checking_written_plans,
    write_input_tables,
)

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name in sql.names() if name in QUERIES]

# Expected row counts for queries that return rows even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "classification_summary": 1,
    "lead_funnel_by_search": 1,
    "lead_run_restart": 4,
    "match_threshold_sweep": 4,
    "run_audit": 1,
    "run_totals": 1,
}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory):
    empty_dir = write_input_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "usual": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def expected(folders):
    return {dataset: SqlOracle(input_dir) for dataset, input_dir in folders.items()}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """A result future for each selected case. Small queries mostly wait, so they run concurrently."""

    def run_query(dataset, name):
        result_df = QUERIES[name](spark, folders[dataset])
        assert_only_equi_joins(result_df)
        return result_df.toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    with checking_written_plans():
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["usual", "awkward"])
def test_query_matches_reference_sql(outcomes, expected, tables, name):
    actual = outcomes[tables, name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, expected[tables].query(name))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(outcomes, tables, name):
    actual = outcomes[tables, name].result()
    assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_build_statement_includes_all_dependencies(awkward_dir):
    db = duckdb.connect()
    for table in INPUT_TABLES:
        db.execute(
            f"CREATE VIEW {table.name} AS FROM '{awkward_dir}/{table.name}.parquet/*.parquet'"
        )
    actual = db.sql(sql.build_statement("company_enrichment")).to_arrow_table()
    assert_same_rows(actual, SqlOracle(awkward_dir).query("company_enrichment"))


def test_detects_cross_join_in_materialized_step(spark):
    with checking_written_plans(), pytest.raises(
        AssertionError, match="NestedLoop|Cartesian"
    ):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")
