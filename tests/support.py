"""Test helpers for building small tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from leadmill import schemas

RUN_TIME = datetime(2025, 6, 9, tzinfo=UTC)

# Disable automatic broadcast joins so small test tables are joined like large ones.
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

INPUT_TABLES = (
    schemas.POSTINGS,
    *schemas.STATE_TABLES,
    schemas.ENRICHMENT_RESPONSES,
    schemas.FINDER_RESPONSES,
    schemas.VERIFICATIONS,
    schemas.EXPORT_MANIFEST,
    schemas.EXPORT_ACKS,
    schemas.KNOWN_EMAILS,
    schemas.BLOCKED_DOMAINS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<struct<type:string,text:string>>": pa.list_(
        pa.struct({"type": pa.string(), "text": pa.string()})
    ),
    "array<struct<index:int,id:string>>": pa.list_(
        pa.struct({"index": pa.int32(), "id": pa.string()})
    ),
}


def june_datetime(day, hour=0, **offset):
    return datetime(2025, 6, day, tzinfo=UTC) + timedelta(hours=hour, **offset)


def create_arrow_table(table, rows):
    """Build an Arrow table from row dicts, filling omitted columns with null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows))


def columns(spark, **values):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(values))


def append_input_file(input_dir, table, rows):
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(input_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(create_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_input_tables(input_dir, rows_by_table):
    """Write every input table and return the directory path. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        append_input_file(input_dir, table, rows_by_table.get(table, []))
    return str(input_dir)


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *column_names):
    """Collect the given columns as tuples, sorted by the first column."""
    rows = [tuple(row[name] for name in column_names) for row in collect_dicts(df)]
    return sorted(rows, key=lambda row: row[0])


def assert_same_rows(actual, expected):
    """Assert that both tables have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"\nunexpected: {extra}\nmissing:    {missing}"


def _normalize_value(value):
    if isinstance(value, dict):
        if "payload" in value:
            value = {
                **value,
                "payload": json.dumps(json.loads(value["payload"]), sort_keys=True),
            }
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value:.9f}" if isinstance(value, float) else value


@contextmanager
def configured(spark, settings):
    """Override Spark session config inside the block and restore it on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def shuffling_at_most(spark, limit):
    """Disable automatic broadcast joins and assert that the block writes 1 to ``limit`` shuffle bytes."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        with configured(spark, NO_BROADCAST_CONFIG):
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    shuffle_bytes = sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    )
    assert (
        0 < shuffle_bytes <= limit
    ), f"{shuffle_bytes} bytes were shuffled, and {limit} are allowed"


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the plan that actually ran."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_only_equi_joins(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan, plan


@contextmanager
def checking_written_plans():
    """Fail on a cross join in any table written in the block, not only in the final result."""

    def with_plan_check(write):
        return lambda writer, *args, **options: (
            assert_only_equi_joins(writer._df) or write(writer, *args, **options)
        )

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield
