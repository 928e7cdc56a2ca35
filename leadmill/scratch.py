"""Intermediate results, materialized as tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer accurate size statistics for join planning.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadmill.sources.files import ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark's default codec relies on long repeated sequences, which are rare in names, addresses and URLs.
COMPRESSION = "zstd"

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_compression: ContextVar[str | None] = ContextVar("compression", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up with the enclosing scope or, without one, at application exit."""
    return f"{_scope_dir.get() or get_application_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, compact: bool = False) -> Iterator[None]:
    """Delete everything materialized in the block on exit, so long jobs don't fill the disk.

    A ``compact`` scope and its nested scopes use stronger compression: smaller tables, slower writes.
    """
    directory = ManagedDirectory(spark, get_application_dir(spark), "scope")
    dir_token = _scope_dir.set(directory.path)
    compression_token = _compression.set(COMPRESSION if compact else _compression.get())
    try:
        yield
    finally:
        _compression.reset(compression_token)
        _scope_dir.reset(dir_token)
        directory.discard()


def materialize(
    rows: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, in the session ``spark`` if given."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=_compression.get()
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path, compression=_compression.get())
    return spark.read.schema(df.schema).parquet(path)


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's directory under the checkpoint root. It is deleted on exit."""
    root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_dirs:
        directory = ManagedDirectory(spark, root, "leadmill")
        directory.discard_at_exit()
        _application_dirs[cache_key] = directory.path
    return _application_dirs[cache_key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )
