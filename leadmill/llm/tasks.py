"""Helpers for running Arrow functions on executors and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from io import BytesIO
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.arrays import run_start_mask, iter_bounded_slices
from leadmill.parallel import repartition_if_small
from leadmill.scratch import get_application_dir, materialize_with_cleanup
from leadmill.sources.files import HadoopFileSystem

Batches = Iterable[pa.RecordBatch]

_LOW_FOOTPRINT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make leadmill importable on all current and future executors of this application.

    Does nothing if the package was loaded from an archive, since ``--py-files`` has already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{get_application_dir(spark)}/{package_dir.name}-{sc.applicationId}.zip"
    HadoopFileSystem(spark, path).publish(path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_texts(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but slice batches to bound the amount of ``text`` data in each."""

    def apply_to_slices(batches: Batches) -> Batches:
        return function(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_bounded_slices(batch["text"])
        )

    return map_partitions(repartition_if_small(rows), apply_to_slices, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to bounded slices of a text column."""
    ship_library(spark)

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in iter_bounded_slices(texts)]
        )

    # Prevent the optimizer from inlining the UDF into a downstream filter, which would evaluate it twice.
    return apply_to_slices.asNondeterministic()


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[Iterator[pa.RecordBatch]], Batches],
    schema: str,
    order: Sequence[str | Column] = (),
    most_tasks: int | None = None,
) -> DataFrame:
    """Group by the integer column ``key`` and stream each group, sorted by ``order``, through ``function``.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. Pass ``most_tasks``
    when groups are expensive to process relative to their size, so that adaptive query execution
    does not coalesce their partitions.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(keys)), len(keys)]
            ):
                yield keys[start], batch[start:stop]

    def apply_to_groups(batches: Batches) -> Batches:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from function(batch for _, batch in group)

    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        rows.repartition(min(most_tasks, shuffle_partitions), key)
        if most_tasks
        else rows.repartition(key)
    )
    return map_partitions(
        partitioned.sortWithinPartitions(key, *order), apply_to_groups, schema
    )


def combine_batches(batches: Batches) -> pa.RecordBatch:
    """Concatenate batches into a single record batch. Their total size must be bounded."""
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def sample_by_min_hash(rows: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` rows with the lowest hash in ``draw``, sorting only that column."""
    cutoff = (
        rows.select("draw")
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return rows.filter(F.col("draw") <= F.lit(cutoff))


def as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a bigint column as a uint64 NumPy array."""
    return column.to_numpy().view(np.uint64)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable small Arrow batches, eager shuffle file cleanup and forced skew join optimization."""
    original_conf = {
        setting: spark.conf.get(setting) for setting in _LOW_FOOTPRINT_CONF
    }
    for setting, value in _LOW_FOOTPRINT_CONF.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in original_conf.items():
            spark.conf.set(setting, value)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` in the shared directory and clean up its intermediate files."""
    with frugal(spark):
        return materialize_with_cleanup(spark, build, label)
