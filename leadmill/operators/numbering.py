"""Assign consecutive row numbers and ids without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators.relational import union_all
from leadmill.parallel import exceeds_broadcast_threshold
from leadmill.scratch import materialize

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add row numbers as ``output_col``, counting from ``start`` by ``order``, which must have no ties.

    Rows are range-partitioned, sorted and materialized with their offset in the partition, so the
    numbers are stable across reads. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partition_id_expr = f"int(shiftright(_slot, {_ROW_OFFSET_BITS}))"
    materialized = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _slot"), "numbered"
    )
    if len(materialized.inputFiles()) > 1:
        partition_sizes = dict(
            materialized.groupBy(F.expr(partition_id_expr)).count().collect()
        )
        preceding_sizes = (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        )
        partition_starts = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
        )
        start_expr = f"array({partition_starts})[{partition_id_expr}]"
    else:
        start_expr = f"{start}L"
    row_offset_expr = f"(_slot & {2**_ROW_OFFSET_BITS - 1})"
    return materialized.selectExpr(
        "* EXCEPT (_slot)", f"{start_expr} + {row_offset_expr} AS `{output_col}`"
    )


def get_max_id(df: DataFrame, default: int = 0) -> int:
    """Return the maximum ``id`` in ``df``, or ``default`` if it is empty."""
    return df.select(F.coalesce(F.max("id"), F.lit(default))).first()[0]


def assign_ids(
    df: DataFrame,
    order: Sequence[str],
    last_id: int,
    id_col: str = "id",
    where: str | None = None,
) -> DataFrame:
    """Assign consecutive ids by ``order``, starting at ``last_id + 1``.

    If ``where`` is given, only rows that satisfy it consume an id, and the others get null.
    """
    if where is None:
        return number_rows(df, order, id_col, last_id + 1)
    if exceeds_broadcast_threshold(df):
        # An extra stage avoids sorting the rows that do not need an id.
        materialized = materialize(df, "unnumbered")
        numbered = number_rows(materialized.filter(where), order, id_col, last_id + 1)
        return union_all([numbered, materialized.filter(f"({where}) IS NOT TRUE")])
    numbered = number_rows(
        df, [F.expr(f"({where}) IS NOT TRUE"), *order], id_col, last_id + 1
    )
    return numbered.withColumn(id_col, F.expr(f"CASE WHEN {where} THEN `{id_col}` END"))
