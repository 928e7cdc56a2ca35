"""Aggregation and join helpers that tolerate data skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Return the first row of each group by ``order``, plus any group-level aggregates in ``totals``.

    Partial aggregation reduces each input partition to one row per group before the shuffle.
    """
    return _select_per_group(F.min_by, rows, group, order, totals)


def last_per(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Return the last row of each group by ``order``, plus any group-level aggregates in ``totals``."""
    return _select_per_group(F.max_by, rows, group, order, totals)


def _select_per_group(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [column for column in rows.columns if column not in group]
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order)).alias("chosen")
    aliased_totals = (total.alias(name) for name, total in totals.items())
    return (
        rows.groupBy(*group)
        .agg(selected_row, *aliased_totals)
        .select(*group, "chosen.*", *totals)
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``rows``, which may be heavily skewed on one join key value or on null.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A lookup that was just grouped by the join key would reuse that partitioning,
    leaving the hot key in one task. Wrapping the key in a no-op expression forces a separate
    shuffle, whose runtime statistics also let Spark broadcast the lookup when it is small.
    """
    lookup_exprs = (
        f"greatest(`{name}`, `{name}`) AS `{name}`" if name in on else f"`{name}`"
        for name in lookup.columns
    )
    return rows.join(lookup.selectExpr(*lookup_exprs), list(on), how)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)
