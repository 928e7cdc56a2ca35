"""Histogram-based quantiles, which avoid buffering or sorting a group's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_ranked_histogram(
    df: DataFrame, group: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Return one row per group and distinct ``value_col``, with its total ``weight`` and rank range.

    ``known`` is the total weight of the group's non-null values. In ascending order, each value
    covers the ranks in (``places_before``, ``last_place``]. Nulls have an empty range.
    """
    group_window = Window.partitionBy(*group)
    non_null_weight = F.expr(f"if(`{value_col}` IS NULL, 0, weight)")
    cumulative_weight = F.sum(non_null_weight).over(group_window.orderBy(value_col))
    return (
        df.groupBy(*group, value_col)
        .agg(F.sum(weight).alias("weight"))
        .withColumns(
            {
                "known": F.sum(non_null_weight).over(group_window),
                "places_before": cumulative_weight - non_null_weight,
                "last_place": cumulative_weight,
            }
        )
    )


def contains_rank(rank_expr: str) -> Column:
    """Return whether a ``build_ranked_histogram`` row covers the 1-based rank ``rank_expr``."""
    return F.expr(f"places_before < {rank_expr} AND {rank_expr} <= last_place")
