"""Pushdown barrier that prevents expensive expressions from being recomputed.

The optimizer pushes filters below projections, which evaluates the projected expression again. It
does not inline generator expressions. Use at most one barrier per ``select``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not re-evaluate it."""
    return F.explode(F.array(value))
