"""Prevent an expensive expression from being evaluated multiple times per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a projected expression into every predicate that it pushes down. This duplicates
    work and can make a generated method too large for the JVM to compile. A single-row generator
    prevents the inlining, while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))
