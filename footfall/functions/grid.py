"""Grid cell keys that turn a distance join into an equi-join.

Cell indices are non-decreasing in each coordinate and saturate at the limits of their range. Extreme
coordinates can therefore share a cell, but no match is missed.
"""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.vectors import coordinate_exprs, double_literal

# Join on the leading axes only: the number of neighboring cells grows exponentially with the axis count.
MAX_JOIN_AXES = 3

_MAX_DOUBLE = double_literal(sys.float_info.max)
# Differences below this may underflow when squared, giving a computed distance of 0.
_UNDERFLOW_GUARD = double_literal(1e-150)


def _clamp_cell_size(cell_size: str) -> str:
    return f"least(greatest({cell_size}, 2 * {_UNDERFLOW_GUARD}), {_MAX_DOUBLE})"


def cell_column_names(dim: int) -> list[str]:
    """Return the names of the columns produced by :func:`grid_cell_columns`."""
    return [f"_cell{axis}" for axis in range(dim)]


def grid_cell_columns(column: str, dim: int, cell_size: float) -> list[Column]:
    """Return a point's grid cell index on every axis, for grouping nearby points."""
    return [
        F.expr(
            f"rint({coord} / {_clamp_cell_size(double_literal(cell_size))}) AS {name}"
        )
        for coord, name in zip(coordinate_exprs(column, dim), cell_column_names(dim))
    ]


def join_key_names(dim: int) -> list[str]:
    """Return the names of the columns added by :func:`with_cell_key` and :func:`explode_neighbor_keys`."""
    return [f"_grid{axis}" for axis in range(min(dim, MAX_JOIN_AXES))]


def with_cell_key(df: DataFrame, column: str, dim: int, cell_size: str) -> DataFrame:
    """Add the join key of the cell containing each row's point. ``cell_size`` is a SQL expression."""
    keys = zip(coordinate_exprs(column, dim), join_key_names(dim))
    return df.selectExpr(
        "*",
        *(
            f"floor({coord} / {_clamp_cell_size(cell_size)}) AS {name}"
            for coord, name in keys
        ),
    )


def explode_neighbor_keys(
    df: DataFrame, column: str, dim: int, cell_size: str, radius: str
) -> DataFrame:
    """Explode each row over the join keys of all cells that may contain a point within ``radius`` of it."""
    margin = f"({radius} * {double_literal(1 + 1e-9)} + {_UNDERFLOW_GUARD})"
    for coord, name in zip(coordinate_exprs(column, dim), join_key_names(dim)):
        first_cell = f"floor(greatest({coord} - {margin}, -{_MAX_DOUBLE}) / {_clamp_cell_size(cell_size)})"
        last_cell = f"floor(least({coord} + {margin}, {_MAX_DOUBLE}) / {_clamp_cell_size(cell_size)})"
        df = df.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS {name}"
        )
    return df
