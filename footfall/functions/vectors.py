"""Distances and validity tests over ``array<double>`` coordinates.

Squares are always added in coordinate order, here and in :mod:`footfall.functions.arrays`. A
last-bit difference could flip a tie or a closed bound, and with it every later center.

With a known dimension the formulas are written out axis by axis, which keeps them inside
whole-stage code generation. They are assembled as SQL text, so that a formula of hundreds of terms
reaches the JVM in one call.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Axes = Sequence[str]
Box = tuple[Axes, Axes]


def double_literal(value: float) -> str:
    """Return a SQL expression for ``value`` as a double, without loss of precision."""
    return f"double('{float(value)!r}')"


def coordinate_exprs(column: str, dim: int) -> list[str]:
    """Return a SQL expression for each coordinate of an array column."""
    return [f"get({column}, {axis})" for axis in range(dim)]


def coordinate_column_names(column: str, dim: int) -> list[str]:
    """Return the names of the columns produced by :func:`flatten_coordinates`."""
    return [f"_{column}{axis}" for axis in range(dim)]


def flatten_coordinates(column: str, dim: int) -> list[str]:
    """Return SQL expressions that select each coordinate of a valid point as a separate column."""
    # Coordinates are never null; marking them non-nullable avoids a null check in every downstream term.
    return [
        f"coalesce({coord}, 0D) AS {name}"
        for coord, name in zip(
            coordinate_exprs(column, dim), coordinate_column_names(column, dim)
        )
    ]


def coordinate_literals(point: Iterable[float]) -> list[str]:
    """Return a SQL literal for each coordinate of a point."""
    return [double_literal(value) for value in point]


def map_coordinates(template: str, column: str, dim: int) -> Column:
    """Build an array by applying ``template`` to each coordinate, as in ``map_coordinates("min({})", ...)``.

    Aggregating scalars instead of whole arrays lets Spark use a hash aggregate.
    """
    return F.expr(
        f"array({', '.join(template.format(coord) for coord in coordinate_exprs(column, dim))})"
    )


def bounding_box(low: str, high: str, dim: int) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        map_coordinates("min({})", low, dim).alias("low"),
        map_coordinates("max({})", high, dim).alias("high"),
    ]


def _sum_of_squares(terms: Iterable[str]) -> str:
    return "(" + " + ".join(f"({term}) * ({term})" for term in terms) + ")"


def squared_distance_sql(left: Axes, right: Axes) -> str:
    """Return SQL for the squared distance between two points."""
    return _sum_of_squares(f"{a} - {b}" for a, b in zip(left, right, strict=True))


def min_squared_box_distance_sql(left: Box, right: Box) -> str:
    """Return SQL for the minimum squared distance between two boxes, each given as (low, high)."""
    return _sum_of_squares(
        f"greatest({a_low} - {b_high}, {b_low} - {a_high}, 0D)"
        for a_low, a_high, b_low, b_high in zip(*left, *right, strict=True)
    )


def squared_euclidean(left: str, right: str, dim: int | None = None) -> Column:
    """Return the squared Euclidean distance between two array columns.

    Without ``dim`` the arrays may have any length, and mismatched lengths yield null.
    """
    if dim is None:
        squares = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)
    return F.expr(
        squared_distance_sql(coordinate_exprs(left, dim), coordinate_exprs(right, dim))
    )


def euclidean(left: str, right: str, dim: int | None = None) -> Column:
    """Return the Euclidean distance between two array columns."""
    return F.sqrt(squared_euclidean(left, right, dim))


def coordinate_error_reason(column: str, dim: int) -> Column:
    """Return the reason an array fails validation, or null if it contains exactly ``dim`` finite numbers."""
    # Spark orders nulls first and NaN above infinity.
    return F.expr(f"""
        CASE WHEN {column} IS NULL THEN 'null_coords'
             WHEN size({column}) != {dim} THEN 'wrong_dimension'
             WHEN get(sort_array({column}), 0) IS NULL THEN 'null_value'
             WHEN greatest(array_max({column}), -array_min({column})) >= double('inf')
                 THEN 'not_finite'
        END""")


def all_finite(column: str) -> Column:
    """Return a predicate that matches non-empty arrays without null, NaN or infinity."""
    # array_contains returns null for an array with a null but no NaN, so one check rejects both.
    return F.expr(
        f"""
        NOT array_contains({column}, double('nan'))
        AND array_min({column}) > double('-inf') AND array_max({column}) < double('inf')"""
    )


def is_valid_point(column: str, dim: int) -> Column:
    """Return a predicate that matches arrays of exactly ``dim`` finite numbers."""
    return F.expr(f"size({column}) = {dim}") & all_finite(column)
