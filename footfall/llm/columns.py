"""Helpers for selecting and adding columns on DataFrames with arbitrary column names."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.texts import iter_text_slices


def column(name: str) -> Column:
    """Return a top-level column by name, quoting it to handle dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct`` as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, regardless of how downstream filters and projections use its fields.
    """
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def text_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable:
    """Create an Arrow UDF that passes each partition's texts to ``func`` in small slices."""

    def iter_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from iter_text_slices(texts)
            # Python workers are reused across tasks and would otherwise retain Arrow's unused memory.
            pa.default_memory_pool().release_unused()

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(iter_slices(batches))

    return F.arrow_udf(apply_to_slices, return_type)
