"""Filter predicates on group keys."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def keys_not_null(by: Sequence[str]) -> Column:
    """Return a predicate that all keys are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return reduce(and_, (F.isnotnull(name) for name in by), F.lit(True))


def matches_group_key(key: Mapping[str, object]) -> Column:
    """Return a predicate that every key column equals its given value."""
    return reduce(
        and_, (F.col(name) == value for name, value in key.items()), F.lit(True)
    )
