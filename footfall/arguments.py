"""Scalar argument validation that runs before any Spark job starts."""

import math
from collections.abc import Sequence
from numbers import Integral, Real


def require_integer(name: str, value: object, minimum: int) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be an integer of at least {minimum}, not {value!r}"
        )


def require_non_negative(name: str, value: object) -> None:
    """Raise ``ValueError`` unless ``value`` is a finite, non-negative number."""
    if (
        isinstance(value, bool)
        or not isinstance(value, Real)
        or not 0 <= value < math.inf
    ):
        raise ValueError(f"{name} must be a finite number of at least 0, not {value!r}")


def require_percent(name: str, value: object) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer percentage from 0 to 99."""
    require_integer(name, value, 0)
    if value >= 100:
        raise ValueError(f"{name} must be below 100, not {value!r}")


def require_group_columns(by: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``by`` is a non-empty list of column names."""
    if isinstance(by, str) or not by:
        raise ValueError(f"by must list at least one group column, not {by!r}")
