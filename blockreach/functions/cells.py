"""Helpers for parsing string values and resolving column names in manually edited tables."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, when
from pyspark.sql.types import NumericType

from blockreach.functions.sqltext import quoted

# Matches a plain decimal number. Spark's cast is more permissive: it also accepts "NaN", "1d" and hexadecimal floats.
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def to_number(column: Column) -> Column:
    """Parse a string as a double, returning null if it is not a decimal number."""
    return when(column.rlike(_NUMBER_PATTERN), column.try_cast("double"))


def empty_to_null(column: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(column != "", column)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_positive(value: Column) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (value > 0) & is_finite(value)


def find_column(df: DataFrame, name: str) -> str | None:
    """Resolve a column name case-insensitively, as Spark does. Return None if there is no match."""
    return next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return ``base_name``, adding a suffix (``_2``, ``_3``, ...) if needed to avoid a case-insensitive collision."""
    normalized_names = {name.upper().lower() for name in existing_names}
    candidates = itertools.chain(
        [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
    )
    return next(
        name for name in candidates if name.upper().lower() not in normalized_names
    )


def numeric_column_or_default(
    df: DataFrame, name: str, default: float | None = None
) -> Column:
    """Cast a column to double, with null for NaN and non-numeric values. Use ``default`` if the column is missing."""
    resolved_name = find_column(df, name)
    if resolved_name is None:
        return lit(default).cast("double")
    column = col(quoted(resolved_name))
    if isinstance(df.schema[resolved_name].dataType, NumericType):
        return nanvl(column.cast("double"), lit(None).cast("double"))
    return to_number(column.cast("string"))
