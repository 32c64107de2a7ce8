"""UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring_index,
    unix_seconds,
)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC year and month of a timestamp as a string, such as ``2025-03``."""
    return substring_index(utc_date(timestamp).cast("string"), "-", 2)
