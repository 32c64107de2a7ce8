"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
)

from blockreach.session import input_bytes, task_slots

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_SPLIT_BYTES = 4 << 20


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def word_count() -> Column:
    """Count the words in ``text``."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")


def fingerprint() -> Column:
    """Return the first 16 bytes of the SHA-256 of ``text``, used to group duplicates without shuffling the text."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns. Unpack with ``row.*``."""
    return struct("*").alias("row")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to give every core an input split. Larger inputs are not shuffled."""
    slots = task_slots(df.sparkSession)
    return df.repartition(slots) if input_bytes(df) < slots * _MIN_SPLIT_BYTES else df
