"""Streaming deduplication that keeps the latest version of each key.

Each row has a ``key`` and an ``entry`` string of the form ``"<version> <value>"``. Spark converts every column
separately for each key, so the number of columns is kept to a minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

_REPLACEMENT = pd.Index(["value", "old"], dtype=object)


def newest_in_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch, keeping the latest row per key."""
    for batch in batches:
        yield batch.sort_values("entry").drop_duplicates("key", keep="last")


def replace_older(
    key: tuple[str], batches: Iterator[pd.DataFrame], held: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the key's state if a newer version arrives, and emit the new ``value`` along with the ``old`` one."""
    version, value = max(
        entry for batch in batches for entry in batch["entry"].tolist()
    ).split(" ", 1)
    old_version, old_value = held.getOption or ("", None)
    if version > old_version:
        held.update((version, value))
        # A single block with an explicit dtype skips type inference, so pandas builds the DataFrame much faster.
        yield pd.DataFrame(
            np.array([[value, old_value]], object),
            columns=_REPLACEMENT,
            dtype=object,
            copy=False,
        )
