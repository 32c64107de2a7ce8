"""Count the documents that pass each subset of filters, toggling one filter at a time.

A *cell* groups the documents that fail exactly the filters whose bits are set in its mask. Subsets are enumerated in
reflected Gray code order. Each cell tracks how many active filters it fails, and its documents are subtracted from or
added back to the running totals only when that count changes from or to zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays


def survivors(cells: pa.Array, filters: int) -> pa.Array:
    """Sum each group's metrics over the cells that pass each filter subset. Cells have a ``mask`` and metric fields.

    Each result list is indexed by subset bitmask, so its first entry holds the group's unfiltered totals.
    """
    group_idx, metrics = arrays.read_records(cells)
    masks = metrics.pop("mask")
    num_subsets = 1 << filters
    cell_counts = np.zeros((num_subsets, len(cells), len(metrics)), np.int64)
    cell_counts[masks, group_idx] = np.column_stack(list(metrics.values()))
    pass_counts = (
        count_subset_survivors(cell_counts).transpose(2, 1, 0).reshape(len(metrics), -1)
    )
    return arrays.write_records(
        np.repeat(np.arange(len(cells)), num_subsets),
        dict(zip(metrics, pass_counts)),
        len(cells),
    )


def count_subset_survivors(cells: np.ndarray) -> np.ndarray:
    """Compute each filter subset's pass counts from per-cell counts. Both are indexed by bitmask on the first axis."""
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    pass_counts = np.empty_like(cells)
    active_mask, totals = 0, cells.sum(axis=0)
    pass_counts[active_mask] = totals
    for step in range(1, len(cells)):
        toggled_bit = step & -step
        active_mask ^= toggled_bit
        affected = np.flatnonzero(masks & toggled_bit)
        if active_mask & toggled_bit:
            totals -= cells[affected[failures[affected] == 0]].sum(axis=0)
            failures[affected] += 1
        else:
            failures[affected] -= 1
            totals += cells[affected[failures[affected] == 0]].sum(axis=0)
        pass_counts[active_mask] = totals
    return pass_counts
