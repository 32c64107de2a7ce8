"""Convert between nested Arrow lists and flat NumPy arrays with list lengths."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_COST_PER_SLICE = 50_000


class Parts(NamedTuple):
    """Flattened vertices of a batch of shapes, with the vertex count per part and the part count per shape."""

    x: np.ndarray
    y: np.ndarray
    part_sizes: np.ndarray
    shape_sizes: np.ndarray


class Edges(NamedTuple):
    """Line segments ordered by ``owner``, the index of their row in the batch."""

    owner: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray


def starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened array."""
    return np.cumsum(sizes) - sizes


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and its position within that list."""
    parents = parent_indices(sizes)
    return parents, np.arange(len(parents)) - starts(sizes)[parents]


def concat_ranges(range_starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges with the given start values and sizes."""
    values = np.repeat(range_starts - starts(sizes), sizes)
    values += np.arange(len(values))
    return values


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum integer values over consecutive segments of the given sizes."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[np.cumsum(sizes)], prepend=0)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    differs = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.append(True, differs)[: len(columns[0])]


def bounded_slices(
    costs: np.ndarray, limit: int = _MAX_COST_PER_SLICE
) -> Iterator[slice]:
    """Split rows into consecutive slices of bounded total cost, to keep temporary arrays small."""
    boundaries = np.flatnonzero(np.diff(starts(costs) // limit)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(costs)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with SplitMix64, which is bijective."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its values and list sizes. Null lists are treated as empty."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def nest(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build a list array from flat values and list sizes. Inverse of ``unnest``."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary array from a flat buffer and the byte length of each value."""
    offsets = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data.ravel())]
    )


def concat_binary_columns(*columns: pa.Array | bytes) -> pa.Array:
    """Concatenate binary columns element-wise. ``bytes`` scalars are broadcast to every row."""
    return pc.binary_join_element_wise(*columns, b"")


def concat_binary_runs(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Concatenate binary values within consecutive runs of the given sizes."""
    return pc.binary_join(nest(values, sizes), b"")


def read_records(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into parent row indices and one array per field."""
    records, sizes = unnest(lists)
    columns = zip(records.type, records.flatten())
    return parent_indices(sizes), {
        field.name: column.to_numpy(zero_copy_only=False) for field, column in columns
    }


def write_records(
    parents: np.ndarray, fields: dict[str, np.ndarray], num_rows: int
) -> pa.Array:
    """Build lists of structs. Inverse of ``read_records``; ``parents`` must be sorted in ascending order."""
    return nest(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        np.bincount(parents, minlength=num_rows),
    )


def read_parts(shapes: pa.Array) -> Parts:
    """Flatten shapes into ``Parts``, keeping only the x and y of each vertex. Null shapes have no parts."""
    parts, shape_sizes = unnest(shapes)
    vertices, part_sizes = unnest(parts)
    coords, vertex_sizes = unnest(vertices)
    coords = coords.to_numpy(zero_copy_only=False)
    offsets = starts(vertex_sizes)
    return Parts(coords[offsets], coords[offsets + 1], part_sizes, shape_sizes)


def write_parts(parts: Parts) -> pa.Array:
    """Build nested coordinate lists from ``Parts``. Inverse of ``read_parts``."""
    vertices = nest(
        pa.array(np.column_stack([parts.x, parts.y]).ravel()), np.full(len(parts.x), 2)
    )
    return nest(nest(vertices, parts.part_sizes), parts.shape_sizes)


def read_edges(shapes: pa.Array, close: bool = False) -> Edges:
    """Return the edges between consecutive vertices. If ``close``, also connect each part's last vertex to its first."""
    x, y, part_sizes, shape_sizes = read_parts(shapes)
    part_idx, position = spans(part_sizes)
    src = np.flatnonzero(close | (position < part_sizes[part_idx] - 1))
    dst = src - position[src] + (position[src] + 1) % part_sizes[part_idx[src]]
    return Edges(
        parent_indices(shape_sizes)[part_idx[src]], x[src], y[src], x[dst], y[dst]
    )
