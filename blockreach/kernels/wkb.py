"""ISO well-known binary (WKB) codec for points, lines, polygons and their multi-geometries.

Coordinates are copied in bulk as arrays.
"""

from __future__ import annotations

import io
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays, nesting

# WKB geometry type codes. Multi-geometries add 3; Z, M and ZM variants add 1000, 2000 and 3000.
_POINT, _LINE, _POLYGON = 1, 2, 3
_GEOMETRY_KINDS = {_POINT: "point", _LINE: "line", _POLYGON: "polygon"}
_COORDS_PER_VERTEX = {0: 2, 1: 3, 2: 3, 3: 4}


def decode(blobs: pa.Array) -> pa.Array:
    """Decode each WKB blob into its ``kind``, ``members`` count and ``parts``, or null if truncated or unsupported.

    ``member_starts`` holds the index of each member's first part.
    """
    shapes = [_decode(blob) for blob in blobs.to_numpy(zero_copy_only=False)]
    parts = [part for _, _, shape_parts in shapes for part in shape_parts]
    sizes = (
        np.array(list(map(len, lists)), np.int64)
        for lists in (parts, [shape_parts for _, _, shape_parts in shapes])
    )
    fields = {
        "kind": pa.array([kind for kind, _, _ in shapes], pa.string()),
        "members": pa.array([len(starts) for _, starts, _ in shapes], pa.int32()),
        "member_starts": pa.array(
            [starts for _, starts, _ in shapes], pa.list_(pa.int32())
        ),
        "parts": arrays.write_parts(
            arrays.Parts(*np.concatenate([np.zeros((0, 2)), *parts]).T, *sizes)
        ),
    }
    return pa.StructArray.from_arrays(
        fields.values(), fields, mask=fields["kind"].is_null()
    )


def encode(kinds: pa.Array, shapes: pa.Array) -> pa.Array:
    """Encode shapes as little-endian WKB. Lines and polygons are always written as multi-geometries.

    Polygon rings must be closed but may be in any order; each shell is written with the holes it directly contains.
    """
    x, y, part_sizes, shape_sizes = arrays.read_parts(shapes)
    code = (
        pc.index_in(kinds, pa.array(_GEOMETRY_KINDS.values())).fill_null(0).to_numpy()
        + 1
    )
    owner = arrays.parent_indices(shape_sizes)
    vertices = np.column_stack([x, y]).astype("<f8")
    shell_idx = np.arange(len(owner))
    first_part = arrays.starts(shape_sizes)
    ends = np.cumsum(part_sizes)
    for shape in np.flatnonzero((code == _POLYGON) & (shape_sizes > 1)):
        ring_idx = first_part[shape] + np.arange(shape_sizes[shape])
        shell_idx[ring_idx] = ring_idx[
            nesting.find_enclosing_shells(
                [vertices[ends[n] - part_sizes[n] : ends[n]] for n in ring_idx]
            )
        ]

    parts = arrays.concat_binary_columns(
        _counts(part_sizes, code[owner] != _POINT),
        arrays.binary(vertices, 16 * part_sizes),
    )
    shells, member_sizes = np.unique(shell_idx, return_counts=True)
    bodies = arrays.concat_binary_runs(
        parts.take(np.lexsort((shell_idx != np.arange(len(owner)), shell_idx))),
        member_sizes,
    )
    member_code = code[owner[shells]]
    num_members = np.bincount(owner[shells], minlength=len(code))
    bodies = arrays.concat_binary_columns(
        _encode_headers(member_code),
        _counts(member_sizes, member_code == _POLYGON),
        bodies,
    )
    is_multi = (code != _POINT) | (num_members != 1)
    multi_headers = pc.if_else(is_multi, _encode_headers(code + 3), b"")
    return arrays.concat_binary_columns(
        multi_headers,
        _counts(num_members, is_multi),
        arrays.concat_binary_runs(bodies, num_members),
    )


def _decode(blob: bytes | None) -> tuple[str | None, list[int], list[np.ndarray]]:
    stream = io.BytesIO(blob or b"")
    try:
        byte_order, code, dims = _read_header(stream)
        if code in _GEOMETRY_KINDS:
            return (
                _GEOMETRY_KINDS[code],
                [0],
                _read_parts(stream, byte_order, code, dims),
            )
        kind, starts, parts = _GEOMETRY_KINDS[code - 3], [], []
        for _ in range(_read_count(stream, byte_order)):
            byte_order, member_code, dims = _read_header(stream)
            if member_code != code - 3:
                return None, [], []
            starts.append(len(parts))
            parts += _read_parts(stream, byte_order, member_code, dims)
        return kind, starts, parts
    except (struct.error, KeyError, ValueError):
        return None, [], []


def _read_count(stream: io.BytesIO, byte_order: str) -> int:
    return struct.unpack(f"{byte_order}I", stream.read(4))[0]


def _read_header(stream: io.BytesIO) -> tuple[str, int, int]:
    byte_order = {b"\0": ">", b"\1": "<"}[stream.read(1)]
    zm_flag, code = divmod(_read_count(stream, byte_order), 1000)
    return byte_order, code, _COORDS_PER_VERTEX[zm_flag]


def _read_parts(
    stream: io.BytesIO, byte_order: str, code: int, dims: int
) -> list[np.ndarray]:
    parts = []
    for _ in range(_read_count(stream, byte_order) if code == _POLYGON else 1):
        count = 1 if code == _POINT else _read_count(stream, byte_order)
        parts.append(
            np.frombuffer(stream.read(8 * count * dims), f"{byte_order}f8").reshape(
                count, dims
            )[:, :2]
        )
    return parts


def _encode_headers(codes: np.ndarray) -> pa.Array:
    return pa.array([struct.pack("<BI", 1, code) for code in range(_POLYGON + 4)]).take(
        codes
    )


def _counts(counts: np.ndarray, write_mask: np.ndarray) -> pa.Array:
    return arrays.binary(counts[write_mask].astype("<u4"), 4 * write_mask)
