"""Protobuf encoding for version 2 of the Mapbox Vector Tile (MVT) format."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays

EXTENT = 4096
# Tile buffer in pixels. Geometries are clipped outside the tile so that clip edges are not rendered as outlines.
MARGIN = 64

# Field numbers, wire types and geometry commands from the MVT specification.
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING, _VALUE_DOUBLE = 1, 3
_EIGHT_BYTES, _COUNTED_BYTES = 1, 2
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_POLYGON = 3

_UNIT_SQUARE = np.array([[0, 0], [1, 0], [1, 1], [0, 1]])


def draw_polygons(
    polygons: pa.Array,
    anchors: pa.Array,
    zoom: pa.Array,
    column: pa.Array,
    row: pa.Array,
) -> pa.Array:
    """Clip each polygon to its tile and encode it as geometry commands. Inputs use world coordinates from 0 to 1.

    Rings must be valid, with each shell before its holes. A polygon left with no area is drawn as a single pixel at
    its anchor (a point on the polygon) if the anchor is in the tile. Otherwise it produces no commands.
    """
    x, y, part_sizes, shape_sizes = arrays.read_parts(polygons)
    scale = EXTENT * 2.0 ** zoom.to_numpy()[:, None]
    tile_origin = EXTENT * np.column_stack([column, row])
    shape = arrays.parent_indices(shape_sizes)
    ring = arrays.parent_indices(part_sizes)
    points = np.column_stack([x, y]) * scale[shape[ring]] - tile_origin[shape[ring]]
    pixels, ring = _clip_and_quantize(points, ring, shape)
    commands = _encode_commands(pixels, ring, shape[ring], len(polygons))

    anchor_pixels = np.floor(
        anchors.flatten().to_numpy().reshape(-1, 2) * scale - tile_origin
    ).astype(np.int64)
    collapsed = np.setdiff1d(
        np.flatnonzero(((anchor_pixels >= 0) & (anchor_pixels < EXTENT)).all(axis=1)),
        shape[ring],
    )
    polygon_index = np.repeat(collapsed, len(_UNIT_SQUARE))
    return arrays.concat_binary_columns(
        commands,
        _encode_commands(
            (anchor_pixels[collapsed, None] + _UNIT_SQUARE).reshape(-1, 2),
            polygon_index,
            polygon_index,
            len(polygons),
        ),
    )


def pack_tiles(tiles: pa.Array, layer: str) -> pa.Array:
    """Encode each list of features as a tile. A feature is a struct of geometry commands (``drawing``) and properties."""
    records, sizes = arrays.unnest(tiles)
    property_names = [field.name for field in records.type if field.name != "drawing"]
    tile = arrays.parent_indices(sizes)
    tags = []
    value_tables = []
    value_offsets = np.zeros(len(sizes), np.int64)
    for key_index, name in enumerate(property_names):
        encoded = records.field(name).dictionary_encode()
        is_valid = encoded.is_valid().to_numpy(zero_copy_only=False)
        entries, entry_index = np.unique(
            tile[is_valid] << 32 | encoded.indices.drop_null().to_numpy(),
            return_inverse=True,
        )
        counts = np.bincount(entries >> 32, minlength=len(sizes))
        value_index = (
            entry_index + (value_offsets - arrays.starts(counts))[tile[is_valid]]
        )
        tags.append(
            arrays.concat_binary_runs(
                _encode_varints(
                    np.column_stack(
                        [np.full(len(entry_index), key_index), value_index]
                    ).ravel()
                ),
                2 * is_valid,
            )
        )
        values = _encode_field(_LAYER_VALUE, _values(encoded.dictionary))
        value_tables.append(
            arrays.concat_binary_runs(values.take(entries & 0xFFFFFFFF), counts)
        )
        value_offsets += counts

    geometry = bytes([_FEATURE_TYPE << 3, _POLYGON]), _encode_field(
        _FEATURE_GEOMETRY, records.field("drawing")
    )
    features = _encode_field(
        _LAYER_FEATURE,
        arrays.concat_binary_columns(
            _encode_field(_FEATURE_TAGS, arrays.concat_binary_columns(*tags)), *geometry
        ),
    )
    return _encode_field(
        _TILE_LAYER,
        arrays.concat_binary_columns(
            _encode_layer_header(layer, property_names),
            arrays.concat_binary_runs(features, sizes),
            *value_tables,
        ),
    )


def _clip_and_quantize(
    points: np.ndarray, ring: np.ndarray, shape: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip rings, round them to integer pixels and drop those with no area. Return vertices and their ring indices."""
    is_shell = (_ring_areas(points, ring, len(shape)) >= 0) | arrays.run_start_mask(
        shape
    )
    for axis in (0, 1):
        points, ring = _clip(points, ring, points[:, axis] + MARGIN)
        points, ring = _clip(points, ring, EXTENT + MARGIN - points[:, axis])
    pixels = np.rint(points).astype(np.int64)
    differs_from_next = (pixels != pixels[_next_vertex_indices(ring)]).any(axis=1)
    area = _ring_areas(pixels, ring, len(shape))
    shell_index = np.cumsum(is_shell) - 1
    has_area = (area[is_shell] > 0) & (np.bincount(shell_index, area) > 0)
    keep_mask = (
        differs_from_next
        & (np.where(is_shell, area > 0, area < 0) & has_area[shell_index])[ring]
    )
    return pixels[keep_mask], ring[keep_mask]


def _clip(
    points: np.ndarray, ring: np.ndarray, depth: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip rings to the half-plane where the signed distance ``depth`` is non-negative (Sutherland-Hodgman, 1974)."""
    next_index = _next_vertex_indices(ring)
    crosses = (depth >= 0) != (depth[next_index] >= 0)
    fraction = np.divide(
        depth, depth - depth[next_index], out=np.zeros(len(depth)), where=crosses
    )
    keep_mask = np.column_stack([depth >= 0, crosses]).ravel()
    candidates = np.hstack(
        [points, points + (points[next_index] - points) * fraction[:, None]]
    ).reshape(-1, 2)
    return candidates[keep_mask], np.repeat(ring, 2)[keep_mask]


def _next_vertex_indices(ring: np.ndarray) -> np.ndarray:
    """Return the index of each vertex's successor, wrapping around at the end of its ring."""
    is_ring_start = arrays.run_start_mask(ring)
    next_index = np.arange(1, len(ring) + 1)
    next_index[np.roll(is_ring_start, -1)] = np.flatnonzero(is_ring_start)
    return next_index


def _ring_areas(points: np.ndarray, ring: np.ndarray, rings: int) -> np.ndarray:
    (x, y), (next_x, next_y) = points.T, points[_next_vertex_indices(ring)].T
    return np.bincount(ring, x * next_y - next_x * y, rings)


def _encode_commands(
    pixels: np.ndarray, ring: np.ndarray, polygon_index: np.ndarray, rows: int
) -> pa.Array:
    """Encode vertices as zigzag deltas, interleaved with each ring's MoveTo, LineTo and ClosePath commands."""
    deltas = (
        pixels
        - np.roll(pixels, 1, axis=0) * ~arrays.run_start_mask(polygon_index)[:, None]
    )
    is_ring_start = arrays.run_start_mask(ring)
    delta_mask = np.ones((len(ring), 2), bool)
    leading_command = np.where(
        is_ring_start, _MOVE_TO | 1 << 3, _LINE_TO | (np.bincount(ring)[ring] - 1) << 3
    )
    integers = np.column_stack(
        [
            leading_command,
            (deltas << 1) ^ (deltas >> 63),
            np.full(len(ring), _CLOSE_PATH | 1 << 3),
        ]
    )
    emit_mask = np.column_stack(
        [
            is_ring_start | np.roll(is_ring_start, 1),
            delta_mask,
            np.roll(is_ring_start, -1),
        ]
    )
    return arrays.concat_binary_runs(
        _encode_varints(integers[emit_mask]),
        np.bincount(polygon_index, emit_mask.sum(axis=1), rows).astype(np.int64),
    )


def _encode_layer_header(layer: str, keys: list[str]) -> bytes:
    varint_fields = _encode_varints(
        np.array([_LAYER_VERSION << 3, 2, _LAYER_EXTENT << 3, EXTENT])
    )
    string_fields = _encode_field(_LAYER_NAME, pa.array([layer])), _encode_field(
        _LAYER_KEY, pa.array(keys)
    )
    return b"".join(pa.concat_arrays([varint_fields, *string_fields]).to_pylist())


def _values(cells: pa.Array) -> pa.Array:
    if cells.type in (pa.string(), pa.large_string()):
        return _encode_field(_VALUE_STRING, cells)
    doubles = arrays.binary(cells.to_numpy().astype("<f8"), np.full(len(cells), 8))
    return arrays.concat_binary_columns(
        bytes([_VALUE_DOUBLE << 3 | _EIGHT_BYTES]), doubles
    )


def _encode_field(field_number: int, payloads: pa.Array) -> pa.Array:
    lengths = _encode_varints(pc.binary_length(payloads).to_numpy())
    return arrays.concat_binary_columns(
        bytes([field_number << 3 | _COUNTED_BYTES]), lengths, payloads.cast(pa.binary())
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    """Encode integers as varints: seven bits per byte, lowest first, with a continuation bit on all but the last."""
    sizes = np.searchsorted(128 ** np.arange(1, 9), values, side="right") + 1
    value_index, byte_index = arrays.spans(sizes)
    encoded = values[value_index] >> 7 * byte_index & 127 | 128 * (
        byte_index < sizes[value_index] - 1
    )
    return arrays.binary(encoded.astype(np.uint8), sizes)
