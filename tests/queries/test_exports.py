"""Check exports by reading them back with parsers that are independent of the writers."""

import json
import math
import struct
from collections import Counter

import numpy as np

from blockreach.kernels import mvt
from blockreach.plans import exports, rankings
from tests.support import plane
from tests.support.compare import assert_rows_equal, checks
from tests.support.odd_rows import FIRST_ID
from tests.support.world import group_by_key, number


def decode_varints(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def message(data):
    """Parse a protobuf message into lists of values keyed by field number."""
    stream, fields = iter(data), {}
    for key in decode_varints(stream):
        size = 8 if key & 7 == 1 else next(decode_varints(stream))
        fields.setdefault(key >> 3, []).append(
            bytes(next(stream) for _ in range(size)) if key & 7 else size
        )
    return fields


def decode_tile_features(row):
    """Yield the properties and rings (in pixel coordinates) of each feature in a vector tile."""
    (layer,) = map(message, message(row["tile"])[3])
    assert (layer[1], layer[5], layer[15]) == ([b"blocks"], [4096], [2])
    values = [
        v[1][0].decode() if 1 in v else struct.unpack("<d", v[3][0])[0]
        for v in map(message, layer[4])
    ]
    for feature in map(message, layer[2]):
        tags, varints, cursor, rings = (
            list(decode_varints(feature[2][0])),
            decode_varints(feature[4][0]),
            np.zeros(2),
            [],
        )
        for command in varints:
            if command & 7 == 1:
                rings.append([])
            for _ in range(command >> 3 if command & 7 != 7 else 0):
                cursor = cursor + [
                    (n >> 1) ^ -(n & 1) for n in (next(varints), next(varints))
                ]
                rings[-1].append(cursor)
        yield {
            layer[3][k].decode(): values[v] for k, v in zip(tags[::2], tags[1::2])
        }, list(map(np.array, rings))


def pixels_to_metres(row, pixels):
    x, y = ((pixels / 4096 + [row["tile_x"], row["tile_y"]]) / 2 ** row["zoom"]).T
    return plane.to_metres(
        np.column_stack(
            [x * 360 - 180, np.degrees(np.arctan(np.sinh(math.pi * (1 - 2 * y))))]
        )
    )


def get_outline_points(rings):
    """Return points that must lie on the source outline: a single pixel's centre, or all vertices but clip corners."""
    pixels = np.concatenate(rings)
    if len(pixels) == 4 and np.ptp(pixels, axis=0).max() == 1:
        return pixels.mean(axis=0, keepdims=True)
    return pixels[~np.isin(pixels, (-mvt.MARGIN, mvt.EXTENT + mvt.MARGIN)).all(axis=1)]


@checks(exports.export_block_geopackages)
def test_geopackage_round_trip_is_lossless(rows, world):
    expected = []
    for block, shape in zip(world.blocks, world.shapes("city_blocks")):
        rings = [plane.close_ring(ring) for ring in shape.parts] if shape else []
        metrics = (
            (len(rings), sum(map(len, rings)), shape.length, *shape.box[:2])
            if shape
            else 5 * [None]
        )
        expected.append((*list(block.values())[:5], 3116, *metrics))
    assert_rows_equal(rows, expected, tolerance=0)


@checks(exports.export_scores_geojson)
def test_geojson_features_match_source_blocks(rows, world):
    blocks = {
        block["fid"]: (block, s)
        for block, s in zip(world.blocks, world.shapes("city_blocks"))
        if s
    }
    assert sorted(row["fid"] for row in rows) == sorted(blocks)
    for row in rows:
        (block, shape), feature = blocks[row["fid"]], json.loads(row["feature_json"])
        stop_score, park_score = world.stored_scores(block)
        properties = {
            "mancodigo": block["mancodigo"],
            "sitp_score": stop_score,
            "parques_score": park_score,
        }
        assert (feature["type"], feature["id"], feature["geometry"]["type"]) == (
            "Feature",
            row["fid"],
            "Polygon",
        )
        assert (
            feature["properties"]
            == properties
            == {name: row[name] for name in properties}
        )
        rings = feature["geometry"]["coordinates"]
        for ring, original in zip(rings, shape.parts, strict=True):
            assert (
                np.abs(plane.to_metres(ring) - plane.close_ring(original)).max() < 1e-4
            )
        bounds = [
            *np.concatenate(rings).min(axis=0),
            *np.concatenate(rings).max(axis=0),
        ]
        assert [
            row[name] for name in ("lon_min", "lat_min", "lon_max", "lat_max")
        ] == bounds


@checks(exports.export_score_tiles)
def test_tiles_contain_every_block_at_correct_position(rows, world):
    blocks = [
        pair for pair in zip(world.blocks, world.shapes("city_blocks")) if pair[1]
    ]
    by_code = group_by_key(blocks, lambda pair: pair[0]["mancodigo"])
    seen_geometries = set()
    counts_by_zoom = Counter()
    for row in rows:
        features = list(decode_tile_features(row))
        assert (row["features"], row["block_rows"]) == (
            len(features),
            sum(properties["rows"] for properties, _ in features),
        )
        assert all(plane.signed_area(rings[0]) > 0 for _, rings in features)
        counts_by_zoom[row["zoom"]] += row["block_rows"]
        for properties, rings in (
            features if row["zoom"] == max(exports.DETAIL_ZOOMS) else []
        ):
            (block, shape), *duplicates = by_code[properties.get("mancodigo")]
            seen_geometries.update(
                other.vertices.tobytes()
                for _, other in by_code[properties.get("mancodigo")]
            )
            if not duplicates and properties["rows"] == 1:
                assert (
                    plane.distance_to_edges(
                        pixels_to_metres(row, get_outline_points(rings)), shape.edges
                    ).max(initial=0)
                    < 0.5
                )
                assert (
                    properties.get("sitp_score"),
                    properties.get("parques_score"),
                ) == world.stored_scores(block)
    assert all(counts_by_zoom[zoom] == len(blocks) for zoom in exports.OVERVIEW_ZOOMS)
    assert all(shape.vertices.tobytes() in seen_geometries for _, shape in blocks)
    assert len({(row["zoom"], row["tile_x"], row["tile_y"]) for row in rows}) == len(
        rows
    )


@checks(rankings.publish_master_pages)
def test_every_master_row_is_on_exactly_one_page(rows, world):
    master_rows = sorted(world["master_table"], key=lambda row: row["line_no"])
    expected = []
    for offset in range(0, len(master_rows), 200):
        page = master_rows[offset : offset + 200]
        data = [
            {
                k: v if k in ("mancodigo", "note") else number(v)
                for k, v in list(row.items())[1:]
            }
            for row in page
        ]
        document = {
            "total": len(master_rows),
            "limit": 200,
            "offset": offset,
            "data": data,
        }
        expected.append(
            (
                offset,
                len(page),
                len(master_rows),
                page[0]["line_no"],
                page[-1]["line_no"],
                document,
            )
        )
    assert_rows_equal(
        [{**row, "page_json": json.loads(row["page_json"])} for row in rows], expected
    )


def is_within(inner, outer):
    """Check whether the inner ring lies within the outer ring by sampling points along each of its edges."""
    inner, outer = (plane.Shape("polygon", [ring]) for ring in (inner, outer))
    sample_points = np.linspace(inner.edges[:, :2], inner.edges[:, 2:], 200).reshape(
        -1, 2
    )
    return outer.distance_to_points(sample_points).max() < 1e-6


def is_convex(ring):
    edges = np.diff(plane.close_ring(ring), axis=0) @ [1, 1j]
    turn_angles = np.angle(np.roll(edges[edges != 0], -1) / edges[edges != 0])
    return (
        abs(turn_angles.sum()) > 6
        and abs(np.abs(turn_angles).sum() - 2 * math.pi) < 1e-9
    )


@checks(exports.deliver_geopackage_layers)
def test_exported_layers_have_expected_counts_shells_holes_and_areas(rows, world):
    expected = []
    buffer_areas = {row["fid"]: row.pop("buffer_m2") for row in rows}
    for block, shape, count in zip(
        world.blocks, world.shapes("city_blocks"), world.code_counts("bus_stops")
    ):
        metrics = (None, None, None)
        buffer_m2 = buffer_areas[block["fid"]]
        assert (buffer_m2 is None) == (shape is None)
        if shape:
            rings = list(enumerate(shape.parts))
            nested_pairs = {
                (m, n)
                for m, inner in rings
                for n, outer in rings
                if m != n and is_within(inner, outer)
            }
            depths = Counter(
                m for m, n in nested_pairs if m > n or (n, m) not in nested_pairs
            )
            area = sum(
                (-1) ** depths[n] * abs(plane.signed_area(ring)) for n, ring in rings
            )
            hole_count = sum(depth % 2 for depth in depths.values())
            metrics = (len(rings) - hole_count, hole_count, area)
            min_area, max_area = (
                area + shape.length * radius + math.pi * radius**2
                for radius in (798, 802)
            )
            assert (
                min_area <= buffer_m2 <= max_area
                if len(rings) == 1 and is_convex(shape.parts[0])
                else buffer_m2 > 2e6
            )
        expected.append((block["fid"], block["mancodigo"], count, *metrics))
    assert_rows_equal(rows, expected, tolerance=1e-3)
    # The 3 km square with a 2 km hole still has a hole after buffering.
    min_area, max_area = (
        9e6 + 12_000 * radius + math.pi * radius**2 - (2_000 - 2 * radius) ** 2
        for radius in (798, 802)
    )
    assert min_area <= buffer_areas.get(FIRST_ID + 1, min_area) <= max_area
