"""Test the queries that project, buffer, validate and transform layers against brute-force geometry."""

import itertools

import numpy as np
import pytest

from blockreach.plans import shapes
from tests.support import plane
from tests.support.compare import (
    assert_buffer,
    assert_valid_rings,
    assert_rows_equal,
    checks,
)
from tests.support.world import group_by_key

AMENITIES = {"stops": "bus_stops", "parks": "parks", "routes": "bus_routes"}


def find_geometry_faults(rings, srid):
    if not plane.is_usable(rings, srid):
        return ["missing" if rings is None else "empty" if rings == [] else "unusable"]
    rings = [[tuple(vertex[:2]) for vertex in ring] for ring in rings]
    edges = plane.Shape("polygon", [np.array(ring) for ring in rings]).edges
    fault_flags = {
        "open_ring": any(ring[0] != ring[-1] for ring in rings),
        "short_ring": any(len(set(ring)) < 3 for ring in rings),
        "doubled_vertex": any(
            a == b for ring in rings for a, b in itertools.pairwise(ring)
        ),
        "crossing": plane.is_self_intersecting(edges),
    }
    return [fault for fault, present in fault_flags.items() if present]


@checks(shapes.write_buffer_layer)
def test_block_buffers(rows, world):
    attributes = ["fid", "mancodigo", "district_code", "sector_code", "dwellings"]
    assert_rows_equal(
        [[row[name] for name in attributes] for row in rows],
        [list(b.values())[:5] for b in world.blocks],
    )
    blocks = world.shapes_by_id("city_blocks")
    for row in rows:
        if blocks[row["fid"]]:
            assert_buffer(row, [blocks[row["fid"]]])
        else:
            assert [
                row[name] for name in ("rings", "area_m2", "width_m", "height_m")
            ] == 4 * [None]


@checks(shapes.buffer_amenities)
def test_amenity_buffers(rows, world):
    usable = {
        (layer, n): s
        for layer, table in AMENITIES.items()
        for n, s in world.shapes_by_id(table).items()
        if s
    }
    assert sorted((row["layer"], row["feature_id"]) for row in rows) == sorted(usable)
    for row in rows:
        assert_buffer(row, [usable[row["layer"], row["feature_id"]]])


@checks(shapes.dissolve_district_catchments)
def test_dissolved_district_catchments(rows, world):
    usable = [
        pair for pair in zip(world.blocks, world.shapes("city_blocks")) if pair[1]
    ]
    districts = group_by_key(usable, lambda pair: pair[0]["district_code"])
    assert_rows_equal(
        [list(row.values())[:2] for row in rows],
        [(code, len(members)) for code, members in districts.items()],
    )
    for row in rows:
        assert_buffer(row, [shape for _, shape in districts[row["district_code"]]])


@checks(shapes.project_amenities)
def test_projected_layers(rows, world):
    expected = []
    for layer, table in AMENITIES.items():
        rows_by_id = group_by_key(world[table], lambda row: next(iter(row.values())))
        for feature_id, shape in world.shapes_by_id(table).items():
            measures = (
                (len(shape.vertices), *shape.vertices[0], *shape.box)
                if shape
                else 7 * [None]
            )
            expected.append((layer, feature_id, len(rows_by_id[feature_id]), *measures))
    assert_rows_equal(rows, expected, tolerance=1e-5)


@checks(shapes.geometry_quality_report)
def test_reports_geometry_faults(rows, world):
    blocks = {
        ("blocks", row["fid"], fault)
        for row in world.blocks
        for fault in find_geometry_faults(row["rings"], 3116)
    }
    parks = {
        ("parks", row["park_id"], fault)
        for row in world["parks"]
        for fault in find_geometry_faults(row["rings"], 4326)
    }
    assert_rows_equal(rows, blocks | parks)


@checks(shapes.repair_block_polygons)
def test_repaired_blocks_are_valid_and_preserve_footprint(rows, world):
    blocks = world.shapes_by_id("city_blocks")
    assert sorted(row["fid"] for row in rows) == sorted(blocks)
    for row in rows:
        block = blocks[row["fid"]]
        assert row["area_m2"] == pytest.approx(
            block.area() if block else 0, rel=1e-4, abs=1e-3
        )
        assert row["pieces"] == sum(
            plane.signed_area(np.array(ring)) < 0 for ring in row["rings"]
        )
        assert bool(row["rings"]) == (row["area_m2"] > 0)
        if row["rings"]:
            assert_valid_rings(row["rings"], block)


@checks(shapes.overlapping_blocks)
def test_overlapping_blocks(rows, world):
    polygons = world.shapes("city_blocks")
    expected = []
    for n, intersecting in enumerate(world.near("city_blocks", 0)):
        for m in intersecting:
            a, b = world.blocks[n], world.blocks[m]
            if (
                a["fid"] < b["fid"]
                and (overlap_area := polygons[n].shared_area(polygons[m], lines=50_000))
                > 1
            ):
                same_code = (
                    a["mancodigo"] is not None and a["mancodigo"] == b["mancodigo"]
                )
                min_area = min(polygons[n].area(), polygons[m].area())
                expected.append(
                    (
                        a["fid"],
                        b["fid"],
                        overlap_area,
                        overlap_area / min_area,
                        same_code,
                    )
                )
    assert_rows_equal(rows, expected, tolerance=0.01)


@checks(shapes.split_park_polygons)
def test_splits_multipolygons_by_ring_orientation(rows, world):
    expected = []
    for park, shape in world.shapes_by_id("parks").items():
        polygons = []
        for ring in shape.parts if shape else []:
            if not polygons or plane.signed_area(ring) < 0:
                polygons.append([])
            polygons[-1].append(ring)
        for part_no, rings in enumerate(polygons, 1):
            exterior, *holes = (abs(plane.signed_area(ring)) for ring in rings)
            expected.append(
                (
                    park,
                    part_no,
                    len(holes),
                    exterior - sum(holes),
                    plane.Shape("polygon", rings).length,
                )
            )
    assert_rows_equal(rows, expected)


@checks(shapes.simplify_park_outlines)
def test_simplified_outlines_stay_within_five_metres(rows, world):
    parks = {
        park: shape for park, shape in world.shapes_by_id("parks").items() if shape
    }
    assert sorted(row["park_id"] for row in rows) == sorted(parks)
    for row in rows:
        rings = [plane.close_ring(ring) for ring in parks[row["park_id"]].parts]
        expected_counts = (
            len(rings),
            sum(map(len, rings)),
            sum(map(len, row["rings"])),
        )
        assert (
            row["ring_count"],
            row["vertices_before"],
            row["vertices_after"],
        ) == expected_counts
        for ring, simplified in zip(rings, row["rings"], strict=True):
            assert plane.is_valid_simplification(ring, np.array(simplified), 5.0)
