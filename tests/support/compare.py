"""Assertions shared by the tests."""

import math

import numpy as np
import pytest

from tests.support import plane


def checks(query):
    """Mark a test that receives the query's result as its ``rows`` fixture."""
    return pytest.mark.checks(query=query)


def assert_rows_equal(actual, expected, tolerance=1e-4):
    """Assert that rows are equal, ignoring order. Actual rows may be dicts; floats may differ by ``tolerance``."""
    actual = sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if a != e and not _is_close(a, e, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ; got and expected: {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_buffer(row, shapes, distance=800.0):
    """Assert that the row's rings are closed, simple, about ``distance`` from the shapes, and match its area and extent."""
    rings = [np.array(ring) for ring in row["rings"]]
    buffer = plane.Shape("polygon", rings)
    tolerance = distance / 400
    assert all((ring[0] == ring[-1]).all() and len(ring) >= 4 for ring in rings)
    assert not plane.is_self_intersecting(buffer.edges)

    boundary_points = np.concatenate(
        [buffer.edges[:, :2], (buffer.edges[:, :2] + buffer.edges[:, 2:]) / 2]
    )
    assert (
        np.abs(
            plane.distance_to_nearest(boundary_points, shapes, 2 * distance) - distance
        ).max()
        <= tolerance
    )
    bbox_min = buffer.box[:2]
    bbox_max = buffer.box[2:]
    sample_points = np.random.default_rng(0).uniform(
        bbox_min - 50 * tolerance, bbox_max + 50 * tolerance, (100, 2)
    )
    sample_points = np.concatenate(
        [
            sample_points,
            [shape.centre for shape in shapes],
            [shape.vertices[0] for shape in shapes],
        ]
    )
    distances = plane.distance_to_nearest(sample_points, shapes, 2 * distance)
    inside = buffer.contains(sample_points)
    assert (
        inside[distances < distance - tolerance].all()
        and not inside[distances > distance + tolerance].any()
    )

    assert row["area_m2"] == pytest.approx(-sum(map(plane.signed_area, rings)))
    if "width_m" in row:
        assert (row["width_m"], row["height_m"]) == pytest.approx(bbox_max - bbox_min)


def assert_valid_rings(rings, original):
    """Assert that the rings are closed, simple and cover the same region as ``original``, with shells before their holes."""
    rings = [np.array(ring) for ring in rings]
    cleaned = plane.Shape("polygon", rings)
    assert all(
        (ring[0] == ring[-1]).all()
        and len(np.unique(ring, axis=0)) == len(ring) - 1 >= 3
        for ring in rings
    )
    assert not plane.is_self_intersecting(cleaned.edges)

    sample_points = np.random.default_rng(0).uniform(
        original.box[:2], original.box[2:], (200, 2)
    )
    polygon_masks = []
    for ring in rings:
        inside = plane.Shape("polygon", [ring]).contains(sample_points)
        if plane.signed_area(ring) < 0:
            polygon_masks.append(inside)
        else:
            assert polygon_masks[-1][inside].all()
            polygon_masks[-1] &= ~inside
    assert (np.sum(polygon_masks, axis=0) == original.contains(sample_points)).all()


def _sort_key(row):
    strings = [repr(value) for value in row if isinstance(value, str)]
    integers = [
        int(value) for value in row if isinstance(value, (int, np.integer, np.bool_))
    ]
    return (
        strings,
        integers,
        [f"{value:.2f}" if isinstance(value, float) else str(value) for value in row],
    )


def _is_close(a, b, tolerance):
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
