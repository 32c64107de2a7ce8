"""Tests for reprojection, geometry validation and string column handling."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from blockreach.functions import geometry as geo
from blockreach.functions.cells import numeric_column_or_default, to_number
from blockreach.functions.projection import PROJECTED_SYSTEMS
from blockreach.functions.urls import ImageStore
from blockreach.operators import layers
from tests.support import plane
from tests.support.samples import table

SAMPLE_POINTS = [
    (lon, lat)
    for lon in (-83.9, -74.2, -74.077507916667, -64.1)
    for lat in (-5.9, 0.0, 4.5, 15.9)
]


def vertices(layer):
    return np.array(
        [row[0] for row in layer.selectExpr("geometry.parts[0][0]").collect()]
    )


def test_projection_is_accurate_across_mapped_area(spark):
    projected = vertices(
        layers.reproject(
            layers.point_layer(table(spark, "lon double, lat double", SAMPLE_POINTS))
        )
    )
    assert np.abs(projected - plane.to_metres(SAMPLE_POINTS)).max() < 1e-5
    assert projected[SAMPLE_POINTS.index((-74.2, 4.5))] == pytest.approx(
        [986_405.9877, 989_363.1770], abs=1e-3
    )


@pytest.mark.parametrize("srid", [*PROJECTED_SYSTEMS, 3857, 4686])
def test_reprojection_round_trip_preserves_coordinates(spark, srid):
    coords = [(-74.2, 4.5), (-77.0, 1.0), (-71.0, 11.0)]
    reprojected = layers.reproject(
        layers.point_layer(table(spark, "lon double, lat double", coords)), srid
    )
    assert layers.reproject(reprojected, srid) is reprojected
    assert np.abs(vertices(layers.reproject(reprojected, 4326)) - coords).max() < 1e-10
    assert (
        np.abs(
            vertices(layers.reproject(reprojected, 3116)) - plane.to_metres(coords)
        ).max()
        < 1e-5
    )


@pytest.mark.parametrize(
    ("srid", "x", "y"), [(4686, -74.2, 4.5), (3857, -8_259_906.2169, 501_453.5101)]
)
def test_magna_sirgas_and_web_mercator_reproject_to_same_coordinates(spark, srid, x, y):
    points = layers.point_layer(
        table(spark, "lon double, lat double", [(x, y), (0.0, 0.0)]), srid=srid
    )
    (actual,) = vertices(layers.filter_usable_geometries(layers.reproject(points)))
    assert actual == pytest.approx([986_405.9877, 989_363.1770], abs=1e-3)


def test_reproject_rejects_missing_or_unsupported_crs(spark):
    points = layers.point_layer(table(spark, "lon double, lat double", SAMPLE_POINTS))
    with pytest.raises(ValueError, match="no CRS"):
        layers.reproject(points.withMetadata("geometry", {}))
    with pytest.raises(ValueError, match="no column geometry"):
        layers.reproject(points.drop("geometry"))
    with pytest.raises(ValueError, match="EPSG:21897 is not supported"):
        layers.reproject(points, 21897)


def test_invalid_geometries_are_retained_but_not_usable(spark):
    valid = [[[-74.0, 4.0, math.nan], [-64.0, 16.0]]]
    invalid = [
        None,
        [],
        [[]],
        [None],
        [[None]],
        [[[-74.0]]],
        [[[-74.0, None]]],
        [[[math.nan, 4.0]]],
        [[[4.0, -74.0]]],
    ]
    rows = [(n, parts) for n, parts in enumerate([valid, *invalid, [*valid, []]])]
    lines = layers.reproject(
        layers.line_layer(
            table(spark, f"id int, paths {geo.PARTS_TYPE}", rows), "paths", 4326
        )
    )
    assert [row.id for row in layers.filter_usable_geometries(lines).collect()] == [0]
    assert layers.drop_null_geometry(lines).count() == len(rows)
    lines_with_nulls = layers.with_geometry(
        lines, when(col("id") > 1, col("geometry")), 3116
    )
    assert layers.drop_null_geometry(lines_with_nulls).count() == len(rows) - 2


def test_to_number_parses_only_decimal_strings(spark):
    expected = {"3.0": 3.0, " 7 ": 7.0, "-.5e1": -5.0, "+5.": 5.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1d", "3,5", "0x10", "", ".", "7\n", "\t7", "٣", None]
    )
    result = table(spark, "cell string", [(text,) for text in expected]).select(
        "cell", to_number(col("cell"))
    )
    assert dict(result.collect()) == expected


def test_numeric_column_or_default_handles_numeric_missing_and_dotted_columns(spark):
    df = table(spark, "`Stops.Count` double", [(2.0,), (math.nan,)])
    result = df.select(
        numeric_column_or_default(df, "stops.count"),
        numeric_column_or_default(df, "parks"),
        numeric_column_or_default(df, "parks", 0.0),
    )
    assert result.collect() == [(2.0, None, 0.0), (None, None, 0.0)]


def test_image_url_appends_path_verbatim(spark):
    paths = table(spark, "path string", [("a b.jpg",), ("/x",), (" ",), ("",), (None,)])
    prefix = "https://example.test/storage/v1/object/public/photos/"
    urls = [
        row[0]
        for row in paths.select(
            ImageStore("https://example.test//", "photos").url(col("path"))
        ).collect()
    ]
    assert urls == [f"{prefix}a b.jpg", f"{prefix}/x", f"{prefix} ", None, None]
