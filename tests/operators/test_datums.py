"""Tests for datum transformations: reference points, round trips and stored CRS metadata."""

import dataclasses
import itertools

import numpy as np
import pytest

from blockreach.cli import main
from blockreach.functions import crs_text
from blockreach.functions.datums import GRS80, Ellipsoid, Helmert
from blockreach.functions.projection import (
    PROJECTED_SYSTEMS,
    CoordinateSystem,
    TransverseMercator,
)
from blockreach.jobs.exchange import convert_layer
from blockreach.operators.layers import get_crs, point_layer, reproject
from blockreach.plans.exports import OLD_SURVEY
from blockreach.sources.locations import open_layer
from blockreach.sources.stored import write_layer
from tests.support.samples import make_sample_blocks, table

SAMPLE_POINTS = list(itertools.product([1e6, -400_000.0, 2_400_000.0], repeat=2))


def moved(spark, points, *crs_chain):
    layer = point_layer(
        table(spark, "lon double, lat double", points), srid=crs_chain[0]
    )
    for crs in crs_chain[1:]:
        layer = reproject(layer, crs)
    return np.array(
        [row[0] for row in layer.selectExpr("geometry.parts[0][0]").collect()]
    )


def test_false_origin_reprojects_to_known_old_survey_coordinates(spark):
    assert moved(spark, SAMPLE_POINTS[:1], 3116, OLD_SURVEY)[0] == pytest.approx(
        [2_101_952.478, 2_066_283.013], abs=1e-3
    )


def test_helmert_rotation_and_translation_match_hand_computed_values(spark):
    rotated_crs = CoordinateSystem(GRS80, Helmert((0, 0, 0), rotation=(0, 0, 1e-5)))
    assert moved(spark, [(-74.0, 0.0)], 4326, rotated_crs)[0] == pytest.approx(
        [-74 + np.degrees(1e-5), 0], abs=1e-11
    )
    east_offset = 100 * np.array([np.sin(np.radians(74)), np.cos(np.radians(74)), 0])
    translated = moved(
        spark,
        [(-74.0, 0.0)],
        4326,
        CoordinateSystem(OLD_SURVEY.ellipsoid, Helmert(east_offset)),
    )
    assert translated[0] == pytest.approx(
        [-74 + np.degrees(np.arctan(100 / 6_378_137)), 0], abs=1e-11
    )


def test_projection_on_custom_ellipsoid_matches_published_example(spark):
    # Example from Snyder, "Map Projections: A Working Manual" (1987), using the Clarke ellipsoid.
    geographic_crs = CoordinateSystem(Ellipsoid(6_378_206.4, 294.9786982))
    projected_crs = dataclasses.replace(
        geographic_crs, grid=TransverseMercator(0, -75, 0.9996, 0, 0)
    )
    layer = point_layer(
        table(spark, "lon double, lat double", [(-73.5, 40.5)]), srid=None
    )
    result = reproject(
        layer.withMetadata("geometry", {"system": crs_text.to_json(geographic_crs)}),
        projected_crs,
    )
    assert result.first().geometry.parts[0][0] == pytest.approx(
        [127_106.5, 4_484_124.4], abs=0.06
    )


def test_datum_round_trip_preserves_vertices_across_mapped_area(spark):
    assert (
        np.abs(
            moved(spark, SAMPLE_POINTS, 3116, OLD_SURVEY, 3116) - SAMPLE_POINTS
        ).max()
        < 1e-5
    )


def test_wkt_round_trip_preserves_crs(spark):
    parsed = crs_text.from_wkt(crs_text.to_wkt(OLD_SURVEY))
    assert (parsed.ellipsoid, parsed.grid, parsed.shift.to_grs80) == (
        OLD_SURVEY.ellipsoid,
        OLD_SURVEY.grid,
        True,
    )
    assert (
        np.abs(
            moved(spark, SAMPLE_POINTS, 3116, parsed)
            - moved(spark, SAMPLE_POINTS, 3116, OLD_SURVEY)
        ).max()
        < 2e-3
    )
    assert crs_text.from_wkt(crs_text.to_wkt(9377)).grid == PROJECTED_SYSTEMS[9377]


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("Transverse_Mercator", "Polyconic"),
        ('"metre",1', '"foot",0.3048'),
        ('"Greenwich",0', '"Bogota",-74.08'),
    ],
)
def test_from_wkt_rejects_unsupported_crs(old, new):
    with pytest.raises(ValueError, match="not supported"):
        crs_text.from_wkt(crs_text.to_wkt(OLD_SURVEY).replace(old, new))


@pytest.mark.parametrize("form", ["old", "old#manzanas"])
def test_layer_round_trips_using_stored_crs_metadata(spark, tmp_path, form):
    write_layer(make_sample_blocks(spark), f"{tmp_path}/blocks")
    crs_args = "--ellipsoid 6378388 297 --translation -221.9 -274.1 397.6 --rotation 13.6 -2.2 -13.6"
    crs_args += " --scale 1.0000022 --grid 4 -75 0.9996 2000000 2000000"
    main(["convert", f"{tmp_path}/blocks", f"{tmp_path}/{form}", *crs_args.split()])
    converted = open_layer(spark, f"{tmp_path}/{form}")
    assert (get_crs(converted).grid, get_crs(converted).shift.translation) == (
        OLD_SURVEY.grid,
        OLD_SURVEY.shift.translation,
    )
    assert min(converted.collect()).geometry.parts[0][0] == pytest.approx(
        [2_101_952.478, 2_066_283.013], abs=1e-3
    )

    restored = convert_layer(spark, f"{tmp_path}/{form}", f"{tmp_path}/back")
    for actual, original in zip(
        sorted(restored.collect()),
        sorted(make_sample_blocks(spark).collect()),
        strict=True,
    ):
        assert actual.mancodigo == original.mancodigo
        assert (
            np.abs(np.subtract(actual.geometry.parts, original.geometry.parts)).max()
            < 1e-5
        )


def test_convert_layer_rejects_missing_datum_shift(spark, tmp_path):
    no_shift_crs = dataclasses.replace(OLD_SURVEY, shift=None)
    write_layer(
        point_layer(
            table(spark, "lon double, lat double", [(2e6, 2e6)]), srid=no_shift_crs
        ),
        f"{tmp_path}/old",
    )
    with pytest.raises(ValueError, match="shift is not given"):
        convert_layer(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert not (tmp_path / "new").exists()
    assert (
        convert_layer(
            spark, f"{tmp_path}/old", f"{tmp_path}/new", source_crs=OLD_SURVEY
        )
        .first()
        .geometry.bbox
    )


@pytest.mark.parametrize(
    "build",
    [lambda: Ellipsoid(6_378_388, 1 / 297), lambda: Helmert((1, 2, 3), scale=2.2)],
)
def test_rejects_datum_parameters_in_wrong_units(build):
    with pytest.raises(ValueError, match="give the"):
        build()
