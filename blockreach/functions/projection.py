"""Coordinate reference systems (CRS) and the Transverse Mercator formulas that convert between them.

A CRS is either a supported EPSG code or a custom ``CoordinateSystem``. The forward and inverse projections both
use the fourth-order Krueger series (Karney, "Transverse Mercator with an accuracy of a few nanometers",
J. Geodesy 85, 2011), which is accurate to well under 1 mm within the valid bounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from blockreach.functions.datums import (
    GRS80,
    WGS84,
    Ellipsoid,
    Helmert,
    from_datum,
    onto_datum,
)
from blockreach.functions.sqltext import double, let, struct
from blockreach.kernels import arrays

EPSG_WGS84 = 4326
METRES = 3116
EPSG_MAGNA_SIRGAS = 4686
EPSG_WEB_MERCATOR = 3857
# No datum shift is needed between these systems.
GEOGRAPHIC_SYSTEMS = (EPSG_WGS84, EPSG_MAGNA_SIRGAS)


@dataclass(frozen=True)
class TransverseMercator:
    """Projection parameters for a grid in metres, with its origin in degrees."""

    latitude: float
    longitude: float
    scale: float = 1.0
    false_easting: float = 1_000_000.0
    false_northing: float = 1_000_000.0


@dataclass(frozen=True)
class CoordinateSystem:
    """A CRS definition: projected if ``grid`` is set, otherwise geographic (longitude and latitude).

    Datums based on GRS80 or WGS84 need no ``shift``. Any other datum requires one for conversion, because assuming a
    zero shift would displace geometries by hundreds of metres.
    """

    ellipsoid: Ellipsoid = GRS80
    shift: Helmert | None = None
    grid: TransverseMercator | None = None


Crs = int | CoordinateSystem

# Keyed by EPSG code: the five MAGNA-SIRGAS zones, the national grid and UTM zone 18N.
PROJECTED_SYSTEMS = {
    3114: TransverseMercator(4.596200416667, -80.077507916667),
    3115: TransverseMercator(4.596200416667, -77.077507916667),
    3116: TransverseMercator(4.596200416667, -74.077507916667),
    3117: TransverseMercator(4.596200416667, -71.077507916667),
    3118: TransverseMercator(4.596200416667, -68.077507916667),
    9377: TransverseMercator(4.0, -73.0, 0.9992, 5_000_000.0, 2_000_000.0),
    32618: TransverseMercator(0.0, -75.0, 0.9996, 500_000.0, 0.0),
}
SUPPORTED_EPSG_CODES = sorted(
    [EPSG_WEB_MERCATOR, *GEOGRAPHIC_SYSTEMS, *PROJECTED_SYSTEMS]
)

# Valid bounds: (west, south, east, north) in degrees, and the half-extent around a projected CRS's false origin.
_VALID_BOUNDS_DEGREES = (-84.0, -6.0, -64.0, 16.0)
_VALID_HALF_EXTENT_M = 1_500_000.0

_XI_TERM = "sin({k} * z.xi) * cosh({k} * z.eta)"
_ETA_TERM = "cos({k} * z.xi) * sinh({k} * z.eta)"


def resolve_crs(crs: Crs) -> CoordinateSystem:
    """Resolve a CRS to its datum and grid. Web Mercator resolves to its underlying geographic CRS."""
    if isinstance(crs, CoordinateSystem):
        return crs
    if crs not in SUPPORTED_EPSG_CODES:
        raise ValueError(
            f"EPSG:{crs} is not supported; use one of {SUPPORTED_EPSG_CODES}, or describe it as a CoordinateSystem"
        )
    return CoordinateSystem(grid=PROJECTED_SYSTEMS.get(crs))


def get_valid_bounds(crs: Crs) -> tuple[float, float, float, float]:
    """Return the bounding box of valid coordinates, used to catch errors such as (0, 0) or swapped axes."""
    if crs == EPSG_WEB_MERCATOR:
        west, south, east, north = map(math.radians, _VALID_BOUNDS_DEGREES)
        bounds = west, math.asinh(math.tan(south)), east, math.asinh(math.tan(north))
        return tuple(GRS80.semi_major_axis * bound for bound in bounds)
    if (grid := resolve_crs(crs).grid) is None:
        return _VALID_BOUNDS_DEGREES
    x, y = grid.false_easting, grid.false_northing
    return (
        x - _VALID_HALF_EXTENT_M,
        y - _VALID_HALF_EXTENT_M,
        x + _VALID_HALF_EXTENT_M,
        y + _VALID_HALF_EXTENT_M,
    )


def get_datum_shifts(
    source: Crs, target: Crs
) -> list[Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Return the longitude/latitude transforms between two datums. Raises ``ValueError`` if a shift is unknown."""
    source_crs = resolve_crs(source)
    target_crs = resolve_crs(target)
    shifts = []
    if (source_crs.ellipsoid, source_crs.shift) != (
        target_crs.ellipsoid,
        target_crs.shift,
    ):
        for system, apply_shift in ((source_crs, from_datum), (target_crs, onto_datum)):
            if system.shift:
                shifts.append(
                    partial(apply_shift, ellipsoid=system.ellipsoid, shift=system.shift)
                )
            elif system.ellipsoid not in (GRS80, WGS84):
                raise ValueError(
                    f"{system.ellipsoid} belongs to another datum, whose shift is not given"
                )
    return shifts


def project_parts(shapes: pa.Array, source: Crs, target: Crs) -> pa.Array:
    """Reproject a batch of geometries, applying any datum shift and dropping Z. Null inputs yield no parts."""
    source_crs = resolve_crs(source)
    target_crs = resolve_crs(target)
    radius = GRS80.semi_major_axis
    x, y, *sizes = arrays.read_parts(shapes)
    if source == EPSG_WEB_MERCATOR:
        x, y = np.degrees([x / radius, np.arctan(np.sinh(y / radius))])
    elif source_crs.grid:
        x, y = _ProjectionSeries(source_crs).to_degrees(x, y)
    for apply_shift in get_datum_shifts(source, target):
        x, y = apply_shift(x, y)
    if target == EPSG_WEB_MERCATOR:
        x = radius * np.radians(x)
        y = radius * np.arcsinh(np.tan(np.radians(y)))
    elif target_crs.grid:
        x, y = _ProjectionSeries(target_crs).to_metres(x, y)
    return arrays.write_parts(arrays.Parts(x, y, *sizes))


def project_parts_sql(parts: str, source: Crs, target: Crs) -> str:
    """Build the SQL equivalent of ``project_parts``, avoiding a Python UDF. Datum shifts are not supported."""
    if get_datum_shifts(source, target):
        raise ValueError(
            "these systems are on different datums; convert the layer with reproject()"
        )
    source_crs = resolve_crs(source)
    target_crs = resolve_crs(target)
    radius = double(GRS80.semi_major_axis)
    if source == EPSG_WEB_MERCATOR:
        vertex = f"array(degrees(vertex[0] / {radius}), degrees(atan(sinh(vertex[1] / {radius}))))"
    elif source_crs.grid:
        vertex = _ProjectionSeries(source_crs).inverse("vertex")
    else:
        vertex = "vertex" if target_crs.grid else "slice(vertex, 1, 2)"
    if target == EPSG_WEB_MERCATOR:
        vertex = let(
            f"array({radius} * radians(place[0]), {radius} * asinh(tan(radians(place[1]))))",
            place=vertex,
        )
    elif target_crs.grid:
        vertex = let(_ProjectionSeries(target_crs).forward("place"), place=vertex)
    return f"transform({parts}, part -> transform(part, vertex -> {vertex}))"


class _ProjectionSeries:
    """Transverse Mercator formulas for a given grid and ellipsoid, implemented in both SQL and NumPy."""

    def __init__(self, system: CoordinateSystem) -> None:
        ellipsoid = system.ellipsoid
        self._grid = system.grid
        n = ellipsoid.flattening / (2 - ellipsoid.flattening)
        self._eccentricity = e = math.sqrt(ellipsoid.squared_eccentricity)
        # Scaled rectifying radius: projected metres per radian of the series.
        self._radius = self._grid.scale * (
            ellipsoid.semi_major_axis / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        )

        # Series coefficients: sphere to plane, plane to sphere, and conformal to geodetic latitude.
        self._to_plane = (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        )
        self._to_sphere = (
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
            17 * n**3 / 480 - 37 * n**4 / 840,
            4397 * n**4 / 161280,
        )
        self._to_geodetic = (
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
            56 * n**3 / 15 - 136 * n**4 / 35,
            4279 * n**4 / 630,
        )

        phi = math.radians(self._grid.latitude)
        xi = math.atan(
            math.sinh(math.asinh(math.tan(phi)) - e * math.atanh(e * math.sin(phi)))
        )
        arc = xi + sum(
            c * math.sin(2 * j * xi) for j, c in enumerate(self._to_plane, 1)
        )
        self._equator_northing = self._grid.false_northing - self._radius * arc

    def forward(self, vertex: str) -> str:
        e = double(self._eccentricity)
        radius = double(self._radius)
        sin_lat = f"sin(radians({vertex}[1]))"
        x = f"{double(self._grid.false_easting)} + {radius} * (z.eta + {_series_sum_sql(self._to_plane, _ETA_TERM)})"
        y = f"{double(self._equator_northing)} + {radius} * (z.xi + {_series_sum_sql(self._to_plane, _XI_TERM)})"
        return let(
            f"array({x}, {y})",
            sphere=struct(
                tangent=f"sinh(atanh({sin_lat}) - {e} * atanh({e} * {sin_lat}))",
                turn=f"radians({vertex}[0] - {double(self._grid.longitude)})",
            ),
            z=struct(
                xi="atan2(sphere.tangent, cos(sphere.turn))",
                eta="atanh(sin(sphere.turn) / sqrt(1 + sphere.tangent * sphere.tangent))",
            ),
        )

    def inverse(self, vertex: str) -> str:
        radius = double(self._radius)
        coeffs = self._to_sphere
        longitude = f"{double(self._grid.longitude)} + degrees(atan2(sinh(sphere.eta), cos(sphere.xi)))"
        latitude = f"degrees(conformal + {_series_sum_sql(self._to_geodetic, 'sin({k} * conformal)')})"
        return let(
            f"array({longitude}, {latitude})",
            z=struct(
                xi=f"({vertex}[1] - {double(self._equator_northing)}) / {radius}",
                eta=f"({vertex}[0] - {double(self._grid.false_easting)}) / {radius}",
            ),
            sphere=struct(
                xi=f"z.xi - {_series_sum_sql(coeffs, _XI_TERM)}",
                eta=f"z.eta - {_series_sum_sql(coeffs, _ETA_TERM)}",
            ),
            conformal="asin(sin(sphere.xi) / cosh(sphere.eta))",
        )

    def to_metres(
        self, lon: np.ndarray, lat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        e = self._eccentricity
        sin_lat = np.sin(np.radians(lat))
        delta_lon = np.radians(lon - self._grid.longitude)
        tangent = np.sinh(np.arctanh(sin_lat) - e * np.arctanh(e * sin_lat))
        z = np.arctan2(tangent, np.cos(delta_lon)) + 1j * np.arctanh(
            np.sin(delta_lon) / np.sqrt(1 + tangent * tangent)
        )
        z = z + _sine_series(self._to_plane, z)
        return (
            self._grid.false_easting + self._radius * z.imag,
            self._equator_northing + self._radius * z.real,
        )

    def to_degrees(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = (y - self._equator_northing) / self._radius + 1j * (
            (x - self._grid.false_easting) / self._radius
        )
        sphere = z - _sine_series(self._to_sphere, z)
        conformal_lat = np.arcsin(np.sin(sphere.real) / np.cosh(sphere.imag))
        longitude = self._grid.longitude + np.degrees(
            np.arctan2(np.sinh(sphere.imag), np.cos(sphere.real))
        )
        return longitude, np.degrees(
            conformal_lat + _sine_series(self._to_geodetic, conformal_lat)
        )


def _sine_series(coefficients: tuple[float, ...], angle: np.ndarray) -> np.ndarray:
    return sum(c * np.sin(2 * j * angle) for j, c in enumerate(coefficients, 1))


def _series_sum_sql(coefficients: tuple[float, ...], term_template: str) -> str:
    terms = (
        f"{double(c)} * {term_template.format(k=double(2 * j))}"
        for j, c in enumerate(coefficients, 1)
    )
    return f"({' + '.join(terms)})"
