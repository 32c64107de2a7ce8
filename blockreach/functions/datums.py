"""Reference ellipsoids and geocentric transformations between GRS80 and other datums.

Geometries are 2D, so each vertex is assumed to have height 0 on GRS80, and its height on the other ellipsoid is
dropped. Assuming height 0 there too could introduce centimetres of error, so the inverse transformation instead
intersects the other ellipsoid's normal with GRS80, which makes it an exact inverse.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ellipsoid:
    """A datum's reference ellipsoid, with the semi-major axis in metres."""

    semi_major_axis: float
    inverse_flattening: float

    def __post_init__(self) -> None:
        if not (
            6e6 < self.semi_major_axis < 7e6
            and 100 < self.inverse_flattening < math.inf
        ):
            raise ValueError(
                f"{self} is no figure of the Earth; give the axis in metres, and 1/f rather than f"
            )

    @property
    def flattening(self) -> float:
        """The flattening ``(a - b) / a``, where ``a`` and ``b`` are the semi-major and semi-minor axes."""
        return 1 / self.inverse_flattening

    @property
    def squared_eccentricity(self) -> float:
        """The square of the first eccentricity."""
        return self.flattening * (2 - self.flattening)


GRS80 = Ellipsoid(6378137.0, 298.257222101)
WGS84 = Ellipsoid(6378137.0, 298.257223563)


@dataclass(frozen=True)
class Helmert:
    """A Helmert transformation that maps a geocentric position P to ``translation + scale * (P + rotation x P)``.

    The translation is in metres and the rotation in radians. By default the parameters transform from GRS80 to the
    other datum. Set ``to_grs80`` if they describe the opposite direction, as those in GIS files do.
    """

    translation: tuple[float, float, float]
    rotation: tuple[float, float, float] = (0.0, 0.0, 0.0)
    scale: float = 1.0
    to_grs80: bool = False

    def __post_init__(self) -> None:
        for name in ("translation", "rotation"):
            vector = tuple(map(float, getattr(self, name)))
            if len(vector) != 3 or not all(map(math.isfinite, vector)):
                raise ValueError(
                    f"the {name} must be three finite numbers, got {vector}"
                )
            object.__setattr__(self, name, vector)
        if not (abs(self.scale - 1) < 1e-3 and max(map(abs, self.rotation)) < 1e-3):
            raise ValueError(
                f"give the scale as a factor near 1, and the rotation in radians; got {self}"
            )

    def affine(self, to_grs80: bool) -> np.ndarray:
        """Return the 3x4 affine matrix for the given direction, with the translation in the last column."""
        matrix = np.eye(4)
        matrix[:3, :3] = self.scale * (np.eye(3) + np.cross(self.rotation, np.eye(3)).T)
        matrix[:3, 3] = self.translation
        return (matrix if to_grs80 == self.to_grs80 else np.linalg.inv(matrix))[:3]


def onto_datum(
    lon: np.ndarray, lat: np.ndarray, ellipsoid: Ellipsoid, shift: Helmert
) -> np.ndarray:
    """Transform longitudes and latitudes from GRS80 to another datum, using Bowring's formula (1976)."""
    e2 = ellipsoid.squared_eccentricity
    axis_ratio = 1 - ellipsoid.flattening
    semi_major = ellipsoid.semi_major_axis
    forward = shift.affine(to_grs80=False)
    x, y, z = (
        _rotate_and_scale(_geodetic_to_geocentric(lon, lat, GRS80)[1], forward)
        + forward[:, 3:]
    )
    xy_radius = np.hypot(x, y)
    reduced_lat = np.arctan2(z, axis_ratio * xy_radius)
    rise = z + e2 * semi_major / axis_ratio * np.sin(reduced_lat) ** 3
    run = xy_radius - e2 * semi_major * np.cos(reduced_lat) ** 3
    return np.degrees([np.arctan2(y, x), np.arctan2(rise, run)])


def from_datum(
    lon: np.ndarray, lat: np.ndarray, ellipsoid: Ellipsoid, shift: Helmert
) -> np.ndarray:
    """Transform longitudes and latitudes from another datum to GRS80. This is the inverse of ``onto_datum``."""
    inverse = shift.affine(to_grs80=True)
    axis_ratio_sq = 1 - GRS80.squared_eccentricity

    def scaled_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute the dot product with the z-axis scaled so that GRS80 becomes a sphere."""
        return a[0] * b[0] + a[1] * b[1] + a[2] * b[2] / axis_ratio_sq

    normal, surface = _geodetic_to_geocentric(lon, lat, ellipsoid)
    origin = _rotate_and_scale(surface, inverse) + inverse[:, 3:]
    direction = _rotate_and_scale(normal, inverse)
    residual = scaled_dot(origin, origin) - GRS80.semi_major_axis**2
    slope = scaled_dot(origin, direction)
    height = -residual / (
        slope + np.sqrt(slope * slope - residual * scaled_dot(direction, direction))
    )
    x, y, z = origin + height * direction
    return np.degrees([np.arctan2(y, x), np.arctan2(z, axis_ratio_sq * np.hypot(x, y))])


def _geodetic_to_geocentric(
    lon: np.ndarray, lat: np.ndarray, ellipsoid: Ellipsoid
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ellipsoid's unit normals and geocentric surface points at the given coordinates, as 3xN arrays."""
    e2 = ellipsoid.squared_eccentricity
    lon = np.radians(lon)
    lat = np.radians(lat)
    normal = np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    radius = ellipsoid.semi_major_axis / np.sqrt(1 - e2 * normal[2] * normal[2])
    return normal, np.array([[1], [1], [1 - e2]]) * radius * normal


def _rotate_and_scale(points: np.ndarray, affine: np.ndarray) -> np.ndarray:
    """Apply an affine transformation without its translation.

    Avoids matrix multiplication, whose rounding can depend on a vertex's position in the batch.
    """
    return sum(affine[:, [n]] * points[n] for n in range(3))
