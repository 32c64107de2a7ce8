"""Serialize and parse the coordinate reference system (CRS) metadata stored with a layer.

GIS files use well-known text version 1 (WKT1). It only defines the datum shift to WGS84, and inverting a shift is
accurate only to a few millimetres, so a custom CRS is also stored as JSON with its original parameters.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import asdict, astuple

from blockreach.functions.datums import GRS80, WGS84, Ellipsoid, Helmert
from blockreach.functions.projection import (
    EPSG_WGS84,
    EPSG_MAGNA_SIRGAS,
    EPSG_WEB_MERCATOR,
    CoordinateSystem,
    Crs,
    TransverseMercator,
    resolve_crs,
)

# SRID written to files for a CRS that has no EPSG code.
CUSTOM_SRID = 100_000

# Name, datum and ellipsoid of each geographic CRS, keyed by EPSG code.
_GEOGRAPHIC_WKT = {
    EPSG_WGS84: '"WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]]',
    EPSG_MAGNA_SIRGAS: (
        '"MAGNA-SIRGAS",DATUM["Marco_Geocentrico_Nacional_de_Referencia",'
        'SPHEROID["GRS 1980",6378137,298.257222101],TOWGS84[0,0,0,0,0,0,0]]'
    ),
}
_ANGULAR_UNITS_WKT = 'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]'
# Projection parameters and their defaults, in ``TransverseMercator`` field order.
_PROJECTION_PARAMETERS = {
    "latitude_of_origin": 0.0,
    "central_meridian": 0.0,
    "scale_factor": 1.0,
    "false_easting": 0.0,
    "false_northing": 0.0,
}
_WKT_NODE_PATTERN = re.compile(
    r'(\w+)\s*\[\s*(?:"([^"]*)")?((?:[\s,]*[-+.\d][-+.\deE]*)*)'
)
_ARC_SECOND = math.radians(1 / 3600)


def get_srid(crs: Crs) -> int:
    """Return the EPSG code, or ``CUSTOM_SRID`` for a custom CRS."""
    return CUSTOM_SRID if isinstance(crs, CoordinateSystem) else crs


def to_json(crs: CoordinateSystem) -> str:
    """Serialize a full CRS definition to JSON."""
    return json.dumps(asdict(crs))


def from_json(text: str) -> CoordinateSystem:
    """Deserialize a CRS written by ``to_json``."""
    fields = json.loads(text)
    field_types = {"ellipsoid": Ellipsoid, "shift": Helmert, "grid": TransverseMercator}
    return CoordinateSystem(
        **{
            name: fields[name] and cls(**fields[name])
            for name, cls in field_types.items()
        }
    )


def to_wkt(crs: Crs) -> str:
    """Serialize a CRS to WKT1."""
    is_epsg = not isinstance(crs, CoordinateSystem)
    authority = f',AUTHORITY["EPSG","{crs}"]' if is_epsg else ""
    if crs in _GEOGRAPHIC_WKT:
        return f"GEOGCS[{_GEOGRAPHIC_WKT[crs]},{_ANGULAR_UNITS_WKT}{authority}]"
    if crs == EPSG_WEB_MERCATOR:
        return (
            f'PROJCS["WGS 84 / Pseudo-Mercator",{to_wkt(EPSG_WGS84)},'
            f'PROJECTION["Popular_Visualisation_Pseudo_Mercator"],UNIT["metre",1]{authority}]'
        )
    system = resolve_crs(crs)
    name = "GRS 1980" if system.ellipsoid == GRS80 else "unnamed"
    spheroid = 'SPHEROID["{}",{},{}]'.format(name, *astuple(system.ellipsoid))
    geogcs = f'GEOGCS["{name}",DATUM["{name.replace(" ", "_")}",{spheroid}{_towgs84_wkt(system)}],{_ANGULAR_UNITS_WKT}]'
    if system.grid is None:
        return geogcs
    parameters = ",".join(
        f'PARAMETER["{key}",{value}]'
        for key, value in zip(_PROJECTION_PARAMETERS, astuple(system.grid))
    )
    crs_name = f"EPSG:{crs}" if is_epsg else "unnamed"
    return f'PROJCS["{crs_name}",{geogcs},PROJECTION["Transverse_Mercator"],{parameters},UNIT["metre",1]{authority}]'


def from_wkt(text: str) -> CoordinateSystem:
    """Parse WKT1 for a geographic CRS in degrees from Greenwich, or a Transverse Mercator projection in metres.

    Raises ``ValueError`` for any other CRS.
    """
    nodes: dict[str, dict[str, list[float]]] = {}
    for keyword, name, values in _WKT_NODE_PATTERN.findall(text):
        nodes.setdefault(keyword.upper(), {})[name.lower()] = list(
            map(float, values.replace(",", " ").split())
        )

    def get_values(keyword: str) -> list[float]:
        return [value for values in nodes.get(keyword, {}).values() for value in values]

    is_projected = "PROJCS" in nodes
    expected_units = [round(math.radians(1), 12), *([1.0] if is_projected else [])]
    if (
        len(get_values("SPHEROID")) != 2
        or any(get_values("PRIMEM"))
        or [round(unit, 12) for unit in get_values("UNIT")] != expected_units
        or list(nodes.get("PROJECTION", []))
        != (["transverse_mercator"] if is_projected else [])
        or not set(nodes.get("PARAMETER", [])) <= set(_PROJECTION_PARAMETERS)
    ):
        raise ValueError(
            f"this CRS is not supported, being neither degrees nor Transverse Mercator in metres: {text}"
        )
    parameters = {
        name: values[0] for name, values in nodes.get("PARAMETER", {}).items()
    }
    grid = (
        TransverseMercator(*(_PROJECTION_PARAMETERS | parameters).values())
        if is_projected
        else None
    )
    shift = None
    if towgs84 := get_values("TOWGS84"):
        towgs84 += [0.0] * (7 - len(towgs84))
        shift = Helmert(
            towgs84[:3],
            [angle * _ARC_SECOND for angle in towgs84[3:6]],
            1 + towgs84[6] / 1e6,
            to_grs80=True,
        )
    return CoordinateSystem(Ellipsoid(*get_values("SPHEROID")), shift, grid)


def _towgs84_wkt(crs: CoordinateSystem) -> str:
    """Build the TOWGS84 clause (metres, arc seconds, parts per million), or an empty string if the shift is unknown."""
    if crs.shift is None:
        return ",TOWGS84[0,0,0,0,0,0,0]" if crs.ellipsoid in (GRS80, WGS84) else ""
    matrix = crs.shift.affine(to_grs80=True)
    scale = matrix.trace() / 3
    angles = [
        (matrix[j, k] - matrix[k, j]) / (2 * scale * _ARC_SECOND)
        for j, k in ((2, 1), (0, 2), (1, 0))
    ]
    return ",TOWGS84[{}]".format(
        ",".join(
            f"{value:.12g}" for value in (*matrix[:, 3], *angles, (scale - 1) * 1e6)
        )
    )
