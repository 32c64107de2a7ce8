"""Edge-case rows for every table. All data is synthetic, including the malformed JSON and blobs.

The features form a separate town far from the sample towns. Coordinates are offsets in metres from ``EDGE_CASE_ORIGIN``.
"""

import datetime
import json
import math
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.plane import to_degrees

EDGE_CASE_ORIGIN = np.array([1_300_000.0, 1_400_000.0])
FIRST_ID = 9_000_000
NAN = math.nan
UUIDS = [f"00000000-0000-4000-a000-00000000abc{n:x}" for n in range(16)]


def box(x, y, width, height):
    """Return a rectangle as a closed clockwise ring."""
    return [[x, y], [x, y + height], [x + width, y + height], [x + width, y], [x, y]]


def place_in_metres(*parts):
    return [(EDGE_CASE_ORIGIN + np.array(part)).tolist() for part in parts]


def place_in_degrees(*parts):
    """Convert offsets in metres to longitude and latitude.

    Points are shifted by a few decimetres, as a point exactly on a boundary may fall on either side after projection.
    """
    return [
        to_degrees(np.add(part, (0.137, 0.291))).tolist()
        for part in place_in_metres(*parts)
    ]


def place(x, y):
    return place_in_degrees([[x, y]])[0][0]


def make_timestamp(month, day, hour=0, microsecond=0):
    return datetime.datetime(2025, month, day, hour, 0, 0, microsecond, datetime.UTC)


def encode_geopackage_blob(
    type_code, body, srid=3116, order="<", envelope=0, empty=False
):
    """Encode a GeoPackage geometry. ``body`` holds counts as ints, coordinates as floats and nested WKB as bytes."""
    flags = (order == "<") | envelope << 1 | empty << 4
    header = (
        b"GP\0"
        + struct.pack(f"{order}Bi", flags, srid)
        + bytes(8 * (0, 4, 6, 6, 8, 0)[envelope])
    )
    return header + encode_wkb(type_code, body, order)


def encode_wkb(type_code, body, order="<"):
    packed = (
        (
            n
            if isinstance(n, bytes)
            else struct.pack(order + ("I" if isinstance(n, int) else "d"), n)
        )
        for n in body
    )
    return struct.pack(f"{order}BI", order == "<", type_code) + b"".join(packed)


def _blocks():
    star = [
        [
            3_400 + 60 * math.cos(0.8 * math.pi * n),
            300 + 60 * math.sin(0.8 * math.pi * n),
        ]
        for n in range(5)
    ]
    horseshoe = [
        [0, 4_000],
        [0, 6_500],
        [2_500, 6_500],
        [2_500, 4_000],
        [1_500, 4_000],
        [1_500, 4_100],
        [2_400, 4_100],
    ]
    horseshoe += [
        [2_400, 6_400],
        [100, 6_400],
        [100, 4_100],
        [1_000, 4_100],
        [1_000, 4_000],
    ]
    geometries = [
        place_in_metres(box(0, 0, 2_500, 2_500)),
        place_in_metres(box(-4_000, 0, 3_000, 3_000), box(-3_500, 500, 2_000, 2_000)),
        place_in_metres(horseshoe),
        place_in_metres([[3_000, 0], [3_100, 100], [3_100, 0], [3_000, 100]]),
        place_in_metres(star),
        place_in_metres(
            box(3_000, 130, 100, 100), [[3_000, 180], [3_050, 160], [3_050, 200]]
        ),
        place_in_metres(box(3_130, 0, 50, 100), box(3_180, 0, 50, 100)),
        place_in_metres(box(3_130, 130, 80, 80), box(3_130, 130, 80, 80)),
        place_in_metres(
            [
                [3_000, 260],
                [3_000, 330],
                [3_000, 330],
                [3_070, 330],
                [3_150, 330],
                [3_070, 330],
                [3_070, 260],
            ]
        ),
        place_in_metres([[3_260, 10]]),
        place_in_metres([[3_260, 40], [3_300, 90]]),
        place_in_metres(box(3_020, 20, 400, 30)[::-1]),
        place_in_metres(box(1_000, 1_000, 90, 90)),
        place_in_metres(
            [[5_000, -1_000], [65_000, -31_000], [65_000, -31_020], [5_000, -1_020]]
        ),
        place_in_metres(box(400_000, 300_000, 80, 80)),
        [[[*vertex, 2_600.0] for vertex in place_in_metres(box(3_500, 0, 60, 60))[0]]],
        *[
            place_in_metres(box(10_000 + 130 * n, 5_000 + n % 3, 100, 100))
            for n in range(90)
        ],
        None,
        [],
        [[]],
        [None],
        [[None]],
        [[[1_300_000.0]]],
        [[[1_300_000.0, None]]],
        [place_in_metres(box(0, 0, 50, 50))[0], []],
        place_in_metres([[0, 0], [0, NAN], [50, 50]]),
        place_in_metres([[0, 0], [0, 1_200_000], [50, 50]]),
    ]
    codes = [
        "9000000001",
        "9000000001",
        " 9000000002",
        "9000000002 ",
        None,
        "900000003\n",
        "None",
        "é",
        "#9",
        "",
    ]
    codes += [f"91{n:08d}" for n in range(len(geometries))]
    dwellings = [10, None, -5, 0, 2_000_000_000, 7, 7]
    rows = [
        (codes[n], (None, "odd/1", "odd_1")[n // 45], None, dwellings[n % 7], rings)
        for n, rings in enumerate(geometries)
    ]
    duplicates = [
        ("9000000009", "odd/1", "s", 3, place_in_metres(box(x, 5_130, 90, 70)))
        for x in (3_600, 10_000)
    ]
    return rows + 12 * duplicates


def _stops():
    offsets = [
        (1_250, 1_250),
        (-2_500, 1_500),
        (-3_300, 1_500),
        (3_025, 180),
        (3_700, 5_000),
        (3_480, 395),
    ]
    offsets += (
        5 * [(3_900, 150)]
        + [(6_000 + 25 * n, 2_000) for n in range(40)]
        + [(5_945, 2_000), (5_890, 2_000)]
    )
    offsets += [(20_000 + 1_000 * n, 20_010) for n in range(6)] + [(35_000, -15_700)]
    coords = [place(*offset) for offset in offsets] + [
        (None, 4.6),
        (NAN, NAN),
        (0.0, 0.0),
        (4.6, -74.1),
        (math.inf, 4.6),
    ]
    return [("odd", *lon_lat) for lon_lat in coords]


def _parks():
    return [
        (
            "belt",
            "Regional ",
            place_in_degrees(
                box(1_700, 3_200, 4_000, 4_000), box(1_760, 3_260, 3_880, 3_880)[::-1]
            ),
        ),
        ("strip", "LINEAR", place_in_degrees(box(2_900, 70, 1_500, 12))),
        ("under", "local", place_in_degrees(box(3_000, 700, 300, 210))),
        ("over", "", place_in_degrees(box(3_150, 790, 300, 210))),
        ("twin", None, place_in_degrees(box(3_150, 790, 300, 210))),
        ("within", "pocket", place_in_degrees(box(1_200, 1_400, 30, 30))),
        ("around", "zonal", place_in_degrees(box(399_000, 299_000, 2_100, 2_100))),
        (
            "pieces",
            "other",
            place_in_degrees(
                box(4_000, 0, 90, 90)[::-1],
                box(4_200, 0, 90, 90),
                box(4_020, 20, 30, 30)[::-1],
            ),
        ),
        (
            "bow tie",
            "local",
            place_in_degrees(
                [[3_000, -500], [3_200, -300], [3_200, -500], [3_000, -300]]
            ),
        ),
        ("goal", "regional", place_in_degrees(box(19_800, 19_800, 150, 300))),
        ("dot", "pocket", place_in_degrees([[3_300, 500]])),
        ("none", "local", None),
        ("empty", "local", []),
        ("swapped", "local", [[[4.6, -74.1], [4.7, -74.1], [4.7, -74.2]]]),
    ]


def _build_routes():
    connected_paths = [
        place_in_degrees([[20_000 + 1_000 * n, 20_000], [21_000 + 1_000 * n, 20_000]])
        for n in (0, 1, 1, 2, 3)
    ]
    paths = [
        place_in_degrees([[3_300, 600]]),
        place_in_degrees([[-30_000, -29_000], [60_000, 59_000]]),
        place_in_degrees(
            [[2_900, -200], [4_500, -200], [2_900, -200], [2_900, -200]],
            [[10_000, 4_500], [12_000, 4_100]],
        ),
        place_in_degrees([[1_200, 1_200], [1_300, 1_300]]),
        *connected_paths,
        None,
        [],
        [[]],
    ]
    return [("odd", path) for path in paths]


def _build_edits():
    rows = [
        (FIRST_ID, "delete", None, None, make_timestamp(3, 31, 23)),
        (FIRST_ID, "upsert", *place(10_500, 5_000), make_timestamp(2, 1)),
        (FIRST_ID + 1, "delete", None, None, make_timestamp(4, 1)),
        (FIRST_ID + 1, "upsert", *place(15_000, 5_300), make_timestamp(4, 1)),
        (FIRST_ID + 2, "upsert", None, None, make_timestamp(5, 5)),
        (FIRST_ID + 500, "upsert", *place(400_000, 300_500), make_timestamp(6, 6)),
        (FIRST_ID + 501, "delete", None, None, make_timestamp(6, 6)),
        (FIRST_ID + 3, "UPSERT", *place(0, 0), make_timestamp(7, 7)),
        (FIRST_ID + 3, None, *place(0, 0), make_timestamp(7, 7)),
        (FIRST_ID + 3, "delete", None, None, None),
        (None, "upsert", *place(0, 0), make_timestamp(7, 7)),
    ]
    return [(*row, make_timestamp(12, 1)) for row in rows]


def _downloads():
    count_bodies = [
        '{"count":30}',
        ' {"count": 5} ',
        '{"count":"3"}',
        '{"count":3.0}',
        '{"count":3} x',
        '{"count":-1}',
    ]
    rows = [
        (layer, 2, count_body)
        for layer, count_body in zip(["blocks", "parks", *4 * ["stops"]], count_bodies)
    ]
    rows += [
        ("routes", 0, '{"count":9}'),
        ("routes", 2, '{"count":9001}'),
        ("other", 5, '{"count":2}'),
    ]
    url = "https://maps.example.test/odd//"
    return [
        (layer, url, "1=1", page_size, make_timestamp(12, 1), count_body)
        for layer, page_size, count_body in rows
    ]


def _pages():
    def make_body(*features):
        return json.dumps({"features": list(features)})

    def make_feature(geometry, **attributes):
        return {"attributes": attributes, "geometry": geometry}

    (lon, lat), rings = place(0, 0), place_in_degrees(box(0, 0, 80, 80))
    blocks_body = make_body(
        make_feature({"rings": rings}, OBJECTID=1, MANCODIGO=12),
        make_feature(
            {"rings": [[[*vertex, "high"] for vertex in rings[0]]]},
            OBJECTID=1,
            MANCODIGO=" 007",
        ),
        make_feature({"rings": []}, OBJECTID=None, mancodigo="lower"),
        make_feature({"paths": []}),
        make_feature({"rings": None}),
        make_feature({"rings": [[]]}),
        make_feature({"rings": "[]"}),
        make_feature({"rings": [[1, 2]]}),
        make_feature({"x": str(lon), "y": str(lat)}),
        make_feature({"x": lon, "y": True}),
        make_feature({"x": -74, "y": 5, "rings": rings}, MANCODIGO="point"),
        make_feature({"X": lon, "Y": lat}),
        {"attributes": [], "geometry": 7},
        None,
        5,
    )
    parks_body = make_body(
        make_feature(
            {"rings": rings}, OBJECTID=1, TIPO="local", ESTADO=2, NOMBRE='a "b" \\ ñ'
        ),
        make_feature(None, TIPO="local", ESTADO=1e3),
        make_feature(None, TIPO="local", ESTADO="3"),
        make_feature(None, TIPO="Local", ESTADO=3.5),
    )
    other_body = make_body(
        make_feature(None, OBJECTID=4, **{"a.b": 1, "n": None, "m": 1, "": True}),
        make_feature(None, OBJECTID=4, m=1.0),
    )
    responses = [
        (0, 0, 200, make_body(make_feature({"rings": rings}, MANCODIGO="replaced"))),
        (0, 0, 200, blocks_body),
        (0, 0, 503, blocks_body),
        (0, 2, 200, blocks_body[:-2]),
        (0, 2, 200, blocks_body + " and more"),
        (0, 4, 200, '{"features": {}}'),
        (0, 6, 200, '[{"features": []}]'),
        (0, 8, None, None),
        (0, 10, 200, blocks_body),
        (0, 10, 200, make_body()),
        (1, 0, 200, parks_body),
        (8, 0, 200, other_body),
        (999, 0, 200, blocks_body),
    ]
    return [
        (FIRST_ID + download, offset, status, make_timestamp(12, 2), body)
        for download, offset, status, body in responses
    ]


def _stored():
    x, y = EDGE_CASE_ORIGIN.tolist()
    ring = [4, x, y, x, y + 9, x + 9, y, x, y]
    blobs = [
        encode_geopackage_blob(3, [1, *ring], order=">", envelope=4),
        encode_geopackage_blob(1, [-74.2, 4.5], srid=4326),
        encode_geopackage_blob(
            3002, [2, x, y, 1.0, 2.0, x + 5, y, 1.0, 2.0], envelope=2
        ),
        encode_geopackage_blob(
            4, [2, encode_wkb(1, [x, y]), encode_wkb(1001, [x + 1, y + 2, 3.0], ">")]
        ),
        encode_geopackage_blob(
            6, [2, encode_wkb(3, [1, *ring]), encode_wkb(3, [2, *ring, *ring])]
        ),
        encode_geopackage_blob(6, [1, encode_wkb(1, [x, y])]),
        encode_geopackage_blob(7, [0]),
        encode_geopackage_blob(3, [0], empty=True),
        encode_geopackage_blob(3, [0]),
        encode_geopackage_blob(1, [x, y], srid=-1),
        encode_geopackage_blob(1, [x, y], srid=4326),
        encode_geopackage_blob(1, [x, y], envelope=5),
        encode_geopackage_blob(2, [4_000_000_000, x, y]),
        encode_geopackage_blob(1, [x, y])[:-1],
        b"GP\0\1",
        b"",
        None,
    ]
    attrs = [
        '{"MANCODIGO": "007"}',
        '{"MANCODIGO": null}',
        '{"mancodigo": "x"}',
        "not JSON",
        None,
    ]
    rows = [
        ("odd.gpkg", "mixed", attrs[n % 5], geometry)
        for n, geometry in enumerate(blobs)
    ]
    return (
        rows
        + [("odd.gpkg", f"single {n}", attrs[n], blobs[0]) for n in range(5)]
        + [("odd", "none", None, None)]
    )


def _build_master_rows():
    # These synthetic notes exercise CSV quoting, escaping, whitespace handling and long fields.
    notes = [
        "a,b",
        '"',
        '\\"',
        "x\\",
        " pad ",
        "two\nlines",
        "a\r\nb",
        "lone\rreturn",
        "",
        "#",
        "None",
        "é" * 70_000,
    ]
    raw_values = [
        "3.0",
        " 7 ",
        "1e1",
        "+.5",
        "-2",
        "NaN",
        "1d",
        "3,5",
        "",
        None,
        "4\n",
        "0x10",
        "5.",
        "-0",
    ]
    codes = [
        "9000000001",
        "9000000001",
        " 9000000002",
        None,
        "None",
        "é",
        "#9",
        "9000000009",
    ]
    codes += [f"91{n:08d}" for n in range(60)]
    return [
        (
            code,
            raw_values[n % 14],
            notes[n % 12],
            *(raw_values[(n // step) % 14] for step in (2, 3, 4, 5)),
        )
        for n, code in enumerate(codes)
    ]


def _listings():
    coords = [
        place(1_050, 1_050),
        place(3_030, 180),
        place(3_620, 5_150),
        place(3_620, 5_150),
        place(2_520, 100),
    ]
    coords += [place(2_540, 100), (None, None), (NAN, 4.6), (0.0, 0.0)]
    cover_paths = ["a.jpg", "", " ", "/lead.jpg", None, "a b#?.jpg", "x", "x", "x"]
    prices = [1e6, 1e6, math.inf, NAN, -1.0, 0.0, 2e6, None, 3e6]
    timestamps = [
        make_timestamp(12, 31),
        make_timestamp(12, 31),
        None,
        *6 * [make_timestamp(9, 1)],
    ]
    offer_types = ["rent", "swap", "rent", "rent", "Rent", "rent", None, "sale", "lone"]
    rows = zip(UUIDS, offer_types, prices, coords, cover_paths, timestamps)
    return [
        (key, None, "odd", offer, price, 50.0, *lon_lat, cover, ts)
        for key, offer, price, lon_lat, cover, ts in rows
    ]


def _build_images():
    images = [
        (None, "z.jpg"),
        (2, "a.jpg"),
        (2, "a.jpg"),
        (-1, ""),
        (None, None),
        (1, " "),
    ]
    listing_ids = [UUIDS[0], UUIDS[1], UUIDS[2], UUIDS[15], UUIDS[3].upper(), None]
    return [
        (listing_id, order, path, None)
        for listing_id in listing_ids
        for order, path in images
    ]


def _build_requests():
    def make_request(
        endpoint,
        visitor="v",
        requested_at=make_timestamp(12, 1, 23),
        logged_at=make_timestamp(12, 2, 23),
        **params,
    ):
        param_names = (
            "listing_id",
            "page_limit",
            "page_offset",
            "min_sitp",
            "min_parques",
            "top_n",
            "w_sitp",
            "w_parques",
        )
        return requested_at, logged_at, visitor, endpoint, *map(params.get, param_names)

    listing_ids = [
        UUIDS[0],
        UUIDS[0].upper(),
        UUIDS[15],
        UUIDS[0] + "\n",
        f" {UUIDS[0]}",
        UUIDS[0].replace("-", ""),
        None,
    ]
    weights = [
        (0.0, 0.0),
        (-0.0, 1.0),
        (-1.0, -1.0),
        (NAN, 1.0),
        (1.0, math.inf),
        (1e-300, 1.0),
        (0.1, 0.2),
    ]
    pages = [
        (0, 0),
        (5_001, 0),
        (1, -1),
        (5_000, 0),
        (1, 2**63 - 1),
        (1, 1_023),
        (2, 1_023),
        (None, None),
    ]
    minimums = [(None, None), (0, 0), (-3, None), (2**31 - 1, 1), (None, -(2**31))]
    return [
        *[make_request("detail", listing_id=listing_id) for listing_id in listing_ids],
        make_request(
            "detail",
            "late",
            logged_at=make_timestamp(12, 2, 23, 1),
            listing_id=UUIDS[0],
        ),
        make_request("detail", None, listing_id=UUIDS[1]),
        *[
            make_request("top", top_n=n, w_sitp=a, w_parques=b)
            for n in (0, 1, 100, 101, None)
            for a, b in weights
        ],
        *[
            make_request(
                "browse",
                page_limit=limit,
                page_offset=offset,
                min_sitp=min_stops,
                min_parques=min_parks,
            )
            for limit, offset in pages
            for min_stops, min_parks in minimums
        ],
    ]


_BUILDERS = {
    "city_blocks": _blocks,
    "bus_stops": _stops,
    "parks": _parks,
    "bus_routes": _build_routes,
    "stop_edits": _build_edits,
    "layer_downloads": _downloads,
    "layer_pages": _pages,
    "stored_layers": _stored,
    "master_table": _build_master_rows,
    "listings": _listings,
    "listing_images": _build_images,
    "api_requests": _build_requests,
}
_TABLES_ALLOWING_DUPLICATES = {
    "bus_stops",
    "parks",
    "bus_routes",
    "stop_edits",
    "api_requests",
}


def write_with_edge_cases(sample_dir, folder):
    """Write each sample table and its edge-case rows as a directory of two Parquet files, and return the folder path."""
    for name, build_rows in _BUILDERS.items():
        sample_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = (
            build_rows()
            if name == "listings"
            else [(FIRST_ID + n, *row) for n, row in enumerate(build_rows())]
        )
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rows[::3]
        (folder / f"{name}.parquet").mkdir()
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample_table.column_names, row, strict=True)) for row in rows],
            sample_table.schema,
        )
        for part, table in (("sample", sample_table), ("odd", edge_cases)):
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)
