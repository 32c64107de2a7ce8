"""Check queries on saved pages and archived layers against plain Python reference parsers."""

import struct
from collections import defaultdict
from operator import itemgetter

import numpy as np

from blockreach.plans import downloads
from blockreach.sources.pages import PAGE_KEY
from tests.support.compare import assert_rows_equal, checks
from tests.support.plane import ShapeCollection, build_shape
from tests.support.world import (
    decode_feature,
    group_by_key,
    parse_page_features,
    parse_json_object,
    scores,
    sum_by_code,
)


def kept(world, layer):
    features = [feature for feature in world.features if feature["layer"] == layer]
    return [
        f
        for f in features
        if f["shape"] or (f["kind"] == "polygon" and f["parts"] == [])
    ]


def get_block_code(attributes):
    return None if attributes.get("MANCODIGO") is None else str(attributes["MANCODIGO"])


def read_header_srid(blob):
    if blob is None or len(blob) < 8 or blob[:2] != b"GP":
        return None
    return int.from_bytes(blob[4:8], "little" if blob[3] & 1 else "big", signed=True)


def read_wkb(data):
    """Parse a WKB geometry and return its type code, member count, parts and the remaining bytes."""
    byte_order = "><"[data[0]]
    dimension_code, type_code = divmod(
        struct.unpack_from(byte_order + "I", data, 1)[0], 1000
    )
    dimensions, data, parts = (2, 3, 3, 4)[dimension_code], data[5:], []

    def read_values(fmt):
        nonlocal data
        values, data = (
            struct.unpack_from(byte_order + fmt, data),
            data[struct.calcsize(byte_order + fmt) :],
        )
        return values

    if type_code in (4, 5, 6):
        (member_count,) = read_values("I")
        for _ in range(member_count):
            member_type, _, member_parts, data = read_wkb(data)
            parts += {type_code - 3: member_parts}[member_type]
        return type_code - 3, member_count, parts, data
    for _ in range(read_values("I")[0] if type_code == 3 else {1: 1, 2: 1}[type_code]):
        parts.append(
            [
                read_values(f"{dimensions}d")
                for _ in range(1 if type_code == 1 else read_values("I")[0])
            ]
        )
    return type_code, 1, parts, data


def describe_blob(blob):
    null_fields = 8 * [None]
    if blob is None:
        return "null", *null_fields
    try:
        type_code, member_count, parts, _ = read_wkb(
            blob[8 + 8 * (0, 4, 6, 6, 8)[blob[3] >> 1 & 7] :]
        )
    except (LookupError, struct.error):
        return "corrupt", *null_fields
    srid = read_header_srid(blob)
    geometry_type = ("point", "line", "polygon")[type_code - 1]
    if srid not in (3116, 4326):
        return "corrupt" if srid is None else "no_crs", *null_fields
    shape = build_shape(geometry_type, parts, srid)
    if blob[3] & 16 or shape is None:
        return "empty" if blob[3] & 16 else "unusable", *null_fields
    return "ok", srid, geometry_type, member_count, len(shape.vertices), *shape.box


@checks(downloads.ingest_block_layer)
def test_ingest_keeps_valid_and_empty_blocks_in_metres(rows, world):
    expected = []
    for f in kept(world, "blocks"):
        metrics = (
            (len(f["shape"].vertices), *f["shape"].box)
            if f["shape"]
            else (0, None, None, None, None)
        )
        expected.append(
            (
                f["page_id"],
                f["feature_no"],
                get_block_code(f["attributes"]),
                3116,
                *metrics,
            )
        )
    assert_rows_equal(rows, expected)


@checks(downloads.download_to_ranking)
def test_ranking_from_raw_pages(rows, world):
    blocks = kept(world, "blocks")
    codes, columns = [get_block_code(block["attributes"]) for block in blocks], []
    for layer in ("stops", "parks"):
        amenities = ShapeCollection(feature["shape"] for feature in kept(world, layer))
        counts = sum_by_code(
            codes,
            [len(amenities.near(block["shape"], 800)) for block in blocks],
            least=1,
        )
        columns += [counts, scores(counts)]
    ranking = [(*row, float(row[2] + row[4])) for row in zip(codes, *columns)]
    ranking.sort(key=lambda row: (-row[-1], row[0] is None, row[0] or ""))
    assert_rows_equal(rows, [(rank, *row) for rank, row in enumerate(ranking[:100], 1)])


@checks(downloads.refresh_from_service)
def test_refresh_counts_only_downloads_with_all_pages_fetched_within_three_attempts(
    rows, world
):
    responses = group_by_key(
        sorted(world["layer_pages"], key=lambda page: page["page_id"]),
        itemgetter(*PAGE_KEY),
    )
    layers = defaultdict(list)
    for download in world["layer_downloads"]:
        count = parse_json_object(download["count_body"]).get("count")
        page_size = download["page_size"]
        offsets = (
            range(0, count, page_size) if type(count) is int and page_size > 0 else []
        )
        attempts_by_page = (
            [
                parse_page_features(page)
                for page in responses[download["download_id"], offset][:3]
            ]
            for offset in offsets
        )
        pages = [
            next((entries for entries in attempts if entries is not None), None)
            for attempts in attempts_by_page
        ]
        if None not in pages:
            layers[download["layer"]] += [
                decode_feature(entry) for entries in pages for entry in entries
            ]

    blocks = [
        f
        for f in layers["blocks"]
        if f["shape"] or (f["kind"] == "polygon" and f["parts"] == [])
    ]
    codes = [get_block_code(block["attributes"]) for block in blocks]
    columns = []
    for layer in ("stops", "parks"):
        amenities = ShapeCollection(feature["shape"] for feature in layers[layer])
        counts = sum_by_code(
            codes,
            [len(amenities.near(block["shape"], 800)) for block in blocks],
            least=1,
        )
        columns += [counts, scores(counts)]
    assert_rows_equal(rows, zip(codes, *columns))


@checks(downloads.scan_paged_layer)
def test_filter_pushdown_matches_post_scan_filter(rows, world):
    expected = []
    for feature in world.features:
        attributes = feature["attributes"]
        state = attributes.get("ESTADO")
        if (
            feature["layer"] == "parks"
            and attributes.get("TIPO") == "local"
            and type(state) in (int, float)
            and state >= 2
        ):
            feature_key = (feature["page_id"], feature["feature_no"])
            expected.append(
                (
                    *feature_key,
                    attributes.get("OBJECTID"),
                    attributes.get("NOMBRE"),
                    float(state),
                )
            )
    assert_rows_equal(rows, expected)


@checks(downloads.decode_features)
def test_decode_reports_geometry_type_and_status_for_every_feature(rows, world):
    expected = []
    for f in world.features:
        status = (
            "no_geometry"
            if not f["kind"]
            else "empty" if f["parts"] == [] else "unusable"
        )
        metrics = 6 * [None]
        if f["shape"]:
            vertices = np.array(
                [vertex[:2] for part in f["parts"] for vertex in part], float
            )
            status = "ok"
            metrics = (
                len(f["parts"]),
                len(vertices),
                *vertices.min(axis=0),
                *vertices.max(axis=0),
            )
        expected.append(
            (f["page_id"], f["feature_no"], f["layer"], f["kind"], status, *metrics)
        )
    assert_rows_equal(rows, expected, tolerance=0)


@checks(downloads.infer_attribute_schema)
def test_infers_attribute_types(rows, world):
    sql_types = {
        (bool,): "boolean",
        (int,): "bigint",
        (float,): "double",
        (float, int): "double",
    }
    expected = []
    for layer, features in group_by_key(
        world.features, lambda feature: feature["layer"]
    ).items():
        for name in {name for feature in features for name in feature["attributes"]}:
            values = [
                f["attributes"][name]
                for f in features
                if f["attributes"].get(name) is not None
            ]
            data_type = sql_types.get(
                tuple(sorted(set(map(type, values)), key=str)), "string"
            )
            expected.append(
                (layer, name, data_type, len(values), len(features) - len(values))
            )
    assert_rows_equal(rows, expected)


@checks(downloads.scan_stored_layers)
def test_archived_geometries_are_decoded_to_metres(rows, world):
    stored = world["stored_layers"]
    assert_rows_equal(
        rows,
        [
            (
                r["feature_id"],
                get_block_code(parse_json_object(r["attrs"])),
                *describe_blob(r["geom"]),
            )
            for r in stored
        ],
    )


@checks(downloads.validate_stored_layers)
def test_layer_validation_requires_single_crs_and_block_code_column(rows, world):
    expected = []
    for layer, features in group_by_key(
        world["stored_layers"], lambda row: (row["file_name"], row["layer_name"])
    ).items():
        srids = {read_header_srid(row["geom"]) for row in features} - {None}
        srid = min(srids) if len(srids) == 1 and min(srids) > 0 else None
        attributes = [parse_json_object(row["attrs"]) for row in features]
        has_key = any("MANCODIGO" in row for row in attributes)
        code_count = sum(get_block_code(row) is not None for row in attributes)
        status = "no_crs" if srid is None else "ok" if has_key else "no_key"
        expected.append((*layer, len(features), srid, has_key, code_count, status))
    assert_rows_equal(rows, expected)
