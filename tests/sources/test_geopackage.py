"""Tests for GeoPackage reads and writes, using SQLite to inspect the files directly."""

import io
import sqlite3
import struct
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from blockreach.kernels import gpkg_files, nesting, sqlite_files
from blockreach.operators.layers import get_crs
from blockreach.sources.geopackage import read_geopackages, write_geopackages
from tests.support.odd_rows import encode_geopackage_blob, box, make_timestamp
from tests.support.plane import Shape
from tests.support.samples import ORIGIN, layer, line, point, polygon


def query_sqlite(path, query):
    with closing(sqlite3.connect(path)) as conn:
        return conn.execute(query).fetchall()


def write_external_geopackage(path, srid, row_count):
    """Write a GeoPackage with big-endian points, simulating output from another tool."""
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute(
            "CREATE TABLE gpkg_geometry_columns (table_name, column_name, srs_id)"
        )
        conn.execute(
            "INSERT INTO gpkg_geometry_columns VALUES ('bus stops', 'shape', ?)",
            (srid,),
        )
        conn.execute(
            'CREATE TABLE "bus stops" (fid INTEGER PRIMARY KEY, shape POINT, CODE TEXT(10), open BOOLEAN)'
        )
        rows = [
            (
                7 * n,
                encode_geopackage_blob(1, [-74.0, 4.0 + n / 100], srid, ">"),
                f"{n:03d}",
                n % 2,
            )
            for n in range(row_count)
        ]
        conn.executemany('INSERT INTO "bus stops" VALUES (?, ?, ?, ?)', rows)


def collect_with_scan_count(df):
    """Return the sorted result and the number of rows output by the source scan."""
    rows = sorted(df.collect())
    return (
        rows,
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value(),
    )


def parse_multipolygon(blob):
    """Return the rings of each polygon in a little-endian MultiPolygon blob with an XY envelope."""
    stream = io.BytesIO(blob[40:])

    def read_count(fmt="<BII"):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))[-1]

    def read_ring():
        return (
            np.frombuffer(stream.read(16 * read_count("<I")), "<f8").reshape(-1, 2)
            - ORIGIN
        ).tolist()

    return [[read_ring() for _ in range(read_count())] for _ in range(read_count())]


def test_write_groups_holes_with_enclosing_shell(spark, tmp_path):
    shell = box(0, 0, 90, 90)
    hole = box(20, 20, 50, 50)
    island = box(40, 40, 9, 9)
    other_shell = box(200, 0, 90, 90)
    l_shape = [[0, 0], [0, 90], [30, 90], [30, 30], [90, 30], [90, 0], [0, 0]]
    touching = [[0, 0], [30, 60], [90, 90], [60, 30], [0, 0]]
    overlapping = box(50, 20, 50, 50)
    crossing = [[10, 10], [10, 80], [80, 10], [10, 10]]
    island_hole = box(42, 42, 2, 2)
    cases = [
        ([hole, shell], [[shell, hole]]),
        ([shell, other_shell, hole], [[shell, hole], [other_shell]]),
        ([l_shape, island], [[l_shape], [island]]),
        ([island, hole, shell], [[island], [shell, hole]]),
        ([touching, shell], [[shell, touching]]),
        ([shell, overlapping], [[shell], [overlapping]]),
        ([l_shape, crossing], [[l_shape], [crossing]]),
        ([island_hole, island, hole, shell], [[island, island_hole], [shell, hole]]),
        ([shell, shell[::-1]], [[shell, shell[::-1]]]),
    ]
    write_geopackages(
        layer(spark, "fid", [polygon(*rings) for rings, _ in cases]),
        str(tmp_path),
        "shapes",
        "fid",
    )
    (path,) = tmp_path.glob("*/*.gpkg")
    actual = [
        parse_multipolygon(blob)
        for (blob,) in query_sqlite(path, "SELECT geom FROM shapes ORDER BY fid")
    ]
    assert actual == [polygons for _, polygons in cases]


def test_write_sets_layer_metadata_and_partitions_files_by_group(spark, tmp_path):
    blocks = layer(spark, "fid", [polygon(box(200 * n, 0, 90, 90)) for n in range(60)])
    blocks = blocks.withColumn(
        "district",
        F.expr("CASE WHEN fid <= 45 THEN 'a/b' WHEN fid <= 50 THEN 'a_b' END"),
    )
    location = tmp_path / "100% ñ"
    write_geopackages(
        blocks, str(location), "manzanas", "fid", by="district", rows_per_file=15
    )

    paths = list(location.glob("*/*.gpkg"))
    assert len(paths) == 5
    for path in paths:
        assert len(query_sqlite(path, "SELECT DISTINCT district FROM manzanas")) == 1
        assert query_sqlite(path, "PRAGMA application_id") == [
            (int.from_bytes(b"GPKG"),)
        ]
        assert query_sqlite(path, "PRAGMA foreign_key_check") == []
        assert query_sqlite(path, "SELECT * FROM gpkg_geometry_columns") == [
            ("manzanas", "geom", "MULTIPOLYGON", 3116, 0, 0)
        ]
        assert query_sqlite(
            path, "SELECT data_type, min_y, max_y FROM gpkg_contents"
        ) == [("features", 1e6, 1e6 + 90)]
    loaded_df = read_geopackages(spark, str(location), "manzanas").select(
        *blocks.columns
    )
    assert sorted(loaded_df.collect()) == sorted(blocks.collect())


def test_rerun_overwrites_layer_even_with_empty_input(spark, tmp_path):
    multipolygon = polygon(box(0, 0, 9, 9), box(2, 2, 1, 1), box(20, 0, 9, 9))
    shapes = layer(
        spark, "id", [point(1, 2), line([[0, 0], [5, 5]], [[7, 7]]), multipolygon]
    )
    for input_df in (shapes, shapes.limit(0)):
        write_geopackages(input_df, str(tmp_path), "mixed", "id")
        assert sorted(
            read_geopackages(spark, str(tmp_path), "mixed").collect()
        ) == sorted(input_df.collect())


def test_read_splits_large_file_into_partitions(spark, tmp_path):
    write_external_geopackage(tmp_path / "stops.gpkg", 4326, 40)
    stops = read_geopackages(
        spark, str(tmp_path / "stops.gpkg"), "bus stops", split_bytes=2_500
    )
    assert stops.select(spark_partition_id()).distinct().count() == 5
    assert (get_crs(stops), stops.columns) == (
        4326,
        ["fid", "CODE", "open", "geometry"],
    )
    actual = sorted(
        stops.selectExpr("fid", "CODE", "open", "geometry.bbox.ymin").collect()
    )
    assert actual == [(7 * n, f"{n:03d}", n % 2 == 1, 4.0 + n / 100) for n in range(40)]


def test_read_rejects_missing_layer_and_undefined_or_conflicting_crs(spark, tmp_path):
    write_external_geopackage(tmp_path / "a.gpkg", -1, 1)
    with pytest.raises(ValueError, match="has no CRS"):
        read_geopackages(spark, str(tmp_path), "bus stops")
    with pytest.raises(ValueError, match="have no layer parks"):
        read_geopackages(spark, str(tmp_path), "parks")
    write_external_geopackage(tmp_path / "b.gpkg", 4326, 1)
    with pytest.raises(ValueError, match="disagree"):
        read_geopackages(spark, str(tmp_path), "bus stops")


@settings(deadline=None, max_examples=300)
@given(
    *2
    * [
        st.lists(
            st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=1, max_size=7
        )
    ]
)
def test_ring_is_enclosed_only_if_no_point_lies_outside(outer, inner):
    outer, inner = (
        Shape("polygon", [ORIGIN + np.array(ring) @ [[0.8, 0.6], [-0.6, 0.8]]])
        for ring in (outer, inner)
    )
    sample_points = np.linspace(inner.edges[:, :2], inner.edges[:, 2:], 3_001).reshape(
        -1, 2
    )
    expected = outer.distance_to_points(sample_points).max() < 1e-7
    assert (
        nesting.encloses(outer.vertices @ [1, 1j], inner.vertices @ [1, 1j], 1e-7)
        == expected
    )


def test_round_trip_preserves_attribute_names_types_and_values(spark, tmp_path):
    column_exprs = {
        "geom": "'clashes'",
        "_file": "true",
        'a."b': "float(fid / 4)",
        "day": "date'2025-03-01' + int(fid)",
        "at": "timestamp_micros(1700000000000000 + fid)",
        "local": "timestamp_ntz'2025-03-01 01:02:03'",
        "price": "cast(fid / 3 AS decimal(30, 20))",
        "tags": "array(named_struct('a b', fid))",
        "raw": "unhex('00ff')",
    }
    attributes = [
        F.expr(f"if(fid > 1, {expr}, NULL)").alias(name)
        for name, expr in column_exprs.items()
    ]
    blocks = layer(spark, "fid", [polygon(box(0, 0, 9, 9))] * 3).select(
        "fid", *attributes, "geometry"
    )
    write_geopackages(blocks.coalesce(1), str(tmp_path), "blocks", "fid")
    write_geopackages(
        blocks.select("fid", "geometry").limit(1), str(tmp_path), "another layer", "fid"
    )

    loaded_df = read_geopackages(spark, str(tmp_path), "blocks")
    assert (loaded_df.dtypes, sorted(loaded_df.collect())) == (
        blocks.dtypes,
        sorted(blocks.collect()),
    )
    assert read_geopackages(spark, str(tmp_path), "another layer").count() == 1
    path = min(tmp_path.glob("*/*.gpkg"))
    assert query_sqlite(path, "SELECT day, at FROM blocks WHERE fid = 2") == [
        ("2025-03-03", "2023-11-14T22:13:20.000002Z")
    ]
    column_types = dict(
        query_sqlite(path, "SELECT name, type FROM pragma_table_info('blocks')")
    )
    assert (column_types["day"], column_types["at"], column_types["geom_2"]) == (
        "DATE",
        "DATETIME",
        "MULTIPOLYGON",
    )


def test_failed_write_leaves_no_partial_files_and_keeps_previous_version(
    spark, tmp_path
):
    shapes = layer(spark, "fid", [point(n, 0) for n in range(40)]).coalesce(1)
    write_geopackages(shapes, str(tmp_path), "points", "fid")
    files_before = {path for path in tmp_path.rglob("*") if path.is_file()}
    # The last file contains a duplicate ID, so the task fails after writing three files.
    with pytest.raises((PySparkException, Py4JJavaError), match="UNIQUE"):
        write_geopackages(
            shapes.withColumn("fid", F.expr("least(fid, 39)")),
            str(tmp_path),
            "points",
            "fid",
            None,
            10,
        )
    assert {path for path in tmp_path.rglob("*") if path.is_file()} == files_before
    assert read_geopackages(spark, str(tmp_path), "points").count() == 40


def test_predicate_pushdown_matches_filtering_in_spark(spark, tmp_path):
    write_external_geopackage(path := tmp_path / "stops.gpkg", 4326, 40)
    with closing(sqlite3.connect(path)) as conn, conn:
        for column in (
            "bays MEDIUMINT",
            "width FLOAT",
            "name TEXT COLLATE NOCASE",
            "since DATETIME",
        ):
            conn.execute(f'ALTER TABLE "bus stops" ADD {column}')
        # SQLite allows values that do not match the declared column type.
        bays = [None, 3, 7, 7.9, "many", 2**40]
        names = ["Sur", "sur", "", None, "it's 100%"]
        updates = [
            (
                bays[n % 6],
                n / 10,
                names[n % 5],
                f"2025-01-{n % 28 + 1:02d}T00:00:00",
                7 * n,
            )
            for n in range(40)
        ]
        conn.executemany(
            'UPDATE "bus stops" SET bays = ?, width = ?, name = ?, since = ? WHERE fid = ?',
            updates,
        )

    unfiltered_df = spark.createDataFrame(
        read_geopackages(spark, str(tmp_path), "bus stops").toArrow()
    )
    assert (
        unfiltered_df.selectExpr("unix_seconds(min(since))").first()[0]
        == make_timestamp(1, 1).timestamp()
    )
    pushed_filters = [
        "bays >= 7 AND name != 'sur' AND fid < 200",
        "NOT bays <=> 7 AND name IN ('Sur', '') AND open",
    ]
    pushed_filters.append("contains(name, '0%') AND code LIKE '0%' AND bays IS NULL")
    post_scan_filters = [
        "width <= float(1.1) AND name > 'S' AND geometry.bbox.ymin > 4.02"
    ]
    for condition in pushed_filters + post_scan_filters:
        actual, scan_count = collect_with_scan_count(
            read_geopackages(
                spark, str(tmp_path), "bus stops", condition, ["fid", "name"]
            )
        )
        assert actual and actual == sorted(
            unfiltered_df.filter(condition).select("fid", "name").collect()
        )
        assert (scan_count == len(actual)) == (condition in pushed_filters)


def test_chained_filter_does_not_affect_parent_dataframe(spark, tmp_path):
    write_external_geopackage(tmp_path / "stops.gpkg", 4326, 40)
    stops = read_geopackages(spark, str(tmp_path), "bus stops", col("open"))
    assert (stops.filter("fid < 70").count(), stops.count(), get_crs(stops)) == (
        5,
        20,
        4326,
    )
    for invalid_kwargs in ({"fields": ["fid", "height"]}, {"where": "height > 3"}):
        with pytest.raises(ValueError, match="height"):
            read_geopackages(spark, str(tmp_path), "bus stops", **invalid_kwargs)


def test_remote_read_fetches_only_required_byte_ranges(tmp_path):
    write_external_geopackage(path := tmp_path / "stops.gpkg", 4326, 150_000)
    read_sizes, should_fail = [], []

    class FakeRemoteFile(io.FileIO):
        def read(self, size):
            read_sizes.append(size)
            if should_fail:
                raise OSError("a made-up loss of the connection")
            return super().read(size)

    class FakeRemoteFileSystem(fs.SubTreeFileSystem):
        def open_input_file(self, name):
            return pa.PythonFile(FakeRemoteFile(tmp_path / name), "r")

    def count_rows(split, predicate):
        with sqlite_files.connect(
            FakeRemoteFileSystem(str(tmp_path), fs.LocalFileSystem()), path.name
        ) as conn:
            layout = gpkg_files.read_layer_layout(conn, "bus stops")
            schema = pa.schema({"fid": "int64", "CODE": "string"})
            return sum(
                map(
                    len,
                    gpkg_files.read_rows(conn, layout, schema, split, predicate, []),
                )
            )

    assert (
        count_rows((0, 1), "c0 BETWEEN 70000 AND 70069") == 10
        and sum(read_sizes) < path.stat().st_size / 3
    )
    assert (
        sum(count_rows((n, 3), "1") for n in range(3)) == 150_000
        and max(read_sizes) < path.stat().st_size / 10
    )
    should_fail.append(True)
    with pytest.raises(OSError, match="made-up loss"):
        count_rows((0, 1), "1")
