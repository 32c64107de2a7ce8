"""Executor-side reading and writing of individual GeoPackage (SQLite) files."""

from __future__ import annotations

import json
import sqlite3
import struct
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays, sqlite_files, storage, wkb

# File identifiers and the three metadata tables required by GeoPackage 1.3.
_REQUIRED_TABLES_DDL = """
PRAGMA application_id = 0x47504B47;
PRAGMA user_version = 10300;
CREATE TABLE gpkg_spatial_ref_sys (
  srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY, organization TEXT NOT NULL,
  organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, description TEXT);
CREATE TABLE gpkg_contents (
  table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, identifier TEXT UNIQUE, description TEXT DEFAULT '',
  last_change DATETIME NOT NULL DEFAULT (strftime('%Y-%m-%dT%H:%M:%fZ','now')),
  min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE, srs_id INTEGER REFERENCES gpkg_spatial_ref_sys (srs_id));
CREATE TABLE gpkg_geometry_columns (
  table_name TEXT NOT NULL UNIQUE REFERENCES gpkg_contents (table_name), column_name TEXT NOT NULL,
  geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL REFERENCES gpkg_spatial_ref_sys (srs_id),
  z TINYINT NOT NULL, m TINYINT NOT NULL, PRIMARY KEY (table_name, column_name));
INSERT INTO gpkg_spatial_ref_sys VALUES
  ('Undefined Cartesian SRS', -1, 'NONE', -1, 'undefined', NULL),
  ('Undefined geographic SRS', 0, 'NONE', 0, 'undefined', NULL);
"""
# Tables for the GeoPackage schema extension, which stores additional column metadata.
_SCHEMA_TABLES_DDL = """
CREATE TABLE gpkg_extensions (
  table_name TEXT, column_name TEXT, extension_name TEXT NOT NULL, definition TEXT NOT NULL, scope TEXT NOT NULL,
  UNIQUE (table_name, column_name, extension_name));
CREATE TABLE gpkg_data_columns (
  table_name TEXT NOT NULL, column_name TEXT NOT NULL, name TEXT, title TEXT, description TEXT, mime_type TEXT,
  constraint_name TEXT, PRIMARY KEY (table_name, column_name), UNIQUE (table_name, name));
INSERT INTO gpkg_extensions VALUES
  ('gpkg_data_columns', NULL, 'gpkg_schema', 'http://www.geopackage.org/spec/#extension_schema', 'read-write');
"""
_INSERT_SRS_SQL = """
INSERT INTO gpkg_spatial_ref_sys
VALUES (:organization || ':' || :code, :code, :organization, :code, :definition, :description)
"""
_INSERT_CONTENTS_SQL = """
INSERT INTO gpkg_contents (table_name, data_type, identifier, min_x, min_y, max_x, max_y, srs_id)
VALUES (:name, 'features', :name, :xmin, :ymin, :xmax, :ymax, :srid)
"""
_INSERT_GEOMETRY_COLUMN_SQL = (
    "INSERT INTO gpkg_geometry_columns VALUES (:name, :geometry, :type, :srid, 0, 0)"
)
_INSERT_COLUMN_DESCRIPTION_SQL = "INSERT INTO gpkg_data_columns (table_name, column_name, description) VALUES (?, ?, ?)"

_GEOMETRY_TYPES = {
    frozenset(["polygon"]): "MULTIPOLYGON",
    frozenset(["line"]): "MULTILINESTRING",
}
_ROWS_PER_BATCH = 4_000


class Layout(NamedTuple):
    """Schema and metadata shared by all files of a layer.

    ``columns`` maps attribute names to SQLite types, and ``notes`` holds optional column descriptions. ``key`` and
    ``geometry`` name the primary key and geometry columns. ``systems`` lists spatial reference systems, the layer's
    own first, each with its ``organization``, ``code``, ``definition`` and ``description``.
    """

    name: str
    key: str | None
    geometry: str
    columns: dict[str, str]
    notes: dict[str, str]
    systems: list[dict]


def serialize_geopackage(features: pa.Table, layout: Layout) -> bytes:
    """Serialize attributes and a ``geometry`` column as a single-layer GeoPackage. Rings must be closed."""
    (kinds, parts, bboxes), table = features[
        "geometry"
    ].combine_chunks().flatten(), _quote_identifier(layout.name)
    bounds = {
        field.name: values for field, values in zip(bboxes.type, bboxes.flatten())
    }
    metadata = {
        bound: pc.min_max(values)[bound[1:]].as_py() for bound, values in bounds.items()
    }
    metadata |= {
        "name": layout.name,
        "geometry": layout.geometry,
        "srid": layout.systems[0]["code"],
    }
    metadata["type"] = _GEOMETRY_TYPES.get(
        frozenset(kinds.drop_null().unique().to_pylist()), "GEOMETRY"
    )
    column_types = layout.columns | {
        layout.key: "INTEGER PRIMARY KEY NOT NULL",
        layout.geometry: metadata["type"],
    }
    columns_ddl = ", ".join(
        f"{_quote_identifier(name)} {sql_type}"
        for name, sql_type in column_types.items()
    )
    attributes = [features[name].to_pylist() for name in layout.columns]
    blobs = arrays.concat_binary_columns(
        _encode_blob_headers(bounds, metadata["srid"]), wkb.encode(kinds, parts)
    )
    records = zip(*attributes, pc.if_else(kinds.is_valid(), blobs, None).to_pylist())

    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(
            f"{_REQUIRED_TABLES_DDL} CREATE TABLE {table} ({columns_ddl});"
        )
        if layout.notes:
            conn.executescript(_SCHEMA_TABLES_DDL)
            conn.executemany(
                _INSERT_COLUMN_DESCRIPTION_SQL,
                [(layout.name, *note) for note in layout.notes.items()],
            )
        conn.executemany(_INSERT_SRS_SQL, layout.systems)
        conn.execute(_INSERT_CONTENTS_SQL, metadata)
        conn.execute(_INSERT_GEOMETRY_COLUMN_SQL, metadata)
        conn.executemany(
            f"INSERT INTO {table} VALUES ({'?, ' * len(attributes)}?)", records
        )
        conn.commit()
        return conn.serialize()


def read_layer_layout(conn: sqlite3.Connection, layer: str) -> Layout | None:
    """Read a layer's layout from an open GeoPackage, or return None if the layer does not exist."""
    tables = {name for (name,) in conn.execute("SELECT name FROM sqlite_master")}

    def query_metadata(
        columns: str, table: str, key: str, value: object
    ) -> list[tuple]:
        query = f"SELECT {columns} FROM {table} WHERE {key} = ?"
        return conn.execute(query, (value,)).fetchall() if table in tables else []

    for geometry_column, srid in query_metadata(
        "column_name, srs_id", "gpkg_geometry_columns", "table_name", layer
    ):
        columns_query = "SELECT name, upper(type), pk FROM pragma_table_info(?) WHERE name != ? COLLATE NOCASE"
        columns = conn.execute(columns_query, (layer, geometry_column)).fetchall()
        pk_columns = [(name, sql_type) for name, sql_type, is_pk in columns if is_pk]
        primary_key = (
            pk_columns[0][0]
            if [sql_type for _, sql_type in pk_columns] == ["INTEGER"]
            else None
        )
        descriptions = dict(
            query_metadata(
                "column_name, coalesce(description, '')",
                "gpkg_data_columns",
                "table_name",
                layer,
            )
        )
        srs_columns = (
            "upper(organization), organization_coordsys_id, definition, description"
        )
        (srs,) = query_metadata(
            srs_columns, "gpkg_spatial_ref_sys", "srs_id", srid
        ) or [("EPSG", srid, None, None)]
        srs = dict(zip(("organization", "code", "definition", "description"), srs))
        return Layout(
            layer,
            primary_key,
            geometry_column,
            {name: sql_type for name, sql_type, _ in columns},
            descriptions,
            [srs],
        )
    return None


def describe(paths: pa.Array, layer: str) -> pa.Array:
    """Return each file's ``layout`` as JSON and its compatibility key (``essence``), or null if it lacks the layer."""
    results = []
    for path in paths.to_pylist():
        with sqlite_files.connect(*storage.resolve_filesystem(path)) as conn:
            layout = read_layer_layout(conn, layer)
        results.append(layout and (json.dumps(layout), _layout_comparison_key(layout)))
    return pa.array(results, pa.struct({"layout": pa.string(), "essence": pa.string()}))


def read_rows(
    conn: sqlite3.Connection,
    layout: Layout,
    schema: pa.Schema,
    partition: tuple[int, int],
    predicate: str,
    params: Sequence,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of rows from one partition that match a SQL predicate, with ``params`` bound to its placeholders.

    ``partition`` is an (index, count) pair over equal-width row ID ranges. The predicate refers to fields as ``c0``,
    ``c1`` and so on. A binary field that is not an attribute is read from the geometry column.
    """
    table = f"{_quote_identifier(layout.name)} AS layer"
    row_id = _quote_identifier(layout.key) if layout.key else "_rowid_"
    select_list = ", ".join(
        f"{_cast_field_sql(field, layout)} AS c{n}" for n, field in enumerate(schema)
    )
    query, (partition_index, num_partitions) = (
        f"SELECT {select_list} FROM {table}",
        partition,
    )
    if num_partitions > 1:
        min_id, max_id = (
            conn.execute(f"SELECT {agg}({row_id}) FROM {table}").fetchone()[0] or 0
            for agg in ("min", "max")
        )
        start, stop = (
            min_id + (max_id + 1 - min_id) * n // num_partitions
            for n in (partition_index, partition_index + 1)
        )
        query += (
            f" WHERE {row_id} BETWEEN {start} AND {stop - 1}"
            if stop > start
            else " WHERE 0"
        )
    # Pass text to Arrow as raw bytes to avoid decoding it in Python.
    conn.text_factory = bytes
    cursor = conn.execute(f"SELECT * FROM ({query}) WHERE {predicate}", params)
    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
        columns = [
            pa.array(values).cast(arrow_type, safe=False)
            for values, arrow_type in zip(zip(*rows), schema.types)
        ]
        yield pa.record_batch(columns, schema=schema)


def _cast_field_sql(field: pa.Field, layout: Layout) -> str:
    """Build SQL that casts a column to the field's type. SQLite is dynamically typed, so filters need the same cast."""
    is_geometry = pa.types.is_binary(field.type) and field.name not in layout.columns
    column = (
        f"layer.{_quote_identifier(layout.geometry if is_geometry else field.name)}"
    )
    if field.name == layout.key:
        return column
    if pa.types.is_string(field.type):
        return f"CAST({column} AS TEXT) COLLATE BINARY"
    if pa.types.is_binary(field.type):
        return f"CAST({column} AS BLOB)"
    if pa.types.is_integer(field.type):
        max_value = 2 ** (field.type.bit_width - 1) - 1
        return f"CASE WHEN {column} BETWEEN {-max_value} - 1 AND {max_value} THEN CAST({column} AS INTEGER) END"
    cast_expr = (
        f"{column} != 0"
        if pa.types.is_boolean(field.type)
        else f"CAST({column} AS REAL)"
    )
    return f"CASE WHEN typeof({column}) IN ('integer', 'real') THEN {cast_expr} END"


def _layout_comparison_key(layout: Layout) -> str:
    """Build the key that a layer's files must share. EPSG systems compare by code, as definitions vary by tool."""
    srs = layout.systems[0]
    return json.dumps(
        [layout.columns, srs["code"] if srs["organization"] == "EPSG" else srs]
    )


def _quote_identifier(name: str) -> str:
    return '"{}"'.format(name.replace('"', '""'))


def _encode_blob_headers(bounds: dict[str, pa.Array], srid: int) -> pa.Array:
    """Encode little-endian geometry blob headers with an XY envelope."""
    envelope_columns = [
        bounds[bound].to_numpy(zero_copy_only=False)
        for bound in ("xmin", "xmax", "ymin", "ymax")
    ]
    envelopes = arrays.binary(
        np.column_stack(envelope_columns).astype("<f8"),
        np.full(len(envelope_columns[0]), 32),
    )
    return arrays.concat_binary_columns(
        struct.pack("<2sBBi", b"GP", 0, 0b011, srid), envelopes
    )
