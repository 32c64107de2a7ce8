"""Decode GeoPackage geometry blobs: a header with flags and SRS id, an envelope, then well-known binary (WKB)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    when,
)

from blockreach.functions import documents
from blockreach.functions import geometry as geo
from blockreach.functions.batches import apply_arrow_kernel
from blockreach.functions.projection import EPSG_WGS84, METRES
from blockreach.kernels import wkb
from blockreach.operators.layers import with_geometry

_DECODED_TYPE = f"struct<kind: string, members: int, member_starts: array<int>, parts: {geo.PARTS_TYPE}>"


def srid_of(blob: str) -> Column:
    """Return the SRS id from a blob's header, or null if the blob has no header."""
    reversed_bytes = ", ".join(
        f"substring({blob}, {position}, 1)" for position in (8, 7, 6, 5)
    )
    srid_hex = f"hex(if({_flags_sql(blob)} & 1 = 1, concat({reversed_bytes}), substring({blob}, 5, 4)))"
    signed_srid = (
        f"int(shiftright(shiftleft(bigint(conv({srid_hex}, 16, 10)), 32), 32))"
    )
    return expr(
        f"if(length({blob}) >= 8 AND substring({blob}, 1, 2) = binary('GP'), {signed_srid}, NULL)"
    )


def is_empty(blob: str) -> Column:
    """Return whether the header's empty-geometry flag is set."""
    return expr(f"{_flags_sql(blob)} & 16 != 0")


def decode_blob(blob: str) -> Column:
    """Decode a blob into the struct documented in ``wkb.decode``. Returns null for a null or corrupt blob."""
    envelope_bytes = (
        f"get(array(0, 32, 48, 48, 64), shiftright({_flags_sql(blob)}, 1) & 7)"
    )
    wkb_payload = when(
        srid_of(blob).isNotNull(), expr(f"substring({blob}, 9 + {envelope_bytes})")
    )
    return apply_arrow_kernel(wkb.decode, _DECODED_TYPE, wkb_payload)


def to_layer(
    df: DataFrame, blob: str, supported_srids: Sequence[int] = (METRES, EPSG_WGS84)
) -> DataFrame:
    """Decode blobs with per-row SRIDs into a layer in the metric CRS, with ``source_srid``, ``members`` and ``outcome``.

    The outcome is ``ok``, or the first match among ``null``, ``corrupt``, ``no_crs`` (not in ``supported_srids``),
    ``empty`` and ``unusable``.
    """
    source_srid = col("source_srid")
    df = df.withColumns({"source_srid": srid_of(blob), "_shape": decode_blob(blob)})
    geoms = [
        when(source_srid == s, geo.shape("_shape.kind", "_shape.parts", s))
        for s in supported_srids
    ]
    df = df.withColumn("_stored", when(~is_empty(blob), coalesce(*geoms)))
    projected = [
        when(source_srid == s, geo.projected("_stored", s, METRES))
        for s in supported_srids
        if s != METRES
    ]
    outcome = (
        when(isnull(blob), "null")
        .when(isnull("_shape"), "corrupt")
        .when(~source_srid.isin(*supported_srids), "no_crs")
        .when(is_empty(blob), "empty")
        .when(geo.is_usable(), "ok")
        .otherwise("unusable")
    )
    layer = with_geometry(df, coalesce(*projected, "_stored"), METRES)
    return layer.withColumns(
        {"outcome": outcome, "members": col("_shape.members")}
    ).drop(blob, "_shape", "_stored")


def check_layers(df: DataFrame, key_col: str) -> DataFrame:
    """Check that archived features have a single defined CRS and a ``key_col``, per ``file_name`` and ``layer_name``."""
    attrs = documents.members(documents.parse_document(df.sparkSession, col("attrs")))
    features = df.select(
        "file_name",
        "layer_name",
        srid_of("geom").alias("srid"),
        attrs[key_col].alias("code"),
    )
    layer_stats = features.groupBy("file_name", "layer_name").agg(
        count("*").alias("features"),
        expr("if(min(srid) = max(srid) AND min(srid) > 0, min(srid), NULL) AS srid"),
        bool_or(isnotnull("code")).alias("has_key"),
        count_if(isnotnull("code") & ~is_variant_null("code")).alias("coded_features"),
    )
    status = (
        when(isnull("srid"), "no_crs").when(col("has_key"), "ok").otherwise("no_key")
    )
    return layer_stats.withColumn("verdict", status)


def _flags_sql(blob: str) -> str:
    """Build SQL for the header's flags byte: bit 0 is little-endian, bits 1-3 the envelope type and bit 4 empty."""
    return f"ascii(decode(substring({blob}, 4, 1), 'ISO-8859-1'))"
