"""Extract features from the saved responses of a paginated map service.

``downloads`` has one row per paginated download and ``pages`` one row per response to a page request; see
``tables.SCHEMAS``. Pages may have failed, been truncated or been requested several times. All parsing uses
Spark's JSON functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    from_json,
    isnotnull,
    isnull,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sort_array,
    try_variant_get,
    when,
)

from blockreach.functions import documents
from blockreach.functions import geometry as geo
from blockreach.functions.batches import with_optimizer_barrier
from blockreach.functions.projection import EPSG_WGS84
from blockreach.operators.layers import with_geometry
from blockreach.operators.ordering import top_n_per_group
from blockreach.operators.skew import skew_join
from blockreach.session import spread

OBJECT_ID = "OBJECTID"
PAGE_KEY = ("download_id", "result_offset")

_NON_NUMERIC_PATTERN = r'"(?:[^"\\]++|\\.)*+"|true|false'


def filter_download_pages(
    pages: DataFrame, downloads: DataFrame, *layers: str
) -> DataFrame:
    """Keep the pages of known downloads, optionally restricted to ``layers``, and add their ``layer`` column."""
    download_layers = downloads.select("download_id", "layer")
    selected_downloads = (
        download_layers.filter(col("layer").isin(*layers))
        if layers
        else download_layers
    )
    return skew_join(
        pages,
        selected_downloads,
        ["download_id"],
        ["page_id"],
        "inner",
        rows_per_piece=200,
    )


def transport_error() -> Column:
    """Return the error type implied by a response's HTTP status, or null for status 200."""
    return when(isnull("http_status"), "no_reply").when(
        col("http_status") != 200, "http_error"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``page_body`` with its parsed ``features`` and a ``fault`` column that says why a response is invalid.

    A valid page has status 200 and a body that is a well-formed JSON object with a ``features`` array.
    """
    body = documents.parse_document(
        pages.sparkSession, when(col("http_status") == 200, col("page_body"))
    )
    parsed = pages.withColumn("page_body", with_optimizer_barrier(body))
    parsed = parsed.withColumn(
        "features",
        with_optimizer_barrier(
            try_variant_get("page_body", "$.features", "array<variant>")
        ),
    )
    fault = (
        transport_error()
        .when(isnull("page_body"), "malformed_body")
        .when(isnull("features"), "no_features")
    )
    return parsed.withColumn("fault", fault).drop("page_body")


def latest_good_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the valid page with the highest ``page_id`` for each download and offset."""
    valid_pages = parsed_pages.filter(isnull("fault"))
    return top_n_per_group(valid_pages, PAGE_KEY, [desc("page_id")], 1).drop(
        "place", "fault"
    )


def explode_features(valid_pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``features`` into rows with a 0-based ``feature_no``, and ``attributes`` and ``shape`` as variant maps.

    With ``keep_empty``, a page without features produces one row with nulls in these columns.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded = valid_pages.select(
        "*", explode("features").alias("feature_no", "_entry")
    )
    attributes, shape = (
        documents.members(col("_entry"), path)
        for path in ("$.attributes", "$.geometry")
    )
    return exploded.withColumns({"attributes": attributes, "shape": shape}).drop(
        "features", "_entry"
    )


def decode_geometry(features: DataFrame) -> DataFrame:
    """Replace ``shape`` with a WGS84 geometry and add an ``outcome`` column.

    The geometry kind depends only on which keys are present: ``x`` and ``y`` for a point, otherwise ``paths`` for a
    line, otherwise ``rings`` for a polygon. The outcome is ``ok``, ``empty``, ``unusable`` or ``no_geometry``. The
    last also covers multipoints, envelopes and curves.
    """
    kind = expr(
        "CASE WHEN map_contains_key(shape, 'x') AND map_contains_key(shape, 'y') THEN 'point' "
        "WHEN map_contains_key(shape, 'paths') THEN 'line' WHEN map_contains_key(shape, 'rings') THEN 'polygon' END"
    )
    parts_json = expr(
        "CASE _kind WHEN 'point' THEN concat('[[[', to_json(shape['x']), ',', to_json(shape['y']), ']]]') "
        "WHEN 'line' THEN to_json(shape['paths']) WHEN 'polygon' THEN to_json(shape['rings']) END"
    )
    # A cast would accept "1.5" and true as coordinates, so replace non-numeric JSON values with null first.
    parts = from_json(
        regexp_replace(parts_json, _NON_NUMERIC_PATTERN, "null"), geo.PARTS_TYPE
    )
    with_parts = features.withColumn("_kind", kind).withColumn("_parts", parts)
    layer = with_geometry(
        with_parts,
        with_optimizer_barrier(geo.shape("_kind", "_parts", EPSG_WGS84)),
        EPSG_WGS84,
    )
    outcome = expr(
        "CASE WHEN geometry.kind IS NULL THEN 'no_geometry' WHEN geometry.bbox IS NOT NULL THEN 'ok' "
        "WHEN size(geometry.parts) = 0 THEN 'empty' ELSE 'unusable' END"
    )
    return layer.withColumn("outcome", outcome).drop("shape", "_kind", "_parts")


def page_features(pages: DataFrame, downloads: DataFrame, *layers: str) -> DataFrame:
    """Return the features of the latest valid pages, without decoding their geometry."""
    return explode_features(
        spread(
            latest_good_pages(
                parse_pages(filter_download_pages(pages, downloads, *layers))
            ),
            "page_id",
        )
    )


def attribute(name: str, column_type: str = "string") -> Column:
    """Extract a feature attribute by exact name. The result is null if it is missing or has a different JSON type."""
    return documents.cast_json_value(col("attributes")[name], column_type)


def attribute_cells(fields: Mapping[str, str]) -> dict[str, Column]:
    """Return a typed column for each attribute in ``fields``, which maps names to column types."""
    return {name: attribute(name, column_type) for name, column_type in fields.items()}


def attribute_types(features: DataFrame, any_length: bool = True) -> DataFrame:
    """Infer the narrowest ``value_type`` per layer and ``attribute_name``, with ``filled`` and ``missing`` counts.

    If ``any_length`` is false, integers that exceed 64 bits are treated as doubles.
    """
    # Add one null-key sentinel row per feature so that features are counted in the same pass.
    sentinel = "array(struct(string(NULL) AS key, cast(NULL AS variant) AS value))"
    values = features.selectExpr(
        "layer",
        f"inline(concat({sentinel}, coalesce(map_entries(attributes), array())))",
    )
    type_counts = values.groupBy(
        "layer", "key", documents.json_type(col("value"), any_length).alias("kind")
    ).count()
    attribute_stats = type_counts.groupBy(
        "layer", col("key").alias("attribute_name")
    ).agg(
        sort_array(collect_list("kind")).alias("kinds"),
        expr("sum(if(kind IS NULL, 0, count)) AS filled"),
        F.max(F.sum("count")).over(Window.partitionBy("layer")).alias("features"),
    )
    value_type = "CASE WHEN size(kinds) = 1 THEN kinds[0] WHEN kinds = array('bigint', 'double') THEN 'double' END"
    return attribute_stats.filter(isnotnull("attribute_name")).selectExpr(
        "layer",
        "attribute_name",
        f"coalesce({value_type}, 'string') AS value_type",
        "filled",
        "features - filled AS missing",
    )


def read_features(
    pages: DataFrame,
    downloads: DataFrame,
    layer: str,
    where: Column | None = None,
    fields: Mapping[str, str] | None = None,
    geometry: bool = True,
) -> DataFrame:
    """Read one service layer as a table of ``page_id``, ``feature_no``, its fields and, optionally, the geometry.

    ``where`` is a predicate on ``attribute(...)`` columns, applied before any geometry is decoded. ``fields`` maps
    attribute names to column types. By default every feature is returned, with all its fields in the ``attributes``
    map regardless of their number. Use ``attribute`` to extract them and ``attribute_types`` to list them.
    """
    features = page_features(pages, downloads, layer)
    if where is not None:
        features = features.filter(where)
    attribute_columns = (
        {"attributes": col("attributes")} if fields is None else attribute_cells(fields)
    )
    columns = [
        "page_id",
        "feature_no",
        *[column.alias(name) for name, column in attribute_columns.items()],
    ]
    return (
        decode_geometry(features).select(*columns, "geometry")
        if geometry
        else features.select(*columns)
    )
