"""Queries on the saved responses of the map service and on archived map files."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from blockreach.functions import documents
from blockreach.functions import geometry as geo
from blockreach.jobs import download, ingest, master_table
from blockreach.jobs.end_to_end import AMENITY_LAYERS, rank_from_downloads
from blockreach.operators.master import CODE, LINE_NUMBER, metric_column_names
from blockreach.session import new_run_folder
from blockreach.sources import attributes, blobs, downloads, pages
from blockreach.sources.service import ReplayService
from blockreach.sources.stored import read_layer, write_layer
from blockreach.sources.tables import Tables

_ATTRIBUTE_CELLS_SCHEMA = (
    "layer string, page_id bigint, feature_no int, attribute_name string, value_type string, text_value string, "
    "number_value double, centre_x double, centre_y double"
)


def ingest_block_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded blocks as a layer in metres and return each block's code, vertex count and bounding box."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "ingest")
    layer = ingest.ingest_layers(
        tables, {"blocks": f"{folder}/blocks"}, f"{folder}/rejects"
    )["blocks"]
    vertex_count = coalesce(geo.vertex_count(), lit(0)).alias("vertex_count")
    return layer.select(
        "page_id",
        "feature_no",
        col(CODE).alias(CODE),
        "srid",
        vertex_count,
        "geometry.bbox.*",
    )


def ingest_layers_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every downloaded layer in metres with typed attribute columns and return the attributes unpivoted."""
    layers = ingest.ingest_all_layers(
        Tables(spark, data_dir), new_run_folder(spark, "typed-layers")
    )
    centre_columns = [geo.centre(axis).alias(f"centre_{axis}") for axis in "xy"]
    unpivoted_layers = [
        attributes.unpivot_attributes(
            layer, lit(name).alias("layer"), "page_id", "feature_no", *centre_columns
        )
        for name, layer in layers.items()
    ]
    return functools.reduce(
        DataFrame.unionByName,
        unpivoted_layers,
        spark.read.schema(_ATTRIBUTE_CELLS_SCHEMA).parquet(),
    )


def download_live_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all downloads from saved responses, with up to three attempts per page, and report on each download."""
    tables = Tables(spark, data_dir)
    layer_downloads = tables.read("layer_downloads")
    folder = new_run_folder(spark, "downloads")
    return download.download_layers(
        layer_downloads, ReplayService(tables), folder
    ).report


def refresh_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and write the blocks (code and geometry only), then fetch stops and parks and compute scores in one run."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "service-refresh")
    service = ReplayService(tables)
    layer_downloads = tables.read("layer_downloads")
    name = ingest.BLOCK_LAYER
    fetched = download.fetch_downloads(
        layer_downloads.filter(col("layer") == name), service, f"{folder}/download"
    )
    columns = ingest.ColumnSelection([], ingest.CODE_AS_TEXT.types)
    targets = {name: f"{folder}/download/{name}"}
    blocks = download.write_downloads(
        fetched, f"{folder}/download", targets, columns, ["polygon"]
    ).layers[name]
    write_layer(blocks.select(CODE, "geometry"), f"{folder}/blocks")

    layer_aliases = [
        when(col("layer") == source, alias) for alias, source in AMENITY_LAYERS.items()
    ]
    amenity_args = (
        layer_downloads.withColumn("layer", coalesce(*layer_aliases)),
        list(AMENITY_LAYERS),
        service,
    )
    table = master_table.refresh_from_service(
        read_layer(spark, f"{folder}/blocks"), *amenity_args, f"{folder}/master"
    )
    return table.drop(LINE_NUMBER)


def download_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from raw downloaded pages and return the top 100 blocks by stop and park access."""
    ranked = rank_from_downloads(
        Tables(spark, data_dir), new_run_folder(spark, "ranking")
    )
    types = {
        name: "bigint" if name.endswith("_count") else "int"
        for name in metric_column_names(AMENITY_LAYERS)
    }
    return ranked.withColumns(
        {name: col(name).cast(dtype) for name, dtype in types.items()}
    )


def resume_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending page requests, so that restarted downloads skip completed work."""
    return downloads.pending_requests(*_read_pages_and_downloads(spark, data_dir))


def audit_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each download against what the service reported and return its audit result."""
    return downloads.audit(*_read_pages_and_downloads(spark, data_dir))


def scan_paged_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, name and condition of downloaded local parks with a condition of at least 2."""
    predicate = (pages.attribute("TIPO") == "local") & (
        pages.attribute("ESTADO", "double") >= 2
    )
    fields = {"OBJECTID": "bigint", "NOMBRE": "string", "ESTADO": "double"}
    parks = pages.read_features(
        *_read_pages_and_downloads(spark, data_dir),
        "parks",
        predicate,
        fields,
        geometry=False,
    )
    return parks.toDF(*[name.lower() for name in parks.columns])


def decode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write decoded features by layer and return their geometry type, outcome, part and vertex counts and bounds."""
    folder = new_run_folder(spark, "decode")
    features = ingest.decode_layers(
        Tables(spark, data_dir), f"{folder}/features", f"{folder}/rejects"
    )
    counts = (
        geo.part_count().alias("member_count"),
        geo.vertex_count().alias("vertex_count"),
    )
    return features.select(
        "page_id",
        "feature_no",
        "layer",
        "geometry.kind",
        "outcome",
        *counts,
        *geo.degree_bounds(),
    )


def infer_attribute_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the attribute types of each downloaded layer and report how often each attribute is populated."""
    return pages.attribute_types(
        pages.page_features(*_read_pages_and_downloads(spark, data_dir))
    )


def scan_stored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived feature's block code and, if its geometry is usable, its type, size and bounds in metres."""

    def null_unless_ok(column: str) -> Column:
        return when(col("outcome") == "ok", col(column))

    layer = blobs.to_layer(Tables(spark, data_dir).read_spread("stored_layers"), "geom")
    code = documents.cast_json_value(
        documents.members(documents.parse_document(spark, col("attrs")))["MANCODIGO"],
        "string",
    )
    return layer.select(
        "feature_id",
        code.alias("mancodigo"),
        "outcome",
        null_unless_ok("source_srid").alias("source_srid"),
        null_unless_ok("geometry.kind").alias("kind"),
        null_unless_ok("members").alias("member_count"),
        geo.vertex_count().alias("vertex_count"),
        "geometry.bbox.*",
    )


def validate_stored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which archived layers are valid block layers: each needs a single defined CRS and the block code column."""
    return blobs.check_layers(
        Tables(spark, data_dir).read("stored_layers"), "MANCODIGO"
    )


def _read_pages_and_downloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.read_spread("layer_pages"), tables.read("layer_downloads")
