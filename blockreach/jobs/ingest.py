"""Ingest layers from a paginated map service."""

from __future__ import annotations

import datetime
import hashlib
import re
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, isnotnull, isnull, when

from blockreach.functions.documents import to_json_string
from blockreach.operators.layers import reproject
from blockreach.operators.master import BLOCK_ID, CODE
from blockreach.operators.ordering import running_sum
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, run_concurrently
from blockreach.sources import attributes, downloads, files, pages
from blockreach.sources.locations import store_layer
from blockreach.sources.service import FeatureService
from blockreach.sources.stored import write_layer, write_table
from blockreach.sources.tables import SCHEMAS, Tables

BLOCK_LAYER = "blocks"
# Each layer has its own schema and therefore needs a separate write.
MAX_LAYERS = 1_000


@dataclass(frozen=True)
class ColumnSelection:
    """The attributes to extract as columns: those in ``fields``, or all by default. Types are inferred from the data.

    ``types`` overrides the schema per layer and attribute, and adds the column even if no feature has the attribute.
    Values that cannot be cast to the specified type become null.
    """

    fields: Collection[str] | None = None
    types: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


# Block codes are strings, even if a service returns all of them as numbers.
CODE_AS_TEXT = ColumnSelection(types={BLOCK_LAYER: {CODE.upper(): "string"}})


class IncompleteDownload(RuntimeError):
    """The downloaded features do not match what the service reported. Successfully fetched pages are kept."""


class ParsedPages(NamedTuple):
    """All saved responses, parsed once: the ``failed`` pages and the ``features`` of the latest successful pages.

    A successful page with no features is represented by one row with a null ``feature_no``.
    """

    failed: DataFrame
    features: DataFrame


def start_download(tables: Tables, service: FeatureService, layer: str) -> int:
    """Fetch the service's feature count, record the download in ``layer_downloads`` and return its ID."""
    spark = tables.spark
    for table_name in ("layer_downloads", "layer_pages"):
        if not files.exists(spark, tables.path(table_name)):
            _append(tables, table_name, spark.createDataFrame([], SCHEMAS[table_name]))
    download_id = _next_id(tables.read("layer_downloads"), "download_id")
    now = datetime.datetime.now(datetime.UTC)
    row = (
        download_id,
        layer,
        service.layer_url,
        service.where,
        service.page_size,
        now,
        service.fetch_count(),
    )
    _append(
        tables,
        "layer_downloads",
        spark.createDataFrame([row], SCHEMAS["layer_downloads"]),
    )
    return download_id


def finish_download(
    tables: Tables, service: FeatureService, download_id: int, attempts: int = 3
) -> None:
    """Fetch a download's missing pages into ``layer_pages``. Call again to resume after an interruption.

    The remainder of each partial page is also requested. Fetching stops after ``attempts`` failed passes.
    Raises ``IncompleteDownload`` if there are missing, extra or duplicate features, or no expected count.
    """

    def read_download_state() -> tuple[DataFrame, DataFrame]:
        download_filter = col("download_id") == download_id
        return tables.read("layer_pages").filter(download_filter), tables.read(
            "layer_downloads"
        ).filter(download_filter)

    pending = materialize(downloads.find_missing_ranges(*read_download_state()))
    failures = 0
    while failures < attempts and not pending.isEmpty():
        page_id = col("result_offset") + _next_id(tables.read("layer_pages"), "page_id")
        _append(
            tables,
            "layer_pages",
            service.fetch_pages(pending).withColumn("page_id", page_id),
        )
        requested = pending
        pending = materialize(downloads.find_missing_ranges(*read_download_state()))
        if not pending.join(requested, "result_offset", "left_semi").isEmpty():
            failures += 1
            time.sleep(
                service.retry_pause_s * 2 ** (failures - 1)
                if failures < attempts
                else 0
            )
    report = downloads.audit(*read_download_state()).first()
    if report is None or report.verdict != "complete":
        raise IncompleteDownload(
            f"download {download_id} is {report.asDict() if report else 'unknown'}"
        )


def ingest_all_layers(
    tables: Tables, folder: str, columns: ColumnSelection = ColumnSelection()
) -> dict[str, DataFrame]:
    """Run ``ingest_layers`` for every layer in the downloads, writing ``layers`` and ``rejects`` under ``folder``.

    Both empty lines and empty polygons are kept.
    """
    targets = get_layer_folders(tables.read("layer_downloads"), f"{folder}/layers")
    return ingest_layers(
        tables, targets, f"{folder}/rejects", columns, ("polygon", "line")
    )


def ingest_layers(
    tables: Tables,
    targets: Mapping[str, str],
    rejects: str,
    columns: ColumnSelection = CODE_AS_TEXT,
    empty_kinds: Collection[str] = ("polygon",),
) -> dict[str, DataFrame]:
    """Write each layer's downloaded features, in metres, to its location in ``targets`` and return the stored layers.

    A layer has ``fid``, ``page_id``, ``feature_no``, a typed column for each attribute, and the geometry. ``fid``
    follows the service's feature order, so IDs are deterministic across reruns. Features are kept if their geometry is
    usable, or is empty and of a kind in ``empty_kinds``. All other features and failed pages are written to ``rejects``
    with a reason.
    """
    selected_downloads = tables.read("layer_downloads").filter(
        col("layer").isin(*targets)
    )
    parsed_pages = parse_saved_pages(
        tables.read_spread("layer_pages"), selected_downloads, targets, empty_kinds
    )
    return store_delivery(parsed_pages, targets, rejects, columns)


def get_layer_folders(downloads_df: DataFrame, folder: str) -> dict[str, str]:
    """Map each layer in ``downloads_df`` to an output folder, sanitizing names that are unsafe in a path."""
    names = [
        name
        for (name,) in downloads_df.select("layer")
        .dropna()
        .distinct()
        .coalesce(1)
        .head(MAX_LAYERS + 1)
    ]
    if len(names) > MAX_LAYERS:
        raise ValueError(
            f"the downloads name over {MAX_LAYERS} layers; choose those to store in one run"
        )
    return {name: f"{folder}/{_safe_folder_name(name)}" for name in sorted(names)}


def parse_saved_pages(
    pages_df: DataFrame,
    downloads_df: DataFrame,
    layers: Collection[str],
    empty_kinds: Collection[str] = ("polygon",),
) -> ParsedPages:
    """Parse the saved pages that belong to ``downloads_df`` and decode the geometries of the given ``layers``.

    Rejected features get a ``reason``. IDs are derived from a running sum of page sizes, which avoids sorting the
    features.
    """
    responses = pages.parse_pages(
        pages.filter_download_pages(pages_df, downloads_df)
    ).withColumn("count", array_size("features"))
    entries = pages.explode_features(responses, keep_empty=True)
    entries = entries.withColumn(
        "shape", when(col("layer").isin(*layers), col("shape"))
    )
    is_accepted = (col("outcome") == "ok") | (col("outcome") == "empty") & col(
        "geometry.kind"
    ).isin(*empty_kinds)
    derived_columns = {
        "reason": when(is_accepted, None).otherwise(col("outcome")),
        "object_id": pages.attribute(pages.OBJECT_ID),
    }
    entries = materialize(
        reproject(pages.decode_geometry(entries)).withColumns(derived_columns)
    )

    responses = entries.filter("coalesce(feature_no, 0) = 0").select(
        "layer", *pages.PAGE_KEY, "page_id", "fault", "count"
    )
    page_offsets = materialize(
        running_sum(
            pages.latest_good_pages(responses), "count", pages.PAGE_KEY, ["layer"]
        )
    )
    features = skew_join(
        entries,
        page_offsets.select("page_id", "before"),
        ["page_id"],
        ["feature_no"],
        "inner",
        loads=page_offsets,
    )
    features = features.withColumn(BLOCK_ID, expr("before + feature_no + 1"))
    return ParsedPages(responses.filter("fault IS NOT NULL"), features)


def store_delivery(
    delivery: ParsedPages,
    targets: Mapping[str, str],
    rejects: str,
    columns: ColumnSelection = CODE_AS_TEXT,
) -> dict[str, DataFrame]:
    """Write the layers and rejected records from parsed pages. This is the write step of ``ingest_layers``."""
    features = delivery.features.filter(
        isnotnull("feature_no") & col("layer").isin(*targets)
    )
    failed_pages = delivery.failed.select(
        "layer", "page_id", col("fault").alias("reason")
    )
    rejected = features.select("layer", "page_id", "feature_no", "reason").unionByName(
        failed_pages, allowMissingColumns=True
    )
    rejected = rejected.filter(isnotnull("reason") & col("layer").isin(*targets))
    inferred_schemas = attributes.infer_layer_schemas(features, columns.fields)
    schemas = {
        layer: inferred_schemas.get(layer, {}) | dict(columns.types.get(layer, {}))
        for layer in targets
    }
    write_tasks = [
        partial(_store, features, layer, target, schemas[layer])
        for layer, target in targets.items()
    ]
    return dict(
        zip(
            targets,
            run_concurrently(
                features.sparkSession,
                *write_tasks,
                partial(write_table, rejected, rejects),
            ),
        )
    )


def audit_parsed_pages(delivery: ParsedPages, downloads_df: DataFrame) -> DataFrame:
    """Produce the ``downloads.audit`` report without parsing the pages again."""
    successful_entries = delivery.features.selectExpr(
        "download_id", "0 failed", "true good", "feature_no no", "object_id id"
    )
    failed_entries = delivery.failed.selectExpr("download_id", "1 failed", "false good")
    return downloads.audit_entries(
        successful_entries.unionByName(failed_entries, allowMissingColumns=True),
        downloads_df,
    )


def decode_layers(tables: Tables, target: str, rejects: str) -> DataFrame:
    """Decode the features of all layers, and return them with their ``outcome``.

    Usable features are written to ``target``, partitioned by layer, with coordinates in degrees and attributes as
    JSON. All other features are written to ``rejects``.
    """
    features = pages.page_features(
        tables.read_spread("layer_pages"), tables.read("layer_downloads")
    )
    features = materialize(
        pages.decode_geometry(features).withColumn(
            "attributes", to_json_string(col("attributes"))
        )
    )
    write_layer(
        features.filter("outcome = 'ok'").drop("outcome"),
        target,
        partition_by=["layer"],
    )
    write_table(features.filter("outcome != 'ok'").drop("geometry"), rejects)
    return features


def _store(
    features: DataFrame, layer: str, target: str, schema: Mapping[str, str]
) -> DataFrame:
    accepted_features = features.filter((col("layer") == layer) & isnull("reason"))
    id_columns = [BLOCK_ID, "page_id", "feature_no"]
    attribute_columns = attributes.typed_columns(
        dict(sorted(schema.items())), [*id_columns, "geometry", "srid"]
    )
    return store_layer(
        accepted_features.select(*id_columns, *attribute_columns, "geometry"), target
    )


def _safe_folder_name(layer: str) -> str:
    """Sanitize a layer name. Altered names get a hash suffix to avoid collisions, even on case-insensitive paths."""
    sanitized = re.sub("[^a-z0-9]+", "_", layer.lower()).strip("_")[:80] or "layer"
    return (
        sanitized
        if sanitized == layer
        else f"{sanitized}-{hashlib.sha256(layer.encode()).hexdigest()[:12]}"
    )


def _append(tables: Tables, table_name: str, df: DataFrame) -> None:
    df.write.mode("append").parquet(tables.path(table_name))


def _next_id(df: DataFrame, id_column: str) -> int:
    return (df.agg(F.max(id_column)).first()[0] or 0) + 1
