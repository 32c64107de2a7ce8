"""Ingest a stream of map service pages into a feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from blockreach.functions import geometry as geo
from blockreach.operators.layers import reproject
from blockreach.session import spread
from blockreach.sources import pages
from blockreach.sources.keyed_table import KeyedTable, keep_latest
from blockreach.streaming.runner import start_foreach_batch

_PAGE_SCHEMA = "download_id bigint, result_offset bigint, page_id bigint, layer string"
_FEATURES_SCHEMA = "features array<struct<feature_no: int, objectid: bigint, centre_x: double, centre_y: double>>"


class PageIngestPipeline:
    """Streaming job that stores the usable features of the latest valid page for each download and offset.

    Feature centres are in metres. Each page is stored as one row, so a later response replaces all its features, even
    if it has fewer. An object id may be a JSON number or a string, as in the download audit.
    """

    def __init__(self, downloads: DataFrame, location: str) -> None:
        spark = downloads.sparkSession
        merge_latest = keep_latest(pages.PAGE_KEY, "page_id")
        self._downloads = downloads
        self._location = location
        self._pages = KeyedTable(
            spark,
            f"{location}/pages",
            f"{_PAGE_SCHEMA}, {_FEATURES_SCHEMA}",
            merge_latest,
        )
        self._rejects = KeyedTable(
            spark, f"{location}/rejects", f"{_PAGE_SCHEMA}, fault string"
        )

    def start(
        self, responses: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of responses. Responses for unknown downloads are ignored."""
        return start_foreach_batch(
            responses, self._ingest, self._location, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return one row per feature."""
        return self._pages.read().select("*", inline("features")).drop("features")

    def read_rejects(self) -> DataFrame:
        """Return the rejected responses, with the reason in ``fault``."""
        return self._rejects.read()

    def _ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_pages = pages.parse_pages(
            pages.filter_download_pages(batch_df, self._downloads)
        )
        exploded = pages.explode_features(
            spread(pages.latest_good_pages(parsed_pages), "page_id"), keep_empty=True
        )
        by_page = reproject(pages.decode_geometry(exploded)).groupBy(
            *pages.PAGE_KEY, "page_id", "layer"
        )
        object_id = (
            pages.attribute(pages.OBJECT_ID).try_cast("bigint").alias("objectid")
        )
        feature = struct(
            "feature_no",
            object_id,
            *[geo.centre(axis).alias(f"centre_{axis}") for axis in "xy"],
        )
        self._pages.upsert(
            by_page.agg(collect_list(when(geo.is_usable(), feature)).alias("features")),
            batch_id,
        )
        self._rejects.upsert(parsed_pages.filter(isnotnull("fault")), batch_id)
