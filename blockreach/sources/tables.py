"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blockreach.functions.projection import EPSG_WGS84, METRES
from blockreach.operators.layers import line_layer, point_layer, polygon_layer
from blockreach.session import has_small_inputs, task_slots
from blockreach.sources import files

_PARTS_TYPE = "array<array<array<double>>>"
SCHEMAS = {
    "city_blocks": (
        f"fid bigint, mancodigo string, district_code string, sector_code string, dwellings int, rings {_PARTS_TYPE}"
    ),
    "bus_stops": "stop_id bigint, stop_name string, lon double, lat double",
    "parks": f"park_id bigint, park_name string, park_kind string, rings {_PARTS_TYPE}",
    "bus_routes": f"route_id bigint, route_name string, paths {_PARTS_TYPE}",
    "stop_edits": (
        "edit_id bigint, stop_id bigint, edit_kind string, lon double, lat double, edited_at timestamp, "
        "received_at timestamp"
    ),
    "layer_downloads": (
        "download_id bigint, layer string, layer_url string, where_clause string, page_size int, "
        "started_at timestamp, count_body string"
    ),
    "layer_pages": (
        "page_id bigint, download_id bigint, result_offset bigint, http_status int, fetched_at timestamp, "
        "page_body string"
    ),
    "stored_layers": "feature_id bigint, file_name string, layer_name string, attrs string, geom binary",
    "master_table": (
        "line_no bigint, mancodigo string, school_count string, note string, sitp_count string, sitp_score string, "
        "parques_count string, parques_score string"
    ),
    "listings": (
        "listing_id string, title string, description string, offer string, price double, area_m2 double, "
        "lon double, lat double, cover_path string, created_at timestamp"
    ),
    "listing_images": "image_id bigint, listing_id string, sort_order int, image_path string, uploaded_at timestamp",
    "api_requests": (
        "request_id bigint, requested_at timestamp, logged_at timestamp, visitor string, endpoint string, "
        "listing_id string, page_limit int, page_offset bigint, min_sitp int, min_parques int, top_n int, "
        "w_sitp double, w_parques double"
    ),
}

# Users add and drop columns in these tables and the jobs adapt to that, so the schema is inferred from the files.
_OPEN_SCHEMAS = {"city_blocks", "master_table", "listings"}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``folder``, as batch DataFrames, streams or spatial layers."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table. Raises ``FileNotFoundError`` if it is missing."""
        reader = (
            self.spark.read
            if name in _OPEN_SCHEMAS
            else self.spark.read.schema(SCHEMAS[name])
        )
        return reader.parquet(self._existing_path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to parallelise expensive per-row processing.

        The table is repartitioned only if it is too small to give every core a file or file split. Blocks are
        partitioned by their unique id, which avoids a shuffle downstream.
        """
        df = self.read(name)
        partition_keys = ["fid"] if name == "city_blocks" else []
        slots = task_slots(self.spark)
        return (
            df.repartition(slots, *partition_keys)
            if has_small_inputs(df) and len(df.inputFiles()) < slots
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files as they are added."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        path = self._existing_path(name)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source accepts only directories and globs, so pass a single file as a glob.
        return reader.parquet(
            f"{files.escape_glob(path[:-1])}[t]"
            if files.is_file(self.spark, path)
            else path
        )

    def blocks(self) -> DataFrame:
        """Read the city blocks as polygons, in metres."""
        return polygon_layer(self.read_spread("city_blocks"), "rings", METRES)

    def stops(self) -> DataFrame:
        """Read the bus stops as points, in degrees. May contain duplicates."""
        return point_layer(self.read_spread("bus_stops"))

    def parks(self) -> DataFrame:
        """Read the parks as polygons, in degrees. May contain duplicates."""
        return polygon_layer(self.read_spread("parks"), "rings", EPSG_WGS84)

    def routes(self) -> DataFrame:
        """Read the bus routes as lines, in degrees. May contain duplicates."""
        return line_layer(self.read_spread("bus_routes"), "paths", EPSG_WGS84)

    def _existing_path(self, name: str) -> str:
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"the table {name} is missing: there is nothing at {self.path(name)}"
            )
        return self.path(name)
