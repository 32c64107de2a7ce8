"""Request builders for a paginated feature service, with a live client and a client that replays saved responses.

A *downloads* table specifies what to fetch. A request is a row with a ``url`` and a map of query ``parameters``. A
response is the request row plus ``http_status`` and ``page_body``, both null if no response was received.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from dataclasses import astuple, dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import StructType

from blockreach.kernels import http
from blockreach.operators.ordering import top_n_per_group
from blockreach.operators.skew import skew_join
from blockreach.session import materialize
from blockreach.sources.downloads import query_url
from blockreach.sources.pages import OBJECT_ID, PAGE_KEY
from blockreach.sources.tables import Tables

# Takes a URL, query parameters and a timeout in seconds. Returns status and body, both None if there is no response.
Transport = Callable[[str, Mapping[str, str], float], tuple[int | None, str | None]]

DOWNLOADS_SCHEMA = (
    "download_id bigint, layer string, layer_url string, where_clause string, out_fields string, page_size int, "
    "order_by string"
)
_RESPONSE_SCHEMA = "http_status int, page_body string"


@dataclass(frozen=True)
class LayerQuery:
    """Query settings for one service layer. ``where`` and ``out_fields`` are applied server-side."""

    layer_url: str
    where: str = "1=1"
    out_fields: str = "*"
    page_size: int = 2_000
    # Without a stable sort order, pages may overlap or skip features.
    order_by: str = OBJECT_ID


class Service(Protocol):
    """Service client interface. Responses are saved every ``requests_per_wave`` requests, or once per pass if None."""

    requests_per_wave: int | None
    # Initial backoff before retrying failed requests. It doubles with each retry.
    retry_pause_s: float

    def downloads(
        self, spark: SparkSession, layers: Mapping[str, LayerQuery]
    ) -> DataFrame:
        """Return the downloads needed to fetch the named layers."""

    def counts(self, requests: DataFrame) -> DataFrame:
        """Return the responses to count requests."""

    def pages(self, requests: DataFrame) -> DataFrame:
        """Return the responses to page requests. Each request includes its 1-based ``attempt`` number."""


def as_downloads(df: DataFrame) -> DataFrame:
    """Conform a DataFrame to ``DOWNLOADS_SCHEMA``, defaulting to all fields and ordering by object id."""
    defaults = {"out_fields": LayerQuery.out_fields, "order_by": LayerQuery.order_by}
    with_defaults = df.withColumns(
        {name: lit(value) for name, value in defaults.items() if name not in df.columns}
    )
    return with_defaults.to(StructType.fromDDL(DOWNLOADS_SCHEMA)).fillna(defaults)


def count_request() -> dict[str, Column]:
    """Build the ``url`` and ``parameters`` to request a download's feature count."""
    return _request(where=col("where_clause"), returnCountOnly=lit("true"))


def page_request(feature_count: Column) -> dict[str, Column]:
    """Build the ``url`` and ``parameters`` to request ``feature_count`` features from ``result_offset``, in WGS84."""
    return _request(
        where=col("where_clause"),
        outFields=col("out_fields"),
        orderByFields=col("order_by"),
        returnGeometry=lit("true"),
        outSR=lit("4326"),
        resultOffset=col("result_offset"),
        resultRecordCount=feature_count,
    )


@dataclass(frozen=True, kw_only=True)
class LiveService:
    """Client that sends HTTP requests from the executors, with at most ``connections`` concurrent requests."""

    connections: int = 8
    count_timeout_s: float = 60.0
    page_timeout_s: float = 120.0
    requests_per_wave: int = 10_000
    retry_pause_s: float = 1.0
    transport: Transport = http.get

    def downloads(
        self, spark: SparkSession, layers: Mapping[str, LayerQuery]
    ) -> DataFrame:
        """Create one download per layer."""
        rows = [
            (download_id, name, *astuple(query))
            for download_id, (name, query) in enumerate(sorted(layers.items()), 1)
        ]
        return spark.createDataFrame(rows, DOWNLOADS_SCHEMA)

    def counts(self, requests: DataFrame) -> DataFrame:
        return self._fetch(requests, self.count_timeout_s)

    def pages(self, requests: DataFrame) -> DataFrame:
        return self._fetch(requests, self.page_timeout_s)

    def _fetch(self, requests: DataFrame, timeout: float) -> DataFrame:
        fetch = functools.partial(http.fetch, transport=self.transport, timeout=timeout)
        repartitioned = requests.repartition(self.connections, *PAGE_KEY)
        return repartitioned.mapInArrow(
            fetch, StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
        )


@dataclass(frozen=True)
class ReplayService:
    """Offline client that replays responses by joining requests to ``layer_downloads`` and ``layer_pages``.

    The nth attempt for a page gets its nth saved response. A request gets no response if fewer were saved, or if its
    URL or filter does not match the saved download.
    """

    tables: Tables
    requests_per_wave = None
    retry_pause_s = 0.0

    def downloads(
        self, spark: SparkSession, layers: Mapping[str, LayerQuery]
    ) -> DataFrame:
        """Return the saved downloads matching each layer's URL and filter, if any, with their original page sizes."""
        saved_downloads = self.tables.read("layer_downloads")
        matches = []
        for name, query in layers.items():
            matches_filter = (col("where_clause") == query.where) | (
                query.where == LayerQuery.where
            )
            layer_downloads = saved_downloads.filter(
                (query_url() == query_url(lit(query.layer_url))) & matches_filter
            )
            matches.append(
                layer_downloads.withColumns(
                    {"layer": lit(name), "out_fields": lit(query.out_fields)}
                )
            )
        return as_downloads(functools.reduce(DataFrame.union, matches))

    def counts(self, requests: DataFrame) -> DataFrame:
        status = when(col("is_saved"), 200).alias("http_status")
        return self._recognised(requests).select(
            *requests.columns, status, col("count_body").alias("page_body")
        )

    def pages(self, requests: DataFrame) -> DataFrame:
        """Replay page responses. Matching uses only the key columns, so each body is shuffled at most once."""
        saved_pages, (max_attempt,) = (
            self.tables.read_spread("layer_pages"),
            requests.agg(F.max("attempt")).first(),
        )
        attempts = top_n_per_group(
            saved_pages.select(*PAGE_KEY, "page_id"),
            PAGE_KEY,
            [col("page_id")],
            max_attempt or 0,
        )
        attempts = attempts.selectExpr(
            *PAGE_KEY, "place AS attempt", "true AS is_saved", "page_id"
        )
        joined = materialize(
            self._recognised(requests).join(
                attempts, [*PAGE_KEY, "attempt", "is_saved"], "left"
            )
        )
        matched = skew_join(
            saved_pages.drop(*PAGE_KEY),
            joined.filter("page_id IS NOT NULL"),
            ["page_id"],
            ["page_id"],
            "inner",
        )
        responses = matched.unionByName(
            joined.filter("page_id IS NULL"), allowMissingColumns=True
        )
        return responses.select(*requests.columns, "http_status", "page_body")

    def _recognised(self, requests: DataFrame) -> DataFrame:
        saved_downloads = self.tables.read("layer_downloads").withColumns(
            {"url": query_url(), "is_saved": lit(True)}
        )
        join_keys = ["download_id", "url", "where_clause"]
        keyed_requests = requests.withColumn("where_clause", col("parameters")["where"])
        return keyed_requests.join(
            saved_downloads.select(*join_keys, "is_saved", "count_body"),
            join_keys,
            "left",
        )


@dataclass(frozen=True)
class FeatureService(LayerQuery, LiveService):
    """Live client for a single layer, used for downloads that are recorded in the page tables."""

    def fetch_count(self) -> str | None:
        """Send the count request and return the response body, or None if the request fails."""
        parameters = {"f": "json", "where": self.where, "returnCountOnly": "true"}
        status, body = self.transport(
            f"{self.layer_url.rstrip('/')}/query", parameters, self.count_timeout_s
        )
        return body if status == 200 else None

    def fetch_pages(self, missing_ranges: DataFrame) -> DataFrame:
        """Fetch the ranges from ``downloads.find_missing_ranges`` and return one row per response.

        Requests use the download's original URL, filter and pagination settings.
        """
        requests = missing_ranges.withColumns(
            {"out_fields": lit(self.out_fields), "order_by": lit(self.order_by)}
        )
        parameters = page_request(col("expected_features"))["parameters"].alias(
            "parameters"
        )
        responses = self.pages(
            requests.select(*PAGE_KEY, col("query_url").alias("url"), parameters)
        )
        return responses.drop("url", "parameters").withColumn(
            "fetched_at", current_timestamp()
        )


def _request(**parameters: Column) -> dict[str, Column]:
    """Build the ``url`` and ``parameters`` columns for the service's query operation."""
    query_params = {"f": lit("json"), **parameters}
    values = array(*[value.cast("string") for value in query_params.values()])
    return {
        "url": query_url(),
        "parameters": map_from_arrays(lit(list(query_params)), values),
    }
