"""Fetch any number of paginated downloads concurrently, retrying failed requests in successive passes.

Each pass is one Spark job over the pending requests of all downloads, so the job count does not grow with the number of
downloads, and a failed download does not block the others. The job folder contains:

* ``plan``: the downloads the job was started with;
* ``counts`` and ``pages``: append-only logs of every request and response, written in batches;
* ``report``: the outcome of each download.

Pending requests are derived from this state alone, so a restart never refetches a successfully saved page.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from blockreach.jobs import ingest
from blockreach.session import materialize
from blockreach.sources.downloads import expected_count, planned_pages
from blockreach.sources.editions import (
    current_version_path,
    new_edition,
    list_published_versions,
)
from blockreach.sources.pages import PAGE_KEY, parse_pages, transport_error
from blockreach.sources.service import (
    Service,
    as_downloads,
    count_request,
    page_request,
)
from blockreach.sources.stored import read_table, write_table

MAX_ATTEMPTS = 3

_RESPONSE_LOG_SCHEMA = (
    "page_id bigint, download_id bigint, result_offset bigint, attempt int, url string, "
    "parameters map<string, string>, fetched_at timestamp, http_status int, page_body string, fault string, "
    "features int"
)

_log = logging.getLogger(__name__)


class FetchResult(NamedTuple):
    """The per-download ``report`` and all page responses (``replies``), with ``fault`` set on those that failed."""

    report: DataFrame
    replies: DataFrame


class DownloadResult(NamedTuple):
    """The ``report`` with the count and bounds of each download's stored features, and the stored ``layers``."""

    report: DataFrame
    layers: dict[str, DataFrame]


def download_layers(
    downloads: DataFrame,
    service: Service,
    folder: str,
    targets: Mapping[str, str] | None = None,
    columns: ingest.ColumnSelection = ingest.ColumnSelection(),
    attempts: int = MAX_ATTEMPTS,
) -> DownloadResult:
    """Fetch the downloads and write features with usable geometries by layer, in metres and with typed attributes.

    ``targets`` maps the layers to write to their locations. By default, all layers go under ``<folder>/layers``.
    """
    return write_downloads(
        fetch_downloads(downloads, service, folder, attempts), folder, targets, columns
    )


def fetch_downloads(
    downloads: DataFrame, service: Service, folder: str, attempts: int = MAX_ATTEMPTS
) -> FetchResult:
    """Fetch each download's feature count and then its pages, retrying failures. Valid partial pages are not retried.

    Each request is sent at most ``attempts`` times across restarts; increase it to retry exhausted requests. The report
    has each download's ``layer``, the ``expected`` count, its page ``attempts``, the ``features`` received and the
    first matching ``outcome``: ``no_count``, ``failed`` (a page never succeeded), ``short`` or ``done``.
    """
    if attempts < 1:
        raise ValueError(f"attempts must be at least 1, got {attempts}")
    plan = _load_or_create_plan(as_downloads(downloads), f"{folder}/plan")
    count_requests = plan.withColumns(
        {"result_offset": lit(0).cast("bigint"), **count_request()}
    )
    count_responses = _fetch_with_retries(
        count_requests,
        lambda batch: _validate_count_responses(service.counts(batch)),
        service,
        f"{folder}/counts",
        attempts,
    )
    count_bodies = count_responses.filter("fault IS NULL").selectExpr(
        "download_id", "page_body AS count_body"
    )
    plan_with_counts = plan.join(count_bodies, "download_id", "left")

    page_requests = materialize(
        planned_pages(plan_with_counts).withColumns(page_request(col("page_size")))
    )
    page_responses = _fetch_with_retries(
        page_requests,
        lambda batch: _validate_page_responses(service.pages(batch)),
        service,
        f"{folder}/pages",
        attempts,
    )
    report = write_table(
        _build_download_report(plan_with_counts, page_responses), f"{folder}/report"
    )
    if incomplete_counts := dict(
        report.filter("outcome != 'done'").groupBy("outcome").count().collect()
    ):
        _log.warning(
            "some downloads are incomplete (%s); see %s/report",
            incomplete_counts,
            folder,
        )
    return FetchResult(report, page_responses)


def write_downloads(
    fetch_result: FetchResult,
    folder: str,
    targets: Mapping[str, str] | None = None,
    columns: ingest.ColumnSelection = ingest.ColumnSelection(),
    empty_kinds: Collection[str] = (),
) -> DownloadResult:
    """Run the write step of ``download_layers``. Failed downloads are skipped entirely to avoid partial data."""
    targets = (
        ingest.get_layer_folders(fetch_result.report, f"{folder}/layers")
        if targets is None
        else targets
    )
    eligible_downloads = fetch_result.report.filter(
        (col("outcome") != "failed") & col("layer").isin(*targets)
    )
    valid_pages = fetch_result.replies.filter("fault IS NULL").select(
        "page_id", *PAGE_KEY, "http_status", "page_body"
    )
    parsed_pages = ingest.parse_saved_pages(
        valid_pages, eligible_downloads, targets, empty_kinds
    )
    layers = ingest.store_delivery(parsed_pages, targets, f"{folder}/rejects", columns)

    bounds = [
        expr(f"{field[1:]}(geometry.bbox.{field}) AS {field}")
        for field in ("xmin", "ymin", "xmax", "ymax")
    ]
    feature_stats = parsed_pages.features.filter("reason IS NULL").groupBy(
        "download_id"
    )
    feature_stats = feature_stats.agg(count("*").alias("stored_features"), *bounds)
    return DownloadResult(
        fetch_result.report.join(feature_stats, "download_id", "left").fillna(
            0, "stored_features"
        ),
        layers,
    )


def read_response_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all requests and responses from a job's ``counts`` or ``pages`` log."""
    return spark.read.schema(_RESPONSE_LOG_SCHEMA).parquet(
        *list_published_versions(spark, log_path)
    )


def _load_or_create_plan(downloads: DataFrame, location: str) -> DataFrame:
    """Load or create the plan. Responses are keyed by download ID, so an existing plan must match ``downloads``."""
    if not current_version_path(downloads.sparkSession, location):
        if (
            not downloads.groupBy("download_id")
            .count()
            .filter("count > 1 OR download_id IS NULL")
            .isEmpty()
        ):
            raise ValueError("every download needs an id of its own")
        return write_table(downloads, location)
    plan = read_table(downloads.sparkSession, location)
    if not plan.exceptAll(downloads).union(downloads.exceptAll(plan)).isEmpty():
        raise ValueError(
            f"{location} holds other downloads; use a new folder for these"
        )
    return plan


def _fetch_with_retries(
    planned_requests: DataFrame,
    fetch_batch: Callable[[DataFrame], DataFrame],
    service: Service,
    log_path: str,
    attempts: int,
) -> DataFrame:
    """Send the requests in passes until each has a successful response in the log or has exhausted its attempts."""
    spark = planned_requests.sparkSession
    requests = planned_requests.select(*PAGE_KEY, "url", "parameters")
    while True:
        attempt_counts = (
            read_response_log(spark, log_path)
            .groupBy(*PAGE_KEY)
            .agg(expr("count(*) tries"), expr("count(fault) faults"))
        )
        pending = requests.join(attempt_counts, list(PAGE_KEY), "left").fillna(
            0, ["tries", "faults"]
        )
        pending = pending.filter(f"faults = tries AND tries < {attempts}")
        pending = materialize(
            pending.selectExpr(*requests.columns, "int(tries + 1) AS attempt")
        )
        num_pending, attempt = pending.agg(count("*"), F.min("attempt")).first()
        if num_pending:
            time.sleep(service.retry_pause_s * 2 ** (attempt - 2) if attempt > 1 else 0)
            num_batches = math.ceil(
                num_pending / (service.requests_per_wave or num_pending)
            )
            for batch_index in range(num_batches):
                _append_responses(
                    fetch_batch(
                        pending.filter(
                            pmod(xxhash64(*PAGE_KEY), lit(num_batches)) == batch_index
                        )
                    ),
                    log_path,
                )
        if not num_pending or attempt == attempts:
            return read_response_log(spark, log_path)


def _append_responses(responses: DataFrame, log_path: str) -> None:
    """Append responses to the log, assigning page IDs that increase monotonically across batches."""
    spark = responses.sparkSession
    last_id = (
        read_response_log(spark, log_path)
        .agg(coalesce(F.max("page_id"), lit(0)))
        .scalar()
    )
    metadata_columns = {
        "page_id": last_id + 1 + monotonically_increasing_id(),
        "fetched_at": current_timestamp(),
    }
    with new_edition(spark, log_path) as folder:
        responses.withColumns(metadata_columns).to(
            StructType.fromDDL(_RESPONSE_LOG_SCHEMA)
        ).write.parquet(folder)


def _validate_count_responses(responses: DataFrame) -> DataFrame:
    return responses.withColumn("fault", transport_error())


def _validate_page_responses(responses: DataFrame) -> DataFrame:
    parsed = parse_pages(
        responses.withColumn("body", col("page_body"))
    ).withColumnRenamed("body", "page_body")
    return parsed.withColumn("features", array_size("features"))


def _build_download_report(
    plan_with_counts: DataFrame, responses: DataFrame
) -> DataFrame:
    agg_exprs = (
        "count(*) AS attempts",
        "sum(features) AS features",
        "count(features) < count_if(attempt = 1) AS failed",
    )
    report = plan_with_counts.select(
        "download_id", "layer", expected_count(plan_with_counts).alias("expected")
    )
    report = report.join(
        responses.groupBy("download_id").agg(*map(expr, agg_exprs)),
        "download_id",
        "left",
    )
    outcome = (
        when(isnull("expected"), "no_count")
        .when(col("failed"), "failed")
        .when(expr("features < expected"), "short")
        .otherwise("done")
    )
    return (
        report.fillna(0, ["attempts", "features"])
        .withColumn("outcome", outcome)
        .drop("failed")
    )
