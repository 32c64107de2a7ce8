"""Track paginated downloads: find pending requests and audit responses for completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lead,
    least,
    lit,
    regexp_replace,
    transform,
    try_variant_get,
    when,
)

from blockreach.functions import documents
from blockreach.functions.batches import with_optimizer_barrier
from blockreach.sources.pages import OBJECT_ID, PAGE_KEY, parse_pages

_PAGES_PER_RANGE = 4_096


def expected_count(downloads_df: DataFrame) -> Column:
    """Extract the integer ``count`` field from a download's ``count_body`` JSON, or null if missing or invalid."""
    body = documents.parse_document(downloads_df.sparkSession, col("count_body"))
    return documents.cast_json_value(documents.members(body)["count"], "bigint")


def query_url(layer_url: Column | str = "layer_url") -> Column:
    """Build the URL of a layer's query endpoint."""
    return concat(regexp_replace(layer_url, r"/+\z", ""), lit("/query"))


def pending_requests(pages_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Return the planned pages that have no successful response yet, with their ``attempts`` count."""
    pending_df = (
        planned_pages(downloads_df)
        .join(_summarize_attempts(pages_df), list(PAGE_KEY), "left")
        .filter("received IS NULL")
    )
    return _as_requests(pending_df, "least(page_size, total - result_offset)")


def find_missing_ranges(pages_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Like ``pending_requests``, but also treat successful pages that are truncated or empty as incomplete.

    A service may cap the page size below the requested size. The remainder of a truncated page is therefore requested
    using the observed page size, up to the next offset already attempted.
    """
    attempts_df = (
        _summarize_attempts(pages_df)
        .join(downloads_df, "download_id")
        .withColumn("total", expected_count(downloads_df))
    )
    offsets_df = (
        planned_pages(downloads_df)
        .unionByName(attempts_df, allowMissingColumns=True)
        .filter("page_size > 0")
    )
    offsets_df = offsets_df.groupBy(
        *PAGE_KEY, "layer_url", "where_clause", "page_size", "total"
    )
    offsets_df = offsets_df.agg(
        F.max("attempts").alias("attempts"),
        coalesce(F.max("received"), lit(0)).alias("received"),
    )
    planned_offset = expr("result_offset - result_offset % page_size")
    next_offset = lead("result_offset").over(
        Window.partitionBy("download_id", planned_offset).orderBy("result_offset")
    )
    gaps_df = offsets_df.withColumn(
        "stop", least(next_offset, planned_offset + col("page_size"), "total")
    )
    gaps_df = gaps_df.filter("total > 0 AND result_offset + received < stop")
    gaps_df = gaps_df.withColumn(
        "step", expr("coalesce(nullif(received, 0), page_size)")
    )
    missing_offsets = expr(
        "explode(sequence(result_offset + received, stop - 1, step))"
    )
    return _as_requests(
        gaps_df.withColumn("result_offset", missing_offsets),
        "least(step, stop - result_offset)",
    )


def audit(pages_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Summarize each download's latest successful pages and assign a ``verdict``.

    The verdict is ``no_count``, ``short``, ``long``, ``repeats`` or ``complete``. Only each page's object IDs are
    shuffled, not its full payload.
    """
    object_ids = transform(
        "features",
        lambda feature: try_variant_get(feature, f"$.attributes.{OBJECT_ID}", "string"),
    )
    responses_by_page = (
        parse_pages(pages_df).withColumn("ids", object_ids).groupBy(*PAGE_KEY)
    )
    latest_ids = expr("max_by(ids, if(fault IS NULL, page_id, NULL)) AS ids")
    page_summary_df = responses_by_page.agg(count("fault").alias("failed"), latest_ids)
    entries_df = page_summary_df.selectExpr(
        "download_id",
        "failed",
        "isnotnull(ids) AS good",
        "posexplode_outer(ids) AS (no, id)",
    )
    return audit_entries(entries_df, downloads_df)


def audit_entries(entries_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Build the ``audit`` report from already parsed pages.

    ``entries_df`` has one row per feature (position ``no`` and ``id``) of each latest ``good`` page, or a single row
    with a null ``no`` for a page without features. The ``failed`` response count is taken from each page's first row.
    """
    received_df = _summarize_received(entries_df)
    report_df = downloads_df.select(
        "download_id", "layer", expected_count(downloads_df).alias("expected")
    )
    verdict = (
        when(isnull("expected"), "no_count")
        .when(expr("features < expected"), "short")
        .when(expr("features > expected"), "long")
        .when(expr("repeated_features > 0"), "repeats")
        .otherwise("complete")
    )
    return (
        report_df.join(received_df, "download_id", "left")
        .fillna(0, received_df.columns)
        .withColumn("verdict", verdict)
    )


def planned_pages(downloads_df: DataFrame) -> DataFrame:
    """Return one row per download and ``result_offset``. Very large downloads are split into ranges across tasks."""
    totals_df = downloads_df.withColumn(
        "total", with_optimizer_barrier(expected_count(downloads_df))
    ).filter("total > 0 AND page_size > 0")
    range_size_sql = f"bigint(page_size) * {_PAGES_PER_RANGE}"
    ranges_df = totals_df.selectExpr(
        "*", f"explode(sequence(0L, total - 1, {range_size_sql})) AS first"
    )
    offsets_sql = f"sequence(first, first + least({range_size_sql}, total - first) - 1, page_size)"
    return ranges_df.repartition("download_id", "first").selectExpr(
        "*", f"explode({offsets_sql}) AS result_offset"
    )


def _summarize_attempts(pages_df: DataFrame) -> DataFrame:
    """Per download and offset, count ``attempts`` and features ``received`` in the latest successful response, if any."""
    received_count = expr(
        "max_by(array_size(features), if(fault IS NULL, page_id, NULL)) AS received"
    )
    return (
        parse_pages(pages_df)
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("attempts"), received_count)
    )


def _as_requests(offsets_df: DataFrame, expected_features_sql: str) -> DataFrame:
    return offsets_df.select(
        *PAGE_KEY,
        query_url().alias("query_url"),
        "where_clause",
        expr(expected_features_sql).alias("expected_features"),
        coalesce("attempts", lit(0)).alias("attempts"),
    )


def _summarize_received(entries_df: DataFrame) -> DataFrame:
    """Count ``pages``, ``failed_replies``, ``features`` and ``repeated_features`` per download.

    Aggregating by ID first distributes each download's duplicate detection across the cluster.
    """
    id_counts_df = entries_df.groupBy("download_id", "id").agg(
        expr("count_if(coalesce(no, 0) = 0 AND good) AS pages"),
        expr("sum(if(coalesce(no, 0) = 0, failed, 0)) AS failed_replies"),
        count("no").alias("features"),
        expr("greatest(count(id) - 1, 0) AS repeated_features"),
    )
    return id_counts_df.groupBy("download_id").agg(
        *[F.sum(name).alias(name) for name in id_counts_df.columns[2:]]
    )
