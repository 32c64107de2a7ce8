"""Batch-evaluate a log of browse requests, each with its own minimums, limit and offset.

The master table is split into a few ranges of consecutive rows. Cumulative histograms count the rows in each range
that match each distinct filter, which gives the totals and the ranges in which a page begins and ends. Only those
ranges are subdivided, and only for the filters that need them, until they are chunks small enough to scan.

A filter is a pair of minimums. Both the minimums and the counts they apply to are in columns named after their layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sort_array,
    struct,
)

from blockreach.functions.cells import numeric_column_or_default, find_column
from blockreach.operators import master
from blockreach.operators.master import LINE_NUMBER
from blockreach.operators.ordering import with_row_positions, running_max, running_sum
from blockreach.operators.requests import or_default, get_endpoint_requests
from blockreach.operators.skew import skew_join
from blockreach.session import materialize

_LAYERS = [master.STOPS, master.PARKS]
_SEARCH_KEYS = ["range", *_LAYERS]
_CHUNK_ROWS = 1_024
_FAN_OUT = 64
# Sentinel for a missing minimum or count. Minimums are 32-bit integers, so it is below all of them.
_UNSET = -(2**32)


def answer_pages(
    log: DataFrame,
    table: DataFrame,
    chunk_rows: int = _CHUNK_ROWS,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Return each browse request with its ``total`` and its page's row count and first and last line numbers."""
    rows = _assign_chunks(table, chunk_rows)
    requests = _round_up_minimums(
        _browse_requests(log, table).selectExpr("*", "0L AS range"), rows
    )
    chunks_per_part = 1
    last_chunk = rows.agg(F.max("chunk")).first()[0] or 0
    while chunks_per_part * fan_out <= last_chunk:
        chunks_per_part *= fan_out
    match_counts = _count_matching_rows(
        rows, requests.filter("accepted"), chunks_per_part, fan_out
    )

    pages = skew_join(
        requests,
        match_counts.groupBy(*_LAYERS).agg(F.sum("rows").alias("overall")),
        _LAYERS,
        ["request_id"],
    )
    pages = pages.selectExpr(
        "*",
        "if(accepted, coalesce(overall, 0), NULL) AS total",
        "if(accepted, int(greatest(least(coalesce(overall, 0) - page_offset, page_limit), 0)), NULL) AS row_count",
    )
    offsets_sql = "explode(array(page_offset, page_offset + row_count - 1)) AS wanted"
    boundary_offsets = materialize(
        pages.filter("row_count > 0").selectExpr(
            "request_id", *_SEARCH_KEYS, offsets_sql
        )
    )
    probes = _narrow_probe_ranges(
        boundary_offsets.selectExpr(
            *_SEARCH_KEYS, "wanted", "wanted AS skip"
        ).distinct(),
        match_counts,
    )
    while chunks_per_part := chunks_per_part // fan_out:
        probes = _narrow_probe_ranges(
            probes, _count_matching_rows(rows, probes, chunks_per_part, fan_out)
        )

    bounds = skew_join(
        boundary_offsets,
        _resolve_line_numbers(probes, rows),
        [*_LAYERS, "wanted"],
        ["request_id"],
    ).groupBy("request_id")
    bounds = bounds.agg(
        F.min(LINE_NUMBER).alias("first_line_no"),
        F.max(LINE_NUMBER).alias("last_line_no"),
    )
    return pages.select("request_id", "accepted", "total", "row_count").join(
        bounds, "request_id", "left"
    )


def _browse_requests(log: DataFrame, table: DataFrame) -> DataFrame:
    """Return the browse requests with defaults applied, their filter columns and an ``accepted`` flag."""
    paging_cols = (
        or_default("page_limit", master.DEFAULT_PAGE_ROWS),
        or_default("page_offset", 0),
    )
    minimums = [
        (
            or_default(f"min_{layer}", _UNSET)
            if find_column(table, f"{layer}_count")
            else lit(_UNSET)
        ).alias(layer)
        for layer in _LAYERS
    ]
    is_valid = col("page_limit").between(1, master.MAX_PAGE_ROWS) & (
        col("page_offset") >= 0
    )
    return materialize(
        get_endpoint_requests(log, "browse", *paging_cols, *minimums).withColumn(
            "accepted", is_valid
        )
    )


def _assign_chunks(table: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign each row a ``chunk`` number. Minimums are integers, so counts are floored to integers too."""
    counts = []
    for layer in _LAYERS:
        count = coalesce(
            numeric_column_or_default(table, f"{layer}_count"), lit(_UNSET)
        )
        counts.append(
            floor(greatest(least(count, lit(-_UNSET)), lit(_UNSET))).alias(layer)
        )
    rows = with_row_positions(table.select(LINE_NUMBER, *counts), [LINE_NUMBER])
    return materialize(
        rows.selectExpr(LINE_NUMBER, *_LAYERS, f"position DIV {chunk_rows} AS chunk")
    )


def _values(counts: DataFrame, minimums: DataFrame, *by: str) -> DataFrame:
    """Return each distinct ``value`` per ``layer`` index, with 0/1 flags ``is_count`` and ``is_minimum``."""
    unpivot_sql = f"posexplode(array({', '.join(_LAYERS)})) AS (layer, value)"
    flagged = counts.selectExpr(*by, unpivot_sql, "1 AS mark").union(
        minimums.selectExpr(*by, unpivot_sql, "0 AS mark")
    )
    return flagged.groupBy(*by, "layer", "value").agg(
        expr("max(mark) is_count"), expr("1 - min(mark) is_minimum")
    )


def _encode_layer_values(
    df: DataFrame, codes: DataFrame, salt_col: str, *by: str
) -> DataFrame:
    """Replace the value in each layer column with its ``code``."""
    for index, layer in enumerate(_LAYERS):
        layer_codes = codes.filter(col("layer") == index).selectExpr(
            *by, f"value AS {layer}", "code"
        )
        df = (
            skew_join(df, layer_codes, [*by, layer], [salt_col], "inner")
            .withColumn(layer, col("code"))
            .drop("code")
        )
    return df


def _round_up_minimums(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Round each minimum up to the nearest observed count, so that fewer distinct filters match the same rows."""
    values = _values(rows, requests).withColumn(
        "negated", expr("if(is_count = 1, -value, NULL)")
    )
    next_counts = running_max(values, "negated", [desc("value")], ["layer"])
    codes = next_counts.selectExpr(
        "layer", "value", f"-coalesce(negated, before, {_UNSET - 1}) AS code"
    )
    return materialize(_encode_layer_values(requests, materialize(codes), "request_id"))


def _count_matching_rows(
    rows: DataFrame, searches: DataFrame, chunks_per_part: int, fan_out: int
) -> DataFrame:
    """For each searched filter and ``range``, count the matching ``rows`` in each ``part`` and those ``before`` it.

    A part spans ``chunks_per_part`` chunks. The minimums requested for a range are encoded as ranks. Then, one layer
    at a time, each count is expanded to the ranks of all the minimums it satisfies.
    """
    searches = searches.select(*_SEARCH_KEYS).distinct()
    cube = rows.groupBy(expr(f"chunk DIV {chunks_per_part} AS part"), *_LAYERS).agg(
        F.count("*").alias("rows")
    )
    cube = cube.withColumn("range", expr(f"part DIV {fan_out}"))
    cube = materialize(
        skew_join(
            cube, searches.select("range").distinct(), ["range"], ["part"], "left_semi"
        )
    )
    ranks = running_sum(
        _values(cube, searches, "range"), "is_minimum", ["value"], ["range", "layer"]
    )
    ranks = materialize(
        ranks.selectExpr("range", "layer", "value", "before + is_minimum AS code")
    )

    cube = _encode_layer_values(cube, ranks, "part", "range")
    for layer in _LAYERS:
        group_keys = ["part", *[key for key in _SEARCH_KEYS if key != layer]]
        histogram = (
            cube.filter(col(layer) > 0)
            .groupBy(*group_keys, layer)
            .agg(F.sum("rows").alias("rows"))
        )
        desc_window = Window.partitionBy(*group_keys).orderBy(desc(layer))
        window_cols = {
            "rows": F.sum("rows").over(desc_window),
            "next": lead(layer, 1, 0).over(desc_window),
        }
        cumulative = histogram.withColumns(window_cols)
        cube = cumulative.selectExpr(
            *group_keys, "rows", f"explode(sequence(next + 1, {layer})) AS {layer}"
        )
    encoded_searches = _encode_layer_values(
        searches.withColumn("asked", struct(*_LAYERS)), ranks, "asked", "range"
    )
    match_counts = cube.join(encoded_searches, _SEARCH_KEYS).select(
        "range", "asked.*", "part", "rows"
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy(*_SEARCH_KEYS).orderBy("part")
    ) - col("rows")
    return materialize(match_counts.withColumn("before", rows_before))


def _narrow_probe_ranges(probes: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Narrow each probe's ``range`` to the part containing its target, the matching row at offset ``skip``."""
    parts = skew_join(probes, match_counts, _SEARCH_KEYS, ["wanted"], "inner").filter(
        "skip >= before AND skip < before + rows"
    )
    return materialize(
        parts.selectExpr("part AS range", *_LAYERS, "wanted", "skip - before AS skip")
    )


def _resolve_line_numbers(probes: DataFrame, rows: DataFrame) -> DataFrame:
    """Look up the ``line_no`` of each probe's target row, once its range is a single chunk."""
    grouped_probes = probes.groupBy(*_SEARCH_KEYS).agg(
        collect_list(struct("wanted", "skip")).alias("positions")
    )
    rows_by_chunk = (
        rows.withColumnRenamed("chunk", "range")
        .join(probes, "range", "left_semi")
        .groupBy("range")
    )
    chunks = materialize(
        rows_by_chunk.agg(
            sort_array(collect_list(struct(LINE_NUMBER, *_LAYERS))).alias("entries")
        )
    )
    predicate = " AND ".join(f"entry.{layer} >= {layer}" for layer in _LAYERS)
    joined = skew_join(
        grouped_probes, chunks, ["range"], _LAYERS, "inner", rows_per_piece=500
    )
    joined = joined.selectExpr(
        *_LAYERS,
        "positions",
        f"filter(entries, entry -> {predicate}).{LINE_NUMBER} AS lines",
    )
    exploded = joined.select("*", inline("positions"))
    return materialize(
        exploded.selectExpr(*_LAYERS, "wanted", f"lines[int(skip)] AS {LINE_NUMBER}")
    )
