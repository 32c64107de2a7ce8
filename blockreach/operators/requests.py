"""Batch-evaluate a log of detail or ranking requests in one pass, without cross joining requests with all rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    rank,
    struct,
    when,
)

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.functions.cells import numeric_column_or_default, is_finite
from blockreach.functions.urls import ImageStore
from blockreach.kernels import dominance
from blockreach.operators import master
from blockreach.operators.listings import with_galleries
from blockreach.operators.master import CODE, LINE_NUMBER, STORED_SCORES
from blockreach.operators.ordering import top_n_per_group
from blockreach.operators.skew import collect_batches, skew_join
from blockreach.session import materialize

_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
_WEIGHT_COLUMNS = (f"w_{master.STOPS}", f"w_{master.PARKS}")
_WEIGHT_SIGNS_SQL = "array(array(1, 1), array(1, -1), array(-1, 1), array(-1, -1))"
_DOMINANCE_THRESHOLD = master.MAX_TOP_ROWS + 1
_CLASSES_PER_CHUNK = 1_024
_CLASSES_PER_PRUNING_BATCH = 100_000


def get_endpoint_requests(
    log: DataFrame, endpoint: str, *arguments: Column
) -> DataFrame:
    """Return the id and arguments of each request to an endpoint, deduplicating repeated log entries."""
    return (
        log.filter(col("endpoint") == endpoint)
        .select("request_id", *arguments)
        .distinct()
    )


def or_default(argument: str, default: float) -> Column:
    """Return a logged argument, or the service's default where it is null."""
    return coalesce(argument, lit(default)).alias(argument)


def answer_details(
    log: DataFrame, listings: DataFrame, images: DataFrame, store: ImageStore
) -> DataFrame:
    """Return each detail request with its ``outcome`` and, if the listing was found, its title and image URLs."""
    normalized_id = when(col("listing_id").rlike(_UUID_PATTERN), lower("listing_id"))
    requests = materialize(
        get_endpoint_requests(log, "detail", normalized_id.alias("listing_id"))
    )
    requested_listings = listings.join(
        requests.select("listing_id").distinct(), "listing_id", "left_semi"
    )
    details = with_galleries(requested_listings, images, store).selectExpr(
        "listing_id", "title", "cover_url", "images.url AS urls"
    )
    outcome = (
        when(isnull("listing_id"), "malformed")
        .when(isnull("urls"), "unknown")
        .otherwise("found")
    )
    return skew_join(requests, details, ["listing_id"], ["request_id"]).select(
        "request_id",
        outcome.alias("outcome"),
        "title",
        "cover_url",
        coalesce("urls", array()).alias("image_urls"),
    )


def validate_ranking_requests(log: DataFrame) -> DataFrame:
    """Return the ranking requests with defaults applied and a rejection ``reason``, which is null if valid."""
    weights = [or_default(name, 1.0) for name in _WEIGHT_COLUMNS]
    reason = when(~col("top_n").between(1, master.MAX_TOP_ROWS), "length_out_of_range")
    for name in _WEIGHT_COLUMNS:
        reason = reason.when(~is_finite(col(name)), "weight_not_finite")
    return get_endpoint_requests(
        log, "top", or_default("top_n", master.DEFAULT_TOP_ROWS), *weights
    ).withColumn("reason", reason)


def answer_ranking_requests(
    valid_requests: DataFrame,
    table: DataFrame,
    classes_per_chunk: int = _CLASSES_PER_CHUNK,
) -> DataFrame:
    """Return the ``top_n`` master rows for each request, ranked by that request's weights.

    Rows with equal scores form a class and keep their order under any weights, so only the first 100 of a class can
    ever be returned. Classes are ranked once per distinct pair of weights, and only those needed for its largest
    ``top_n`` are exploded. Scores of 1 to 5 give about 25 classes, but edited scores may give any number. So for each
    combination of weight signs, a class is first pruned if over 100 others are at least as good on both scores. It can
    then qualify only by tying with all of those, as under zero weights, and only such rankings are recomputed with
    every class.
    """
    classes = _build_score_classes(table)
    signs = array([when(col(name) < 0, -1).otherwise(1) for name in _WEIGHT_COLUMNS])
    rankings = (
        valid_requests.groupBy(*_WEIGHT_COLUMNS)
        .agg(F.max("top_n").alias("longest"))
        .withColumn("signs", signs)
    )
    signed_classes = classes.selectExpr(
        *STORED_SCORES,
        "size(leaders) AS rows",
        f"explode({_WEIGHT_SIGNS_SQL}) AS signs",
    )
    if classes.count() <= _DOMINANCE_THRESHOLD:
        top_classes = _select_top_classes(rankings, signed_classes, classes_per_chunk)
    else:
        top_classes = _select_top_classes(
            rankings, _prune_dominated_classes(signed_classes), classes_per_chunk
        )
        ambiguous_rankings = (
            top_classes.filter("in_doubt").select(*rankings.columns).distinct()
        )
        top_classes = top_classes.filter("NOT in_doubt").unionByName(
            _select_top_classes(ambiguous_rankings, signed_classes, classes_per_chunk)
        )

    joined = skew_join(top_classes, classes, STORED_SCORES, _WEIGHT_COLUMNS, "inner")
    rows = joined.select(*_WEIGHT_COLUMNS, "total_score", inline("leaders"))
    ranked = top_n_per_group(
        rows, _WEIGHT_COLUMNS, master.ranking_order(), master.MAX_TOP_ROWS
    )
    results = skew_join(
        valid_requests, ranked, _WEIGHT_COLUMNS, ["request_id"], "inner"
    ).filter("place <= top_n")
    return results.select("request_id", "place", LINE_NUMBER, CODE, "total_score")


def _build_score_classes(table: DataFrame) -> DataFrame:
    """Collect each score pair's top rows as ``leaders``. Rows missing either score have no total and form one class."""
    scores = table.select(
        LINE_NUMBER,
        CODE,
        *[
            numeric_column_or_default(table, name, 0.0).alias(name)
            for name in STORED_SCORES
        ],
    )
    has_scores = expr(" AND ".join(f"{name} IS NOT NULL" for name in STORED_SCORES))
    normalized = scores.withColumns(
        {name: when(has_scores, col(name) + 0.0) for name in STORED_SCORES}
    )
    top_rows = top_n_per_group(
        normalized, STORED_SCORES, master.ranking_order()[1:], master.MAX_TOP_ROWS
    )
    return materialize(
        top_rows.groupBy(*STORED_SCORES).agg(
            collect_list(struct(LINE_NUMBER, CODE)).alias("leaders")
        )
    )


def _prune_dominated_classes(signed_classes: DataFrame) -> DataFrame:
    """Drop dominated classes per batch, repeating while a pass at least halves the count. Keep the null-score class."""
    axes = [
        (col(name) * col("signs")[i]).alias(axis)
        for i, (name, axis) in enumerate(zip(STORED_SCORES, "xy"))
    ]
    item = struct(*axes, *STORED_SCORES, "rows")
    has_scores = isnotnull(STORED_SCORES[0])
    candidates = signed_classes.filter(has_scores)
    previous_count = math.inf
    while 0 < 2 * (count := candidates.count()) <= previous_count:
        batches = collect_batches(
            candidates, ["signs"], item, size=_CLASSES_PER_PRUNING_BATCH
        )
        skyband = apply_arrow_kernel(
            dominance.skyband,
            dict(batches.dtypes)["items"],
            "items",
            depth=_DOMINANCE_THRESHOLD,
        )
        candidates = materialize(
            batches.select("signs", inline(skyband)).select(*signed_classes.columns)
        )
        previous_count = count
    return candidates.unionByName(signed_classes.filter(~has_scores))


def _select_top_classes(
    rankings: DataFrame, classes: DataFrame, classes_per_chunk: int
) -> DataFrame:
    """Return the classes each ranking needs, with their ``total_score``. Classes are joined in bounded chunks.

    A ranking is flagged ``in_doubt`` if ties or overflows make the order ambiguous, so a pruned class might qualify.
    """
    num_chunks = classes.count() // (4 * classes_per_chunk) + 1
    chunks = classes.groupBy(
        "signs", pmod(F.hash(*STORED_SCORES), num_chunks).alias("shelf")
    )
    chunks = chunks.agg(collect_list(struct(*STORED_SCORES, "rows")).alias("classes"))
    replicated_rankings = rankings.withColumn(
        "shelf", expr(f"explode(sequence(0, {num_chunks - 1}))")
    )
    candidates = skew_join(
        replicated_rankings, chunks, ["signs", "shelf"], _WEIGHT_COLUMNS, "inner"
    )
    total_score = master.weighted_total(
        zip(map(col, STORED_SCORES), map(col, _WEIGHT_COLUMNS))
    )

    window = Window.partitionBy(*_WEIGHT_COLUMNS)
    candidates = candidates.select(*rankings.columns, inline("classes")).withColumn(
        "total_score", total_score
    )
    candidates = candidates.withColumn(
        "rank", rank().over(window.orderBy(desc_nulls_last("total_score")))
    )
    rows_before = F.sum("rows").over(
        window.orderBy("rank").rangeBetween(Window.unboundedPreceding, -1)
    )
    candidates = candidates.withColumn(
        "reached", coalesce(rows_before, lit(0)) < col("longest")
    )
    has_overflow = F.count(STORED_SCORES[0]).over(window) > F.count("total_score").over(
        window
    )
    is_ambiguous = has_overflow | (
        count_if("reached").over(window) >= _DOMINANCE_THRESHOLD
    )
    return materialize(
        candidates.withColumn("in_doubt", is_ambiguous).filter("reached")
    )
