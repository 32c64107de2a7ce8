"""Build and query the master table: one row per block, with a count and a score for each amenity layer.

For example, layer ``sitp`` has the columns ``sitp_count`` and ``sitp_score``. ``line_no`` defines the row order.
The table is edited manually, so it may contain extra columns, duplicate codes and non-numeric values.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    min_by,
    monotonically_increasing_id,
    nanvl,
    struct,
)

from blockreach.functions.cells import numeric_column_or_default, find_column
from blockreach.functions.sqltext import quoted
from blockreach.operators.counts import WALKING_DISTANCE_M, count_by_code
from blockreach.operators.layers import get_crs, require_columns
from blockreach.operators.ordering import top_n_rows, with_row_positions
from blockreach.operators.scoring import score_counts
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, spread

# The names of the block id, block code and row order columns, and of the stop and park layers.
BLOCK_ID = "fid"
CODE = "mancodigo"
LINE_NUMBER = "line_no"
STOPS = "sitp"
PARKS = "parques"
STORED_SCORES = (f"{STOPS}_score", f"{PARKS}_score")

# Row limits and defaults for pagination and top-N requests.
MAX_PAGE_ROWS = 5_000
DEFAULT_PAGE_ROWS = 200
MAX_TOP_ROWS = 100
DEFAULT_TOP_ROWS = 10

# Pages up to this offset use a top-k scan, which also keeps the skipped rows in memory.
_MAX_SKIPPED_ROWS = 20_000


def metric_column_names(layers: Iterable[str]) -> list[str]:
    """Return the names of each layer's count and score columns."""
    return [f"{layer}_{metric}" for layer in layers for metric in ("count", "score")]


def cast_code_to_string(blocks: DataFrame) -> DataFrame:
    """Validate that the layer has a code column and a CRS, then cast the code to string without padding or trimming."""
    require_columns(blocks, CODE)
    get_crs(blocks)
    return blocks.withColumn(CODE, col(CODE).cast("string"))


def with_block_ids(blocks: DataFrame) -> DataFrame:
    """If the layer has no id column, assign a unique id to every row, including duplicates, and materialize it."""
    if find_column(blocks, BLOCK_ID):
        return blocks
    return spread(
        materialize(blocks.withColumn(BLOCK_ID, monotonically_increasing_id() + 1)),
        BLOCK_ID,
    )


def code_counts(
    blocks: DataFrame,
    layers: Mapping[str, DataFrame],
    distance: float = WALKING_DISTANCE_M,
    at_least_one: bool = True,
) -> DataFrame:
    """Return ``block_rows`` and one count column per layer, named after the layer, for each block code."""
    return count_by_code(
        with_block_ids(cast_code_to_string(blocks)),
        BLOCK_ID,
        CODE,
        layers,
        distance,
        at_least_one,
    )


def count_layers_by_code(
    blocks: DataFrame,
    layers: Mapping[str, DataFrame],
    distance: float = WALKING_DISTANCE_M,
    at_least_one: bool = True,
) -> DataFrame:
    """Return ``code_counts`` with the master table's ``<layer>_count`` column names."""
    return code_counts(
        blocks,
        {f"{name}_count": layer for name, layer in layers.items()},
        distance,
        at_least_one,
    )


def compute_scores_by_code(
    blocks: DataFrame,
    layers: Mapping[str, DataFrame],
    distance: float = WALKING_DISTANCE_M,
    at_least_one: bool = True,
) -> DataFrame:
    """Compute each layer's count and score per block code. Scores rank block rows, not codes."""
    counts = materialize(count_layers_by_code(blocks, layers, distance, at_least_one))
    scored = score_counts(
        counts,
        {f"{name}_count": f"{name}_score" for name in layers},
        weight="block_rows",
    )
    return scored.select(CODE, *map(quoted, metric_column_names(layers)))


def refresh_scores(
    blocks: DataFrame,
    layers: Mapping[str, DataFrame],
    previous: DataFrame | None = None,
    distance: float = WALKING_DISTANCE_M,
    at_least_one: bool = True,
) -> DataFrame:
    """Build the next version of the master table: one row per block, with the block id as ``line_no``.

    Columns of ``previous`` that are not recomputed are carried over from each code's first row, followed by the new
    counts and scores. Codes that are no longer in ``blocks`` are dropped. Blocks without ids are numbered in
    code order, so reruns are deterministic.
    """
    return scores_from_counts(
        blocks,
        count_layers_by_code(blocks, layers, distance, at_least_one),
        list(layers),
        previous,
    )


def scores_from_counts(
    blocks: DataFrame,
    counts: DataFrame,
    layers: Sequence[str],
    previous: DataFrame | None = None,
) -> DataFrame:
    """Build the same table as ``refresh_scores`` from ``counts`` precomputed by ``count_layers_by_code``."""
    table, metric_columns, retained_columns = counts, metric_column_names(layers), []
    if previous is not None:
        replaced_columns = {
            name.lower() for name in (LINE_NUMBER, CODE, *metric_columns)
        }
        retained_columns = [
            name for name in previous.columns if name.lower() not in replaced_columns
        ]
        previous_rows = first_row_per_code(previous, retained_columns)
        table = table.join(
            previous_rows.select(
                CODE, struct(*map(quoted, previous_rows.columns)).alias("earlier")
            ),
            CODE,
            "left",
        )
    table = materialize(table)
    block_counts = skew_join(
        _assign_line_numbers(blocks),
        table,
        [CODE],
        [LINE_NUMBER],
        loads=table.withColumnRenamed("block_rows", "count"),
    )
    score_columns = {f"{name}_count": f"{name}_score" for name in layers}
    scored = score_counts(
        block_counts, score_columns, weight="block_rows", ranked=table
    )
    return scored.select(
        LINE_NUMBER,
        CODE,
        *[col("earlier")[name].alias(name) for name in retained_columns],
        *map(quoted, metric_columns),
    )


def first_row_per_code(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by non-null code, keeping ``columns`` from the row with the lowest ``line_no``."""
    require_columns(table, LINE_NUMBER, CODE)
    by_code = table.filter(col(CODE).isNotNull()).groupBy(col(CODE).alias(CODE))
    first_row = min_by(struct(LINE_NUMBER, *map(quoted, columns)), LINE_NUMBER)
    return by_code.agg(first_row.alias("_row")).select(CODE, "_row.*").drop(LINE_NUMBER)


def find_conflicting_codes(table: DataFrame) -> DataFrame:
    """Return codes with conflicting rows, with their number of ``versions`` and the line kept by deduplication."""
    row_values = struct(
        *[
            quoted(name)
            for name in table.columns
            if name.lower() not in (LINE_NUMBER, CODE)
        ]
    )
    versions = (
        table.filter(col(CODE).isNotNull())
        .groupBy(col(CODE).alias(CODE), row_values)
        .agg(F.min(LINE_NUMBER).alias(LINE_NUMBER))
    )
    version_counts = versions.groupBy(CODE).agg(
        count("*").alias("versions"), F.min(LINE_NUMBER).alias("line_taken")
    )
    return version_counts.filter("versions > 1")


def get_stored_metrics(
    table: DataFrame, columns: Sequence[str] = STORED_SCORES
) -> DataFrame:
    """Return ``columns``, cast to numeric, from the first row of each non-null code."""
    return first_row_per_code(
        table.select(
            LINE_NUMBER,
            CODE,
            *[numeric_column_or_default(table, name).alias(name) for name in columns],
        ),
        columns,
    )


def with_stored_scores(df: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Add the stop and park scores from the master table, joined on block code."""
    return skew_join(df, get_stored_metrics(table), [CODE], [key])


def cast_metrics_to_numeric(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to numeric, skipping any that are missing from the table."""
    existing_columns = filter(None, (find_column(table, name) for name in columns))
    return table.withColumns(
        {name: numeric_column_or_default(table, name) for name in existing_columns}
    )


def filter_minimums(
    table: DataFrame, minimums: Mapping[str, float | None]
) -> DataFrame:
    """Keep rows that meet each layer's minimum count. Unset minimums and missing layers are ignored."""
    for layer, minimum in minimums.items():
        if minimum is not None and find_column(table, f"{layer}_count"):
            table = table.filter(
                numeric_column_or_default(table, f"{layer}_count") >= minimum
            )
    return table


def paginate(
    table: DataFrame, limit: int = DEFAULT_PAGE_ROWS, offset: int = 0
) -> DataFrame:
    """Return one page in ``line_no`` order, with each row's 1-based ``place`` and the table's ``total`` row count."""
    if not 1 <= limit <= MAX_PAGE_ROWS:
        raise ValueError(f"limit must be from 1 to {MAX_PAGE_ROWS}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    if offset > _MAX_SKIPPED_ROWS:
        page = with_row_positions(table, [LINE_NUMBER]).filter(
            (col("position") - offset).between(0, limit - 1)
        )
        return page.select(
            *map(quoted, table.columns), (col("position") + 1).alias("place"), "total"
        )
    row_number = F.row_number().over(Window.orderBy(LINE_NUMBER)).cast("long") + offset
    page = table.orderBy(LINE_NUMBER).offset(offset).limit(limit)
    return page.withColumns(
        {"place": row_number, "total": table.agg(count("*")).scalar()}
    )


def weighted_total(terms: Iterable[tuple[Column, Column | float]]) -> Column:
    """Return the weighted sum of scores, added in the given order, or null if any score is null or the sum is NaN."""
    total = sum((score * weight for score, weight in terms), lit(0.0))
    return nanvl(total, lit(None).cast("double"))


def ranking_order() -> list[Column]:
    """Return sort keys for highest score first. Ties are common, so code and line number make it deterministic."""
    return [desc_nulls_last("total_score"), asc_nulls_last(CODE), asc(LINE_NUMBER)]


def rank_blocks(
    table: DataFrame, weights: Mapping[str, float], n: int = DEFAULT_TOP_ROWS
) -> DataFrame:
    """Return the top ``n`` rows by weighted sum of scores. Weights are keyed by layer and are not normalised.

    A layer missing from the table gets a score of 0 and a null count.
    """
    if not 1 <= n <= MAX_TOP_ROWS:
        raise ValueError(f"n must be from 1 to {MAX_TOP_ROWS}, got {n}")
    if not all(map(math.isfinite, weights.values())):
        raise ValueError(f"weights must be finite, got {dict(weights)}")
    metrics = {
        name: numeric_column_or_default(
            table, name, 0.0 if name.endswith("_score") else None
        )
        for name in metric_column_names(weights)
    }
    total = weighted_total(
        (col(quoted(f"{layer}_score")), float(weight))
        for layer, weight in weights.items()
    )
    scored = table.select(
        LINE_NUMBER,
        col(CODE).alias(CODE),
        *[column.alias(name) for name, column in metrics.items()],
    )
    top_rows = top_n_rows(scored.withColumn("total_score", total), ranking_order(), n)
    return top_rows.select("place", CODE, *map(quoted, metrics), "total_score")


def _assign_line_numbers(blocks: DataFrame) -> DataFrame:
    blocks = cast_code_to_string(blocks)
    if find_column(blocks, BLOCK_ID):
        return blocks.select(col(BLOCK_ID).alias(LINE_NUMBER), CODE)
    # Rows with the same code are interchangeable. The tie-breaker only lets a hot key span several partitions.
    codes = materialize(blocks.select(CODE, monotonically_increasing_id().alias("tie")))
    return with_row_positions(codes, [asc_nulls_last(CODE), "tie"]).select(
        (col("position") + 1).alias(LINE_NUMBER), CODE
    )
