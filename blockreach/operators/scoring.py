"""Percentile ranks and the scores from 1 to 5 derived from them.

A value's score is ``ceiling(5 * r / n)``, with ``r`` its ascending rank averaged over ties and ``n`` the number of
rows. Ties share a score, so unlike ``ntile`` the five groups are uneven. If all values are equal, all score 1.
Ranks are computed on the histogram of values, never on the rows themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from blockreach.functions.sqltext import quoted, struct
from blockreach.operators.ordering import running_sum
from blockreach.operators.skew import skew_join

TOP_SCORE = 5


def score_from_rank(
    rows_before: Column, tie_count: Column, total_rows: Column
) -> Column:
    """Score a value with ``rows_before`` lower rows and ``tie_count`` equal rows, using exact integer arithmetic."""
    twice_rank = 2 * rows_before + tie_count + 1
    ceiling = call_function(
        "div", TOP_SCORE * twice_rank + 2 * total_rows - 1, 2 * total_rows
    )
    return when(tie_count == total_rows, 1).otherwise(ceiling).cast("int")


def score_counts(
    df: DataFrame,
    scores: Mapping[str, str],
    by: Sequence[str] = (),
    weight: str | None = None,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Add a score column for each non-null count column; ``scores`` maps count names to score names.

    Counts have low cardinality, so their histogram fits a plain window and reduces to four thresholds. These are
    computed from ``ranked``, with each row counted ``weight`` times. ``ranked`` defaults to ``df``, which is then
    read twice, so materialize it if it is expensive to compute.
    """
    counts = [col(quoted(name)) for name in scores]
    row_weight = col(weight) if weight else lit(1)
    ranked = df if ranked is None else ranked
    unpivoted = ranked.select(
        *by,
        row_weight.alias("_rows"),
        posexplode(array(*counts)).alias("_measure", "_value"),
    )
    histogram = unpivoted.groupBy(*by, "_measure", "_value").agg(
        F.sum("_rows").alias("_ties")
    )
    window = Window.partitionBy(*by, "_measure")
    tie_count = col("_ties")
    rows_before = F.sum(tie_count).over(window.orderBy("_value")) - tie_count
    scored = histogram.withColumn(
        "_score", score_from_rank(rows_before, tie_count, F.sum(tie_count).over(window))
    )

    # For example, field m0_3 holds the lowest value of the first count column that scores 3 or more.
    levels = range(2, TOP_SCORE + 1)
    threshold_exprs = {
        f"m{measure}_{level}": f"min(if(_measure = {measure} AND _score >= {level}, _value, NULL))"
        for measure in range(len(counts))
        for level in levels
    }
    thresholds = scored.groupBy(*by).agg(expr(struct(**threshold_exprs)).alias("_from"))
    df = (
        skew_join(df, thresholds, by, df.columns)
        if by
        else df.withColumn("_from", thresholds.scalar())
    )
    score_cols = {
        score: expr(
            "1 + "
            + " + ".join(
                f"if({quoted(count)} >= _from.m{measure}_{level}, 1, 0)"
                for level in levels
            )
        )
        for measure, (count, score) in enumerate(scores.items())
    }
    return df.withColumns(score_cols).drop("_from")


def percentile_scores(
    df: DataFrame, value_col: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the exact ``pct_rank`` and ``score`` of a non-null measure of any cardinality."""
    rows_before = col("before")
    tie_count = col("count")
    total_rows = col("overall")
    pct_rank = (2 * rows_before + tie_count + 1) / (2 * total_rows)
    score = score_from_rank(rows_before, tie_count, total_rows)
    ranks = _ranked_histogram(df, value_col, by).select(
        *by, value_col, pct_rank.alias("pct_rank"), score.alias("score")
    )
    return skew_join(df, ranks, [*by, value_col], [key])


def medians(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's ``rows`` and exact ``median``. Spark's own ``median`` would hold a whole group in memory."""
    histogram = _ranked_histogram(df, value_col, by)
    middle_values = histogram.filter(
        "before <= overall DIV 2 AND before + count > (overall - 1) DIV 2"
    )
    median = F.min(value_col) / 2 + F.max(value_col) / 2
    return middle_values.groupBy(*by).agg(
        F.max("overall").alias("rows"), median.alias("median")
    )


def approximate_scores(
    df: DataFrame, value_col: str, accuracy: int = 2_000
) -> DataFrame:
    """Add a ``score`` from a quantile sketch, without shuffling rows. The rank error is at most ``1 / accuracy``.

    Many rows may tie on a boundary, so the four boundary values are ranked exactly. ``df`` is read three times.
    """
    measure = col(value_col)
    probabilities = [level / TOP_SCORE for level in range(1, TOP_SCORE)]
    cutoffs = (
        df.agg(percentile_approx(measure, probabilities, accuracy)).first()[0] or []
    )
    exact_scores = [
        score_from_rank(
            count_if(measure < cutoff), count_if(measure == cutoff), F.count("*")
        )
        for cutoff in cutoffs
    ]
    score = sum((when(measure > cutoff, 1).otherwise(0) for cutoff in cutoffs), lit(1))
    for cutoff, cutoff_score in zip(cutoffs, df.agg(array(*exact_scores)).first()[0]):
        min_score = 1 + sum(other < cutoff for other in cutoffs)
        max_score = 1 + sum(other <= cutoff for other in cutoffs)
        score = when(
            measure == cutoff, min(max(cutoff_score, min_score), max_score)
        ).otherwise(score)
    return df.withColumn("score", score)


def _ranked_histogram(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    return running_sum(df.groupBy(*by, value_col).count(), "count", [value_col], by)
