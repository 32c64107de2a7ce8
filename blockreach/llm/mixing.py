"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark functions.

Among all sampling rates that meet every source's target word count, entropy balancing picks those closest, in relative
entropy, to using each document once. They have the form ``rate = min(max_repeats, exp(tilt * size))`` with one tilt
per source, which minimises a convex dual. The tilts are solved by Newton's method, where each step is an aggregation
over the document size histogram. The rates are then rounded to integer copy counts. No per-source data is collected to
the driver, so the number of sources is unbounded, and texts are shuffled only if the plan is too large to broadcast.

The tilt affects as few documents as possible: long documents are dropped first when a source is downsampled, and
repeated first when it is upsampled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nullifzero,
    shiftrightunsigned,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from blockreach.llm.documents import row_as_struct, word_count
from blockreach.operators.ordering import running_sum
from blockreach.operators.skew import null_safe_join, skew_join
from blockreach.session import materialize

MAX_REPEATS = 3

_MAX_STEPS = 60
_TOLERANCE = 1e-6
# Decimal sums, unlike double sums, are order-independent, so results are exactly reproducible.
_DECIMAL_TYPE = "decimal(38, 9)"


def with_document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row as a ``row`` struct with its ``source``, ``size`` in words and a deterministic ``draw`` in (0, 1)."""
    draw = (
        shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 12) + 0.5
    ) / 2.0**52
    return docs.select(
        row_as_struct(), "source", word_count().alias("size"), draw.alias("draw")
    )


def plan_source_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Build a sampling plan with one row per ``source`` from the output of ``with_document_sizes``, which is read twice.

    ``weights`` maps each ``source`` to a ``weight``. Null is treated as a regular source, duplicate entries are summed,
    and sources with no positive weight are excluded from the mix. A budget of ``share`` times the total word count is
    allocated by weight. Each ``target`` is capped at ``max_repeats`` times the ``source_size``, and the excess is
    redistributed to the other sources. The remaining columns are used by ``with_copy_counts``.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            f"share must not be negative nor max_repeats below 1, got {share} and {max_repeats}"
        )
    histogram = materialize(sized_docs.groupBy("source", "size").count())
    tilts = _solve_dual(
        histogram.filter("size > 0"),
        _compute_targets(histogram, weights, share, max_repeats),
    )
    return materialize(
        null_safe_join(
            tilts, _compute_rounding_cutoffs(sized_docs, tilts), ["source"], "left"
        )
    )


def with_copy_counts(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the per-source ``source_size`` and ``target``, and the per-document sampling ``rate`` and integer ``copies``.

    ``copies`` is the rate rounded up or down so that each source is within half a document of its target. Rows with
    the same id and text are rounded the same way and count as one document for that bound. Texts with no words get
    zero copies.
    """
    with_rates = skew_join(sized_docs, plan, ["source"], ["draw"]).withColumn(
        "rate", _sampling_rate()
    )
    copies = floor("rate") + when(_rounding_priority() <= col("cut"), 1).otherwise(0)
    return with_rates.select(
        *sized_docs.columns, "source_size", "target", "rate", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the source weights.

    Each row is emitted unchanged, as many times as ``plan_source_mix`` and ``with_copy_counts`` determine. Empty texts
    are dropped, and empty input returns no rows.
    """
    sized_docs = with_document_sizes(docs, seed)
    plan = plan_source_mix(
        materialize(sized_docs.drop("row")), weights, share, max_repeats
    )
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return with_copy_counts(sized_docs, plan).select("row", copies).select("row.*")


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count and its minimum and maximum non-zero document sizes."""
    sources = histogram.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        F.min(nullifzero("size")).alias("smallest"),
        F.max(nullifzero("size")).alias("largest"),
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum(col("weight").cast(_DECIMAL_TYPE)).alias("weight"))
    )
    sources = materialize(null_safe_join(sources, positive_weights, ["source"], "left"))

    # Water-filling: raise the level (words per unit of weight) until no additional source reaches its cap.
    cap = col("source_size") * max_repeats
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    level, prev_level = 0.0, -1.0
    while level > prev_level:
        is_capped = weight * level >= cap
        sums = [
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ]
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        prev_level = level
        level = (
            max(level, (share * total_words - capped_words) / float(uncapped_weight))
            if uncapped_weight
            else level
        )
    target = least(weight * level, cap.cast("double"))
    return sources.withColumns(
        {"target": target, "max_repeats": lit(max_repeats)}
    ).drop("weight")


def _solve_dual(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve for each source's ``tilt``, which is null if the target is zero or at its cap.

    The tilt that scales a source by a given ratio is bracketed by those that scale its largest and smallest documents
    by that ratio.
    """
    needs_tilt = (col("target") > 0) & (
        col("target") < col("source_size") * col("max_repeats")
    )
    log_ratio = when(needs_tilt, log(col("target") / col("source_size")))
    bounds = [log_ratio / col("largest"), log_ratio / col("smallest")]
    state = targets.withColumns(
        {"tilt": bounds[0], "low": least(*bounds), "high": greatest(*bounds)}
    )
    state = state.drop("smallest", "largest")
    for _ in range(_MAX_STEPS):
        next_state = materialize(_newton_step(histogram, state))
        state = next_state.drop("solved")
        if next_state.filter("NOT solved").isEmpty():
            return state.drop("low", "high").unionByName(_get_empty_sources(targets))
    raise ArithmeticError(f"entropy balancing did not converge in {_MAX_STEPS} steps")


def _get_empty_sources(targets: DataFrame) -> DataFrame:
    """Return the sources that are excluded from balancing because they have no words."""
    return (
        targets.filter("source_size = 0")
        .drop("smallest", "largest")
        .withColumn("tilt", lit(None).cast("double"))
    )


def _newton_step(histogram: DataFrame, state: DataFrame) -> DataFrame:
    """Update each source's tilt with one safeguarded Newton step.

    The dual's gradient is the sampled word count minus the target, and its Hessian is diagonal. The step uses the log
    of the word count, which is nearly linear in the tilt. A step that would leave the bracket around the solution falls
    back to the geometric mean of the bracket's bounds.
    """
    words = col("rate") * col("count") * col("size")
    slope = when(col("rate") < col("max_repeats"), words * col("size"))
    with_rates = skew_join(histogram, state, ["source"], ["size"]).withColumn(
        "rate", _sampling_rate()
    )
    terms = {"words": words, "slope": slope}
    totals = [
        F.sum(term.cast(_DECIMAL_TYPE)).cast("double").alias(name)
        for name, term in terms.items()
    ]

    tilt = col("tilt")
    residual = col("words") - col("target")
    converged = tilt.isNull() | (F.abs(residual) <= _TOLERANCE * (col("target") + 1))
    low = when(residual < 0, tilt).otherwise(col("low"))
    high = when(residual > 0, tilt).otherwise(col("high"))
    newton = tilt + log(try_divide("target", "words")) * try_divide("words", "slope")
    next_tilt = when((newton > low) & (newton < high), newton).otherwise(
        signum(tilt) * sqrt(low * high)
    )
    updates = {
        "tilt": when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
        "solved": converged,
    }
    return (
        with_rates.groupBy(*state.columns)
        .agg(*totals)
        .withColumns(updates)
        .drop("words", "slope")
    )


def _sampling_rate() -> Column:
    max_rate = col("max_repeats").cast("double")
    capped_rate = least(exp(col("tilt") * col("size")), max_rate)
    return when((col("size") == 0) | (col("target") == 0), 0.0).otherwise(capped_rate)


def _rounding_priority() -> Column:
    """Return the sort key for rounding rates up (Pareto sampling; Rosén, 1997), or null for an integer rate."""
    fraction = col("rate") - floor("rate")
    return try_divide(col("draw") * (1 - fraction), (1 - col("draw")) * fraction)


def _compute_rounding_cutoffs(sized_docs: DataFrame, tilts: DataFrame) -> DataFrame:
    """Compute ``cut``, the priority threshold for rounding up that brings each source closest to its target."""
    with_rates = skew_join(sized_docs, tilts, ["source"], ["draw"]).withColumn(
        "rate", _sampling_rate()
    )
    # Copies from the integer part of the rate are always included, so they sort first in the running sum.
    base_copies = struct(
        lit(-math.inf).alias("priority"), (floor("rate") * col("size")).alias("words")
    )
    extra_copy = struct(
        _rounding_priority().alias("priority"), col("size").alias("words")
    )
    candidates = with_rates.select(
        "source", "target", inline(array(base_copies, extra_copy))
    ).filter("priority IS NOT NULL")
    candidates = candidates.groupBy("source", "target", "priority").agg(
        F.sum("words").alias("words")
    )
    selected = running_sum(candidates, "words", ["priority"], ["source"]).filter(
        "before + words / 2 <= target"
    )
    return selected.groupBy("source").agg(F.max("priority").alias("cut"))
