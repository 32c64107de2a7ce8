"""Audit of document filter interactions: how many rows, and how many good texts, each filter removes in every order.

The corpus is scanned once and aggregated to counts by group and set of failed filters. A Gray code traversal turns
these into the number of rows passing each subset of filters (a state), and each metric for each order is a difference
of two states. The work after this single aggregation is therefore independent of corpus and group size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    expr,
    flatten,
    from_json,
    get,
    getbit,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from blockreach.functions.batches import with_optimizer_barrier, apply_arrow_kernel
from blockreach.llm.documents import (
    WORD_PATTERN,
    fingerprint,
    repartition_if_small,
    sanitized_text,
)
from blockreach.llm.kernels import gray_walk
from blockreach.operators.skew import skew_join
from blockreach.session import materialize

# With n filters, each group has 2^n states, and n! orders unless specific orders are given.
MAX_FILTERS = 12
MAX_FILTERS_IN_ALL_ORDERS = 7


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
    orders: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per group (``part``), ``filter_order`` and 1-based ``step``, with metrics for its ``filter``.

    ``fail_conditions`` maps each filter name to a predicate that is true for failing rows; null counts as a pass.
    ``orders`` defaults to all permutations of the filters. Metrics are row counts per group, including duplicates:

    * ``kept`` counts rows that pass this and all earlier steps, and ``removed`` counts rows dropped at this step.
    * ``redundant`` counts rows that fail this filter but were already dropped, and ``unique_fails`` counts rows that
      fail only this filter.
    * Each entry in ``loss_conditions`` adds a column counting the removed rows that satisfy it.
    * ``shapley`` is the filter's ``removed`` summed over all permutations, which is n! times its Shapley value.

    Rows with a null ``group_key`` form their own group. Empty input has no groups and returns no rows.
    """
    names, loss_conditions = list(fail_conditions), dict(loss_conditions or {})
    steps = _build_filter_steps(names, orders)
    states = count_survivors_by_subset(
        df, fail_conditions, group_key, list(loss_conditions.values())
    )
    with_shapley = states.withColumn(
        "shapley", with_optimizer_barrier(_shapley_sums(len(names)))
    )
    with_steps = with_shapley.select("*", inline(steps))

    def count_removed(
        before: Column, after: Column, count_field: str = "rows"
    ) -> Column:
        return get("states", before)[count_field] - get("states", after)[count_field]

    before = col("before")
    filter_mask = expr("shiftleft(1, bit)")
    full_mask = lit((1 << len(names)) - 1)
    after = before + filter_mask
    return with_steps.select(
        "part",
        "filter_order",
        "step",
        element_at("filter_order", col("step")).alias("filter"),
        get("states", after)["rows"].alias("kept"),
        count_removed(before, after).alias("removed"),
        (count_removed(lit(0), filter_mask) - count_removed(before, after)).alias(
            "redundant"
        ),
        count_removed(full_mask - filter_mask, full_mask).alias("unique_fails"),
        *[
            count_removed(before, after, f"marked_{n}").alias(name)
            for n, name in enumerate(loss_conditions)
        ],
        get("shapley", col("bit")).alias("shapley"),
    )


def count_survivors_by_subset(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    flags: Sequence[Column] = (),
) -> DataFrame:
    """Return each group (``part``) with its ``states``: the number of ``rows`` that pass each subset of filters.

    A state's index is a bitmask in which bit n represents the nth filter. ``marked_n`` counts the passing rows for
    which ``flags[n]`` is true.
    """
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(
            f"give from 1 to {MAX_FILTERS} filters, got {len(fail_conditions)}"
        )
    mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    flag_cols = {f"marked_{n}": flag for n, flag in enumerate(flags)}
    flagged = df.select(
        group_key.alias("part"),
        mask.alias("mask"),
        *[flag.alias(name) for name, flag in flag_cols.items()],
    )
    mask_counts = flagged.groupBy("part", "mask").agg(
        count("*").alias("rows"), *[count_if(c).alias(c) for c in flag_cols]
    )
    groups = mask_counts.groupBy("part").agg(
        collect_list(struct("mask", "rows", *flag_cols)).alias("cells")
    )
    state_schema = ", ".join(f"{name}: bigint" for name in ("rows", *flag_cols))
    states = apply_arrow_kernel(
        gray_walk.survivors,
        f"array<struct<{state_schema}>>",
        "cells",
        filters=len(fail_conditions),
    )
    return groups.select("part", states.alias("states"))


def compute_document_metrics(
    docs: DataFrame, labels: DataFrame, symbol_pattern: str = "[#$%&*|]"
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and the text metrics used by common filters.

    The metrics are ``n_words``, ``n_distinct_words`` (case-sensitive), ``n_chars``, ``n_capitals`` (A to Z),
    ``has_symbol`` and ``is_copy``, which is true if a row with a smaller ID has the same text. Identical rows are
    therefore not copies of each other, and a row with a null ID is never a copy or an original. ``good`` and ``toxic``
    are true if any row of ``labels`` for that ID has ``quality`` or ``toxic``, respectively, equal to 1.
    """
    texts = repartition_if_small(
        docs.select("doc_id", "source", sanitized_text().alias("text"))
    )
    metrics = texts.withColumn(
        "words",
        with_optimizer_barrier(regexp_extract_all("text", lit(WORD_PATTERN), 0)),
    ).select(
        "doc_id",
        "source",
        fingerprint().alias("fingerprint"),
        size("words").cast("bigint").alias("n_words"),
        size(array_distinct("words")).cast("bigint").alias("n_distinct_words"),
        length("text").cast("bigint").alias("n_chars"),
        regexp_count("text", lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        col("text").rlike(symbol_pattern).alias("has_symbol"),
    )
    metrics = materialize(metrics)
    duplicates = metrics.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("count")
    )
    duplicates = materialize(duplicates.filter("count > 1"))
    flagged = skew_join(
        metrics, duplicates.drop("count"), ["fingerprint"], ["doc_id"], loads=duplicates
    )
    flagged = flagged.withColumn("is_copy", expr("first_id < doc_id")).drop(
        "fingerprint", "first_id"
    )

    doc_labels = labels.filter(
        "doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)"
    ).groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(
            expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
        )
    )
    labelled = skew_join(
        flagged,
        doc_labels,
        ["doc_id"],
        flagged.columns,
        loads=metrics.groupBy("doc_id").count(),
    )
    return labelled.fillna(False, ["is_copy", "good", "toxic"])


def _build_filter_steps(
    names: Sequence[str], orders: Sequence[Sequence[str]] | None
) -> Column:
    """Build an array with one struct per ``step`` of each ``filter_order``.

    Each struct includes the filter's ``bit`` index and the bitmask of filters applied ``before`` it.
    """
    if orders is None and len(names) > MAX_FILTERS_IN_ALL_ORDERS:
        raise ValueError(
            f"{len(names)} filters have {math.factorial(len(names))} orders; choose some with `orders`"
        )
    if orders is not None and not (
        orders and all(sorted(order) == sorted(names) for order in orders)
    ):
        raise ValueError(
            f"give at least one order, and name in it each of {names} once"
        )
    index_orders = [
        [names.index(name) for name in order]
        for order in orders or itertools.permutations(names)
    ]

    def build_steps(order: Column) -> Column:
        filter_order = transform(order, lambda bit: get(lit(list(names)), bit)).alias(
            "filter_order"
        )

        def build_step(bit: Column, position: Column) -> Column:
            before = aggregate(
                F.slice(order, 1, position), lit(0), lambda acc, x: acc + _bit_mask(x)
            )
            return struct(
                filter_order,
                (position + 1).alias("step"),
                bit.alias("bit"),
                before.alias("before"),
            )

        return transform(order, build_step)

    return flatten(
        transform(from_json(lit(str(index_orders)), "array<array<int>>"), build_steps)
    )


def _shapley_sums(num_filters: int) -> Column:
    """Sum each filter's removed rows over all permutations.

    A filter is preceded by exactly a given subset of k other filters in k! (n - 1 - k)! permutations.
    """
    weights = lit(
        [
            math.factorial(k) * math.factorial(num_filters - 1 - k)
            for k in range(num_filters)
        ]
    )
    subsets = sequence(lit(0), lit((1 << num_filters) - 1))
    pass_counts = col("states.rows")

    def sum_removed(bit: Column) -> Column:
        def add(acc: Column, subset: Column) -> Column:
            removed = get(pass_counts, subset) - get(
                pass_counts, subset + _bit_mask(bit)
            )
            return acc + removed * get(weights, bit_count(subset))

        return aggregate(
            F.filter(subsets, lambda subset: getbit(subset, bit) == 0),
            lit(0).cast("bigint"),
            add,
        )

    return transform(sequence(lit(0), lit(num_filters - 1)), sum_removed)


def _bit_mask(bit: Column) -> Column:
    return call_function("shiftleft", lit(1), bit)
