"""Quality filtering with adaptive limits per language and source. Only built-in Spark functions are used.

Text metrics are computed in one pass, and their rates are aggregated into quantile sketches per language and source.
Limits are outlier bounds based on the interquartile range (IQR) rather than fixed percentiles, so a clean source loses
no documents and a source with many symbols or long words is compared with its own distribution. The limits are then
joined back to the metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from blockreach.functions.sqltext import let
from blockreach.llm import sketches
from blockreach.llm.documents import WORD_PATTERN, repartition_if_small
from blockreach.operators.skew import skew_join
from blockreach.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_GROUP = ["lang", "source"]
_QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}


class QualityRule(NamedTuple):
    """A per-group upper limit on ``rate``, a SQL expression over the metrics. ``two_sided`` adds a lower limit.

    Each limit is at least ``slack`` from the median, because in many groups most rates are equal and the IQR is zero.
    """

    name: str
    rate: str
    slack: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 1.5, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("capitals", "try_divide(n_capital_words, n_words)", 0.2),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 4.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return each row's ``compute_text_metrics`` columns, the names of its ``broken_rules`` and a ``kept`` flag.

    A document is kept if it passes the base rule and is within all limits (inclusive). A null language or source forms
    its own group. Duplicate rows are counted individually, including in the sketches. Empty input returns no rows.
    See ``compute_adaptive_limits`` for the parameters.
    """
    metrics = materialize(compute_text_metrics(docs))
    limits = materialize(compute_adaptive_limits(metrics, rules, reach, min_documents))
    violations = [
        when(
            ~expr(rule.rate).between(col(f"min_{rule.name}"), col(f"max_{rule.name}")),
            rule.name,
        )
        for rule in rules
    ]
    joined = skew_join(metrics, limits, _GROUP, ["doc_id", "word_chars"])
    evaluated = joined.select(
        *metrics.columns, array_compact(array(violations)).alias("broken_rules")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source`` with the counts below (all 0 for null or empty text).

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_capital_words``: words with uppercase but no lowercase letters.
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    * ``n_lines`` and ``n_dup_lines``: lines containing a word, and those of them that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.

    ``base_failed`` marks texts too short or too repetitive for any source: see ``MIN_WORDS``, ``MAX_REPEAT_PERCENT``.
    """
    text = coalesce("text", lit(""))
    features = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("symbols"),
        regexp_count(text, lit(r"\p{Lu}(?<!\p{L}.)\p{Lu}++(?!\p{L})")).alias(
            "capitals"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(_repeated_words_sql("words")),
        "n_lines": size("lines"),
        "n_capital_words": col("capitals"),
    }
    # The inline generator ensures the text is split only once, however many metrics use the result.
    parsed = repartition_if_small(docs.select("doc_id", *_GROUP, "text")).select(
        "doc_id", *_GROUP, inline(array(features))
    )
    metrics = parsed.select(
        "doc_id",
        *_GROUP,
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", expr(base_failed_sql))


def compute_adaptive_limits(
    metrics: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 4.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute the ``min_<rule>`` and ``max_<rule>`` limits on every rule's rate, per ``lang`` and ``source``.

    Limits are ``reach`` interquartile ranges from the median of the documents that pass the base rule. A group with
    fewer than ``min_documents`` such documents falls back to its language's merged sketch, then to the corpus-wide one.
    """
    rates = array(
        [
            struct(lit(rule.name).alias("rule"), expr(rule.rate).alias("rate"))
            for rule in rules
        ]
    )
    eligible_rates = metrics.filter("NOT base_failed").select(*_GROUP, inline(rates))
    group_sketches = materialize(
        sketches.sketch(eligible_rates, [*_GROUP, "rule"], "rate")
    )

    # The scope is the rollup level: 2 = language and source, 1 = language, 0 = whole corpus.
    scopes = "inline(array((2, lang, source), (1, lang, NULL AS source), (0, NULL AS lang, NULL AS source)))"
    scoped = group_sketches.selectExpr(
        f"{scopes} AS (scope, lang, source)", "rule", "bucket", "count"
    )
    keys = ["scope", *_GROUP]
    quartiles = sketches.quantiles(
        sketches.merge(scoped, [*keys, "rule"]), [*keys, "rule"], _QUARTILES
    )
    bounds = [bound for rule in rules for bound in _iqr_bounds(rule, reach)]
    limits = materialize(
        quartiles.groupBy(*keys).agg(
            F.max("count").alias("count"), struct(bounds).alias("fences")
        )
    )

    reliable_bounds = when(col("count") >= min_documents, col("fences"))
    group_limits = limits.filter("scope = 2").select(
        *_GROUP, reliable_bounds.alias("of_group")
    )
    lang_limits = limits.filter("scope = 1").select(
        "lang", reliable_bounds.alias("of_language")
    )
    resolved = coalesce(
        "of_group", "of_language", limits.filter("scope = 0").select("fences").scalar()
    ).alias("fences")
    return (
        skew_join(group_limits, lang_limits, ["lang"], ["source"])
        .select(*_GROUP, resolved)
        .select(*_GROUP, "fences.*")
    )


def _iqr_bounds(rule: QualityRule, reach: float) -> list[Column]:
    """Build the aggregate expressions that derive a rule's limits from a group's quartile rows."""
    margin = greatest(reach * (col("high") - col("low")), lit(rule.slack))
    bounds = {
        "min": col("median") - margin if rule.two_sided else lit(0.0),
        "max": col("median") + margin,
    }
    return [
        F.max(when(col("rule") == rule.name, bound)).alias(f"{side}_{rule.name}")
        for side, bound in bounds.items()
    ]


def _repeated_words_sql(words: str) -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Trigrams are suffixed with their position and sorted so that duplicates are adjacent. Each repeated trigram then
    contributes three words, minus its overlap with the previous repeated trigram in the text.
    """
    n_trigrams = f"size({words}) - 2"
    indexed_trigram = f"concat_ws(' ', word, {words}[i + 1], {words}[i + 2], string(i))"
    repeated = "filter(sorted, (entry, i) -> bare[i] = get(bare, i - 1) OR bare[i] = get(bare, i + 1))"
    n_covered_words = let(
        "aggregate(transform(places, (place, i) -> least(3, place - get(places, i - 1))), 0, (sum, n) -> sum + n)",
        sorted=f"sort_array(transform(slice({words}, 1, {n_trigrams}), (word, i) -> {indexed_trigram}))",
        bare="transform(sorted, entry -> substring_index(entry, ' ', 3))",
        places=f"sort_array(transform({repeated}, entry -> int(substring_index(entry, ' ', -1))))",
    )
    return f"IF({n_trigrams} < 2, 0, {n_covered_words})"
