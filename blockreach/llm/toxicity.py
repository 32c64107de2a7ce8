"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

There is no built-in word list. Spark finds the terms and stems overrepresented in toxic examples, in any language, and
that lexicon provides the density features; the others describe second-person address, capitalization, punctuation and
obfuscation. Each example's features and margin are computed out of fold, from the other folds' lexicon and trees, to
prevent target leakage into the trees and the calibration.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    substring,
    xxhash64,
)

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.llm.documents import repartition_if_small, sanitized_text
from blockreach.llm.kernels import abuse, boosting
from blockreach.llm.kernels.abuse import Lexicon, ToxicityModel
from blockreach.session import materialize

_NUM_FOLDS = 5
# Prior odds that a lexicon entry is abusive, and how many times more often toxic texts use an abusive entry.
_PRIOR_ODDS = 0.001
_ABUSIVE_RATIO = 100.0
_MIN_WEIGHT = 0.03


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Train a toxicity model on ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Uses at most ``max_examples`` labelled documents, sampled by hash, and keeps the ``max_entries`` most predictive
    terms and stems; only these and the examples' features are collected to the driver. Labels with a null or no
    matching document are ignored. Duplicate texts count as one example, which is toxic if any of its labels is. Every
    text scores 0 if there are no toxic examples, and 1 if all examples are toxic.
    """
    examples = repartition_if_small(_sample_examples(docs, labels, max_examples))
    *fold_lexicons, lexicon = _build_lexicons(examples, max_entries)
    features = apply_arrow_kernel(
        abuse.features_by_fold, "array<double>", "text", "fold", lexicons=fold_lexicons
    )
    table = (
        examples.select("draw", "fold", "toxic", features.alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(abuse.FEATURES))
    )
    toxic = table["toxic"].to_numpy()
    fold = table["fold"].to_numpy()

    oof_margins = np.zeros(len(matrix))
    for holdout in (fold == fold_id for fold_id in range(_NUM_FOLDS)):
        oof_margins[holdout] = boosting.predict_margins(
            boosting.fit_forest(matrix[~holdout], toxic[~holdout]), matrix[holdout]
        )
    return ToxicityModel(
        lexicon,
        boosting.fit_forest(matrix, toxic),
        boosting.fit_isotonic(oof_margins, toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic. Scoring needs no shuffle.

    Null and empty texts are scored with all features set to 0. An empty input returns no rows.
    """
    score = apply_arrow_kernel(abuse.score, "double", sanitized_text(), model=model)
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", score.alias("score")
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts, each with its ``toxic`` label, ``fold`` and hash (``draw``)."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .withColumn("text", sanitized_text())
    )
    deduped = (
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("text"))
    )
    deduped = materialize(
        deduped.withColumn("fold", pmod("draw", lit(_NUM_FOLDS)).cast("int"))
    )
    # One doc_id can map to many different texts, so apply the limit to the texts as well.
    return deduped.join(
        broadcast(deduped.select("draw").orderBy("draw").limit(limit)),
        "draw",
        "left_semi",
    )


def _build_lexicons(examples: DataFrame, limit: int) -> list[Lexicon]:
    """Build one out-of-fold lexicon per fold, followed by a lexicon trained on all folds."""
    counts = _count_terms(examples)
    toxic, clean = (
        [col(f"{class_name}_{fold}") for fold in range(_NUM_FOLDS)]
        for class_name in ("toxic", "clean")
    )
    total_toxic, total_clean = counts.agg(F.sum(sum(toxic)), F.sum(sum(clean))).first()
    if not total_toxic or not total_clean:
        return [Lexicon([], np.zeros(0))] * (_NUM_FOLDS + 1)

    stem = concat(substring("term", 1, abuse.STEM_LETTERS), lit(abuse.STEM_MARK))
    entries = counts.withColumn("entry", explode(array("term", stem))).groupBy("entry")
    entries = entries.agg(
        *[F.sum(name).alias(name) for name in counts.columns if name != "term"]
    )
    base_rate = total_toxic / (total_toxic + total_clean)
    holdouts = [*zip(toxic, clean), (0, 0)]
    log_odds = array(
        [
            _log_odds(sum(toxic) - n_toxic, sum(clean) - n_clean, base_rate)
            for n_toxic, n_clean in holdouts
        ]
    )
    predictive = entries.select("entry", log_odds.alias("odds")).filter(
        array_max("odds") >= math.log(_MIN_WEIGHT)
    )
    top_entries = (
        predictive.orderBy(array_max("odds").desc(), "entry").limit(limit).collect()
    )
    weights = (
        1
        + np.tanh(
            np.reshape([row.odds for row in top_entries], (-1, _NUM_FOLDS + 1)).T / 2
        )
    ) / 2
    terms = [row.entry for row in top_entries]
    return [
        Lexicon(terms, np.where(weight >= _MIN_WEIGHT, weight, 0.0))
        for weight in weights
    ]


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each ``term`` in the toxic and clean texts of each fold.

    Occurrences between the same two tokens count once, so near-duplicates and boilerplate do not inflate term weights.
    """
    schema = "toxic int, fold int, term string, context int"
    occurrences = (
        examples.select("toxic", "fold", "text")
        .mapInArrow(abuse.term_uses, schema)
        .filter("term != ''")
    )
    deduped = occurrences.groupBy("term", "context", "toxic").agg(
        F.min("fold").alias("fold")
    )
    count_exprs = [
        expr(f"count_if(toxic = {label} AND fold = {fold}) AS {class_name}_{fold}")
        for label, class_name in enumerate(("clean", "toxic"))
        for fold in range(_NUM_FOLDS)
    ]
    return materialize(deduped.groupBy("term").agg(*count_exprs))


def _log_odds(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    """Return the log odds that an entry is abusive. ``base_rate`` is a neutral entry's share of uses in toxic texts."""
    log_normalizer = math.log(_ABUSIVE_RATIO * base_rate + 1 - base_rate)
    return (
        math.log(_PRIOR_ODDS)
        + toxic_count * (math.log(_ABUSIVE_RATIO) - log_normalizer)
        - clean_count * log_normalizer
    )
