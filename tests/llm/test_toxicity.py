"""Tests that the toxicity classifier detects insults injected into unseen texts. The insults are made-up words."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockreach.llm import toxicity
from blockreach.llm.kernels import abuse, boosting
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

INSULTS = ["grobnik", "slurvoid", "twerpish", "zöttel", "хрымза"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def sample(rng, is_toxic, obfuscate=str):
    words = generate_text(rng, rng.randint(20, 200), rng.choice(["aa", "bb"])).split()
    for insult in rng.choices(INSULTS, k=3 * is_toxic):
        words.insert(rng.randrange(len(words)), obfuscate(insult))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(n, sample(rng, n % 6 == 0)) for n in range(400)] + make_edge_case_rows()
    labels = [(n, int(n % 6 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (5_000, 1),
        (9000, 0),
        (9004, 0),
        (9005, 0),
        (9005, 0),
        (9006, 0),
    ]
    return toxicity.train_toxicity_model(
        documents(spark, rows),
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_lexicon_is_learned_from_labels(model):
    high_confidence_terms = {
        term
        for term, weight in zip(*model.lexicon)
        if weight > 0.99 and not term.endswith(abuse.STEM_MARK)
    }
    assert high_confidence_terms == set(INSULTS)


def test_flags_only_toxic_unseen_texts_despite_obfuscation(spark, model):
    rng = random.Random(5)
    obfuscators = [
        str,
        str.upper,
        lambda word: word.replace("o", "0").replace("i", "1") + "!",
    ]
    rows = [(n, sample(rng, n % 2, obfuscators[n % 3])) for n in range(120)]
    scores = dict(toxicity.score_toxicity(documents(spark, rows), model).collect())
    assert {n for n, score in scores.items() if score >= 0.7} == set(range(1, 120, 2))


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scores = [
        row.score
        for row in toxicity.score_toxicity(
            documents(spark, make_edge_case_rows()), model
        ).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.1 for score in scores
    )


def test_scores_are_zero_without_training_examples(spark):
    model = toxicity.train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert toxicity.score_toxicity(
        documents(spark, [(1, "grobnik")]), model
    ).collect() == [(1, 0.0)]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_features_match_hand_computed_values():
    texts = pa.array(["You GR0BNIK! a b c d e f g grobnik?", "grobnik", ""])
    features = abuse.features(texts, abuse.Lexicon(["grobnik"], np.array([0.5])))
    first, second, empty = (dict(zip(abuse.FEATURES, row)) for row in features)
    rates = dict.fromkeys(
        [
            "term_density",
            "second_person",
            "capitals",
            "exclamations",
            "questions",
            "obfuscated",
        ],
        0.1,
    )
    expected = rates | {
        "term_total": 1.0,
        "term_near_you": 0.05,
        "stem_total": 0.0,
        "symbols": 0.0,
        "words": 10,
    }
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert second["term_near_you"] == 0 and not any(empty.values())


def test_training_respects_size_limits_and_all_toxic_labels_score_one(spark):
    rng = random.Random(6)
    docs_df = documents(spark, [(n, sample(rng, n % 3 == 0)) for n in range(300)])
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    capped_model = toxicity.train_toxicity_model(
        docs_df, labels_df, max_examples=150, max_entries=3
    )
    assert (
        len(capped_model.lexicon[0]) == 3
        and 100 < toxicity._sample_examples(docs_df, labels_df, 150).count() <= 150
    )
    all_toxic_model = toxicity.train_toxicity_model(
        docs_df, labels_df.filter("toxic = 1")
    )
    assert toxicity.score_toxicity(docs_df, all_toxic_model).select(
        "score"
    ).distinct().collect() == [(1.0,)]


def test_first_split_maximizes_gain_and_margins_match_tree_traversal():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 12, (400, 4)).astype(float)
    labels = (features[:, 2] + rng.normal(0, 2, 400) > 7).astype(int)
    forest = boosting.fit_forest(features, labels)
    base_prob = 1 / (1 + np.exp(-forest.base))

    def compute_gain(split):
        children = (
            labels[(features[:, split[0]] > split[1]) == is_right]
            for is_right in (False, True)
        )
        return sum(
            (child - base_prob).sum() ** 2
            / (len(child) * base_prob * (1 - base_prob) + 2)
            for child in children
        )

    def predict_tree(row, split_features, thresholds, leaves, node=0):
        while node < len(split_features):
            node = 2 * node + (2 if row[split_features[node]] > thresholds[node] else 1)
        return leaves[node - len(split_features)]

    best_split = max(itertools.product(range(4), np.arange(0.5, 11)), key=compute_gain)
    assert (forest.features[0, 0], forest.thresholds[0, 0]) == best_split
    expected_margins = [
        forest.base + sum(predict_tree(row, *tree) for tree in zip(*forest[1:]))
        for row in features[:50]
    ]
    assert boosting.predict_margins(forest, features[:50]) == pytest.approx(
        expected_margins
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=12))
def test_isotonic_calibration_matches_max_min_formula(labels):
    indices = range(len(labels))
    means = {
        (low, high): np.mean(labels[low : high + 1])
        for low in indices
        for high in indices[low:]
    }
    expected = [
        max(min(means[low, high] for high in indices[n:]) for low in indices[: n + 1])
        for n in indices
    ]
    assert np.interp(
        indices, *boosting.fit_isotonic(np.array(indices), np.array(labels))
    ) == pytest.approx(expected)


def test_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    forest = boosting.fit_forest(features[:2_000], labels[:2_000])
    assert (
        np.mean(
            (boosting.predict_margins(forest, features[2_000:]) > 0) == labels[2_000:]
        )
        > 0.97
    )


def test_isotonic_calibration_pools_adjacent_violators():
    curve = boosting.fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert np.interp([0, 2, 3, 4, 9], *curve) == pytest.approx([0, 0.5, 0.5, 0.5, 1])
