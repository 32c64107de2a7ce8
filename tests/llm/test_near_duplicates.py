"""Tests that signatures give unbiased weighted Jaccard estimates and clusters match an all-pairs reference."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from blockreach.llm import near_duplicates
from blockreach.llm.kernels import bagminhash
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_original_rows,
)


def reference_duplicate_classes(rows):
    """Group rows into near-duplicate clusters by comparing every pair that shares a shingle."""
    doc_words = [(row[1] or "").lower().encode().split() for row in rows]
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in doc_words
    ]
    inverted_index, labels = defaultdict(list), list(range(len(rows)))
    for n, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(n)
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(postings, 2)
    }:
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if 9 * overlap >= 4 * (bags[a].total() + bags[b].total()):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels) if label == cluster_id]
        for cluster_id in set(labels)
    ]


def least_id(cluster):
    return min((row[0] for row in cluster if row[0] is not None), default=None)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    original = generate_text(rng, 200)
    boilerplate = generate_text(rng, 100)
    phrase = generate_text(rng, 7)
    chain_words = generate_text(rng, 600).split()
    texts = [apply_random_edits(rng, original, rng.randint(0, 9)) for _ in range(60)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 70))}" for _ in range(60)
    ]
    # Adjacent texts in this chain barely meet the similarity threshold, so pivot comparisons miss most of its edges.
    texts += [" ".join(chain_words[i : i + 184]) for i in range(0, 400, 20)]
    texts += [f"{phrase} " * repeats for repeats in (10, 11, 30)] + [
        original.upper(),
        "two words",
        "Two  words\n",
        "two",
    ]
    texts += [generate_text(rng, 50) for _ in range(20)]
    return [
        (n, text, "aa", "web")
        for n, text in zip(rng.sample(range(1_000), len(texts)), texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 30, [1] * 20 + [0] * 10),
        ([3], [7]),
        ([1, 5, 1000, 0], [2, 5, 613, 9]),
        ([16], [17]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    shingle_hashes = np.random.default_rng(0).integers(
        -(2**63), 2**63, (60, len(first))
    )
    a, b = (
        bagminhash.compute_signatures(
            np.sort(np.repeat(shingle_hashes, weights, axis=1)).ravel(),
            np.full(60, sum(weights)),
            125,
        )
        for weights in (first, second)
    )
    assert np.mean(a == b) == pytest.approx(
        sum(map(min, first, second)) / sum(map(max, first, second)), abs=0.02
    )


def test_clusters_match_all_pairs_reference(spark, corpus):
    expected = [
        (row[0], least_id(cluster))
        for cluster in reference_duplicate_classes(corpus)
        for row in cluster
    ]
    assert sort_rows(
        near_duplicates.find_duplicate_clusters(documents(spark, corpus)).collect()
    ) == sort_rows(expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplication_keeps_one_row_per_cluster(spark, corpus):
    expected = [
        next(row for row in cluster if row[0] == least_id(cluster))
        for cluster in reference_duplicate_classes(corpus)
    ]
    assert collect_original_rows(
        near_duplicates.drop_near_duplicates(documents(spark, corpus))
    ) == sort_rows(expected)


def test_candidate_pairs_stay_bounded_for_many_near_duplicates_and_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(13)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(600)] + [
        f"{boilerplate} {generate_text(rng, 18)}" for _ in range(600)
    ]
    # Each variant replaces five template words. Any two share at most one replacement, so all pairs fall just below the threshold.
    template = generate_text(rng, 280).split()
    for a, b in itertools.product(range(11), repeat=2):
        replaced_positions = {
            4 + 55 * section + 5 * ((a + b * section) % 11) for section in range(5)
        }
        texts.append(
            " ".join(
                "x" if i in replaced_positions else word
                for i, word in enumerate(template)
            )
        )
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    clusters_df = near_duplicates.find_duplicate_clusters(
        documents(spark, list(enumerate(texts)))
    )
    assert dict(clusters_df.collect()) == {
        n: 0 if n < 600 else n for n in range(len(texts))
    }
    assert pair_counts[0] < 8 * len(texts) and pair_counts[1] < len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates.find_duplicate_clusters(documents(spark, [])).collect() == []
