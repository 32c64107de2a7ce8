"""Compare the Jaccard join with a brute-force all-pairs reference built on Python sets."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockreach.llm.documents import WORD_PATTERN
from blockreach.llm.jaccard_join import (
    JaccardJoinConfig,
    jaccard_components,
    jaccard_edges,
)
from blockreach.llm.kernels import bitmap_tiles
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def reference_shingles(text, width=5):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_similar_pairs(rows, threshold_pct=80, width=5):
    sets = [reference_shingles(row[1], width) for row in rows]
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(range(len(rows)), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in candidates if 100 * pair[2] >= threshold_pct * pair[3]]


def reference_components(rows, threshold_pct=80, width=5):
    labels = list(range(len(rows)))
    for a, b, _, _ in reference_similar_pairs(rows, threshold_pct, width):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, label in zip(rows, labels)
            if label == component and row[0] is not None
        ]
        for component in labels
    ]
    return [
        (row[0], len(reference_shingles(row[1], width)), min(ids, default=None))
        for row, ids in zip(rows, member_ids)
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return near-duplicates, an edit chain, texts at and just below the threshold, boilerplate and edge cases."""
    rng = random.Random(3)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    words = generate_text(rng, 104).split()
    texts = [apply_random_edits(rng, original, n % 6) for n in range(120)]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(rng, text, 1),
        initial=generate_text(rng, 70),
    )
    texts += [" ".join(words[:size]) for size in (104, 84, 67, 54, 44)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 30))}" for _ in range(40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(60)]
    texts += ["One Two", "one\ttwo\n", "one two three", "É", "é", "", " "]
    return [*zip(rng.sample(range(5_000), len(texts)), texts), *make_edge_case_rows()]


def make_tile(sets):
    lengths = np.array([len(members) for members in sets])
    all_true = np.ones(len(sets), bool)
    index_fields = {
        "node": np.arange(len(sets)),
        "component": np.arange(len(sets)),
        "start": np.cumsum(lengths) - lengths,
    }
    shingles = np.array([shingle for members in sets for shingle in sorted(members)])
    return bitmap_tiles.Tile(
        shingles,
        80,
        size=lengths,
        length=lengths,
        probes=all_true,
        resident=all_true,
        **index_fields,
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbÉ \n", max_size=40), min_size=1), st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    actual = bitmap_tiles.shingle_sets(pa.array(texts), width).to_pylist()
    sets = [reference_shingles(text, width) for text in texts]
    assert [row["size"] for row in actual] == list(map(len, sets))
    assert all(row["shingles"] == sorted(set(row["shingles"])) for row in actual)
    assert [len({*row["shingles"]} & {*actual[0]["shingles"]}) for row in actual] == [
        len(shingles & sets[0]) for shingles in sets
    ]


@settings(deadline=None)
@given(st.lists(st.sets(st.sampled_from(range(-320, 320, 64)), min_size=1), min_size=2))
def test_bitmap_bound_has_no_false_negatives_with_bit_collisions(sets):
    expected = {
        (b, a, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    assert set(make_tile(sets).links(spanning=False)) == expected


def test_bitmap_bound_prunes_pairs_sharing_only_half_their_shingles():
    rng = random.Random(4)
    shared_shingles = {rng.getrandbits(63) for _ in range(100)}
    tile = make_tile(
        [
            shared_shingles | {rng.getrandbits(63) for _ in range(100)}
            for _ in range(200)
        ]
    )
    assert not len(tile.candidates(0, np.arange(1, 200)))


def test_near_duplicate_cluster_is_connected_by_spanning_tree():
    shared_shingles = set(range(0, 10_000, 101))
    assert (
        len(
            list(
                make_tile([shared_shingles | {-n} for n in range(1, 300)]).links(
                    spanning=True
                )
            )
        )
        == 298
    )


def test_components_match_all_pairs_reference(spark, corpus):
    assert sort_rows(
        jaccard_components(documents(spark, corpus)).collect()
    ) == sort_rows(reference_components(corpus))


def test_components_match_reference_with_small_blocks_shuffle_joins_and_custom_config(
    spark, as_on_a_cluster, corpus
):
    actual = jaccard_components(
        documents(spark, corpus),
        JaccardJoinConfig(percent=90, shingle_words=3, block_sets=3),
    )
    assert sort_rows(actual.collect()) == sort_rows(reference_components(corpus, 90, 3))


def test_edges_are_listed_once_and_degrees_match_reference(spark, corpus):
    rows = [(n, row[1]) for n, row in enumerate(corpus)]
    edges, members = (
        df.collect()
        for df in jaccard_edges(
            documents(spark, rows), JaccardJoinConfig(block_sets=16)
        )
    )
    node_by_doc = {row.doc_id: row.node for row in members}
    expected_pairs = reference_similar_pairs(rows)
    expected_edges = {
        (*sorted((node_by_doc[a], node_by_doc[b])), *sizes)
        for a, b, *sizes in expected_pairs
        if rows[a][1] != rows[b][1]
    }
    assert sort_rows(edges) == sort_rows(expected_edges)
    degrees = Counter(doc_id for pair in expected_pairs for doc_id in pair[:2])
    assert sort_rows((row.doc_id, row.n_links) for row in members) == sort_rows(
        (n, degrees[n]) for n, _ in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
