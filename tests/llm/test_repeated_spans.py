"""Tests that suffix arrays match a naive sort and span removal matches a brute-force sliding-window reference."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockreach.llm import repeated_spans
from blockreach.llm.kernels import suffixes
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

RUNS = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=5).map(bytes),
        st.integers(1, 12),
    )
)


def reference_span_removal(rows, window):
    docs = [
        (row[0], float("inf") if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    first_rank_by_window, result = {}, []
    for doc_id, rank, data in sorted(docs, key=lambda doc: doc[1]):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if first_rank_by_window.setdefault(data[i : i + window], rank) < rank:
                duplicate_mask[i : i + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sort_rows(result)


def removal(spark, rows, **kwargs):
    result_rows = repeated_spans.remove_repeats(
        documents(spark, rows), **kwargs
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(14)
    boilerplate = generate_text(rng, 60, "cc")
    original = generate_text(rng, 150, "bb")
    boundary_text = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))}{boilerplate}{generate_text(rng, rng.randint(0, 30))}"
        for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, original, rng.randint(0, 12)) for _ in range(20)
    ] + [generate_text(rng, 40) for _ in range(20)]
    texts += [
        boundary_text,
        f"#{boundary_text[:49]}#",
        f"#{boundary_text[60:110]}#",
        boundary_text[:30],
        boundary_text[30:60],
        "short",
        "short",
    ]
    texts += [f"{generate_text(rng, 20)} " * 3, "ab" * 200, "ba" * 150, "z" * 60]
    return [
        *zip(rng.sample(range(1_000), len(texts)), texts),
        (None, original),
        *make_edge_case_rows(),
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.one_of(
        st.binary(),
        RUNS.map(lambda runs: b"".join(phrase * repeats for phrase, repeats in runs)),
    )
)
def test_suffix_and_lcp_arrays_match_naive_implementation(data):
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    text = np.frombuffer(data, np.uint8)
    suffix_array = suffixes.build_suffix_array(text)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert (
        suffixes.build_plcp_array(text, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


def test_suffix_array_sorts_substrings_with_long_common_prefixes():
    rng = random.Random(15)
    substrings = [
        b"a" * rng.randint(1, 30)
        + b"z" * rng.randint(1, 30)
        + b"m" * rng.randint(0, 12)
        for _ in range(25)
    ]
    data = b"".join(rng.choices(substrings, k=150))
    expected = sorted(range(len(data)), key=lambda i: data[i:])
    assert (
        suffixes.build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected
    )


def test_span_removal_matches_reference(spark, corpus):
    assert removal(spark, corpus) == reference_span_removal(corpus, 50)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_span_removal_matches_reference_with_small_shards_and_skewed_anchors(
    spark, settings, corpus
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "11"})
    rows = [row for row in corpus if row[0] != 9004]
    assert removal(spark, rows, window=23, shard_segments=4) == reference_span_removal(
        rows, 23
    )


def test_hash_collisions_do_not_change_removed_spans(spark, monkeypatch, corpus):
    monkeypatch.setattr(
        repeated_spans,
        "_hashed",
        lambda data, original_hash=repeated_spans._hashed: original_hash(data) % 2,
    )
    assert removal(spark, corpus) == reference_span_removal(corpus, 50)


@pytest.mark.parametrize("rows", [[], [(1, "nothing as long as a window"), (2, None)]])
def test_removes_nothing_when_all_texts_are_shorter_than_window(spark, rows):
    assert removal(spark, rows) == reference_span_removal(rows, 50)
