"""Compare fill-in-the-middle examples with Python string slicing, and the wavelet matrix with naive counting."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from blockreach.llm.documents import WORD_PATTERN
from blockreach.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from blockreach.llm.kernels import wavelet
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_text

UNIT_PATTERNS = {"char": r"(?s).", "word": WORD_PATTERN, "line": r"[^\n]*\n|[^\n]+"}


def reference_split_points(text, draws, unit):
    starts = [match.start() for match in re.finditer(UNIT_PATTERNS[unit], text)]
    boundaries = [0, *starts[1:], len(text)]
    return len(starts), *sorted(boundaries[draw % (len(starts) + 1)] for draw in draws)


def reference_infill_example(doc_id, text, unit="char"):
    text = text or ""
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    n_units, mid_start, mid_end = reference_split_points(text, draws[:2], unit)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, n_units, "plain", None, None, text, text
    segments = {
        "p": f"<P>{text[:mid_start]}",
        "m": f"<M>{text[mid_start:mid_end]}",
        "s": f"<S>{text[mid_end:]}",
    }
    form = "spm" if draws[3] % 100 < 20 else "psm"
    return (
        doc_id,
        n_units,
        form,
        mid_start,
        mid_end - mid_start,
        "".join(segments[key] for key in form),
        text,
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 7), max_size=300), st.sets(st.integers(0, 7), min_size=1)
)
def test_rank_and_select_match_naive_counting(symbols, query_symbols):
    matrix = wavelet.WaveletMatrix(np.array(symbols, np.uint8), 3)
    positions = [pos for pos, symbol in enumerate(symbols) if symbol in query_symbols]
    ends = np.arange(len(symbols) + 1)
    ranks = np.arange(len(positions) + 1)
    assert (
        matrix.count(query_symbols, ends).tolist()
        == np.searchsorted(positions, ends).tolist()
    )
    actual = matrix.select(
        query_symbols, ranks, np.zeros_like(ranks), np.full_like(ranks, len(symbols))
    )
    assert actual.tolist() == [*positions, len(symbols)]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text("ab \n\t\x00é漢🙂"), st.integers(0, 2**32), st.integers(0, 2**32)
        ),
        min_size=1,
    ),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_split_points_fall_on_unit_boundaries_within_each_text(cases, unit):
    actual = wavelet.cuts(*map(pa.array, zip(*cases)), unit).to_pylist()
    for (text, *draws), split_points in zip(cases, actual, strict=True):
        n_units, mid_start, mid_end = reference_split_points(text, draws, unit)
        assert split_points == {
            "n": n_units,
            "first": len(text[:mid_start].encode()),
            "second": len(text[:mid_end].encode()),
        }


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_match_reference_and_round_trip(spark, unit):
    rng = random.Random(2)
    rows = [
        (
            n,
            "".join(
                rng.choices(["<", "P", "S", "M>", ">", " ", "\n", "é", "🙂"], k=n % 25)
            ),
        )
        for n in range(400)
    ]
    rows += [row[:2] for row in make_edge_case_rows()] + [
        (500, "\n".join([generate_text(rng, 900, "cc")] * 500))
    ]
    examples = fill_in_middle(documents(spark, rows), unit)
    actual = examples.withColumn(
        "restored", restore_text(col("output"), col("form"))
    ).collect()
    assert sort_rows(actual) == sort_rows(
        reference_infill_example(*row, unit) for row in rows
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_custom_sentinels_rates_and_seed(spark):
    sentinels = Sentinels("[[pre]]", "[[suf]]", "[[mid]]")
    docs = documents(
        spark,
        [(n, "a <P> stays [[ in this text ]]") for n in range(50)]
        + [(50, "x [[mid]] y")],
    )
    examples, reseeded = (
        fill_in_middle(docs, "char", 100, 100, seed, sentinels) for seed in (7, 8)
    )
    actual = examples.select(
        "doc_id", "form", restore_text(col("output"), col("form"), sentinels)
    )
    expected = (
        (n, "spm" if n < 50 else "plain", text) for n, text, *_ in docs.collect()
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)
    assert sort_rows(examples.collect()) != sort_rows(reseeded.collect())


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markers", [("", "<S>"), ("<P>", "<P>"), ("|P|", "<S>"), ("<P>", ">S]")]
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="sentinel"):
        Sentinels(*markers)
