"""Tests for quality metrics, quantile sketch error bounds and adaptive per-source thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from blockreach.llm import quality, sketches
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_text

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(6)
    fragments = [
        "a",
        "a",
        "b",
        "a\x01",
        "1",
        "é#",
        "🙂",
        "<|>",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        " ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)] + [
        (300, "a a a a"),
        *make_edge_case_rows(),
    ]
    result_df = quality.evaluate_quality(documents(spark, rows))
    assert sort_rows(result_df.select(BASE_COLUMNS).collect()) == sort_rows(
        reference_quality_metrics(*row[:2]) for row in rows
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_thresholds_adapt_per_source_with_fallback_for_small_groups(spark):
    rng = random.Random(7)

    def make_text(separator=" "):
        return generate_text(rng, rng.randint(60, 120)).replace(" ", separator)

    clean_rows = [(make_text(), "aa", source) for source in ["web"] * 300 + [None] * 3]
    clean_rows += [(make_text("| "), "aa", "tables") for _ in range(60)] + [
        (make_text(), None, "web")
    ]
    failing_rows_by_rule = {
        "symbols": [
            (make_text("| "), "aa", "web"),
            (make_text("| "), "aa", "tiny"),
            (make_text("| "), "rare", "tiny"),
        ],
        "capitals": [(make_text().upper(), "aa", "web")],
        "word_length": [(" ".join(rng.choices("abcdefghijklmnop", k=80)), "aa", "web")],
        "repeated_lines": [
            (
                "\n".join(
                    line for _ in range(30) for line in (generate_text(rng, 4), "menu")
                ),
                "aa",
                "web",
            )
        ],
    }
    cases = [(row, []) for row in clean_rows] + [
        (row, [rule]) for rule, rows in failing_rows_by_rule.items() for row in rows
    ]
    docs_df = documents(spark, [(n, *row) for n, (row, _) in enumerate(cases)])
    actual = (
        quality.evaluate_quality(docs_df, min_documents=50)
        .sort("doc_id")
        .select("broken_rules", "kept")
        .collect()
    )
    assert actual == [(failed_rules, not failed_rules) for _, failed_rules in cases]


def test_filter_matches_exact_quantiles_outside_sketch_error_margin(spark):
    rng = random.Random(8)
    rule = quality.QualityRule("symbols", "n_symbols / n_words", 0.0)
    rows, rates_by_source = [], {}
    for n in range(900):
        source, median_symbols = [("web", 20), ("code", 200), (None, 60)][n % 3]
        n_symbols = int(median_symbols * rng.lognormvariate(0, 1))
        rows.append((n, generate_text(rng, 60) + "#" * n_symbols, "aa", source))
        rates_by_source.setdefault(source, {})[n] = n_symbols / 60
    kept_by_id = dict(
        quality.evaluate_quality(documents(spark, rows), [rule], reach=1.0)
        .select("doc_id", "kept")
        .collect()
    )
    for rates in rates_by_source.values():
        q1, median, q3 = np.quantile(
            list(rates.values()), [0.25, 0.5, 0.75], method="inverted_cdf"
        )
        threshold, error_margin = median + q3 - q1, sketches.RELATIVE_ERROR * (
            median + q3 + q1
        )
        expected = {
            n: rate <= threshold
            for n, rate in rates.items()
            if abs(rate - threshold) > error_margin
        }
        assert len(expected) > 0.98 * len(rates) and set(expected.values()) == {
            False,
            True,
        }
        assert {n: kept_by_id[n] for n in expected} == expected


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 2_000), np.zeros(300))
    values_df = spark.createDataFrame(
        [(n % 3, value) for n, value in enumerate(values.tolist())],
        "part int, value double",
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    count, *actual = sketches.quantiles(
        sketches.merge(sketches.sketch(values_df, ["part"], "value"), []),
        [],
        probabilities,
    ).first()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == len(values) and actual == pytest.approx(
        expected, rel=1.001 * sketches.RELATIVE_ERROR
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_keeps_no_rows_when_none_pass_base_rule(spark, rows):
    assert [
        row.kept for row in quality.evaluate_quality(documents(spark, rows)).collect()
    ] == [False] * len(rows)
