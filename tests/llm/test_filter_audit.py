"""Compare the filter audit with a brute-force reference that applies every filter permutation to every row."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from blockreach.llm import filter_audit, queries
from blockreach.llm.documents import WORD_PATTERN
from blockreach.llm.kernels import gray_walk
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def reference_failed_filters(row, rows):
    doc_id, text = row[0], row[1] or ""
    words = re.findall(WORD_PATTERN, text)
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, *_ in rows
        ),
    }
    return {filter_name for filter_name, failed in conditions.items() if failed}


def reference_audit(rows, labels):
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[n] == 1} - {None} for n in (1, 2)
    )
    evaluated = [
        (row[3] or "", row[0], reference_failed_filters(row, rows)) for row in rows
    ]
    steps, shapley = [], Counter()
    for source, order in itertools.product(
        {source for source, _, _ in evaluated}, itertools.permutations("ABCDE")
    ):
        remaining = source_docs = [
            (doc_id, failures)
            for doc_source, doc_id, failures in evaluated
            if doc_source == source
        ]
        for step, filter_name in enumerate(order, 1):
            dropped_ids = [
                doc_id for doc_id, failures in remaining if filter_name in failures
            ]
            remaining = [doc for doc in remaining if filter_name not in doc[1]]
            n_redundant = sum(
                filter_name in failures for _, failures in source_docs
            ) - len(dropped_ids)
            n_unique = sum(failures == {filter_name} for _, failures in source_docs)
            dropped_per_label = [
                sum(doc_id in ids for doc_id in dropped_ids)
                for ids in (quality_ids, toxic_ids)
            ]
            steps.append(
                (
                    source,
                    "".join(order),
                    step,
                    len(remaining),
                    len(dropped_ids),
                    n_redundant,
                    n_unique,
                    *dropped_per_label,
                )
            )
            shapley[source, filter_name] += len(dropped_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps]


def run_filter_audit(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).withColumn(
        "source", lit(1)
    ).write.parquet(f"{folder}/labels.parquet")
    return queries.filter_interactions(spark, str(folder)).collect()


@pytest.mark.parametrize("filters", [1, 2, 5, 8])
def test_gray_walk_counts_passing_rows_for_every_filter_subset(filters):
    counts = np.random.default_rng(filters).integers(0, 1_000, (1 << filters, 3, 2))
    masks = np.arange(len(counts))
    assert (
        gray_walk.count_subset_survivors(counts)
        == [counts[masks & subset == 0].sum(axis=0) for subset in masks]
    ).all()


def test_audit_matches_reference_with_edge_cases_and_many_duplicates(
    spark, as_on_a_cluster, tmp_path
):
    rng, rows = random.Random(1), make_edge_case_rows()
    for doc_id in range(240):
        text = generate_text(rng, rng.choice([20, 199, 200, 260]))
        text = " ".join([text] * rng.choice([1, 1, 2, 3]))
        text += rng.choice(["", "", " 50%", " " + "É" * 90, " " + "X" * 200])
        rows.append(
            (
                doc_id,
                rows[-1][1] if doc_id % 7 == 0 else text,
                "aa",
                rng.choice(["web", "books", "", None]),
            )
        )
    rows += [
        (doc_id, rows[20][1], "aa", rng.choice(["web", "mirror"]))
        for doc_id in range(1_000, 1_120)
    ]
    rows += [
        (2_000, "A" + "a" * 49, "aa", "edge"),
        (2_001, "A" + "🙂" * 48, "aa", "edge"),
    ]
    rows.append((2_002, "a A a A", "aa", "edge"))
    labels = [
        (doc_id, *rng.choices([0, 1, None], k=2))
        for doc_id in [*range(0, 300, 2), *range(40)]
    ]
    labels += [(None, 1, 1), (9005, 1, 0), (9006, 0, 1)]
    assert sort_rows(run_filter_audit(spark, tmp_path, rows, labels)) == sort_rows(
        reference_audit(rows, labels)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []) == []


def test_custom_filters_with_explicit_orders(spark):
    df = spark.createDataFrame(
        [(n if n else None, "x") for n in range(13)], "mask int, states string"
    )
    failures = {"even": col("mask") % 2 == 0, "large": col("mask") > 8}
    audit = filter_audit.audit_filters(
        df, failures, lit(None).cast("int"), orders=[["large", "even"]]
    )
    assert sort_rows(audit.collect()) == [
        (None, ["large", "even"], 1, "large", 9, 4, 0, 2, 6),
        (None, ["large", "even"], 2, "even", 5, 4, 2, 4, 10),
    ]


@pytest.mark.parametrize(
    "filters, orders", [(0, None), (8, None), (2, [["0"]]), (2, [["0", "0"]]), (2, [])]
)
def test_rejects_invalid_filter_counts_and_orders(spark, filters, orders):
    failures = {str(n): lit(True) for n in range(filters)}
    with pytest.raises(ValueError):
        filter_audit.audit_filters(spark.range(1), failures, lit(0), orders=orders)
