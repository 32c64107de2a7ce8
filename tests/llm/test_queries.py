"""Tests for the named queries on sample tables and the end-to-end pipeline on a synthetic corpus."""

import hashlib
import os
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blockreach.llm import queries
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_original_rows,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import least_id, reference_duplicate_classes
from tests.llm.test_quality import BASE_COLUMNS, reference_quality_metrics
from tests.llm.test_repeated_spans import reference_span_removal
from tests.llm.test_token_shards import tokenize_rows

QUERIES_WITH_SQL = (
    queries.shingle_components,
    queries.filter_interactions,
    queries.infill_examples,
)
QUERIES = (
    *QUERIES_WITH_SQL,
    queries.near_duplicate_classes,
    queries.source_mix,
    queries.repeated_span_removal,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.benchmark_contamination,
    queries.token_shard_contents,
    queries.unigram_token_counts,
)


@pytest.fixture(scope="module")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(lambda query=query: query(spark, sample_dir).collect())
            for query in QUERIES
        }
    return lambda query: futures[query].result()


def compute_token_digests(rows):
    offset, digests = 0, []
    for doc_id, token_ids in tokenize_rows(queries.WORD_TOKENIZER, rows):
        digests.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    return digests


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(query, result, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "labels"):
            conn.from_arrow(pq.read_table(f"{sample_dir}/{name}.parquet")).create(name)
        expected = conn.sql(queries.get_reference_sql(query.__name__))
        assert list(result(query)[0].asDict()) == expected.columns
        assert sort_rows(result(query)) == sort_rows(expected.fetchall())


def test_token_counts_are_bounded_by_word_and_byte_counts(result, table):
    counts = dict(result(queries.unigram_token_counts))
    assert all(
        text.count(" ") < counts[doc_id] <= len(text.encode()) + 1
        for doc_id, text, *_ in table("documents")
    )


def test_source_mix_is_within_tolerance_of_targets(result, table):
    source_by_id = {row[0]: row[3] for row in table("documents")}
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for _, text, _, source, _ in table("documents"):
        sizes[source] += len(text.encode().split())
    for row in result(queries.source_mix):
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
        targets[source_by_id[row.doc_id]] = row.target
        assert (
            row.taken <= 3 * row.size
            and row.source_size == sizes[source_by_id[row.doc_id]]
        )
    assert targets == pytest.approx(
        reference_targets(sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes))))
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_toxicity_recall_and_specificity_on_held_out_documents(result, table):
    labels = {doc_id: label for doc_id, _, label in table("labels")}
    rows = result(queries.toxicity_scores)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )


def test_quality_verdicts_match_labels(result, table):
    rows = result(queries.quality_verdicts)
    labels = {doc_id: label for doc_id, label, _ in table("labels")}
    expected = (reference_quality_metrics(*row[:2]) for row in table("documents"))
    assert sort_rows([row[name] for name in BASE_COLUMNS] for row in rows) == sort_rows(
        expected
    )
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rows
                if row.doc_id in labels and not row.base_failed
            ]
        )
        > 0.98
    )


def test_language_accuracy_on_held_out_documents(result, table):
    lang_by_id = {row[0]: row[2] for row in table("documents")}
    rows = result(queries.language_predictions)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )


def test_flags_only_documents_containing_benchmark_items(result, table):
    items = [text.casefold() for _, text in table("benchmark")]
    expected_ids = {
        doc_id
        for doc_id, text, *_ in table("documents")
        if any(item in text.casefold() for item in items)
    }
    assert (
        expected_ids
        and {
            row.doc_id
            for row in result(queries.benchmark_contamination)
            if row.contaminated
        }
        == expected_ids
    )


def test_token_shards_match_tokenizer_output(result, table):
    assert sorted(result(queries.token_shard_contents)) == compute_token_digests(
        sorted(table("documents"))
    )


def test_near_duplicate_clusters_match_all_pairs_reference(result, table):
    expected = {
        row[0]: least_id(cluster)
        for cluster in reference_duplicate_classes(table("documents"))
        for row in cluster
    }
    assert dict(result(queries.near_duplicate_classes)) == expected


def test_span_removal_matches_reference(result, table):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_span_removal(
            table("documents"), 50
        )
    ]
    assert sort_rows(result(queries.repeated_span_removal)) == sort_rows(expected)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(15)
    benchmark_text = generate_text(rng, 30)
    clean_rows = [
        (n, generate_text(rng, 120, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    duplicate_rows = [
        (100, clean_rows[0][1], "aa", "s1"),
        (101, apply_random_edits(rng, clean_rows[1][1], 1), "bb", "s1"),
    ]
    contaminated_row = (
        102,
        f"{generate_text(rng, 40)} {apply_random_edits(rng, benchmark_text, 2)}",
        "aa",
        "s2",
    )
    valid_edge_cases = [
        row for row in make_edge_case_rows() if row[1] and len(row[1]) > 100
    ]
    documents(
        spark, [*clean_rows, *duplicate_rows, contaminated_row, *make_edge_case_rows()]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    stage_inputs = []

    def make_stage_spy(stage):
        def run(spark, docs_df, data_dir):
            stage_inputs.append(collect_original_rows(docs_df))
            return stage(spark, docs_df, data_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_stage_spy(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    stored_digests = corpus_pipeline.run(spark, str(tmp_path)).drop("start").collect()
    _, language_filtered, deduplicated, decontaminated, mixed = stage_inputs
    assert language_filtered == sort_rows(
        [*clean_rows, *duplicate_rows, contaminated_row, *valid_edge_cases]
    )
    assert deduplicated == sort_rows({*clean_rows, contaminated_row, *valid_edge_cases})
    assert decontaminated == sort_rows({*clean_rows, *valid_edge_cases})
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 3
    assert sort_rows(stored_digests) == sort_rows(
        (doc_id, *rest) for doc_id, _, *rest in compute_token_digests(mixed)
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "kara")], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
