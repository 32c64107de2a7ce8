"""Named corpus queries. Each applies one operator, with the standard settings, to a directory of tables.

The directory contains ``documents.parquet`` and, for the queries that need them, ``labels.parquet`` and
``benchmark.parquet``. Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import logging
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, expr, get, lit, sha2

from blockreach.llm import (
    decontamination,
    fill_in_middle,
    filter_audit,
    jaccard_join,
    language,
    mixing,
    near_duplicates,
    quality,
    repeated_spans,
    token_counts,
    token_shards,
    toxicity,
)
from blockreach.operators.ordering import with_row_positions
from blockreach.session import materialize, new_run_folder

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_FROM = 0.7
# Failure condition for each standard filter: too short, repetitive, excessive uppercase, markup, and duplicates.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "has_symbol",
    "E": "is_copy",
}

_LOG = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL that the tests check a query against. It is not designed to scale."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file on the machine that submits the job."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_positions(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    weight_index = (col("position") % len(SOURCE_WEIGHTS)).cast("int")
    return sources.select(
        "source", get(lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )


def store_tokens(docs: DataFrame) -> DataFrame:
    """Write token shards to a new run folder in shared storage, then read them back and summarize each document."""
    spark = docs.sparkSession
    folder = new_run_folder(docs.sparkSession, "tokens")
    token_shards.write_token_shards(
        docs, folder, get_tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
    )
    _LOG.info("the token shards are in %s", folder)
    stored = token_shards.read_token_shards(spark, folder, packed=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, using the 32,000-piece vocabulary and its scores as a unigram model."""
    model = token_counts.read_unigram_model(get_tokenizer_path(PIECE_VOCABULARY))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a corpus-sized mix, capped at three copies each."""
    sized = mixing.with_document_sizes(read_table(spark, data_dir, "documents"))
    sized = materialize(sized.select("row.doc_id", "source", "size", "draw"))
    mix = mixing.with_copy_counts(
        sized, mixing.plan_source_mix(sized, assign_round_robin_weights(sized))
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The labels of a third of the documents are ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is ``kept`` under its language and source limits."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).drop(
        "lang", "source"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.learn_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to a fifth of the item's words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the grammar-compressed token files."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining bytes."""
    return repeated_spans.remove_repeats(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source at each step of all 120 orderings of ``STANDARD_FILTERS``. Null sources become ''."""
    metrics = filter_audit.compute_document_metrics(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    failures = {name: expr(condition) for name, condition in STANDARD_FILTERS.items()}
    losses = {"good_lost": col("good"), "toxic_lost": col("toxic")}
    audit = filter_audit.audit_filters(
        metrics, failures, coalesce("source", lit("")), losses
    )
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking five-word shingle sets with exact Jaccard >= 0.8."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the restored text."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore_text(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return examples.withColumns(digests).drop("output")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
