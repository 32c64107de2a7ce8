"""Turn raw documents into token shards: language ID, deduplication, decontamination, source mixing and tokenization.

Each stage takes the session, all documents output by the previous stage, and the table directory. All stages but the
last return rows from their input unmodified, including any extra columns; empty input yields empty output.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from blockreach.llm import decontamination, language, mixing, near_duplicates, queries
from blockreach.session import materialize_and_clean_up


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the documents' own labels, then drop null texts and unidentified ones."""
    return language.drop_unidentified(docs, language.learn_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of exact duplicates, near-duplicates and repeated rows."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated documents keep their ID."""
    return mixing.mix_sources(docs, queries.assign_round_robin_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to the token shards and return its position, length and checksum in them."""
    return queries.store_tokens(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, functools.partial(stage, spark, docs, sf_dir)
        )
    return docs
