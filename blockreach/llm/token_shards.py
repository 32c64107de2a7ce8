"""Storage for a tokenized corpus as Re-Pair-compressed binary files with random access by token offset.

Spark range-partitions the documents by id. Each task encodes its partition and writes one file of shards, each with its
own grammar; see ``kernels/shard_files.py`` for the binary format. A Parquet ``index`` lists the shards and their
offsets in the corpus. It is committed last, so any file it does not reference is an orphan from a failed attempt.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from blockreach.llm.documents import sanitized_text
from blockreach.llm.kernels import shard_files
from blockreach.operators.ordering import running_sum
from blockreach.session import materialize, task_slots
from blockreach.sources import files

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_TEXT_BYTES_PER_FILE = 256 << 20
_TOKENS_PER_READ = 64 << 20
_ENTRY_SCHEMA = "file string, part bigint, offset bigint, n_bytes bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = 1 << 20,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new ``folder`` in ascending ``doc_id`` order.

    Rows with the same id are ordered by a hash of their text, and null ids sort last. Null or empty text produces only
    the end id. A shard holds about ``shard_tokens`` ids, or more to avoid splitting a document. Empty input produces
    an empty index and no shard files.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library's format. If the tokenizer drops whitespace and
    encodes each word independently, ``by_word`` produces the same ids several times faster.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not _ignores_spacing(Tokenizer.from_str(tokenizer_json)):
        raise ValueError(
            f"the ids of {tokenizer_file} depend on white space, so it cannot encode word by word"
        )
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token shards")

    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    # Identical rows are interchangeable, so salt with the input partition id to spread them across range partitions.
    keyed = texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sort_keys = [col("doc_id").asc_nulls_last(), "tie"]
    partitioned = keyed.repartitionByRange(
        _estimate_num_tasks(spark, text_bytes, _TEXT_BYTES_PER_FILE),
        *sort_keys,
        "origin",
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", spark_partition_id().alias("part")
    )
    settings = {
        "tokenizer": tokenizer_json,
        "by_word": by_word,
        "end_id": end_id,
        "shard_tokens": shard_tokens,
    }
    write_partition = functools.partial(
        shard_files.write_file, folder=files.qualify_path(spark, folder), **settings
    )
    with _limit_arrow_batch_size(spark):
        shards = materialize(ordered.mapInArrow(write_partition, _ENTRY_SCHEMA))
    index = running_sum(shards, "n_tokens", ["part", "offset"])
    index.withColumnRenamed("before", "start").drop("part", "overall").write.parquet(
        f"{folder}/index"
    )


def read_token_shards(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    stop: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and ``start``, the token offset of those ids in the corpus.

    If ``start`` or ``stop`` is given, only that token range is decoded, from just the shards that overlap it, and
    documents at its boundaries are truncated. ``packed`` returns the ids as binary (little-endian 32-bit integers)
    instead of an array.
    """
    low = greatest(start - col("start"), lit(0))
    high = col("n_tokens") if stop is None else least(stop - col("start"), "n_tokens")
    shards = (
        spark.read.parquet(f"{folder}/index")
        .withColumns({"low": low, "high": high})
        .filter("low < high")
    )
    total_tokens = shards.agg(F.sum("n_tokens")).first()[0] or 0
    read_partition = functools.partial(
        shard_files.read_shards, folder=files.qualify_path(spark, folder), packed=packed
    )
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return shards.repartition(
        _estimate_num_tasks(spark, total_tokens, _TOKENS_PER_READ)
    ).mapInArrow(read_partition, schema)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size to limit memory use.

    Each batch is copied several times in transfer to Python, while the sort and the tokenizer also hold memory.
    """
    previous_limit = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_limit)


def _estimate_num_tasks(spark: SparkSession, work: int, per_task: int) -> int:
    return max(task_slots(spark), work // per_task + 1)


def _ignores_spacing(tokenizer: Tokenizer) -> bool:
    sample = "It's one  two,\nthree.\t4 five"
    full_encoding, *word_encodings = tokenizer.encode_batch(
        [sample, *sample.split()], add_special_tokens=False
    )
    return full_encoding.ids == [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]
