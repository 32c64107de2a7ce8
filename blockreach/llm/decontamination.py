"""Benchmark contamination detection, including near-duplicates with a few substituted, inserted or deleted words.

Item-sized sliding windows over each text are hashed to keys by sampling positions of their CGK embedding, with enough
repetitions to reach the target recall. Every window that shares a key with an item is verified by exact edit distance,
so there are no false positives, and exact copies are never missed. Matching ignores case and punctuation.

The benchmark is indexed in blocks of bounded size that are sent to the executors. The corpus is scanned once and never
shuffled: with multiple blocks, a shared n-gram prefilter first selects the candidate texts that may contain any item.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.llm.documents import (
    fingerprint,
    repartition_if_small,
    row_as_struct,
    sanitized_text,
)
from blockreach.llm.kernels import cgk
from blockreach.llm.kernels.sieve import NgramPrefilter
from blockreach.operators.skew import skew_join
from blockreach.session import materialize

_MATCHES_TYPE = "array<struct<item: bigint, edits: bigint, end_word: bigint>>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the contamination search.

    The maximum edit distance is ``edit_share`` times the item's word count, rounded down. Matches at that distance are
    found with probability ``recall``, and closer matches with higher probability. Items shorter than ``verbatim_below``
    words must match exactly. Short items can also match by chance; those shorter than ``min_words`` are ignored. About
    ``block_bytes`` of items are indexed at a time, and the index takes roughly twenty times that much memory.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    verbatim_below: int = 8
    min_words: int = 1
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_share <= 0.5:
            raise ValueError(f"edit_share must be from 0 to 0.5, got {self.edit_share}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document row and distinct benchmark text that it contains.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items are deduplicated by text, keeping the smallest ID, and
    null texts never match. The result has the document's ``doc_id`` and ``fingerprint``, the ``item_id``, ``edits``
    (the edit distance of the closest match) and ``end_word`` (the number of document words up to the end of that
    match). Empty input returns no rows.
    """
    items = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    item_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    texts = repartition_if_small(docs.select("doc_id", "text"))
    num_blocks = item_bytes // config.block_bytes + 1
    if num_blocks == 1:
        return _scan(texts, items, config)
    items, prefilter = materialize(items), NgramPrefilter(item_bytes)
    blocks = [
        items.filter(pmod(xxhash64("text"), lit(num_blocks)) == block_id)
        for block_id in range(num_blocks)
    ]
    for block in blocks:
        cgk.add_to_prefilter(
            prefilter,
            _load_benchmark_block(block, config)["text"].combine_chunks(),
            config.edit_share,
        )
    candidates = materialize(
        texts.filter(
            apply_arrow_kernel(
                cgk.may_hold_items, "boolean", sanitized_text(), sieve=prefilter
            )
        )
    )
    return functools.reduce(
        DataFrame.union, [_scan(candidates, block, config) for block in blocks]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the number of matching items and the closest match."""
    matches_by_text = find_contamination(docs, benchmark, config).groupBy("fingerprint")
    match_stats = matches_by_text.agg(
        expr("count(DISTINCT struct(item_id)) AS n"),
        expr("min(struct(edits, item_id)) AS best"),
    )
    keyed_docs = materialize(docs.select("doc_id", fingerprint().alias("fingerprint")))
    flagged = skew_join(
        keyed_docs, materialize(match_stats), ["fingerprint"], ["doc_id"]
    )
    return flagged.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "best.edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, returning the rest unchanged."""
    contaminated = materialize(
        find_contamination(docs, benchmark, config).select("fingerprint").distinct()
    )
    keyed_docs = docs.select(
        row_as_struct(), "doc_id", fingerprint().alias("fingerprint")
    )
    return skew_join(
        keyed_docs, contaminated, ["fingerprint"], ["doc_id"], "left_anti"
    ).select("row.*")


def _load_benchmark_block(items: DataFrame, config: SearchConfig) -> pa.Table:
    """Collect one block of items to the driver, keeping those with at least ``min_words`` words."""
    block = items.toArrow().sort_by("text")
    return block.filter(
        cgk.tokenize_words(block["text"].combine_chunks()).counts >= config.min_words
    )


def _scan(texts: DataFrame, items: DataFrame, config: SearchConfig) -> DataFrame:
    """Scan the texts for matches against one block of benchmark items."""
    block = _load_benchmark_block(items, config)
    index = cgk.build_index(
        block["text"].combine_chunks(),
        config.edit_share,
        config.recall,
        config.verbatim_below,
    )
    item_ids = texts.sparkSession.createDataFrame(
        pa.table({"item": np.arange(len(block)), "item_id": block["item_id"]})
    )
    matches = texts.select(
        "*",
        inline(
            apply_arrow_kernel(
                cgk.find_items, _MATCHES_TYPE, sanitized_text(), index=index
            )
        ),
    )
    matches_with_ids = matches.join(broadcast(item_ids), "item")
    return materialize(
        matches_with_ids.select(
            "doc_id", fingerprint().alias("fingerprint"), "item_id", "edits", "end_word"
        )
    )
