"""Exact substring deduplication across documents, using suffix arrays built by induced sorting.

Shards are partitioned by content, so the result is exact for the whole corpus although matching is local to a shard:

1. Every byte window has an anchor that depends only on its content. Anchors are shuffled without their text, and those
   that occur in only one text are dropped along with their windows.
2. The passages around the remaining anchors are shuffled as long chains, which co-locates most copies of a passage.
   Each shard's suffix array and longest common prefixes (LCP) give its earliest document for every window.
3. A window's first occurrence in one shard may have an earlier copy in another. The short segments containing such
   windows are shuffled by their own anchors, which co-locates all remaining copies, and are matched in the same way.

Shards have a fixed size, so an anchor may span several, in which case their earliest documents are merged. Only later
duplicates of an entire text are resolved without a suffix array.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.llm.documents import fingerprint, repartition_if_small
from blockreach.llm.kernels import repeats
from blockreach.operators.skew import skew_join
from blockreach.session import (
    materialize,
    materialize_and_clean_up,
    release_shuffles,
    task_slots,
)

_MAX_RANK = 2**63 - 1
_ANCHORS_PER_POOL = 1_000_000
_TEXT_KEYS = ["rank", "ref"]
_POOL_SCHEMA = "pool bigint, repeated boolean, segments binary"
_EXCERPT_SCHEMA = (
    "rank bigint, ref bigint, start bigint, end bigint, anchor bigint, bytes binary"
)
_REMOVAL_TYPE = "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>"


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_segments: int = 8192
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes, before any removal. Repeats within a document are kept. Rows with the same
    id are not matched against each other, and null ids sort last.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` as byte offsets, and remaining bytes as
    ``kept``. A span may end inside a multi-byte character; use ``make_valid_utf8(string(kept))`` to get valid text.
    Empty input returns no rows.
    """
    if window < 1:
        raise ValueError(f"the window must be at least one byte, got {window}")
    data = coalesce("text", lit("")).cast("binary")
    rank = coalesce(col("doc_id").cast("bigint"), lit(_MAX_RANK))
    columns = {
        "rank": rank,
        "ref": _hashed(data),
        "fingerprint": fingerprint(),
        "data": data,
    }
    texts = (
        repartition_if_small(docs.select("doc_id", "text"))
        .withColumns(columns)
        .drop("text")
    )

    texts, rows = _resolve_ref_collisions(texts, _rows(texts))
    spans = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts, rows, window, shard_segments),
    )
    joined = skew_join(texts, spans, _TEXT_KEYS, ["doc_id"], loads=rows)
    removal = apply_arrow_kernel(
        repeats.remove_spans, _REMOVAL_TYPE, "data", "spans"
    ).alias("removal")
    result = joined.select(
        "doc_id", octet_length("data").cast("bigint").alias("n_bytes"), removal
    )
    return result.select("doc_id", "n_bytes", "removal.*")


def _hashed(data: Column) -> Column:
    """Hash a text to an 8-byte key, kept small because it is shuffled with every anchor of the text."""
    return xxhash64(data)


def _rows(texts: DataFrame) -> DataFrame:
    """Return each distinct row's ``count`` and ``n_bytes``, with the minimum rank of its text as ``first_rank``."""
    n_bytes = octet_length("data").cast("bigint").alias("n_bytes")
    rows = materialize(texts.groupBy(*_TEXT_KEYS, "fingerprint", n_bytes).count())
    min_ranks = materialize(
        rows.groupBy("fingerprint").agg(
            expr("min(rank) first_rank"), count("*").alias("count")
        )
    )
    return materialize(
        skew_join(
            rows, min_ranks.drop("count"), ["fingerprint"], ["rank"], loads=min_ranks
        )
    )


def _resolve_ref_collisions(
    texts: DataFrame, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rehash ``ref`` in both DataFrames until it is unique per text. Billions of texts produce a few collisions."""
    while True:
        ref_counts = rows.filter("rank = first_rank").groupBy("ref").count()
        collisions = materialize(
            ref_counts.filter(f"count > 1 OR ref = {repeats.NO_TEXT}").selectExpr(
                "ref", "true AS taken"
            )
        )
        if collisions.isEmpty():
            return texts, rows
        new_ref = expr("if(taken, xxhash64(ref, fingerprint), ref)")
        texts, rows = (
            skew_join(df, collisions, ["ref"], ["rank"])
            .withColumn("ref", new_ref)
            .drop("taken")
            for df in (texts, rows)
        )
        rows = materialize(rows)


def _find_repeated_spans(
    texts: DataFrame, rows: DataFrame, window: int, shard_segments: int
) -> DataFrame:
    """Return the repeated ``spans`` of each row that has any. A later exact duplicate gets one full-length span."""
    duplicates = rows.filter(f"rank > first_rank AND n_bytes >= {window}")
    duplicates = duplicates.selectExpr(*_TEXT_KEYS, "0L AS start", "n_bytes AS end")
    spans = _find_matching_spans(
        _find_candidate_chains(texts, rows, window), window, shard_segments
    ).unionByName(duplicates)
    return spans.groupBy(*_TEXT_KEYS).agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _find_candidate_chains(texts: DataFrame, rows: DataFrame, window: int) -> DataFrame:
    """Extract, from the first copy of each text, the chains of segments whose anchors also occur in another text."""
    spark = texts.sparkSession
    # There are about three anchors per window length.
    estimated_anchors = (
        3 * (rows.agg(F.sum(col("n_bytes") * col("count"))).first()[0] or 0) // window
    )
    n_pools = max(task_slots(spark), estimated_anchors // _ANCHORS_PER_POOL)
    partition_anchors = functools.partial(
        repeats.pool_anchors, window=window, pools=n_pools
    )
    by_anchor = (
        texts.select("ref", "data")
        .mapInArrow(partition_anchors, _POOL_SCHEMA)
        .groupBy("pool")
    )
    by_text = by_anchor.applyInArrow(
        lambda pool: repeats.find_repeated_anchors(pool, n_pools), _POOL_SCHEMA
    ).groupBy("pool")
    positions = by_text.applyInArrow(
        repeats.places_by_text, "ref bigint, places binary"
    )
    candidates = materialize(
        rows.filter("rank = first_rank").select(*_TEXT_KEYS).join(positions, "ref")
    )
    release_shuffles(spark)

    candidate_texts = skew_join(
        texts.select(*_TEXT_KEYS, "data"),
        candidates,
        _TEXT_KEYS,
        ["rank"],
        "inner",
        loads=rows,
    )
    extract_chains = functools.partial(repeats.cut_chains, window=window)
    chains = materialize(
        candidate_texts.mapInArrow(extract_chains, f"{_EXCERPT_SCHEMA}, places binary")
    )
    release_shuffles(spark)
    return chains


def _find_matching_spans(
    chains: DataFrame, window: int, shard_segments: int
) -> DataFrame:
    """Return the spans of the chains that also occur in an earlier text."""
    # Adjacent segments overlap by three quarters.
    first_pass = _match_in_shards(
        chains, window, max(4 * shard_segments // repeats.CHAIN_SEGMENTS, 1)
    )
    second_pass = _match_in_shards(
        first_pass.filter("bytes IS NOT NULL"), window, shard_segments
    )
    matched_spans = (
        first_pass.union(second_pass)
        .filter("bytes IS NULL")
        .select(*_TEXT_KEYS, "start", "end")
    )
    return matched_spans.union(
        _find_cross_shard_repeats(second_pass.filter("bytes IS NOT NULL"))
    )


def _match_in_shards(excerpts: DataFrame, window: int, shard_rows: int) -> DataFrame:
    """Apply ``repeats.match_shards`` to chains or segments. Salting keeps partitions balanced despite anchor skew."""
    partitioned = excerpts.repartitionByRange(
        "anchor", xxhash64(*_TEXT_KEYS, "start")
    ).sortWithinPartitions("anchor")
    match_partition = functools.partial(
        repeats.match_shards, window=window, shard_rows=shard_rows
    )
    return materialize(partitioned.mapInArrow(match_partition, _EXCERPT_SCHEMA))


def _find_cross_shard_repeats(candidates: DataFrame) -> DataFrame:
    """Return the windows that are first in their own shard but occur in an earlier text in another shard."""
    min_ranks = candidates.groupBy("bytes").agg(
        F.min("rank").alias("first_rank"), count("*").alias("count")
    )
    min_ranks = materialize(min_ranks.filter("count > 1"))
    duplicates = skew_join(
        candidates,
        min_ranks,
        ["bytes"],
        [*_TEXT_KEYS, "start"],
        "inner",
        loads=min_ranks,
    ).filter("rank > first_rank")
    return duplicates.select(*_TEXT_KEYS, "start", "end")
