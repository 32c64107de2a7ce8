"""Near-duplicate detection by weighted Jaccard similarity, using BagMinHash signatures and LSH banding.

Two texts share an edge if they fall in the same LSH bucket and the exact similarity of their shingle bags meets the
threshold. Clusters are the connected components, computed exactly without enumerating every pair in a bucket:

1. Collapse exact duplicates into a single node.
2. Compare every node in a bucket with its pivot (the most central node), which connects a large group of near
   duplicates in linear time.
3. For buckets that still span multiple clusters, join nodes on their rarest shingles (prefix filtering). Two upper
   bounds on the overlap prune pairs that share only boilerplate or a template, and the few remaining are verified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.llm.documents import (
    fingerprint,
    repartition_if_small,
    row_as_struct,
    sanitized_text,
)
from blockreach.llm.kernels import bagminhash
from blockreach.operators.graph import connected_components
from blockreach.operators.ordering import top_n_per_group
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, materialize_and_clean_up, release_shuffles

_PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Two texts match if their weighted Jaccard similarity is at least ``threshold``.

    A shingle is ``shingle_words`` lowercased words. A shorter text is a single shingle, so all texts without words
    match each other. With ``bands`` bands of ``rows`` signature values each, a pair with similarity s shares no bucket
    with probability (1 - s^rows)^bands: by default 5e-5 at 0.8 and 2e-10 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two bags with the given overlap and combined size meet the threshold (inclusive)."""
        return overlap / (total_size - overlap) >= self.threshold


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and the minimum id in its cluster as ``class_id``.

    ``class_id`` is null only if every id in the cluster is null. Empty input returns no rows.
    """
    rows = _with_clusters(
        docs.select("doc_id", fingerprint().alias("fingerprint")), docs, similarity
    )
    return rows.selectExpr("doc_id", "if(count IS NULL, doc_id, class_id) AS class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, unchanged. Null ids sort last; a content hash breaks ties."""
    rows = _with_clusters(
        docs.select(row_as_struct(), "doc_id", fingerprint().alias("fingerprint")),
        docs,
        similarity,
    )
    retained = rows.filter("count IS NULL OR leads AND doc_id <=> class_id")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained.select("row.*")
    retained = materialize(retained)
    deduplicated = top_n_per_group(
        retained.filter("count > 1"), ["fingerprint"], [xxhash64(to_json("row"))], 1
    )
    return (
        retained.filter("count IS NULL OR count = 1")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _with_clusters(
    rows: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    clusters = materialize_and_clean_up(
        docs.sparkSession, lambda: _build_clusters(docs, similarity)
    )
    return skew_join(rows, clusters, ["fingerprint"], ["doc_id"], loads=clusters)


def _build_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``fingerprint``, row ``count`` and ``class_id`` of each text with an exact or near duplicate.

    ``leads`` marks the cluster's representative text.
    """
    texts = repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "fingerprint", fingerprint()
    )
    nodes = _build_nodes(texts, similarity)
    members = _find_shared_buckets(nodes)
    bags = _build_shingle_bags(
        texts, nodes.join(members, "node", "left_semi"), similarity
    )

    joined = nodes.drop("buckets").join(
        _find_components(members, bags, similarity), "node", "left"
    )
    joined = joined.filter("component IS NOT NULL OR count > 1").withColumn(
        "component", coalesce("component", "node")
    )
    joined = materialize(joined)
    first_doc = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint")
    ).alias("first")
    clusters = materialize(
        joined.groupBy("component").agg(first_doc, count("*").alias("count"))
    )
    return skew_join(
        joined, clusters.drop("count"), ["component"], ["node"], loads=clusters
    ).selectExpr(
        "fingerprint",
        "count",
        "first.doc_id AS class_id",
        "fingerprint = first.fingerprint AS leads",
    )


def _find_components(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    pivot_pairs = members.filter("node != pivot").selectExpr(
        "node AS source", "pivot AS target"
    )
    edges = _verified(pivot_pairs, bags, similarity)
    components = connected_components(edges)
    unresolved_members = _find_multi_cluster_buckets(members, components)
    if unresolved_members.isEmpty():
        return components
    extra_edges = _verified(
        _find_remaining_candidates(unresolved_members, bags, similarity),
        bags,
        similarity,
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _build_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a ``node`` id per distinct text, with its minimum ``doc_id``, row ``count``, ``size`` and ``buckets``."""
    settings = {
        "shingle_words": similarity.shingle_words,
        "bands": similarity.bands,
        "rows": similarity.rows,
    }
    sketch = apply_arrow_kernel(
        bagminhash.sketch,
        "struct<size: bigint, buckets: array<bigint>>",
        sanitized_text(),
        **settings,
    )
    grouped = texts.withColumn("sketch", sketch).groupBy(
        "fingerprint", "sketch.size", "sketch.buckets"
    )
    nodes = grouped.agg(F.min("doc_id").alias("doc_id"), count("*").alias("count"))
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with the bucket's member ``count`` and ``pivot``.

    The pivot is the member with the largest sum of bucket sizes. Among many edited copies of a text, this is the one
    closest to the original.
    """
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    members = skew_join(
        entries, shared_buckets, ["bucket"], ["node"], "inner", loads=shared_buckets
    )
    members = materialize(
        members.withColumn("company", F.sum("count").over(Window.partitionBy("node")))
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("pivot")
    )
    return materialize(
        skew_join(
            members.drop("company"),
            materialize(pivots),
            ["bucket"],
            ["node"],
            loads=shared_buckets,
        )
    )


def _build_shingle_bags(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build each node's shingle ``bag`` from its first row. Deduplicate only if such a row occurs more than once."""
    lookup = materialize(
        nodes.select("fingerprint", "count", "node", col("doc_id").alias("first_id"))
    )
    first_rows = skew_join(
        texts, lookup, ["fingerprint"], ["doc_id"], "inner", loads=lookup
    ).filter("doc_id <=> first_id")
    bag = apply_arrow_kernel(
        bagminhash.bags,
        "array<bigint>",
        sanitized_text(),
        shingle_words=similarity.shingle_words,
    )
    bags = _materialize_wide_step(first_rows.select("node", bag.alias("bag")))
    return (
        bags
        if bags.count() == lookup.count()
        else _materialize_wide_step(bags.distinct())
    )


def _verified(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge for each (``source``, ``target``) pair whose exact similarity meets the threshold."""
    joined = pairs = materialize(pairs.distinct())
    for side, other_side in (("source", "target"), ("target", "source")):
        side_bags = bags.selectExpr(f"node AS {side}", f"bag AS {side}_bag")
        joined = skew_join(
            joined,
            side_bags,
            [side],
            [other_side],
            "inner",
            rows_per_piece=100,
            loads=pairs.groupBy(side).count(),
        )
    overlap = size(array_intersect("source_bag", "target_bag"))
    matches = joined.filter(
        similarity.reached(overlap, size("source_bag") + size("target_bag"))
    )
    return _materialize_wide_step(
        matches.selectExpr("source", "target", "double(target) AS place")
    )


def _find_multi_cluster_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-pivot members of buckets where they span multiple clusters, each with its ``component``."""
    labelled = members.filter("node != pivot AND count > 2").join(
        components, "node", "left"
    )
    labelled = materialize(
        labelled.selectExpr(
            "bucket", "node", "size", "coalesce(component, node) AS component"
        )
    )
    agg_exprs = (
        "min(component) != max(component) AS divided",
        "min(size) AS smallest",
        "count(*) AS count",
    )
    buckets = materialize(
        labelled.groupBy("bucket").agg(*map(expr, agg_exprs)).filter("divided")
    )
    return materialize(
        skew_join(
            labelled,
            buckets.drop("divided", "count"),
            ["bucket"],
            ["node"],
            "inner",
            loads=buckets,
        )
    )


def _find_remaining_candidates(
    unresolved_members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-cluster candidate pairs that are not pruned by an upper bound on their overlap.

    Every such pair has a node outside the largest cluster for its shingle, so that cluster is never self-joined.
    Each differing bit between two parity bitmaps implies a shingle that only one of the nodes has.
    """
    prefixes = _get_prefix_shingles(unresolved_members, bags, similarity)
    cluster_counts = prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    largest = materialize(
        cluster_counts.agg(
            max_by("component", "count").alias("largest"), F.sum("count").alias("count")
        )
    )
    minority_prefixes = skew_join(
        prefixes, largest, ["shingle"], ["node"], loads=largest
    ).filter("component != largest")
    minority_prefixes = materialize(
        minority_prefixes.select("shingle", struct(*prefixes.columns).alias("other"))
    )
    pairs = skew_join(
        prefixes,
        minority_prefixes,
        ["shingle"],
        ["node"],
        "inner",
        rows_per_piece=500,
        loads=largest,
    )

    hamming_sql = " + ".join(
        f"bit_count(parity[{word}] ^ other.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    max_overlap = expr(
        f"least(rest, other.rest, (common + other.common - ({hamming_sql})) DIV 2)"
    )
    can_match = similarity.reached(max_overlap, col("size") + col("other.size"))
    pairs = pairs.filter((col("component") != col("other.component")) & can_match)
    return pairs.selectExpr(
        "least(node, other.node) AS source", "greatest(node, other.node) AS target"
    )


def _get_prefix_shingles(
    unresolved_members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a node shares with a match.

    This is prefix filtering (Xiao et al., 2008) over a node's ``common`` shingles, those that also occur in another
    cluster. ``rest`` counts the common shingles from this one onward, in ascending order of frequency. ``parity`` is a
    bitmap in which a bit is set if an odd number of the common shingles hash to it.
    """
    nodes = unresolved_members.groupBy("node", "component", "size").agg(
        F.min("smallest").alias("smallest")
    )
    shingles = _materialize_wide_step(bags.join(nodes, "node")).select(
        *nodes.columns, explode("bag").alias("shingle")
    )
    agg_exprs = ("min(component) != max(component) AS is_common", "count(*) AS count")
    counts = materialize(
        shingles.groupBy("shingle")
        .agg(*map(expr, agg_exprs))
        .filter("is_common")
        .drop("is_common")
    )
    common_shingles = skew_join(
        shingles, counts, ["shingle"], ["node"], "inner", loads=counts
    )

    node_window = Window.partitionBy("node")
    word = f"pmod(shingle >> 6, {_PARITY_WORDS})"
    bit = "shiftleft(1L, int(shingle & 63))"
    parity = array(
        [
            expr(f"bit_xor(if({word} = {n}, {bit}, 0L))").over(node_window)
            for n in range(_PARITY_WORDS)
        ]
    )
    suffix_size = row_number().over(node_window.orderBy(desc("count"), "shingle"))
    ranked = common_shingles.withColumns(
        {"rest": suffix_size, "common": count("*").over(node_window), "parity": parity}
    )
    in_prefix = similarity.reached(
        col("rest"), col("size") + greatest("smallest", "rest")
    )
    return materialize(ranked.filter(in_prefix).drop("smallest", "count"))


def _materialize_wide_step(df: DataFrame) -> DataFrame:
    """Materialize a step that shuffles texts or bags, first releasing earlier shuffle files to free disk space."""
    release_shuffles(df.sparkSession)
    return materialize(df)
