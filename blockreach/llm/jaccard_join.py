"""Exact Jaccard similarity self-join of documents on their word shingle sets.

Sets of similar size are grouped into bounded *blocks*, and a *tile* is a block plus the probe sets routed to it. Within
a tile, bitmap signatures give an upper bound on each overlap before any intersection is computed. There is no sampling,
capping or probabilistic matching; three lossless optimizations keep the tile count proportional to the corpus size:

1. Identical texts are deduplicated into one node.
2. A shingle unique to one text cannot be in any intersection. Texts with too many unique shingles cannot match, which
   prunes most of a corpus, and the remaining texts are shuffled without their unique shingles.
3. Prefix filtering: two matching sets share one of the rarest few shingles of each (Xiao et al., 2008), so a set
   probes only the blocks that contain such a shingle, and only if their size band allows a match.

Shingles are compared by 64-bit hashes; a collision miscounts a pair of 10,000-word texts with probability 1e-11.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from blockreach.functions.batches import with_optimizer_barrier, apply_arrow_kernel
from blockreach.llm.documents import fingerprint, repartition_if_small, sanitized_text
from blockreach.llm.kernels import bitmap_tiles
from blockreach.operators.graph import connected_components
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, materialize_and_clean_up

_SET_TYPE = "struct<size: bigint, shingles: array<bigint>>"
_EDGES_TYPE = (
    "array<struct<source: bigint, target: bigint, overlap: bigint, union: bigint>>"
)
# Ratio of the largest to the smallest set size in a size band.
_BAND_RATIO = 1.25


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings: texts match if their ``shingle_words``-gram sets have at least ``percent`` Jaccard similarity.

    Each block, and each tile's probe side, is limited to roughly ``block_sets`` sets or ``block_shingles`` shingles.
    These two limits bound task memory and do not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    block_sets: int = 512
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.percent <= 100
            or min(self.shingle_words, self.block_sets, self.block_shingles) < 1
        ):
            raise ValueError(
                f"percent must be from 1 to 100, and the other settings positive; got {self}"
            )

    def sets(self, below: int | None = None) -> Column:
        """Return the shingle set of the ``text`` column as a struct of ``size`` and ``shingles``."""
        return apply_arrow_kernel(
            bitmap_tiles.shingle_sets,
            _SET_TYPE,
            "text",
            shingle_words=self.shingle_words,
            below=below,
        )

    def needed(self) -> Column:
        """Return the minimum overlap that a set of this ``size`` needs for any match."""
        return expr(f"(size * {self.percent} + 99) DIV 100")

    def pieces(self) -> Column:
        """Return an aggregate expression for the number of blocks to split a group of sets into."""
        return ceil(
            greatest(count("*") / self.block_sets, F.sum("size") / self.block_shingles)
        )


def jaccard_components(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A null text, or one without words, has no shingles and matches nothing, not even its duplicates. Rows are matched
    by text, never by id. Null ids are ignored, so ``component_id`` is null only if every id in the component is null.
    Empty input returns no rows.
    """
    texts = _fingerprint_texts(docs)
    nodes = _build_nodes(texts, config)
    sets = _build_blocked_sets(texts, nodes, config)
    labelled = nodes.drop("shingles").join(
        _find_components(sets, config), "node", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    min_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("least_id"), count("*").alias("count")
    )
    min_ids = materialize(min_ids.filter("count > 1"))
    lookup = skew_join(
        labelled, min_ids.drop("count"), ["component"], ["node"], loads=min_ids
    )
    lookup = materialize(
        lookup.selectExpr(
            "fingerprint", "size", "count", "coalesce(least_id, first_id) AS least_id"
        )
    )
    result = skew_join(
        texts.drop("text"), lookup, ["fingerprint"], ["doc_id"], loads=lookup
    )
    return result.selectExpr(
        "doc_id", "size AS n_shingles", "if(size = 0, doc_id, least_id) AS component_id"
    )


def jaccard_edges(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct matching texts, and the mapping from documents to nodes.

    The first DataFrame has ``source`` < ``target`` with their exact ``overlap`` and ``union``. The second has each
    row's ``doc_id``, ``n_shingles``, the ``node`` for its text, and ``n_links``, the number of other rows it matches.
    The edge count is quadratic in the size of a near-duplicate cluster; ``jaccard_components`` avoids enumerating them.
    """
    texts = _fingerprint_texts(docs)
    nodes = _build_nodes(texts, config)
    sets = _build_blocked_sets(texts, nodes, config).withColumn(
        "component", col("node")
    )
    index = _build_prefix_index(sets, config)
    candidates = _find_candidate_blocks(
        index, index, materialize(index.groupBy("shingle").count()), "block < host"
    )
    matches = _compare_candidates(
        sets, candidates, config, at_home=True, spanning=False
    )
    edges = matches.withColumns(
        {"source": least("source", "target"), "target": greatest("source", "target")}
    )

    directed_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (own, node)"
    )
    match_counts = skew_join(
        directed_edges, nodes.select("node", "count"), ["node"], ["own"], "inner"
    )
    match_counts = match_counts.groupBy(col("own").alias("node")).agg(
        F.sum("count").alias("partners")
    )
    n_links_expr = "if(size = 0, 0, count - 1) + coalesce(partners, 0) AS n_links"
    node_stats = nodes.join(match_counts, "node", "left")
    lookup = materialize(
        node_stats.selectExpr("fingerprint", "size", "count", "node", n_links_expr)
    )
    doc_nodes = skew_join(
        texts.drop("text"), lookup, ["fingerprint"], ["doc_id"], loads=lookup
    )
    return edges, doc_nodes.selectExpr(
        "doc_id", "size AS n_shingles", "node", "n_links"
    )


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    return repartition_if_small(
        docs.select("doc_id", sanitized_text().alias("text"))
    ).withColumn("fingerprint", fingerprint())


def _build_nodes(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Build one ``node`` per distinct text, with its ``first_id``, row ``count``, ``size`` and low-hash ``shingles``.

    The hash cutoff retains a somewhat larger fraction than may be unique to a matching set, enough to prune most texts.
    """
    fraction = 1.4 * (1 - config.percent / 100) + 0.05
    hash_cutoff = int((fraction - 0.5) * 2**64) if fraction < 1 else None
    by_text = texts.withColumn("set", config.sets(hash_cutoff)).groupBy(
        "fingerprint", "set.size", "set.shingles"
    )
    nodes = by_text.agg(F.min("doc_id").alias("first_id"), count("*").alias("count"))
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def _build_blocked_sets(
    texts: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the candidate nodes, each with its ``size``, shared ``shingles``, ``prefix`` and assigned ``block``."""
    spark = texts.sparkSession
    candidates = materialize_and_clean_up(
        spark, lambda: _filter_candidate_nodes(nodes, config)
    )
    full_sets = materialize_and_clean_up(
        spark, lambda: _build_full_shingle_sets(texts, candidates, config)
    )
    sets = materialize_and_clean_up(
        spark, lambda: _drop_unshared_shingles(full_sets, config)
    )
    # Near-duplicates usually share their minimum shingle hash, so most edges are found within a block.
    size_band = floor(log(_BAND_RATIO, "size"))
    grouped = sets.withColumn("group", xxhash64(col("shingles")[0], size_band))
    large_groups = grouped.groupBy("group").agg(
        config.pieces().alias("pieces"), count("*").alias("count")
    )
    large_groups = materialize(large_groups.filter("pieces > 1"))
    with_splits = skew_join(
        grouped, large_groups, ["group"], ["node"], loads=large_groups
    )
    return materialize(
        with_splits.select(*sets.columns, xxhash64("group", _piece()).alias("block"))
    )


def _filter_candidate_nodes(nodes: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Keep the nodes that can still reach the minimum overlap without their unique low-hash shingles."""
    by_shingle = nodes.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.max("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    node_stats = nodes.drop("shingles").join(
        unshared.groupBy("node").agg(count("*").alias("private")), "node", "left"
    )
    return node_stats.filter(
        (col("size") > 0) & (expr("size - coalesce(private, 0)") >= config.needed())
    )


def _build_full_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Compute each node's ``size`` and full ``shingles`` from its first row, deduplicating in case that row repeats."""
    node_texts = skew_join(
        texts, nodes.drop("size"), ["fingerprint"], ["doc_id"], "inner", loads=nodes
    )
    return (
        node_texts.filter("doc_id <=> first_id")
        .withColumn("set", config.sets())
        .select("node", "set.*")
        .distinct()
    )


def _drop_unshared_shingles(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Drop unshared ``shingles``, filter out sets with too few left, and add the rarest shingles as ``prefix``."""
    exploded = sets.select("node", "size", explode("shingles").alias("shingle"))
    counts = materialize(exploded.groupBy("shingle").count().filter("count > 1"))
    shared = skew_join(exploded, counts, ["shingle"], ["node"], "inner", loads=counts)
    ranked = shared.groupBy("node", "size").agg(
        collect_list(struct("count", "shingle")).alias("ranked")
    )
    ranked = ranked.filter(size("ranked") >= config.needed())
    ranked = ranked.withColumn(
        "ranked", with_optimizer_barrier(sort_array("ranked")["shingle"])
    )
    prefix = F.slice("ranked", 1, (size("ranked") - config.needed() + 1).cast("int"))
    return ranked.select(
        "node", "size", sort_array("ranked").alias("shingles"), prefix.alias("prefix")
    )


def _find_components(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has an edge.

    The first pass compares each set with its own block and its hub block, connecting a cluster in linear time. In the
    second pass, for each shingle that still spans several components, all but the largest component probe every block.
    """
    singletons = sets.withColumn("component", col("node"))
    edges = _compare_candidates(
        singletons,
        _find_hub_blocks(_build_prefix_index(singletons, config)),
        config,
        at_home=True,
        spanning=True,
    )
    components = _components_from_edges(edges)

    sets = materialize(
        sets.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    index = _build_prefix_index(sets, config)
    agg_exprs = (
        "max_by(component, count) AS largest",
        "sum(count) AS count",
        "count(*) > 1 AS divided",
    )
    shingle_stats = (
        index.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(*map(expr, agg_exprs))
    )
    cross_component = materialize(shingle_stats.filter("divided").drop("divided"))
    index = materialize(
        skew_join(
            index,
            cross_component.drop("count"),
            ["shingle"],
            ["node"],
            "inner",
            loads=cross_component,
        )
    )
    candidates = _find_candidate_blocks(
        index.filter("component != largest"), index, cross_component, "block != host"
    )
    if candidates.isEmpty():
        return components
    new_edges = _compare_candidates(
        sets, candidates, config, at_home=False, spanning=True
    )
    return (
        components
        if new_edges.isEmpty()
        else _components_from_edges(edges.union(new_edges))
    )


def _components_from_edges(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.selectExpr("source", "target", "double(target) AS place")
    )


def _build_prefix_index(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return a row per prefix ``shingle``; ``fits`` is the maximum size of a match whose rarest shared shingle it is."""
    index = sets.selectExpr(
        "node",
        "size",
        "block",
        "component",
        "posexplode(reverse(prefix)) AS (spare, shingle)",
    )
    max_overlap = config.needed() + col("spare")
    max_match_size = call_function(
        "div", max_overlap * (100 + config.percent), lit(config.percent)
    ) - col("size")
    return index.withColumn("fits", max_match_size).drop("spare")


def _find_hub_blocks(index: DataFrame) -> DataFrame:
    """For each ``node``, find the ``host`` block with the most sets on one of its prefix shingles, if not its own."""
    block_counts = index.groupBy("shingle", "block").count().groupBy("shingle")
    agg_exprs = (
        "max(struct(count, block)) AS hub",
        "sum(count) AS count",
        "count(*) > 1 AS divided",
    )
    hubs = materialize(
        block_counts.agg(*map(expr, agg_exprs)).filter("divided").drop("divided")
    )
    candidate_hubs = skew_join(
        index, hubs.drop("count"), ["shingle"], ["node"], "inner", loads=hubs
    )
    best_hubs = candidate_hubs.groupBy("node", "size", "block").agg(
        F.max("hub")["block"].alias("host")
    )
    return materialize(best_hubs.filter("host != block").drop("block"))


def _find_candidate_blocks(
    probes: DataFrame, index: DataFrame, key_counts: DataFrame, predicate: str
) -> DataFrame:
    """Pair each probe ``node`` with the ``host`` blocks that pass ``predicate`` and may hold a cross-component match."""
    sole_component_expr = (
        "if(min(component) = max(component), min(component), NULL) AS sole"
    )
    agg_exprs = ("min(size) AS smallest", "max(fits) AS takes", sole_component_expr)
    block_stats = materialize(
        index.groupBy("shingle", col("block").alias("host")).agg(*map(expr, agg_exprs))
    )
    joined = skew_join(
        probes,
        block_stats,
        ["shingle"],
        ["node"],
        "inner",
        rows_per_piece=500,
        loads=key_counts,
    )
    candidates = joined.filter(
        f"{predicate} AND smallest <= fits AND size <= takes AND NOT component <=> sole"
    )
    return materialize(candidates.select("node", "size", "host").distinct())


def _compare_candidates(
    sets: DataFrame,
    candidates: DataFrame,
    config: JaccardJoinConfig,
    at_home: bool,
    spanning: bool,
) -> DataFrame:
    """Return the edges between probes and their candidate blocks and, if ``at_home``, within each block.

    A block with many probes is replicated across several tiles, and its probes are partitioned among them.
    """
    block_stats = materialize(
        candidates.groupBy("host").agg(
            config.pieces().alias("pieces"), count("*").alias("count")
        )
    )
    routed = skew_join(
        candidates, block_stats, ["host"], ["node"], loads=block_stats
    ).select("node", "host", _piece("host").alias("tile"))
    payload = sets.select("node", "size", "component", "shingles")
    probe_side = skew_join(
        routed,
        payload,
        ["node"],
        ["host"],
        "inner",
        100,
        loads=candidates.groupBy("node").count(),
    )
    probe_side = probe_side.withColumns({"probes": lit(True), "resident": lit(False)})

    block_members = sets.withColumnRenamed("block", "host").join(
        block_stats, "host", "left" if at_home else "inner"
    )
    build_side = block_members.selectExpr(
        *payload.columns,
        "host",
        "explode(sequence(0L, coalesce(pieces, 1) - 1)) AS tile",
    )
    build_side = build_side.withColumns(
        {"probes": lit(at_home) & (col("tile") == 0), "resident": lit(True)}
    )

    member = struct(*payload.columns, "probes", "resident")
    tiles = (
        build_side.unionByName(probe_side)
        .repartition("host", "tile")
        .groupBy("host", "tile")
    )
    tiles = tiles.agg(collect_list(member).alias("members")).filter("size(members) > 1")
    edges = apply_arrow_kernel(
        bitmap_tiles.tile_links,
        _EDGES_TYPE,
        "members",
        percent=config.percent,
        spanning=spanning,
    )
    return materialize(tiles.select(inline(edges)))


def _piece(*salt_cols: str) -> Column:
    """Hash a node into one of its group's ``pieces`` buckets."""
    return pmod(xxhash64("node", *salt_cols), coalesce("pieces", lit(1)))
