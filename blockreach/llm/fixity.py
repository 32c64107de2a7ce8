"""Fixity audit of WARC collection replicas using Merkle trees.

Leaves hash the stored bytes of each record. The levels above are ordered offset ranges within a file, regions of
ranges, files, hash buckets of files (``shelf``) and the replica root. Nodes are keyed by offset and name rather than
record index, so corruption only changes the path to the root and fan-out is bounded. The audit compares the roots and
descends only into subtrees whose digests differ.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.llm.kernels import warc
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, task_slots
from blockreach.sources import files

# A node at depth n is keyed by the first n of these columns.
TREE_LEVELS = ("shelf", "file", "region", "range", "offset")

_NUM_FILE_BUCKETS = 1024
_RANGE_BYTES = 256 << 10
_RANGES_PER_REGION = 256
_SPLIT_BYTES = 64 << 20
_NODE_PREFIX = "\x01"


class MerkleTrees(NamedTuple):
    """Merkle trees of all ``replicas``: a DataFrame of nodes per depth, from roots to records, and the hashed files."""

    replicas: Sequence[str]
    levels: Sequence[DataFrame]
    archives: DataFrame


def list_archives(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List each replica's ``.warc`` and ``.warc.gz`` files as ``replica``, ``file``, ``path`` and ``size``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    listings = []
    for replica, folder in folders.items():
        depth = files.resolve(spark, files.qualify_path(spark, folder))[1].depth()
        path = col("_metadata.file_path")
        relative_path = regexp_replace(
            path, f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
        )
        columns = {
            "replica": lit(replica),
            "file": relative_path,
            "path": path,
            "size": col("length"),
        }
        listings.append(
            reader.load(folder).select(
                [column.alias(name) for name, column in columns.items()]
            )
        )
    return functools.reduce(DataFrame.union, listings)


def build_merkle_trees(
    archives: DataFrame, replicas: Sequence[str], stretch_bytes: int = _SPLIT_BYTES
) -> MerkleTrees:
    """Build a Merkle tree for each replica from the output of ``list_archives``.

    Tasks read splits of ``stretch_bytes``, regardless of file size. Rows containing nulls are dropped, and duplicate
    file entries are read once. A replica may have no files.
    """
    manifest = (
        archives.select("replica", "file", "path", "size")
        .dropna()
        .filter(col("replica").isin(*replicas))
    )
    manifest = materialize(
        manifest.groupBy("replica", "file").agg(
            expr("min(path) path"), expr("max(size) size")
        )
    )
    split_starts = explode(
        sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(stretch_bytes))
    )
    splits = manifest.withColumn("low", split_starts).withColumn(
        "high", col("low") + stretch_bytes
    )
    num_partitions = max(
        task_slots(archives.sparkSession),
        (manifest.agg(F.sum("size")).first()[0] or 0) // _SPLIT_BYTES,
    )
    schema = "replica string, file string, offset bigint, length bigint, url string, digest binary"
    leaves = splits.repartition(num_partitions).mapInArrow(warc.hash_records, schema)
    ancestor_keys = {
        "shelf": pmod(xxhash64("file"), lit(_NUM_FILE_BUCKETS)),
        "region": expr(f"offset div {_RANGE_BYTES * _RANGES_PER_REGION}"),
        "range": expr(f"offset div {_RANGE_BYTES}"),
    }
    levels = [materialize(leaves.withColumns(ancestor_keys))]
    for depth in reversed(range(len(TREE_LEVELS))):
        levels.insert(0, materialize(_build_parent_nodes(levels[0], depth)))
    return MerkleTrees(tuple(replicas), levels, manifest)


def find_mismatches(trees: MerkleTrees) -> list[DataFrame]:
    """Return the nodes that differ between replicas at each depth, with a ``versions`` map keyed by replica.

    Only the children of mismatched nodes are compared at the next depth.
    """
    mismatches = []
    for depth, nodes in enumerate(trees.levels):
        if depth == 1:
            nodes = nodes.filter(lit(not mismatches[-1].isEmpty()))
        elif depth:
            nodes = nodes.join(
                mismatches[-1], list(TREE_LEVELS[: depth - 1]), "left_semi"
            )
        value_cols = [
            name for name in nodes.columns if name not in ("replica", *TREE_LEVELS)
        ]
        versions = map_from_entries(
            collect_list(struct("replica", struct(*value_cols)))
        ).alias("versions")
        is_mismatch = (F.min("digest") != F.max("digest")) | count("*").between(
            1, len(trees.replicas) - 1
        )
        compared = nodes.groupBy(*TREE_LEVELS[:depth]).agg(
            versions, is_mismatch.alias("differ")
        )
        mismatches.append(materialize(compared.filter("differ").drop("differ")))
    return mismatches


def locate_corruption(trees: MerkleTrees) -> DataFrame:
    """Return one row per ``replica``, ``file`` and record ``offset`` where a replica differs from the others.

    The version held by the most replicas is treated as correct. Ties prefer a record that passes its integrity checks,
    then an absent record, then one that fails its checks. Each row has the record's ``url`` and ``length``, the
    expected and found digests, a ``good_replica`` to restore from, and the ``fault``:

    * ``altered``, ``missing`` or ``unexpected``. A record with corrupt leading bytes is reported as missing, and the
      preceding record, which now includes its bytes, as altered.
    * ``moved``: the record is intact in all replicas, but bytes inserted or deleted before it have shifted it to
      ``found_offset``.
    * ``undecided``: the correct version cannot be determined. Reported for every replica, with a null ``good_replica``.
    """
    record_sql = "struct(struct(offset, digest) AS version, length, url, sound)"
    cases = _classify_mismatched_records(trees).groupBy("file", "moved", "case")
    cases = cases.agg(
        expr(
            f"map_from_entries(collect_list(struct(replica, {record_sql}))) AS versions"
        )
    )
    cases = cases.withColumn("replicas", lit(list(trees.replicas)))
    votes_sql = "size(filter(replicas, other -> versions[other].version <=> versions[r].version))"
    score_sql = (
        f"({votes_sql} AS votes, coalesce(2 * int(versions[r].sound), 1) AS trust)"
    )
    candidates_sql = f"transform(replicas, (r, n) -> ({score_sql} AS standing, -n AS turn, r AS replica, versions[r] AS record))"
    is_tied_sql = "exists(held, one -> one.standing = best.standing AND NOT one.record.version <=> best.record.version)"
    scored = cases.selectExpr("file", "moved", f"{candidates_sql} AS held").selectExpr(
        "*", "array_max(held) AS best"
    )
    scored = scored.selectExpr(
        "*", f"if({is_tied_sql}, NULL, best) AS good", "inline(held)"
    )
    fault_sql = (
        "CASE WHEN good IS NULL THEN 'undecided' WHEN moved THEN 'moved' WHEN record IS NULL THEN 'missing' "
        "WHEN good.record IS NULL THEN 'unexpected' ELSE 'altered' END"
    )
    return scored.filter(
        "good IS NULL OR NOT record.version <=> good.record.version"
    ).selectExpr(
        "replica",
        "file",
        "coalesce(good.record, record, best.record).version.offset AS offset",
        "coalesce(good.record.length, record.length) AS length",
        "coalesce(good.record.url, record.url) AS url",
        f"{fault_sql} AS fault",
        "lower(hex(good.record.version.digest)) AS expected_digest",
        "lower(hex(record.version.digest)) AS found_digest",
        "good.replica AS good_replica",
        "record.version.offset AS found_offset",
    )


def _classify_mismatched_records(trees: MerkleTrees) -> DataFrame:
    """Return each mismatched leaf with its comparison key (``case``) and its ``moved`` and ``sound`` flags.

    Only records that have not moved are re-read for validation. A moved record is considered valid (``sound``) if the
    rest of its file is.
    """
    records = find_mismatches(trees)[-1].selectExpr(
        "file", "offset", "explode(versions) AS (replica, record)"
    )
    records = records.select("replica", "file", "offset", "record.*")
    occurrence = row_number().over(
        Window.partitionBy("file", "digest", "replica").orderBy("offset")
    )
    replica_count = count("*").over(Window.partitionBy("file", "digest", "turn"))
    records = records.repartition("file", "digest").withColumn("turn", occurrence)
    records = materialize(
        records.withColumn("moved", replica_count == len(trees.replicas))
    )

    join_keys = ["replica", "file"]
    changed = skew_join(
        records.filter("NOT moved"),
        trees.archives.drop("size"),
        join_keys,
        ["offset"],
        "inner",
    )
    is_valid = apply_arrow_kernel(warc.are_sound, "boolean", "path", "offset", "length")
    changed = materialize(changed.withColumn("sound", is_valid))
    corrupt_files = changed.filter("NOT sound").select(*join_keys, "sound").distinct()
    moved = skew_join(
        records.filter("moved"), corrupt_files, join_keys, ["offset"]
    ).fillna(True, "sound")
    comparison_key_sql = (
        "struct(if(moved, digest, NULL), if(moved, turn, offset)) AS case"
    )
    return changed.drop("path").unionByName(moved).selectExpr("*", comparison_key_sql)


def _build_parent_nodes(children: DataFrame, depth: int) -> DataFrame:
    """Build the nodes at ``depth`` by hashing the keys and digests of their children in sorted order."""
    sorted_children = sort_array(
        collect_list(struct(col(TREE_LEVELS[depth]).alias("name"), "digest"))
    )
    lines = transform(
        sorted_children,
        lambda child: concat_ws(" ", F.hex(child["name"]), F.hex(child["digest"])),
    )
    digest = unhex(sha2(concat_ws("\n", lit(_NODE_PREFIX), lines), 256))
    return children.groupBy("replica", *TREE_LEVELS[:depth]).agg(digest.alias("digest"))
