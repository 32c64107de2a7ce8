"""The fixity audit locates each type of corruption and skips matching subtrees. All test data is synthetic."""

import gzip
import hashlib
import itertools
import random
from collections import Counter

import pytest

from blockreach.llm import fixity
from tests.llm.corpora import sort_rows

REPLICAS = ("a", "b", "c")


def record(record_id, size):
    body = random.Random(record_id).randbytes(size)
    header = f"WARC/1.1\r\nWARC-Target-URI: https://example.org/{record_id}\r\nContent-Length: {size}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def flipped(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def offsets(records):
    return [0, *itertools.accumulate(map(len, records))]


UNCOMPRESSED_RECORDS = [
    record(n, 2_500_000 if n == 7 else n * 97 % 9_000) for n in range(200)
]
GZIPPED_RECORDS = [gzip.compress(data, mtime=0) for data in UNCOMPRESSED_RECORDS]
INTACT_FILES = {
    "x/plain.warc": UNCOMPRESSED_RECORDS,
    "x/zipped.warc.gz": GZIPPED_RECORDS,
    "sound.warc": UNCOMPRESSED_RECORDS[:50],
    "twice.warc": UNCOMPRESSED_RECORDS[:1] * 2,
}


def listing(spark, root, contents):
    for replica, archives in contents.items():
        (root / replica / "x").mkdir(parents=True)
        for name, records in archives.items():
            (root / replica / name).write_bytes(b"".join(records))
    return fixity.list_archives(
        spark, {replica: str(root / replica) for replica in contents}
    )


@pytest.fixture(scope="module")
def trees(spark, tmp_path_factory):
    contents = {
        replica: {name: list(records) for name, records in INTACT_FILES.items()}
        for replica in REPLICAS
    }
    contents["a"]["x/plain.warc"][7] = flipped(UNCOMPRESSED_RECORDS[7], 2_400_000)
    contents["a"]["x/zipped.warc.gz"][90] = flipped(GZIPPED_RECORDS[90], 0)
    contents["b"]["x/zipped.warc.gz"][0] = flipped(
        GZIPPED_RECORDS[0], len(GZIPPED_RECORDS[0]) - 6
    )
    contents["b"]["x/plain.warc"].pop()
    contents["c"]["x/plain.warc"].append(UNCOMPRESSED_RECORDS[3])
    del contents["c"]["twice.warc"]
    archives = listing(spark, tmp_path_factory.mktemp("with space"), contents)
    invalid_df = spark.createDataFrame(
        [(None,) * 4, ("a", "sound.warc", None, 1)], archives.schema.simpleString()
    )
    archives = (
        archives.union(archives)
        .union(invalid_df)
        .selectExpr("*", "'extra' AS low", "'extra' AS digest")
    )
    return fixity.build_merkle_trees(archives, REPLICAS, stretch_bytes=300_000)


def test_leaves_match_records_regardless_of_file_splits(trees):
    actual = (
        trees.levels[-1]
        .filter("replica = 'c'")
        .select("file", "offset", "url", "digest")
        .collect()
    )
    for name, records in (
        ("sound.warc", UNCOMPRESSED_RECORDS[:50]),
        ("x/zipped.warc.gz", GZIPPED_RECORDS),
    ):
        digests = [hashlib.sha256(b"\0" + data).digest() for data in records]
        leaves = enumerate(zip(offsets(records), digests))
        expected = [
            (name, offset, f"https://example.org/{n}", digest)
            for n, (offset, digest) in leaves
        ]
        assert sorted(tuple(row) for row in actual if row.file == name) == expected


def test_roots_match_reference_merkle_tree(trees):
    def compute_digest(leaves, depth):
        if depth == len(fixity.TREE_LEVELS):
            return leaves[0].digest
        lines = ["\x01"]
        for key, child_leaves in itertools.groupby(leaves, lambda leaf: leaf[depth]):
            hex_key = key.encode().hex() if isinstance(key, str) else f"{key:x}"
            lines.append(
                f"{hex_key} {compute_digest(list(child_leaves), depth + 1).hex()}".upper()
            )
        return hashlib.sha256("\n".join(lines).encode()).digest()

    leaves = sorted(
        trees.levels[-1].select(*fixity.TREE_LEVELS, "replica", "digest").collect()
    )
    roots = {
        replica: compute_digest([leaf for leaf in leaves if leaf.replica == replica], 0)
        for replica in REPLICAS
    }
    assert dict(trees.levels[0].select("replica", "digest").collect()) == roots

    replica_counts = Counter((leaf.file, leaf.offset, leaf.digest) for leaf in leaves)
    expected_mismatches = {
        (file, offset)
        for (file, offset, _), count in replica_counts.items()
        if count < len(REPLICAS)
    }
    assert (
        set(fixity.find_mismatches(trees)[-1].select("file", "offset").collect())
        == expected_mismatches
    )


def test_locates_each_corruption_type_in_its_replica(trees):
    plain_offsets = offsets(UNCOMPRESSED_RECORDS)
    gzip_offsets = offsets(GZIPPED_RECORDS)
    expected = [
        ("a", "x/plain.warc", plain_offsets[7], "altered", "b"),
        ("a", "x/zipped.warc.gz", gzip_offsets[89], "altered", "b"),
        ("a", "x/zipped.warc.gz", gzip_offsets[90], "missing", "b"),
        ("b", "x/zipped.warc.gz", 0, "altered", "a"),
        ("b", "x/plain.warc", plain_offsets[199], "missing", "a"),
        ("c", "x/plain.warc", plain_offsets[200], "unexpected", "a"),
        ("c", "twice.warc", 0, "missing", "a"),
        ("c", "twice.warc", plain_offsets[1], "missing", "a"),
    ]
    actual = (
        fixity.locate_corruption(trees)
        .select("replica", "file", "offset", "fault", "good_replica")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_skips_matching_subtrees(trees):
    # These leaves now differ between replicas, but their ancestors' digests were computed before the change.
    tampered = trees.levels[-1].filter("file != 'sound.warc' OR replica != 'b'")
    files, *lower_levels = fixity.find_mismatches(
        trees._replace(levels=[*trees.levels[:-1], tampered])
    )[2:]
    assert files.count() == 3 and all(
        level.filter("file = 'sound.warc'").isEmpty() for level in lower_levels
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ({}, {}, []),
        (INTACT_FILES, INTACT_FILES, []),
        ({"one.warc": UNCOMPRESSED_RECORDS[:1]}, {}, [("b", "missing")]),
    ],
    ids=["empty", "equal", "a sound record beats an absent one"],
)
def test_compares_two_replicas(spark, tmp_path, first, second, expected):
    trees = fixity.build_merkle_trees(
        listing(spark, tmp_path, {"a": first, "b": second}), ["a", "b"]
    )
    assert (
        fixity.locate_corruption(trees).select("replica", "fault").collect() == expected
    )


def test_record_integrity_checks_break_ties_between_two_replicas(spark, tmp_path):
    body = b"signed content"
    header = f"WARC/1.1\r\nWARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Length: {len(body)}"
    checksummed = b"\r\n\r\n".join([header.encode(), body, b""])
    intact = {
        "first.warc.gz": GZIPPED_RECORDS[:3],
        "second.warc": [checksummed],
        "shifted.warc": UNCOMPRESSED_RECORDS[8:13],
    }
    intact["bare.warc"] = UNCOMPRESSED_RECORDS[9:10]
    replica_a = intact | {
        "first.warc.gz": [
            GZIPPED_RECORDS[0],
            flipped(GZIPPED_RECORDS[1], len(GZIPPED_RECORDS[1]) - 6),
            GZIPPED_RECORDS[2],
        ]
    }
    replica_a["shifted.warc"] = [
        UNCOMPRESSED_RECORDS[8],
        UNCOMPRESSED_RECORDS[9][:500] + b"!" + UNCOMPRESSED_RECORDS[9][500:],
        *UNCOMPRESSED_RECORDS[10:13],
    ]
    replica_b = intact | {
        "second.warc": [flipped(checksummed, len(checksummed) - 6)],
        "bare.warc": [flipped(UNCOMPRESSED_RECORDS[9], 500)],
    }
    trees = fixity.build_merkle_trees(
        listing(spark, tmp_path, {"a": replica_a, "b": replica_b}), ["a", "b"]
    )
    original_offsets = offsets(UNCOMPRESSED_RECORDS[8:13])
    actual = fixity.locate_corruption(trees).select(
        "replica", "file", "offset", "fault", "good_replica"
    )
    assert sort_rows(actual.collect()) == sort_rows(
        [
            ("a", "first.warc.gz", len(GZIPPED_RECORDS[0]), "altered", "b"),
            ("b", "second.warc", 0, "altered", "a"),
            ("a", "shifted.warc", original_offsets[1], "altered", "b"),
            *[
                ("a", "shifted.warc", offset, "moved", "b")
                for offset in original_offsets[2:-1]
            ],
            *[(replica, "bare.warc", 0, "undecided", None) for replica in "ab"],
        ]
    )
