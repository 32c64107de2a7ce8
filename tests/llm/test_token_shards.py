"""Tests that token shards round-trip tokenizer output for both full and range reads."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from blockreach.llm import queries, token_shards
from blockreach.llm.kernels import encoding, grammar, shard_files
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_text

BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenize_rows(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    return [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2])
        for row in rows
    ]


def count_replaceable_pairs(sequence):
    """Count the non-overlapping occurrences of each adjacent symbol pair."""
    pair_counts = Counter(
        pair for pair in itertools.pairwise(sequence) if pair[0] != pair[1]
    )
    for symbol, run in itertools.groupby(sequence):
        pair_counts[symbol, symbol] += len(list(run)) // 2
    return pair_counts


def pack_tokens(tokens):
    return shard_files.pack(shard_files.Shard(pa.array([1]), np.array([0]), tokens))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    return [
        (n, generate_text(rng, n % 90, rng.choice(["aa", "bb", "cc"])))
        for n in rng.sample(range(500), 200)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("with space"))
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    token_shards.write_token_shards(
        documents(spark, corpus),
        output_dir,
        tokenizer_path,
        2,
        by_word=True,
        shard_tokens=3_000,
    )
    return output_dir


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    ).to_str()
    return [encoding.Encoder(tokenizer_json, by_word) for by_word in (False, True)]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=4), st.integers(1, 40)
        )
    ),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(runs, data):
    ids = np.array(
        [token_id for phrase, repeats in runs for token_id in phrase * repeats],
        np.uint32,
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    compressed = grammar.compress(ids)
    assert grammar.expand(compressed, 0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(compressed, start, stop).tolist() == ids[start:stop].tolist()
    assert (
        max(count_replaceable_pairs(compressed.sequence.tolist()).values(), default=0)
        < grammar.MIN_USES
    )


def test_repeats_compress_into_nested_rules():
    compressed = grammar.compress(
        np.tile(np.random.default_rng(0).integers(0, 40_000, 50), 2_000)
    )
    assert len(compressed.sequence) + len(compressed.rules) < 100
    assert len(pack_tokens(compressed)) == 41 + 2 * len(compressed.sequence) + 8 * len(
        compressed.rules
    )


def test_long_repeat_compresses_fully_and_adds_one_bit_to_symbol_width():
    ids = np.tile(np.random.default_rng(1).integers(0, 49_000, 25_000), 40)
    compressed = grammar.compress(ids)
    assert len(compressed.sequence) < 50 and len(pack_tokens(compressed)) < 25_100 * (
        4 + 2 * 17 / 8
    )
    assert (
        grammar.expand(shard_files.unpack(pack_tokens(compressed)).tokens, 0, len(ids))
        == ids
    ).all()


def test_batched_pair_replacement_compresses_comparably_to_sequential():
    sequence = list(generate_text(random.Random(2), 1_500).encode())
    n_rules = 0
    compressed = grammar.compress(np.array(sequence))
    while (most_frequent := count_replaceable_pairs(sequence).most_common(1)[0])[
        1
    ] >= grammar.MIN_USES:
        text = "".join(map(chr, sequence))
        n_rules = n_rules + 1
        sequence = list(
            map(
                ord,
                text.replace("".join(map(chr, most_frequent[0])), chr(256 + n_rules)),
            )
        )
    assert len(compressed.sequence) + 4 * len(compressed.rules) < 1.1 * (
        len(sequence) + 4 * n_rules
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aeASΣİ'sd1.,_! \n\x0b\x1c ́", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    by_text, by_word = (
        [part.tolist() for part in encoder.encode(pa.array(texts, pa.string()))]
        for encoder in encoders
    )
    assert by_text == by_word


def test_shards_store_all_rows_contiguously_in_id_order(spark, corpus, folder):
    actual = token_shards.read_token_shards(spark, folder).sort("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        tokenize_rows(queries.WORD_TOKENIZER, corpus)
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in corpus), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(len(row.ids) for row in actual),
    ][:-1]


def test_range_read_spans_multiple_shards(spark, folder):
    def read_token_ids(*bounds):
        rows = token_shards.read_token_shards(spark, folder, *bounds).collect()
        return [
            token_id
            for row in sorted(rows, key=lambda row: row.start)
            for token_id in row.ids
        ]

    assert read_token_ids(2_345, 19_876) == read_token_ids()[2_345:19_876]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, tmp_path):
    rows = [(2, "a  b\nc"), (1, None)]
    tokenizer_path = queries.get_tokenizer_path(BYTE_TOKENIZER)
    with pytest.raises(ValueError, match="white space"):
        token_shards.write_token_shards(
            documents(spark, rows), str(tmp_path), tokenizer_path, 2, by_word=True
        )
    token_shards.write_token_shards(
        documents(spark, rows), str(tmp_path), tokenizer_path, 2
    )
    actual = (
        token_shards.read_token_shards(spark, str(tmp_path))
        .select("doc_id", "ids")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(tokenize_rows(BYTE_TOKENIZER, rows))
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(
            documents(spark, rows), str(tmp_path), tokenizer_path, 2
        )


def test_reader_ignores_orphan_file_from_failed_task_attempt(
    spark, tmp_path, monkeypatch
):
    def write_and_fail_once(batches, original_write=shard_files.write_file, **kwargs):
        yield from original_write(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    rows = [(1, "kara moni")]
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    monkeypatch.setattr(
        token_shards, "shard_files", SimpleNamespace(write_file=write_and_fail_once)
    )
    token_shards.write_token_shards(
        documents(spark, rows), str(tmp_path), tokenizer_path, 2
    )
    monkeypatch.undo()
    actual = (
        token_shards.read_token_shards(spark, str(tmp_path))
        .select("doc_id", "ids")
        .collect()
    )
    assert len(list(tmp_path.glob("*.rpg"))) == 2 and actual == tokenize_rows(
        queries.WORD_TOKENIZER, rows
    )


def test_unpack_rejects_corrupt_shard():
    data = bytearray(
        shard_files.pack(
            shard_files.Shard(
                pa.array([1]), np.array([3]), grammar.compress(np.arange(3))
            )
        )
    )
    data[-2] ^= 1  # Flip one bit to corrupt the shard.
    with pytest.raises(ValueError, match="damaged"):
        shard_files.unpack(bytes(data))


def test_empty_input_returns_empty_index(spark):
    assert queries.store_tokens(documents(spark, [])).collect() == []
