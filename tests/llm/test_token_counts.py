"""Tests that token counts match the Unigram model from the tokenizers library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from blockreach.llm import queries, token_counts
from blockreach.llm.kernels.viterbi import count_pieces
from tests.llm.corpora import documents, make_edge_case_rows, sort_rows, generate_text

RESERVED_TOKENS = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]


def reference_token_counts(scores, byte_fallback, texts):
    tokenizer = Tokenizer(models.Unigram(list(scores.items()), 0, byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(tokenizer.encode(text or "").ids) for text in texts]


@pytest.fixture(scope="module")
def model():
    return token_counts.read_unigram_model(
        queries.get_tokenizer_path(queries.PIECE_VOCABULARY)
    )


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        max_size=25,
    ),
    st.lists(st.text("ab ▁é漢\n", max_size=30), max_size=5),
    st.booleans(),
)
def test_tie_breaking_and_unknown_characters_match_reference(
    piece_scores, texts, byte_fallback
):
    scores = dict.fromkeys(RESERVED_TOKENS, 0.0) | piece_scores
    actual = count_pieces(
        pa.array(texts, pa.string()),
        token_counts.build_unigram_model(scores, byte_fallback, RESERVED_TOKENS),
    )
    assert actual.to_pylist() == reference_token_counts(scores, byte_fallback, texts)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"▁": -1, "a": -1, "bc": -1, "▁ab": -2, "c": -1}
    assert count_pieces(
        pa.array(["abc"]), token_counts.build_unigram_model(scores, False)
    ).to_pylist() == [3]


def test_pretrained_vocabulary_matches_reference_on_edge_cases(spark, model):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, n, lang))
        for n in range(20)
        for lang in ("aa", "bb", "cc")
    ] + make_edge_case_rows()
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_VOCABULARY)
    )
    scores = {
        processor.id_to_piece(n): processor.get_score(n)
        for n in range(processor.get_piece_size())
    }
    expected = zip(
        (row[0] for row in rows),
        reference_token_counts(scores, True, [row[1] for row in rows]),
    )
    assert sort_rows(
        token_counts.count_tokens(documents(spark, rows), model).collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_counts(spark, model):
    assert token_counts.count_tokens(documents(spark, []), model).collect() == []
