"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a word, and a Viterbi pass tracks only the best score and its
piece count. Each task does this once per distinct word in a batch. Counting requires no shuffle.

The counts match the ``tokenizers`` library's ``Unigram`` model with a ``Metaspace`` pre-tokenizer: scores are summed
left to right as doubles, ties go to the longer last piece, and out-of-vocabulary characters either fall back to bytes
or are fused into one unknown token per run. Special and byte pieces such as ``<s>`` never match text.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.llm.documents import repartition_if_small, sanitized_text
from blockreach.llm.kernels.viterbi import UnigramModel, count_pieces

# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def build_unigram_model(
    scores: Mapping[str, float], byte_fallback: bool, reserved: Collection[str] = ()
) -> UnigramModel:
    """Build a unigram model from piece scores. ``reserved`` lists the special and byte pieces, which never match."""
    normal_scores = {
        piece: float(score)
        for piece, score in scores.items()
        if piece and piece not in reserved
    }
    return UnigramModel(
        normal_scores,
        min(scores.values(), default=0.0) - _UNKNOWN_PENALTY,
        byte_fallback,
    )


def read_unigram_model(path: str) -> UnigramModel:
    """Load a unigram model from the pieces and scores in a SentencePiece model file.

    A BPE model is also read as a unigram vocabulary. Token counts then reflect the highest-scoring segmentation, which
    may differ from the one its merges would produce.
    """
    sp = SentencePieceProcessor(model_file=path)
    ids = range(sp.get_piece_size())
    reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
    reserved = {
        sp.id_to_piece(i) for i in ids if any(check(i) for check in reserved_checks)
    }
    return build_unigram_model(
        {sp.id_to_piece(i): sp.get_score(i) for i in ids},
        any(map(sp.is_byte, ids)),
        reserved,
    )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``. Text is not normalized; null or empty text has zero tokens.

    Duplicate rows are counted individually. Empty input returns no rows.
    """
    token_count = apply_arrow_kernel(
        count_pieces, "bigint", sanitized_text(), model=model
    )
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", token_count.alias("n_tokens")
    )
