"""Count the pieces in each word's best unigram segmentation using Viterbi, without storing the segmentation."""

from __future__ import annotations

import math
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays
from blockreach.llm.kernels import words

SPACE_MARK = "▁"

_CHUNK_BYTES = 16 << 20


class UnigramModel(NamedTuple):
    """The ``scores`` of the pieces that can match text, and the settings for out-of-vocabulary characters."""

    scores: dict[str, float]
    unknown_score: float
    byte_fallback: bool


def count_pieces(texts: pa.Array, model: UnigramModel) -> pa.Array:
    """Count the tokens in each text. A new word begins at every space and at the start of the text."""
    return pa.array(
        np.concatenate(
            [
                _count_chunk(texts[chunk], model)
                for chunk in words.iter_chunks(texts, _CHUNK_BYTES)
            ]
        )
    )


def _count_chunk(texts: pa.Array, model: UnigramModel) -> np.ndarray:
    vocabulary, ids, word_counts = words.dictionary_encode(
        pc.split_pattern(pc.replace_substring(texts, SPACE_MARK, " "), " ")
    )
    distinct_words = vocabulary.to_numpy(zero_copy_only=False)
    matcher = _build_matcher(model, {SPACE_MARK, *"".join(distinct_words)})
    token_counts = np.array(
        [_count_viterbi_tokens(SPACE_MARK + word, matcher) for word in distinct_words],
        np.int64,
    )[ids]
    # Splitting produces an empty first word when a text is empty or begins with a space.
    text_starts = arrays.starts(word_counts)
    token_counts[text_starts[words.byte_lengths(vocabulary)[ids[text_starts]] == 0]] = 0
    return arrays.segment_sums(token_counts, word_counts)


def _build_matcher(model: UnigramModel, characters: set[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton over all pieces and unknown characters.

    Each match carries its length, score, token count, and whether it merges with adjacent unknown characters.
    """
    matcher = ahocorasick.Automaton()
    for piece, score in model.scores.items():
        matcher.add_word(piece, (len(piece), score, 1, False))
    for unknown in characters - model.scores.keys():
        n_tokens = len(unknown.encode()) if model.byte_fallback else 1
        matcher.add_word(
            unknown, (1, model.unknown_score, n_tokens, not model.byte_fallback)
        )
    matcher.make_automaton()
    return matcher


def _count_viterbi_tokens(word: str, matcher: ahocorasick.Automaton) -> int:
    """Count the tokens in a word's highest-scoring segmentation.

    Matches with the same end position arrive longest first, so the strict comparison resolves ties to the longest piece.
    """
    best_scores = [0.0] + [-math.inf] * len(word)
    counts = [0] * len(best_scores)
    ends_unknown = [False] * len(best_scores)
    for last_index, (length, score, n_tokens, mergeable) in matcher.iter(word):
        end = last_index + 1
        start = end - length
        path_score = best_scores[start] + score
        if path_score > best_scores[end]:
            best_scores[end] = path_score
            counts[end] = (
                counts[start]
                if mergeable and ends_unknown[start]
                else counts[start] + n_tokens
            )
            ends_unknown[end] = mergeable
    return counts[-1]
