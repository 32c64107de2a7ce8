"""Build suffix automata and use them to greedily parse texts into the longest matching phrases."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays
from blockreach.llm.kernels import words

UNDETERMINED = "und"

_CHUNK_BYTES = 16 << 20
# Texts are split into segments of this many bytes and parsed in lockstep, then counts are corrected at the boundaries.
_SEGMENT_BYTES = 2048
_NUM_LITERALS = 256
_LITERAL_BITS = 8.0
_LETTERS_ONLY = np.frombuffer(
    re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256))), np.uint8
)


class LanguageReference(NamedTuple):
    """A language, the ``size`` of its sample text, and its automaton's ``edges`` as (state, byte, next state)."""

    lang: str
    size: int
    edges: bytes


def build_automata(samples: pa.Array) -> pa.Array:
    """Return the normalised ``size`` of each sample text and the ``edges`` of its suffix automaton."""
    normalised = arrays.binary(*_normalise_texts(samples)).to_pylist()
    struct_type = pa.struct([("size", pa.int64()), ("edges", pa.binary())])
    return pa.array(
        [(len(text), _build_suffix_automaton(text).tobytes()) for text in normalised],
        struct_type,
    )


def identify(texts: pa.Array, references: list[LanguageReference]) -> pa.Array:
    """Predict each text's language (``lang_pred``) as the one that encodes it in the fewest bits.

    ``score`` is the fraction of bits saved over the second-best language. ``cost`` is the predicted language's bits
    per byte, excluding the first phrase, which is a fixed overhead for even the shortest text.
    """
    labels = np.array(
        [*(reference.lang for reference in references), UNDETERMINED], object
    )
    best_idx = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    cost = np.full(len(texts), _LITERAL_BITS)
    if references:
        chunk_bits = [
            _bits_per_byte(texts[chunk], references)
            for chunk in words.iter_chunks(texts, _CHUNK_BYTES)
        ]
        bits, bits_excluding_first = np.concatenate(chunk_bits, axis=2)
        sorted_bits = np.sort(bits, axis=0)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx[has_letters] = bits.argmin(axis=0)[has_letters]
        score[has_letters] = 1 - sorted_bits[0, has_letters] / sorted_bits[
            1:, has_letters
        ].min(axis=0, initial=_LITERAL_BITS)
        cost[has_letters] = bits_excluding_first[best_idx[has_letters], has_letters]
    fields = {
        "lang_pred": pa.array(labels[best_idx], pa.string()),
        "score": score.clip(0),
        "cost": cost,
    }
    return pa.StructArray.from_arrays(fields.values(), fields)


def count_phrases(
    data: np.ndarray, sizes: np.ndarray, references: list[LanguageReference]
) -> np.ndarray:
    """Count the phrases in each text's greedy parse against each reference. ``sizes`` holds the text lengths."""
    text_idx, segment_idx = arrays.spans(-(-sizes // _SEGMENT_BYTES))
    starts = arrays.starts(sizes)[text_idx] + segment_idx * _SEGMENT_BYTES
    lengths = np.minimum(sizes[text_idx] - segment_idx * _SEGMENT_BYTES, _SEGMENT_BYTES)
    longest_first = np.argsort(-lengths, kind="stable")
    sorted_starts = starts[longest_first]
    inverse_order = np.argsort(longest_first)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    columns = [
        data[step:][sorted_starts[:num_active]]
        for step, num_active in enumerate(active_counts)
    ]
    continuations = [
        (n, memoryview(data[starts[n] : starts[n] + lengths[n]]))
        for n in np.flatnonzero(segment_idx).tolist()
    ]

    counts = []
    for reference in references:
        codes, transitions, width = _build_transition_table(reference)
        states = np.zeros(len(starts), np.int32)
        phrase_counts = np.zeros(len(starts), np.int16)
        for column in columns:
            active_states = states[: len(column)]
            active_states[:] = transitions.take(active_states + codes.take(column))
            phrase_counts[: len(column)] += active_states < width * width
        phrase_counts = phrase_counts[inverse_order]
        phrase_counts[segment_idx > 0] += _boundary_corrections(
            continuations,
            states[inverse_order].tolist(),
            codes.tolist(),
            transitions,
            width,
        )
        counts.append(np.bincount(text_idx, phrase_counts, len(sizes)))
    return np.array(counts)


def _boundary_corrections(
    continuations: list[tuple[int, memoryview]],
    end_states: list[int],
    codes: list[int],
    table: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the change in each continuation segment's phrase count when parsed from the previous segment's end state.

    That parse runs alongside the one from the start state until they converge, which usually takes a few phrases.
    """
    transitions = memoryview(table)
    deltas = []
    phrase_start_limit = width * width
    for segment_idx, content in continuations:
        actual_state = end_states[segment_idx - 1]
        assumed_state = 0
        delta = 0
        for byte in content:
            actual_state = transitions[actual_state + codes[byte]]
            assumed_state = transitions[assumed_state + codes[byte]]
            if actual_state == assumed_state:
                break
            delta += (actual_state < phrase_start_limit) - (
                assumed_state < phrase_start_limit
            )
        else:
            end_states[segment_idx] = actual_state
        deltas.append(delta)
    return np.array(deltas, np.int16)


def _bits_per_byte(texts: pa.Array, references: list[LanguageReference]) -> np.ndarray:
    """Return the bits per byte for each reference and text, both including and excluding the first phrase.

    Each phrase is costed as a pointer into the sample or a literal byte, which compensates for unequal sample sizes.
    """
    data, sizes = _normalise_texts(texts)
    phrase_counts = count_phrases(data, sizes, references)
    phrase_bits = np.log2(
        [[reference.size + _NUM_LITERALS] for reference in references]
    )
    return (
        np.stack([phrase_counts, phrase_counts - 1])
        * phrase_bits
        / np.maximum(sizes, 1)
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and sizes."""
    lowered = pc.utf8_lower(texts)
    data = _LETTERS_ONLY[words.flat_bytes(lowered)]
    sizes = words.byte_lengths(lowered)
    is_extra_space = data == ord(" ")
    is_extra_space[1:] &= data[:-1] == ord(" ")
    is_extra_space[arrays.starts(sizes)[sizes > 0]] = False
    return data[~is_extra_space], sizes - np.diff(
        np.searchsorted(np.flatnonzero(is_extra_space), np.cumsum(sizes)), prepend=0
    )


def _build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton, which matches every substring from state 0 (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        np.int32,
    )


def _build_transition_table(
    reference: LanguageReference,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a code for each byte, a flat table mapping row offset plus code to the next row offset, and its width.

    A missing edge starts a new phrase. The first ``width`` rows represent the start of a phrase with each code, so the
    parser can count phrases without branching. Code 0 covers all bytes that do not occur in the sample.
    """
    state, byte, target = np.frombuffer(reference.edges, np.int32).reshape(-1, 3).T
    is_start_edge = state == 0
    width = int(is_start_edge.sum()) + 1
    codes = np.zeros(_NUM_LITERALS, np.int32)
    codes[byte[is_start_edge]] = np.arange(1, width)
    transitions = np.tile(
        np.arange(width, dtype=np.int32) * width, (width + target.max(initial=0) + 1, 1)
    )
    transitions[width + state, codes[byte]] = (width + target) * width
    transitions[1:width] = transitions[width + target[is_start_edge]]
    return codes, transitions.ravel(), width
