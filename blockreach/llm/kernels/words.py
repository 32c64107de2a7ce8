"""Dictionary-encode the words in batches of texts, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blockreach.kernels import arrays

_CHUNK_BYTES = 4 << 20


class TokenizedBatch(NamedTuple):
    """A batch's vocabulary, the vocabulary index of each word occurrence, and the word count of each text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes. Kernels never receive null texts."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flat_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each about ``chunk_bytes`` in size, to keep temporary arrays small."""
    return arrays.bounded_slices(byte_lengths(texts), chunk_bytes)


def split(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    vocabulary, ids, counts = dictionary_encode(pc.ascii_split_whitespace(texts))
    empty_indices = np.flatnonzero(ids == vocabulary.index("").as_py())
    text_indices = np.searchsorted(np.cumsum(counts), empty_indices, side="right")
    return TokenizedBatch(
        vocabulary,
        np.delete(ids, empty_indices),
        counts - np.bincount(text_indices, minlength=len(counts)),
    )


def dictionary_encode(word_lists: pa.Array) -> TokenizedBatch:
    """Dictionary-encode lists of words into a ``TokenizedBatch``."""
    flat_words, counts = arrays.unnest(word_lists)
    encoded = flat_words.dictionary_encode()
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), counts)


def places(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set.cast(values.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value that is deterministic across tasks."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)
