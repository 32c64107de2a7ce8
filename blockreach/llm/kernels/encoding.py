"""Encode texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blockreach.kernels import arrays
from blockreach.llm.kernels import words

_BYTES_PER_CALL = 1 << 13
_CACHE_BYTES = 16 << 20


class Encoder:
    """Per-task text encoder. ``by_word`` encodes each distinct word once and caches roughly the first million.

    Many tokenizers that support this also lowercase and split letters from punctuation. For those, ``Word,`` reuses
    the cache entries for ``word`` and ``,``, and alphabetic words go directly to the model, since normalisation and
    pre-tokenization would leave them unchanged.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._model = (
            self._tokenizer.model
            if by_word and _isolates_letters(self._tokenizer)
            else None
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._hashes = np.zeros(0, np.int64)
        self._places = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the token count of each text."""
        if self._by_word:
            vocabulary, word_ids, counts = words.split(texts.cast(pa.string()))
            id_lists = _concat_lists(
                self._encode_words(vocabulary).take(word_ids), counts
            )
        else:
            id_lists = _encode_each(self._through_tokenizer, texts)
        ids, counts = arrays.unnest(id_lists)
        return ids.to_numpy(), counts

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        if self._model is None:
            return self._recalled(vocabulary)
        letters = pc.ascii_lower(pc.ascii_rtrim(vocabulary, string.punctuation))
        is_alpha = pc.ascii_is_alpha(letters)
        punctuation = pc.ascii_ltrim(vocabulary, string.ascii_letters)
        parts = pc.if_else(is_alpha, letters, vocabulary), pc.if_else(
            is_alpha, punctuation, ""
        )
        pieces = pa.concat_arrays(parts).dictionary_encode()
        interleaved_idx = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        return _concat_lists(
            self._recalled(pieces.dictionary).take(interleaved_idx),
            np.full(len(vocabulary), 2),
        )

    def _recalled(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids. Cache hits are found by binary search on the hash, then verified by value."""
        hashes = words.hash_values(vocabulary)
        order = np.argsort(hashes)
        cache_idx = np.zeros(len(hashes), np.int32)
        slots = np.searchsorted(self._hashes, hashes[order])
        is_cached = np.zeros(len(hashes), bool)
        if len(self._words):
            cache_idx[order] = self._places.take(slots, mode="clip")
            is_cached = pc.equal(self._words.take(cache_idx), vocabulary).to_numpy(
                zero_copy_only=False
            )
        misses = order[~is_cached[order]]
        slots = slots[~is_cached[order]]
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode_new(vocabulary.take(misses))])
        if self._words.nbytes < _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, vocabulary.take(misses)]),
                ids,
            )
            self._hashes = np.insert(self._hashes, slots, hashes[misses])
            self._places = np.insert(self._places, slots, cache_idx[misses])
        return ids.take(cache_idx)

    def _encode_new(self, vocabulary: pa.Array) -> pa.Array:
        use_model = pc.ascii_is_alpha(vocabulary).to_numpy(zero_copy_only=False) & (
            self._model is not None
        )
        model_ids = _encode_each(self._through_model, vocabulary.filter(use_model))
        all_ids = pa.concat_arrays(
            [
                model_ids,
                _encode_each(self._through_tokenizer, vocabulary.filter(~use_model)),
            ]
        )
        return all_ids.take(
            np.where(
                use_model, np.cumsum(use_model), len(model_ids) + np.cumsum(~use_model)
            )
            - 1
        )

    def _through_tokenizer(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _through_model(self, alpha_words: list[str]) -> list[list[int]]:
        return [
            [token.id for token in self._model.tokenize(word)] for word in alpha_words
        ]


def _isolates_letters(tokenizer: Tokenizer) -> bool:
    """Return whether runs of ASCII letters reach the model lowercased and split from any trailing punctuation."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probes = (
        tokenizer.normalizer.normalize_str(string.ascii_letters + suffix)
        for suffix in ("", *string.punctuation)
    )
    first_tokens = {
        tokenizer.pre_tokenizer.pre_tokenize_str(probe)[0][0] for probe in probes
    }
    may_miss_added_token = any(
        not text.lstrip(string.ascii_letters).strip(string.punctuation)
        for text in added_tokens
    )
    return first_tokens == {string.ascii_letters.lower()} and not may_miss_added_token


def _encode_each(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.Array:
    ids, sizes = [], []
    for chunk in words.iter_chunks(texts, _BYTES_PER_CALL):
        id_lists = encode(texts[chunk].to_numpy(zero_copy_only=False).tolist())
        ids.append(np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32))
        sizes.extend(map(len, id_lists))
    return arrays.nest(pa.array(np.concatenate(ids)), np.array(sizes, np.int64))


def _concat_lists(lists: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each group of ``counts[i]`` consecutive lists into a single list."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(np.append(0, np.cumsum(counts))), lists.values
    )
