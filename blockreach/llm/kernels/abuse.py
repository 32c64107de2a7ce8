"""Dense feature extraction and batch scoring for abusive text classification."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays
from blockreach.llm.kernels import boosting, words

STEM_LETTERS = 5
STEM_MARK = "-"

_LEXICON_KINDS = ("term", "stem", "either")
_LEXICON_MEASURES = ("density", "total", "strongest", "sure_density", "near_you")
_STYLE_FEATURES = (
    "second_person",
    "capitals",
    "exclamations",
    "questions",
    "symbols",
    "obfuscated",
)
FEATURES = (
    *(f"{kind}_{measure}" for kind in _LEXICON_KINDS for measure in _LEXICON_MEASURES),
    *_STYLE_FEATURES,
    "words",
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your youre yours yourself u ur du dich dir dein deine euch tu toi ton tes vous votre te tú tus usted ustedes"
).split()
# Digits and symbols substituted for similar-looking letters to evade word filters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_MASKED_LETTER = r"\pL[0-9@$*#%!]+\pL"
_SPELLED_OUT = r"^(\pL[._-]){2,}\pL"
_OBFUSCATED = "|".join(
    [_MASKED_LETTER, _SPELLED_OUT, *(letter * 4 for letter in string.ascii_lowercase)]
)
_PROXIMITY_WINDOW_WORDS = 5
_HIGH_CONFIDENCE_WEIGHT = 0.9
_CHUNK_BYTES = 8 << 20


class Lexicon(NamedTuple):
    """Terms and stems (suffixed with ``STEM_MARK``), each with the probability that it is abusive."""

    entries: list[str]
    weights: np.ndarray


class ToxicityModel(NamedTuple):
    """The lexicon, tree ensemble and calibration curve required for scoring."""

    lexicon: Lexicon
    forest: boosting.Forest
    calibration: boosting.Calibration


def term_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode ``text`` into one row per token, with its ``term`` and a hash of the adjacent terms as ``context``."""
    for batch in batches:
        for chunk in words.iter_chunks(batch["text"]):
            vocabulary, token_ids, counts = words.split(batch["text"][chunk])
            terms = _normalize_terms(vocabulary)
            text_idx, position = arrays.spans(counts)
            hashes = words.hash_values(terms)[token_ids]
            prev_hash = np.roll(hashes, 1) * (position > 0)
            next_hash = np.roll(hashes, -1) * (position < counts[text_idx] - 1)
            occurrences = (
                batch[chunk]
                .drop_columns("text")
                .take(text_idx)
                .append_column("term", terms.take(token_ids))
            )
            yield occurrences.append_column(
                "context",
                pa.array((arrays.splitmix64(prev_hash) + next_hash).astype(np.int32)),
            )


def features_by_fold(
    texts: pa.Array, folds: pa.Array, lexicons: list[Lexicon]
) -> pa.Array:
    """Extract each text's features using the lexicon for its fold."""
    feature_matrix = np.zeros((len(texts), len(FEATURES)))
    for fold in np.unique(folds):
        row_idx = np.flatnonzero(folds.to_numpy() == fold)
        feature_matrix[row_idx] = features(texts.take(row_idx), lexicons[fold])
    return arrays.nest(
        pa.array(feature_matrix.ravel()), np.full(len(feature_matrix), len(FEATURES))
    )


def score(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    """Return the calibrated probability that each text is toxic."""
    return pa.array(
        np.interp(
            boosting.predict_margins(model.forest, features(texts, model.lexicon)),
            *model.calibration,
        )
    )


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    return np.vstack(
        [
            _extract_chunk_features(texts[chunk], lexicon)
            for chunk in words.iter_chunks(texts, _CHUNK_BYTES)
        ]
    )


def _extract_chunk_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    vocabulary, token_ids, counts = words.split(texts)
    terms = _normalize_terms(vocabulary)
    text_idx = arrays.parent_indices(counts)
    lengths = np.maximum(counts, 1)
    style_flags = _compute_style_flags(vocabulary, terms)
    columns = {
        name: np.bincount(text_idx[flags[token_ids]], minlength=len(lengths)) / lengths
        for name, flags in style_flags.items()
    }
    columns["words"] = counts

    near_second_person = _is_near_marked_word(
        np.flatnonzero(style_flags["second_person"][token_ids]), text_idx
    )
    for kind, weights in _lookup_weights(terms, lexicon).items():
        hits = np.flatnonzero((weights > 0)[token_ids])
        hit_weights = weights[token_ids[hits]]
        hit_rows = text_idx[hits]
        columns[f"{kind}_total"] = np.bincount(hit_rows, hit_weights, len(lengths))
        columns[f"{kind}_density"] = columns[f"{kind}_total"] / lengths
        columns[f"{kind}_sure_density"] = (
            np.bincount(hit_rows, hit_weights >= _HIGH_CONFIDENCE_WEIGHT, len(lengths))
            / lengths
        )
        columns[f"{kind}_near_you"] = (
            np.bincount(hit_rows, hit_weights * near_second_person[hits], len(lengths))
            / lengths
        )
        columns[f"{kind}_strongest"] = np.zeros(len(lengths))
        np.maximum.at(columns[f"{kind}_strongest"], hit_rows, hit_weights)
    return np.column_stack([columns[name] for name in FEATURES])


def _normalize_terms(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words, decode leetspeak and strip non-letters, so ``1D10T!`` becomes ``idiot``."""
    trimmed = pc.utf8_lower(pc.ascii_rtrim(vocabulary, string.punctuation))
    decoded = np.frombuffer(_LEETSPEAK_TABLE, np.uint8)[words.flat_bytes(trimmed)]
    letters = pc.replace_substring_regex(
        arrays.binary(decoded, words.byte_lengths(trimmed)).cast(pa.string()),
        r"[^\pL\pM]+",
        "",
    )
    return pc.if_else(pc.match_substring_regex(trimmed, r"\pL"), letters, "")


def _compute_style_flags(
    vocabulary: pa.Array, terms: pa.Array
) -> dict[str, np.ndarray]:
    flags = {
        "second_person": pc.is_in(terms, value_set=pa.array(_SECOND_PERSON)),
        "capitals": pc.and_(
            pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(terms), 1)
        ),
        "exclamations": pc.match_substring(vocabulary, "!"),
        "questions": pc.match_substring(vocabulary, "?"),
        "symbols": pc.match_substring_regex(vocabulary, "[#$%&*@]"),
        "obfuscated": pc.match_substring_regex(
            vocabulary, _OBFUSCATED, ignore_case=True
        ),
    }
    return {name: flag.to_numpy(zero_copy_only=False) for name, flag in flags.items()}


def _lookup_weights(terms: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    entries = pa.array(lexicon.entries, pa.string())
    weights = np.append(lexicon.weights, 0.0)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, STEM_LETTERS), STEM_MARK, ""
    )
    term_weights = weights[words.places(terms, entries)]
    stem_weights = weights[words.places(stems, entries)]
    return {
        "term": term_weights,
        "stem": stem_weights,
        "either": np.maximum(term_weights, stem_weights),
    }


def _is_near_marked_word(positions: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens within the proximity window of any of ``positions`` in the same text."""
    windows = (
        positions[:, None]
        + np.arange(-_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1)
    ).clip(0, len(text_idx) - 1)
    is_near = np.zeros(len(text_idx), bool)
    is_near[windows[text_idx[windows] == text_idx[positions, None]]] = True
    return is_near
