"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), with random-access decoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# A rule takes about as much storage as four symbols and saves one symbol per use.
MIN_USES = 5

_INITIAL_BATCH_SIZE = 384
_SLOTS_PER_PAIR = 16


class Grammar(NamedTuple):
    """Symbol ``first_rule + n`` expands to the pair ``rules[n]`` (``lengths[n]`` ids); lower symbols are token ids."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Replace the most frequent pairs with new symbols until no pair is frequent enough to justify a rule.

    To keep the number of passes low, each replaces a batch of pairs twice as large as the current rule count. A new
    pair is never more frequent than the pair previously at its position, so positions with rare pairs are pruned
    permanently and each pass scans less data than the last.
    """
    first_rule = int(ids.max(initial=0)) + 1
    sequence = ids.astype(np.uint32)
    keep_mask = np.ones(len(ids), bool)
    rules = np.zeros((0, 2), np.uint32)
    lengths = np.ones(first_rule, np.uint32)
    left_idx = np.arange(len(ids))[:-1]
    right_idx = np.arange(1, len(ids))
    while True:
        keys = sequence.take(left_idx).astype(
            np.uint32 if len(lengths) < 1 << 16 else np.uint64, copy=False
        )
        keys = keys * len(lengths) + sequence.take(right_idx)
        overlaps_next = np.append(right_idx[:-1] == left_idx[1:], False)
        is_candidate, positions, rule_ids = _find_frequent_pairs(
            keys, overlaps_next, max(2 * len(rules), _INITIAL_BATCH_SIZE)
        )
        if not len(positions):
            return Grammar(first_rule, rules, lengths[first_rule:], sequence[keep_mask])
        position_by_rule = np.empty(rule_ids.max() + 1, np.int64)
        position_by_rule[rule_ids] = positions
        new_rules = np.column_stack(
            [
                sequence[left_idx[position_by_rule]],
                sequence[right_idx[position_by_rule]],
            ]
        )
        sequence[left_idx.take(positions)], keep_mask[right_idx.take(positions)] = (
            len(lengths) + rule_ids,
            False,
        )
        rules = np.vstack([rules, new_rules])
        lengths = np.append(lengths, lengths[new_rules].sum(1, np.uint32))

        overlapping = positions[overlaps_next.take(positions)]
        left_idx[overlapping + 1], is_candidate[positions] = (
            left_idx.take(overlapping),
            False,
        )
        remaining = np.flatnonzero(is_candidate)
        left_idx = left_idx.take(remaining)
        right_idx = right_idx.take(remaining)


def expand(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """Decode the token ids in ``[start, stop)``, using the rule lengths to expand only the symbols in that range."""
    lengths = np.append(np.ones(grammar.first_rule, np.int64), grammar.lengths)
    left_children, right_children = np.pad(
        grammar.rules.astype(np.int64), ((grammar.first_rule, 0), (0, 0))
    ).T.copy()
    bounds = np.append(0, np.cumsum(lengths[grammar.sequence]))
    first = np.searchsorted(bounds, start, side="right") - 1
    last = np.searchsorted(bounds, stop)
    symbols = grammar.sequence[first:last].astype(np.int64)
    offsets = bounds[first:last] - bounds[first]
    ids = np.empty(bounds[last] - bounds[first], np.uint32)
    while len(symbols):
        ids[offsets] = symbols
        nonterminal_idx = np.flatnonzero(symbols >= grammar.first_rule)
        symbols = symbols[nonterminal_idx]
        offsets = offsets[nonterminal_idx]
        left = left_children[symbols]
        symbols = np.concatenate([left, right_children[symbols]])
        offsets = np.concatenate([offsets, offsets + lengths[left]])
    return ids[start - bounds[first] : stop - bounds[first]]


def _find_frequent_pairs(
    keys: np.ndarray, overlaps_next: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select up to ``limit`` of the most frequent pairs for replacement.

    Returns a mask of positions that may hold a frequent pair, the positions to replace in this pass, and the new rule
    id for each replacement. ``overlaps_next`` marks pairs that share a symbol with the next pair.
    """
    # In a run of identical symbols, only every other pair can be replaced.
    skipped = _take_alternate_in_runs(
        np.flatnonzero((keys[1:] == keys[:-1]) & overlaps_next[: len(keys) - 1]) + 1
    )
    pairs, counts = np.unique(keys, return_counts=True)
    counts -= np.bincount(np.searchsorted(pairs, keys[skipped]), minlength=len(pairs))
    frequent = np.flatnonzero(counts >= MIN_USES)
    pairs = pairs[frequent[np.argsort(-counts[frequent], kind="stable")]]

    # On a hash collision, the most frequent pair is replaced now and the others are deferred to a later pass.
    bits = (_SLOTS_PER_PAIR * len(pairs) // 2 + 1).bit_length()
    limit = min(limit, len(pairs))
    rank_by_slot = np.full(1 << bits, len(pairs), np.min_scalar_type(len(pairs)))
    np.minimum.at(
        rank_by_slot,
        _slots(pairs, bits),
        np.arange(len(pairs), dtype=rank_by_slot.dtype),
    )
    ranks = rank_by_slot.take(_slots(keys, bits))
    positions = np.flatnonzero(ranks < limit)
    positions = positions[pairs.take(ranks.take(positions)) == keys.take(positions)]

    # When two pairs overlap, keep the more frequent one, unless another overlap has already eliminated it.
    match_ranks = ranks.take(positions).astype(np.int64)
    overlap = (np.diff(positions) == 1) & overlaps_next.take(positions[:-1])
    is_ascending = match_ranks[1:] >= match_ranks[:-1]
    match_ranks[_take_alternate_in_runs(np.flatnonzero(overlap & is_ascending) + 1)] = (
        limit
    )
    match_ranks[
        -_take_alternate_in_runs(-np.flatnonzero(overlap & ~is_ascending)[::-1])
    ] = limit
    has_min_uses = np.append(
        np.bincount(match_ranks, minlength=limit)[:limit] >= MIN_USES, False
    )
    selected = np.flatnonzero(has_min_uses.take(match_ranks))
    return (
        ranks < len(pairs),
        positions.take(selected),
        (np.cumsum(has_min_uses) - 1).take(match_ranks.take(selected)),
    )


def _take_alternate_in_runs(values: np.ndarray) -> np.ndarray:
    """Return every other value in each run of consecutive integers, starting with the first."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = np.diff(values) > 1
    positions = np.arange(len(values))
    return values[
        (positions - np.maximum.accumulate(positions * is_run_start)) & 1 == 0
    ]


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    width = 8 * keys.itemsize
    return (
        keys * keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - width)) >> (width - bits)
    ).astype(np.int64)
