"""Grammar compression of token-id sequences by pair replacement (Re-Pair).

Pairs of neighbouring ids that occur often are replaced by new symbols, round
after round, so that new symbols can pair up as well. What is left is a shorter
sequence and one rule, a pair of symbols, for every new symbol. Each symbol's
expansion length is known, so any stretch of ids can be decoded on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SLOT_BITS = 16


@dataclass
class Grammar:
    """Symbols below ``n_ids`` are token ids; symbol ``n_ids + k`` stands for the pair ``left[k], right[k]``.

    ``lengths[k]`` counts the ids that rule ``k`` expands to. A rule refers to
    token ids and earlier rules only.
    """

    n_ids: int
    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        sizes = np.ones(len(symbols), np.int64)
        rules = symbols >= self.n_ids
        sizes[rules] = self.lengths[symbols[rules] - self.n_ids]
        return sizes

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        ends = np.cumsum(self.sizes(self.symbols))
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(ends, (start, stop - 1), side="right")
        symbols, before = self.symbols[first : last + 1], int(ends[first - 1]) if first else 0
        at = ends[first : last + 1] - self.sizes(symbols) - before
        ids = np.empty(int(ends[last]) - before, np.uint32)
        while len(symbols):
            plain = symbols < self.n_ids
            ids[at[plain]] = symbols[plain]
            rules, at = symbols[~plain] - self.n_ids, at[~plain]
            left = self.left[rules]
            symbols, at = np.concatenate([left, self.right[rules]]), np.concatenate([at, at + self.sizes(left)])
        return ids[start - before : stop - before]


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]`` for places that are known to exist, which need no check."""
    return values.take(places, mode="clip")


def _pairs(symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The pairs that begin at some places, the first symbol in the upper half."""
    if 2 * len(at) < len(symbols):
        return _at(symbols, at).astype(np.uint64) << np.uint64(32) | _at(symbols, at + 1)
    halves = np.empty((len(symbols) - 1, 2), "<u4")
    halves[:, 0], halves[:, 1] = symbols[1:], symbols[:-1]
    pairs = halves.view("<u8").ravel()
    return pairs if len(at) == len(pairs) else _at(pairs, at)


def _slots(pairs: np.ndarray) -> np.ndarray:
    slots = pairs * np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(64 - _SLOT_BITS)
    return slots.view(np.int64)


def _apart(at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which of the pairs to take so that no two overlap: the more frequent of neighbours, every other one of equals."""
    touch = at[1:] == at[:-1] + 1
    places, heads = np.arange(len(at), dtype=np.int32), np.ones(len(at), dtype=bool)
    heads[1:] = ~touch | (counts[1:] != counts[:-1])
    taken = (places - np.maximum.accumulate(places * heads)) & 1 == 0
    taken[1:] &= ~touch | (counts[1:] >= counts[:-1])
    taken[:-1] &= ~touch | (counts[:-1] >= counts[1:])
    return taken


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Replace pairs that occur ``min_count`` times or more, the most frequent first.

    Every round takes all pairs above a bound, which falls by a factor of eight from
    round to round, and ends when the sequence no longer gets shorter by a percent.
    """
    symbols, n_ids = ids.astype(np.uint32), int(ids.max(initial=0)) + 1
    # A pair that is rare once stays rare; only pairs with a new symbol need another look.
    may_repeat = np.ones(len(symbols), dtype=bool)
    speaker, number = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS, np.uint32)
    grammar = Grammar(n_ids, symbols, *np.zeros((3, 0), np.uint32))
    least = 0
    while len(symbols) > 1:
        may_repeat[-1] = False
        at = np.flatnonzero(may_repeat)
        pairs = _pairs(symbols, at)
        slots = _slots(pairs)
        # One pair speaks for each slot; others with its hash wait for a later round.
        speaker[slots] = pairs
        speaks = _at(speaker, slots) == pairs
        seen, spoken = (np.bincount(own, minlength=1 << _SLOT_BITS) for own in (slots, _at(slots, np.flatnonzero(speaks))))
        least = max(min_count, (least or int(spoken.max())) >> 3)
        # Three facts on every slot as bits, looked up at once: any pair of it may repeat, its speaker repeats, its speaker is taken.
        facts = _at(((seen >= min_count) + 2 * (spoken >= min_count) + 4 * (spoken >= least)).astype(np.uint8), slots)
        may_repeat[at] = (facts >> speaks.view(np.uint8) & np.uint8(1)).view(bool)
        chosen = np.flatnonzero(speaks & (facts >= 4))
        at, slots = _at(at, chosen), _at(slots, chosen)
        counts = _at(spoken, slots)
        apart = _apart(at, counts)
        at, slots = at[apart], slots[apart]
        used = np.bincount(slots, minlength=1 << _SLOT_BITS)
        worth = used[slots] >= min_count
        at, slots = at[worth], slots[worth]
        new = np.flatnonzero(used >= min_count)
        number[new] = n_ids + len(grammar.left) + np.arange(len(new))
        left, right = (speaker[new] >> np.uint64(32)).astype(np.uint32), speaker[new].astype(np.uint32)
        lengths = grammar.sizes(left) + grammar.sizes(right)
        grammar.left, grammar.right = np.append(grammar.left, left), np.append(grammar.right, right)
        grammar.lengths = np.append(grammar.lengths, lengths.astype(np.uint32))
        symbols[at] = number[slots]
        may_repeat[at] = True
        may_repeat[at[at > 0] - 1] = True
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        # A pair that began at the second symbol now begins at the new one.
        stays = np.flatnonzero(stays)
        symbols, may_repeat = _at(symbols, stays), _at(may_repeat, stays)
        if least == min_count and 100 * len(at) < len(symbols):
            break
    grammar.symbols = symbols
    return grammar
