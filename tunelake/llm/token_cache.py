"""Token ids of many texts, with every distinct piece of text encoded once per worker.

Tokenizers spend most of their time on words they have met before. Texts are cut
into pieces where the tokenizer always splits, so the ids of a text are those of
its pieces in turn, and the ids of pieces met before come from a table.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from tunelake.llm import text_arrays as ta

_SLOTS = 1 << 21
_TRIES = 8
_CACHED_PIECES = _SLOTS // 2
_CACHED_BYTES = 64

Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]

_LONE = np.zeros(256, dtype=bool)
_LONE[[10, 32]] = True
# Bytes that may begin or be white space, also of other scripts (U+0085, U+00A0, U+1680, U+2000 and so on, U+3000).
_MAY_BE_WHITE = np.zeros(256, dtype=bool)
_MAY_BE_WHITE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in "!\"'(),-.:;?"]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Runs between white space, for tokenizers that split there and drop it."""
    return ta.word_spans(data, offsets)


def words_with_space(data: np.ndarray, offsets: np.ndarray) -> Pieces:
    """Words with the space or line feed before them, for byte-level tokenizers that keep white space.

    Such a tokenizer splits before white space that stands alone between two other
    characters, and between a letter and a punctuation mark. Longer white space stays inside a piece.
    """
    before = np.concatenate([np.zeros(3, np.uint8), data])
    after = np.append(data[1:], np.uint8(32))
    near_white = _MAY_BE_WHITE[before[2:-1]] | _MAY_BE_WHITE[after]
    near_white |= (before[1:-2] == 0xC2) | ((before[:-3] >= 0xE1) & (before[:-3] <= 0xE3))
    cuts = (_LONE[data] & ~near_white) | (_MARK[data] & _LETTER[before[2:-1]])
    cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cuts)
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


def _slots(hashes: np.ndarray, step: int) -> np.ndarray:
    return ((hashes + np.uint64(step)) & np.uint64(_SLOTS - 1)).astype(np.int64)


class TokenCache:
    """Encodes texts with a tokenizer file, cut by ``pieces``. Ids are unsigned 32-bit integers."""

    def __init__(self, path: str, pieces: Callable[[np.ndarray, np.ndarray], Pieces]):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.keys, self.numbers = np.zeros(_SLOTS, np.uint64), np.full(_SLOTS, -1, np.int32)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number in the table, or -1."""
        numbers, open_at = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for step in range(_TRIES):
            wanted = hashes[open_at]
            slots = _slots(wanted, step)
            here = self.numbers[slots]
            numbers[open_at] = np.where(self.keys[slots] == wanted, here, -1)
            open_at = open_at[(here >= 0) & (self.keys[slots] != wanted)]
        return numbers

    def _keep(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Enter what finds a free place; the rest is encoded again when it comes again."""
        for step in range(_TRIES):
            slots = _slots(hashes, step)
            free = self.numbers[slots] < 0
            self.keys[slots[free]], self.numbers[slots[free]] = hashes[free], numbers[free]
            left = self.keys[slots] != hashes
            hashes, numbers = hashes[left], numbers[left]

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each has."""
        counts, ids = [], []
        for k in range(0, len(pieces), 4096):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces[k : k + 4096], add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and each text's start in it (with the end of the last)."""
        starts, ends, firsts = self.pieces(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.starts) > _CACHED_PIECES:
            self._forget()
        hashes = ta.span_hashes(data, starts, ends)
        numbers = self._find(hashes)
        missing = np.flatnonzero(numbers < 0)
        ids, bounds = self.ids, self.starts
        if len(missing):
            distinct, example, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            begin, end = starts[missing[example]], ends[missing[example]]
            # Short pieces first: only they stay in the table.
            order = np.argsort(end - begin > _CACHED_BYTES, kind="stable")
            short, known = int((end - begin <= _CACHED_BYTES).sum()), len(bounds) - 1
            text = data.tobytes()
            found, counts = self._encode([text[a:b].decode() for a, b in zip(begin[order].tolist(), end[order].tolist())])
            ids, bounds = np.concatenate([ids, found]), np.append(bounds, bounds[-1] + np.cumsum(counts))
            numbers[missing] = known + np.argsort(order)[which]
            self._keep(distinct[order[:short]], np.arange(known, known + short, dtype=np.int32))
            self.starts = bounds[: known + short + 1]
            self.ids = ids[: self.starts[-1]]
        counts = bounds[numbers + 1] - bounds[numbers]
        total = np.concatenate([[0], np.cumsum(counts)])
        gather = np.repeat(bounds[numbers] - total[:-1], counts) + np.arange(total[-1])
        return ids[gather], total[firsts]
