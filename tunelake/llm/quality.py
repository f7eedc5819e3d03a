"""Quality rules: word and line counts, and divergence from a language's own statistics.

The divergence rule compares two histograms of a document with those of all
documents of its language, by Jensen-Shannon distance (0 for equal, 1 for
disjoint histograms): characters by class, and the common words against the
rest. A document too short for its histogram to mean anything is not judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import text_arrays as ta
from tunelake.session import ship_package

SYMBOLS = b"#*$%&|<>"
# Classes of bytes: white space, a-z, A-Z, 0-9, other ASCII, first byte of any other character.
_CLASSES = 6
_CLASS = np.full(256, 4, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[192:] = 1, 2, 3, 5
_CONTINUES = 6
_CLASS[128:192] = _CONTINUES
WORD_BINS = 1 << 14


def _histograms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters by class for each text; the hash bin of every word; each text's first word."""
    kinds = _CLASS[data]
    classes = np.stack([ta.per_text(kinds == k, offsets) for k in range(_CLASSES)], axis=1)
    starts, ends, firsts = ta.word_spans(data, offsets)
    bins = ta.span_hashes(ta.LOWER[data], starts, ends) % np.uint64(WORD_BINS)
    return classes, bins.astype(np.int64), firsts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in ta.slices(batches):
        classes, bins, firsts = _histograms(*ta.text_bytes(batch.column("text")))
        langs = batch.column("lang").to_pylist()
        for lang in set(langs):
            rows = np.array([x == lang for x in langs])
            total = totals.setdefault(lang, np.zeros(_CLASSES + WORD_BINS, np.int64))
            total[:_CLASSES] += classes[rows].sum(axis=0)
            total[_CLASSES:] += np.bincount(bins[np.repeat(rows, np.diff(firsts))], minlength=WORD_BINS)
    for lang, total in totals.items():
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * len(slots), pa.string()), "slot": slots, "n": total[slots]}
        )


def language_references(docs: DataFrame, min_word_share: float = 0.005) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language in ``lang``, over all its documents: shares of the character
    classes, the bins of its common words, and their shares with that of the rest.

    A word counts by a hash of its lower-cased letters; bins that hold at least
    ``min_word_share`` of the language's words are common, so at most
    ``1 / min_word_share`` values per language reach the driver.
    """
    ship_package(docs.sparkSession)
    counts = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(_count_by_language, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
    )
    is_class = F.col("slot") < _CLASSES
    totals = counts.groupBy("lang").agg(F.sum(F.when(~is_class, F.col("n"))).alias("words"))
    common = counts.join(totals, "lang").where(is_class | (F.col("n") >= min_word_share * F.col("words")))
    found: dict[str, dict[int, int]] = {}
    words: dict[str, int] = {}
    for row in common.collect():
        found.setdefault(row.lang, {})[row.slot] = row.n
        words[row.lang] = row.words or 0
    references = {}
    for lang, slots in sorted(found.items()):
        classes = np.array([slots.get(k, 0) for k in range(_CLASSES)], float)
        bins = np.array(sorted(k - _CLASSES for k in slots if k >= _CLASSES), np.int64)
        if not len(bins):
            continue
        shares = np.array([slots[k + _CLASSES] for k in bins], float)
        shares = np.append(shares, words[lang] - shares.sum()) / words[lang]
        references[lang] = (classes / classes.sum(), bins, shares)
    return references


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of each row of ``p`` from ``q``, both adding up to 1, with logarithms to base 2."""
    middle = (p + q) / 2

    def towards(x: np.ndarray) -> np.ndarray:
        ratio = np.where(x > 0, x, 1) / np.where((x > 0) & (middle > 0), middle, 1)
        return np.sum(np.where(x > 0, x, 0) * np.log2(ratio), axis=-1)

    return np.sqrt(np.clip((towards(p) + towards(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _base_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    starts, ends, firsts = ta.word_spans(data, offsets)
    texts = len(offsets) - 1
    salt = ta.mix(np.arange(1, texts + 1, dtype=np.uint64))
    hashes = ta.span_hashes(data, starts, ends)
    windows, at = ta.window_hashes(hashes, firsts, 5)
    windows = windows ^ salt[ta.owners(firsts)[at]]
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
        again = at[twice[place] == windows]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + 5, -1)
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    # A line ends before its line feed, if it has one.
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = ta.span_hashes(data, line_starts, line_ends) ^ salt[line_owner]
    _, first_seen = np.unique(lines, return_index=True)
    return {
        "n_words": np.diff(firsts),
        "word_chars": ta.per_text(ta.IN_WORD[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": ta.per_text(symbol[data], offsets),
        "n_dup_lines": np.bincount(line_owner, minlength=texts) - np.bincount(line_owner[first_seen], minlength=texts),
        "n_repeat_words": ta.per_text(np.cumsum(covered[:-1]) > 0, firsts),
    }


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    min_word_share: float = 0.005,
    max_class_distance: float = 0.25,
    max_word_distance: float = 0.28,
    min_chars: int = 200,
    min_words: int = 100,
) -> DataFrame:
    """One row per document with its counts, its two distances and the verdict ``kept``.

    ``n_repeat_words`` counts the words inside 5-word windows that the text has
    twice or more; ``n_dup_lines`` the lines with a word that equal an earlier one.
    ``base_failed`` is set below 10 words or above 20% repeated words. A document
    with a NULL or unknown ``lang`` is compared with the nearest language. A
    distance is NULL where the text has fewer than ``min_chars`` characters or
    ``min_words`` words, or no language is known; it then judges nothing. A NULL
    text counts as empty. Further columns of ``docs`` are ignored.
    """
    references = language_references(docs, min_word_share)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            data, offsets = ta.text_bytes(batch.column("text"))
            counts = _base_counts(data, offsets)
            classes, bins, firsts = _histograms(data, offsets)
            chars, words = classes.sum(axis=1), np.diff(firsts)
            owner = ta.owners(firsts)
            near = np.full((2, max(1, len(references)), len(words)), np.inf)
            for k, (shares, common, word_shares) in enumerate(references.values()):
                near[0, k] = jensen_shannon(classes / np.maximum(chars, 1)[:, None], shares)
                column = np.full(WORD_BINS, len(common))
                column[common] = np.arange(len(common))
                width = len(common) + 1
                table = np.bincount(owner * width + column[bins], minlength=len(words) * width).reshape(-1, width)
                near[1, k] = jensen_shannon(table / np.maximum(words, 1)[:, None], word_shares)
            place = {lang: k for k, lang in enumerate(references)}
            own = np.array([place.get(x, -1) for x in batch.column("lang").to_pylist()], np.int64)
            own = np.where(own >= 0, own, near.sum(axis=0).argmin(axis=0))
            of_classes, of_words = near[:, own, np.arange(len(words))]
            of_classes = np.where((chars >= min_chars) & np.isfinite(of_classes), of_classes, np.nan)
            of_words = np.where((words >= min_words) & np.isfinite(of_words), of_words, np.nan)
            failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
            kept = ~failed & ~(of_classes > max_class_distance) & ~(of_words > max_word_distance)
            yield pa.RecordBatch.from_pydict(
                {id_col: batch.column(id_col)}
                | counts
                | {"base_failed": failed, "kept": kept}
                | {
                    "class_distance": pa.array(of_classes, from_pandas=True),
                    "word_distance": pa.array(of_words, from_pandas=True),
                }
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text", "lang").mapInArrow(
        judged,
        f"`{id_col}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, class_distance double, word_distance double",
    )
