"""Group spelling variants of the words of a corpus.

Words that differ by one letter are found through a reduced alphabet: every letter
is hashed to one of a few symbols, which leaves far fewer reduced words. All words one
edit away from a reduced word are generated and joined with the reduced vocabulary;
words that differ by one letter always meet there, and pairs are then verified on
their real spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import text_arrays as ta
from tunelake.session import new_run_dir, ship_package

MIN_CHARS = 7

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_TWO_BYTES = 0xC3  # first byte of the letters from U+00C0 to U+00FF
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BITMAP_WORDS = 1 << 20


def letter_runs(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of letters with at least ``min_chars`` of them: start, end, letters, and index of the text."""
    two = data == _TWO_BYTES
    inside = _LETTER[data] | two
    inside[1:] |= two[:-1]
    starts, ends, firsts = ta.runs(inside, offsets)
    before = np.concatenate([[0], np.cumsum(two, dtype=np.int32)])
    chars = ends - starts - (before[ends] - before[starts])
    enough = chars >= min_chars
    return starts[enough], ends[enough], chars[enough], ta.owners(firsts)[enough]


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The words of all texts, and ``n``, how often each occurs.

    A word is a longest run of letters from A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased. Words shorter than ``min_chars`` are left out.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            data, offsets = ta.text_bytes(batch.column("text"))
            starts, ends, _, _ = letter_runs(data, offsets, min_chars)
            lower = ta.LOWER[data]
            _, example, counts = np.unique(ta.span_hashes(lower, starts, ends), return_index=True, return_counts=True)
            raw = lower.tobytes()
            words = [raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(words: list[str], symbols: int) -> np.ndarray:
    """Words of equal length as rows of symbols."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return (ta.mix(letters.astype(np.uint64)) % np.uint64(symbols)).astype(np.int64)


def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base for all places, and for every word the sum before each place (with the whole)."""
    n, length = codes.shape
    powers = np.ones(length + 1, np.uint64)
    powers[1:] = np.cumprod(np.full(length, _BASE), dtype=np.uint64)
    sums = np.zeros((n, length + 1), np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[:-1], axis=1, out=sums[:, 1:])
    return powers, sums


def _own_keys(codes: np.ndarray) -> np.ndarray:
    return ta.mix(_sums(codes)[1][:, -1])


def _edit_keys(codes: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words at most one edit away from reduced words of equal length: the word's row and the key.

    A key is a sum over the symbols with a power of a base for each place, so edits
    only shift and change parts of it. Where two edits give the same word, only one is listed.
    """
    (n, length), (powers, head) = codes.shape, _sums(codes)
    whole, values = head[:, -1:], codes.astype(np.uint64) + np.uint64(1)
    rows, keys = [np.arange(n)], [whole[:, 0]]

    def add(found: np.ndarray, distinct: np.ndarray) -> None:
        rows.append(np.nonzero(distinct)[0])
        keys.append(found[distinct])

    # Of equal neighbours only the last is left out, and a symbol is put in only behind its equals.
    last_of_equals = np.ones((n, length), dtype=bool)
    last_of_equals[:, :-1] = codes[:, :-1] != codes[:, 1:]
    add(head[:, :-1] + (whole - head[:, 1:]) * _BASE_INVERSE, last_of_equals)
    for symbol in range(symbols):
        other = codes != symbol
        add(whole + (np.uint64(symbol + 1) - values) * powers[:-1], other)
        behind = np.column_stack([other, np.ones(n, dtype=bool)])
        add(head + np.uint64(symbol + 1) * powers + (whole - head) * _BASE, behind)
    return np.concatenate(rows), ta.mix(np.concatenate(keys))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str]]]:
    words = np.array(batch.column("word").to_pylist(), object)
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, words[rows].tolist()


def near_words(vocabulary: DataFrame, symbols: int = 16) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, and each word with itself.

    Returns ``word``, the ``other`` word and its count ``n``. Keys that no reduced word
    has are ruled out before the join by a bitmap, which takes 8 MB at any size of the vocabulary.
    """
    spark = vocabulary.sparkSession
    ship_package(spark)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.uint64)
            for rows, words in _by_length(batch):
                keys[rows] = _own_keys(_reduced(words, symbols))
            yield batch.append_column("key", pa.array(keys.view(np.int64)))

    path = new_run_dir(spark, "reduced-words")
    vocabulary.select("word", "n").mapInArrow(reduce, "word string, n long, key long").write.parquet(path)
    reduced = spark.read.parquet(path)
    bit = F.col("key").bitwiseAND(F.lit(64 * _BITMAP_WORDS - 1))
    filled = reduced.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[filled["at"]] = filled["bits"]
    shared = spark.sparkContext.broadcast(bitmap)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in _by_length(batch):
                for k in range(0, len(words), 1024):
                    some = words[k : k + 1024]
                    rows, keys = _edit_keys(_reduced(some, symbols), symbols)
                    keys = keys.view(np.int64)
                    place = keys & (64 * _BITMAP_WORDS - 1)
                    known = (shared.value[place >> 6] >> (place & 63) & 1).astype(bool)
                    yield pa.RecordBatch.from_arrays([pa.array(some).take(pa.array(rows[known])), pa.array(keys[known])], ["word", "key"])

    edited = reduced.select("word").mapInArrow(edit, "word string, key long")
    met = edited.join(reduced.withColumnRenamed("word", "other"), "key")
    return met.where(F.levenshtein("word", "other", 1) >= 0).select("word", "other", "n")


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = 2, times: int = 10, symbols: int = 16) -> DataFrame:
    """Every word that occurs ``min_count`` times or more, with the more common form it may be a misspelling of.

    ``n_near`` counts the other such words that differ by one letter. ``form`` is the most
    frequent of them (of equals the first in code-point order), if it occurs at least ``times`` as
    often as the word, and ``form_n`` its count; else both are NULL. ``root`` is where forms
    lead in the end, or the word itself. NULL and empty texts have no words; columns
    other than ``text`` are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "spelling")
    near = near_words(word_counts(docs, min_chars).where(F.col("n") >= min_count), symbols)
    own = F.col("word") == F.col("other")
    best = F.min(F.when(~own, F.struct((-F.col("n")).alias("n"), F.col("other"))))
    groups = near.groupBy("word").agg(F.max(F.when(own, F.col("n"))).alias("n"), (F.count(F.lit(1)) - 1).alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.n") >= times * F.col("n"), F.struct(F.col("best.other").alias("word"), (-F.col("best.n")).alias("n")))
    groups.select("word", "n", "n_near", form.alias("form")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    roots = _last_forms(words.where("form IS NOT NULL").select("word", F.col("form.word").alias("root")), f"{path}/roots")
    root = F.coalesce("root", "word").alias("root")
    return words.join(roots, "word", "left").select("word", F.col("form.word").alias("form"), root, "n", "n_near", F.col("form.n").alias("form_n"))


def _last_forms(forms: DataFrame, path: str) -> DataFrame:
    """Follow forms to the last one; each round doubles how far every word has got.

    Counts grow along the way, so it ends, after five rounds at most with factors of ten.
    """
    spark = forms.sparkSession
    step = 0
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved.write.parquet(f"{path}/{step}")
        forms = spark.read.parquet(f"{path}/{step}")
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms, step = forms.drop("moved"), step + 1
