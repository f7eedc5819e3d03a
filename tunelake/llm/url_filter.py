"""Judge URLs by rules for hosts and paths, and by an exact list kept as Bloom filters.

The list is a cascade of Bloom filters: the first holds the listed keys, the next
the keys of the corpus that wrongly pass the first, the next the listed keys that
wrongly pass the second, and so on until none is wrong. For every key of the
corpus the answer is exact, and no join is needed to give it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.text_arrays import mix
from tunelake.session import new_run_dir, ship_package

_PROBE = np.uint64(0x9E3779B97F4A7C15)


class BloomFilter:
    """``n_hashes`` bits per key in an array of ``n_bits``; ``level`` seeds the hashes."""

    def __init__(self, level: int, n_keys: int, false_rate: float):
        self.level = level
        self.n_hashes = max(1, round(-math.log2(false_rate)))
        self.n_bits = 64 * max(1, math.ceil(n_keys * self.n_hashes / math.log(2) / 64))
        self.words = np.zeros(self.n_bits // 64, np.uint64)

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The bits of each key, given two 64-bit hashes of it."""
        steps = np.arange(1, self.n_hashes + 1, dtype=np.uint64)[:, None]
        seeded = mix(first + _PROBE * np.uint64(self.level + 1))
        return mix(seeded + steps * (second | np.uint64(1))) % np.uint64(self.n_bits)

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        places = self.places(first, second)
        return ((self.words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)


def passes(filters: Sequence[BloomFilter], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many filters in a row hold each key; an odd number means that the key is listed."""
    depth, going = np.zeros(len(first), np.int64), np.arange(len(first))
    for level in filters:
        going = going[level.holds(first[going], second[going])]
        depth[going] += 1
    return depth


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(name).to_numpy().view(np.uint64) for name in ("first", "second"))


def build_cascade(keys: DataFrame, false_rate: float = 1 / 16) -> list[BloomFilter]:
    """Filters that tell listed keys from all others in ``keys`` (``key``, ``listed``).

    ``keys`` is the complete set of keys that will be asked for; a key is listed if
    any of its rows says so. The filters take about 6 to 20 bits per listed key in
    all, and only they reach the Spark driver.
    """
    spark = keys.sparkSession
    ship_package(spark)
    path = new_run_dir(spark, "url-keys")
    hashes = (F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit("second")).alias("second"))
    keys.where("key IS NOT NULL").groupBy("key").agg(F.max("listed").alias("listed")).select(*hashes, "listed").write.parquet(path)
    universe = spark.read.parquet(path)
    filters: list[BloomFilter] = []

    while True:
        built = list(filters)

        def going(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(passes(built, *_hashes(batch)) == len(built)))

        wrong = universe.mapInArrow(going, "first long, second long, listed boolean")
        counts = dict(wrong.groupBy("listed").count().collect())
        holds_listed = len(filters) % 2 == 0
        n_keys, n_others = counts.get(holds_listed, 0), counts.get(not holds_listed, 0)
        # After the first filter, the keys that the last one wrongly holds are next.
        if n_keys == 0:
            return filters
        rate = min(0.5, n_keys / max(1, n_others) / math.sqrt(2)) if not filters else false_rate
        level = BloomFilter(len(filters), n_keys, rate)

        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = np.unique(level.places(*_hashes(batch)))
                words, starts = np.unique(places >> np.uint64(6), return_index=True)
                values = np.uint64(1) << (places & np.uint64(63))
                merged = np.bitwise_or.reduceat(values, starts) if len(starts) else values
                yield pa.RecordBatch.from_pydict({"word": words.astype(np.int64), "bits": merged.view(np.int64)})

        own = wrong.where(F.col("listed") == holds_listed).mapInArrow(bits, "word long, bits long")
        for row in own.groupBy("word").agg(F.bit_or("bits").alias("bits")).toLocalIterator():
            level.words[row.word] = np.uint64(row.bits & (2**64 - 1))
        filters.append(level)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], listed: Column, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that fits (or NULL) and the ``verdict``.

    ``rules`` are (``block`` or ``allow``, host and path such as ``example.com/de/``). A
    rule fits its host and all subdomains if the path starts with the rule's; the
    longest wins. Where none fits, a page is blocked if its host and path are among
    the listed keys: ``listed`` says so of ``host`` and ``path``, and is asked once for
    every key when the filters are built, never when pages are judged. A NULL URL
    has an empty host and path. Further columns are ignored.
    """
    parsed = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    key = F.concat("host", F.coalesce("path", F.lit("")))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, rest = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(action)).otherwise(verdict)
    ruled = parsed.withColumns({"rule": rule, "verdict": verdict})
    filters = build_cascade(ruled.where("rule IS NULL").select(key.alias("key"), F.coalesce(listed, F.lit(False)).alias("listed")))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocked = passes(filters, *_hashes(batch)) % 2 == 1
            verdicts = [v or ("block" if b else "allow") for v, b in zip(batch.column("verdict").to_pylist(), blocked)]
            columns = {name: batch.column(name) for name in (id_col, "host", "path", "rule")}
            yield pa.RecordBatch.from_pydict(columns | {"verdict": verdicts})

    kind = pages.schema[id_col].dataType.simpleString()
    hashed = ruled.withColumns({"first": F.xxhash64(key), "second": F.xxhash64(key, F.lit("second"))})
    return hashed.mapInArrow(decide, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
