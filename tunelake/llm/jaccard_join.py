"""Find documents whose sets of word n-grams nearly agree.

Shingles are hashed into groups, and a document is a point whose coordinates
count its shingles by group. Two documents share at most the sum of their
smaller coordinates, and no document under a tree node can share more with
another than the node's largest coordinates allow. Trees over such points rule
out most pairs; the rest are verified on the full sets.

To spread the work, documents first meet in blocks: two sets that agree enough
share one of their rarest shingles (the prefix filter), so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm import text_arrays as ta
from tunelake.llm.components import connected_components
from tunelake.session import new_run_dir, ship_package

GROUPS = 512
_FINE_GROUPS = 2048
_LEAF = 16
_CELLS = 1 << 18
_BITMAP_WORDS = 1 << 20


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes, with A-Z lower-cased.

    A text with fewer than ``width`` words has all of them as its one shingle; one without words has none.
    """
    data, offsets = ta.text_bytes(texts)
    data = ta.LOWER[data]
    starts, ends, firsts = ta.word_spans(data, offsets)
    words = ta.span_hashes(data, starts, ends)
    hashes, at = ta.window_hashes(words, firsts, width)
    bounds = np.searchsorted(at, firsts)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    for row in np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < width)):
        own = words[firsts[row] : firsts[row + 1]]
        places = ta.mix(np.arange(1, len(own) + 1, dtype=np.uint64))
        sets[row] = ta.mix(np.bitwise_xor.reduce(ta.mix(own + places), keepdims=True) + np.uint64(len(own)))
    return sets


def group_counts(sets: list[np.ndarray], groups: int = GROUPS) -> np.ndarray:
    """A row for each set with its shingles counted by group. The sharper bound of more groups tells longer texts apart."""
    counts = np.zeros((len(sets), groups), np.int32)
    for row, own in enumerate(sets):
        counts[row] = np.bincount((own % np.uint64(groups)).astype(np.int64), minlength=groups)
    return counts


def _bytes_of(row: np.ndarray) -> bytes:
    """Counts in as few bytes each as hold the largest."""
    return row.astype(np.min_scalar_type(int(row.max(initial=0)))).tobytes()


def _counts_of(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // GROUPS}").astype(np.int32)


class CountTree:
    """A node of a bulk-loaded R-tree over group counts: its rows, largest coordinates and smallest set."""

    def __init__(self, rows: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        self.rows, self.upper, self.least = rows, counts[rows].max(axis=0), sizes[rows].min()
        self.children: list[CountTree] = []
        if len(rows) > _LEAF:
            points = np.column_stack([sizes[rows], counts[rows]])
            order = rows[np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")]
            self.children = [CountTree(half, counts, sizes) for half in np.array_split(order, 2)]


def link_rows(
    counts: np.ndarray, sizes: np.ndarray, percent: int, verify: Callable[[int, int], bool] | None = None, known: np.ndarray | None = None
) -> np.ndarray:
    """A component number for each row, linking rows whose sets may agree by ``percent``, or do by ``verify``.

    Pairs that other links have already joined are not looked at again, nor are rows equal in ``known``.
    """
    label = np.arange(len(sizes)) if known is None else np.unique(known, return_inverse=True)[1]
    order = np.argsort(label, kind="stable")
    members = {k: own.tolist() for k, own in enumerate(np.split(order, np.flatnonzero(np.diff(label[order])) + 1))}

    def unite(a: int, b: int) -> None:
        keep, gone = label[a], label[b]
        if len(members[keep]) < len(members[gone]):
            keep, gone = gone, keep
        label[members[gone]] = keep
        members[keep] += members.pop(gone)

    def possible(overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        # overlap / (total - overlap) >= percent / 100
        return (100 + percent) * overlap >= percent * total

    root = CountTree(np.arange(len(sizes)), counts, sizes)
    pending = [(root, root)]
    while pending:
        x, y = pending.pop()
        first = label[x.rows[0]]
        if (label[x.rows] == first).all() and (label[y.rows] == first).all():
            continue
        if not possible(np.minimum(x.upper, y.upper).sum(), x.least + y.least):
            continue
        if x.children or y.children:
            if x is y:
                a, b = x.children
                pending += [(a, b), (b, b), (a, a)]
            elif len(x.rows) >= len(y.rows):
                pending += [(child, y) for child in x.children]
            else:
                pending += [(x, child) for child in y.children]
            continue
        overlap = np.minimum(counts[x.rows][:, None], counts[y.rows][None]).sum(axis=2)
        fits = possible(overlap, sizes[x.rows][:, None] + sizes[y.rows][None])
        for a, b in zip(*np.nonzero(fits)):
            a, b = x.rows[a], y.rows[b]
            if label[a] != label[b] and (verify is None or verify(a, b)):
                unite(a, b)
    return label


def _star_edges(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id but the smallest of its component, with that smallest."""
    order = np.lexsort((ids, label))
    starts = np.flatnonzero(np.r_[True, np.diff(label[order]) != 0])
    smallest = np.repeat(ids[order][starts], np.diff(np.r_[starts, len(ids)]))
    other = ids[order] != smallest
    return ids[order][other], smallest[other]


def _cell_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall in each of a fixed number of hash cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CELLS, np.int64)
        for batch in ta.slices(batches):
            for own in shingle_sets(batch.column("text"), width):
                np.add.at(total, (own >> np.uint64(46)).astype(np.int64), 1)
        cells = np.flatnonzero(total)
        for part in np.array_split(cells, 16):
            yield pa.RecordBatch.from_pydict({"cell": part, "n": total[part]})

    rows = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(_CELLS, np.int64)
    out[rows["cell"]] = rows["n"]
    return out


def split_blocks(blocks: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The rows of blocks with at most ``limit`` sets, and for all other blocks a link (``a``, ``b``) from each set to the one that names the block."""
    large = F.broadcast(blocks.groupBy("block").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > limit).select("block"))
    links = blocks.join(large, "block", "left_semi").select(F.col("set_id").alias("a"), F.col("block").alias("b"))
    return blocks.join(large, "block", "left_anti"), links


def remaining_meetings(members: DataFrame, chunk_bytes: int) -> DataFrame:
    """The rows of ``members`` with each ``cell`` in which they must meet others of their group (``root``).

    Only sets of different components (``label``) meet. A component that fills more than
    a chunk has chunks of its own, which do not meet each other, so its sets are sent
    as often as there are chunks of others. A cell holds two chunks.
    """
    chunks = F.ceil(F.sum("load") / chunk_bytes)
    parts = members.groupBy("root", "label").agg(F.sum("load").alias("load"))
    own = F.broadcast(parts.where(F.col("load") > chunk_bytes).groupBy("label").agg(chunks.alias("own_chunks")))
    mixed = F.broadcast(parts.where(F.col("load") <= chunk_bytes).groupBy("root").agg(chunks.alias("mixed_chunks")))
    dealt = F.xxhash64("set_id", F.lit("meet"))
    chunk = F.when(F.col("own_chunks").isNull(), F.xxhash64("root", F.lit("mixed"), F.pmod(dealt, "mixed_chunks")))
    placed = (
        members.join(own, "label", "left")
        .join(mixed, "root", "left")
        .withColumn("chunk", chunk.otherwise(F.xxhash64("label", F.lit("own"), F.pmod(dealt, "own_chunks"))))
        .withColumn("whole", F.when(F.col("own_chunks").isNotNull(), F.col("label")))
    )
    low = placed.select("root", "chunk", "whole").distinct()
    high = low.select("root", F.col("chunk").alias("other"), F.col("whole").alias("other_whole"))
    pairs = low.join(high, "root").where("chunk <= other AND NOT coalesce(whole = other_whole, false)")
    cells = pairs.select(F.xxhash64("chunk", "other").alias("cell"), F.explode(F.array_distinct(F.array("chunk", "other"))).alias("chunk"))
    return placed.join(cells, "chunk").select(*members.columns, "cell")


def _with_likely_rows(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``row`` may be among those of ``wanted``, by a bitmap of hashes.

    The bitmap takes 8 MB at any size of the tables. It passes all wanted rows and, while
    there are far fewer wanted rows than bits, hardly any other.
    """
    bit = F.pmod(F.xxhash64("row"), F.lit(64 * _BITMAP_WORDS)).alias("bit")
    words = wanted.select(bit).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[words["word"]] = words["bits"]
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            yield batch.select(["row", "text"]).filter(pa.array((shared.value[bits >> 6] >> (bits & 63) & 1).astype(bool)))

    return texts.select("row", "record.text", bit).mapInArrow(pick, "row long, text string")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    width: int = 5,
    percent: int = 80,
    task_bytes: int = 16 << 20,
    chunk_rows: int = 20_000,
    chunk_bytes: int = 32 << 20,
    with_record: bool = False,
) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents link when the Jaccard similarity of their shingle sets is at least
    ``percent`` / 100. A text that is NULL or has no word has an empty set and links
    with nothing. Equal sets are handled as one, so copies cost no pairs. Ids must be
    integers; a row with a NULL id never names a component with others. Further columns
    are ignored. A task compares two chunks of texts at most, each of about ``chunk_bytes``
    with what is worked out from them, and of ``chunk_rows`` texts.

    ``with_record`` adds the whole input row as ``record``, and ``is_first``: true for one
    row of each group, whatever the ids, and for every row with an empty set.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near-duplicates")
    # Written below with the texts, the row numbers hold from then on.
    record = F.struct(*[docs[f"`{c}`"] for c in (docs.columns if with_record else ["text"])]).alias("record")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), "text", F.monotonically_increasing_id().alias("row"), record)
    cells = spark.sparkContext.broadcast(np.minimum(_cell_counts(texts, width), 2**32 - 1).astype(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            prints, prefixes = [], []
            for own in sets:
                prints.append(int(ta.mix(own).sum() ^ own.sum()) - 2**63 if len(own) else None)
                # Rarest first, by the same order in every document; a document's first
                # shingles up to this length must meet those of any set that links with it.
                rank = (cells.value[(own >> np.uint64(46)).astype(np.int64)] << np.uint64(32)) | (own & np.uint64(2**32 - 1))
                rank.sort()
                prefixes.append(rank[: len(own) - -(-percent * len(own) // 100) + 1].tobytes())
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "row": batch.column("row"),
                    "record": batch.column("record"),
                    "load": [(size or 0) + 8 * len(s) + 4 * _FINE_GROUPS for size, s in zip(pc.binary_length(batch.column("text")).to_pylist(), sets)],
                    "n": np.array([len(s) for s in sets]),
                    "set_id": pa.array(prints, pa.int64()),
                    "counts": [_bytes_of(row) for row in group_counts(sets)],
                    "prefix": prefixes,
                }
            )

    kind = texts.schema["record"].dataType.simpleString()
    schema = f"id long, row long, record {kind}, load long, n long, set_id long, counts binary, prefix binary"
    texts.mapInArrow(describe, schema).write.option("compression", "zstd").parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    filled = described.where("set_id IS NOT NULL")
    tokens = filled.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0
    buckets = max(1, -(-tokens // task_bytes))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = np.unique(batch.column("set_id").to_numpy(), return_index=True)
            parts = [np.frombuffer(batch.column("prefix")[int(k)].as_py(), np.uint64) for k in first]
            row = np.repeat(np.arange(len(ids)), [len(p) for p in parts])
            hashes, sizes = ta.mix(np.concatenate(parts)), batch.column("n").to_numpy()[first].astype(np.uint32)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[k] : cuts[k + 1]]
                # 32 bits tell a bucket's shingles apart well enough: two that fall together only add candidates.
                columns = {"keys": (hashes[own] >> np.uint64(32)).astype(np.uint32), "owners": ids[row[own]], "sizes": sizes[row[own]]}
                yield pa.RecordBatch.from_pydict({"bucket": [int(k)]} | {name: [x.tobytes()] for name, x in columns.items()})

    def meet(table: pa.Table) -> pa.Table:
        """The sets that share a shingle and may agree by their sizes, each with the smallest of them.

        Named by that one, the many shingles that a group of near copies shares make few blocks.
        """
        keys, sizes = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("keys", "sizes"))
        owner = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        both = keys.astype(np.uint64) << np.uint64(32) | sizes
        order = np.argsort(both)
        keys, sizes, owner = keys[order], sizes[order].astype(np.int64), owner[order]
        # In order of size, no set before too wide a step can link with one after it.
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])])
        smallest, largest = np.minimum.reduceat(owner, starts), np.maximum.reduceat(owner, starts)
        lengths = np.diff(np.r_[starts, len(owner)])
        several = np.repeat(smallest < largest, lengths)
        return pa.table({"block": np.repeat(smallest, lengths)[several], "set_id": owner[several]}).group_by(["block", "set_id"]).aggregate([])

    blocks = (
        filled.select("set_id", "n", "prefix")
        .mapInArrow(scatter, "bucket long, keys binary, owners binary, sizes binary")
        .groupBy("bucket")
        .applyInArrow(meet, "block long, set_id long")
        .distinct()
    )
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    points = filled.groupBy("set_id").agg(F.min(first).alias("first"), F.max("load").alias("load"), F.min("counts").alias("counts"))
    # One task can't hold the counts of a very large block. Its sets stay candidates of each other, to be verified in full below.
    blocks, unbounded = split_blocks(blocks, max(1, task_bytes // (GROUPS * 4)))
    tasks = max(1, -(-blocks.count() * GROUPS * 4 // task_bytes))

    def bound(table: pa.Table) -> pa.Table:
        """Links between sets whose counts allow enough overlap."""
        block, ids = table["block"].to_numpy(), table["set_id"].to_numpy()
        counts = np.stack([_counts_of(x) for x in table["counts"].to_pylist()])
        sizes, order = counts.sum(axis=1), np.argsort(block, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(block[order]) != 0])
        edges = []
        for a, b in zip(starts, np.r_[starts[1:], len(order)]):
            rows = order[a:b]
            edges.append(_star_edges(ids[rows], link_rows(counts[rows], sizes[rows], percent)))
        return pa.table({"a": np.concatenate([e[0] for e in edges]), "b": np.concatenate([e[1] for e in edges])})

    likely = (
        blocks.join(points.select("set_id", "counts"), "set_id")
        .groupBy(F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("task"))
        .applyInArrow(bound, "a long, b long")
    )
    stars = connected_components(likely.unionByName(unbounded))
    members = stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
    load = F.greatest("load", F.lit(chunk_bytes // chunk_rows)).alias("load")
    members.select("root", F.col("node").alias("set_id")).join(points.select("set_id", "first.row", load), "set_id").write.parquet(f"{folder}/candidates")
    members = spark.read.parquet(f"{folder}/candidates").withColumn("label", F.col("set_id"))
    tasks_left = max(1, -(-(members.agg(F.sum("load")).first()[0] or 0) // task_bytes))
    large = members.groupBy("root").agg(F.sum("load").alias("all")).where(F.col("all") > chunk_bytes).select("root", F.ceil(F.col("all") / chunk_bytes).alias("chunks"))

    def verify(table: pa.Table) -> pa.Table:
        """Links between the components of sets that meet in a cell and agree."""
        labels, cell = table["label"].to_numpy(), table["cell"].to_numpy()
        sets = [own for batch in ta.slices(table.combine_chunks().to_batches()) for own in shingle_sets(batch.column("text"), width)]
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(cell, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(cell[order]) != 0])
        edges = []
        for a, b in zip(starts, np.r_[starts[1:], len(order)]):
            rows = order[a:b]

            def agree(x: int, y: int) -> bool:
                one, two = sets[rows[x]], sets[rows[y]]
                small, large = (one, two) if len(one) <= len(two) else (two, one)
                place = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[place] == small).sum())
                return 100 * shared >= percent * (len(one) + len(two) - shared)

            label = link_rows(group_counts([sets[r] for r in rows], _FINE_GROUPS), sizes[rows], percent, agree, labels[rows])
            edges.append(_star_edges(labels[rows], label))
        return pa.table({"a": np.concatenate([e[0] for e in edges]), "b": np.concatenate([e[1] for e in edges])})

    def linked(met: DataFrame, name: str) -> DataFrame:
        met.select("row", "label", "cell", "task").write.parquet(f"{folder}/{name}-met")
        met = spark.read.parquet(f"{folder}/{name}-met")
        _with_likely_rows(described, met).join(met, "row").groupBy("task").applyInArrow(verify, "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def dealt(turn: int) -> Column:
        return F.xxhash64("root", F.pmod(F.xxhash64("set_id", F.lit(turn)), "chunks"))

    # A group of more than a chunk is dealt out twice at random, which joins most of its near copies.
    # Then only sets that are still in different components meet across chunks.
    small = members.join(F.broadcast(large), "root", "left").withColumn("cell", F.when(F.col("chunks").isNull(), F.col("root")).otherwise(dealt(0)))
    links = linked(small.withColumn("task", F.when(F.col("chunks").isNull(), F.pmod(F.xxhash64("root"), F.lit(tasks_left))).otherwise(F.col("cell"))), "links")
    if large.count():
        wide = members.join(F.broadcast(large), "root")
        links = links.unionByName(linked(wide.withColumn("cell", dealt(1)).withColumn("task", F.col("cell")), "links-again"))
        so_far = connected_components(links).select(F.col("node").alias("set_id"), F.col("root").alias("joined"))
        labelled = wide.join(so_far, "set_id", "left").select("root", "set_id", "row", "load", F.coalesce("joined", "set_id").alias("label"))
        links = links.unionByName(linked(remaining_meetings(labelled, chunk_bytes).withColumn("task", F.col("cell")), "links-across"))
    components = connected_components(links).select(F.col("node").alias("set_id"), "root")
    classes = points.select("set_id", "first").join(components, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    names = classes.groupBy("root").agg(F.min("first").alias("named"))
    named = classes.select("set_id", "root").join(names, "root").select("set_id", F.col("named.id").alias("component_id"), F.col("named.row").alias("first_row"))
    found = described.select("id", "n", "set_id", "row").join(named, "set_id", "left")
    columns = [F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")]
    if not with_record:
        return found.select(*columns)
    # Whole rows are joined by their number, so copies of one text don't gather in one task.
    marked = found.select("row", *columns, F.coalesce(F.col("first_row") == F.col("row"), F.lit(True)).alias("is_first"))
    return marked.join(described.select("row", "record"), "row").drop("row")
