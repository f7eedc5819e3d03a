"""Remove byte strings that already stand in an earlier document.

Documents are dealt into shards. Each shard sorts the suffixes of its text
(Larsson-Sadakane refinement), and common prefixes of neighbours (Kasai's
relation) show which strings of the given length repeat inside the shard. One
document's copies of each string then go on to be merged across shards, where a
binary search finds the earliest document that has it.

Only text that may repeat is sorted. Every string of the length holds an anchor,
the piece with the lowest hash inside it, and equal strings hold equal anchors;
a string whose anchor stands in one document only cannot repeat elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.llm import text_arrays as ta
from tunelake.session import ship_package

_PIECE = 16
_NO_ID = 2**63 - 1
_PACKED = "bucket long, shard long, kind int, docs binary, starts binary, counts binary, values binary"


def _next_symbols(text: np.ndarray) -> np.ndarray:
    """For every position and the end, seven symbols from there in one number; past the end they are 0."""
    n = len(text)
    padded = np.zeros(n + 8, np.int64)
    padded[:n] = text + 1
    key = np.zeros(n + 1, np.int64)
    for k in range(7):
        key = (key << 9) | padded[k : k + n + 1]
    return key


def suffix_array(text: np.ndarray, symbols: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (small non-negative integers) in order.

    Suffixes are first sorted by seven symbols. Groups that still tie are then
    sorted by the rank of the suffix as far ahead as all are sorted already, which
    doubles that distance every time. With ``symbols``, this ends once that many are
    sorted by, and suffixes that tie stand in text order.
    """
    n = len(text)
    key = _next_symbols(text)[:n]
    order = ta.stable_order(key)
    key = key[order]
    heads = np.r_[True, key[1:] != key[:-1]] if n else np.zeros(0, dtype=bool)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    depth = 7
    while True:
        alone = heads & np.r_[heads[1:], True]
        open_at = np.flatnonzero(~alone)
        if not len(open_at):
            return order
        if symbols is not None and depth >= symbols:
            return np.sort(rank[:n] * n + np.arange(n)) % n
        suffixes = order[open_at]
        group = rank[suffixes]
        ahead = rank[np.minimum(suffixes + depth, n)]
        again = ta.stable_order(group * (n + 1) + ahead + 1)
        suffixes, group, ahead = suffixes[again], group[again], ahead[again]
        order[open_at] = suffixes
        split = np.r_[True, (group[1:] != group[:-1]) | (ahead[1:] != ahead[:-1])]
        heads[open_at] = split
        rank[suffixes] = np.maximum.accumulate(np.where(split, open_at, 0))
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, enough: int | None = None) -> np.ndarray:
    """For each place in the suffix order, how many symbols its suffix shares with the one before.

    By Kasai's relation a suffix shares one symbol more than its right neighbour does,
    if both start with a shared symbol and the neighbour's predecessor is just right of
    this one's. So only the last suffix of every such run is compared, and with
    ``enough`` only until it shares that many; numbers from there on may be too low, but
    not below it. This holds in any order of the suffixes, also one by their first symbols.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, dtype=bool)
    follows[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (text[:-1] == text[before[:-1]])
    last = np.flatnonzero(~np.r_[follows[1:], False]) if n else np.zeros(0, np.int64)
    shared = np.zeros(len(last), np.int64)
    going = np.flatnonzero(before[last] >= 0)
    symbols = _next_symbols(text)
    for _ in range(8):
        one, two = last[going] + shared[going], before[last[going]] + shared[going]
        differ = symbols[one] ^ symbols[two]
        shared[going] += sum((differ >> shift == 0).astype(np.int64) for shift in range(0, 63, 9))
        going = going[differ == 0]
        if enough is not None:
            going = going[shared[going] < enough]
    ended, width = np.append(text, -1), 8
    while len(going):
        # The fewer suffixes are left, the more symbols of each are compared at once.
        ahead = shared[going][:, None] + np.arange(width)
        one, two = np.minimum(last[going][:, None] + ahead, n), np.minimum(before[last[going]][:, None] + ahead, n)
        # The later suffix ends first, and nothing equals its end.
        equal = np.column_stack([ended[one] != ended[two], np.ones(len(going), dtype=bool)]).argmax(axis=1)
        shared[going] += equal
        going = going[(equal == width) & (enough is None or shared[going] < enough)]
        width = max(8, min(1 << 12, (1 << 16) // max(1, len(going))))
    run = np.cumsum(~follows) - 1
    return (shared[run] + last[run] - np.arange(n))[order]


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For every position with ``length`` bytes ahead, the lowest hash of a piece inside them."""
    hashes, width = ta.mix(data.astype(np.uint64) + np.uint64(1)), 1
    while width < _PIECE:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + (hashes[width:] ^ np.uint64(width))
        hashes = hashes ^ (hashes >> np.uint64(32))
        width *= 2
    lowest, width, pieces = ta.mix(hashes), 1, length - _PIECE + 1
    while width * 2 <= pieces:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rest = pieces - width
    return np.minimum(lowest[:-rest], lowest[rest:]) if rest else lowest


class Shard:
    """A shard's texts in id order, with the anchor of every string of the given length."""

    def __init__(self, table: pa.Table, length: int):
        ta.release_memory()  # of the shard before
        self.table = table.take(pc.sort_indices(table, [("id", "ascending"), ("tie", "ascending")]))
        self.data, self.offsets = ta.text_bytes(self.table["text"].combine_chunks())
        self.ids = pc.fill_null(self.table["id"], _NO_ID).to_numpy()
        self.length = length

    def carried(self, names: tuple[str, ...]) -> pa.StructArray:
        """The named columns of every row; texts are not dealt a second time for it."""
        others = self.table["carried"].combine_chunks() if "carried" in self.table.column_names else None
        return pa.StructArray.from_arrays([self.table["text"].combine_chunks() if c == "text" else others.field(c) for c in names], list(names))

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring strings in one text with one anchor: text, start, count, anchor."""
        n = len(self.data) - self.length + 1
        if n <= 0:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        # In pieces that overlap by one string length, to stay in the processor's cache.
        step = 1 << 17
        lowest = np.concatenate([_anchors(self.data[k : k + step + self.length - 1], self.length) for k in range(0, n, step)])
        heads = np.r_[True, lowest[1:] != lowest[:-1]]
        heads[self.offsets[:-1][self.offsets[:-1] < n]] = True
        starts = np.flatnonzero(heads)
        ends = np.r_[starts[1:], n]
        owner = np.searchsorted(self.offsets, starts, side="right") - 1
        ends = np.minimum(ends, self.offsets[owner + 1] - self.length + 1)
        whole = ends > starts
        return owner[whole], starts[whole], (ends - starts)[whole], lowest[starts[whole]]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches of ``data`` put together, and where each begins there."""
    at = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - at, sizes) + np.arange(sizes.sum())], at


def _packed(buckets: np.ndarray, shards: np.ndarray, kind: int, sizes: dict[str, np.ndarray], **flat: np.ndarray) -> pa.Table:
    """One row for each bucket and shard. Row by row, the items of each ``flat`` column follow each other, as many as ``sizes`` says."""
    columns = {"bucket": pa.array(buckets, pa.int64()), "shard": pa.array(shards, pa.int64()), "kind": pa.array(np.full(len(shards), kind, np.int32))}
    for name in ("docs", "starts", "counts", "values"):
        items = np.ascontiguousarray(flat.get(name, np.zeros(0, np.uint8)))
        ends = np.zeros(len(shards) + 1, np.int32)
        if name in flat:
            np.cumsum(sizes[name] * items.itemsize, out=ends[1:])
        columns[name] = pa.Array.from_buffers(pa.binary(), len(shards), [None, pa.py_buffer(ends), pa.py_buffer(items)])
    return pa.table(columns)


def _nothing() -> pa.Table:
    return _packed(np.zeros(0, np.int64), np.zeros(0, np.int64), 0, {})


def _column(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The items of all rows of a packed column, and how many each row has."""
    column = pa.chunked_array(table[name].chunks, table[name].type).cast(pa.large_binary()).combine_chunks()
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, kind), np.zeros(len(column), np.int64)
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind), np.diff(ends) // np.dtype(kind).itemsize


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where any of the keys differs from the one before, and the first place."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _portions(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Bounds that cut items of these sizes into portions of about ``limit``, one item at least."""
    before = np.cumsum(sizes) - sizes
    return np.r_[_changes(before // limit), len(sizes)]


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of one bucket, each shard's anchors that stand in two documents or more."""
    flagged, sizes = _column(table, "values", np.uint32)
    anchors = flagged & np.uint32(2**32 - 2)
    ordered = np.sort(anchors)
    shared = np.union1d(ordered[1:][ordered[1:] == ordered[:-1]], anchors[flagged != anchors])
    if not len(shared):
        return _nothing()
    found = shared[np.minimum(np.searchsorted(shared, anchors), len(shared) - 1)] == anchors
    counts = ta.per_text(found, np.r_[0, np.cumsum(sizes)])
    rows = counts > 0
    keys = np.uint64(table["bucket"][0].as_py()) << np.uint64(32) | anchors[found]
    return _packed(np.zeros(rows.sum(), np.int64), table["shard"].to_numpy()[rows], 0, {"values": counts[rows]}, values=keys)


def _merged_strings(table: pa.Table, length: int) -> pa.Table:
    """Strings of all shards in one order; each looks up the earliest document that has it."""
    local = table.filter(pc.equal(table["kind"], 1))
    table = table.filter(pc.equal(table["kind"], 0))
    if not len(table):
        return local
    counts, runs = _column(table, "counts", np.int32)
    text, counts = _column(table, "values", np.uint8)[0], counts.astype(np.int64)
    ends, text_ends = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts + length - 1)]
    hashes = np.empty(ends[-1], np.uint64)
    cuts = _portions(counts, 1 << 17)
    for a, b in zip(cuts, cuts[1:]):
        place = np.repeat(text_ends[a:b] - text_ends[a] - ends[a:b] + ends[a], counts[a:b]) + np.arange(ends[b] - ends[a])
        hashes[ends[a] : ends[b]] = ta.span_hashes(text[text_ends[a] : text_ends[b]], place, place + length)
    order = ta.stable_order(hashes)
    heads = _changes(hashes[order])
    del hashes
    owner = np.repeat(_column(table, "docs", np.int64)[0], counts)[order]
    later = np.zeros(len(order), dtype=bool)
    later[order] = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.r_[heads, len(owner)])) < owner
    del order, owner
    later = np.flatnonzero(later)
    run = np.searchsorted(ends, later, side="right") - 1
    position = _column(table, "starts", np.int64)[0][run] + later - ends[run]
    row = np.repeat(np.arange(len(runs)), runs)[run]
    first = _changes(position - np.arange(len(position)), row)
    stretches = np.bincount(row[first], minlength=len(runs))
    rows = stretches > 0
    sizes = {"starts": stretches[rows], "counts": stretches[rows]}
    found = _packed(
        np.zeros(rows.sum(), np.int64), table["shard"].to_numpy()[rows], 1, sizes,
        starts=position[first], counts=np.diff(np.r_[first, len(position)]).astype(np.int32),
    )
    return pa.concat_tables([local.cast(found.schema), found])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", length: int = 50, shard_bytes: int = 4 << 20, carry: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also stands in a document with a smaller id.

    Returns per row the id, ``n_bytes`` of the UTF-8 text, ``n_removed``, ``n_spans``
    (maximal removed runs), ``spans`` (start and end of each) and the bytes ``kept``,
    ``as_text`` without characters of which only a part is left.
    Strings are compared on the input, and never reach across documents. A NULL text
    is empty. Ids must be integers; rows that share an id are one document and take
    nothing from each other, and a NULL id counts as the largest. Columns named in
    ``carry`` come back in the struct ``carried``; others are ignored.

    Strings are matched across shards by 64-bit hashes. Work per task is bounded by
    ``shard_bytes`` or the longest text. Shards meet in buckets: there is a row for each
    pair of them that has strings in common, and all rows of a task are handled at once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    tie = F.xxhash64("text")
    carried = [F.struct(*[docs[f"`{c}`"] for c in carry if c != "text"]).alias("carried")] if set(carry) - {"text"} else []
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), tie), F.lit(shards)).alias("shard"), F.col(id_col).cast("long").alias("id"), tie.alias("tie"), "text", *carried
    )
    by_shard = dealt.groupBy("shard")

    def key_of(anchors: np.ndarray) -> np.ndarray:
        """An anchor's bucket, then 31 bits of its hash (enough, as buckets don't grow with the corpus) and a 0."""
        return (anchors % np.uint64(shards)) << np.uint64(32) | anchors >> np.uint64(33) << np.uint64(1)

    def list_anchors(table: pa.Table) -> pa.Table:
        """The shard's distinct anchors, by bucket; the last bit is set if two documents or more have it."""
        shard = Shard(table, length)
        owner, _, _, anchors = shard.runs()
        if not len(anchors):
            return _nothing()
        anchors = key_of(anchors)
        order = ta.stable_order(anchors)  # the texts are in id order
        anchors, ids = anchors[order], shard.ids[owner][order]
        starts = _changes(anchors)
        several = ids[starts] != ids[np.r_[starts[1:], len(anchors)] - 1]
        buckets = anchors[starts] >> np.uint64(32)
        rows = _changes(buckets)
        sizes = {"values": np.diff(np.r_[rows, len(buckets)])}
        own = np.full(len(rows), table["shard"][0].as_py())
        return _packed(buckets[rows].astype(np.int64), own, 0, sizes, values=(anchors[starts] | several).astype(np.uint32))

    def sort_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Repeats inside the shard (kind 1), and by bucket the strings to merge with other shards (kind 0)."""
        if not len(table) or not len(answers):
            return _nothing()
        shard = Shard(table, length)
        owner, starts, counts, anchors = shard.runs()
        anchors = key_of(anchors)
        shared = np.sort(_column(answers, "values", np.uint64)[0])
        hit = shared[np.minimum(np.searchsorted(shared, anchors), len(shared) - 1)] == anchors
        owner, starts, counts, anchors = owner[hit], starts[hit], counts[hit], anchors[hit]
        # Neighbouring runs make one segment; segments are put together with a 0 after each.
        joins = np.r_[False, (starts[1:] == starts[:-1] + counts[:-1]) & (owner[1:] == owner[:-1])]
        heads = np.flatnonzero(~joins)
        begin = starts[heads]
        finish = (starts + counts)[np.r_[heads[1:], len(starts)] - 1] + length - 1
        sizes = finish - begin + 1
        text, at = _gather(np.append(shard.data, np.uint8(0)), begin, sizes)
        text = text.astype(np.int64) + 1
        text[at + sizes - 1] = 0
        order = suffix_array(text, length)
        new_string = common_prefixes(text, order, length) < length
        # Runs of strings in the joined text, and for every string its position and document.
        shift = np.repeat(at - begin, np.diff(np.r_[heads, len(starts)]))
        run = np.repeat(np.arange(len(starts)), counts)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        position = starts[run] + inside
        group_of = np.empty(len(text), np.int64)
        group_of[order] = np.cumsum(new_string) - 1
        group = group_of[position + shift[run]]
        ids = shard.ids[owner[run]]
        earliest = np.full(len(text), _NO_ID, np.int64)
        np.minimum.at(earliest, group, ids)
        later = ids > earliest[group]
        del order, new_string, group_of, group, earliest
        ta.release_memory()
        own, found = table["shard"][0].as_py(), [_nothing()]
        if later.any():
            first, count = _stretches(position[later])
            sizes = {"starts": np.array([len(first)]), "counts": np.array([len(first)])}
            found.append(_packed(np.array([own % shards]), np.array([own]), 1, sizes, starts=first, counts=count.astype(np.int32)))
        run, position, ids = run[~later], position[~later], ids[~later]
        buckets = (anchors[run] >> np.uint64(32)).astype(np.int64)
        sort = ta.stable_order(buckets)
        run, position, ids = run[sort], position[sort], ids[sort]
        heads = _changes(position - np.arange(len(position)), run)
        count, buckets, position, ids = np.diff(np.r_[heads, len(run)]), buckets[sort][heads], position[heads], ids[heads]
        rows = np.r_[_changes(buckets), len(buckets)]
        # The bytes of neighbouring strings are shorter than a hash for each.
        text_sizes = count + length - 1
        cuts = _portions(np.add.reduceat(text_sizes, rows[:-1]), 1 << 20) if len(buckets) else []
        for a, b in zip(cuts, cuts[1:]):
            part, sizes = slice(rows[a], rows[b]), np.diff(rows[a : b + 1])
            text, _ = _gather(shard.data, position[part], text_sizes[part])
            sizes = {"docs": sizes, "starts": sizes, "counts": sizes, "values": np.add.reduceat(text_sizes[part], rows[a:b] - rows[a])}
            found.append(
                _packed(buckets[rows[a:b]], np.full(b - a, own), 0, sizes, docs=ids[part], starts=position[part], counts=count[part].astype(np.int32), values=text)
            )
        return pa.concat_tables(found)

    def merge(table: pa.Table) -> pa.Table:
        return _merged_strings(table, length)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        shard = Shard(table, length)
        edges = np.zeros(len(shard.data) + 1, np.int64)
        first, count = _column(found, "starts", np.int64)[0], _column(found, "counts", np.int32)[0]
        np.add.at(edges, first, 1)
        np.add.at(edges, first + count + length - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        opens = gone & ~np.r_[False, gone[:-1]] if len(gone) else gone
        closes = gone & ~np.r_[gone[1:], False] if len(gone) else gone
        # A removed run may end where the next text starts with one.
        edge = shard.offsets[1:-1][(shard.offsets[1:-1] > 0) & (shard.offsets[1:-1] < len(gone))]
        opens[edge], closes[edge - 1] = gone[edge], gone[edge - 1]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        bounds = np.searchsorted(opens, shard.offsets)
        removed, own = ta.per_text(gone, shard.offsets), np.repeat(shard.offsets[:-1], np.diff(bounds))
        kept_ends = np.r_[0, np.cumsum(np.diff(shard.offsets) - removed)].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(kept_ends), pa.py_buffer(shard.data[~gone])])
        if as_text:
            kept = pa.array([whole_characters(data) for data in kept.to_pylist()], pa.string())
        spans = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.StructArray.from_arrays([opens - own, closes - own], ["start", "end"]))
        return pa.table(
            {
                id_col: shard.table["id"],
                "n_bytes": np.diff(shard.offsets),
                "n_removed": removed,
                "n_spans": np.diff(bounds),
                "spans": spans,
                "kept": kept,
            }
            | ({"carried": shard.carried(carry)} if carry else {})
        )

    shared = by_shard.applyInArrow(list_anchors, _PACKED).groupBy("bucket").applyInArrow(_shared_anchors, _PACKED)
    strings = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(sort_strings, _PACKED)
    removed = strings.groupBy("bucket").applyInArrow(merge, _PACKED)
    schema = f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, spans array<struct<start: long, end: long>>, kept {'string' if as_text else 'binary'}"
    if carry:
        schema += f", carried {T.StructType([docs.schema[c] for c in carry]).simpleString()}"
    return by_shard.cogroup(removed.groupBy("shard")).applyInArrow(cut, schema)


def whole_characters(data: bytes) -> str:
    """Bytes as text, without characters of which only a part is left."""
    return data.decode(errors="ignore")


def _stretches(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of neighbouring positions, in the order given."""
    heads = np.flatnonzero(np.r_[True, positions[1:] != positions[:-1] + 1])
    return positions[heads], np.diff(np.r_[heads, len(positions)])
