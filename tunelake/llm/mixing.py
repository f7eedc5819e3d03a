"""Mix the sources of a corpus to target weights.

Each source's words form a stream that is packed into fixed-length blocks. All output
shards have as many block slots, and how many of a shard's slots each source gets is
drawn at random: the counts are multinomial, given that every source meets its target
over all shards. Slots are mapped to blocks by a pseudorandom permutation for each
source and pass, and blocks are joined back to documents by index. Everything
runs as DataFrame expressions; no source's rows need to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
_ROUNDS = 16


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _record_key(source: str) -> Column:
    return F.xxhash64("row_key", source).alias("record_key")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def permuted(index: Column, n: Column, key: Sequence[Column], inverse: bool = False) -> Column:
    """Where a pseudorandom permutation of ``0 .. n-1``, chosen by ``key``, sends ``index``.

    A swap-or-not shuffle: each round pairs the indexes and swaps or keeps a pair by
    a hashed bit. Every round undoes itself, so the inverse runs them backwards.
    """
    rounds = F.sequence(F.lit(_ROUNDS - 1), F.lit(0)) if inverse else F.sequence(F.lit(0), F.lit(_ROUNDS - 1))

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), n) - at, n)
        swaps = F.xxhash64(*key, turn, F.greatest(at, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swaps, partner).otherwise(at)

    return F.aggregate(rounds, index.cast("long"), swap)


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, max_repeat: float) -> DataFrame:
    """One row per source: ``source_no`` in code-point order (NULL last), its size and its target.

    Sources get ``share`` times all words by weight. A target stops at ``max_repeat``
    times the source's size, and the excess is shared again among the others.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    # One row per source from here on.
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.get(cycle, F.pmod("source_no", F.lit(len(weights)))))
        .withColumn("most", max_repeat * F.col("source_size"))
        .withColumn("reach", F.col("most") / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(everything))
    )
    # Sources reach their limit in order of limit / weight. The level at which the
    # total is spent is set by the first one that doesn't reach its limit.
    before = Window.orderBy("reach", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy("reach", "source_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    leveled = sources.withColumn("level", level)
    chosen = F.min_by("level", F.struct("reach", "source_no")).over(everything)
    open_level = F.min_by(F.when(F.col("level") <= F.col("reach"), F.col("level")), F.when(F.col("level") <= F.col("reach"), F.struct("reach", "source_no")))
    return (
        leveled.withColumn("spent_at", F.coalesce(open_level.over(everything), chosen))
        .withColumn("target", F.when(open_level.over(everything).isNull(), F.col("most")).otherwise(F.least("most", F.col("weight") * F.col("spent_at"))))
        .select("source", "source_no", "source_size", "target")
    )


def place_in_streams(sized: DataFrame, chunk_rows: int = 50_000) -> DataFrame:
    """Each document's first word (``start``) in its source's stream, by two passes of sums:
    inside hashed chunks of a source, then over the chunks' totals."""
    chunks = max(1, -(-sized.count() // chunk_rows))
    dealt = sized.withColumn("chunk", F.pmod("row_key", F.lit(chunks)))
    inside = Window.partitionBy("source_no", "chunk").orderBy("doc_id", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("source_no", "chunk").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("source_no", "chunk", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return (
        dealt.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(bases.hint("merge"), ["source_no", "chunk"])
        .withColumn("start", F.col("base") + F.col("before"))
        .drop("chunk", "base", "before")
    )


def draw_slots(sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The mix as block slots: ``shard``, ``slot``, ``source_no``, ``block``, and how many ``words`` it takes from the block's start.

    A source passes through all its blocks, in a new order each time, until its target is met; only the last slot is cut.
    ``slot`` numbers the whole mix from 0 in its random order, and shards are equal stretches of it.
    """
    n, length = F.col("source_size"), F.lit(block_words)
    planned = (
        sources.where("source_size > 0")
        .withColumn("takes", F.least(F.floor(F.col("target") + 0.5), F.floor("target") + 1).cast("long"))
        .withColumn("blocks", F.ceil(n / length))
        .withColumn("last_words", n - (F.col("blocks") - 1) * length)
    )
    passes = planned.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("takes") / n)))).withColumn(
        "wanted", F.least(n, F.col("takes") - F.col("pass") * n)
    )
    key = [F.lit(seed), F.col("source_no"), F.col("pass")]
    short_at = permuted(F.col("blocks") - 1, F.col("blocks"), key, inverse=True)
    # How many blocks a pass uses: all, or as many as it takes to reach what is wanted.
    before_short = F.ceil(F.col("wanted") / length)
    with_short = F.greatest(F.col("short_at") + 1, F.ceil((F.col("wanted") + length - F.col("last_words")) / length))
    used_blocks = F.when(F.col("wanted") <= F.col("short_at") * length, before_short).otherwise(with_short)
    # One row per source and pass, so these windows are small.
    earlier = Window.orderBy("source_no", "pass").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = (
        passes.where("wanted > 0")
        .withColumn("short_at", short_at)
        .withColumn("used_blocks", used_blocks)
        .withColumn("slots_before", F.coalesce(F.sum("used_blocks").over(earlier), F.lit(0)))
        .withColumn("all_slots", F.sum("used_blocks").over(everything))
    )
    # Slots are listed in two steps, so that a large source is spread over many tasks.
    ranges = counted.withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("used_blocks") - 1) / 4096)))).repartition(
        "source_no", "pass", "range"
    )
    first = F.col("range") * 4096
    slots = ranges.withColumn("index", F.explode(F.sequence(first, F.least(first + 4095, F.col("used_blocks") - 1))))
    used = F.col("index") * length - F.when(F.col("index") > F.col("short_at"), length - F.col("last_words")).otherwise(0)
    own = F.when(F.col("index") == F.col("short_at"), F.col("last_words")).otherwise(length)
    # Dealing all slots at random over equal shards draws each shard's counts by source.
    place = permuted(F.col("slots_before") + F.col("index"), F.col("all_slots"), [F.lit(seed), F.lit("order")])
    return (
        slots.withColumn("words", F.least(own, F.col("wanted") - used))
        .withColumn("slot", place)
        .select(
            F.floor(F.col("slot") * shards / F.col("all_slots")).alias("shard"),
            "slot",
            "source_no",
            permuted(F.col("index"), F.col("blocks"), key).alias("block"),
            "words",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    max_repeat: int = 2,
    block_words: int = 1024,
    shards: int = 64,
    seed: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) and count what it takes.

    Returns the counts and the mix. Counts have one row per document: ``doc_id``,
    ``size`` (words; a NULL text has none), ``source_size``, ``target`` and ``taken``,
    the words taken with repeats, never above ``max_repeat`` times the size. The mix
    has one row per document and slot: ``shard``, ``slot``, ``block``, ``doc_id``,
    ``first_word`` and ``n_words``, and what ``mixed_documents`` needs to find the text. Weights repeat over the sources in code-point
    order, NULL last. The same rows and seed give the same mix. Further columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = _written(docs.select("doc_id", "source", words.alias("size"), _row_key()), "mix-sizes")
    sources = _written(source_targets(sized, weights, share, max_repeat), "mix-sources")
    renamed = sources.withColumnRenamed("source", "name")
    numbered = sized.join(renamed, sized.source.eqNullSafe(renamed.name)).withColumn("record_key", _record_key("source")).drop("name", "source")
    placed = _written(place_in_streams(numbered).drop("row_key"), "mix-places")

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    covered = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    inside = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    until = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    pieces = covered.withColumn("inside", inside).withColumn("until", until)
    slots = draw_slots(sources, block_words, shards, seed)
    # Slots grow with the corpus, though the table of sources they are listed from looks small.
    mix = (
        pieces.join(slots.hint("merge"), ["source_no", "block"])
        .withColumn("n_words", F.least("until", "words") - F.col("inside"))
        .where("n_words > 0")
        .withColumn("first_word", F.col("block") * block_words + F.col("inside") - F.col("start"))
    )
    row = ["doc_id", "size", "source_size", "target"]
    # A document with words is known by its place in its source's stream, so equal ids stay apart.
    taken = mix.groupBy("source_no", "start", *row).agg(F.sum("n_words").alias("taken")).select("source_no", "start", "taken")
    filled = placed.where("size > 0").join(taken.hint("merge"), ["source_no", "start"], "left").select(*row, F.coalesce("taken", F.lit(0)).alias("taken"))
    counts = filled.unionByName(placed.where("size = 0").select(*row, F.lit(0).cast("long").alias("taken")))
    return counts, mix.select("shard", "slot", "block", "source_no", "doc_id", "first_word", "n_words", "size", "start", "record_key")


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``mix`` takes them, with texts cut where the mix cuts them.

    Every partition holds stretches of 256 slots, in the order of the mix.

    A document comes once for every slot that has words of it. Rows that are equal in
    id, text and source stand for each other.
    """
    record = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("record")
    rows = docs.select(record, _row_key()).select("record", _record_key("record.source"))
    # One key deals out the rows for both steps, so whole texts are shuffled once before they are put in order.
    repeats = F.lag(F.lit(True), 1, False).over(Window.partitionBy("record_key").orderBy("record_key"))
    found = rows.withColumn("repeats", repeats).where(~F.col("repeats")).join(mix.hint("merge"), "record_key")
    pieces = F.regexp_extract_all("record.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(pieces, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), "")
    text = F.when(F.col("n_words") == F.col("size"), F.col("record.text")).otherwise(cut)
    stretch = F.floor(F.col("slot") / 256)
    in_order = found.select("slot", "start", "record", text.alias("text")).repartition(stretch).sortWithinPartitions("slot", "start")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return in_order.select(*[changed.get(c, F.col(f"record.`{c}`")).alias(c) for c in docs.columns])
