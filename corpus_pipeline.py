"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; its
result is written as Parquet and read again as the next stage's ``docs``. All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import jaccard_join, language_id, mixing, packing, substring_dedup
from tunelake.llm.queries import tokenizer_path
from tunelake.session import new_run_dir

MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; those without letters or with no likely language go.

    Without usable labels no language can be told, and all documents with a letter stay.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model, with_record=True)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("record.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, one document with the smallest id; ids may be NULL or repeated."""
    return jaccard_join.near_duplicate_groups(docs, with_record=True).where("is_first").select("record.*")


def first_of_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without what an earlier document has; a document with nothing else goes."""
    # Short shards: here whole rows travel along, and the workers hold what earlier stages loaded.
    cut = substring_dedup.remove_repeated_strings(docs, carry=tuple(docs.columns), shard_bytes=2 << 20, as_text=True)
    text = F.when(F.col("n_removed") == 0, F.col("carried.text")).otherwise(F.col("kept"))
    rest = cut.withColumn("rest", text).where((F.col("n_removed") == 0) | F.col("rest").rlike(mixing.WORD))
    changed = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return rest.select(*[changed.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts as often as the mix takes them, cut where its blocks end, and in its order.

    A document comes back once for every block that takes words of it; one without words goes.
    """
    _, mix = mixing.mix_sources(docs)
    return mixing.mixed_documents(docs, mix)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 token ids, each with the documents in it. A NULL text is an empty document."""
    windows = packing.cut_windows(packing.tokenize(docs, tokenizer_path()))
    return packing.sequences(windows).select("sequence_id", F.col("pieces.id").alias("doc_ids"), "ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", first_of_repeated_passages),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
