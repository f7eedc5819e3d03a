"""Corpus jobs over a folder of tables: ``documents``, ``embeddings`` and ``pages``.

Each takes ``(spark, tables_dir)``, applies one operator to its whole table and
returns one row per input row or piece, with checksums in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import (
    fill_middle,
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_store,
    url_filter,
    vector_search,
    warc,
)
from tunelake.session import new_run_dir

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards whose row counts differ by one at most."""
    shards = sharding.shuffle_into_shards(_table(spark, tables_dir, "documents"), n_shards=40)
    return shards.select(
        "record.doc_id",
        "size",
        F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = language_id.train_language_model(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "positions")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector, by integer inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest_by_product(vectors, F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word and line counts and whether it passes the quality rules."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe every record found in it."""
    path = new_run_dir(spark, "archive")
    pages = _table(spark, tables_dir, "pages")
    warc.write_archive(pages, path)
    return warc.read_archive(spark, path).select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 4096 tokens."""
    tokens = packing.tokenize(_table(spark, tables_dir, "documents"), tokenizer_path())
    return packing.cut_windows(tokens).select("sequence_id", F.explode("pieces").alias("piece")).select(
        F.col("piece.id").alias("doc_id"), "piece.start", "piece.length", "piece.ids_crc32", "piece.doc_tokens", "sequence_id", "piece.offset"
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 3, 1, 2 by source takes."""
    counts, _ = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return counts


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, and else by a list of the pages of spam hosts."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES, F.col("host").rlike(r"(^|[.-])spam([.-]|$)"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, linked at 80% of shared 5-word shingles."""
    return jaccard_join.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def cut_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document has."""
    cut = substring_dedup.remove_repeated_strings(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with checksums of the result and of the text restored from it."""
    rearranged = fill_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = fill_middle.original_text(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")]
    return rearranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def store_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and tell where each lies in the stream."""
    path = new_run_dir(spark, "token-store")
    token_store.write_token_store(_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    stored = token_store.read_documents(spark, path)
    return stored.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
