"""A content-addressed web archive.

Payload bytes are stored once, compressed, under their SHA-256 digest; the exact
header of every record is stored apart. Joining both on the digest gives back
each original record, and the digest of its bytes is checked on the way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.session import ship_package

# Says that a revisit record stands for a payload with the same digest.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        payloads = [(x or "").encode() for x in batch.column("payload").to_pylist()]
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch.column("id"),
                "digest": [hashlib.sha256(x).hexdigest() for x in payloads],
                "packed": pa.array([packer.compress(x) for x in payloads], pa.binary()),
            }
        )


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [zstandard.ZstdDecompressor().decompress(x) for x in batch.column("packed").to_pylist()]
        for payload, digest in zip(payloads, batch.column("digest").to_pylist()):
            if hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"archive is damaged: stored bytes differ from digest {digest}")
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("header"), batch.column("digest"), pa.array(payloads, pa.binary())],
            ["id", "header", "digest", "payload"],
        )


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write a record per row under ``path``: ``payloads`` and ``headers``.

    Of the records with equal payloads of at least ``min_revisit_bytes``, that with
    the smallest id is a response and the others are revisits that refer to it;
    all smaller ones are responses. A NULL payload is empty. Line breaks in a URL
    are percent-encoded. ``date`` is the capture time given in every header.
    Further columns are ignored.
    """
    ship_package(pages.sparkSession)
    kind = pages.schema[id_col].dataType.simpleString()
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    (
        source.select("id", "payload")
        .mapInArrow(_compress, f"id {kind}, digest string, packed binary")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.min("packed").alias("packed"))
        .write.parquet(f"{path}/payloads")
    )
    firsts = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_id")
    content = F.coalesce("payload", F.lit(""))
    records = source.select("id", "url", F.octet_length(content).alias("size"), F.sha2(content, 256).alias("digest")).join(firsts, "digest")
    revisits = (F.col("size") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def record_id(of: str) -> Column:
        return F.concat(F.lit("<urn:record:"), F.coalesce(F.col(of).cast("string"), F.lit("none")), F.lit(">"))

    safe_url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", safe_url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisits, F.concat(line("WARC-Refers-To", record_id("first_id")), line("WARC-Profile", F.lit(_SAME_PAYLOAD)))).otherwise(""),
        line("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
    )
    records.select("id", "digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark, path: str) -> DataFrame:
    """Every original record: ``id``, ``header``, ``digest``, ``payload``, and from the header
    ``record_type`` and ``refers_to`` (text, NULL for a response).

    Fails if stored bytes don't match their digest.
    """
    ship_package(spark)
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    joined = headers.join(payloads.select("digest", "packed"), "digest").select("id", "header", "digest", "packed")
    kind = headers.schema["id"].dataType.simpleString()
    records = joined.mapInArrow(_restore, f"id {kind}, header string, digest string, payload binary")
    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:record:([^>]*)>\r\n", 1)
    return records.select(
        "*",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.nullif(refers, F.lit("")).alias("refers_to"),
    )


def record_bytes(records: DataFrame) -> DataFrame:
    """The records as they stand in a WARC file: header, payload and two line breaks."""
    return records.select("id", F.concat(F.encode("header", "UTF-8"), "payload", F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
