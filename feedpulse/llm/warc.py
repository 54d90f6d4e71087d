"""Derived records of a web archive: metadata and plain text of every response.

A response record yields two others, linked to it by WARC-Refers-To and to each other by
WARC-Concurrent-To: ``metadata`` with the source's headers and digests, and ``conversion``
with the visible text of the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.html import html_to_text

_END = "\r\n\r\n"


def _header(block: Column, name: str) -> Column:
    """Value of a header line, null if there is none."""
    value = F.regexp_extract(block, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.trim(value), F.lit(""))


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _record_id(kind: str) -> Column:
    """An id that is the same each time the record is derived."""
    h = F.md5(F.concat(F.lit(f"{kind} "), F.col("refers_to")))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws(
        "-", *[F.substring(h, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]),
        F.lit(">"))


def derived_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records.

    records: record (binary), whole WARC records.  Only responses with a record id yield
    output; null and damaged records yield none.  Columns: record_id, type, refers_to,
    concurrent_to, target_uri, date, content_type, block, block_digest, and record, the
    whole derived record as bytes.  A response whose Content-Type is not text or XHTML, such as an
    image, has a metadata record only.  Pages are read as UTF-8 unless the response names
    Latin-1.
    """
    def latin(content: Column) -> Column:
        return F.decode(content, "ISO-8859-1")

    def rest(content: Column, head: Column) -> Column:
        return F.substring(content, F.length(head) + len(_END) + 1, F.length(content))

    parts = (
        records.select(F.col("record").alias("source"))
        .withColumn("head", F.substring_index(latin(F.col("source")), _END, 1))
        .where(F.lower(_header(F.col("head"), "WARC-Type")) == "response")
        .withColumn("refers_to", _header(F.col("head"), "WARC-Record-ID"))
        .where("refers_to IS NOT NULL")
        .withColumn("size", _header(F.col("head"), "Content-Length").try_cast("int"))
        .withColumn("content", rest(F.col("source"), F.col("head")))
        .withColumn("content", F.substring(F.col("content"), F.lit(1), F.coalesce(
            "size", F.length("content"))))
        .withColumn("http_head", F.substring_index(latin(F.col("content")), _END, 1))
        .withColumn("payload", rest(F.col("content"), F.col("http_head"))))
    is_latin = F.coalesce(_header(F.col("http_head"), "Content-Type"), F.lit("")) \
        .rlike("(?i)charset=[\"']?(iso-8859-1|latin-?1|windows-1252)")
    is_text = F.coalesce(_header(F.col("http_head"), "Content-Type"), F.lit("text/html")) \
        .rlike("(?i)^(text/|application/xhtml)")
    page = F.when(is_latin, latin(F.col("payload"))).otherwise(F.col("payload").cast("string"))
    named = parts.select(
        "refers_to", _header(F.col("head"), "WARC-Target-URI").alias("target_uri"),
        _header(F.col("head"), "WARC-Date").alias("date"), "http_head",
        _header(F.col("head"), "WARC-Block-Digest").alias("source_digest"),
        F.coalesce(_header(F.col("head"), "WARC-Payload-Digest"), _digest(F.col("payload")))
        .alias("payload_digest"), is_text.alias("is_text"), html_to_text(page).alias("text"))
    metadata = F.concat_ws(
        "\r\n", F.concat(F.lit("source-block-digest: "), "source_digest"),
        F.concat(F.lit("source-payload-digest: "), "payload_digest"),
        F.regexp_replace("http_head", r"(?m)^(?=.)", "source-header: "), F.lit(""))

    def derived(kind: str, other: str, content_type: str, block: Column) -> Column:
        return F.struct(_record_id(kind).alias("record_id"), F.lit(kind).alias("type"),
                        F.when(F.col("is_text"), _record_id(other)).alias("concurrent_to"),
                        F.lit(content_type).alias("content_type"), block.cast("binary").alias("block"))

    out = named.select("refers_to", "target_uri", "date", "payload_digest", F.inline(F.array(
        derived("metadata", "conversion", "application/warc-fields", metadata),
        derived("conversion", "metadata", "text/plain; charset=UTF-8", F.col("text")))), "is_text") \
        .where("is_text OR type = 'metadata'").drop("is_text") \
        .withColumn("block_digest", _digest(F.col("block")))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in (
        ("WARC-Type", F.col("type")), ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Refers-To", F.col("refers_to")), ("WARC-Concurrent-To", F.col("concurrent_to")),
        ("WARC-Target-URI", F.col("target_uri")), ("WARC-Date", F.col("date")),
        ("WARC-Block-Digest", F.col("block_digest")), ("Content-Type", F.col("content_type")),
        ("Content-Length", F.length("block").cast("string")))], F.lit(""), F.lit(""))
    return out.withColumn("record", F.concat(head.cast("binary"), "block", F.lit(_END).cast("binary")))
