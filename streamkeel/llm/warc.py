"""Content-addressed web archive: payloads stored once by digest, record headers apart.

An archive is a folder with two Parquet tables:

``payloads``: ``content`` (SHA-256 of the bytes), ``payload`` and ``first_id``, one row per distinct payload;
``headers``: ``page_id``, ``record_type``, ``refers_to``, ``content`` and ``header``, the record's exact WARC header.

Records are put together again by joining the two on ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: Says of a revisit record that its payload's digest equals that of the record it refers to.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digits: Column) -> Column:
    """A 40-digit hexadecimal SHA-1 digest in upper-case base32 (RFC 4648)."""
    digits = [F.lpad(F.conv(F.substring(hex_digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uuid(page_id: Column) -> Column:
    digits = F.md5(F.coalesce(page_id.cast("string"), F.lit("")))
    return F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def _field(header: Column, name: str) -> Column:
    """The value of a header line, empty if there is none."""
    return F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Archive one record per row of ``pages``; ``folder`` must not exist yet.

    The payload is the column's UTF-8 bytes, null counting as empty.  Of the
    records with equal payloads of at least ``min_revisit_bytes`` bytes, the
    smallest id is a ``response`` and the others are ``revisit`` records that
    refer to it; smaller payloads are all responses.  A row that repeats the
    response's id is a response too, and rows without an id are revisits unless
    all copies lack one.  Line breaks in a url are percent-encoded, as they
    would end its header line.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("content", F.sha2("payload", 256))
    # equal payloads meet in the map-side aggregate, so a hot page is sent once per task
    records.groupBy("content").agg(
        F.first("payload").alias("payload"), F.min("page_id").alias("first_id")
    ).write.parquet(f"{folder}/payloads")

    first = pages.sparkSession.read.parquet(f"{folder}/payloads").select("content", "first_id")
    size = F.octet_length("payload")
    narrow = records.select(
        "page_id", "url", "content", size.alias("size"), base32(F.sha1("payload")).alias("digest")
    )
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    target = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: <urn:uuid:"), _uuid(F.col("page_id")),
        F.lit(f">{CRLF}WARC-Date: {captured_at}{CRLF}WARC-Target-URI: "), target,
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Profile: {PROFILE}{CRLF}WARC-Refers-To: <urn:uuid:"), _uuid(F.col("first_id")), F.lit(">")))
        .otherwise(""),
        F.lit(f"{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string"),
        F.lit(CRLF + CRLF),
    )
    narrow.join(first, "content").select(
        "page_id",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
        "content",
        header.alias("header"),
    ).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived record with its header and full payload, put together by a join.

    Each stored payload's digest is taken again and must match.  Record type
    and SHA-1 come from the header, whose ids, digest and length must fit the
    record and its payload.  A damaged archive fails, as does a header without
    its payload.  All this is taken from header and payload before the join, so
    a reader that drops these two doesn't shuffle them.
    """
    intact = F.sha2("payload", 256) == F.col("content")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("content"))).cast("string")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        F.when(intact, F.col("content")).otherwise(damaged).alias("content"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("stored_digest"),
    )
    header = F.col("header")
    refers_to = F.when(F.col("refers_to").isNull(), "").otherwise(
        F.concat(F.lit("<urn:uuid:"), _uuid(F.col("refers_to")), F.lit(">"))
    )
    headers = spark.read.parquet(f"{folder}/headers").select(
        "page_id",
        _field(header, "WARC-Type").alias("record_type"),
        "refers_to",
        "content",
        "header",
        F.regexp_extract(_field(header, "WARC-Payload-Digest"), "^sha1:(.*)$", 1).alias("payload_digest"),
        _field(header, "Content-Length").alias("block_bytes"),
        (
            (_field(header, "WARC-Type") == F.col("record_type"))
            & (_field(header, "WARC-Record-ID") == F.concat(F.lit("<urn:uuid:"), _uuid(F.col("page_id")), F.lit(">")))
            & (_field(header, "WARC-Refers-To") == refers_to)
        ).alias("fits_record"),
    )
    block_bytes = F.when(F.col("record_type") == "revisit", F.lit(0)).otherwise(F.col("payload_bytes"))
    fits = (
        F.col("fits_record")
        & (F.col("payload_digest") == F.col("stored_digest"))
        & (F.col("block_bytes") == block_bytes.cast("string"))
    )
    unfit = F.raise_error(F.concat(F.lit("damaged header or no payload for content "), F.col("content"))).cast("boolean")
    records = headers.join(payloads, "content", "left").where(F.when(fits, F.lit(True)).otherwise(unfit))
    return records.drop("stored_digest", "block_bytes", "fits_record")


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records of :func:`read_archive` as WARC files: header, then the block of a response.

    A WARC record ends with two line breaks, so Spark's text writer, given
    those as its line separator, writes the format as it stands.
    """
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    records.select(F.concat(F.col("header").cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", CRLF + CRLF
    ).text(folder)
