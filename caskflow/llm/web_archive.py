"""A content-addressed archive of WARC records.

An archive is two tables. ``payloads`` has each distinct payload once, under its SHA-256
digest. ``headers`` has every record's header bytes, exactly as they were, and the digest of
its payload. ``read_records`` joins the two back to the original records; ``read_facts``
reads what the records say and how their payloads measure, without moving payload bytes.
Both digest the stored bytes again, and mark a payload that does not match its address.

``page_headers`` and ``page_payloads`` write web pages as WARC 1.1 records: the first page
with a payload is a response, later pages with an equal payload revisit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.session import join_path

END = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest as WARC files write it: every five bytes are eight letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS32, BASE32)


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The headers and payloads of records (record_id, header, payload) read from WARC files.
    A null payload stays null."""
    digest = F.sha2("payload", 256)
    return (records.select("record_id", "header", digest.alias("digest"), F.col("payload").isNotNull().alias("stored")),
            records.where(F.col("payload").isNotNull()).select(digest.alias("digest"), "payload"))


def page_payloads(pages: DataFrame) -> DataFrame:
    """(digest, payload) of every page: its html in UTF-8, empty for null."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    return pages.select(payload.alias("payload")).select(F.sha2("payload", 256).alias("digest"), "payload")


def page_headers(pages: DataFrame, fewest_bytes: int = 0) -> DataFrame:
    """The WARC headers of all pages: record_id, header, digest and stored.

    Of pages with equal payloads of ``fewest_bytes`` or more, the one with the smallest
    page_id is a response and the others revisit it, without a payload of their own
    (``stored`` is false). Shorter payloads are all responses. A null url is left empty.
    Rows that repeat a page_id are records of their own and, with equal html, of equal type.
    Only page_id, url and html are read.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    measured = (pages.select("page_id", "url", payload.alias("payload"))
                .select("page_id", "url", F.sha2("payload", 256).alias("digest"), sha1_base32(F.col("payload")).alias("sha1"),
                        F.octet_length("payload").alias("bytes")))
    first = (measured.where(F.col("bytes") >= fewest_bytes).groupBy("digest").agg(F.min("page_id").alias("first")))
    typed = (measured.join(first, "digest", "left")
             .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))))
    stored = F.col("refers_to").isNull()
    fields = {
        "WARC-Type": F.when(stored, "response").otherwise("revisit"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Refers-To": F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        "Content-Length": F.when(stored, F.col("bytes")).otherwise(0).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")) for name, value in fields.items()]
    return typed.select(F.col("page_id").alias("record_id"),
                        F.encode(F.concat(F.lit("WARC/1.1" + END), *lines, F.lit(END)), "UTF-8").alias("header"),
                        "digest", stored.alias("stored"))


def write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both tables under the new folder ``path``, each distinct payload once."""
    headers.write.parquet(join_path(path, "headers"))
    payloads.dropDuplicates(["digest"]).write.parquet(join_path(path, "payloads"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record, intact): the bytes of every record, as a WARC file holds them."""
    payloads = spark.read.parquet(join_path(path, "payloads")).withColumn("intact", F.sha2("payload", 256) == F.col("digest"))
    headers = spark.read.parquet(join_path(path, "headers"))
    address = F.when(F.col("stored"), F.col("digest"))
    body = F.coalesce("payload", F.lit(b""))
    return (headers.withColumn("digest", address).join(payloads, "digest", "left")
            .select("record_id", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"),
                    F.coalesce("intact", F.col("digest").isNull()).alias("intact")))


def header_field(header: Column, name: str) -> Column:
    """The value of a field of a WARC header, null if it has none."""
    return F.nullif(F.regexp_extract(F.decode(header, "UTF-8"), f"\\r\\n{name}: ([^\\r]*)\\r\\n", 1), F.lit(""))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """What an archive of pages says: page_id, payload_bytes, payload_digest, record_type,
    refers_to and intact.

    Size and digest are measured on the stored payload that a record has or revisits;
    ``intact`` says whether that payload still has its address and the record's own digest.
    """
    payloads = spark.read.parquet(join_path(path, "payloads")).select(
        "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"), (F.sha2("payload", 256) == F.col("digest")).alias("whole"))

    def page(field: str) -> Column:
        return F.regexp_extract(header_field(F.col("header"), field), "page:(-?[0-9]+)>", 1).cast("bigint")

    said = header_field(F.col("header"), "WARC-Payload-Digest")
    return spark.read.parquet(join_path(path, "headers")).join(payloads, "digest", "left").select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        header_field(F.col("header"), "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.coalesce(F.col("whole") & (said == F.concat(F.lit("sha1:"), "payload_digest")), F.lit(False)).alias("intact"))
