"""A web archive that stores every payload once, under its digest.

An archive folder holds two tables. ``payloads`` has each distinct payload
with its SHA-256. ``records`` has the exact header of every WARC record, with
the digest of the payload that belongs to it. Records are rebuilt by joining
the two, and can be handed over as ordinary WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlworks.llm.scratch import SavedTable
from mlworks.llm.skew import join_facts
from mlworks.session import shared_path, table_path

BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
NO_ID = "ffffffff-0000-0000-0000-000000000000"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_RECORD = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers write it: five hexadecimal digits make four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*parts), PLAIN_DIGITS, BASE32_DIGITS)


def record_uri(page_id: Column) -> Column:
    """A record id that holds the page id in its last 16 digits."""
    digits = F.lower(F.lpad(F.hex(page_id), 16, "0"))
    uuid = F.concat(F.lit("00000000-0000-0000-"), F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 12))
    return F.concat(F.lit("<urn:uuid:"), F.coalesce(uuid, F.lit(NO_ID)), F.lit(">"))


def page_of_uri(header: Column, field: str) -> Column:
    """The page id in a header field written by :func:`record_uri`; null if there is none."""
    uuid = F.regexp_extract(header, rf"\r\n{field}: <urn:uuid:(00000000-[0-9a-f-]+)>", 1)
    digits = F.substring(F.replace(uuid, F.lit("-"), F.lit("")), 17, 16)
    return F.when(uuid != "", F.conv(digits, 16, -10).cast("long"))


def _header(recorded_at: str) -> Column:
    """WARC and HTTP header of a page; a revisit's block is the HTTP header alone."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("refers_to").isNotNull()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_uri(F.col("page_id"))),
        ("WARC-Date", F.lit(recorded_at)),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Refers-To", F.when(revisit, record_uri(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), http)


def store_pages(pages: DataFrame, folder: str, min_bytes: int = 0,
                recorded_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` to the archive in ``folder``, which must be new.

    ``pages`` needs ``page_id`` (a long), ``url`` and ``html``; other columns
    are ignored. The payload is the whole html in UTF-8, empty if null. Of
    equal payloads of at least ``min_bytes`` bytes, the row with the largest
    ``page_id`` is the response and the others revisit it; rows that share
    that id are all responses. A null id counts as smaller than all others.
    A null url has no header line, and line breaks in one are written as
    ``%0D`` and ``%0A``. Tables without a capture time give ``recorded_at``.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    contents = pages.select("page_id", "url", payload.alias("payload")).withColumn("content", F.sha2("payload", 256))
    groups = SavedTable(contents.groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("page_id").alias("response_id")), "payload-groups")
    described = contents.select("page_id", "url", "content", F.length("payload").cast("long").alias("payload_bytes"),
                                base32_sha1(F.col("payload")).alias("payload_digest"))
    original = F.col("page_id").eqNullSafe(F.col("response_id")) | (F.col("payload_bytes") < min_bytes)
    (join_facts(described, groups.df, "content", F.col("page_id"))
     .withColumn("refers_to", F.when(~original, F.col("response_id")))
     .select("content", _header(recorded_at).alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/records"))
    groups.drop()
    (contents.groupBy("content").agg(F.count(F.lit(1)).alias("copies"), F.any_value("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive: ``header``, ``payload``, ``payload_bytes`` and ``payload_digest``.

    Revisits get the payload they refer to. Each stored payload is hashed
    again; a job that meets a damaged or missing one fails and names it.
    """
    whole = F.sha2("payload", 256) == F.col("content")
    checked = F.when(whole, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "content")).cast("binary"))
    stored = (spark.read.parquet(f"{folder}/payloads").withColumn("payload", checked)
              .select("content", "copies", "payload", F.length("payload").cast("long").alias("payload_bytes"),
                      base32_sha1(F.col("payload")).alias("payload_digest")))
    records = spark.read.parquet(f"{folder}/records")
    found = join_facts(records, stored, "content", F.col("header"))
    present = F.when(F.col("payload_bytes").isNotNull(), F.col("payload_bytes")).otherwise(
        F.raise_error(F.concat(F.lit("missing payload "), "content")).cast("long"))
    return found.select("header", "payload", present.alias("payload_bytes"), "payload_digest")


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write restored records as gzipped WARC files; revisits go without their payload."""
    body = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), "").otherwise(F.col("payload").cast("string"))
    (records.select(F.concat("header", body)).write
     .option("lineSep", END_OF_RECORD).option("compression", "gzip").text(folder))


def archived_pages(records: DataFrame) -> DataFrame:
    """What the records' own headers say of each page, beside size and digest of the payload found."""
    return records.select(
        page_of_uri(F.col("header"), "WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        page_of_uri(F.col("header"), "WARC-Refers-To").alias("refers_to"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table and report every record read back."""
    archive = shared_path(spark, "llm", "page-archive", fresh=True)
    store_pages(spark.read.parquet(table_path(folder, "pages")), archive)
    return archived_pages(restore_records(spark, archive))
