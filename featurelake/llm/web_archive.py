"""A web archive that stores every payload once, under its digest.

``write_archive`` keeps two Parquet datasets: ``payloads`` (SHA-256 and bytes, one row
per distinct payload) and ``records`` (the exact WARC header and HTTP header of every
record, and the digest of its payload). ``original_records`` checks every stored payload
against its digest and joins the two into complete WARC records; ``read_records`` reads these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.session import run_dir

MIN_REVISIT_BYTES = 1000
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"


def _header(capture_time: str) -> Column:
    """The WARC header of one record, ending with the empty line."""
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    page = lambda column: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("record_type") == "revisit"
    length = F.lit(len(HTTP_HEADER)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    no_breaks = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Target-URI", no_breaks),
        line("WARC-Date", F.lit(capture_time)),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", page("original")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
    )


def write_archive(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    capture_time: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page below ``path``, a new folder.

    Of records with equal payloads of at least 1,000 bytes, the one with the largest id is the response
    and the others revisit it. Null html is an empty payload, a null url an empty one; rows that
    repeat an id and payload are all responses.
    """
    pages = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
        F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8").alias("payload"),
    )
    digest = F.sha2("payload", 256)
    (
        pages.groupBy(digest.alias("digest"))
        .agg(F.first("payload").alias("payload"))
        .write.option("compression", "zstd").parquet(f"{path}/payloads")
    )
    records = pages.select(
        "page_id", "url", digest.alias("digest"), F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    originals = (
        records.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("original_digest"))
        .agg(F.max("page_id").alias("original"))
    )
    revisits = F.coalesce(F.col("page_id") != F.col("original"), F.col("original").isNotNull())
    (
        records.join(originals, F.col("digest") == F.col("original_digest"), "left")
        .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
        .select(_header(capture_time).alias("warc_header"), F.lit(HTTP_HEADER).alias("http_header"), "digest")
        .write.option("compression", "zstd").parquet(f"{path}/records")
    )


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("warc_header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as a WARC file holds it: ``record`` is header, HTTP header and (but for revisits) payload.

    ``payload`` is the full payload of every record, revisits included. Stops with an error when a stored
    payload does not match the digest it is stored under.
    """
    intact = F.sha2("payload", 256) == F.col("digest")
    checked = F.when(intact, F.col("digest")).otherwise(F.raise_error(F.lit("a stored payload does not match its digest")))
    payloads = spark.read.parquet(f"{path}/payloads").select(checked.alias("digest"), "payload")
    records = spark.read.parquet(f"{path}/records")
    body = F.when(_field("WARC-Type", r"(\w+)") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    whole = F.concat(F.encode("warc_header", "UTF-8"), F.encode("http_header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
    return records.join(payloads, "digest").select(
        _field("WARC-Record-ID", f"<{ID_PREFIX}([^>]*)>").cast("long").alias("page_id"), whole.alias("record"), "payload"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """What the header of each complete record says, with size and SHA-1 of the record's full payload.

    Stops with an error when a record's length or payload is not what its header says.
    """
    # The header ends with the first empty line; its last line needs its line break to be found.
    header = F.concat(F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1), F.lit("\r\n"))
    read = original_records(spark, path).select(
        header.alias("warc_header"), F.octet_length("record").alias("size"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
    )
    length = F.octet_length("warc_header") + 2 + _field("Content-Length", r"(\d+)").cast("long") + 4
    intact = (F.col("size") == length) & (_field("WARC-Payload-Digest", r"sha1:(\w+)") == F.col("payload_digest"))
    return read.select(
        _field("WARC-Record-ID", f"<{ID_PREFIX}([^>]*)>").cast("long").alias("page_id"),
        "payload_bytes",
        F.when(intact, F.col("payload_digest")).otherwise(F.raise_error(F.lit("a record does not match its header"))).alias("payload_digest"),
        _field("WARC-Type", r"(\w+)").alias("record_type"),
        _field("WARC-Refers-To", f"<{ID_PREFIX}([^>]*)>").cast("long").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list the archive's records."""
    path = run_dir(spark, "web-archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_records(spark, path)
