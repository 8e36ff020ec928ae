"""Content-addressed web archive.

A WARC record is a header and a payload. Equal payloads are stored once under their SHA-256 digest,
record headers are stored byte for byte in a table of their own, and a join gives back each original
record. Both parts are Parquet tables in one folder, so the archive can be read from any executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"


def _record_id(page: Column) -> Column:
    """A stable name-based identifier: the same page and url give the same record."""
    digest = F.md5(page)
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archive(
    pages: DataFrame,
    path: str,
    date: str = "2026-01-01T00:00:00Z",
    least_revisit: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write a WARC record for each row of ``pages`` under ``path``, a folder that must not exist yet.

    The payload is the page in UTF-8; null is empty. Among equal payloads of at least ``least_revisit``
    bytes the one with the largest id is a response and the others are revisits of it; shorter payloads
    are responses each. A null url is written as an empty target. ``date`` is the WARC-Date of all records.
    Rows that repeat an id and a payload are written each, all of the same type.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"), payload.alias("payload"))
    facts = rows.select(
        "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest"), F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("size")
    )
    # The largest id of each payload holds it; the aggregate combines before it shuffles, so copies stay cheap.
    holders = facts.groupBy("digest").agg(F.max("page_id").alias("holder"))
    marked = facts.join(holders, "digest", "left")
    revisit = (F.col("size") >= least_revisit) & (F.col("page_id") < F.col("holder"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(CRLF))

    url = F.regexp_replace("url", r"[\r\n]", "")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(page)),
        line("WARC-Date", date),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.upper("sha1"))),
        F.when(revisit, line("WARC-Refers-To", _record_id(F.col("holder").cast("string")))).otherwise(""),
        F.when(revisit, line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")).otherwise(""),
        line("Content-Type", "text/html; charset=utf-8"),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
        F.lit(CRLF),
    )
    headers = marked.select(
        "page_id", "digest", "size", F.when(revisit, F.col("holder")).alias("refers_to"), F.encode(header, "utf-8").alias("header")
    )
    headers.write.option("compression", "zstd").parquet(f"{path}/headers")
    # Only one row of each payload moves with its bytes.
    held = holders.select(F.col("digest").alias("held"), "holder")
    contents = rows.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"), "payload")
    once = contents.join(held, (F.col("digest") == F.col("held")) & F.col("page_id").eqNullSafe(F.col("holder")))
    once.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, refers_to, digest, record, payload): each original record, header and body, and its full payload.

    The stored digest is verified on the payload; a payload that is missing or differs is an error.
    """
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    checked = payloads.select(
        "digest",
        F.when(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(F.lit("payload differs from its digest"))).alias("payload"),
    )
    joined = headers.join(checked, "digest", "left")
    payload = F.coalesce("payload", F.raise_error(F.lit("payload is missing")).cast("binary"))
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    end = F.lit((CRLF + CRLF).encode())
    return joined.select("page_id", "refers_to", "digest", F.concat("header", body, end).alias("record"), payload.alias("payload"))


def header_field(record: Column, name: str) -> Column:
    """A named field of a record's header; an empty text if it has none."""
    head = F.substring_index(F.decode(record, "iso-8859-1"), CRLF + CRLF, 1)
    return F.regexp_extract(head, rf"(?m)^{name}: ([^\r\n]*)", 1)
