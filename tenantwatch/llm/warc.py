"""Web archives (WARC 1.1) in which repeated payloads are stored once."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, url string, payload string"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary ``data`` in upper-case base32, as archives write it."""
    digits = F.upper(F.sha1(data))
    groups = (F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, payload_bytes, payload_digest and refers_to of each page; payloads themselves don't move.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest page_id holds the response; the others refer to it. A null
    html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    heads = pages.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    firsts = (
        heads.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
    )
    refers = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("_first") != F.col("page_id")), F.col("_first"))
    return heads.join(firsts, "payload_digest", "left").select("page_id", "payload_bytes", "payload_digest", refers.alias("refers_to"))


def _record_id(page_id: Column) -> Column:
    h = F.md5(F.concat(F.lit("page "), page_id.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves its line out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")) for name, value in fields))


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes one record per row of ``pages`` (unique page_id, url, html) to gzip-packed WARC files in the new folder ``path``.

    Each record gets fresh headers. A revisit keeps the HTTP headers and
    names the response that has its payload. Line breaks in a URL are
    percent-encoded; a missing URL becomes ``urn:page:<page_id>``.
    Records end in two line ends, which Spark's text writer adds.
    """
    found = resolve_revisits(pages, least_bytes)
    rows = pages.select("page_id", "url", "html").join(found, "page_id")
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    page_id, again = F.col("page_id"), F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}"),
        _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes").cast("string"))),
        F.lit(END),
    )
    block = F.concat(http, F.when(again, "").otherwise(F.coalesce("html", F.lit(""))))
    head = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.coalesce(url, F.concat(F.lit("urn:page:"), page_id.cast("string")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Profile", F.when(again, REVISIT)),
        ("WARC-Refers-To", F.when(again, _record_id(F.col("refers_to")))),
        ("Page-ID", page_id.cast("string")),
        ("Refers-To-Page-ID", F.col("refers_to").cast("string")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    record = rows.withColumn("block", block).select(F.concat(F.lit(f"WARC/1.1{END}"), head, F.lit(END), "block").alias("value"))
    record.write.option("lineSep", END * 2).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the packed archives in ``path``; revisits have no payload of their own.

    Records are cut by their stated lengths, so a payload may hold anything.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for row in _records(gzip.decompress(content)):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, RECORD)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split(END)[1:])


def _records(data: bytes) -> Iterator[dict]:
    at = 0
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at)
        head = _fields(data[at:stop])
        end = stop + 4 + int(head["Content-Length"])
        http = data.index(b"\r\n\r\n", stop + 4)
        revisit = head["WARC-Type"] == "revisit"
        yield {
            "page_id": int(head["Page-ID"]),
            "record_type": head["WARC-Type"],
            "payload_bytes": int(_fields(data[stop + 4 : http])["Content-Length"]),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": int(head["Refers-To-Page-ID"]) if revisit else None,
            "url": head["WARC-Target-URI"],
            "payload": None if revisit else data[http + 4 : end].decode("utf-8"),
        }
        at = end + 4
