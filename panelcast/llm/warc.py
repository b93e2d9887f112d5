"""Web archives: writes captures as WARC files and assembles captures from the records of such files.

A capture is a transaction of several records: the request sent, the response received
and metadata on both, tied to the response by ``WARC-Concurrent-To``. They may lie in any order and
in different files. A payload that was already stored is not stored again: a revisit
record names the response that holds it.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import text_bytes, without
from panelcast.session import scratch_path
from panelcast.sources.io import table_path

#: Payloads below this size are stored each time.
REVISIT_BYTES = 1000
#: About so many bytes of payload go into one archive file, which a reader holds whole.
FILE_BYTES = 8 << 20

_RECORD = (
    "record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes long, fields map<string,string>, payload binary"
)


def find_revisits(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, ``digest``, ``refers_to``) of each page whose payload of at least ``REVISIT_BYTES`` a page with a larger id holds too.

    Only ids and digests are moved. The holder of a digest is an aggregate, so a payload
    that very many pages share meets in no task. Repeated pages give one row; pages
    without an id refer to none.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digests = pages.select(key, F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).filter(
        F.col("bytes") >= REVISIT_BYTES
    )
    holders = digests.groupBy("digest").agg(F.max(key).alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return digests.join(holders, "digest").filter(F.col(key) != F.col("refers_to")).select(key, "digest", "refers_to").distinct()


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record but for its last line feed, which the text writer adds. Headers without a value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in headers]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], size, block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write each page as a request, a response or revisit, and a metadata record, in gzipped WARC files.

    The payload is the page in UTF-8, empty for a null. White space and control
    characters in a URL are written as %20; a null URL leaves out the target. Pages that
    share an id are each written, under one record id; a page without an id has no record id.
    """
    n = max(1, -(-text_bytes(pages, html) // FILE_BYTES))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    revisits = find_revisits(rows, "id").repartition(n, "id", "digest")
    rows = rows.repartition(n, "id", "digest").join(revisits, ["id", "digest"], "left")
    name = lambda kind, of: F.concat(F.lit(f"<urn:capture:{kind}:"), of.cast("string"), F.lit(">"))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    capture, again = name("response", F.col("id")), F.col("refers_to").isNotNull()
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    request = _record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", name("request", F.col("id"))), ("WARC-Concurrent-To", capture),
         *common, ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    response = _record(
        [("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", capture),
         ("WARC-Refers-To", name("response", F.col("refers_to"))),
         ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         *common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
         ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.concat(http, F.when(again, "").otherwise(F.col("html"))),
    )
    metadata = _record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", name("metadata", F.col("id"))), ("WARC-Concurrent-To", capture),
         *common, ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")),
    )
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("compression", "gzip").text(path)


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in block.split(b"\r\n"))
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, colon, v in lines if colon}


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive file, gzipped or plain. Lengths are followed, never searched for; a cut-off record ends it."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.find(b"\r\n\r\n", at)
        head = _headers(data[at:end])
        size = int(head.get("content-length", -1))
        if end < 0 or size < 0 or end + 4 + size > len(data):
            return
        block, kind = data[end + 4 : end + 4 + size], head.get("warc-type")
        at = data.find(b"WARC/", end + 4 + size)
        record = {
            "record_id": head.get("warc-record-id"), "type": kind, "target_uri": head.get("warc-target-uri"),
            "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
            "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2] or None,
        }
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _headers(http)
            if kind == "response":
                record |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
            else:
                record |= {"payload_bytes": int(fields.get("content-length", 0))}
        else:
            fields = _headers(block)
        yield record | {"fields": list(fields.items())}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files in a folder, one row each."""
    schema = pa.schema([
        *((c, pa.string()) for c in ("record_id", "type", "target_uri", "concurrent_to", "refers_to", "payload_digest")),
        ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
    ])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(parse_records(archive.as_py())), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its id, the response or revisit, the request and the metadata fields.

    Request and metadata are found by the response that they are concurrent to; either
    may be missing and is null then. Records that belong to no response are left out.
    """
    responses = records.filter(F.col("type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"),
        F.struct("type", "target_uri", "refers_to", "payload_digest", "payload_bytes", F.col("fields").alias("http"), "payload").alias("response"),
    )
    others = records.filter(F.col("type").isin("request", "metadata")).filter("concurrent_to IS NOT NULL").groupBy(
        F.col("concurrent_to").alias("capture_id")
    ).agg(
        F.any_value(F.when(F.col("type") == "request", F.struct("record_id", "target_uri")), True).alias("request"),
        F.any_value(F.when(F.col("type") == "metadata", F.col("fields")), True).alias("metadata"),
    )
    return responses.join(others, "capture_id", "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page of the whole table to archives, read them back and say how each was stored."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    path = scratch_path(spark, "archives")
    write_archives(pages, path, "2024-01-01T00:00:00Z")
    captures = assemble_captures(read_archives(spark, path))
    return captures.select(
        F.col("metadata")["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r":(-?\d+)>$", 1).try_cast("long").alias("refers_to"),
    )
