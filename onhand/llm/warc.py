"""Writing pages as WARC archives and reading archives back, damaged ones included."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.session import new_run_dir
from onhand.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER = b"\x1f\x8b\x08"                       # how a gzip member begins
HEAD_END = re.compile(rb"\r\n(?:(\r\n)|WARC/1\.[01]\r\n)")     # or the next record
START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


def revisits(pages: DataFrame, min_bytes: int = 1000, id_col: str = "page_id",
             html_col: str = "html") -> DataFrame:
    """(id, refers_to) of pages whose payload another page with a larger id also has."""
    body = F.coalesce(F.col(html_col), F.lit(""))
    prints = (pages.where(F.col(id_col).isNotNull() & (F.octet_length(body) >= min_bytes))
              .select(F.col(id_col).alias("__id"), F.sha1(body.cast("binary")).alias("__sha1")))
    last = prints.groupBy("__sha1").agg(F.max("__id").alias("refers_to"), F.count("*").alias("n"))
    return (prints.join(last.where("n > 1"), "__sha1").where("__id < refers_to")
            .select("__id", "refers_to").distinct())


def write_warc(pages: DataFrame, path: str, min_bytes: int = 1000, records_per_file: int = 20000,
               id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one WARC record per page into the new folder ``path``, on any Spark file system.

    Of pages with equal html of at least ``min_bytes`` bytes, the one with the largest id is
    the response and the others are revisits that refer to it. Records are plain text, so
    Spark's text writer lays them down, with the blank lines that end a record as its line
    separator. A null html is an empty payload, a null url an empty URI, and a page with a
    null id is always a response.
    """
    spark = pages.sparkSession
    # Written first, so that the planner knows its size when it chooses the join.
    revisits(pages, min_bytes, id_col, html_col).write.parquet(f"{path}-revisits")
    known = spark.read.parquet(f"{path}-revisits")
    body = F.coalesce(F.col(html_col), F.lit(""))
    again = F.col("refers_to").isNotNull()
    record = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")),
                                F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, body))
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]", "")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record(F.col(id_col)),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "),
                               record(F.col("refers_to")))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.sha1(body.cast("binary")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    (pages.select(id_col, url_col, html_col).join(known, F.col(id_col) == F.col("__id"), "left")
     .select(F.concat(head, block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file)
     .text(path))


def _member(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``at``, or None if it fails its checks."""
    unpack = zlib.decompressobj(wbits=31)
    parts, pos = [], at
    try:
        while not unpack.eof and pos < len(data):
            parts.append(unpack.decompress(data[pos:pos + 65536]))
            pos += 65536
    except zlib.error:
        return None
    if not unpack.eof:
        return None
    return b"".join(parts), min(pos, len(data)) - len(unpack.unused_data)


def _record(data: bytes, at: int) -> tuple[dict[str, str], int, int] | None:
    """Headers (lower-case names), block start and block end of the record at ``at``.

    None if the record is damaged: no headers, no length, a block cut short or not followed
    by two line ends, or a payload that does not match its digest.
    """
    if data[at:at + 6] != b"WARC/1":
        return None
    blank = HEAD_END.search(data, at)
    end = blank.start() if blank and blank[1] else at
    lines = data[at:end].split(b"\r\n")[1:]
    headers = {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace")
               for k, colon, v in (x.partition(b":") for x in lines) if colon}
    if not headers.get("content-length", "").isdigit():
        return None
    start = end + 4
    stop = start + int(headers["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        return None
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and re.fullmatch("sha1:[0-9a-f]{40}", digest):
        if hashlib.sha1(_payload(data, headers, start, stop)).hexdigest() != digest[5:]:
            return None
    return headers, start, stop


def _payload(data: bytes, headers: dict[str, str], start: int, stop: int) -> memoryview:
    """The record's block without its HTTP headers."""
    if headers.get("content-type", "").startswith("application/http"):
        cut = data.find(b"\r\n\r\n", start, stop)
        start = cut + 4 if cut >= 0 else stop
    return memoryview(data)[start:stop]


def salvage(data: bytes, members: bool = True
            ) -> Iterator[tuple[int, int, dict[str, str] | None, memoryview | None]]:
    """Records and gaps of an archive: (start, end, headers, payload), the last two None for gaps.

    Records may be plain or in gzip members (unless ``members`` is false), also mixed. A member
    may hold any number of records; they and the gaps between them have its start and end.
    After a record that fails its checks, the next version line or member that starts a sound
    record ends the gap.
    """
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        found, packed = [], members and data[at:at + 3] == MEMBER
        if packed:
            member = _member(view, at)
            inner = list(salvage(member[0], members=False)) if member else []
            if any(row[2] is not None for row in inner):
                found = [(member[1], *row[2:]) for row in inner]
        elif record := _record(data, at):
            found = [(record[2] + 4, record[0], _payload(data, *record))]
        if found:
            if gap is not None:
                yield gap, at, None, None
                gap = None
            for row in found:
                yield at, *row
            at = found[0][0]
        else:
            gap = at if gap is None else gap
            ahead = START.search(data, at + 1)
            at = ahead.start() if ahead else len(data)
    if gap is not None:
        yield gap, len(data), None, None


ARCHIVE_SCHEMA = ("file string, start long, end long, record_type string, record_id string, "
                  "url string, refers_to string, payload_digest string, payload_bytes long, "
                  "payload binary")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every sound record below ``path``, and every quarantined byte range as type ``damaged``.

    ``payload_digest`` is computed from the payload that was read; a revisit has the digest
    that it declares and no payload. One task reads one file, so archives should be written
    in files that fit a task's memory. A missing or empty file gives no rows.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([
            (n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
            for n, t in (c.split() for c in ARCHIVE_SCHEMA.split(", "))])
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, held = [], 0
                for start, end, head, payload in salvage(content.as_py()):
                    row = {"file": name, "start": start, "end": end, "record_type": "damaged"}
                    if head is not None:
                        kind = head.get("warc-type")
                        own = kind != "revisit"
                        row |= {"record_type": kind, "record_id": head.get("warc-record-id"),
                                "url": head.get("warc-target-uri"),
                                "refers_to": head.get("warc-refers-to"),
                                "payload_digest": hashlib.sha1(payload).hexdigest() if own else
                                head.get("warc-payload-digest", "").removeprefix("sha1:"),
                                "payload_bytes": len(payload) if own else None,
                                "payload": bytes(payload) if own and payloads else None}
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 500
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path)
    return files.select("path", "content").mapInArrow(parse, ARCHIVE_SCHEMA)


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record holds."""
    path = new_run_dir(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1)
    records = read_warc(spark, path, payloads=False).where("record_type <> 'damaged'").select(
        F.expr("try_cast(regexp_extract(record_id, '<urn:page:(-?[0-9]+)>', 1) as bigint)")
        .alias("page_id"),
        F.expr("try_cast(regexp_extract(refers_to, '<urn:page:(-?[0-9]+)>', 1) as bigint)")
        .alias("refers_to"), "record_type", "payload_digest", "payload_bytes")
    records.write.parquet(f"{path}-records")
    records = spark.read.parquet(f"{path}-records")
    sizes = (records.where("record_type = 'response'").groupBy("payload_digest")
             .agg(F.max("payload_bytes").alias("__bytes")))
    first = records.where("record_type = 'response'")
    again = records.where("record_type = 'revisit'").drop("payload_bytes").join(
        sizes.withColumnRenamed("__bytes", "payload_bytes"), "payload_digest", "left")
    return first.unionByName(again).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
