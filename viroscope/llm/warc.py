"""Writing web pages to WARC archives and reading archives back.

Large records are written in segments: a first record and continuation records that name
its identifier.  The reader groups continuations by that identifier, puts them in order,
checks the total length and undoes the chunked transfer framing.  Pages whose content an
earlier record holds become revisit records without content.

Spark's text source does the file work, wherever archives are stored: a record begins
with a version line, which therefore serves as the separator of lines.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viroscope.llm.storage import new_folder, read, stored

VERSION = b"WARC/1.1\r\n"
BEGINNING = b"WARC/1."      # of a record of either version
BETWEEN = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHARED = 1000               # bytes of content from which a page can be a revisit
SEGMENT = 1 << 16           # bytes of a record's block, at most
CHUNK = 1 << 13             # bytes of a transfer chunk

RECORD = """origin string, id string, type string, uri string, page_id string, refers_to string, digest string,
            segment int, segmented boolean, total long, whole boolean, block binary"""


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"{name}: {value}".encode() for name, value in [*headers, ("Content-Length", len(block))]
             if value is not None]
    return VERSION + b"\r\n".join(lines) + BETWEEN + block


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing.  A chunk ends inside anything that looks like the start of a record."""
    marks = {m.start() + 4 for m in re.finditer(re.escape(VERSION), payload)}
    edges = sorted({0, len(payload), *range(0, len(payload), CHUNK), *marks})
    parts = [b"%x\r\n%b\r\n" % (end - start, payload[start:end]) for start, end in zip(edges, edges[1:])]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked framing; raises ValueError if it is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where its size says")
        at += 2


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for every page to archive files below ``path``.

    Of pages with equal content of at least ``SHARED`` bytes, the one with the largest key is
    a response and the others revisit it.  A null page is empty; a null key is written as
    none and counts as the smallest; of rows that repeat key and content, one is the response.
    """
    content = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = stored(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), content.alias("payload"),
                               F.sha1(content).alias("digest"), F.monotonically_increasing_id().alias("row")), "pages")
    newest = F.struct(F.col("key").isNotNull(), "key", "row")
    first = stored(rows.filter(F.octet_length("payload") >= SHARED).groupBy("digest")
                   .agg(F.max(newest).alias("first"), F.count("*").alias("n")).filter("n > 1")
                   .select("digest", F.col("first.row").alias("first"), F.col("first.key").cast("string").alias("first_key")),
                   "shared-pages")
    revisit = F.coalesce(F.col("first") != F.col("row"), F.lit(False))
    records = rows.join(first, "digest", "left").select(
        F.col("key").cast("string"), "url", "row", "digest", F.octet_length("payload").alias("size"),
        F.when(revisit, F.col("first")).alias("first"), F.when(revisit, F.col("first_key")).alias("first_key"),
        F.when(~revisit, F.col("payload")).alias("payload"))
    run = hashlib.sha256(path.encode()).hexdigest()[:16]

    def identifier(row: int) -> str:
        return f"<urn:uuid:{run[:8]}-{run[8:12]}-8{run[13:16]}-8{row >> 48:03x}-{row & (1 << 48) - 1:012x}>"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, link, row, digest, size, refers, refers_key, payload in zip(*batch.columns):
                uri = link.as_py() and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", link.as_py())
                common = [("WARC-Type", "revisit" if refers.is_valid else "response"),
                          ("WARC-Record-ID", identifier(row.as_py())), ("WARC-Target-URI", uri),
                          ("X-Page-ID", page.as_py()),
                          ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest.as_py())).decode())]
                if refers.is_valid:
                    out.append(_record([*common, ("WARC-Refers-To", identifier(refers.as_py())),
                                        ("X-Refers-To-Page-ID", refers_key.as_py()), ("WARC-Profile", PROFILE)],
                                       HTTP + b"Content-Length: %d" % size.as_py() + BETWEEN))
                    continue
                block = HTTP + b"Transfer-Encoding: chunked" + BETWEEN + chunked(payload.as_py())
                if len(block) <= SEGMENT:
                    out.append(_record(common, block))
                    continue
                starts = range(0, len(block), SEGMENT)
                for i, start in enumerate(starts):
                    headers = [*common, ("WARC-Segment-Number", 1)] if not i else [
                        ("WARC-Type", "continuation"), ("WARC-Record-ID", identifier(row.as_py())[:-1] + f"#{i}>"),
                        ("WARC-Segment-Origin-ID", identifier(row.as_py())), ("WARC-Segment-Number", i + 1),
                        ("WARC-Segment-Total-Length", len(block) if i + 1 == len(starts) else None)]
                    out.append(_record(headers, block[start:start + SEGMENT]))
            yield pa.record_batch({"record": pa.array(out, pa.binary())})

    (records.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", BETWEEN.decode()).option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives at ``path``, of WARC 1.0 or 1.1, segments apart.

    ``whole`` is false for a record with less content than it declares.
    """
    pieces = spark.read.option("lineSep", BEGINNING.decode()).text(path).select(F.col("value").cast("binary"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(headers: dict[str, str], block: bytes) -> dict:
            get, size = headers.get, int(headers.get("content-length", 0))
            name = get("warc-record-id")
            return {"origin": get("warc-segment-origin-id", name), "id": name, "type": get("warc-type"),
                    "uri": get("warc-target-uri"), "page_id": get("x-page-id"), "refers_to": get("x-refers-to-page-id"),
                    "digest": get("warc-payload-digest"), "segment": int(get("warc-segment-number", 1)), "segmented": "warc-segment-number" in headers,
                    "total": int(headers["warc-segment-total-length"]) if "warc-segment-total-length" in headers else None,
                    "whole": len(block) >= size, "block": block[:size]}

        schema = pa.schema([("origin", pa.string()), ("id", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                            ("page_id", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                            ("segment", pa.int32()), ("segmented", pa.bool_()), ("total", pa.int64()), ("whole", pa.bool_()), ("block", pa.binary())])
        headers, block = None, b""
        for batch in batches:
            out = []
            for piece in batch.column(0).to_pylist():
                if headers is not None and len(block) < int(headers.get("content-length", 0)):
                    block += BEGINNING + piece        # content that looks like the start of a record
                    continue
                if headers is not None:
                    out.append(row(headers, block))
                    headers = None
                if not piece:                       # before the first record of a file
                    continue
                head, _, block = piece.partition(BETWEEN)
                headers = {k.strip().lower(): v.strip() for k, _, v in (
                    line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
        if headers is not None:
            yield pa.RecordBatch.from_pylist([row(headers, block)], schema)

    return pieces.mapInArrow(parse, RECORD)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit of the archives at ``path``, put together.

    Columns: ``page_id``, ``uri``, ``record_type``, ``payload`` (of a response), ``payload_bytes``,
    ``payload_digest`` (hex SHA-1), ``refers_to`` (the page that a revisit refers to) and ``complete``:
    all segments are there, their length is the declared one and the digest is right.
    """
    records = read_records(spark, path)
    names = ["type", "uri", "page_id", "refers_to", "digest"]
    segment = F.struct("segment", "block")
    alone = records.filter("not segmented").select(F.array(segment).alias("parts"), "total", "whole", *names)
    # only the segments of large records need to find each other
    grouped = records.filter("segmented").groupBy("origin").agg(
        F.sort_array(F.collect_list(segment)).alias("parts"), F.max("total").alias("total"), F.min("whole").alias("whole"),
        *[F.max(F.when(F.col("type") != "continuation", F.col(c))).alias(c) for c in names]).drop("origin")
    parts = alone.union(grouped)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                block = b"".join(p["block"] for p in row["parts"])
                complete = bool(row["whole"]) and row["total"] in (None, len(block)) and [
                    p["segment"] for p in row["parts"]] == list(range(1, len(row["parts"]) + 1))
                declared = (row["digest"] or "").removeprefix("sha1:")
                digest = base64.b32decode(declared).hex() if len(declared) == 32 else None
                head, _, payload = block.partition(BETWEEN)
                if row["type"] == "revisit":
                    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                    payload, size = None, int(length[1]) if length else None
                else:
                    if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
                        try:
                            payload = unchunked(payload)
                        except ValueError:
                            complete = False
                    size, found = len(payload), hashlib.sha1(payload).hexdigest()
                    complete, digest = complete and digest in (None, found), found
                out.append({"page_id": row["page_id"], "uri": row["uri"], "record_type": row["type"], "payload": payload,
                            "payload_bytes": size, "payload_digest": digest, "refers_to": row["refers_to"],
                            "complete": complete})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("page_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                ("complete", pa.bool_())]))

    return parts.filter("type in ('response', 'revisit')").mapInArrow(join, """page_id string, uri string,
        record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string, complete boolean""")


def archive_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive all ``pages`` at ``out`` (by default a new shared folder) and list what the archives hold."""
    path = out or new_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return read_pages(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "complete")
