"""Web archives (WARC 1.1) written and read as tables of record chunks.

A page becomes one record, or several segments of one if its payload is long:
each row then is one segment, known by record and segment number, and nothing
handles more than a segment at a time.  Digests are carried along from segment
to segment.  Spark's text writer ends every row with the blank line that ends a
WARC record, so archives can lie in any store that Spark can write to.  They are
compressed files, which Spark reads from start to end in one task each.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nfaudit.llm.common import table
from nfaudit.storage import checkpointed

END = "\r\n\r\n"
#: Characters of a payload in one segment.
SEGMENT = 1 << 18
#: Equal payloads are stored once from this many bytes on.
LEAST_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = "page_id long, chunk_no int, record_type string, refers_to long, chunk_bytes long, payload_bytes long, payload_digest string, last boolean, intact boolean"
_BATCH = 256


def _record(fields: dict[str, object], block: str) -> str:
    head = "\r\n".join(f"{k}: {v}" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\nContent-Length: {len(block.encode())}{END}{block}"


def records(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, date: str, segment: int = SEGMENT) -> Iterator[str]:
    """The page's record, without the blank line at its end, or its segments one by one."""
    size = len(html.encode())
    urn = f"<urn:page:{page_id}>"
    common = {
        "WARC-Record-ID": urn, "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}{END}"
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"} | common, http)
        return
    parts = range(0, max(1, len(html)), segment)
    yield _record({"WARC-Type": "response"} | common | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), http + html[:segment])
    for n, start in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{n}>", "WARC-Date": date, "WARC-Segment-Origin-ID": urn,
            "WARC-Segment-Number": n, "WARC-Segment-Total-Length": size + len(http) if n == len(parts) else None,
        }, html[start:start + segment])


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", segment: int = SEGMENT) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to new archives in ``folder``.

    A null html is an empty payload.  Of equal payloads of ``LEAST_REVISIT``
    bytes or more, the one with the largest page_id is stored; the others are
    revisits that refer to it.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    stored = (
        pages.select("page_id", F.coalesce("html", F.lit("")).alias("html")).where(F.octet_length("html") >= LEAST_REVISIT)
        .groupBy(F.sha1(F.col("html").cast("binary")).alias("digest")).agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1")
    )
    refers_to = F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id")).alias("refers_to")
    ready = rows.join(stored, "digest", "left").select("page_id", "url", "html", "digest", refers_to)

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some, size = [], 0
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for record in records(*row, date, segment):
                    some.append(record)
                    size += len(record)
                    if size > 4 * SEGMENT:
                        yield pa.RecordBatch.from_arrays([pa.array(some, pa.string())], names=["value"])
                        some, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.string())], names=["value"])

    ready.mapInArrow(over, "value string").write.option("lineSep", END).option("compression", "gzip").text(folder)


class Reader:
    """Turns an archive's bytes, given piece by piece, into rows of chunks; holds one header at most."""

    def __init__(self) -> None:
        self.held, self.part, self.left = b"", "warc", 0
        self.warc: dict[str, str] = {}
        self.page: tuple = ()
        self.size = self.total = self.number = 0
        self.sha = hashlib.sha1()

    @staticmethod
    def fields(head: bytes) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}

    @staticmethod
    def page_id(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)(?::\d+)?>", urn or "")
        return int(found[1]) if found else None

    def feed(self, piece: bytes) -> Iterator[tuple]:
        end = END.encode()
        self.held += piece
        while self.held or (self.part == "payload" and not self.left):
            if self.part == "payload":
                taken, self.held = self.held[:self.left], self.held[self.left:]
                self.sha.update(taken)
                self.left -= len(taken)
                self.size += len(taken)
                if self.left:
                    return
                yield self.chunk()
                self.part = "end"
            elif self.part == "end":
                if len(self.held) < len(end):
                    return
                self.held, self.part = self.held[len(end):], "warc"
            else:
                head, found, rest = self.held.partition(end)
                if not found:
                    return
                self.held = rest
                if self.part == "http":
                    self.left -= len(head) + len(end)
                    self.declared, self.part = int(self.fields(head)["content-length"]), "payload"
                    continue
                self.warc, self.size = self.fields(head), 0
                self.left, self.number = int(self.warc["content-length"]), int(self.warc.get("warc-segment-number", 1))
                if self.warc["warc-type"] == "continuation":
                    self.part = "payload"
                else:
                    self.page = self.page_id(self.warc["warc-record-id"]), self.warc["warc-type"], self.page_id(self.warc.get("warc-refers-to"))
                    self.digest, self.total, self.sha, self.part = self.warc["warc-payload-digest"].removeprefix("sha1:"), 0, hashlib.sha1(), "http"

    def chunk(self) -> tuple:
        """The segment just read, with length and digest of the payload up to here; a revisit has those of the payload it stands for."""
        page_id, kind, refers_to = self.page
        self.total += self.size
        if kind == "revisit":
            return page_id, self.number, kind, refers_to, 0, self.declared, self.digest, True, True
        last = "warc-segment-number" not in self.warc or "warc-segment-total-length" in self.warc
        so_far = self.sha.hexdigest()
        return page_id, self.number, kind, refers_to, self.size, self.total, so_far, last, not last or (so_far, self.total) == (self.digest, self.declared)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record chunk of all archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with
    the chunk, so the row marked ``last`` has those of the whole; ``intact`` says
    whether they are what the record declares.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("chunk_no", pa.int32()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_bytes", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()), ("intact", pa.bool_()),
    ])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, out = Reader(), []
        for batch in batches:
            for value in batch.column(0):
                out += reader.feed(value.as_py().encode() + END.encode())
                if len(out) >= _BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return spark.read.option("lineSep", END).text(folder).mapInArrow(over, CHUNKS)


def round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and give each page's record as read back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type``, ``refers_to`` and ``intact``.  Repeated rows are written
    repeatedly.
    """
    write_archives(pages, folder)
    back = read_archives(pages.sparkSession, folder).where("last")
    return back.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record after writing all pages to web archives in the shared checkpoint folder and reading them back."""
    pages = table(spark, tables_dir, "pages")
    base = checkpointed(spark.range(0)).sparkSession.sparkContext.getCheckpointDir()
    return round_trip(pages, f"{base}/archives-{uuid.uuid4().hex}")
