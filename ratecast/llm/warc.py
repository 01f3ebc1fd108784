"""WARC archives as a chunked record table.

A payload is a run of rows (record id, chunk number), never one value: the
writer cuts it into segments of bounded size, and the reader gives a row per
segment with the digest of everything up to it.  Long payloads use the format's
own segments (``continuation`` records), and repeated payloads its ``revisit``
records.

Spark's text writer and reader carry the archives, so any file system Spark
knows will do, and a lost task leaves no half-written file.  A record's header
and its block both end with an empty line, which serves as the line separator.
Archives are gzip files, which Spark reads from start to end in one task.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.kept import SHUFFLES_GO, settings
from ratecast.session import cut_lineage

GAP = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 64 << 20


def _digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


def _clean(value: object) -> str:
    """A header value on one line."""
    return " ".join(str(value).split())


def _record(kind: str, name: str, part: int, size: int, fields: dict[str, object]) -> bytes:
    uid = uuid.UUID(bytes=hashlib.md5(f"{name}/{part}".encode()).digest())
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uid}>"} | fields | {"Content-Length": size}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {_clean(v)}" for k, v in lines.items() if v is not None)]).encode()


def write_archives(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``records`` (``id`` long, ``uri`` string, ``payload`` binary or null, then empty).

    Of the records with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the smallest id holds the payload, and the others revisit it.
    Shorter payloads are always held.  Rows that repeat that smallest id hold it
    too; a row without an id does so only if no equal payload has one.
    """
    records = records.select("id", "uri", F.coalesce("payload", F.lit("").cast("binary")).alias("payload"))
    records = records.withColumns({"sha": F.sha1("payload"), "size": F.octet_length("payload")})
    known = cut_lineage(records.select("id", "sha", "size"))
    first = cut_lineage(known.where(F.col("size") >= min_revisit_bytes).groupBy("sha").agg(F.min("id").alias("first")))
    # Only ids and digests meet on the digest, which one payload may share among very many records.
    again = known.join(first, "sha").where(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
    name = F.concat(F.coalesce(F.col("id").cast("string"), F.lit("-")), F.lit("/"), "sha")
    again = again.select(name.alias("of"), "first").distinct()
    total = known.agg(F.sum("size")).first()[0] or 0
    # With fewer partitions than the session asks for, the join would shuffle once more.
    spark = records.sparkSession
    files = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / ARCHIVE_BYTES))
    # Both sides are dealt to the files before they meet, so payloads are shuffled once.
    dealt = records.withColumn("name", name).repartition(files, "name")
    decided = dealt.join(again.repartition(files, "of").hint("shuffle_hash"), F.col("name") == F.col("of"), "left")
    decided = decided.select("id", "uri", "sha", "size", "first", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pieces(r: dict) -> Iterator[bytes]:
        sha = base64.b32encode(bytes.fromhex(r["sha"])).decode()
        name = f"{r['id']}/{sha}"
        fields = {"WARC-Date": date, "WARC-Target-URI": r["uri"], "WARC-Payload-Digest": f"sha1:{sha}", "X-Source-ID": r["id"]}
        if r["first"] is not None:
            held = uuid.UUID(bytes=hashlib.md5(f"{r['first']}/{sha}/0".encode()).digest())
            profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            yield _record("revisit", name, 0, 0, fields | {"WARC-Profile": profile, "WARC-Refers-To": f"<urn:uuid:{held}>", "X-Refers-To-Source-ID": r["first"], "X-Payload-Length": r["size"]})
            yield b""
            return
        payload, many = memoryview(r["payload"]), r["size"] > chunk_bytes
        origin = f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{name}/0'.encode()).digest())}>"
        for part, start in enumerate(range(0, max(r["size"], 1), chunk_bytes)):
            chunk = payload[start : start + chunk_bytes]
            segment = {"WARC-Segment-Number": part + 1} if many else {}
            if part:
                segment |= {"WARC-Segment-Origin-ID": origin}
            if many and start + chunk_bytes >= r["size"]:
                segment |= {"WARC-Segment-Total-Length": r["size"]}
            yield _record("continuation" if part else "response", name, part, len(chunk), fields | segment)
            yield bytes(chunk)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, n = [], 0
            for i in range(len(batch)):
                for piece in pieces(batch.slice(i, 1).to_pylist()[0]):
                    held.append(piece)
                    n += len(piece)
                    if n > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])
                        held, n = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])

    rows = decided.mapInArrow(run, "value binary")
    with settings(rows.sparkSession, SHUFFLES_GO):
        rows.select(F.col("value").cast("string")).write.options(lineSep=GAP.decode(), compression="gzip").text(path)


class _Reader:
    """Takes an archive's bytes in order and gives its segments; holds one segment at a time."""

    def __init__(self) -> None:
        self.head, self.left, self.fields = b"", -1, {}
        self.parts: list[bytes] = []
        self.name, self.part, self.size, self.state = None, 0, 0, hashlib.sha1()

    def feed(self, data: bytes) -> Iterator[dict]:
        while data:
            if self.left < 0:
                self.head = (self.head + data).lstrip(b"\r\n")
                end = self.head.find(GAP)
                if end < 0:
                    return
                lines = self.head[:end].decode("utf-8", "replace").split("\r\n")
                data, self.head = self.head[end + len(GAP) :], b""
                self.fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                self.left = int(self.fields["content-length"])
            taken, data = data[: self.left], data[self.left :]
            self.parts.append(taken)
            self.left -= len(taken)
            if self.left:
                return
            self.left = -1
            yield self._segment(b"".join(self.parts))
            self.parts = []

    def _segment(self, chunk: bytes) -> dict:
        f, source = self.fields, lambda k: int(v) if (v := self.fields.get(k, "None")) != "None" else None
        kind = f["warc-type"]
        if kind == "continuation":
            self.part += 1
        else:
            self.name, self.kind, self.part, self.size, self.state = f["warc-record-id"], kind, 0, 0, hashlib.sha1()
        self.state.update(chunk)
        self.size += len(chunk)
        revisit = kind == "revisit"
        return {
            "record_id": self.name, "chunk_no": self.part, "source_id": source("x-source-id"), "uri": f.get("warc-target-uri"), "record_type": self.kind, "refers_to": source("x-refers-to-source-id"),
            "bytes_so_far": int(f["x-payload-length"]) if revisit else self.size, "digest_so_far": f["warc-payload-digest"].removeprefix("sha1:") if revisit else _digest(self.state),
            "is_last": "warc-segment-number" not in f or "warc-segment-total-length" in f, "chunk": chunk,
        }


CHUNKS = "record_id string, chunk_no int, source_id long, uri string, record_type string, refers_to long, bytes_so_far long, digest_so_far string, is_last boolean, chunk binary"


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The chunk table of archives that ``write_archives`` wrote: a row per segment, in order within a record.

    ``bytes_so_far`` and ``digest_so_far`` (bare base32 SHA-1) cover the payload
    up to and with that segment, so the row with ``is_last`` has those of the
    full payload; a revisit carries the figures of the payload it refers to.
    ``chunk`` is null without ``with_payload``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, schema = _Reader(), None
        names = [x.split()[0] for x in CHUNKS.split(", ")]
        kinds = dict(string=pa.string(), int=pa.int32(), long=pa.int64(), boolean=pa.bool_(), binary=pa.binary())
        schema = pa.schema([(n, kinds[x.split()[1]]) for n, x in zip(names, CHUNKS.split(", "))])
        for batch in batches:
            rows, n = [], 0
            for line in batch.column("value"):
                for row in reader.feed(line.as_py() + GAP):
                    n += len(row["chunk"]) * with_payload
                    rows.append(row if with_payload else row | {"chunk": None})
                    if n > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, n = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    lines = spark.read.option("lineSep", GAP.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, CHUNKS)
