"""Token ids in files of 64-bit words.

Each word packs as many ids as fit: its top 4 bits name one of the layouts in
``LAYOUTS``, the other 60 bits hold the ids.  An id of more than 60 bits is an
escape: its word holds the place of the id in the block's list of escapes.  A
block holds the ids of whole documents, with the offset at which each ends, so
that all words of one layout decode in one array operation.  Blocks are the
rows of Parquet files, in ascending order of the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.llm.kept import SHUFFLES_GO, settings
from ratecast.llm.tokens import encode_texts, library_coder
from ratecast.llm.words import slices

# (ids in a word, bits of each)
LAYOUTS = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
ESCAPE = 15
BLOCK_BYTES = 2_000_000


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escapes of an array of unsigned ids."""
    ids = ids.astype(np.uint64)
    bits = np.frexp(ids.astype(np.float64))[1]
    layout = np.where(bits > 60, ESCAPE, 0).astype(np.uint8)
    for k, (count, width) in enumerate(LAYOUTS[1:], 1):
        if count > len(ids):
            break
        wide = np.r_[0, np.cumsum(bits > width, dtype=np.int32)]
        fits = wide[count:] == wide[:-count]
        if not fits.any():
            break
        layout[: len(fits)][fits] = k
    step = np.array([n for n, _ in LAYOUTS] + [0, 1])[layout].tolist()
    at, starts = 0, []
    while at < len(step):
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    kind = layout[starts]
    words = kind.astype(np.uint64) << np.uint64(60)
    for k, (count, width) in enumerate(LAYOUTS):
        of = np.flatnonzero(kind == k)
        for j in range(count if len(of) else 0):
            words[of] |= ids[starts[of] + j] << np.uint64(j * width)
    far = np.flatnonzero(kind == ESCAPE)
    words[far] |= np.arange(len(far), dtype=np.uint64)
    return words, ids[starts[far]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of ``pack``, as unsigned 64-bit numbers."""
    kind = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([n for n, _ in LAYOUTS] + [0, 1])[kind]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for k, (count, width) in enumerate(LAYOUTS):
        of = np.flatnonzero(kind == k)
        for j in range(count if len(of) else 0):
            ids[starts[of] + j] = (words[of] >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    far = kind == ESCAPE
    ids[starts[far]] = escapes[(words[far] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def write_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, add ``end_id``, and write all ids in ascending order of the id column.

    A null text counts as empty and leaves only the end id.  Rows with a null
    id come first; rows that share an id are ordered by their text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, before = library_coder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", BLOCK_BYTES):
                ids, bounds = encode_texts(rows.column("text"), coder)
                ids, ends = np.insert(ids, bounds[1:], end_id), bounds[1:] + np.arange(1, len(bounds))
                words, escapes = pack(ids)
                block = {"part": part, "ids_before": before, "n_ids": len(ids), "doc_ids": rows.column("id"), "ends": ends, "words": words.tobytes(), "escapes": escapes.tobytes()}
                yield pa.RecordBatch.from_pylist([block | {"doc_ids": block["doc_ids"].to_pylist(), "ends": ends.tolist()}], schema=layout)
                before += len(ids)
        pa.default_memory_pool().release_unused()

    layout = pa.schema([("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("words", pa.binary()), ("escapes", pa.binary())])
    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    with settings(docs.sparkSession, SHUFFLES_GO):
        ordered.mapInArrow(run, "part int, ids_before long, n_ids long, doc_ids array<long>, ends array<long>, words binary, escapes binary").write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: per document its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    blocks = spark.read.parquet(path)
    # One row per file part, so the running total is over as many rows as there were write tasks.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("part").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = unpack(np.frombuffer(b["words"], np.uint64), np.frombuffer(b["escapes"], np.uint64)).astype("<u4")
                ends = np.array(b["ends"], np.int64)
                starts = np.r_[0, ends[:-1]]
                sums = [zlib.crc32(ids[x:y]) for x, y in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(np.full(len(ends), b["part"], np.int32)), pa.array(starts + b["ids_before"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    docs = blocks.select("part", "ids_before", "doc_ids", "ends", "words", "escapes").mapInArrow(run, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, F.col("part") == F.col("of")).select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
