"""Dropping lines that many documents share, from a sorted stream of line digests.

Only digests are shuffled, never lines.  They are partitioned by range and sorted
by digest, then document from the last to the first, then position.  One task
reads such a stream once: the first document of a run keeps the line, and the
later ones lose it as soon as enough of them have gone by.  The range also covers
the document, so a line that stands in every third document is spread over many
tasks.  Only the first and the last run of a partition can go on in a neighbour;
their counts are added up afterwards.

The answer is a small compressed bitmap for each document that loses lines.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.kept import kept
from ratecast.llm.words import slices

ROWS_AT_ONCE = 50_000


def _source(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("sig"), F.col(text_column).alias("text"))


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which lines go from each document, as a compressed bitmap.

    Two lines are the same if they are equal without ASCII white space at both ends
    and with A-Z in lower case.  A line of ``min_chars`` characters or more that
    stands in ``min_docs`` documents or more stays in the one with the largest id
    only, there as often as it occurs.

    Returns ``id``, ``sig`` (a hash of the text) and ``dropped``: a zlib-compressed
    bitmap, one bit per line, set where the line goes; lines after its end stay.
    Documents that keep every line have no row.  Rows that share an id are one
    document; a null id is one too, and comes before all others.  A null text is
    one empty line.
    """
    source, min_docs = _source(docs, id_column, text_column), max(2, min_docs)
    kind = source.schema["id"].dataType.simpleString()
    lines = kept(source.mapInArrow(_digests(min_chars), f"line binary, id {kind}, sig long, place int"))
    order = ["line", F.desc("id")]
    runs = lines.repartitionByRange(*order).sortWithinPartitions(*order, "sig", "place")
    found = kept(runs.mapInArrow(_later(min_docs), f"line binary, id {kind}, sig long, place int, docs long"))

    run = Window.partitionBy("line")
    cut = found.where(F.col("line").isNotNull()).select("id", "sig", "place", F.sum("docs").over(run).alias("docs"), F.max("id").over(run).alias("last"))
    cut = cut.where(F.col("place").isNotNull() & (F.col("docs") >= min_docs) & ~F.col("id").eqNullSafe(F.col("last")))
    gone = found.where(F.col("line").isNull()).select("id", "sig", "place").union(cut.select("id", "sig", "place"))
    return gone.groupBy("id", "sig").agg(F.collect_list("place").alias("places")).mapInArrow(_bitmaps, f"id {kind}, sig long, dropped binary")


def without_lines(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """Take the lines of the bitmaps out of the texts.

    Returns one row per row of ``docs``: the id column, ``n_lines`` (before),
    ``n_dropped``, ``kept_sha256`` (of what stays, joined by line feeds) and, on
    request, that text as ``kept_text``.
    """
    source = _source(docs, id_column, text_column)
    # Texts need no sorting: the bitmaps of a partition fit into a hash table.
    marks = dropped.withColumnsRenamed({"id": "of", "sig": "of_sig"}).hint("shuffle_hash")
    both = source.join(marks, F.col("id").eqNullSafe(F.col("of")) & (F.col("sig") == F.col("of_sig")), "left").select("id", "text", "dropped")
    kind = source.schema["id"].dataType.simpleString()
    result = both.mapInArrow(_cut(with_text), f"id {kind}, n_lines long, n_dropped long, kept_sha256 string" + (", kept_text string" if with_text else ""))
    return result.withColumnRenamed("id", id_column)


def _digests(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                of, places, found = [], [], []
                for row, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    # On bytes, lower() and strip() only know ASCII.
                    for place, line in enumerate(text.lower().split(b"\n") if text else ()):
                        line = line.strip()
                        if len(line) >= 4 * min_chars or len(line.decode(errors="replace")) >= min_chars:
                            of.append(row)
                            places.append(place)
                            found.append(hashlib.blake2b(line, digest_size=16).digest())
                at = pa.array(of, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column("id").take(at), part.column("sig").take(at), pa.array(places, pa.int32())], names=["line", "id", "sig", "place"])

    return run


def _decided(rows: Iterable[tuple], min_docs: int) -> Iterator[tuple]:
    """Lines to drop, as (None, id, sig, place, None).

    Of a run that may go on in a neighbouring partition come those lines that only
    its full count decides, under their digest, and one row with the count so far.
    """
    before, at_edge = None, True
    for line, run in groupby(rows, itemgetter(0)):
        if before:
            yield from _closed(*before, at_edge, min_docs)
            at_edge = False
        docs, waiting = 0, []
        for _, own in groupby(run, itemgetter(1)):
            docs += 1
            if docs < min_docs:
                waiting.extend((docs, *r) for r in own)
            else:
                yield from ((None, *r[1:], None) for r in own)
        before = line, docs, waiting
    if before:
        yield from _closed(*before, True, min_docs)


def _closed(line: bytes, docs: int, waiting: list[tuple], at_edge: bool, min_docs: int) -> Iterator[tuple]:
    if at_edge:
        yield line, waiting[0][2], None, None, docs
        yield from ((*r[1:], None) for r in waiting)
    elif docs >= min_docs:
        yield from ((None, *r[2:], None) for r in waiting if r[0] > 1)


def _later(min_docs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("id").type
                yield from zip(*(c.to_pylist() for c in batch.columns))

        found = _decided(rows(), min_docs)
        while some := list(islice(found, ROWS_AT_ONCE)):
            types = [pa.binary(), kind, pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=["line", "id", "sig", "place", "docs"])

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for places in batch.column("places").to_pylist():
            bits = np.zeros(max(places) + 1, bool)
            bits[places] = True
            maps.append(zlib.compress(np.packbits(bits).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("sig"), pa.array(maps, pa.binary())], names=["id", "sig", "dropped"])


def _cut(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(slices(b, "text") for b in batches):
            out = []
            for text, dropped in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("dropped").to_pylist()):
                text = text or b""
                n, gone = text.count(b"\n") + 1, 0
                if dropped:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(dropped), np.uint8))[:n].tolist()
                    lines, gone = text.split(b"\n"), sum(bits)
                    text = b"\n".join([*(x for x, b in zip(lines, bits) if not b), *lines[len(bits) :]])
                out.append((n, gone, hashlib.sha256(text).hexdigest(), text.decode() if with_text else None))
            columns = [pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))]
            names = ["id", "n_lines", "n_dropped", "kept_sha256", "kept_text"]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns][: 4 + with_text], names=names[: 4 + with_text])

    return run
