"""Removing passages that repeat anywhere in a corpus, by level-wise doubling.

A window of words can only repeat if the shorter windows inside it do.  So short
windows are looked up first, and only where one repeats is it extended to twice
its length, until the full length is reached or no candidate is left.

Below the full length a window is looked up by one short window inside it, the
one with the smallest hash.  Equal full windows choose equal short ones, so
nothing is lost, while neighbours mostly share their choice: far fewer rows are
moved than there are words.  At the full length the hashes of a block of texts
travel as packed arrays, one per bucket of hashes, and a bit comes back for each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.kept import kept, kept_matches
from ratecast.llm.words import distinct, hashed_words, slices, window_hashes

BUCKET_WINDOWS = 2_000_000


def smallest(values: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` neighbours the place of its smallest value, the first of equal ones."""
    place, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        size += step
    return place


def choices(words: np.ndarray, bounds: np.ndarray, window: int, length: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring full windows that choose the same short window: text, first window, number of windows, hash."""
    sizes = np.maximum(np.diff(bounds) - window + 1, 0)
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - sizes), sizes)
    if wanted is not None:
        at = at[wanted[at]]
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = window_hashes(words, length)
    place = smallest(hashes, window - length + 1)[at]
    new = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(at) != 1)])
    text = np.searchsorted(bounds, at[new], side="right") - 1
    return text, at[new] - bounds[text], np.diff(np.r_[new, len(at)]), hashes[place[new]]


def _covered(runs: list[list[dict]], bounds: np.ndarray) -> np.ndarray:
    """Which places lie in the runs found in each text."""
    mark = np.zeros(bounds[-1] + 1, np.int64)
    flat = np.array([(b + r["first"], r["n"]) for b, found in zip(bounds.tolist(), runs) for r in found], np.int64).reshape(-1, 2)
    np.add.at(mark, flat[:, 0], 1)
    np.add.at(mark, flat.sum(axis=1), -1)
    return np.cumsum(mark[:-1]) > 0


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeats(docs: DataFrame, window: int = 35, shortest: int | None = None, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """Drop every word that lies in a window of ``window`` words whose sequence also starts anywhere else.

    Returns one row per input row: the id column, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the words kept, joined by one space) and, on request,
    those words as ``kept_text``, null where nothing was removed.  All copies of a
    passage go, and windows are judged on the input.  Null and blank texts have no
    words.  A repeated row repeats its own text, so its windows count as repeated.
    ``shortest`` is the length of the first level, half the window by default.
    """
    source = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("sig"), F.col(text_column).alias("text"))
    length = min(window, shortest or (window + 1) // 2)
    kind = source.schema["id"].dataType.simpleString()
    # Rows without ``first`` describe a text, the others a run of its windows.
    table = kept(source.mapInArrow(_first_level(window, length), f"id {kind}, sig long, first int, n int, h long, sha string"))
    texts, runs = table.where(F.col("first").isNull()), table.where(F.col("first").isNotNull()).drop("sha")
    block = f"block long, texts array<struct<id: {kind}, sig: bigint, text: string, runs: array<struct<first: int, n: int>>>>"
    while True:
        again = runs.groupBy("h").agg(F.count("*").alias("times")).where(F.col("times") > 1).select(F.col("h").alias("repeated"))
        alive = runs.join(again, F.col("h") == F.col("repeated")).groupBy("id", "sig").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
        alive = kept(alive.withColumnsRenamed({"id": "of", "sig": "of_sig"}))
        length = min(2 * length, window)
        # From here on only texts with candidates are read.
        if length == window:
            break
        source = kept_matches(source.select("id", "sig", "text"), alive, {"sig": "of_sig", "id": "of"})
        runs = kept(source.mapInArrow(_next_level(window, length), f"id {kind}, sig long, first int, n int, h long"))

    blocks = kept_matches(source.select("id", "sig", "text"), alive, {"sig": "of_sig", "id": "of"}, lambda df: df.select("id", "sig", "text", "runs").mapInArrow(_blocks, block))
    total = alive.select(F.explode("runs.n").alias("n")).agg(F.sum("n")).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_WINDOWS))
    sent = blocks.mapInArrow(_send(window, buckets), "bucket int, block long, hashes binary")
    answers = sent.groupBy("bucket").applyInArrow(_answer, "bucket int, of long, bits binary")
    answers = answers.groupBy("of").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))
    changed = blocks.join(answers, F.col("block") == F.col("of")).select("texts", "answers")
    changed = changed.mapInArrow(_cut(window, buckets, with_text), f"of {kind}, of_sig long, n_removed long, cut_sha string, kept_text string").dropDuplicates(["of", "of_sig"])
    both = texts.join(changed, F.col("id").eqNullSafe(F.col("of")) & (F.col("sig") == F.col("of_sig")), "left")
    result = [F.col("id").alias(id_column), F.col("n").cast("long").alias("n_words"), F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("cut_sha", "sha").alias("kept_sha256")]
    return both.select(*result, *(["kept_text"] if with_text else []))


def _runs(part: pa.RecordBatch, found: tuple[np.ndarray, ...]) -> list[pa.Array]:
    text, first, n, h = found
    at = pa.array(text)
    return [part.column("id").take(at), part.column("sig").take(at), pa.array(first, pa.int32()), pa.array(n, pa.int32()), pa.array(h.view(np.int64))]


def _first_level(window: int, length: int):
    names = ["id", "sig", "first", "n", "h", "sha"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = hashed_words(part.column("text"))
                whole = [_digest((t or "").encode().split()) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("sig"), pa.nulls(len(part), pa.int32()), pa.array(np.diff(bounds), pa.int32()), pa.nulls(len(part), pa.int64()), pa.array(whole, pa.string())], names=names)
                runs = _runs(part, choices(words, bounds, window, length))
                yield pa.RecordBatch.from_arrays([*runs, pa.nulls(len(runs[0]), pa.string())], names=names)

    return run


def _next_level(window: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = hashed_words(part.column("text"))
                wanted = _covered(part.column("runs").to_pylist(), bounds)
                yield pa.RecordBatch.from_arrays(_runs(part, choices(words, bounds, window, length, wanted)), names=["id", "sig", "first", "n", "h"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of a few megabytes to a row, so that answers have an address."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text"):
            texts = pa.StructArray.from_arrays(part.columns, names=part.schema.names)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), texts)], names=["block", "texts"])
            number += 1


def _windows(texts: pa.StructArray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the candidate windows of a block, and its texts' bounds."""
    words, bounds = hashed_words(texts.field("text"))
    at = np.flatnonzero(_covered(texts.field("runs").to_pylist(), bounds))
    return at, window_hashes(words, window)[at], bounds


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _send(window: int, buckets: int):
    """The distinct hashes of each block in ascending order, cut into buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                hashes = distinct(_windows(texts.values, window)[1])
                to = _bucket(hashes, buckets)
                cuts = np.r_[np.flatnonzero(np.r_[True, np.diff(to) != 0]), len(to)] if len(to) else np.zeros(1, int)
                parts = [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(to[cuts[:-1]], pa.int32()), pa.array([number] * len(parts), pa.int64()), pa.array(parts, pa.binary())], names=["bucket", "block", "hashes"])

    return run


def _answer(sent: pa.Table) -> pa.Table:
    """For each array of hashes a bit per hash: whether another block sent it too."""
    parts = [np.frombuffer(x, np.uint64) for x in sent.column("hashes").to_pylist()]
    every = np.concatenate(parts)
    order = np.argsort(every, kind="stable")
    same = np.diff(every[order]) == 0
    twice = np.empty(len(every), bool)
    twice[order] = np.r_[same, False] | np.r_[False, same]
    ends = np.cumsum([len(p) for p in parts])
    bits = [np.packbits(twice[e - len(p) : e]).tobytes() for e, p in zip(ends.tolist(), parts)]
    return pa.table({"bucket": sent.column("bucket"), "of": sent.column("block"), "bits": pa.array(bits, pa.binary())})


def _cut(window: int, buckets: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, answers in zip(batch.column("texts"), batch.column("answers").to_pylist()):
                texts = texts.values
                at, hashes, bounds = _windows(texts, window)
                order = np.argsort(hashes)
                new = np.r_[True, np.diff(hashes[order]) != 0]
                which, times = np.empty(len(order), np.int64), np.diff(np.r_[np.flatnonzero(new), len(order)])
                which[order] = np.cumsum(new) - 1
                sizes = np.bincount(_bucket(hashes[order][new], buckets), minlength=buckets)
                bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=sizes[a["bucket"]]) for a in sorted(answers, key=lambda a: a["bucket"])]
                repeated = (np.concatenate(bits).astype(bool) | (times > 1))[which]
                mark = np.zeros(bounds[-1] + 1, np.int64)
                mark[at[repeated]] += 1
                mark[at[repeated] + window] -= 1
                gone, out = np.cumsum(mark[:-1]) > 0, []
                for text, a, b in zip(texts.field("text").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    left = [w for w, g in zip(text.encode().split(), gone[a:b].tolist()) if not g]
                    out.append((b - a - len(left), _digest(left), b" ".join(left).decode() if with_text else None))
                columns = [pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([texts.field("id"), texts.field("sig"), *columns], names=["of", "of_sig", "n_removed", "cut_sha", "kept_text"])

    return run
