"""Benchmark passages in a corpus, reworded ones included, by latent semantic retrieval.

Texts are read in short overlapping passages.  Each becomes a TF-IDF vector over
the words of the benchmark, since no other word can add to a similarity with it,
and is projected on the leading singular vectors of such passages.  There it is held
against the benchmark items with which it shares an answer word: one of an
item's rarest words, which are what an answer to it would turn on.  Where the
cosine is high, the surrounding words must contain most of these answer words,
and most of the item's words in their order (the longest common subsequence).

All of this happens where a text is read: no text is moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.kept import kept
from ratecast.llm.words import BARE, distinct, hashed_words, slices

STEP = 12  # words; a passage is two steps long
ITEMS_AT_ONCE = 5000
RANK, SPARE = 128, 16
ANSWER_WORDS = 5
SLICE = 1_500_000
TERMS_AT_ONCE = 600
BLOCK = 1_000  # words


@dataclass
class BenchmarkIndex:
    """Benchmark items, the words they use, and the latent space in which they are looked up."""

    ids: list[int]
    items: list[np.ndarray]
    words: np.ndarray
    idf: np.ndarray = field(default_factory=lambda: np.zeros(0))
    space: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    queries: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.words >> np.uint64(44)).astype(np.int64)] = True

    def terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of benchmark words, and which word each is."""
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        same = self.words[term] == hashes[at]
        return at[same], term[same]


def _steps(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each step of each text begins, and the number of the text."""
    n = -(-np.diff(bounds) // STEP)
    ends = np.cumsum(n)
    text = np.repeat(np.arange(len(n)), n)
    return bounds[text] + STEP * (np.arange(len(text)) - (ends - n)[text]), text


def passage_product(terms: np.ndarray, steps: np.ndarray, sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """X'X ``table``, where X counts the words of every passage of some texts.

    ``terms`` are the words of all texts, ``steps`` the step of its text in which each
    stands, and ``sizes`` the number of words of each text.  Each step is summed once:
    a passage is a step and the next one, so a step meets itself in both of its
    passages (the first step of a text has only one) and each neighbour in one.
    """
    out = np.zeros_like(table)
    text = np.repeat(np.arange(len(sizes)), sizes)
    new = np.r_[np.ones(min(len(terms), 1), bool), (steps[1:] != steps[:-1]) | (text[1:] != text[:-1])]
    row, first = np.cumsum(new) - 1, np.flatnonzero(new)
    step, of = steps[first], text[first]
    times = (1 + (step > 0)).astype(table.dtype)[:, None]
    near = ((step[1:] == step[:-1] + 1) & (of[1:] == of[:-1])).astype(table.dtype)[:, None]
    # Whole texts, few at a time: a small dense matrix of their steps and words is fastest.
    group = (np.cumsum(sizes) - sizes)[text] // TERMS_AT_ONCE
    cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(terms)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a == b:
            continue
        own, at = np.unique(terms[a:b], return_inverse=True)
        i, j = row[a], row[b - 1] + 1
        counts = np.bincount((row[a:b] - i) * len(own) + at, minlength=(j - i) * len(own)).astype(table.dtype).reshape(j - i, len(own))
        sums = counts @ table[own]
        met = sums * times[i:j]
        met[:-1] += sums[1:] * near[i : j - 1]
        met[1:] += sums[:-1] * near[i : j - 1]
        out[own] += counts.T @ met
    return out


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of ``a`` at a time."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        if hit := places.get(x):
            both = row & hit
            row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


def _benchmark_words(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """For every text its benchmark words (``terms``) and the step in which each stands (``steps``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                hashes, bounds = hashed_words(part.column("text"), BARE)
                at, term = index.terms(hashes)
                ends = np.searchsorted(at, bounds)
                step = (at - np.repeat(bounds[:-1], np.diff(ends))) // STEP
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (term, step)]
                yield pa.RecordBatch.from_arrays(lists, names=["terms", "steps"])

    return kept(docs.mapInArrow(run, "terms array<int>, steps array<int>"))


def _sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def _statistics(words: DataFrame, n: int) -> tuple[np.ndarray, int]:
    """In how many texts each of ``n`` benchmark words occurs, and the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 1, np.int64)
        for batch in batches:
            terms = batch.column("terms")
            text = np.repeat(np.arange(len(batch)), _sizes(terms))
            total[:n] += np.bincount(distinct((text * n + terms.flatten().to_numpy()).astype(np.uint64)).astype(np.int64) % n, minlength=n)
            total[n] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 1)), pa.array(total)], names=["term", "n"])

    counts = np.zeros(n + 1, np.int64)
    for term, count in words.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():  # a row per benchmark word
        counts[term] = count
    return counts[:n], int(counts[n])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the matrices of each ``block``."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column("block").to_pylist(), batch.column("sum")):
            part = np.frombuffer(part.as_buffer(), np.float32)
            total[block] = total[block] + part if block in total else part.astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["block", "sum"])


def _latent_space(words: DataFrame, index: BenchmarkIndex) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF vectors of all passages, by a randomised range finder with two power steps.

    The benchmark items are added.  Tasks multiply their own passages; only matrices
    of (benchmark words x rank) are summed, in blocks of ``BLOCK`` words.
    """
    n = len(index.words)
    rank = min(RANK + SPARE, n)

    def multiply(shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            out = np.zeros(table.shape)
            for batch in batches:
                terms, steps = batch.column("terms"), batch.column("steps")
                out += passage_product(terms.flatten().to_numpy(), steps.flatten().to_numpy(), _sizes(terms), table)
            for k in range(0, len(out), BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([out[k : k + BLOCK].astype(np.float32).tobytes()], pa.binary())], names=["block", "sum"])

        return run

    items = [index.terms(x)[1] for x in index.items]
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(n, rank)))[0]
    for _ in range(3):
        total = np.zeros_like(basis)
        shared = words.sparkSession.sparkContext.broadcast((index.idf[:, None] * basis).astype(np.float32))
        parts = words.mapInArrow(multiply(shared), "block int, sum binary").repartition("block").mapInArrow(_summed, "block int, sum binary")
        for block, part in parts.collect():  # one matrix in all
            total[block : block + BLOCK] = np.frombuffer(part).reshape(-1, rank)
        shared.destroy()
        total *= index.idf[:, None]
        # The items weigh as much as the texts, so that the space holds what sets them apart.
        own = np.zeros_like(basis)
        for terms in items:
            np.add.at(own, terms, index.idf[terms][:, None] * (index.idf[terms] @ basis[terms]))
        total = total / max(np.linalg.norm(total), 1e-9) + 4 * own / max(np.linalg.norm(own), 1e-9)
        last, (basis, _) = basis, np.linalg.qr(total)
    _, turn = np.linalg.eigh((m := last.T @ total) + m.T)
    return np.linalg.qr(total @ turn[:, ::-1][:, : min(RANK, rank)])[0]


def build_index(docs: DataFrame, items: list[tuple[int, str]]) -> BenchmarkIndex:
    """Index benchmark items; word statistics and latent space cover every passage of ``docs`` (``text``)."""
    hashes, bounds = hashed_words(pa.array([t for _, t in items], pa.string()), BARE)
    index = BenchmarkIndex([i for i, _ in items], [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])], distinct(hashes))
    words = _benchmark_words(docs, index)
    counts, texts = _statistics(words, len(index.words))
    index.idf = np.log((1 + texts) / (1 + counts)) + 0.1
    index.space = _latent_space(words, index)
    queries = np.stack([index.idf[t] @ index.space[t] for t in (index.terms(x)[1] for x in index.items)])
    index.queries = (queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    return index


def _search(index: BenchmarkIndex, cosine: float, overlap: float, answer: float):
    table = (index.idf[:, None] * index.space).astype(np.float32)
    lists = [x.tolist() for x in index.items]
    weight = dict(zip(index.words.tolist(), index.idf.tolist()))
    rare = [sorted(set(x), key=lambda w: (-weight[w], w))[:ANSWER_WORDS] for x in lists]
    # For each benchmark word the items that it is an answer word of, end to end.
    of_word = np.searchsorted(index.words, np.array([w for r in rare for w in r], np.uint64))
    items = np.repeat(np.arange(len(rare)), list(map(len, rare)))[np.argsort(of_word, kind="stable")]
    many = np.bincount(of_word, minlength=len(index.words))
    first = np.cumsum(many) - many
    rare = list(map(set, rare))

    def found(hashes: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], float]:
        starts, text = _steps(bounds)
        best: dict[tuple[int, int], float] = {}
        at, term = index.terms(hashes)
        step = np.searchsorted(starts, at, side="right") - 1
        # Only passages with one of an item's answer words can hold it: a passage is a step and the next one.
        times = many[term]
        item = items[np.arange(times.sum()) + np.repeat(first[term] - (np.cumsum(times) - times), times)]
        place = np.repeat(step, times)
        before = (place > 0) & (text[place - 1] == text[place])
        pairs = distinct(np.r_[place * len(rare) + item, place[before] * len(rare) - len(rare) + item[before]].astype(np.uint64)).astype(np.int64)
        if not len(pairs):
            return best
        place, item = np.divmod(pairs, len(rare))
        needed = np.zeros(len(starts) + 1, bool)
        needed[place] = needed[place + 1] = True
        mine = needed[step]
        step, term = step[mine], term[mine]
        new = np.flatnonzero(np.r_[True, step[1:] != step[:-1]])
        sums = np.zeros((len(starts) + 1, table.shape[1]), np.float32)
        sums[step[new]] = np.add.reduceat(table[term], new, axis=0)
        follows = np.r_[text[1:] == text[:-1], False]
        for k in range(0, len(pairs), 50_000):
            s, i = place[k : k + 50_000], item[k : k + 50_000]
            passage = sums[s] + sums[s + 1] * follows[s, None]
            near = np.einsum("ij,ij->i", passage, index.queries[i]) >= cosine * np.linalg.norm(passage, axis=1)
            for s, i in zip(s[near].tolist(), i[near].tolist()):
                own, t = lists[i], int(text[s])
                if best.get((t, i), 0) == 1:
                    continue
                around = hashes[max(starts[s] - len(own), bounds[t]) : min(starts[s] + 2 * STEP + len(own), bounds[t + 1])].tolist()
                if len(rare[i].intersection(around)) >= answer * len(rare[i]):
                    share = common_length(own, around) / len(own)
                    if share >= overlap:
                        best[t, i] = max(share, best.get((t, i), 0))
        return best

    return found


def _indexes(texts: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast]:
    """Indexes over the benchmark, ``ITEMS_AT_ONCE`` items each: a larger one takes more passes over the texts, not more memory."""
    items = benchmark.where(F.col("text").rlike("[^\\x00-\\x7F]|[0-9A-Za-z]")).select(F.col("item_id").cast("long"), "text").distinct()
    groups = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    for group in range(groups):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        if some:
            yield texts.sparkSession.sparkContext.broadcast(build_index(texts, sorted(map(tuple, some), key=lambda r: (r[0] is None, r))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", cosine: float = 0.45, overlap: float = 0.75, answer: float = 0.6) -> DataFrame:
    """Pairs of a text and a benchmark item that it contains, word for word or reworded.

    ``benchmark`` has the columns ``item_id`` and ``text``.  Returns the id column,
    ``item_id`` and ``overlap``, the share of the item's words found in order.
    Case and ASCII punctuation don't count.  ``answer`` is the share of the item's
    five rarest words that must be there.  Null and blank texts and items match
    nothing; repeated rows give repeated pairs.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"`{id_column}` {source.schema['id'].dataType.simpleString()}, item_id long, overlap double"

    def search(shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _search(shared.value, cosine, overlap, answer)
            for batch in batches:
                for part in slices(batch, "text", SLICE):
                    pairs = found(*hashed_words(part.column("text"), BARE))
                    ids = part.column("id").take(pa.array([t for t, _ in pairs], pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, pa.array([shared.value.ids[i] for _, i in pairs], pa.int64()), pa.array(list(pairs.values()), pa.float64())], names=[id_column, "item_id", "overlap"])

        return source.mapInArrow(run, schema)

    found = list(map(search, _indexes(source.select("text"), benchmark)))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", cosine: float = 0.45, overlap: float = 0.75, answer: float = 0.6) -> DataFrame:
    """The rows of ``docs`` whose texts contain no benchmark item, all columns as they are; see ``find_leaks``."""

    def clean(rows: DataFrame, shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _search(shared.value, cosine, overlap, answer)
            for batch in batches:
                for part in slices(batch, text_column, SLICE):
                    keep = np.ones(len(part), bool)
                    keep[[t for t, _ in found(*hashed_words(part.column(text_column), BARE))]] = False
                    yield part.filter(pa.array(keep))

        return rows.mapInArrow(run, rows.schema)

    return reduce(clean, _indexes(docs.select(F.col(text_column).alias("text")), benchmark), docs)
