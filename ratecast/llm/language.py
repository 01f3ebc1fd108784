"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Each text becomes the relative frequencies of its letter pairs and triples,
weighted by how few texts have them.  Document frequencies cover all labelled
texts.  The weights are learned with follow-the-regularised-leader and an
elastic-net penalty, which leaves most of them at zero, on a bounded sample per
language.  Part of that sample is kept from the learning and sets a temperature,
so that a score of 0.9 is right about nine times in ten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.words import slices

BUCKETS = 1 << 16
SLICE = 250_000  # bytes of text at a time; its n-grams take some 70 times the room
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, weights with the TF-IDF factors in them (a row per language), biases and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every letter pair and triple of all texts, and each text's bounds in them; a text without letters has none."""
    plain = [t or "" for t in texts.to_pylist()]
    # Two blanks between texts keep n-grams from crossing.
    points = _letters()[np.frombuffer(("  " + "  ".join(plain) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = np.flatnonzero(points)
    before, this, after = (points[at + d].astype(np.uint64) for d in (-1, 0, 1))
    pair = (this * np.uint64(0x9E3779B97F4A7C15) + after * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)
    triple = ((before * np.uint64(0xD6E8FEB86659FD93)) ^ (this * np.uint64(0xA0761D6478BD642F) + after * np.uint64(0xE7037ED1A0B428DB))) * np.uint64(0x9FB21C651E98DF25) >> np.uint64(48)
    starts = np.cumsum([0, *(len(t) + 2 for t in plain)])
    return np.stack([pair, triple], axis=1).ravel().astype(np.int64), 2 * np.searchsorted(at, starts)


def _document_counts(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last entry counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found, bounds = grams(part.column("text"))
                for first in range(0, len(part), 64):
                    ends = bounds[first : first + 65]
                    seen = np.zeros((len(ends) - 1, BUCKETS), bool)
                    seen[np.repeat(np.arange(len(ends) - 1), np.diff(ends)), found[ends[0] : ends[-1]]] = True
                    total[:-1] += seen.sum(axis=0)
                total[-1] += len(part)
        has = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(has.astype(np.int32)), pa.array(total[has])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS + 1)
    for bucket, n in texts.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS + 1 rows
        counts[bucket] = n
    return counts


def _sample(texts: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``per_language`` texts of each language as buckets and relative frequencies, chosen by a hash of ``key`` and text.

    Rows with the same key and text count as one, so that copies without a key can't flood the sample.
    """
    drawn = F.xxhash64("key", "text")
    sizes = texts.groupBy("lang").agg(F.approx_count_distinct(drawn).alias("count"))
    share = F.lit(float(per_language)) / F.col("count")
    chosen = texts.join(F.broadcast(sizes), "lang").where(F.pmod(drawn, F.lit(1 << 30)) < share * (1 << 30)).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found, bounds = grams(part.column("text"))
                each = [np.unique(found[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([x.astype(np.int32) for x, _ in each], pa.list_(pa.int32())), pa.array([n for _, n in each], pa.list_(pa.int64()))], names=["lang", "buckets", "counts"])

    # The order, and so the model, must not depend on which task ends first.
    rows = chosen.select("lang", "text").mapInArrow(run, "lang string, buckets array<int>, counts array<long>").toArrow()
    out = [(lang, np.array(b), np.array(n) / max(sum(n), 1)) for lang, b, n in zip(*(rows.column(c).to_pylist() for c in ("lang", "buckets", "counts"))) if b]
    return sorted(out, key=lambda r: (len(r[1]), r[0], float(r[1] @ r[2])))


def fit(labelled: DataFrame, per_language: int = 600, epochs: int = 4, rate: float = 2.0, l1: float = 2e-4, l2: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Learn from ``labelled``: ``text``, its language ``lang``, and ``key``, which only serves to draw the sample.

    Rows with a null text or language are left out.  ``per_language`` bounds the
    sample that the weights are fitted on; document frequencies cover all rows.
    Without any usable row the model knows no language.
    """
    texts = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang", "key")
    counts, rows = _document_counts(texts.select("text")), _sample(texts, per_language)
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    order = np.random.default_rng(seed).permutation(len(rows))
    held, learned = order[: len(rows) // 5], order[len(rows) // 5 :]
    # The last coordinate is the bias.
    z, n = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))
    weights = lambda at: np.where(np.abs(z[at]) > l1, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2), 0.0)
    scale = 10.0
    row = lambda i: (np.r_[rows[i][1], BUCKETS], np.r_[scale * idf[rows[i][1]] * rows[i][2], 1.0], languages.index(rows[i][0]))
    for _ in range(epochs):
        for i in learned:
            at, x, truth = row(i)
            w = weights(at)
            p = np.exp((s := x @ w) - s.max())
            p /= p.sum()
            p[truth] -= 1
            g = x[:, None] * p
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / rate * w
            n[at] = more
    w = weights(slice(None))
    scores = np.array([x @ w[at] for at, x, _ in map(row, held)]).reshape(len(held), len(languages))
    truth = np.array([languages.index(rows[i][0]) for i in held], int)

    def loss(t: float) -> float:
        s = scores / t
        top = s.max(axis=1, keepdims=True)
        return float((np.log(np.exp(s - top).sum(axis=1)) + top[:, 0] - s[np.arange(len(s)), truth]).mean())

    temperature = min(np.geomspace(0.2, 5, 60), key=loss) if len(held) else 1.0
    return LanguageModel(languages, (scale * idf[:, None] * w[:-1]).T.astype(np.float32), w[-1], float(temperature))


def predict(docs: DataFrame, model: LanguageModel, text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The language of every whole text: ``lang_pred`` and its probability ``score``.

    The columns ``carry`` (all, by default) come along in the struct ``row``, so
    their names can't clash.  A null text, and one without a letter, is ``und``
    with score 0, as is every text if the model knows no language.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("row"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                found, bounds = grams(part.column("text"))
                size = np.diff(bounds)
                best, score = np.full(len(size), len(m.languages)), np.zeros(len(size))
                has = np.flatnonzero(size)
                if len(has) and m.languages:
                    sums = np.stack([np.add.reduceat(w[found], bounds[has], dtype=np.float64) for w in m.weights], axis=1)
                    s = (sums / size[has, None] + m.bias) / m.temperature
                    p = np.exp(s - s.max(axis=1, keepdims=True))
                    p /= p.sum(axis=1, keepdims=True)
                    best[has], score[has] = p.argmax(axis=1), p.max(axis=1)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names[best].tolist(), pa.string()), pa.array(score)], names=["row", "lang_pred", "score"])

    return source.mapInArrow(run, f"row {source.schema['row'].dataType.simpleString()}, lang_pred string, score double")
