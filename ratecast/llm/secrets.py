"""Secret scans: fixed patterns, and formats learned from what the patterns find.

The patterns find labelled credentials.  A sample of them becomes one prefix
tree per kind, whose states are merged where their futures are statistically
compatible.  The result is a small probabilistic automaton of the format of that
kind.  Every other string that could be a credential is then scored by how
likely its format is, and those as likely as known credentials are reported too,
under the kind ``format``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.words import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "format")
# Strings with a letter and a digit that no pattern names.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
# A text that matches none of these has neither a secret nor a candidate: around some digit of
# a candidate lie 16 of its characters, and the digit may have any place among them.
ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|" + "|".join(f"[A-Za-z0-9+/_=-]{{{k}}}[0-9][A-Za-z0-9+/_=-]{{{15 - k}}}" for k in range(16))


def base_spans(text: str) -> list[tuple[int, str, int, str]]:
    """Start, kind, end and credential of every pattern match, in order of start and kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


def shape(text: str) -> list[tuple[str, int]]:
    """Each character's class and how many characters the class has."""
    sort = lambda c: ("0", 10) if c.isdigit() else ("a", 6) if c in "abcdef" else ("z", 20) if c.islower() else ("A", 26) if c.isupper() else (c, 1)
    return [sort(c) for c in text]


class FormatAutomaton:
    """A probabilistic automaton inferred from example strings by merging prefix-tree states.

    Two states are compatible if, for each next symbol and for ending there, their
    frequencies differ by less than the Hoeffding bound at level ``alpha``, and so
    do those of the states that they lead to.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        self.ends, self.seen = [0], [0]
        self.width = math.sqrt(0.5 * math.log(2 / alpha))
        examples = list(examples)
        for text in examples:
            node = 0
            self.seen[0] += 1
            for c, _ in shape(text):
                self.count[node][c] = self.count[node].get(c, 0) + 1
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                    self.ends.append(0)
                    self.seen.append(0)
                node = self.next[node][c]
                self.seen[node] += 1
            self.ends[node] += 1
        self._merge_states()
        scores = sorted(self.score(x) for x in examples)
        self.least = scores[len(scores) // 100] if scores else math.inf

    def _merge_states(self) -> None:
        kept, edge = [0], [(0, c) for c in sorted(self.next[0])]
        while edge:
            edge.sort(key=lambda e: -self.seen[self.next[e[0]][e[1]]])
            parent, c = edge.pop(0)
            state = self.next[parent][c]
            if state in kept:
                continue
            same = next((k for k in kept if self._compatible(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.next[parent][c] = same
                self._fold(same, state)
            edge = [(k, c) for k in kept for c, to in self.next[k].items() if to not in kept]

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.seen[a], self.seen[b]
            bound = self.width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > bound:
                    return False
                if c in self.next[a] and c in self.next[b] and self.next[a][c] != a:
                    todo.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree at ``state`` to the state ``into``."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.seen[into] += self.seen[state]
            self.ends[into] += self.ends[state]
            for c, n in self.count[state].items():
                self.count[into][c] = self.count[into].get(c, 0) + n
            for c, to in self.next[state].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], to))
                else:
                    self.next[into][c] = to

    def score(self, text: str) -> float:
        """Mean log-likelihood of a character; minus infinity if the format can't occur."""
        node, total = 0, 0.0
        for c, size in shape(text):
            if not self.count[node].get(c):
                return -math.inf
            total += math.log(self.count[node][c] / self.seen[node] / size)
            node = self.next[node][c]
        if not self.ends[node]:
            return -math.inf
        return (total + math.log(self.ends[node] / self.seen[node])) / max(len(text), 1)


def text_spans(text: str, formats: list[FormatAutomaton]) -> list[tuple[int, str, int]]:
    """Start, kind and end of every secret, by start and then kind as listed in ``KINDS``."""
    base = base_spans(text)
    found = [(start, kind, end) for start, kind, end, _ in base]
    for m in CANDIDATE.finditer(text) if formats else ():
        apart = all(m.end() <= start or end <= m.start() for start, _, end, _ in base)
        if apart and any(f.score(m[0]) >= f.least for f in formats):
            found.append((m.start(), KINDS[3], m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def _suspects(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Row and text wherever the quick pattern allows for a secret or a candidate."""
    for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, ANY), False)).to_pylist():
        yield i, texts[i].as_py()


def learn_formats(docs: DataFrame, text_column: str = "text", per_kind: int = 400) -> list[FormatAutomaton]:
    """One automaton per kind of pattern match, from at most ``per_kind`` distinct credentials of each kind in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                found = {(kind, value) for _, text in _suspects(part.column(text_column)) for _, kind, _, value in base_spans(text)}
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], names=["kind", "value"])

    values = docs.select(text_column).mapInArrow(run, "kind string, value string").distinct()
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    rows = sorted(map(tuple, values.withColumn("rank", rank).where(F.col("rank") <= per_kind).collect()))
    return [FormatAutomaton([value for k, value, _ in rows if k == kind]) for kind in sorted({r[0] for r in rows})]


def find_secrets(docs: DataFrame, formats: list[FormatAutomaton], text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """All secrets of every whole text.

    Returns one row per input row: the columns ``carry`` (all but the text, by
    default) in the struct ``row``, and ``spans``, an array of start, kind and end
    (code points, end exclusive) by start and kind.  Spans of the kinds assign,
    access and hex come from fixed patterns and may overlap; those of the kind
    format come from the automata.  A null or empty text has no spans.
    """
    carry = [c for c in docs.columns if c != text_column] if carry is None else carry
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans: list[list[dict]] = [[] for _ in range(len(part))]
                for i, text in _suspects(part.column("text")):
                    spans[i] = [{"start": a, "kind": k, "end": b} for a, k, b in text_spans(text, shared.value)]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(spans, kind)], names=["row", "spans"])

    return source.mapInArrow(run, f"row {source.schema['row'].dataType.simpleString()}, spans array<struct<start: int, kind: string, end: int>>")


def redact(docs: DataFrame, formats: list[FormatAutomaton], text_column: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with ``mark`` in place of every secret; spans that overlap or touch become one mark."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def clean(text: str) -> str:
        kept, at = [], 0
        for start, _, end in text_spans(text, shared.value):
            if start > at or not kept:
                kept += [text[at:start], mark]
            at = max(at, end)
        return "".join(kept) + text[at:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                texts = part.column(text_column)
                changed = {i: clean(text) for i, text in _suspects(texts)}
                if changed:
                    plain = texts.to_pylist()
                    texts = pa.array([changed.get(i, t) for i, t in enumerate(plain)], texts.type)
                yield part.set_column(part.schema.get_field_index(text_column), text_column, texts)

    return docs.mapInArrow(run, docs.schema)
