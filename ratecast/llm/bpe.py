"""Byte-pair encoding and decoding with a merge automaton.

The automaton accepts exactly the token sequences that byte-pair encoding
produces.  It starts with one state that loops on the symbols of the alphabet,
and every merge, in order, adds a gadget: wherever an arc ``left`` was followed
by an arc ``right``, that path is closed and one arc ``left + right`` is opened.
The new arc enters where ``left`` entered and leaves where ``right`` left.  A
state is therefore known by the token that enters it, and whether an arc
leaves it follows from the gadgets of the two tokens.  The gadgets are kept in
flat tables, and an arc is worked out from them when a word first needs it:
written out in full, the table would have a cell for each pair of tokens.

A pre-split word has exactly one path through the automaton.  Encoding finds it
by table look-ups from symbol to symbol; decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratecast.llm.tokens import PieceCoder, PreSplitter, encode_texts
from ratecast.llm.words import slices

NEVER = 1 << 60
CACHED_ARCS = 100_000


class MergeAutomaton:
    """The automaton of one merge list over ``vocabulary`` (label -> token id); ``end`` marks a word's last symbol."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = "") -> None:
        self.vocabulary, self.end = vocabulary, end
        self.closed: dict[tuple[str, str], int] = {}
        self.gadgets: dict[str, tuple[int, str, str]] = {}
        for step, (left, right) in enumerate(merges):
            self.closed.setdefault((left, right), step)
            self.gadgets.setdefault(left + right, (step, left, right))
        self.labels = {i: label for label, i in vocabulary.items()}
        self.size = max(vocabulary.values(), default=0) + 1
        self.arcs: dict[int, bool] = {}
        # Endings of all labels, with the token where one is a whole label: going back from a symbol while
        # the text is an ending finds every arc that can spell it.
        self.built: dict[str, bool] = {}
        labels = [x for x in vocabulary if self._is_built(x)]
        self.endings = dict.fromkeys((x[k:] for x in labels for k in range(1, len(x))), -1) | {x: vocabulary[x] for x in labels}
        self.built = {}

    def follows(self, left: int, right: int) -> bool:
        """Whether the arc ``right`` leaves the state of ``left`` once all merges are in."""
        cell = left * self.size + right
        known = self.arcs.get(cell)
        if known is None:
            if len(self.arcs) >= CACHED_ARCS:
                self.arcs.clear()
            known = self.arcs[cell] = self._open(self.labels[left], self.labels[right], NEVER)
        return known

    def _open(self, left: str, right: str, until: int) -> bool:
        """The same before merge ``until``: go back through the gadgets of both tokens, the later one first."""
        while self.closed.get((left, right), until) >= until:
            of_left, of_right = self.gadgets.get(left), self.gadgets.get(right)
            if of_right and (not of_left or of_right[0] >= of_left[0]):
                until, right = of_right[0] + 1, of_right[1]  # it entered where its left half could, that merge included
            elif of_left:
                until, left = of_left[0], of_left[2]
            else:
                return True
        return False

    def _is_built(self, label: str) -> bool:
        """Whether the merges make this token out of its own symbols."""
        known = self.built.get(label)
        if known is None:
            gadget = self.gadgets.get(label)
            known = gadget is None or (self._is_built(gadget[1]) and self._is_built(gadget[2]) and self._open(gadget[1], gadget[2], gadget[0]))
            self.built[label] = known
        return known

    def path(self, word: str) -> list[str]:
        """The labels of the arcs that spell ``word``, the end mark in the last one."""
        return [self.labels[i] for i in self.tokens(word)]

    def tokens(self, word: str) -> list[int]:
        """The same path as token ids."""
        endings, arcs, size, n = self.endings.get, self.arcs.get, self.size, len(word)
        came: list[int] = [-1] * (n + 1)  # the arc that ends after each symbol, and where it starts
        begin = [0] * (n + 1)
        for stop in range(1, n + 1):
            end = self.end if stop == n else ""
            start, fitting = stop - 1, []
            while start >= 0 and (token := endings(word[start:stop] + end)) is not None:
                if token >= 0 and (not start or came[start] >= 0):
                    fitting.append((start, token))
                start -= 1
            for start, token in reversed(fitting):
                if start:
                    known = arcs(came[start] * size + token)
                    if not (self.follows(came[start], token) if known is None else known):
                        continue
                came[stop], begin[stop] = token, start
                break
            else:
                if stop == n or word[stop - 1] not in self.vocabulary:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
        found, stop = [], n
        while stop:
            found.append(came[stop])
            stop = begin[stop]
        return found[::-1]


@lru_cache(maxsize=2)
def automaton_coder(tokenizer_json: str) -> tuple[PieceCoder, np.ndarray, np.ndarray]:
    """Pieces coded by the automaton of a tokenizer file, with every id in decimals and as label; one per worker process."""
    model = json.loads(tokenizer_json)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
    split = PreSplitter(tokenizer_json)
    spelt = {i: label for label, i in (model["vocab"] | split.special).items()}
    every = range(max(spelt, default=-1) + 1)
    return PieceCoder(split, automaton.tokens), np.array(list(map(str, every)), object), np.array([spelt.get(i, "") for i in every], object)


def encode_decode(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that their labels spell.

    Returns one row per input row: the id column, ``n_tokens``, ``ids`` and
    ``decoded`` (labels joined by one space).  A null or blank text has no tokens
    and decodes to the empty text.  Repeated rows give repeated results; other
    columns are ignored.
    """
    return _coded(docs, tokenizer_json, id_column, text_column, digests=False)


def encode_decode_digests(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``encode_decode``, with SHA-256 digests of the decimal ids (joined by one space) and of the decoded text, which then never leave the task."""
    return _coded(docs, tokenizer_json, id_column, text_column, digests=True)


def _coded(docs: DataFrame, tokenizer_json: str, id_column: str, text_column: str, digests: bool) -> DataFrame:
    source = docs.select(id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = [id_column, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, decimals, labels = automaton_coder(shared.value)
        for batch in batches:
            for part in slices(batch, text_column, 2_000_000):
                ids, bounds = encode_texts(part.column(text_column), coder)
                spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                decoded = (" ".join(labels[ids[a:b]]) for a, b in spans)
                if digests:
                    listed, decoded = pa.array([sha(" ".join(decimals[ids[a:b]])) for a, b in spans], pa.string()), map(sha, decoded)
                else:
                    listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(np.diff(bounds)), listed, pa.array(list(decoded), pa.string())], names=names)
        pa.default_memory_pool().release_unused()

    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_column}` {kind}, n_tokens long, {names[2]} {'string' if digests else 'array<int>'}, {names[3]} string")
