"""Counting word pieces in linear time with a vocabulary trie and failure links.

Greedy longest-match splitting takes, again and again, the longest vocabulary
entry that starts the rest of a word.  Here a word is read once: when no trie
arc fits the next character, the node's failure link leads to the node of what
is left after the entries found so far are taken off, and a number stored with
the link says how many entries those were.  No piece is ever built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratecast.llm.tokens import PieceCoder, PreSplitter, encode_texts
from ratecast.llm.words import slices


class PieceCounter:
    """Counts the greedy pieces of a word; entries with the ``inner`` prefix match inside words only."""

    def __init__(self, vocabulary: Iterable[str], inner: str = "##") -> None:
        arcs: list[dict[str, int]] = [{}, {}]  # node 0: start of a word; node 1: inside a word
        entry = [False, False]
        for piece in vocabulary:
            node, piece = (1, piece[len(inner) :]) if piece.startswith(inner) and piece != inner else (0, piece)
            for c in piece:
                nxt = arcs[node].get(c)
                if nxt is None:
                    nxt = arcs[node][c] = len(arcs)
                    arcs.append({})
                    entry.append(False)
                node = nxt
            if piece:
                entry[node] = True
        link, popped = [-1] * len(arcs), [0] * len(arcs)
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for c, node in arcs[parent].items():
                if entry[node]:
                    link[node], popped[node] = 1, 1
                else:
                    back, taken = link[parent], popped[parent]
                    while back >= 0 and c not in arcs[back]:
                        taken += popped[back]
                        back = link[back]
                    if back >= 0:
                        link[node], popped[node] = arcs[back][c], taken
                queue.append(node)
        self.arcs, self.link, self.popped = arcs, link, popped

    def __call__(self, word: str) -> int:
        """Number of pieces; 0 for an empty word, 1 (the unknown token) for a word that can't be split."""
        arcs, link, popped = self.arcs, self.link, self.popped
        node, n = 0, 0
        for c in word:
            while c not in arcs[node]:
                n += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = arcs[node][c]
        while node > 1:
            n += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return n


@lru_cache(maxsize=2)
def _coder(tokenizer_json: str) -> PieceCoder:
    """Codes each pre-split word as one number: its count of pieces; a special token is one."""
    model = json.loads(tokenizer_json)["model"]
    end = model["end_of_word_suffix"] or ""
    bare = {x.removesuffix(end) if end else x for x in model["vocab"]}
    count = PieceCounter([*bare, *("##" + x for x in bare)])
    return PieceCoder(PreSplitter(tokenizer_json), lambda word: (count(word),), special=lambda _: 1)


def piece_counts(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words and greedy word pieces of every whole text, over the vocabulary of a tokenizer file.

    Returns one row per input row: the id column, ``n_words`` and ``n_pieces``.
    Words are what the file's own pre-tokenizer makes;
    a special token is one word and one piece.  A null or blank text has
    none of either.  Repeated rows give repeated results; other columns are
    ignored.
    """
    source = docs.select(id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for part in slices(batch, text_column):
                counts, bounds = encode_texts(part.column(text_column), coder)
                total = np.r_[0, np.cumsum(counts, dtype=np.int64)][bounds]
                yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(np.diff(bounds)), pa.array(np.diff(total))], names=[id_column, "n_words", "n_pieces"])
        pa.default_memory_pool().release_unused()

    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_column}` {kind}, n_words long, n_pieces long")
