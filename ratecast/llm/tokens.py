"""Whole texts to token ids, one distinct piece at a time.

Texts are cut at ASCII white space, where no token of the supported files can
cross.  The distinct chunks of a slice are split into pieces as columns, not
string by string, and only distinct pieces are coded one by one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratecast.llm.words import coded_words

CACHED_PIECES = 150_000
ASCII_PIECES = r"('s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+)"
PRINTABLE = "^[!-~]+$"
WIDE_SPACE = r"[\x{85}\pZ]"


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the word-end BPE file in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class PreSplitter:
    """The normalizer and pre-tokenizer of a tokenizer file, for many chunks at once.

    Printable ASCII takes a short way, which holds for files that lower-case and
    split as ``ASCII_PIECES`` does; the constructor compares the two on a sample
    line and drops the short way if they differ.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self.marks = "(" + "|".join(map(re.escape, self.special)) + ")" if self.special else None
        probe = pa.array("It's A-b2c's we'LL ((x)) 1,234.50 <tag/> O'd 'tis _a_".split())
        self.short = self._ascii(probe).to_pylist() == [" ".join(self._pieces(c)) + " " for c in probe.to_pylist()]

    @staticmethod
    def _ascii(chunks: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.ascii_lower(chunks), ASCII_PIECES, r"\1 ")

    def _offsets(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        t = self.tokenizer
        text = t.normalizer.normalize_str(text) if t.normalizer else text
        return t.pre_tokenizer.pre_tokenize_str(text) if text else []

    def _pieces(self, chunk: str) -> list[str]:
        """Pieces of one chunk; a special token's string is a piece of its own."""
        parts = re.split(self.marks, chunk) if self.marks else [chunk]
        return list(chain.from_iterable([p] if p in self.special else [x for x, _ in self._offsets(p)] for p in parts))

    def _together(self, chunks: list[str]) -> list[str]:
        """Chunks without white space or special tokens, split in one call: where pieces leave a gap, a new chunk starts."""
        out, stop = [], 0
        for piece, (start, end) in self._offsets(" ".join(chunks)):
            out.append(" " if start == stop else "\n")
            out.append(piece)
            stop = end
        return "".join(out).split("\n") if chunks else []

    def __call__(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Pieces of all chunks as codes into their distinct pieces, and each chunk's bounds in the codes."""
        alone = pc.match_substring_regex(chunks, WIDE_SPACE) if self.short else pa.array(np.ones(len(chunks), bool))
        if self.marks:
            alone = pc.or_(alone, pc.match_substring_regex(chunks, self.marks))
        wide = pc.and_not(pc.invert(pc.match_substring_regex(chunks, PRINTABLE)), alone)
        spaced = self._ascii(chunks)
        spaced = pc.replace_with_mask(spaced, wide, pa.array(self._together(chunks.filter(wide).to_pylist()), spaced.type))
        spaced = pc.replace_with_mask(spaced, alone, pa.array([" ".join(self._pieces(c)) for c in chunks.filter(alone).to_pylist()], spaced.type))
        return coded_words(spaced)


class PieceCoder:
    """Codes distinct pieces with ``code``, and special tokens with ``special`` of their id.

    Codes stay known to the worker process, up to ``CACHED_PIECES`` and those of one slice.
    """

    def __init__(self, split: PreSplitter, code: Callable[[str], Sequence[int]], special: Callable[[int], int] = int) -> None:
        self.split, self.code = split, code
        self.special = {mark: (special(i),) for mark, i in split.special.items()}
        self.known: dict[str, Sequence[int]] = {}

    def __call__(self, pieces: list[str]) -> list[Sequence[int]]:
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        known, special, code = self.known, self.special, self.code
        for p in pieces:
            if p not in known:
                known[p] = special[p] if p in special else code(p)
        return [known[p] for p in pieces]


@lru_cache(maxsize=2)
def library_coder(tokenizer_json: str) -> PieceCoder:
    """Pieces coded by the tokenizers library; one per worker process and file."""
    split = PreSplitter(tokenizer_json)
    model = split.tokenizer.model
    return PieceCoder(split, lambda piece: tuple([t.id for t in model.tokenize(piece)]))


def _runs(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of ``values`` end to end, and their new bounds."""
    sizes = np.diff(bounds)[picks]
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1] if len(ends) else 0)
    return values[places - np.repeat(ends - sizes - bounds[picks], sizes)], np.r_[0, ends]


def encode_texts(texts: pa.Array, coder: PieceCoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and each text's bounds in them."""
    chunk_codes, chunks, text_bounds = coded_words(texts)
    piece_codes, pieces, chunk_bounds = coder.split(chunks)
    each = coder(pieces.to_pylist())
    bounds = np.r_[0, np.cumsum(np.fromiter(map(len, each), np.int64, len(each)))]
    ids = np.fromiter(chain.from_iterable(each), np.uint32, int(bounds[-1]))
    ids, bounds = _runs(ids, bounds, piece_codes)
    ids, bounds = _runs(ids, bounds[chunk_bounds], chunk_codes)
    return ids, bounds[text_bounds]
