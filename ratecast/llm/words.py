"""Whole texts as arrays: words, word hashes and word windows of an Arrow batch.

Words are the maximal runs of characters other than the space and the five
ASCII control characters tab to carriage return.  A null text has no words.
Everything here works on one slice of an Arrow batch at a time, so memory is
bounded by the slice (or by one text, if that is longer), not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6_000_000
# Byte tables: A-Z as a-z, and the same with a space for ASCII punctuation.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BARE = np.array([LOWER[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // max_bytes
    starts = np.r_[0, np.flatnonzero(np.diff(groups)) + 1, len(groups)] if len(groups) else np.array([0])
    for a, b in zip(starts[:-1], starts[1:]):
        yield batch.slice(int(a), int(b - a))


def coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of all texts as codes into their distinct words, and each text's bounds in the codes."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = pc.list_flatten(parts)
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)
    full = pc.greater(pc.binary_length(flat), 0)
    kept = np.r_[0, np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)]
    coded = pc.dictionary_encode(flat.filter(full))
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, np.r_[0, kept[ends]] if len(ends) else np.zeros(1, np.int64)


def hashed_words(texts: pa.Array, spelling: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, and each text's bounds in them; ``spelling`` replaces each byte first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    if spelling is not None:
        data = spelling[data]
    inside = (data != 32) & ((data < 9) | (data > 13))
    # A word starts after a gap or at the start of a text, and ends likewise.
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edge = ends[(ends > 0) & (ends < len(data))]
    starts[edge] |= inside[edge]
    stops[edge - 1] |= inside[edge - 1]
    first = np.flatnonzero(starts)
    size = np.flatnonzero(stops) + 1 - first
    # Eight bytes at a time, from every byte on.
    eight = np.lib.stride_tricks.as_strided(np.r_[data, np.zeros(8, np.uint8)], (len(data) + 1, 8), (1, 1))

    def bytes_at(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        part = np.minimum(left, 8).astype(np.uint64)
        return eight[places].view(np.uint64)[:, 0] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (np.uint64(8) - part)))

    hashes = mix(bytes_at(first, size) + size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    done, more = 8, np.flatnonzero(size > 8)
    while len(more):
        hashes[more] = mix(hashes[more] * np.uint64(0xD6E8FEB86659FD93) + bytes_at(first[more] + done, size[more] - done))
        done += 8
        more = more[size[more] > done]
    return hashes, np.searchsorted(first, ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; positions too near the end are left out.

    Lengths are built up by doubling: the hash of a run of 2n words comes from
    the hashes of its two halves.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, size, run = None, 0, 1, mix(words + np.uint64(1))
    while True:
        if length & size:
            part = run[done : done + n]
            total = part if total is None else mix(total * np.uint64(0x9E3779B97F4A7C15) + part)
            done += size
        if done == length:
            return total
        run = mix(run[:-size] * np.uint64(0xD6E8FEB86659FD93) + run[size:])
        size *= 2
