"""The prefix trie of a set of conversations: which openings are shared, by how many, and what sharing saves.

The trie is peeled from its deepest level.  At each depth the conversations that
end there join the nodes that are left from below, equal prefixes become one node,
and the last turn is stripped, so that the next level can be grouped.  A node's
totals are therefore complete the moment it is found.

Conversations are first sorted over all partitions by their turns, so that those
with a common opening are neighbours, however many they are.  Each task peels its own
stretch.  Only the prefixes of its first and last conversation may go on next door:
they are left over, two rows per task, and are peeled in the next round.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.kept import kept, small

DIGEST = 16
LAST_ROUND_TURNS = 500_000
IDS_AT_ONCE = 100_000
NOBODY = (1 << 63) - 1
PART = "depth int, n long, first long, children long, leaves long, saved long"
STATS = ["n", "first", "children", "leaves", "saved"]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the trie over ``conv_id`` (long) and ``turns``, an array of structs with ``role`` and ``text``.

    A node is a distinct sequence of first turns; the root has none.  Returns per
    node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without a child in its
    subtree, itself included), ``saved_tokens`` (bytes of the last turn's text times the
    members beyond the first, over its subtree) and ``ends_sha256``, the digest of the ids of
    the conversations that end there, ascending and joined by commas.

    Null roles and texts are empty, null turns none.  Repeated rows are members of
    their own.  A conversation without an id is a member too, but names no node.  No
    conversations give no nodes.  A conversation has to fit into one row.
    """
    source = conversations.select(F.col("conv_id").cast("long").alias("id"), F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    paths = kept(source.mapInArrow(_paths, "id long, path binary, sizes array<int>"))

    # Copies of one conversation become one row, also within each task.
    own = F.array(F.struct(F.size("sizes").alias("depth"), F.col("n"), F.coalesce("first", F.lit(NOBODY)).alias("first"), *[F.lit(0).cast("long").alias(c) for c in STATS[2:]]))
    rest = paths.groupBy("path", "sizes").agg(F.count("*").alias("n"), F.min("id").alias("first")).select("path", "sizes", own.alias("parts"))
    schema = f"key binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, path binary, sizes array<int>, parts array<struct<{PART}>>"
    rounds, tasks = [], None
    while True:
        last = tasks == 1
        dealt = rest.coalesce(1) if last else rest.repartitionByRange(*([tasks] if tasks else []), "path")
        rounds.append(kept(dealt.sortWithinPartitions("path").mapInArrow(_peeled(last), schema)))
        if last:
            break
        rest = rounds[-1].where(F.col("path").isNotNull()).select("path", "sizes", "parts")
        rows, turns = rest.agg(F.count("*"), F.sum(F.size("sizes"))).first()
        # Each task leaves two rows, so a quarter as many tasks as rows halves them at least.
        tasks = 1 if (turns or 0) <= LAST_ROUND_TURNS else max(1, min(rows // 4, turns // LAST_ROUND_TURNS))

    nodes = reduce(DataFrame.union, rounds).where(F.col("path").isNull())
    late = reduce(DataFrame.union, rounds[1:]).where(F.col("path").isNull()).select(F.col("key").alias("of"), F.col("conv_id").alias("late_parent"))
    ends = _end_digests(paths).withColumnRenamed("key", "ended")
    whole = nodes.join(small(late, 1_000_000), F.col("parent") == F.col("of"), "left").join(ends, F.col("key") == F.col("ended"), "left")
    named = lambda c: F.nullif(c, F.lit(NOBODY))
    return whole.select(
        named(F.col("conv_id")).alias("conv_id"), F.col("depth").cast("long").alias("depth"), named(F.coalesce("parent_conv_id", "late_parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation as the digests of all its prefixes, end to end, and the sizes of its texts."""
    for batch in batches:
        paths, sizes = [], []
        for row in range(len(batch)):
            turns, digest, path, size = batch.column("turns")[row].values, b"", [], []
            if turns is not None:
                for role, text in zip(*(turns.field(c).cast(pa.binary()).to_pylist() for c in ("role", "text"))):
                    role, text = role or b"", text or b""
                    digest = hashlib.blake2b(b"%b%d:%b%b" % (digest, len(role), role, text), digest_size=DIGEST).digest()
                    path.append(digest)
                    size.append(len(text))
            paths.append(b"".join(path))
            sizes.append(size)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(paths, pa.binary()), pa.array(sizes, pa.list_(pa.int32()))], names=["id", "path", "sizes"])


def _common(a: bytes, b: bytes) -> int:
    """Turns that two conversations share from the start: a prefix digest is equal only if all before it are."""
    at = lambda x, k: x[k * DIGEST : (k + 1) * DIGEST]
    return bisect_left(range(min(len(a), len(b)) // DIGEST), True, key=lambda k: at(a, k) != at(b, k))


def _peeled(last_round: bool):
    names = ["key", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "path", "sizes", "parts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        schema = batches[0].schema
        rows = pa.Table.from_batches(batches)
        paths, sizes, parts = (rows.column(c).to_pylist() for c in ("path", "sizes", "parts"))
        # Up to which depth each row continues the one before it.
        shared = np.array([-1, *map(_common, paths, paths[1:])])
        arriving: dict[int, list[tuple]] = {}
        for row, own in enumerate(parts):
            for p in own:
                arriving.setdefault(p["depth"], []).append((row, *(p[c] for c in STATS)))
        edges = {0: [], len(paths) - 1: []}
        left, waiting = np.zeros((0, 6), np.int64), None
        for depth in range(max(map(len, sizes)), -1, -1):
            # Newly ended conversations join the nodes left from the level below.
            new = np.array(arriving.pop(depth, []), np.int64).reshape(-1, 6)
            every = np.concatenate([left, new])
            starts = np.flatnonzero(shared < depth)
            of = np.searchsorted(starts, every[:, 0], side="right") - 1
            nodes, which = np.unique(of, return_inverse=True)
            row = starts[nodes]
            n, children, leaves, saved = np.zeros((4, len(nodes)), np.int64)
            first = np.full(len(nodes), NOBODY)
            for total, column in ((n, 1), (children, 3), (leaves, 4), (saved, 5)):
                np.add.at(total, which, every[:, column])
            np.minimum.at(first, which, every[:, 2])
            at_edge = np.zeros(len(nodes), bool)
            if not last_round:
                for edge in edges:
                    at_edge |= (nodes == np.searchsorted(starts, edge, side="right") - 1) & (len(sizes[edge]) >= depth)
            for k in np.flatnonzero(at_edge).tolist():
                # A prefix of both the first and the last row is noted at the first.
                edges[0 if row[k] == 0 else len(paths) - 1].append((depth, *(int(x[k]) for x in (n, first, children, leaves, saved))))
            if waiting:
                above = which[: len(left)]
                yield _batch(*waiting, np.where(at_edge[above], -1, first[above]), names, schema)
            done = np.flatnonzero(~at_edge)
            size = np.array([sizes[r][depth - 1] if depth else 0 for r in row[done].tolist()], np.int64)
            leaves, saved = np.where(children == 0, 1, leaves)[done], saved[done] + (n[done] - 1) * size
            left = np.stack([row[done], n[done], first[done], np.ones(len(done), np.int64), leaves, saved], axis=1)
            end = depth * DIGEST
            keys = [paths[r][max(0, end - DIGEST) : end] for r in row[done].tolist()]
            parents = [paths[r][max(0, end - 2 * DIGEST) : end - DIGEST] if depth else None for r in row[done].tolist()]
            waiting = (keys, parents, depth, first[done], n[done], children[done], leaves, saved) if len(done) else None
        if waiting:
            yield _batch(*waiting, np.full(len(waiting[0]), -1), names, schema)
        kept_edges = [(paths[r], sizes[r], [dict(zip(["depth", *STATS], p)) for p in own]) for r, own in edges.items() if own]
        if kept_edges:
            columns = [pa.nulls(len(kept_edges), t) for t in (pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 6)]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, schema.field(k).type) for k, c in zip(("path", "sizes", "parts"), zip(*kept_edges)))], names=names)

    return run


def _batch(keys: list, parents: list, depth: int, first: np.ndarray, n: np.ndarray, children: np.ndarray, leaves: np.ndarray, saved: np.ndarray, parent_first: np.ndarray, names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    size = len(keys)
    columns = [pa.array(keys, pa.binary()), pa.array(parents, pa.binary()), pa.array(np.full(size, depth), pa.int32()), pa.array(first), pa.array(parent_first, mask=parent_first < 0)]
    columns += [pa.array(x) for x in (n, children, leaves, saved)]
    return pa.RecordBatch.from_arrays([*columns, *(pa.nulls(size, schema.field(c).type) for c in ("path", "sizes", "parts"))], names=names)


def _end_digests(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids: ``key`` and ``ends_sha256``.

    A digest needs its ids in order, so those of one node, possibly most of all, end
    up in one task.  Before that, every task joins its sorted stretch into texts of
    up to ``IDS_AT_ONCE`` ids, and the last one only reads these texts as they come.
    """
    key = F.expr(f"CASE WHEN octet_length(path) = 0 THEN path ELSE substring(path, octet_length(path) - {DIGEST - 1}, {DIGEST}) END")
    ids = paths.where(F.col("id").isNotNull()).select(key.alias("key"), "id")
    texts = ids.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_joined_ids, "key binary, id long, ids string")
    return texts.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_digested, "key binary, ends_sha256 string")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(a, IDS_AT_ONCE) for a in range(0, len(batch), IDS_AT_ONCE)):
            out = []
            for key, run in groupby(zip(*(c.to_pylist() for c in part.columns)), lambda r: r[0]):
                ids = [i for _, i in run]
                out.append((key, ids[0], ",".join(map(str, ids))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.string()))], names=["key", "id", "ids"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        out = []
        for new, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if new != key:
                if digest:
                    out.append((key, digest.hexdigest()))
                key, digest = new, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.binary(), pa.string()))], names=["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])
