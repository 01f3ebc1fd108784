"""A Merkle manifest of a table: one root digest for all rows, and a proof for each.

Rows of a group are the leaves of a tree in which every ``fan`` neighbours are
hashed into one node; the groups' top nodes are the leaves of a last tree, whose
top is the root.  The proof of a row is what stands beside it and beside its
ancestors: with it, one row can be checked against the root alone.

Proofs are made by pointer jumping.  At first a node knows its parent and its
siblings.  In every self-join it appends what the node it points to knows, and
points where that one points: the distance doubles, so a tree of any height takes
a handful of joins.

A proof is binary: per step one byte (siblings on the left times 16, plus those on
the right), then their digests.  The byte 255 marks the top of a group's tree.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from ratecast.llm.kept import kept, small

TOP = -1  # Number of the tree over all groups.
BLOCK_LEAVES = 256
NODE, UP = ["tree", "level", "place"], ["up_tree", "up_level", "up_place"]


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of a row's values: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf", fan: int = 3) -> DataFrame:
    """Add ``root`` and the row's ``proof`` to a table that holds a digest (hex) of each row in ``leaf``.

    Groups stand in ascending order, rows in a group by ``key`` and then digest;
    a null comes first and counts as a value.  Repeated rows are leaves of their own.
    An empty table gives an empty one.  Columns named ``root`` or ``proof`` are
    replaced.  ``fan`` is 2 to 15.
    """
    leaves, heights = _numbered(rows, group, key, leaf, fan)
    links, tops = _trees(leaves.select("tree", "place", "h"), heights[0], fan)
    to_top = tops.select("tree", "level", F.lit(0).cast("long").alias("place"), F.lit(TOP).cast("long"), F.lit(0), "tree", F.unhex(F.lit("ff")))
    top_links, root = _trees(tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "h"), heights[1], fan)
    links = kept(links.union(to_top).union(top_links))

    is_leaf = (F.col("tree") != TOP) & (F.col("level") == 0)
    inner = _jumped(links.where(~is_leaf), heights)
    proofs = _joined(links.where(is_leaf), inner).select(F.col("tree").alias("of_tree"), F.col("place").alias("of_place"), "proof")
    both = leaves.join(proofs, (F.col("tree") == F.col("of_tree")) & (F.col("place") == F.col("of_place")))
    top = root.first()
    others = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("root", "proof")]
    return both.select(*others, F.lit(top and top["h"].hex()).cast("string").alias("root"), "proof")


def verify(rows: DataFrame, claimed: str, leaf: str = "leaf") -> DataFrame:
    """Check the digest in ``claimed`` (of a copy of the row, say) against the root, with the row's proof.

    Adds ``subroot`` (top of the group's tree), ``proof_sha256`` (of the proof's
    digests as text), ``folded_root`` (what ``claimed`` leads to) and ``verified``.
    A null digest is never verified.  Columns of those names are replaced.
    """
    added = ["subroot", "proof_sha256", "folded_root", "verified"]
    rows = rows.drop(*added)
    schema = StructType(list(rows.schema.fields))
    for name in added:
        schema = schema.add(name, BooleanType() if name == "verified" else StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, other, root, proof in zip(*(batch.column(c).to_pylist() for c in (leaf, claimed, "root", "proof"))):
                subroot, siblings, _ = _fold(own, proof)
                folded = None if other is None else _fold(other, proof)[2]
                found.append((subroot, hashlib.sha256(siblings.encode()).hexdigest(), folded, folded == root))
            columns = [pa.array([r[k] for r in found], pa.bool_() if k == 3 else pa.string()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def _fold(digest: str, proof: bytes) -> tuple[str, str, str]:
    """From a leaf up to the root: the group's top digest, all siblings, and the root."""
    at, subroot, siblings = 0, digest, []
    while at < len(proof):
        left, right = divmod(proof[at], 16)
        at += 1
        if left == right == 15:
            subroot = digest
            continue
        middle, end = at + 32 * left, at + 32 * (left + right)
        before, after = proof[at:middle].hex(), proof[middle:end].hex()
        siblings += before, after
        digest = hashlib.sha256((before + digest + after).encode()).hexdigest()
        at = end
    return subroot, "".join(siblings), digest


def _height(leaves: int, fan: int) -> int:
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // fan), height + 1
    return height


def _numbered(rows: DataFrame, group: str, key: str, leaf: str, fan: int) -> tuple[DataFrame, tuple[int, int]]:
    """Number the groups (``tree``) and the rows in them (``place``), without bringing a group together.

    Rows are sorted over all partitions and numbered in each.  Only the first group of
    a partition can have begun in an earlier one, so one small row per partition
    is enough to shift the numbers.  Also returns the heights of the tallest group's
    tree and of the last tree.
    """
    spark, order = rows.sparkSession, ["group", "key", "h"]
    source = kept(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(group).cast("string").alias("group"), F.col(key).alias("key"), F.unhex(leaf).alias("h")))
    schema = StructType(list(source.schema.fields)).add("part", "integer").add("tree", "long").add("place", "long")
    parts = kept(source.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_places(schema.names), schema))

    at = F.struct("tree", "place", "group")
    shifts, tree, place, before = [], -1, 0, None
    for r in parts.groupBy("part").agg(F.min(at).alias("first"), F.max(at).alias("last")).orderBy("part").collect():
        goes_on = before is not None and before["group"] == r["first"]["group"]
        if not goes_on:
            tree, place = tree + 1, 0
        shifts.append((r["part"], tree, place))
        tree, place = tree + r["last"]["tree"], r["last"]["place"] + 1 + (0 if r["last"]["tree"] else place)
        before = r["last"]
    # One row per partition.
    shift = F.broadcast(spark.createDataFrame(shifts, "of int, more_trees long, more_places long"))
    place = F.col("place") + F.when(F.col("tree") == 0, F.col("more_places")).otherwise(0)
    leaves = parts.join(shift, F.col("part") == F.col("of")).select("row", "h", (F.col("tree") + F.col("more_trees")).alias("tree"), place.alias("place"))
    largest = leaves.agg(F.max("place")).first()[0]
    return leaves, (_height((largest or 0) + 1, fan), _height(tree + 1, fan))


def _places(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tree, place, last = TaskContext.get().partitionId(), -1, 0, ()
        for batch in batches:
            trees, places = [], []
            for group in batch.column("group").to_pylist():
                if (group,) != last:
                    tree, place, last = tree + 1, 0, (group,)
                trees.append(tree)
                places.append(place)
                place += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(batch), pa.int32()), pa.array(trees, pa.int64()), pa.array(places, pa.int64())], names=names)

    return run


def _trees(nodes: DataFrame, height: int, fan: int) -> tuple[DataFrame, DataFrame]:
    """Build trees over numbered nodes: a link from each node to its parent with the proof of that step, and the tops.

    A few levels at a time: that many neighbours meet in one row, which holds a few hundred digests.
    """
    levels = max(1, int(math.log(BLOCK_LEAVES, fan)))
    width, found = fan**levels, []
    for bottom in range(0, height + 1, levels):
        blocks = nodes.groupBy("tree", F.expr(f"place div {width}").alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", "h"))).alias("members"))
        found.append(kept(blocks.mapInArrow(_climb(bottom, levels, fan), "tree long, level int, place long, h binary, proof binary, done boolean")))
        nodes = found[-1].where("NOT done").select("tree", "place", "h")
    every = reduce(DataFrame.union, found)
    links = every.where(F.col("proof").isNotNull()).select(*NODE, F.col("tree").alias(UP[0]), (F.col("level") + 1).alias(UP[1]), F.expr(f"place div {fan}").alias(UP[2]), "proof")
    return links, every.where("done AND proof IS NULL").select("tree", "level", "h")


def _climb(bottom: int, levels: int, fan: int):
    """Hash blocks of neighbours upwards; ``done`` is false for nodes that the next levels start from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tree, block, members in zip(*(c.to_pylist() for c in batch.columns)):
                place, row = members[0]["place"], [m["h"].hex() for m in members]
                # Only a tree's first block can be all of it; a full one may have neighbours.
                whole = block == 0 and len(row) < fan**levels
                for level in range(bottom, bottom + levels):
                    if whole and len(row) == 1:
                        break
                    above = []
                    for a in range(0, len(row), fan):
                        siblings = row[a : a + fan]
                        above.append(hashlib.sha256("".join(siblings).encode()).hexdigest())
                        for k in range(len(siblings)):
                            beside = "".join(siblings[:k] + siblings[k + 1 :])
                            out.append((tree, level, place + a + k, None, bytes([16 * k + len(siblings) - k - 1]) + bytes.fromhex(beside), True))
                    row, place = above, place // fan
                else:
                    level = bottom + levels
                out.append((tree, level, place, bytes.fromhex(row[0]), None, whole))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names=["tree", "level", "place", "h", "proof", "done"])

    return run


def _joined(links: DataFrame, further: DataFrame) -> DataFrame:
    """Each link, lengthened by that of the node it points to; links to the root stay."""
    further = further.select(*[F.col(c).alias(f"of_{c}") for c in NODE], *[F.col(c).alias(f"to_{c}") for c in UP], F.col("proof").alias("rest"))
    both = links.join(small(further), [F.col(u) == F.col(f"of_{c}") for u, c in zip(UP, NODE)], "left")
    return both.select(*NODE, *[F.coalesce(f"to_{c}", c).alias(c) for c in UP], F.concat("proof", F.coalesce("rest", F.lit(b""))).alias("proof"))


def _jumped(links: DataFrame, heights: tuple[int, int]) -> DataFrame:
    """Double the links until all end at the root."""
    above = F.col("level") + F.when(F.col("tree") == TOP, heights[0] + 1).otherwise(0)
    reach, links = 1, kept(links)
    while reach < sum(heights) + 1:
        # Only so high up can a link of this length end: soon that is a handful of nodes.
        links = kept(_joined(links, links.where(above >= reach)))
        reach *= 2
    return links
