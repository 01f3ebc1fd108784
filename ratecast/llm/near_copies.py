"""Near copies by an exact Jaccard join on the rarest shingles.

A text is its set of word shingles.  All sets are put in one order, rare shingles
first.  Two linked sets have so much in common that the first few shingles of
each, a share of ``100 - percent`` hundredths and one more, can't all differ: sets are
joined on those.  How rare a shingle is comes from a table of counts of fixed size,
filled by all texts.  Shingles that share a count there are only put in a worse
place of the order, which costs time but no link.

Of the sets that share a key, the one that shares most is their hub, and each set
is first compared with one hub only, that with which it has most keys in common.  This joins most of a group of copies with few comparisons.  Where
a key still spans several components, all pairs across them are held against a
short dense sketch, and those that it can't rule out are compared as well.
Every comparison that decides is made on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.components import components
from ratecast.llm.kept import kept, kept_matches
from ratecast.llm.words import LOWER, distinct, hashed_words, mix, slices, window_hashes

# Counts of shingles, by the leading bits of their hashes, and how many of them are added up at once.
COUNT_BITS = 18
COUNT_BLOCK = 1 << 14
# Bits of a dense sketch for sets up to a size, so that it stays sparse enough to tell sets apart.
DENSE_BITS = ((1_500, 1 << 10), (6_000, 1 << 12), (1 << 62, 1 << 14))
GROUP_ROWS = 512
HUB_ROWS = 256
PASSES = 4


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of each text, as hashes in ascending order; a shorter text is one shingle."""
    words, bounds = hashed_words(texts, LOWER)
    shingles, out = window_hashes(words, size), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        out.append(distinct(shingles[a : b - size + 1]) if b - a >= size else window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _counted(size: int):
    """How many sets of this task have the shingles of each place in the table of counts, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_places(np.concatenate(shingle_sets(part.column("text"), size))), minlength=len(total))
        blocks = np.flatnonzero(total.reshape(-1, COUNT_BLOCK).any(axis=1)) * COUNT_BLOCK
        # Cut at 32 bits: beyond that a shingle is as common as can be.
        counts = np.minimum(total, (1 << 32) - 1).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([counts[k : k + COUNT_BLOCK].tobytes() for k in blocks], pa.binary())], names=["block", "counts"])

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column("block").to_pylist(), batch.column("counts")):
            total[block] = total.get(block, 0) + np.frombuffer(part.as_buffer(), np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["block", "counts"])


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """The table of counts over all of ``texts`` (``text``)."""
    parts = texts.select("text").mapInArrow(_counted(size), "block int, counts binary").repartition("block")
    table = np.zeros(1 << COUNT_BITS, np.int64)
    for block, counts in parts.mapInArrow(_summed, "block int, counts binary").collect():  # one table in all
        table[block : block + COUNT_BLOCK] = np.frombuffer(counts, np.int64)
    return table


def rarest(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The first shingles of an ascending set, rare ones first: every linked set has one of them among its own first ones."""
    # A linked set shares at least percent hundredths of this one, so it can't lack more than the rest.
    first = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return shingles[np.argsort(counts[_places(shingles)], kind="stable")[:first]].view(np.int64)


def _sets(size: int, percent: int, counts: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sent = counts.value, set()
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                name = mix(np.array([np.bitwise_xor.reduce(mix(s + np.uint64(1))) ^ np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)
                # A set that this task has met before needs no keys again, so copies cost nothing from here on.
                keys, dense = [], []
                for s, own in zip(sets, name.tolist()):
                    new = len(s) and own not in sent
                    keys.append(rarest(s, percent, table) if new else None)
                    dense.append(_dense(s) if new else None)
                    if len(sent) > 1_000_000:
                        sent.clear()
                    sent.add(own)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("sig"), pa.array(list(map(len, sets)), pa.int64()), pa.array(name, mask=np.array([not len(s) for s in sets], bool)), pa.array(keys, pa.list_(pa.int64())), pa.array(dense, pa.list_(pa.int64()))], names=["id", "sig", "n", "node", "keys", "dense"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of ``key`` and ``node`` those whose key several nodes have, each once."""
    waiting = np.zeros((0, 2), np.int64)
    before = None  # the key of the last row that was passed on or dropped
    for batch in batches:
        rows = np.r_[waiting, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)]
        rows = rows[np.r_[np.ones(min(len(rows), 1), bool), (rows[1:] != rows[:-1]).any(axis=1)]]
        if len(rows) < 2:
            waiting = rows
            continue
        # The last row waits for the next batch.
        key = rows[:, 0]
        same = np.r_[before is not None and key[0] == before, key[1:] == key[:-1]]
        out, waiting, before = rows[:-1][(same[:-1] | same[1:])], rows[-1:], int(key[-2])
        yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], names=["key", "node"])
    if len(waiting) and before == waiting[0, 0]:
        yield pa.RecordBatch.from_arrays([pa.array(waiting[:, 0]), pa.array(waiting[:, 1])], names=["key", "node"])


def _dense(shingles: np.ndarray) -> np.ndarray:
    bits = next(b for most, b in DENSE_BITS if len(shingles) <= most)
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").view(np.int64)


def _linked(size: int, percent: int):
    """Compare the members of each (hub, share) with the hub, whose row comes first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, full = None, np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for a, b, own in zip(part.column("a").to_pylist(), part.column("b").to_pylist(), shingle_sets(part.column("text"), size)):
                    if b is None:
                        hub, full = a, own
                        continue
                    common = int((full[np.minimum(np.searchsorted(full, own), len(full) - 1)] == own).sum())
                    if 100 * common >= percent * (len(full) + len(own) - common):
                        found.append((hub, b))
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def _verified(pairs: DataFrame, found: DataFrame, source: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are linked; the rows of a hub ``a`` are dealt out in shares of about ``HUB_ROWS``."""
    # The dense sketches rule most pairs out before any text is moved.
    of = lambda c: found.select(F.col("member").alias(f"of_{c}"), F.col("n").alias(f"n_{c}"), F.col("dense").alias(f"dense_{c}"))
    apart = F.aggregate(F.zip_with("dense_a", "dense_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    apart = F.when(F.size("dense_a") == F.size("dense_b"), apart).otherwise(0)
    close = pairs.join(of("a"), F.col("a") == F.col("of_a")).join(of("b"), F.col("b") == F.col("of_b"))
    close = kept(close.where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b"))
    shares = close.groupBy(F.col("a").alias("hub")).agg(F.ceil(F.count("*") / HUB_ROWS).alias("shares"))
    dealt = kept(close.join(shares, F.col("a") == F.col("hub")).select("a", "b", F.pmod(F.xxhash64("b"), "shares").alias("share")))
    hubs = dealt.select("a", "share").distinct().select("a", "share", F.lit(None).cast("long").alias("b"), F.col("a").alias("end"))
    places = dealt.select("a", "share", "b", F.col("b").alias("end")).union(hubs)
    places = kept(places.join(found, F.col("end") == F.col("member")).select("a", "share", "b", "of", "of_sig"))
    # Kept, so that executors never hold both this shuffle of the texts and the next.
    rows = kept_matches(source, places, {"sig": "of_sig", "id": "of"}, lambda df: df.select("a", "share", "b", "text"))
    rows = rows.repartition("a", "share").sortWithinPartitions("a", "share", F.asc_nulls_first("b"))
    return kept(rows.mapInArrow(_linked(size, percent), "a long, b long"))


def _across(percent: int):
    """Pairs of different components that share a key and that the dense sketches can't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "low", "high", "node", "component", "n", "dense"]
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in names)))
        done: set[tuple[int, int]] = set()
        for _, group in groupby(rows, key=lambda r: r[:3]):
            *_, node, component, n, dense = zip(*group)
            node, component, n, size, found = np.array(node), np.array(component), np.array(n), np.array(list(map(len, dense))), []
            for least in np.unique(size):
                # Halves of a sketch laid over each other make the sketch of half the length.
                rows = np.flatnonzero(size >= least)
                bits = np.array([np.bitwise_xor.reduce(np.array(dense[i]).reshape(-1, least), axis=0) for i in rows])
                for k, i in enumerate(rows[:-1]):
                    other = rows[k + 1 :]
                    apart = np.bitwise_count((bits[k] ^ bits[k + 1 :]).view(np.uint64)).sum(axis=1, dtype=np.int64)
                    can = (component[other] != component[i]) & ((100 + percent) * apart <= (100 - percent) * (n[i] + n[other]))
                    can &= (100 * np.minimum(n[i], n[other]) >= percent * np.maximum(n[i], n[other])) & (np.minimum(size[i], size[other]) == least)
                    found += [(int(min(node[i], node[j])), int(max(node[i], node[j]))) for j in other[can]]
            found = [p for p in dict.fromkeys(found) if p not in done]
            if len(done) > 500_000:
                done.clear()
            done.update(found)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def row_hash(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A hash of a row's id and text, by which rows without an id can be told apart too."""
    return F.xxhash64(F.col(id_column).cast("long"), F.xxhash64(text_column))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", mark_first: bool = False) -> DataFrame:
    """Components of texts whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    Words are lower-cased (A-Z only).  Returns one row per input row: the id
    column, ``n_shingles`` and ``component_id``, the smallest id that links lead
    to.  A text with fewer than ``size`` words is one shingle; a null or blank text
    is empty, is linked with nothing and has its own id as component.  Rows with a
    null id take part, but give no component its name.

    With ``mark_first`` there are two more columns: ``row_hash`` as in ``row_hash()``,
    and ``is_first``, which is true for one id and text of each component: that with
    the smallest id, null last, and then the smallest hash of the text.  It is null for an empty text.
    """
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "sig")
    lead = ["lead"] if mark_first else []
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("sig"), F.col(text_column).alias("text"))
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(source, size))
    table = kept(source.mapInArrow(_sets(size, percent, counts), "id long, sig long, n long, node long, keys array<long>, dense array<long>"))
    counts.destroy()
    # Equal sets are one node from here on, however many texts have them.
    nodes = kept(table.where("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.min(F.struct("id", "sig")).alias("one"), F.max("n").alias("n"), F.first("dense", ignorenulls=True).alias("dense"), *[F.min(order).alias(c) for c in lead]))
    # Sets have many keys, and equal ones meet in one pass: only a share of them is on disk at a time.
    passes = []
    for k in range(PASSES):
        keys = table.select(F.explode(F.filter("keys", lambda x: F.pmod(x, F.lit(PASSES)) == k)).alias("key"), "node")
        passes.append(kept(keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared, "key long, node long")))
    shared = reduce(DataFrame.union, passes)
    rank = shared.groupBy("node").agg(F.count("*").alias("keys"))
    # Most keys are shared by the same few sets as other keys: one of those is enough.
    members = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members{seed}") for seed in (0, 1)]
    unlike = shared.groupBy("key").agg(*members, F.count("*").alias("n")).groupBy("members0", "members1", "n").agg(F.min("key").alias("of_key"))
    shared = kept(shared.join(unlike.select("of_key"), F.col("key") == F.col("of_key")).drop("of_key"))
    found = kept(nodes.join(rank, "node").select(F.col("node").alias("member"), "n", "dense", "keys", F.col("one.id").alias("of"), F.col("one.sig").alias("of_sig")))

    ranked = shared.join(found.select("member", "keys"), F.col("node") == F.col("member")).select("key", "node", "keys")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("keys", "node")).alias("hub")).select(F.col("key").alias("of_key"), F.col("hub.node").alias("a"))
    stars = shared.join(hubs, F.col("key") == F.col("of_key")).where(F.col("a") != F.col("node")).groupBy("a", F.col("node").alias("b")).agg(F.count("*").alias("common"))
    # One comparison for each set, so that no text is moved once for every key.
    stars = stars.groupBy("b").agg(F.max(F.struct("common", "a")).alias("best")).select("best.a", "b")
    links = _verified(stars, found, source, size, percent)

    labels = components(links)
    labelled = shared.join(labels.withColumnRenamed("node", "labelled"), F.col("node") == F.col("labelled"), "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    labelled = kept(labelled)
    split = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.count("*") / GROUP_ROWS).alias("blocks"))
    split = split.where(F.col("x") != F.col("y")).select(F.col("key").alias("of_key"), "blocks")
    open_rows = labelled.join(split, F.col("key") == F.col("of_key")).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # A large group is compared block by block, each pair of blocks in a place of its own.
    placed = open_rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component")
    dense = found.select("member", "n", "dense")
    placed = placed.join(dense, F.col("node") == F.col("member")).drop("member").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    pairs = placed.mapInArrow(_across(percent), "a long, b long").distinct()
    labels = components(links.union(_verified(pairs, found, source, size, percent)))

    named = nodes.select("node", "least", *lead).join(labels.withColumnRenamed("node", "labelled"), F.col("node") == F.col("labelled"), "left")
    named = named.select("node", "least", *lead, F.coalesce("component", "node").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"), *[F.min(c).alias("first") for c in lead])
    classes = kept(named.join(names, "component").select(F.col("node").alias("of"), "component_id", *["first" for _ in lead]))
    result = table.select("id", "n", "node", *["sig" for _ in lead]).join(classes, F.col("node") == F.col("of"), "left")
    marks = [F.xxhash64("id", "sig").alias("row_hash"), (order == F.col("first")).alias("is_first")] if mark_first else []
    return result.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), *marks)
