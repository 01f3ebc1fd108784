"""Shared lines, manifests and conversation prefixes against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratecast.llm import lines, manifest, turns

SPACE = " \t\n\x0b\x0c\r"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def first(x):
    """Nulls before all values."""
    return x is not None, x


@pytest.fixture(scope="module")
def texts():
    """Shared, rare and short lines, spelt in several ways; null, empty and very long texts; a repeated row and a null id."""
    rng = random.Random(7)
    pool = [f"{k} is a line of some length" for k in range(30)] + ["short", "", "ÉTÉ est une ligne assez longue", "été est une ligne assez longue"]
    spell = lambda x: rng.choice(["", " ", "\t"]) + rng.choice([x, x.upper() if x.isascii() else x]) + rng.choice(["", "\r"])
    rows = [(i, "\n".join(spell(rng.choice(pool)) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "\n".join(["one line that fills a text"] * 20_000)), (None, pool[0]), rows[5], (5, "another text\n" + pool[1])]
    return rows


def test_shared_lines_stay_in_the_last_document(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, line string, id string").repartition(4)
    key = lambda x: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x.strip(SPACE))
    held = defaultdict(set)
    for i, t in texts:
        for x in (t or "").split("\n"):
            held[key(x)].add(i)
    want = []
    for i, t in texts:
        own = (t or "").split("\n")
        stay = [x for x in own if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)], key=first) == i]
        want.append((i, len(own), len(own) - len(stay), sha("\n".join(stay)), "\n".join(stay)))
    got = lines.without_lines(docs, lines.dropped_lines(docs), with_text=True).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(r[2] for r in want) > 100


def test_a_line_in_most_documents_is_split_over_partitions(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a line that every document has\nrest").alias("text"))
    got = lines.without_lines(docs, lines.dropped_lines(docs))
    assert [tuple(r) for r in got.groupBy("n_dropped").agg(F.count("*"), F.max("doc_id")).orderBy("n_dropped").collect()] == [(0, 1, 2999), (1, 2999, 2998)]


def tree(leaves: list[str], fan: int) -> tuple[str, list[list[str]]]:
    nodes, proofs = [(h, [i]) for i, h in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for a in range(0, len(nodes), fan):
            run = nodes[a : a + fan]
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i] += [h for j, (h, _) in enumerate(run) if j != k]
            above.append((sha(*[h for h, _ in run]), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], proofs


@pytest.mark.parametrize("fan", [2, 3])
def test_proofs_lead_to_the_root(spark, fan):
    sizes = {None: 1, "": 3, "b": 900, "é": 10, "c": 256, "lone": 1}
    rows = [(k if k % 50 else None, g, f"text {k}" if k % 7 else None) for g, n in sizes.items() for k in range(n)] + [(3, "b", "text 3")]
    table = spark.createDataFrame([(*r, "old") for r in rows], "key long, source string, text string, proof string").repartition(5)
    table = table.withColumn("leaf", manifest.record_digest("key", "source", "text"))
    got = manifest.verify(manifest.manifest(table.withColumn("copy", F.when(F.col("key") % 2 == 1, F.sha2("text", 256)).otherwise(F.col("leaf"))), "source", "key", fan=fan), "copy")

    enc = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for k, g, t in rows:
        groups[g].append((first(k), sha(enc(k), enc(g), enc(t))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([h for _, h in sorted(groups[g])], fan) for g in order]
    root, tops = tree([t[0] for t in trees], fan)
    want = sorted((h, sub, root, sha(*own, *top)) for g, (sub, proofs), top in zip(order, trees, tops) for (_, h), own in zip(sorted(groups[g]), proofs))
    found = got.collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == want
    assert all(r["verified"] == (r["copy"] == r["leaf"]) == (r["folded_root"] == root) for r in found)
    assert {r["verified"] for r in found} == {True, False}


def test_an_empty_table_has_an_empty_manifest(spark):
    none = spark.createDataFrame([], "key long, source string, leaf string")
    assert manifest.verify(manifest.manifest(none, "source", "key"), "leaf").count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.without_lines(docs, lines.dropped_lines(docs)).count() == 0
    assert turns.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")).count() == 0


def trie(rows: list[tuple]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in rows:
        path = tuple((r or "", t or "") for r, t in own or [])
        for k in range(len(path) + 1):
            members[path[:k]].append(c)
        ends[path].append(c)
    least = lambda p: min((c for c in members[p] if c is not None), default=None)
    out, leaves, saved, children = [], defaultdict(int), defaultdict(int), defaultdict(int)
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = leaves[p] or 1
        saved[p] += (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        if p:
            children[p[:-1]] += 1
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
        own = sha(",".join(str(c) for c in sorted(c for c in ends[p] if c is not None)))
        out.append((least(p), len(p), least(p[:-1]) if p else None, len(members[p]), children[p], leaves[p], saved[p], own))
    return out


def test_conversation_prefixes_match_a_plain_trie(spark, monkeypatch):
    # Invented chat turns, some missing; one conversation is very long and one has many copies.
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", "", None, "tell me more"]))
    rows = [(i, [turn() for _ in range(rng.randrange(6))]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(300)] + [(900, [("user", "on and on")] * 150), (901, None), (None, rows[7][1]), (None, [("tool", "nobody's")]), rows[9]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turns array<struct<role: string, text: string>>, path string").repartition(5)
    want = sorted(trie(rows), key=str)
    assert sorted(map(tuple, turns.prefix_trie(table).collect()), key=str) == want
    # With little room for the last round, what the first one left over is peeled in several.
    monkeypatch.setattr(turns, "LAST_ROUND_TURNS", 20)
    assert sorted(map(tuple, turns.prefix_trie(table).collect()), key=str) == want
