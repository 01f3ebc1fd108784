"""Corpus operators against brute force, exact round trips and held-out labels, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ratecast.llm import bpe, id_files, language, leaks, near_copies, pieces, repeats, secrets, top_k, warc
from ratecast.llm.tokens import read_tokenizer
from ratecast.llm.words import slices

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> str:
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(vocabulary):x}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, long, repeated and edited texts; id 7 occurs twice."""
    rng = random.Random(1)
    base, passage = prose(rng, 400), prose(rng, 60)
    words = base.split()
    near = " ".join(words[:100] + ["changed"] + words[101:])
    rows = [None, "", " \t\n ", "one", "ONE", "a b c", base, base, near, prose(rng, 90) + " " + passage, passage + "\n" + prose(rng, 50), prose(rng, 30_000), "x " * 80, "Été <|endoftext|> it's 12 ½ 漢字 'S"]
    return [*enumerate(rows), (7, base)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that clash with names the operators use must not matter.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, n_tokens string, id int").repartition(3)


def test_encoding_and_decoding_match_the_library(docs, texts):
    library = Tokenizer.from_str(read_tokenizer())
    library.no_padding()
    library.no_truncation()
    got = sorted((r["doc_id"], r["ids"], r["decoded"]) for r in bpe.encode_decode(docs, read_tokenizer()).collect())
    ids = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    assert got == sorted((i, x, library.decode(x, skip_special_tokens=False)) for i, x in ids)


def test_automaton_applies_merges_in_order():
    rng, merges = random.Random(2), [("a", "b"), ("b", "a"), ("a", "a"), ("ab", "a"), ("aa", "b"), ("b", "b"), ("aba", "ba"), ("aa", "aa")]
    vocabulary = {x: i for i, x in enumerate(["a", "b", *("".join(m) for m in merges)])}
    automaton = bpe.MergeAutomaton(vocabulary, merges)
    for _ in range(500):
        word = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 12)))
        parts = list(word)
        for left, right in merges:
            i = 0
            while i < len(parts) - 1:
                if (parts[i], parts[i + 1]) == (left, right):
                    parts[i : i + 2] = [left + right]
                i += 1
        assert automaton.path(word) == parts


def test_piece_counts_match_greedy_splitting():
    rng = random.Random(3)
    vocabulary = {"a", "b", "ab", "abc", "##a", "##b", "##c", "##bc", "##abca", "##cab"}
    count = pieces.PieceCounter(vocabulary)
    for _ in range(1000):
        word, at, n = "".join(rng.choice("abc") for _ in range(rng.randrange(10))), 0, 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if ("##" if at else "") + word[at:e] in vocabulary), None)
            if end is None:
                n = 1
                break
            at, n = end, n + 1
        assert count(word) == n


def test_piece_counts_of_whole_texts(docs, texts):
    file = read_tokenizer()
    library, model = Tokenizer.from_str(file), json.loads(file)["model"]
    vocabulary = {x.removesuffix(model["end_of_word_suffix"]) for x in model["vocab"]}
    special = "<|endoftext|>"

    def greedy(word: str) -> int:
        at = n = 0
        while at < len(word):
            end = next((e for e in range(min(len(word), at + 60), at, -1) if word[at:e] in vocabulary), None)
            if end is None:
                return 1
            at, n = end, n + 1
        return n

    def counted(text: str | None) -> tuple[int, int]:
        counts = []
        for k, part in enumerate((text or "").split(special)):
            counts += [1] * (k > 0)  # a special token is one piece
            counts += [greedy(w) for w, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(part))] if part else []
        return len(counts), sum(counts)

    known = {t: counted(t) for _, t in texts}
    got = sorted(map(tuple, pieces.piece_counts(docs, file).collect()))
    assert got == sorted((i, *known[t]) for i, t in texts)


def test_packed_ids_round_trip():
    rng = np.random.default_rng(4)
    for ids in ([], [0], [2**64 - 1, 1, 2**60, 2**60 - 1], [0] * 500, rng.integers(0, 2 ** rng.integers(1, 60, 5000))):
        ids = np.array(ids, np.uint64)
        assert np.array_equal(id_files.unpack(*id_files.pack(ids)), ids)


def test_id_files_hold_every_document_in_order(spark, docs, texts, tmp_path):
    library = Tokenizer.from_str(read_tokenizer())
    id_files.write_ids(docs, str(tmp_path / "ids"), read_tokenizer(), end_id=1)
    got = [tuple(r) for r in id_files.read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()]
    start, want = 0, []
    for i, t in sorted(texts, key=lambda r: r[0]):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want


def test_archives_round_trip_in_chunks(spark, tmp_path):
    payloads = [None, b"", b"same", b"same", b"ends in a gap\r\n\r\n", b"\r\nWARC/1.1\r\n\r\n", bytes(range(256)) * 40, b"x\r\n"]
    rows = spark.createDataFrame([(i, f"http://example.com/{i}", p) for i, p in enumerate(payloads)], "id long, uri string, payload binary")
    warc.write_archives(rows, str(tmp_path / "warc"), chunk_bytes=1000, min_revisit_bytes=1)
    chunks = warc.read_archives(spark, str(tmp_path / "warc")).orderBy("source_id", "chunk_no").collect()
    for i, p in enumerate(payloads):
        own = [c for c in chunks if c["source_id"] == i]
        assert own[-1]["digest_so_far"] == base64.b32encode(hashlib.sha1(p or b"").digest()).decode()
        assert own[-1]["bytes_so_far"] == len(p or b"") and [c["is_last"] for c in own] == [False] * (len(own) - 1) + [True]
        assert (own[0]["record_type"], own[0]["refers_to"]) == (("revisit", 2) if i == 3 else ("response", None))
        assert i == 3 or b"".join(c["chunk"] for c in own) == (p or b"")
        assert all(len(c["chunk"]) <= 1000 for c in own)


def test_archives_of_repeated_and_nameless_rows(spark, tmp_path):
    rows = [(2, b"same"), (2, b"same"), (5, b"same"), (None, b"same"), (None, b"alone"), (7, None)]
    table = spark.createDataFrame([(i, "http://example.com", p) for i, p in rows], "id long, uri string, payload binary")
    warc.write_archives(table, str(tmp_path / "warc"))
    got = [(r["source_id"], r["record_type"], r["refers_to"], r["bytes_so_far"]) for r in warc.read_archives(spark, str(tmp_path / "warc")).where("is_last").collect()]
    want = [(2, "response", None, 4)] * 2 + [(5, "revisit", 2, 4), (None, "revisit", 2, 4), (None, "response", None, 5), (7, "response", None, 0)]
    assert sorted(got, key=str) == sorted(want, key=str)
    warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-50, 50, (700, 6))
    x[300:320] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame([*rows, (900, None), (901, []), (None, [1] * 6)], "id long, vector array<long>")
    got = sorted(tuple(r) for r in top_k.top_k(vectors, vectors.where("id % 50 = 0"), k=7).collect())
    want = []
    for q in range(0, 700, 50):
        order = [i for i in np.lexsort((np.arange(700), -(x @ x[q]))) if i != q][:7]
        want += [(q, n + 1, int(i), int(x[i] @ x[q])) for n, i in enumerate(order)]
    assert got == sorted(want)


def test_repeated_windows_go(docs, texts):
    split = [(i, WORDS.findall(t or "")) for i, t in texts]
    for window, shortest in ((35, None), (8, 2)):
        seen = Counter(tuple(w[i : i + window]) for _, w in split for i in range(len(w) - window + 1))
        want = []
        for i, w in split:
            gone = set()
            for k in range(len(w) - window + 1):
                if seen[tuple(w[k : k + window])] > 1:
                    gone.update(range(k, k + window))
            kept = " ".join(x for k, x in enumerate(w) if k not in gone)
            want.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
        assert sorted(map(tuple, repeats.remove_repeats(docs, window, shortest).collect())) == sorted(want)


def test_near_copies_match_all_pairs(spark, docs, texts):
    rng = random.Random(6)
    base, more = prose(rng, 120).split(), []
    for i in range(100, 140):
        w = list(base)
        for _ in range(rng.randrange(6)):
            w[rng.randrange(len(w))] = "new%d" % rng.randrange(10**6)
        more.append((i, " ".join(w)))
    rows = [*texts, *more]
    sets = []
    for _, t in rows:
        w = WORDS.findall((t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    want = sorted((i, len(sets[k]), least[group[k]]) for k, (i, _) in enumerate(rows))
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    assert sorted(map(tuple, near_copies.near_copies(frame).collect())) == want


def test_common_passages_make_no_candidates(spark, monkeypatch):
    # Made-up texts: three quarters of each stand in all the others too, yet no two are near copies.
    rng = random.Random(8)
    notice = prose(rng, 300)
    rows = [(i, notice + " " + prose(rng, 100, 10**9)) for i in range(60)]
    compared, matches = [], near_copies.kept_matches

    def counted(large, found, *more):
        compared.append(found.count())
        return matches(large, found, *more)

    monkeypatch.setattr(near_copies, "kept_matches", counted)
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["component_id"] for r in got) == list(range(60)) and set(compared) == {0}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(13)
    a, b, c, d = (prose(rng, 100) for _ in range(4))
    rows = [(None, a, "x"), (None, a, "y"), (None, a + " more", "x"), (None, b, "x"), (4, b, "x"), (3, b + " more", "x"), (3, b, "x")]
    rows += [(3, c, "x"), (3, c, "x"), (3, c, "w"), (9, d, "x"), (None, None, "x"), (None, "", "x"), (5, " ", "x"), (5, " ", "x"), (5, " ", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    groups = Counter(next((k for k, t in enumerate((a, b, c, d)) if (r[1] or "").startswith(t)), None) for r in got)
    assert groups == {0: 1, 1: 1, 2: 1, 3: 1, None: 4} and len(set(got)) == len(got)
    assert (3, c, "w") in got and {r[0] for r in got if (r[1] or "").startswith(b)} == {3} and {r[0] for r in got if (r[1] or "").startswith(a)} == {None}


def test_language_of_held_out_texts(spark):
    rng, parts = random.Random(7), {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ver", "ei"]}
    make = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    model = language.fit(spark.createDataFrame([*rows[:80], (200, None, "xx"), (201, "ka", None)], "key long, text string, lang string"))
    test = spark.createDataFrame([*rows[80:], (300, None, "und"), (301, "12 ?!", "und")], "key long, text string, lang string")
    got = language.predict(test, model).select("row.lang", "lang_pred", "score").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got) and len(got) == 42


def test_language_sample_is_bounded_without_keys(spark):
    rng = random.Random(11)
    rows = [(None, prose(rng, 5), "xx") for _ in range(3000)] + [(None, "one text", "yy")] * 2000 + [(5, prose(rng, 5), "zz") for _ in range(3000)]
    sample = Counter(r[0] for r in language._sample(spark.createDataFrame(rows, "key long, text string, lang string"), 300))
    assert 200 < sample["xx"] < 400 and sample["yy"] == 1 and 200 < sample["zz"] < 400


def test_secrets_by_pattern_and_by_format(spark):
    # All credentials here are made up for the test.
    rng = random.Random(8)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"é password={code(18)} and") for i in range(60)]
    rows += [(100, f"see {(bare := 'a1' + code(16))} here"), (101, "token: abc"), (102, None), (103, "AKIA" + "Q7" * 8 + " plain words only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    got = {r["row"]["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs, formats).collect()}
    assert got[0] == [(2, "assign", 29)] and got[100] == [(4, "format", 22)]
    assert got[101] == got[102] == [] and got[103] == [(0, "access", 20)]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs, formats).collect()}
    assert clean[0] == "é [SECRET] and" and bare not in clean[100] and clean[101] == "token: abc" and clean[102] is None


def test_secrets_with_one_digit_at_any_place(spark):
    # All credentials here are made up for the test.
    rng = random.Random(10)
    letters = lambda n: "".join(rng.choice("ghijkmnpqrGHJKLMNPQR") for _ in range(n))
    codes = [letters(k) + "4" + letters(n - k - 1) for n in (16, 17, 22) for k in range(n)]
    docs = spark.createDataFrame([(i, f"see {c} here") for i, c in enumerate(codes)], "doc_id long, text string")
    formats = [secrets.FormatAutomaton(codes)]
    got = {r["row"]["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs, formats).collect()}
    assert got == {i: [(4, "format", 4 + len(c))] for i, c in enumerate(codes)}
    assert {r["text"] for r in secrets.redact(docs, formats).collect()} == {"see [SECRET] here"}


def test_passages_with_the_same_first_word_are_sampled_one_by_one():
    rng = np.random.default_rng(12)
    words = rng.integers(0, 50, 24 * 5000)
    words[::12] = 7
    steps, sizes, table = np.tile(np.repeat([0, 1], 12), 5000), np.full(5000, 24), rng.normal(size=(50, 3))
    passages = np.zeros((10_000, 50))
    np.add.at(passages, (np.repeat(np.arange(0, 10_000, 2), 24), words), 1)
    np.add.at(passages, (np.repeat(np.arange(1, 10_000, 2), 12), words[steps == 1]), 1)
    assert np.allclose(leaks.passage_product(words, steps, sizes, table), passages.T @ (passages @ table))


def test_the_latent_space_of_a_benchmark_holds_every_passage(spark, monkeypatch):
    rng, seen = random.Random(14), []
    texts = [prose(rng, n) for n in (0, 5, 30, 700)] + [None]
    product = leaks._latent_space
    monkeypatch.setattr(leaks, "_latent_space", lambda words, index: seen.append(words) or product(words, index))
    items = [(1, " ".join(filter(None, texts)))]
    index = leaks.build_index(spark.createDataFrame([(t,) for t in texts * 40], "text string"), items)
    assert sum(len(r["terms"]) for r in seen[0].collect()) == 735 * 40
    assert np.allclose(index.space.T @ index.space, np.eye(index.space.shape[1]))


def test_leaks_word_for_word_and_reworded(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 40)) for i in range(12)]
    reworded = items[3][1].split()
    reworded[5], reworded[20] = "other", "another"
    rows = [(i, prose(rng, 200)) for i in range(40)] + [(50, prose(rng, 70) + " " + items[1][1].upper() + ". " + prose(rng, 70)), (51, " ".join(reworded)), (52, None), (53, "")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, benchmark).collect()) == [(50, 1), (51, 3)]
    assert leaks.without_leaks(docs, benchmark).count() == len(rows) - 2


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([(1, "some words to find")], "item_id long, text string")
    results = [
        bpe.encode_decode(none, read_tokenizer()), pieces.piece_counts(none, read_tokenizer()), repeats.remove_repeats(none), near_copies.near_copies(none),
        secrets.find_secrets(none, secrets.learn_formats(none)), leaks.find_leaks(none, benchmark), leaks.find_leaks(docs, benchmark.limit(0)),
    ]
    assert all(r.count() == 0 for r in results)
    id_files.write_ids(none, str(tmp_path / "none"), read_tokenizer(), end_id=1)
    assert id_files.read_ids(spark, str(tmp_path / "none")).count() == 0
    model = language.fit(none.selectExpr("text", "text AS lang", "doc_id AS key"))
    assert {r["lang_pred"] for r in language.predict(docs, model).collect()} == {"und"}
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert top_k.top_k(vectors, vectors).count() == 0


def test_ngrams_of_a_large_batch_are_made_in_small_slices():
    texts = pa.record_batch([pa.array(["some words of a plain text " * 40] * 4_000)], names=["text"])
    language.grams(texts.column("text").slice(0, 1))  # builds the table of letters
    tracemalloc.start()
    for part in slices(texts, "text", language.SLICE):
        language.grams(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
