"""Jobs over the tables of a language-model corpus: each runs one operator with production settings on a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import bpe, id_files, language, leaks, lines, near_copies, pieces, repeats, secrets, top_k, warc
from ratecast.llm.tokens import read_tokenizer
from ratecast.session import new_version, output_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page's HTML as WARC records, read the archives back, and report each page's payload.

    A payload that several pages share is stored once, under the smallest
    page_id; the records of the others (``revisit``) name it in ``refers_to``.
    """
    path = f"{output_root(spark)}/page-archives/{new_version()}"
    pages = _table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    warc.write_archives(pages, path)
    chunks = warc.read_archives(spark, path, with_payload=False).where("is_last")
    return chunks.select(F.col("source_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document, to size token budgets without encoding."""
    return pieces.piece_counts(_table(spark, data_dir, "documents"), read_tokenizer())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest inner products, on components scaled to integers, of every hundredth embedding with all others."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(1024.0) * x.cast("double")))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    best = top_k.top_k(vectors, vectors.where(F.col("id") % 100 == 0), k=10)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the merge automaton and decode it again: token counts and digests of both."""
    return bpe.encode_decode_digests(_table(spark, data_dir, "documents"), read_tokenizer())


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files and read them back: where each document lies, and its checksum."""
    path = f"{output_root(spark)}/token-ids/{new_version()}"
    id_files.write_ids(_table(spark, data_dir, "documents"), path, read_tokenizer(), end_id=1)
    return id_files.read_ids(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model learned on three quarters of the labelled ones.

    Documents whose hashed id leaves the remainder 2 by 4 are ``held_out``: the
    model never saw them, so ``lang_pred`` can be measured against their labels.
    """
    docs = _table(spark, data_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out")
    rows = docs.select("doc_id", "text", "lang", held)
    model = language.fit(rows.where(~F.col("held_out") & F.col("doc_id").isNotNull()).withColumn("key", F.col("doc_id")))
    return language.predict(rows, model, carry=["doc_id", "held_out"]).select("row.*", "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, and where each one lies, as ``kind:start:end``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    fixed = F.filter("spans", lambda s: s["kind"] != "format")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("row.doc_id", *map(count, secrets.KINDS[:3]), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur more than once in the corpus are gone."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), window=35)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines that stand in three documents or more are kept in the last one only."""
    docs = _table(spark, data_dir, "documents")
    return lines.without_lines(docs, lines.dropped_lines(docs))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 percent or more, directly or through others."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, word for word or reworded, with the share of the item's words in it."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
