"""From raw documents to token ids, in five stages that each keep, change or drop whole documents.

Every stage takes the documents that the one before kept, written as Parquet and
read again.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import bpe, language, leaks, near_copies, secrets
from ratecast.llm.kept import kept
from ratecast.llm.tokens import read_tokenizer

LEAST_SCORE = 0.5
BROADCAST_ROWS = 2_000_000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that fit none of the labelled languages better than even."""
    labelled = docs.select("text", "lang", F.col("doc_id").alias("key"))
    model = language.fit(labelled)
    if not model.languages:
        return docs
    found = language.predict(docs, model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id (five-word shingles, 80 percent).

    One without an id only stays where its whole group has none.  Texts without a
    word are in no group: of those, only rows that are equal in every column become one.
    """
    copies = near_copies.near_copies(docs, mark_first=True)
    by_row = kept(copies.groupBy("row_hash").agg(F.max("is_first").alias("is_first"), F.count("*").alias("times")))
    gone = by_row.where(~F.col("is_first")).select("row_hash")
    again = by_row.where(F.coalesce("is_first", F.lit(True)) & (F.col("times") > 1)).select("row_hash", F.col("is_first").isNull().alias("wordless"))
    # One long column: 2 million rows take some 30 MB. Above that Spark shuffles instead.
    small = lambda rows: F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
    rest = docs.select(near_copies.row_hash().alias("row_hash"), F.struct(*docs.columns).alias("doc")).join(small(gone), "row_hash", "left_anti")
    if not again.isEmpty():
        again = small(again)
        equal = rest.join(again, "row_hash").groupBy("row_hash", F.when(F.col("wordless"), F.col("doc")).alias("each")).agg(F.min("doc").alias("doc"))
        rest = rest.join(again, "row_hash", "left_anti").union(equal.select("row_hash", "doc"))
    return rest.select("doc.*")


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, word for word or reworded."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential by a mark; the documents stay."""
    clean = secrets.redact(docs, secrets.learn_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document: ``doc_id``, ``n_tokens``, ``ids``, and ``decoded``, the text as a model will see it."""
    return bpe.encode_decode(docs, read_tokenizer())


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark", no_benchmark),
    ("secrets", no_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; returns what the last one made."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir))
    return docs
