"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.session import new_version, output_root

# Shuffle files go as soon as a write ends. Only for results that are read from what was written.
SHUFFLES_GO = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of one write; what was set before comes back."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared output folder and read it back, so that later jobs start from it.

    The shuffle files of the job go once the table stands, where Spark can do that
    (from 4.1 on).  Columnar files take a fraction of the room of a row checkpoint.  They stay
    until the folder ``intermediate`` is cleared, since the caller's result may be
    read at any later time.
    """
    path = f"{output_root(df.sparkSession)}/intermediate/{new_version()}"
    with settings(df.sparkSession, SHUFFLES_GO):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_matches(large: DataFrame, found: DataFrame, keys: dict[str, str], then: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Rows of ``large`` whose keys are in the stored table ``found``, with the other columns of ``found``; kept after ``then``.

    ``keys`` maps columns of ``large`` to those of ``found``, a long column first.
    Spark's runtime Bloom filter drops the other rows of ``large`` at the scan,
    before their texts are shuffled.  By default it only does so for very large
    scans and small filters, and it needs a filter on the smaller side to consider it at all.
    """
    spark, prefix = large.sparkSession, "spark.sql.optimizer.runtime.bloomFilter."
    limits = {f"{prefix}applicationSideScanSizeThreshold": "1b", f"{prefix}creationSideThreshold": "1t"}
    first = next(iter(keys.values()))
    on = [F.col(a) == F.col(b) if b == first else F.col(a).eqNullSafe(F.col(b)) for a, b in keys.items()]
    with settings(spark, limits):
        return kept(then(large.join(found.where(F.col(first) > F.lit(-(1 << 63))), on).drop(*keys.values())))


def small(stored: DataFrame, most: int = 20_000) -> DataFrame:
    """A stored table for a join: broadcast if it has at most ``most`` rows, else as it is."""
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored
