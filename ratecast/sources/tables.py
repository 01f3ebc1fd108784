"""Table reading and versioned writing.

A published table is replaced by writing a complete new version next to the
old ones and only then treating it as current: the newest version folder
that carries Spark's ``_SUCCESS`` marker is the table.  A job may therefore
read the table it is about to replace (Parquet refuses an in-place
overwrite of a table being read), and a failed write never leaves a half
table behind.  The format is a parameter, so users with a transactional
format can point the same code at it.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.session import new_version, output_root

log = logging.getLogger("ratecast")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _missing(exc: AnalysisException) -> bool:
    condition = exc.getCondition() if hasattr(exc, "getCondition") else None
    if condition in {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}:
        return True
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "TABLE_OR_VIEW_NOT_FOUND" in text


def read_table_or_empty(
    spark: SparkSession, source: str, schema: StructType, columns: list[str] | None = None, fmt: str = "parquet"
) -> tuple[DataFrame, bool]:
    """Previous output, or an empty frame on a first run.

    ``source`` is a path (contains '/') or a catalog table name.  Only "not
    found" means first run; any other error propagates, because treating a
    failed read as an empty history would erase every frozen vintage.
    Returns the frame and whether it existed.
    """
    try:
        df = spark.read.format(fmt).load(source) if "/" in source else spark.table(source)
        if columns:
            df = df.select(*columns)
        return df, True
    except AnalysisException as exc:
        if not _missing(exc):
            raise
    empty = spark.createDataFrame([], schema)
    if columns:
        empty = empty.select(*columns)
    return empty, False


def widen(df: DataFrame, schema: StructType) -> DataFrame:
    """Add absent columns of ``schema`` as typed NULLs and order them as in it.

    Older five- and seven-column outputs are read this way.
    """
    present = {c.lower() for c in df.columns}
    out = df
    for field in schema.fields:
        if field.name.lower() not in present:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def versions(self, name: str) -> list[str]:
        """Committed versions, oldest first."""
        fs, jpath = self._fs(self.path(name))
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                if fs.exists(child.suffix("/_SUCCESS")):
                    out.append(child.getName()[2:])
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self.path(name)}/v={versions[-1]}" if versions else None

    def read(self, name: str) -> DataFrame:
        current = self.current_path(name)
        if current is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.format(self.fmt).load(current)

    def read_or_empty(self, name: str, schema: StructType) -> tuple[DataFrame, bool]:
        current = self.current_path(name)
        if current is None:
            return self.spark.createDataFrame([], schema), False
        return self.spark.read.format(self.fmt).load(current), True

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a complete new version; it becomes current once committed."""
        target = f"{self.path(name)}/v={new_version()}"
        writer = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        return target

    def replace_part(self, name: str, part: str, df: DataFrame) -> str:
        """Write one part of a table that many runs share; a part of that name is replaced, the others stay."""
        return self.replace(f"{name}/{part}", df)

    def read_parts(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current version of every part of a table."""
        fs, jpath = self._fs(self.path(name))
        found = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
        paths = [p for p in (self.current_path(f"{name}/{part}") for part in sorted(found)) if p]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed part under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.fmt)
        return (reader.schema(schema) if schema else reader).load(paths)


def write_forecast_table(store: TableStore, name: str, df: DataFrame, measures: list[str]) -> tuple[str, int]:
    """Drop rows whose measures are all missing, write a new version, count it."""
    kept = df.na.drop(how="all", subset=measures)
    path = store.replace(name, kept)
    n = store.spark.read.format(store.fmt).load(path).count()
    log.info("wrote %d rows to %s", n, path)
    return path, n


def export_csv(df: DataFrame, folder: str, max_date_text: str) -> str:
    """Headered CSV snapshot in a folder named after the last observed date."""
    target = f"{folder.rstrip('/')}/forecast_{max_date_text}"
    df.write.mode("errorifexists").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(target)
    return target


def seed_table(store: TableStore, source: DataFrame | None, name: str, measure: str) -> dict:
    """Create ``name`` from ``source`` only when it does not exist yet.

    Returns the total row count and the count of non-NULL ``measure`` of
    the resulting table; an existing table is left untouched.
    """
    created = not store.exists(name) and source is not None
    if created:
        store.replace(name, source)
    if not store.exists(name):
        return {"created": False, "rows": 0, "vintages": 0}
    current = store.read(name)
    counts = current.agg(F.count(F.lit(1)).alias("rows"), F.count(measure).alias("vintages")).first()
    return {"created": created, "rows": int(counts["rows"]), "vintages": int(counts["vintages"])}
