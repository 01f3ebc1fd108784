"""CSV and JDBC sources.

CSV files may differ in layout: each file's own header says where its columns
are.  JDBC reads run the query at the source and split it over executors when a
numeric partition column is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_csv(spark: SparkSession, paths: str | list[str], columns: list[str], aliases: dict[str, str] | None = None, **options: str) -> DataFrame:
    """Headered CSV files of any layout as one table of text columns and ``file``.

    ``columns`` are the wanted ones; white space around header names doesn't matter,
    and ``aliases`` maps other names that files use to the wanted ones.  Columns in a
    file that nobody asked for are ignored.  A file without a wanted column fails the
    read, and the error names it.  Fields may hold line breaks, commas and doubled
    quotes; their text comes back unchanged, an empty field as NULL.

    Headers are read first, one small job per file; files of one layout are then
    read together.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv*").load(paths).select("path")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for (path,) in files.collect():
        layouts.setdefault(tuple(reader.csv(path).columns), []).append(path)
    tables = []
    for header, same in layouts.items():
        names = [(aliases or {}).get(h.strip(), h.strip()) for h in header]
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"{same[0]}: no column {', '.join(missing)}")
        text = reader.schema(StructType([StructField(h, StringType()) for h in header])).csv(same)
        quoted = ["`" + h.replace("`", "``") + "`" for h in header]
        tables.append(text.select(*[F.col(quoted[names.index(c)]).alias(c) for c in columns], F.col("_metadata.file_path").alias("file")))
    if not tables:
        raise ValueError(f"no CSV file under {paths}")
    return reduce(DataFrame.union, tables)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    query_or_table: str,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a query (or read a table) at the source.

    A text starting with SELECT is sent as a ``dbtable`` subquery so that a
    partition column can split it into parallel range reads; anything else
    is a table name.
    """
    reader = spark.read.format("jdbc").option("url", url)
    text = query_or_table.strip()
    if text.lower().startswith("select"):
        reader = reader.option("dbtable", f"({text}) src")
    else:
        reader = reader.option("dbtable", text)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
