"""Attendance as a stream: keep the daily absence rate per shift current.

New attendance files are read with Structured Streaming.  Each micro-batch:

1. cleans its rows (working rows of target shifts, capped absent hours,
   invalid absence dropped) and writes them to a clean-row store under a
   folder named by the batch id, overwriting that folder - so a batch that
   is replayed after a failure replaces itself instead of adding twice;
2. recomputes the rates of the (shift, day) keys the batch touched from all
   clean rows of the months involved (repeated ``record_id`` counted once),
   which is how late rows update earlier days;
3. writes a new version of the rate table: the previous version without the
   touched keys, plus the recomputed rows (an upsert on (shift, work_day)).

Progress lives in the streaming checkpoint folder, so a restart resumes
after the last committed batch and no record is counted twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratecast.functions.schema import ddl_schema
from ratecast.operators.clean import TARGET_SHIFTS, normalize_attendance
from ratecast.sources.tables import TableStore

log = logging.getLogger("ratecast")

RATE_SCHEMA = ddl_schema("shift string, work_day date, rate double, employees bigint, rows bigint")
CAP_HOURS = 12.0


def clean_rows(batch: DataFrame) -> DataFrame:
    """Working rows of target shifts with valid capped absence, plus a month partition column."""
    norm = normalize_attendance(batch, TARGET_SHIFTS, CAP_HOURS)
    valid = norm.filter(F.col("absent_hours").isNotNull() & (F.col("absent_hours") >= 0))
    return valid.select(
        "record_id", "employee_code", "shift", "work_day", "absent_hours", F.date_format("work_day", "yyyy-MM").alias("work_month")
    )


def rates_for(rows: DataFrame) -> DataFrame:
    """Rate, distinct employees and kept rows per (shift, work_day); repeated records once."""
    once = rows.dropDuplicates(["record_id"])
    return once.groupBy("shift", "work_day").agg(
        (F.sum("absent_hours") / (F.lit(CAP_HOURS) * F.count(F.lit(1)))).alias("rate"),
        F.count_distinct("employee_code").alias("employees"),
        F.count(F.lit(1)).alias("rows"),
    )


class RateUpserter:
    """The ``foreachBatch`` function of the stream (idempotent per batch id)."""

    def __init__(self, store: TableStore, rows_table: str = "attendance_stream_rows", rates_table: str = "attendance_stream_rates"):
        self.store = store
        self.rows_path = store.path(rows_table)
        self.rates_table = rates_table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = clean_rows(batch)
        target = f"{self.rows_path}/batch_id={batch_id}"
        cleaned.write.mode("overwrite").partitionBy("work_month").parquet(target)
        # A batch without a working row leaves no file to take the schema from.
        written = spark.read.schema(cleaned.schema).parquet(target)
        months = [r["work_month"] for r in written.select("work_month").distinct().collect()]
        if not months:
            return
        # At most one key per shift and day of the months the batch touched.
        keys = written.select("shift", "work_day").distinct()
        all_rows = spark.read.parquet(self.rows_path).filter(F.col("work_month").isin(months))
        touched = all_rows.join(keys, ["shift", "work_day"], "left_semi")
        fresh = rates_for(touched)
        current, existed = self.store.read_or_empty(self.rates_table, RATE_SCHEMA)
        kept = current.join(keys, ["shift", "work_day"], "left_anti") if existed else current
        self.store.replace(self.rates_table, kept.select(*RATE_SCHEMA.names).unionByName(fresh.select(*RATE_SCHEMA.names)))
        log.info("batch %d: %d months touched", batch_id, len(months))


def start(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over attendance files in ``source_dir`` (files are taken in arrival order)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(RateUpserter(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_rates(store: TableStore) -> DataFrame:
    rates, _ = store.read_or_empty("attendance_stream_rates", RATE_SCHEMA)
    return rates
