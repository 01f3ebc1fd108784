"""Session helpers: where jobs write, where lineage is cut, how series are spread.

Jobs never pick a machine-local folder on a cluster.  Output goes under the
folder named by ``spark.ratecast.outputDir`` or, when that is unset, under
the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session with neither setting gets a fresh folder of its
own (this is what tests and single-machine runs use).
"""

from __future__ import annotations

import math
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "spark.ratecast.outputDir"
CHECKPOINT_KEY = "spark.checkpoint.dir"
GROUPS_A_TASK = 200


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one only for a local session without it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_KEY)
    if configured is None:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ratecast-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    configured = _conf(spark, OUTPUT_DIR_KEY)
    if configured:
        return configured.rstrip("/")
    ckpt = _conf(spark, CHECKPOINT_KEY)
    if ckpt:
        root = ckpt.rstrip("/") + "/ratecast-output"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="ratecast-out-")
    else:
        raise RuntimeError(f"set {OUTPUT_DIR_KEY} or {CHECKPOINT_KEY} to a folder shared by the cluster")
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def new_version() -> str:
    """A sortable, unique version token for one write."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never local)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast a global aggregate (exactly one row by construction)."""
    return F.broadcast(df)


def attach(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` is a global aggregate, so the broadcast side holds exactly
    one row and the join streams ``df`` without a shuffle.
    """
    return df.join(one_row(scalars), how="inner")


def partitions_for(table: DataFrame, rows_each: int = 500_000) -> int:
    """How many partitions spread ``table`` so that each gets about ``rows_each`` rows, however large it is.

    Adaptive execution merges a shuffle into about one partition per core, so that a
    task's memory would grow with the table.  Give the table as stored: its rows are
    then counted from the file footers alone.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / rows_each))


def by_group(df: DataFrame, *key: str, groups: int = 0) -> DataFrame:
    """Hash-partition ``df`` by a grouped map's key into a fixed number of partitions.

    Grouped Python kernels (per-series fits and tests) spend their time in
    CPU, not in moving rows, yet their shuffled input is small, so adaptive
    execution would merge it into very few tasks and run the groups one
    after another.  A repartition to a fixed count is never merged, and the
    grouped map reuses this partitioning without another shuffle.  The
    count is twice the larger of the cluster's default parallelism and the
    shuffle partitions: a count equal to the shuffle partitions would match
    the shuffle of an earlier join on the same key, and the planner would
    drop this one as redundant, leaving that mergeable shuffle in place.
    With many ``groups`` there are more partitions, each of about ``GROUPS_A_TASK``.
    """
    spark = df.sparkSession
    n = 2 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(max(n, math.ceil(groups / GROUPS_A_TASK)), *key)


def fan_out(df: DataFrame, trials: DataFrame, max_trials: int = 10_000) -> DataFrame:
    """Copy every row of ``df`` once per row of ``trials``, with the trial's columns added.

    Trials are configuration (parameter sets, folds, origins, experiment
    windows), so their table is read on the driver after a size check and
    becomes a literal array that each row explodes: each copy is made where
    the row already is, and no join without a key is planned.
    """
    rows = trials.limit(max_trials + 1).collect()
    if len(rows) > max_trials:
        raise ValueError(f"more than {max_trials} trials")
    fields = trials.schema.fields
    if not rows:
        return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).limit(0)
    structs = [F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in fields]) for r in rows]
    return df.withColumn("_trial", F.explode(F.array(*structs))).select(*[F.col(c) for c in df.columns], "_trial.*")


def build_session(
    master: str = "local[*]", app: str = "ratecast", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the engine expects (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.maxPlanStringLength", "1000000")
        .getOrCreate()
    )
