"""Reports over the warehouse's append-only run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from capwarden import specs
from capwarden.sources.tables import read_run_history


def summarize_run_history(log: DataFrame) -> DataFrame:
    """Entries, failures, warnings, durations and the last success per target."""
    success = F.col("status").isin(specs.STATUS_OK, specs.STATUS_WARN)
    return log.groupBy("target").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("status") == specs.STATUS_FAILED).alias("failed"),
        F.count_if(F.col("status") == specs.STATUS_WARN).alias("warned"),
        F.avg(F.col("duration_s").cast("double")).alias("mean_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
        F.max(F.when(success, F.col("logged_at"))).alias("last_success_at"))


def runs(log: DataFrame) -> DataFrame:
    """Numbers every log row with its run: a run starts at a stg_registry row (or after a summary
    row) and ends at its PIPELINE_GLOBAL row.

    The log gains a handful of rows per run, so ordering it as a whole is cheap.
    """
    w = Window.orderBy("log_id")
    prev = F.lag("target").over(w)
    start = ((F.col("target") == specs.TARGET_STG_REGISTRY) | prev.isNull()
             | (prev == specs.TARGET_GLOBAL)).cast("int")
    return log.withColumn("_start", start).withColumn(
        "run_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_start")


def find_unfinished_runs(log: DataFrame) -> DataFrame:
    """Runs without their summary row, with the steps they completed in log order."""
    per_run = runs(log).groupBy("run_no").agg(
        F.min("log_id").alias("first_log_id"), F.min("logged_at").alias("started_at"),
        F.array_sort(F.collect_list(F.struct("log_id", "target"))).alias("_steps"),
        F.max((F.col("target") == specs.TARGET_GLOBAL).cast("int")).alias("_done"))
    return (per_run.filter(F.col("_done") == 0)
            .select("first_log_id", "started_at", F.transform("_steps", lambda s: s["target"]).alias("steps_done")))


def run_run_history_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_run_history(read_run_history(spark, root))


def run_unfinished_runs(spark: SparkSession, root: str) -> DataFrame:
    return find_unfinished_runs(read_run_history(spark, root))
