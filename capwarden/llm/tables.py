"""Reading the corpus tables and adding up over very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def running_total(df: DataFrame, value: str, out: str, groups: list[str], bucket: str, order: list) -> DataFrame:
    """Adds ``out``, the sum of ``value`` over the rows of the same ``groups`` up to and including each row.

    ``bucket`` must not fall where the order rises.  Rows are summed inside each
    bucket, and what earlier buckets hold is added from a table with one row per
    bucket, so a group with a third of all rows is spread over as many tasks as
    it has buckets.
    """
    keys = [*groups, bucket]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    here = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = df.withColumn(out, F.sum(value).over(here))
    same = [within[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys]
    return (within.join(offsets, same).withColumn(out, F.col(out) + F.col("_offset"))
            .drop("_offset", *[f"_k_{k}" for k in keys]))
