"""Profiles of raw tables: shape, nulls per column, repeated rows and de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F


def union_all(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_shape(tables: dict) -> DataFrame:
    """Row and stored column count per named table, repeats included."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count"))
          .select(F.lit(name).alias("table_name"), "row_count",
                  F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()])


def count_rows(tables: dict) -> DataFrame:
    """Rows of each named table, and those that meet each of its named conditions, in one pass per table.

    ``tables`` maps a name to ``(df, {counted: condition})``.  A condition that
    is null for a row does not count it.
    """
    frames = []
    for name, (df, conditions) in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("all rows"), *[F.count_if(c).alias(n) for n, c in conditions.items()])
        frames.append(counts.unpivot([], counts.columns, "counted", "row_count")
                      .select(F.lit(name).alias("table_name"), "counted", "row_count"))
    return union_all(frames)


def profile_nulls(tables: dict) -> DataFrame:
    """Null count of every column, zero counts included; '' is not null.

    One aggregate pass per table, then an unpivot of the one-row result.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], counts.columns, "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                  F.col("null_count").cast("long").alias("null_count")))
    return union_all(frames)


def top_null_columns(nulls: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` columns with most nulls per table; ties by column name."""
    w = Window.partitionBy("table_name").orderBy(F.desc("null_count"), F.asc("column_name"))
    return (nulls.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("table_name", "rank", "column_name", "null_count"))


def duplicate_rows(df: DataFrame, columns=None) -> DataFrame:
    """Rows beyond the first of each identical set under ``columns`` (nulls equal).

    A grouped count with map-side combine, so a heavily repeated row costs one
    partial row per task rather than one task holding all copies.
    """
    cols = list(columns) if columns is not None else df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows")))


def profile_duplicates(tables: dict, landing_columns=("ingest_ord", "loaded_at")) -> DataFrame:
    """Repeated rows per table, comparing all columns and only the source columns."""
    frames = []
    for name, df in tables.items():
        source = [c for c in df.columns if c not in landing_columns]
        for comparison, cols in (("all_columns", df.columns), ("source_columns", source)):
            frames.append(duplicate_rows(df, cols).select(
                F.lit(name).alias("table_name"), F.lit(comparison).alias("comparison"), "duplicate_rows"))
    return union_all(frames)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Distinct whole rows; nulls compare equal, text exactly."""
    return df.dropDuplicates()
