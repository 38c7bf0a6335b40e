"""Surrogate keys and first-row-per-key selection.

Both avoid a global single-partition sort.  ``dense_ids`` numbers rows 1..n in
the order of a numeric column by counting rows per value bucket, taking a
running total over the small bucket table and adding the row number inside
each bucket.  ``first_per_key`` keeps the row with the lowest order value per
key through a partial (map-side) aggregate, so a key holding a large share of
the rows is reduced in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_BUCKET = 1 << 20


def dense_ids(df: DataFrame, order_col: str, id_col: str, bucket_size: int = DEFAULT_BUCKET,
              tie_breakers=()) -> DataFrame:
    """Adds ``id_col`` = 1..n in ascending ``order_col`` (a long), ties broken by ``tie_breakers``.

    Rows whose order values fall in the same bucket of ``bucket_size`` values are
    numbered in one task; the bucket table has at most ``range / bucket_size``
    rows, so its running total is cheap and its join is broadcast by AQE.
    Numbering depends only on values, never on partition layout, so recomputing
    a lost partition gives the same ids.
    """
    bucket = "_dense_bucket"
    with_bucket = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long"))
    sizes = with_bucket.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        bucket, (F.sum("_n").over(Window.orderBy(bucket)) - F.col("_n")).alias("_offset"))
    order = [F.col(order_col)] + [F.col(t) if isinstance(t, str) else t for t in tie_breakers]
    within = Window.partitionBy(bucket).orderBy(*order)
    return (with_bucket.join(offsets, bucket)
            .withColumn(id_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop(bucket, "_offset"))


def first_per_key(df: DataFrame, keys, order_col: str, values) -> DataFrame:
    """One row per ``keys`` with ``values`` taken from the row of lowest ``order_col``.

    Null keys form one group, like any other value.  The result carries the
    keys, the winning ``order_col`` and the values.
    """
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    first = F.min(F.struct(F.col(order_col).alias(order_col), *[F.col(v).alias(v) for v in values]))
    out = df.groupBy(*key_cols).agg(first.alias("_first"))
    return out.select(*[c for c in out.columns if c != "_first"], "_first.*")
