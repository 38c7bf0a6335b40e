"""Join helpers that broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest row count of a dimension that is broadcast on purpose.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df`` for a shuffle join.

    The count runs a small job over an already reduced table (a dimension),
    so the size bound is proven, not assumed.  Beyond the limit the planner's
    own choice (sort-merge, or an adaptive broadcast) applies.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


# A key is hot when it holds at least this share of the big side's rows; at most 1/share keys qualify.
HOT_KEY_SHARE = 0.01


def hot_keys(big: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Non-null key values holding at least ``share`` of the rows of ``big``.

    A row count (answered from file metadata when ``big`` is a pruned scan) and
    one grouped count of the key column (map-side combined); the result has at
    most ``1 / share`` values, so it is safe to bring back.
    """
    total = big.count()
    if total == 0:
        return []
    counts = big.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    heavy = counts.filter(F.col("_k").isNotNull() & (F.col("_n") >= F.lit(share * total)))
    return [r._k for r in heavy.collect()]


def skew_aware_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left",
                    share: float = HOT_KEY_SHARE, salt_buckets: int = 64, hot: list | None = None) -> DataFrame:
    """Equi-join whose large side may have a few hot keys holding a large share of its rows.

    Rows of hot keys get a salt from a hash of the whole row (so a recomputed
    partition gets the same salt) and the matching rows of ``small`` are
    replicated once per salt value; the join runs on (key, salt), spreading each
    hot key over ``salt_buckets`` tasks while the large side is read once.
    Cold keys keep salt 0.  Null keys match nothing, so a left join spreads
    them in the same way, with no row to replicate.  ``how`` is ``inner`` or ``left``; the hot-key list
    (at most ``1 / share`` values) is found by one grouped count of the key
    column unless given.
    """
    hot = hot_keys(big, big_key, share) if hot is None else list(hot)
    if not hot and how == "inner":
        return big.join(small, big[big_key] == small[small_key], how)
    is_hot_big = F.col(big_key).isNull() | F.col(big_key).isin(hot)
    salted_big = big.withColumn(
        "_salt", F.when(is_hot_big, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)))
        .otherwise(F.lit(0)).cast("int"))
    salts = F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt_s", F.explode(salts))
    cond = (salted_big[big_key] == salted_small[small_key]) & (salted_big["_salt"] == salted_small["_salt_s"])
    return salted_big.join(salted_small, cond, how).drop("_salt", "_salt_s")


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Equi-join on ``keys`` where nulls match nulls; the right side's keys are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out if how in ("left_anti", "left_semi") else out.drop(*[f"_r_{k}" for k in keys])
