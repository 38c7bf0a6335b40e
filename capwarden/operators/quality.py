"""Checks run before publishing and after loading.

Every check returns rows, so results of several checks can be combined,
stored and logged.  Each check is a grouped count or an anti join with
map-side aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

PASSED = "PASSED"
FAILED = "FAILED"
WARNING = "WARNING"


def _status(failed: Column) -> Column:
    return F.when(failed, F.lit(FAILED)).otherwise(F.lit(PASSED))


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(tables) -> DataFrame:
    """Null and repeated keys per table; ``tables`` is a sequence of ``(name, df, key)``.

    Repeats are counted with a grouped count (map-side combined), so one key
    value holding many rows stays cheap.
    """
    frames = []
    for name, df, key in tables:
        per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_n") - 1)), F.lit(0)).cast("long")
             .alias("repeated_keys"))
            .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "null_keys", "repeated_keys"))
    out = _union(frames)
    return out.withColumn("status", _status((F.col("null_keys") > 0) | (F.col("repeated_keys") > 0)))


def rows_without_parent(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """One row with ``name``, the number of child rows whose key has no parent row, null keys included.

    Child rows are counted per key before the join, so only keys are shuffled
    and a key that holds a third of all rows is one row per task.
    """
    counts = child.groupBy(F.col(key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    missing = counts.join(parent.select(F.col(parent_key).alias("_pk")), F.col("_ck") == F.col("_pk"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias(name))


def check_foreign_keys(edges) -> DataFrame:
    """Child rows whose non-null key has no parent; ``edges`` holds ``(name, child, key, parent, parent_key)``."""
    frames = [rows_without_parent(child.filter(F.col(key).isNotNull()), key, parent, parent_key, "missing")
              .select(F.lit(name).alias("edge"), "missing") for name, child, key, parent, parent_key in edges]
    return _union(frames).withColumn("status", _status(F.col("missing") > 0))


def check_orphans(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """``(check_name, status, observed, expected)``: FAILED if any fact row's provider has no row of its own."""
    return rows_without_parent(fact, "provider_id", providers, "provider_id", "observed").select(
        F.lit("orphans").alias("check_name"), _status(F.col("observed") > 0).alias("status"), "observed",
        F.lit(0).cast("long").alias("expected"))


def check_lengths(table_name: str, df: DataFrame, limits: dict) -> DataFrame:
    """Values longer than their declared length, all columns of one table in one pass."""
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > n).cast("long").alias(c) for c, n in limits.items()])
    return _union([counts.select(F.lit(f"{table_name}.{c}").alias("column_name"),
                                 F.lit(n).cast("long").alias("limit_value"), F.col(c).alias("over_limit"))
                   for c, n in limits.items()])


def with_bound_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", _status(F.col("over_limit") > 0))


def gate_rows(checks: DataFrame) -> DataFrame:
    """Adds the verdict row to ``(check_name, status, observed, expected)`` rows.

    ``summary`` is CON_ADVERTENCIAS when any check FAILED and EXITOSO otherwise;
    a WARNING changes nothing.  The few check rows are gathered into one array
    so that each check is computed once.
    """
    from capwarden.specs import STATUS_OK, STATUS_WARN

    gathered = checks.agg(F.collect_list(F.struct("check_name", "status", "observed", "expected")).alias("c"))
    any_failed = F.exists("c", lambda r: r["status"] == F.lit(FAILED))
    summary = F.struct(F.lit("summary").alias("check_name"),
                       F.when(any_failed, F.lit(STATUS_WARN)).otherwise(F.lit(STATUS_OK)).alias("status"),
                       F.lit(None).cast("long").alias("observed"), F.lit(None).cast("long").alias("expected"))
    return (gathered.select(F.explode(F.concat("c", F.array(summary))).alias("r")).select("r.*"))


def gate_message(gate: DataFrame) -> DataFrame:
    """One row holding the check results joined with ' | ', in check order."""
    text = F.concat_ws("", F.col("check_name"), F.lit(": "), F.col("status"),
                       F.when(F.col("observed").isNotNull(),
                              F.concat(F.lit(" ("), F.col("observed").cast("string"), F.lit(" of "),
                                       F.col("expected").cast("string"), F.lit(")"))))
    order = F.when(F.col("check_name") == "summary", 1).otherwise(0)
    return gate.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"),
                                                                                  F.col("check_name"),
                                                                                  text.alias("t")))),
                                             lambda r: r["t"]), " | ").alias("message"))


def quality_gate(providers: DataFrame, fact: DataFrame, rejects: DataFrame, staged: DataFrame) -> DataFrame:
    """Orphan facts, null provider names and staged-versus-loaded balance, with the verdict."""
    null_names = (providers.agg(F.count_if(F.col("provider_name").isNull()).cast("long").alias("observed"))
                  .select(F.lit("null_provider_name").alias("check_name"), "observed",
                          F.lit(0).cast("long").alias("expected")))
    loaded = _union([fact.agg(F.count(F.lit(1)).alias("n")), rejects.agg(F.count(F.lit(1)).alias("n"))])
    balance = _union([loaded.select("n", F.lit(0).cast("long").alias("m")),
                      staged.agg(F.count(F.lit(1)).alias("m")).select(F.lit(0).cast("long").alias("n"), "m")])
    balance = (balance.agg(F.sum("n").cast("long").alias("observed"), F.sum("m").cast("long").alias("expected"))
               .select(F.lit("row_balance").alias("check_name"), "observed", "expected"))
    checks = _union([
        check_orphans(fact, providers),
        null_names.withColumn("status", _status(F.col("observed") > 0)),
        balance.withColumn("status", F.when(F.col("observed") != F.col("expected"), F.lit(WARNING))
                           .otherwise(F.lit(PASSED))),
    ]).select("check_name", "status", "observed", "expected")
    return gate_rows(checks)
