"""A whole warehouse run: stage both extracts, build the core tables, check, publish together, log.

Each step appends its run-log row as soon as it finishes, so a run that stops
midway leaves the rows of the steps it completed and no summary row.  Core
tables become visible only through one manifest written after every table
is written, recounted and checked, so a stopped or failed run never exposes
part of its output and the previously published version stays readable.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from capwarden import specs
from capwarden.functions.cleaning import zoneless_time
from capwarden.operators import quality as Q
from capwarden.plans.audit import BOUNDED_COLUMNS, units_bound
from capwarden.plans.model import (DEFAULT_AS_OF, build_dim_department, build_dim_municipality,
                                   build_dim_provider, build_fact, build_rejects, clean_capacity, resolve_providers)
from capwarden.plans.runlog import runs
from capwarden.operators.profiling import union_all
from capwarden.sources.tables import conform, read_run_history, read_table
from capwarden.warehouse.catalog import with_comments
from capwarden.warehouse.store import Warehouse, new_version

CORE_ORDER = ("dim_department", "dim_municipality", "dim_provider", "fact_capacity", "rejects")


class PublishBlocked(RuntimeError):
    """A key, reference or bound check failed, so the run's tables were not published."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RunLogger:
    """Appends typed run-log rows with ids after the largest logged id; rows of steps that finish
    together are appended in one write, in step order."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        top = None
        if wh.exists(wh.run_log_path):
            top = wh.run_log().agg(F.max("log_id").alias("m")).first().m
        self.next_id = (top or 0) + 1

    def row(self, target, read, inserted, rejected, duration_s, status, message="None"):
        r = (self.next_id, _now(), target, int(read), int(inserted), int(rejected), int(duration_s), status, message)
        self.next_id += 1
        return r

    def append(self, rows) -> None:
        self.wh.append_log(self.wh.spark.createDataFrame(list(rows), specs.RUN_LOG_SCHEMA))

    def log(self, *args, **kwargs) -> None:
        self.append([self.row(*args, **kwargs)])


def _parallel(jobs: dict) -> dict:
    """Runs independent Spark actions from driver threads so their jobs overlap; re-raises the first error."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def _timed(fn):
    def run():
        t = time.monotonic()
        out = fn()
        return out, time.monotonic() - t
    return run


def stage(wh: Warehouse, name: str, raw: DataFrame, schema, version: str, id_column: str | None = None,
          publish: bool = True):
    """Lands an extract unchanged under its declared all-text schema as a new staging version.

    The column contract raises naming a missing column and drops extra ones;
    the written version is recounted and (unless the caller publishes several
    together) published, replacing the staging table as a whole.
    """
    df = conform(raw, schema)
    if id_column:
        df = df.withColumnRenamed("ingest_ord", id_column)
    path, n = wh.write_version(name, df, version)
    if publish:
        wh.publish({name: (path, n)}, f"{version}-{name}")
    return path, n


def stage_registry(wh: Warehouse, raw: DataFrame, version: str, publish: bool = True):
    return stage(wh, "stg_registry", raw, specs.REGISTRY_SCHEMA, version, "staging_id", publish)


def stage_capacity(wh: Warehouse, raw: DataFrame, version: str, publish: bool = True):
    return stage(wh, "stg_capacity", raw, specs.CAPACITY_SCHEMA, version, None, publish)


def table_checks(tables: dict, capacity: DataFrame) -> list:
    """Key, reference and bound checks of the written core tables, plus the null provider-name
    count, as ``(kind, name, observed, text)`` rows gathered by one small collect.

    Each table's key check and its length checks share one grouped pass: the
    grouped count by key carries per-group counts of over-long values.
    """
    limits = dict(BOUNDED_COLUMNS)
    parts = []
    for name in CORE_ORDER:
        df, key = tables[name], specs.SPECS[name].key
        bounded = limits.get(name, {})
        per_key = df.groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.length(F.col(c)) > n).alias(f"_o_{c}") for c, n in bounded.items()],
            *([F.count_if(F.col("provider_name").isNull()).alias("_nulls")] if name == "dim_provider" else []))
        agg = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_n") - 1)), F.lit(0)).alias("repeats"),
            *[F.coalesce(F.sum(f"_o_{c}"), F.lit(0)).alias(f"o_{c}") for c in bounded],
            *([F.coalesce(F.sum("_nulls"), F.lit(0)).alias("null_names")] if name == "dim_provider" else []))
        rows = [F.struct(F.lit("key").alias("kind"), F.lit(f"{name}.{key}").alias("name"),
                         (F.col("nulls") + F.col("repeats")).alias("observed"),
                         F.format_string(f"{name}.{key}: %d null, %d repeated", "nulls", "repeats").alias("text"))]
        rows += [F.struct(F.lit("bound").alias("kind"), F.lit(f"{name}.{c}").alias("name"),
                          F.col(f"o_{c}").alias("observed"),
                          F.format_string(f"{name}.{c} over {n}: %d", f"o_{c}").alias("text"))
                 for c, n in bounded.items()]
        if name == "dim_provider":
            rows.append(F.struct(F.lit("gate").alias("kind"), F.lit("null_provider_name").alias("name"),
                                 F.col("null_names").alias("observed"), F.lit("").alias("text")))
        parts.append(agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    fk = Q.check_foreign_keys([
        ("dim_municipality.department_code", tables["dim_municipality"], "department_code",
         tables["dim_department"], "department_code"),
        ("dim_provider.municipality_code", tables["dim_provider"], "municipality_code",
         tables["dim_municipality"], "municipality_code"),
        ("fact_capacity.provider_id", tables["fact_capacity"], "provider_id", tables["dim_provider"], "provider_id"),
    ])
    parts.append(fk.select(F.lit("key").alias("kind"), F.col("edge").alias("name"), F.col("missing").alias("observed"),
                           F.format_string("%s: %d missing", "edge", "missing").alias("text")))
    units = units_bound(capacity)
    parts.append(units.select(F.lit("bound").alias("kind"), F.col("column_name").alias("name"),
                              F.col("over_limit").alias("observed"),
                              F.format_string("%s over %d: %d", "column_name", "limit_value", "over_limit")
                              .alias("text")))
    return union_all([p.select("kind", "name", F.col("observed").cast("long").alias("observed"), "text")
                      for p in parts]).collect()


def blocking_checks(rows: list, strict_bounds: bool) -> tuple[list, list]:
    """Key and reference failures (always blocking) and bound failures (blocking when strict)."""
    keys = sorted(r.text for r in rows if r.kind == "key" and r.observed > 0)
    over = sorted(r.text for r in rows if r.kind == "bound" and r.observed > 0)
    return (keys + over, []) if strict_bounds else (keys, over)


def gate_from_checks(rows: list, n_fact: int, n_rejects: int, n_staged: int) -> tuple[str, str]:
    """The quality gate's verdict and message from checks already computed and the recounts."""
    observed = {r.name: r.observed for r in rows}
    checks = [("null_provider_name", Q.FAILED if observed["null_provider_name"] else Q.PASSED,
               observed["null_provider_name"], 0),
              ("orphans", Q.FAILED if observed["fact_capacity.provider_id"] else Q.PASSED,
               observed["fact_capacity.provider_id"], 0),
              ("row_balance", Q.PASSED if n_fact + n_rejects == n_staged else Q.WARNING, n_fact + n_rejects,
               n_staged)]
    verdict = specs.STATUS_WARN if any(c[1] == Q.FAILED for c in checks) else specs.STATUS_OK
    message = " | ".join(f"{c}: {st} ({o} of {e})" for c, st, o, e in checks) + f" | summary: {verdict}"
    return verdict, message


def full_refresh(wh: Warehouse, registry_raw: DataFrame, capacity_raw: DataFrame, as_of=DEFAULT_AS_OF,
                 run_ts: dt.datetime | None = None, strict_bounds: bool = False) -> DataFrame:
    """Stages both extracts, builds, checks and publishes the five core tables, and logs every step.

    ``as_of`` is the day for which the tables hold; it is published with them,
    and the catalog's freshness labels count from it.
    Independent writes (the two staging tables, the three dimensions, the fact
    and the rejects) are submitted together so their Spark jobs overlap.
    Returns ``(table_name, row_count)`` of the published tables.  On any
    failure up to publishing a FALLIDO row with the error text is logged and the error re-raised.
    """
    spark = wh.spark
    run_ts = run_ts or _now()
    version = new_version()
    logger = RunLogger(wh)
    started = time.monotonic()
    step = specs.TARGET_STG_REGISTRY
    try:
        staged = _parallel({
            "stg_registry": _timed(lambda: stage_registry(wh, registry_raw, version, publish=False)),
            "stg_capacity": _timed(lambda: stage_capacity(wh, capacity_raw, version, publish=False)),
        })
        wh.publish({n: staged[n][0] for n in ("stg_registry", "stg_capacity")}, f"{version}-staging")
        (reg_path, n_reg), reg_t = staged["stg_registry"]
        (cap_path, n_cap), cap_t = staged["stg_capacity"]
        logger.append([logger.row(specs.TARGET_STG_REGISTRY, n_reg, n_reg, 0, reg_t, specs.STATUS_OK),
                       logger.row(specs.TARGET_STG_CAPACITY, n_cap, n_cap, 0, cap_t, specs.STATUS_OK)])
        registry = spark.read.parquet(reg_path).withColumnRenamed("staging_id", "ingest_ord")
        capacity = spark.read.parquet(cap_path)

        step, t = specs.TARGET_FACT, time.monotonic()
        builds = {"dim_department": build_dim_department, "dim_municipality": build_dim_municipality,
                  "dim_provider": build_dim_provider}
        written = _parallel({n: (lambda n=n, b=b: wh.write_version(n, with_comments(b(registry), n), version))
                             for n, b in builds.items()})
        dim_provider = spark.read.parquet(written["dim_provider"][0])
        resolved = wh.checkpoint(resolve_providers(clean_capacity(capacity), dim_provider), version, "resolved")
        loads = _parallel({
            "fact_capacity": _timed(lambda: wh.write_version(
                "fact_capacity", with_comments(build_fact(resolved), "fact_capacity"), version)),
            "rejects": _timed(lambda: wh.write_version(
                "rejects", with_comments(build_rejects(resolved, run_ts, keep_order=True), "rejects"), version)),
        })
        for n, (out, _) in loads.items():
            written[n] = out
        build_t = time.monotonic() - t

        tables = {n: spark.read.parquet(p) for n, (p, _) in written.items()}
        check_rows = table_checks(tables, capacity)
        blocking, warnings = blocking_checks(check_rows, strict_bounds)
        if blocking:
            step = specs.TARGET_GLOBAL
            raise PublishBlocked("checks failed, nothing published: " + " | ".join(blocking))

        step = specs.TARGET_GLOBAL
        n_fact, n_rej = written["fact_capacity"][1], written["rejects"][1]
        verdict, message = gate_from_checks(check_rows, n_fact, n_rej, n_cap)
        if warnings:
            message += " | bounds: " + "; ".join(warnings)
        wh.publish({n: written[n] for n in CORE_ORDER}, version, as_of=as_of)
        wh.drop_work(version)
    except Exception as err:
        logger.log(step, 0, 0, 0, time.monotonic() - started, specs.STATUS_FAILED, f"{type(err).__name__}: {err}")
        raise
    logger.append([
        logger.row(specs.TARGET_FACT, n_fact, n_fact, 0, build_t, specs.STATUS_OK),
        logger.row(specs.TARGET_REJECTS, n_rej, n_rej, 0, loads["rejects"][1], specs.STATUS_OK),
        logger.row(specs.TARGET_GLOBAL, 0, 0, 0, time.monotonic() - started, verdict, message),
    ])
    return spark.createDataFrame([(n, int(written[n][1])) for n in CORE_ORDER], "table_name string, row_count bigint")


def published_counts(wh: Warehouse, version: str | None = None) -> DataFrame:
    """``(table_name, row_count)`` of one publish (the latest core publish by default)."""
    m = wh.manifests().filter(F.col("table_name").isin(*CORE_ORDER))
    if version is None:
        latest = m.agg(F.max("version").alias("v")).first().v
        m = m.filter(F.col("version") == F.lit(latest))
    else:
        m = m.filter(F.col("version") == version)
    return m.select("table_name", "row_count")


def last_run_unfinished(log: DataFrame) -> bool:
    """True when the latest run in the log has no PIPELINE_GLOBAL row."""
    numbered = runs(log)
    last = numbered.agg(F.max("run_no").alias("r")).first().r
    if last is None:
        return False
    done = numbered.filter((F.col("run_no") == last) & (F.col("target") == specs.TARGET_GLOBAL)).limit(1).count()
    return done == 0


def restart_after_stop(wh: Warehouse, registry_raw: DataFrame, capacity_raw: DataFrame, as_of=DEFAULT_AS_OF,
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """Finishes after a stopped run: its unpublished versions are never referenced, so a new run
    rebuilds everything and publishes together.  After a completed run only a log row is added."""
    published = set(wh.current())
    if last_run_unfinished(wh.run_log()) or not set(CORE_ORDER) <= published:
        return full_refresh(wh, registry_raw, capacity_raw, as_of, run_ts)
    RunLogger(wh).log(specs.TARGET_GLOBAL, 0, 0, 0, 0, specs.STATUS_OK, "restart: last run complete, nothing to redo")
    return published_counts(wh)


def run_warehouse_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A whole run over the extracts under ``root`` into a new warehouse in the shared folder."""
    wh = Warehouse.fresh(spark, "refresh")
    return full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))


def run_run_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """The run-log rows one whole run appends."""
    wh = Warehouse.fresh(spark, "runlog")
    before = wh.run_log().agg(F.max("log_id").alias("m")).first().m or 0
    full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))
    return wh.run_log().filter(F.col("log_id") > before)


def run_warehouse_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Restart decision and run over a warehouse whose log is the run history under ``root``."""
    wh = Warehouse.fresh(spark, "restart")
    wh.import_log(read_run_history(spark, root))
    return restart_after_stop(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))


def run_stage_provider_sites(spark: SparkSession, root: str) -> DataFrame:
    """The registry extract landed as the staging table, read back from storage."""
    wh = Warehouse.fresh(spark, "stage")
    logger = RunLogger(wh)
    t = time.monotonic()
    path, n = stage_registry(wh, read_table(spark, root, "provider_sites"), new_version())
    logger.log(specs.TARGET_STG_REGISTRY, n, n, 0, time.monotonic() - t, specs.STATUS_OK)
    return spark.read.parquet(path)


def run_stage_capacity_reports(spark: SparkSession, root: str) -> DataFrame:
    """The capacity extract landed as the staging table, read back from storage."""
    wh = Warehouse.fresh(spark, "stage")
    logger = RunLogger(wh)
    t = time.monotonic()
    path, n = stage_capacity(wh, read_table(spark, root, "capacity_reports"), new_version())
    logger.log(specs.TARGET_STG_CAPACITY, n, n, 0, time.monotonic() - t, specs.STATUS_OK)
    return spark.read.parquet(path)



def append_capacity_records(wh: Warehouse, incoming: DataFrame, version: str, run_ts=None) -> DataFrame:
    """Appends next-extract capacity records (``record_ord`` plus the source columns) to the staged
    capacity table, leaving out records identical to staged rows or to earlier incoming records.

    The column contract is applied to the incoming records; new rows get landing
    positions after the largest staged one and the run time as landing time; the
    table is recounted after the append.  Returns the appended rows.
    """
    from capwarden.plans.changes import staging_append_dedup

    spark = wh.spark
    conform(incoming, specs.text_schema(specs.CAPACITY_COLUMNS, lead=(("record_ord", T.LongType()),), tail=()))
    staged = wh.table("stg_capacity")
    base = staged.agg(F.coalesce(F.max("ingest_ord"), F.lit(0)).alias("m")).first().m
    new = staging_append_dedup(staged, incoming)
    rows = new.select((F.col("record_ord") + F.lit(base + 1)).alias("ingest_ord"), *specs.CAPACITY_COLUMNS,
                      zoneless_time(run_ts or _now()).alias("loaded_at"))
    path, _ = wh.append("stg_capacity", rows, version)
    return spark.read.parquet(path).select((F.col("ingest_ord") - F.lit(base + 1)).alias("record_ord"),
                                           *specs.CAPACITY_COLUMNS)


def run_load_append(spark: SparkSession, root: str) -> DataFrame:
    """Stages the capacity extract under ``root``, then appends the next extract's new records to it."""
    from capwarden.plans.changes import next_capacity
    from capwarden.sources.feed import land_feed_pages
    from capwarden.sources.tables import read_feed_pages

    wh = Warehouse.fresh(spark, "append")
    version = new_version()
    stage_capacity(wh, read_table(spark, root, "capacity_reports"), version)
    incoming = next_capacity(land_feed_pages(read_feed_pages(spark, root)))
    logger = RunLogger(wh)
    t = time.monotonic()
    out = append_capacity_records(wh, incoming, new_version())
    n = out.count()
    logger.log(specs.TARGET_STG_CAPACITY, n, n, 0, time.monotonic() - t, specs.STATUS_OK, "append")
    return out
