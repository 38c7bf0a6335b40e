import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from capwarden import specs
from capwarden.sources.tables import ColumnContractError, read_table
from capwarden.warehouse import catalog, refresh
from capwarden.warehouse.store import Warehouse

RUN_TS = dt.datetime(2027, 1, 1, 3, 0, 0)


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def _sources(spark, root):
    return read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports")


def _tables(wh):
    return {n: sorted(tuple(r) for r in wh.table(n).drop(*(["rejected_at"] if n == "rejects" else [])).collect())
            for n in refresh.CORE_ORDER}


def test_full_refresh_laws(spark, root, scratch):
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS).collect()}
    assert set(counts) == set(refresh.CORE_ORDER)
    assert counts["fact_capacity"] + counts["rejects"] == cap.count()
    for name in refresh.CORE_ORDER:
        key = specs.SPECS[name].key
        if key.endswith("_id"):
            ids = sorted(r[0] for r in wh.table(name).select(key).collect())
            assert ids == list(range(1, counts[name] + 1))
    log = wh.run_log().orderBy("log_id").collect()
    assert [r.target for r in log] == ["stg_registry", "stg_capacity", "fact_capacity", "rejects", "PIPELINE_GLOBAL"]
    assert [r.log_id for r in log] == [1, 2, 3, 4, 5]
    assert log[0].rows_read == reg.count() and log[1].rows_inserted == cap.count()
    assert log[-1].status in (specs.STATUS_OK, specs.STATUS_WARN) and " | " in log[-1].message


def test_second_run_gives_identical_tables(spark, root, scratch):
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS)
    first = _tables(wh)
    refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS + dt.timedelta(days=7))
    assert _tables(wh) == first
    assert wh.run_log().count() == 10


def test_failed_run_keeps_previous_version_and_logs_failure(spark, root, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS)
    before = _tables(wh)

    real = refresh.build_rejects

    def broken(*args, **kwargs):
        df = real(*args, **kwargs)
        # made-up failure for the test: division by zero while rejects are written
        return df.withColumn("reason", F.when(F.col("reject_id") > 0, F.lit(1) / F.lit(0)).cast("string"))

    monkeypatch.setattr(refresh, "build_rejects", broken)
    with pytest.raises(Exception):
        refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS)
    assert _tables(wh) == before
    last = wh.run_log().orderBy(F.desc("log_id")).first()
    assert last.status == specs.STATUS_FAILED and last.message


def test_missing_column_fails_naming_it(spark, root, scratch):
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    with pytest.raises(ColumnContractError, match="nit_ips"):
        refresh.full_refresh(wh, reg, cap.drop("nit_ips"), run_ts=RUN_TS)
    assert wh.run_log().orderBy(F.desc("log_id")).first().status == specs.STATUS_FAILED
    assert not set(wh.current()) & set(refresh.CORE_ORDER)


def test_extra_column_is_dropped(spark, root, scratch):
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    path, n = refresh.stage_capacity(wh, cap.withColumn("nueva_columna", F.lit("x")), "v1")
    staged = spark.read.parquet(path)
    assert "nueva_columna" not in staged.columns and n == cap.count()


def test_stopped_run_is_invisible_and_restart_matches(spark, root, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS)
    before = _tables(wh)

    class Stop(BaseException):
        """Stands in for the process being killed midway."""

    def stop(*args, **kwargs):
        raise Stop()

    monkeypatch.setattr(refresh, "build_fact", stop)
    with pytest.raises(Stop):
        refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS)
    monkeypatch.undo()
    assert _tables(wh) == before
    assert refresh.last_run_unfinished(wh.run_log())
    n_log = wh.run_log().count()
    refresh.restart_after_stop(wh, reg, cap, run_ts=RUN_TS)
    assert _tables(wh) == before
    assert not refresh.last_run_unfinished(wh.run_log())
    n_after = wh.run_log().count()
    refresh.restart_after_stop(wh, reg, cap, run_ts=RUN_TS)
    assert _tables(wh) == before
    assert wh.run_log().count() == n_after + 1 > n_log


def test_comments_reach_storage_and_dictionary(spark, root, scratch):
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS)
    comments = {(r.table_name, r.column_name) for r in catalog.table_comments(spark, wh.current()).collect()}
    assert ("dim_provider", "tax_id") in comments and ("fact_capacity", "provider_id") not in comments
    d = catalog.data_dictionary(spark, wh.current())
    row = d.filter("object_name = 'core.dim_provider' AND column_name = 'provider_name'").first()
    assert row.data_type == "varchar(255)" and row.description
    assert d.filter("object_type = 'VIEW'").count() == sum(len(v) for v in specs.VIEW_COLUMNS.values())


@pytest.mark.parametrize("job,sql", [
    ("run_stage_provider_sites", "STAGE_PROVIDER_SITES_SQL"),
    ("run_stage_capacity_reports", "STAGE_CAPACITY_REPORTS_SQL"),
    ("run_warehouse_full_refresh", "WAREHOUSE_FULL_REFRESH_SQL"),
    ("run_warehouse_restart_after_stop", "WAREHOUSE_FULL_REFRESH_SQL"),
])
def test_jobs_match_statements(spark, root, job, sql):
    from capwarden.plans import statements as R
    from tests.compare import assert_same
    assert_same(getattr(refresh, job)(spark, root), root, getattr(R, sql))


def test_strict_bounds_block_publishing(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    with pytest.raises(refresh.PublishBlocked, match="service_name over 500"):
        refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS, strict_bounds=True)
    assert not set(wh.current()) & set(refresh.CORE_ORDER)
    last = wh.run_log().orderBy(F.desc("log_id")).first()
    assert last.status == specs.STATUS_FAILED and "PublishBlocked" in last.message


def test_refresh_laws_hold_on_odd_tables(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    wh = Warehouse(spark, scratch)
    reg, cap = _sources(spark, root)
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(wh, reg, cap, run_ts=RUN_TS).collect()}
    assert counts["fact_capacity"] + counts["rejects"] == cap.count()
    for name, key in (("dim_provider", "provider_id"), ("fact_capacity", "capacity_id"), ("rejects", "reject_id")):
        ids = sorted(r[0] for r in wh.table(name).select(key).collect())
        assert ids == list(range(1, counts[name] + 1))
    summary = wh.run_log().orderBy(F.desc("log_id")).first()
    assert summary.target == "PIPELINE_GLOBAL" and summary.status in (specs.STATUS_OK, specs.STATUS_WARN)


def test_catalog_shows_all_folders_of_an_appended_table(spark, root):
    from capwarden.functions import cleaning as C
    from pyspark.sql import functions as F

    wh = Warehouse.fresh(spark, "appended")
    refresh.full_refresh(wh, *_sources(spark, root))
    current = wh.current()
    path, rows = current["rejects"]
    paths = path if isinstance(path, list) else [path]
    wh.current = lambda: current | {"rejects": (paths * 2, rows)}
    catalog.register_catalog(spark, wh, "twice_core", "twice_staging")
    assert spark.table("twice_staging.rejects").count() == 2 * spark.read.parquet(*paths).count()
    assert spark.table("twice_core.view_capacity_by_municipality").count() > 0
    codes = spark.createDataFrame([("5001",), ("123456",), (None,)], "c string").select(C.padded_code(F.col("c"))).collect()
    assert [r[0] for r in codes] == ["05001", "123456", None]


def test_append_that_fails_its_recount_stays_unpublished(spark, scratch):
    from capwarden.warehouse.store import LoadCountError, Warehouse
    wh = Warehouse(spark, scratch)
    path, n = wh.write_version("lines", spark.range(3), "v1")
    wh.publish({"lines": (path, n + 1)}, "v1")
    with pytest.raises(LoadCountError):
        wh.append("lines", spark.range(2), "v2")
    assert wh.table("lines").count() == 3
