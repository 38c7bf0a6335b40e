import os

import pytest

from capwarden import specs
from capwarden.plans import changes, statements as R, runlog


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


CASES = [
    (changes.run_registry_snapshot_diff, R.REGISTRY_SNAPSHOT_DIFF_SQL),
    (changes.run_provider_dim_upsert, R.PROVIDER_DIM_UPSERT_SQL),
    (changes.run_provider_history_scd2, R.PROVIDER_HISTORY_SCD2_SQL),
    (changes.run_capacity_snapshot_delta, R.CAPACITY_SNAPSHOT_DELTA_SQL),
    (changes.run_staging_append_dedup, R.STAGING_APPEND_DEDUP_SQL),
    (changes.run_fact_capacity_incremental, R.FACT_CAPACITY_INCREMENTAL_SQL),
    (runlog.run_run_history_summary, R.RUN_HISTORY_SUMMARY_SQL),
    (runlog.run_unfinished_runs, R.UNFINISHED_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statements(spark, root, job, sql):
    from tests.compare import assert_same
    assert_same(job(spark, root), root, sql)


def test_upsert_keeps_existing_ids(spark, root):
    from capwarden.plans.model import build_dim_provider
    from capwarden.sources.tables import read_registry
    current = build_dim_provider(read_registry(spark, root))
    merged = changes.run_provider_dim_upsert(spark, root)
    old = {r.tax_id: r.provider_id for r in current.collect()}
    new = {r.tax_id: r.provider_id for r in merged.collect()}
    assert all(new[t] == i for t, i in old.items())
    ids = sorted(new.values())
    assert ids == list(range(1, len(ids) + 1))


def test_pages_are_landed_before_units_are_compared(spark, data_root):
    delta = changes.run_capacity_snapshot_delta(spark, f"{data_root}/sf0.001")
    assert "from_json" not in delta._jdf.queryExecution().executedPlan().toString()


def test_pages_are_scanned_before_registries_are_compared(spark, data_root):
    diff = changes.run_registry_snapshot_diff(spark, f"{data_root}/sf0.001")
    assert "http_status" not in diff._jdf.queryExecution().executedPlan().toString()


def test_pages_are_parsed_once_for_the_provider_history(spark, data_root):
    history = changes.run_provider_history_scd2(spark, f"{data_root}/sf0.001")
    assert "from_json" not in history._jdf.queryExecution().executedPlan().toString()


def test_appended_records_are_found_without_a_join(spark):
    cols = specs.CAPACITY_COLUMNS
    line = lambda *start: (*start, *[None] * (len(cols) - 1))
    shape = ", ".join(f"{c} string" for c in cols)
    staged = spark.createDataFrame([line("a"), line("a"), line(None)], shape)
    incoming = spark.createDataFrame([line(5, "b"), line(3, "b"), line(0, "a"), line(1, None), line(2, "")], f"record_ord long, {shape}")
    new = changes.staging_append_dedup(staged, incoming)
    assert "Join" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.record_ord, r[1]) for r in new.collect()) == [(2, ""), (3, "b")]
