import datetime as dt
import os

import pytest

from capwarden.plans import model, statements as R, views

RUN_TS = dt.datetime(2027, 1, 1, 3, 0, 0)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


CASES = [
    (model.run_dim_department, R.DIM_DEPARTMENT_SQL),
    (model.run_dim_municipality, R.DIM_MUNICIPALITY_SQL),
    (model.run_dim_provider, R.DIM_PROVIDER_SQL),
    (model.run_fact_capacity, R.FACT_CAPACITY_SQL),
    (views.run_view_provider_profile, R.VIEW_PROVIDER_PROFILE_SQL),
    (views.run_view_freshness_status, R.VIEW_FRESHNESS_STATUS_SQL),
    (views.run_view_capacity_by_municipality, R.VIEW_CAPACITY_BY_MUNICIPALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statements(spark, root, job, sql):
    from tests.compare import assert_same
    assert_same(job(spark, root), root, sql)


def test_rejects_match_statements(spark, root):
    from tests.compare import assert_same
    assert_same(model.run_rejects(spark, root, RUN_TS), root, R.rejects_sql(str(RUN_TS)))


def test_reject_summary_matches_statements(spark, root):
    from tests.compare import assert_same
    assert_same(views.run_view_reject_summary(spark, root, RUN_TS), root, R.view_reject_summary_sql(str(RUN_TS)))


def test_rows_balance(spark, root):
    m = model.CapacityModel.from_root(spark, root, RUN_TS)
    assert m.fact_capacity.count() + m.rejects.count() == m.capacity.count()


def test_ids_are_dense(spark, root):
    from pyspark.sql import functions as F
    m = model.CapacityModel.from_root(spark, root, RUN_TS)
    for df, col in ((m.dim_provider, "provider_id"), (m.fact_capacity, "capacity_id"), (m.rejects, "reject_id")):
        r = df.agg(F.count("*").alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
                   F.count_distinct(col).alias("d")).first()
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_results_do_not_depend_on_partitioning(spark, root):
    from capwarden.sources.tables import read_capacity, read_registry
    a = model.CapacityModel(read_registry(spark, root), read_capacity(spark, root), RUN_TS, bucket_size=64)
    b = model.CapacityModel(read_registry(spark, root).repartition(7, "municipiosede"),
                            read_capacity(spark, root).repartition(5, "nit_ips"), RUN_TS, bucket_size=1 << 20)
    for name in ("dim_department", "dim_municipality", "dim_provider", "fact_capacity", "rejects"):
        left = sorted(map(tuple, getattr(a, name).collect()), key=str)
        right = sorted(map(tuple, getattr(b, name).collect()), key=str)
        assert left == right, name
