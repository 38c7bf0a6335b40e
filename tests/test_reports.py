import math
import os

import pytest
from pyspark.sql import functions as F

from capwarden.plans import model, statements as R, reports


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


CASES = [
    (reports.run_capacity_by_department, R.CAPACITY_BY_DEPARTMENT_SQL),
    (reports.run_provider_capacity_totals, R.PROVIDER_CAPACITY_TOTALS_SQL),
    (reports.run_freshness_by_department, R.FRESHNESS_BY_DEPARTMENT_SQL),
    (reports.run_rejects_by_reported_department, R.REJECTS_BY_REPORTED_DEPARTMENT_SQL),
    (reports.run_multi_site_providers, R.MULTI_SITE_PROVIDERS_SQL),
    (reports.run_tax_id_conflicts, R.TAX_ID_CONFLICTS_SQL),
    (reports.run_unmatched_tax_id_candidates, R.UNMATCHED_TAX_ID_CANDIDATES_SQL),
    (reports.run_municipality_code_collisions, R.MUNICIPALITY_CODE_COLLISIONS_SQL),
    (reports.run_service_name_variants, R.SERVICE_NAME_VARIANTS_SQL),
    (reports.run_top_providers_per_department, R.TOP_PROVIDERS_PER_DEPARTMENT_SQL),
    (reports.run_quantity_coercion_audit, R.QUANTITY_COERCION_AUDIT_SQL),
    (reports.run_cutoff_date_parse_audit, R.CUTOFF_DATE_PARSE_AUDIT_SQL),
    (reports.run_provider_mix_by_department, R.PROVIDER_MIX_BY_DEPARTMENT_SQL),
    (reports.run_department_capacity_share, R.DEPARTMENT_CAPACITY_SHARE_SQL),
    (reports.run_capacity_sites_missing_in_registry, R.CAPACITY_SITES_MISSING_IN_REGISTRY_SQL),
    (reports.run_stale_providers, R.STALE_PROVIDERS_SQL),
    (reports.run_capacity_by_site_municipality, R.CAPACITY_BY_SITE_MUNICIPALITY_SQL),
    (reports.run_reject_payload_fields, R.REJECT_PAYLOAD_FIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statements(spark, root, job, sql):
    from tests.compare import assert_same
    assert_same(job(spark, root), root, sql)


def test_approx_providers_within_bound(spark, root):
    from tests.compare import duck
    exact, _ = duck(root, R.VIEW_CAPACITY_BY_MUNICIPALITY_SQL)
    exact = {(r[0], r[1], r[2]): r[4] for r in exact}
    got = {(r[0], r[1], r[2]): r[3] for r in reports.run_approx_providers_by_municipality(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 1


def test_approx_quantiles_within_rank_bound(spark, root):
    m = model.CapacityModel.from_root(spark, root)
    values = {}
    for r in m.matched.select("service_code", "quantity").collect():
        values.setdefault(r.service_code, []).append(r.quantity)
    got = reports.run_approx_quantity_quantiles(spark, root).collect()
    assert {r.service_code for r in got} == set(values)
    for r in got:
        qs = sorted(values[r.service_code])
        n = len(qs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = qs.index(v) + 1
            hi = n - qs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.service_code, q, v, lo, hi, target)


def test_review_sample_counts_and_rows(spark, root):
    m = model.CapacityModel.from_root(spark, root, run_ts="2027-01-01 00:00:00")
    sample = reports.reject_review_sample(m.rejects, k=3, seed=11)
    again = reports.reject_review_sample(m.rejects, k=3, seed=11)
    assert sorted(sample.collect()) == sorted(again.collect())
    per_reason = {r.reason: r.n for r in m.rejects.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    got = {r.reason: r.n for r in sample.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert got == {k: min(3, v) for k, v in per_reason.items()}
    joined = sample.join(m.rejects.select("reject_id", "reason", "payload"), ["reject_id", "reason", "payload"])
    assert joined.count() == sample.count() == sample.select("reject_id").distinct().count()


def test_review_sample_plan_limits_rows_before_shuffle(spark, root):
    m = model.CapacityModel.from_root(spark, root, run_ts="2027-01-01 00:00:00")
    sample = reports.reject_review_sample(m.rejects, k=3)
    sample.collect()
    assert sample._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") >= 2
