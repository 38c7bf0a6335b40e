import os

import pytest
from pyspark.sql import functions as F

from capwarden.plans import learning, matching
from capwarden.plans.model import CapacityModel
from capwarden.sources.tables import read_capacity, read_registry


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for tax, phone, email in rows:
        if tax is None:
            continue
        for key in (("p", (phone or "").strip()), ("e", (email or "").strip().lower())):
            if key[1]:
                owners.setdefault(key, []).append(tax)
    for taxes in owners.values():
        for t in taxes:
            parent.setdefault(t, t)
        for t in taxes[1:]:
            a, b = find(taxes[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for t in list(parent):
        comps.setdefault(find(t), []).append(t)
    return {t: (min(ts), len(ts)) for ts in comps.values() if len(ts) > 1 for t in ts}


def test_contact_clusters_match_union_find(spark, root):
    reg = read_registry(spark, root)
    want = brute_clusters([(r.numeroidentificacion, r.t_lefonosede, r.email_sede) for r in
                           reg.select("numeroidentificacion", "t_lefonosede", "email_sede").collect()])
    got = {r.tax_id: (r.cluster_id, r.cluster_size) for r in matching.run_provider_contact_clusters(spark, root).collect()}
    assert got == want


def test_contact_clusters_follow_chains(spark):
    # made-up registry rows for the test: 1-2 share a phone, 2-3 share an e-mail, 4 is alone
    rows = [("900000003", "555", None), ("900000001", " 555 ", None), ("900000001", None, "A@x.example"),
            ("900000002", "", "a@x.example "), ("900000004", "777", None), (None, "555", None)]
    df = spark.createDataFrame(rows, "numeroidentificacion string, t_lefonosede string, email_sede string")
    got = {r.tax_id: (r.cluster_id, r.cluster_size) for r in matching.provider_contact_clusters(df).collect()}
    assert got == {"900000001": ("900000001", 3), "900000002": ("900000001", 3), "900000003": ("900000001", 3)}


def test_name_matches_are_rejected_lines_with_real_providers(spark, root):
    m = CapacityModel.from_root(spark, root, extra=("c_digo_sede", "nombre_prestador", "municipio"))
    got = matching.name_matches(m.resolved, m.registry, m.dim_provider)
    rejected = m.resolved.filter(F.col("provider_id").isNull()).select("ingest_ord")
    assert got.join(rejected, "ingest_ord", "left_anti").count() == 0
    assert got.join(m.dim_provider.select("provider_id"), "provider_id", "left_anti").count() == 0
    sites = {(r.codigohabilitacionsede, r.numeroidentificacion) for r in
             m.registry.select("codigohabilitacionsede", "numeroidentificacion").collect()}
    lines = {r.ingest_ord: r.c_digo_sede for r in m.resolved.select("ingest_ord", "c_digo_sede").collect()}
    for r in got.filter("method = 'site'").collect():
        assert (lines[r.ingest_ord], r.matched_tax_id) in sites


def test_classifier_meets_held_out_bar(spark, root):
    cap = read_capacity(spark, root)
    predicted, acc = learning.fill_missing_groups(cap)
    assert acc >= 0.95
    labels = {r[0] for r in cap.select(F.upper(F.trim("nom_grupo_capacidad"))).distinct().collect() if r[0]}
    rows = predicted.collect()
    missing = cap.filter(F.col("nom_grupo_capacidad").isNull()).select("ingest_ord").distinct().count()
    assert len(rows) == missing == len({r.ingest_ord for r in rows})
    assert all(r.predicted_group in labels for r in rows)


def test_anomaly_scores_flag_planted_outlier(spark):
    # made-up lines for the test: one group of similar bed counts and one implausible value
    lines = [(i, 1, "CAMAS", "IPS", "2", q) for i, q in enumerate([10, 11, 9, 10, 12, 10, 11, 9, 10, 5000])]
    df = spark.createDataFrame(lines, "ingest_ord long, provider_id long, service_group string, "
                                      "provider_class string, care_level string, quantity int")
    got = {r.ingest_ord: r for r in learning.anomaly_scores(df).collect()}
    assert got[9].is_anomaly and not any(got[i].is_anomaly for i in range(9))
    assert got[0].group_median == 10


def test_anomaly_scores_cover_fact_lines(spark, root):
    m = CapacityModel.from_root(spark, root, extra=("num_nivel_atencion",))
    scored = learning.anomaly_scores(learning.scored_lines(m))
    assert scored.count() == m.matched.select("ingest_ord").distinct().count()
