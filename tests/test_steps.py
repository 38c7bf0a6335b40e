import os

import pytest
from pyspark.sql import functions as F

from capwarden.plans import changes, model, steps, views
from capwarden.sources.tables import read_capacity
from capwarden.warehouse import catalog, refresh
from capwarden.warehouse.store import Warehouse


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_row_level_steps_cover_every_row(spark, root):
    n_cap = read_capacity(spark, root).count()
    for job in (steps.run_parsed_units, steps.run_parsed_dates, steps.run_cutoff_ages, steps.run_payloads,
                steps.run_resolved_lines, steps.run_cleaned_capacity):
        assert job(spark, root).count() == n_cap


def test_snowflake_rows_and_orphans(spark, root):
    m = model.CapacityModel.from_root(spark, root)
    geo = steps.fact_geography(m.matched_with("municipality_code"), m.dim_municipality, m.dim_department)
    with_muni = m.matched.join(m.dim_provider.filter("municipality_code IS NOT NULL")
                               .join(m.dim_municipality, "municipality_code").select("provider_id"), "provider_id")
    assert geo.count() == with_muni.count()
    assert steps.run_orphan_facts(spark, root).count() == 0
    assert {r.status for r in steps.run_not_null_checks(spark, root).collect()} == {"PASSED"}


def test_append_adds_only_new_records_and_recounts(spark, root, scratch):
    from capwarden.sources.feed import land_feed_pages
    from capwarden.sources.tables import read_feed_pages, read_table
    wh = Warehouse(spark, scratch)
    cap = read_table(spark, root, "capacity_reports")
    refresh.stage_capacity(wh, cap, "v1")
    incoming = changes.next_capacity(land_feed_pages(read_feed_pages(spark, root)))
    appended = refresh.append_capacity_records(wh, incoming, "v2")
    want = changes.staging_append_dedup(read_capacity(spark, root), incoming)
    assert sorted(map(tuple, appended.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert wh.table("stg_capacity").count() == cap.count() + want.count()
    again = refresh.append_capacity_records(wh, incoming, "v3")
    assert again.count() == 0


def test_catalog_views_equal_dataframe_views(spark, root, scratch):
    wh = Warehouse(spark, scratch)
    from capwarden.sources.tables import read_table
    refresh.full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))
    listed = catalog.register_catalog(spark, wh, core="core_t", staging="staging_t")
    assert listed.filter("kind = 'VIEW'").count() == 4
    fact, prov = wh.table("fact_capacity"), wh.table("dim_provider")
    want = views.view_capacity_by_municipality(fact, prov, wh.table("dim_municipality"), wh.table("dim_department"))
    got = spark.table("core_t.view_capacity_by_municipality")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert spark.table("core_t.view_provider_profile").count() == fact.count()
    comment = spark.sql("DESCRIBE TABLE EXTENDED core_t.dim_provider").filter(F.col("col_name") == "Comment")
    assert comment.count() == 1
