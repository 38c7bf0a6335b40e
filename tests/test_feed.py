import json
import os

import pytest
from pyspark.sql import functions as F

from capwarden import specs
from capwarden.sources import feed, statements as R
from capwarden.sources.tables import PAGES_AT_ONCE, PIECE_BYTES, read_feed_pages


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def expected_records(pages):
    """Brute force: chosen pages parsed with the json module."""
    best = {}
    for p in pages:
        if p["http_status"] != 200:
            continue
        k = (p["dataset_id"], p["page_offset"])
        if k not in best or (p["attempt"], p["fetch_id"]) < (best[k]["attempt"], best[k]["fetch_id"]):
            best[k] = p
    out = {}
    for (d, off), p in best.items():
        for i, rec in enumerate(json.loads(p["body"])):
            out[(d, off + i)] = {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in rec.items()
                                 if v is not None}
    return out


@pytest.mark.parametrize("job,sql", [(feed.run_source_count, R.SOURCE_COUNT_SQL),
                                     (feed.run_feed_schema_drift, R.FEED_SCHEMA_DRIFT_SQL)],
                         ids=["source_count", "feed_schema_drift"])
def test_matches_statements(spark, root, job, sql):
    from tests.compare import assert_same
    assert_same(job(spark, root), root, sql)


def test_landing_matches_brute_force(spark, root):
    pages = [r.asDict() for r in spark.read.parquet(f"{root}/feed_pages.parquet").collect()]
    want = expected_records(pages)
    got = feed.run_land_feed_pages(spark, root)
    keys = [c for c in got.columns if c not in ("dataset_id", "record_ord")]
    assert set(keys) == {k for rec in want.values() for k in rec}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        rec = want[(r.dataset_id, r.record_ord)]
        assert {k: r[k] for k in keys if r[k] is not None} == rec


def test_sample_is_lowest_records(spark, root):
    for dataset in (specs.REGISTRY_DATASET, specs.CAPACITY_DATASET):
        for limit in (5, 1000):
            got = feed.run_source_sample(spark, root, dataset, limit)
            ords = [r.record_ord for r in got.select("record_ord").collect()]
            landed = feed.run_land_feed_pages(spark, root).filter(f"dataset_id = '{dataset}'")
            want = [r.record_ord for r in landed.orderBy("record_ord").limit(limit).collect()]
            assert sorted(ords) == want


def _pages(spark, rows):
    schema = ("fetch_id bigint, dataset_id string, page_offset bigint, page_limit int, attempt int, "
              "fetched_at timestamp_ntz, http_status int, body string")
    import datetime as dt
    t = dt.datetime(2027, 1, 2)
    return spark.createDataFrame([(i + 1, d, o, 2, a, t, s, b) for i, (d, o, a, s, b) in enumerate(rows)], schema)


def test_retried_and_repeated_pages(spark):
    reg, cap = specs.REGISTRY_DATASET, specs.CAPACITY_DATASET
    pages = _pages(spark, [
        (reg, 0, 1, 500, None), (reg, 0, 2, 503, None),
        (reg, 0, 3, 200, '[{"numeroidentificacion": 800000001}, {"nombreprestador": "A", "x": null}]'),
        (reg, 2, 1, 200, '[{"numeroidentificacion": "800000003", "nueva_columna": "z"}]'),
        (reg, 2, 2, 200, '[{"numeroidentificacion": "changed"}]'),
        (cap, 0, 1, 200, '[{"nit_ips": " 1 "}]'),
    ])
    got = {(r.dataset_id, r.record_ord): r for r in feed.land_feed_pages(pages).collect()}
    assert got[(reg, 0)].numeroidentificacion == "800000001"
    assert got[(reg, 1)].nombreprestador == "A"
    assert got[(reg, 2)].numeroidentificacion == "800000003"
    assert got[(reg, 2)].nueva_columna == "z"
    assert got[(cap, 0)].nit_ips == " 1 "
    assert len(got) == 4


def test_page_failing_every_attempt_names_offset(spark):
    reg, cap = specs.REGISTRY_DATASET, specs.CAPACITY_DATASET
    pages = _pages(spark, [(reg, 0, 1, 200, '[{"a": "1"}, {"a": "2"}]'), (reg, 2, 1, 500, None),
                           (reg, 2, 2, 503, None), (reg, 2, 3, 429, None), (cap, 0, 1, 200, '[{"a": "1"}]')])
    with pytest.raises(feed.FeedGapError, match="offset 2"):
        feed.land_feed_pages(pages)


def test_hole_between_pages_fails(spark):
    reg, cap = specs.REGISTRY_DATASET, specs.CAPACITY_DATASET
    pages = _pages(spark, [(reg, 0, 1, 200, '[{"a": "1"}]'), (reg, 2, 1, 200, '[{"a": "1"}]'),
                           (cap, 0, 1, 200, '[{"a": "1"}]')])
    with pytest.raises(feed.FeedGapError, match="offset 1"):
        feed.land_feed_pages(pages)


def test_empty_dataset_fails(spark):
    reg = specs.REGISTRY_DATASET
    pages = _pages(spark, [(reg, 0, 1, 200, '[{"a": "1"}]')])
    with pytest.raises(feed.FeedGapError, match="no records"):
        feed.land_feed_pages(pages)


def test_damaged_last_page_fails_with_its_offset(spark):
    """The last body is cut short for this test; nothing follows it that would show a gap."""
    whole, cut = '[{"a": "1"}, {"a": "2"}]', '[{"a": "3"}, {"a": "4'
    pages = _pages(spark, [("d", 0, 1, 200, whole), ("d", 2, 1, 200, cut)])
    with pytest.raises(Exception, match="page at offset 2 is not a whole JSON array"):
        feed.land_feed_pages(pages, datasets=("d",)).collect()


def test_summary_counts_the_records_with_each_key_of_a_page(spark):
    pages = _pages(spark, [("d", 0, 1, 200, '[{"a": "1"}, {"a": "2", "b": "3"}, {"a": null}]'), ("d", 3, 1, 200, '[{"c": 4}]')])
    found = feed.page_summary(feed.page_records(pages)).select("page_offset", "key", "n").collect()
    assert {tuple(r) for r in found} == {(0, "a", 2), (0, "b", 1), (0, None, 3), (3, "c", 1), (3, None, 1)}


def test_pages_of_one_file_are_parsed_by_several_tasks(spark, scratch):
    bodies = [("d", i, 1, 200, '[{"a": "1"}]') for i in range(40)]
    _pages(spark, bodies).coalesce(1).write.parquet(f"{scratch}/feed_pages.parquet")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        records = feed.page_records(read_feed_pages(spark, scratch))
        assert records.select(F.spark_partition_id()).distinct().count() > 1
        assert records.count() == 40
    finally:
        spark.conf.set(coalesce, before)


def test_reading_pages_leaves_the_session_as_it_was(spark, scratch):
    _pages(spark, [("d", 0, 1, 200, '[{"a": "1"}]')]).write.parquet(f"{scratch}/feed_pages.parquet")
    size = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(size)
    pages = read_feed_pages(spark, scratch)
    scan = pages._jdf.queryExecution().optimizedPlan().collectLeaves().head().relation()
    assert scan.sparkSession().conf().get(size) == str(PAGES_AT_ONCE)
    assert spark.conf.get(size) == before and not spark.catalog.listTables("global_temp")
    assert pages.join(spark.createDataFrame([(0,)], "page_offset bigint"), "page_offset").count() == 1


def test_page_bodies_are_moved_once(spark, scratch):
    _pages(spark, [("d", i, 1, 200, '[{"a": "1"}]') for i in range(4)]).write.parquet(f"{scratch}/feed_pages.parquet")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        landed = feed.land_feed_pages(read_feed_pages(spark, scratch), datasets=("d",))
        plan = landed._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "map<" not in plan
        assert landed.count() == 4
    finally:
        spark.conf.set(threshold, before)


def test_pages_are_scanned_before_their_records_are_read(spark, scratch):
    _pages(spark, [("d", i, 1, 200, f'[{{"a": "{i}"}}]') for i in range(40)]).coalesce(1).write.parquet(f"{scratch}/feed_pages.parquet")
    landed = feed.land_feed_pages(read_feed_pages(spark, scratch), datasets=("d",))
    assert "FileScan" not in landed._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.record_ord, r.a) for r in landed.collect()) == [(i, str(i)) for i in range(40)]


def test_keys_are_compared_exactly(spark):
    pages = _pages(spark, [("d", 0, 1, 200, '[{"a": "1", "A": 2, "a.b": 3.5}, {"a": null, "A": "x"}, null]')])
    landed = feed.land_feed_pages(pages, datasets=("d",))
    assert landed.columns == ["dataset_id", "record_ord", "A", "a", "a.b"]
    assert sorted(map(tuple, landed.collect()), key=lambda r: r[1]) == [
        ("d", 0, "2", "1", "3.5"), ("d", 1, "x", None, None), ("d", 2, None, None, None)]


def test_packed_pages_are_read_in_small_pieces(spark, scratch):
    _pages(spark, [("d", 0, 1, 200, '[{"a": "1"}]')]).write.parquet(f"{scratch}/feed_pages.parquet")
    scan = read_feed_pages(spark, scratch)._jdf.queryExecution().optimizedPlan().collectLeaves().head().relation()
    options = scan.options()
    assert options.apply("parquet.read.allocation.size") == str(PIECE_BYTES)
    assert options.apply("parquet.hadoop.vectored.io.enabled") == "false"


def test_a_task_gets_few_of_the_landed_pages(spark):
    landed = feed.land_feed_pages(_pages(spark, [("d", i, 1, 200, '[{"a": "1"}]') for i in range(80)]), datasets=("d",))
    assert landed.count() == 80
    assert landed.select(F.spark_partition_id()).distinct().count() > 2 * feed.SCANS
