import os

import pytest
from pyspark.sql import functions as F

from capwarden.plans.model import build_dim_provider
from capwarden.sources.tables import read_capacity, read_registry
from capwarden.streaming import capacity as S, statements as R


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


CASES = [
    (S.run_capacity_stream_ingest, R.CAPACITY_STREAM_INGEST_SQL),
    (S.run_capacity_stream_dedup, R.CAPACITY_STREAM_DEDUP_SQL),
    (S.run_capacity_arrivals_by_day, R.CAPACITY_ARRIVALS_BY_DAY_SQL),
    (S.run_reject_rate_by_hour, R.REJECT_RATE_BY_HOUR_SQL),
    (S.run_late_capacity_reports, R.LATE_CAPACITY_REPORTS_SQL),
    (S.run_capacity_by_cutoff_month_stream, R.CAPACITY_BY_CUTOFF_MONTH_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statements(spark, root, job, sql):
    from tests.compare import assert_same
    assert_same(job(spark, root), root, sql)


def _split_by_day(spark, root, folder):
    """Writes the capacity extract as one file per landing week, to replay it as arrivals."""
    cap = read_capacity(spark, root).withColumn("_day", F.to_date(F.date_trunc("week", "loaded_at")))
    days = [r._day for r in cap.select("_day").distinct().orderBy("_day").collect()]
    for i, d in enumerate(days):
        cap.filter(F.col("_day") == d).drop("_day").coalesce(1).write.parquet(f"{folder}/part-{i:05d}")
    return len(days)


def test_stream_result_does_not_depend_on_batches(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    providers = build_dim_provider(read_registry(spark, root))
    src = f"{scratch}/arrivals"
    _split_by_day(spark, root, src)
    stream = S.arrivals(spark, src + "/*", max_files_per_trigger=7)
    q = S.start_ingest(stream, providers, f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    assert q.lastProgress is not None
    got = sorted(tuple(r) for r in S.read_ingested(spark, f"{scratch}/out").drop("loaded_at").collect())
    want = sorted(tuple(r) for r in S.ingest_batch(read_capacity(spark, root), providers)
                  .select(*S.INGEST_COLUMNS).collect())
    assert got == want


def test_restart_neither_loses_nor_repeats(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    providers = build_dim_provider(read_registry(spark, root))
    src = f"{scratch}/arrivals"
    n = _split_by_day(spark, root, src)
    stream = S.arrivals(spark, src + "/*", max_files_per_trigger=max(1, n // 3))
    q = S.start_ingest(stream, providers, f"{scratch}/out", f"{scratch}/ck", available_now=False)
    q.processAllAvailable()
    q.stop()
    q = S.start_ingest(S.arrivals(spark, src + "/*", max_files_per_trigger=5), providers, f"{scratch}/out",
                       f"{scratch}/ck")
    q.awaitTermination()
    got = S.read_ingested(spark, f"{scratch}/out")
    assert got.count() == got.select("ingest_ord").distinct().count() == \
        read_capacity(spark, root).select("ingest_ord").distinct().count()


def test_streaming_daily_windows_match_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    providers = build_dim_provider(read_registry(spark, root))
    src = f"{scratch}/arrivals"
    _split_by_day(spark, root, src)
    classified = S.classify(S.drop_landing_repeats(S.arrivals(spark, src + "/*", max_files_per_trigger=3)),
                            providers)
    q = (S.streaming_arrivals_by_day(classified).writeStream.outputMode("update").format("memory")
         .queryName("daily_windows_test").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.sql("SELECT * FROM daily_windows_test")
    latest = {}
    for r in streamed.collect():
        latest[r.window_start] = tuple(r)
    want = {r.window_start: tuple(r) for r in S.arrivals_by_day(S.ingest_batch(read_capacity(spark, root), providers))
            .collect()}
    assert latest == want


def test_registry_stream_equals_batch_upsert(spark, data_root, scratch):
    from capwarden.plans import changes
    from capwarden.streaming import registry as RS

    root = os.path.join(data_root, "sf0.01")
    pages = spark.read.parquet(f"{root}/feed_pages.parquet")
    # every fetch arrives as its own file, in fetch order, and one page is fetched again at the end
    rows = pages.orderBy("fetched_at").collect()
    for i, r in enumerate(rows + rows[:1]):
        spark.createDataFrame([r], pages.schema).write.parquet(f"{scratch}/pages/f{i:04d}")
    base = build_dim_provider(read_registry(spark, root))
    stream = RS.page_stream(spark, f"{scratch}/pages/*", max_files_per_trigger=2)
    q = RS.start_registry_changes(stream, base, f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    got = sorted(tuple(r) for r in RS.current_dimension(spark, f"{scratch}/out").collect())
    want = sorted(tuple(r) for r in changes.run_provider_dim_upsert(spark, root).collect())
    assert got == want


def test_monthly_units_stream_equals_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    providers = build_dim_provider(read_registry(spark, root))
    src = f"{scratch}/arrivals"
    _split_by_day(spark, root, src)
    q = S.start_monthly_units(S.arrivals(spark, src + "/*", max_files_per_trigger=1), providers, f"{scratch}/out",
                              f"{scratch}/ck")
    q.awaitTermination()
    emitted = S.monthly_units_result(spark, f"{scratch}/out", flush=False)
    keys = emitted.select("month_start", "service_code")
    assert keys.count() == keys.distinct().count() > 0
    got = sorted(map(tuple, S.monthly_units_result(spark, f"{scratch}/out").collect()), key=str)
    cap = read_capacity(spark, root)
    want_df = S.units_by_cutoff_month(S.ingest_batch(cap, providers), S.late_reports(cap))
    want = sorted(map(tuple, want_df.select("month_start", "service_code", "lines", "units").collect()), key=str)
    assert got == want


def test_streaming_hourly_rate_matches_batch(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    providers = build_dim_provider(read_registry(spark, root))
    src = f"{scratch}/arrivals"
    _split_by_day(spark, root, src)
    classified = S.classify(S.drop_landing_repeats(S.arrivals(spark, src + "/*", max_files_per_trigger=3)),
                            providers)
    q = (S.streaming_reject_rate_by_hour(classified).writeStream.outputMode("update").format("memory")
         .queryName("hourly_rate_test").trigger(availableNow=True).start())
    q.awaitTermination()
    latest = {r.window_start: tuple(r) for r in spark.sql("SELECT * FROM hourly_rate_test").collect()}
    want = {r.window_start: tuple(r) for r in S.reject_rate_by_hour(S.ingest_batch(read_capacity(spark, root),
                                                                                    providers)).collect()}
    assert latest == want


def test_table_streams_read_files_and_folders_alike(spark, data_root, scratch):
    from capwarden.streaming import registry as RS

    root = os.path.join(data_root, "sf0.001")
    for name in ("capacity_reports", "feed_pages", "provider_sites"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda job, at: sorted(job(spark, at).collect(), key=str)
    assert rows(S.run_capacity_stream_ingest, scratch) == rows(S.run_capacity_stream_ingest, root) != []
    assert len(rows(S.run_capacity_stream_dedup, scratch)) == len(rows(S.run_capacity_stream_dedup, root)) > 0
    assert len(rows(RS.run_registry_change_stream, scratch)) == len(rows(RS.run_registry_change_stream, root)) > 0


def test_records_that_arrive_in_reverse_order_all_stay(spark, data_root, scratch):
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "capacity_reports.parquet"))
    days = sorted(records.select(F.date_trunc("month", "loaded_at").cast("string").alias("m")).distinct().collect(), reverse=True)
    for day in days[::3] + days[1::3] + days[2::3]:
        records.filter(F.date_trunc("month", "loaded_at").cast("string") == day.m).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    records.limit(50).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    S.start_dedup(S.arrivals(spark, f"{scratch}/in", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    kept = [r.ingest_ord for r in spark.read.parquet(f"{scratch}/out").select("ingest_ord").collect()]
    assert len(kept) == len(set(kept)) == records.select("ingest_ord").distinct().count()


def test_months_are_emitted_once_when_the_newest_files_come_first(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    records, providers = read_capacity(spark, root), build_dim_provider(read_registry(spark, root))
    halves = sorted(r.h for r in records.select((F.month("loaded_at") > 6).alias("h")).distinct().collect())
    for late in reversed(halves):
        records.filter((F.month("loaded_at") > 6) == F.lit(late)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    S.start_monthly_units(S.arrivals(spark, f"{scratch}/in", max_files_per_trigger=1), providers, f"{scratch}/out",
                          f"{scratch}/cp").awaitTermination()
    want = S.units_by_cutoff_month(S.ingest_batch(records, providers), S.late_reports(records))
    rows = lambda df: sorted(map(tuple, df.select("month_start", "service_code", "lines", "units").collect()), key=str)
    assert rows(S.monthly_units_result(spark, f"{scratch}/out")) == rows(want)
    emitted = rows(S.close_months(spark, f"{scratch}/out"))
    assert emitted == rows(S.close_months(spark, f"{scratch}/out")) and set(emitted) <= set(rows(want)) and emitted
