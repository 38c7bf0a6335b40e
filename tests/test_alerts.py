import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from capwarden import specs
from capwarden.plans import site_statements as L
from capwarden.streaming import alerts
from capwarden.streaming.capacity import arrivals
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_alerts_match_statement(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert_same(alerts.run_capacity_drop_alerts(spark, root), root, L.CAPACITY_DROP_ALERTS_SQL)


def _records(spark, rows):
    """Capacity records from ``(ingest_ord, day of landing, units, cutoff day)`` in May 2026; one record landed twice."""
    made = spark.createDataFrame([(i, dt.datetime(2026, 5, day, i), str(units), f"2026-05-{cutoff:02d}") for i, day, units, cutoff in rows],
                                 "ingest_ord long, loaded_at timestamp_ntz, units string, cutoff string")
    given = {"ingest_ord": F.col("ingest_ord"), "loaded_at": F.col("loaded_at"), "nit_ips": F.lit("a"), "c_digo_sede": F.lit("s"),
             "nom_grupo_capacidad": F.lit("CAMAS"), "num_cantidad_capacidad_instalada": F.col("units"), "fecha_corte": F.col("cutoff")}
    return made.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in specs.CAPACITY_SCHEMA])


def test_order_of_files_and_restarts_change_nothing(spark, scratch):
    rows = [(1, 2, 10, 1), (2, 3, 4, 2), (3, 3, 2, 3), (4, 4, 1, 2), (5, 5, 0, 4), (6, 6, 0, 5), (7, 7, "?", 6), (8, 8, 0, 9)]
    providers = spark.createDataFrame([(1, "a")], "provider_id long, tax_id string")
    for name, order in (("forward", rows), ("backward", rows[::-1])):
        base = f"{scratch}/{name}"
        # One file at a time, with a restart after each; every file also repeats the one before.
        for i in range(len(order)):
            _records(spark, order[max(0, i - 1):i + 1]).coalesce(1).write.parquet(f"{base}/in/part-{i}")
            alerts.start_drop_alerts(arrivals(spark, f"{base}/in/*"), providers, f"{base}/out", f"{base}/checkpoint").awaitTermination()
        found = alerts.read_alerts(spark, f"{base}/out").select("ingest_ord", "previous_ord", "previous_units", "units")
        assert rows_of(found) == [(2, 1, 10, 4), (3, 2, 4, 2), (5, 3, 2, 0)]
