import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from capwarden.warehouse.store import Warehouse

TIMES = [dt.datetime(2024, 6, 1), dt.datetime(2024, 12, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 12, 1)]
EXTRACT = ("extract_ord long, extracted_at timestamp_ntz, nit_ips string, c_digo_sede string, nom_grupo_capacidad string, "
           "nom_descripcion_capacidad string, num_cantidad_capacidad_instalada string, fecha_corte string")


def _extracts(spark, lines):
    """Extract rows from ``(position of the extract's time, tax id, units)``."""
    return spark.createDataFrame([(i, TIMES[t], nit, "s", " Camas", "Adultos", units, None)
                                  for i, (t, nit, units) in enumerate(lines)], EXTRACT)


def test_clean_up_spares_what_is_read_and_what_others_wrote(spark, scratch):
    wh = Warehouse(spark, scratch)
    for i in range(1, 5):
        wh.publish({"lines": wh.write_version("lines", spark.range(i), f"v{i}")}, f"v{i}", TIMES[i - 1])
    wh.append("lines", spark.range(10), "v5")
    wh.write_version("lines", spark.range(9), "v6-stopped")
    other = Warehouse(spark, scratch)
    other.write_version("lines", spark.range(7), "v7-running")

    removed, left = wh.clean_up(keep=2)
    assert left == [f"{scratch}/tables/lines/v7-running"]
    assert {p.rsplit("/", 1)[1] for p in removed} == {"v1", "v2", "v3", "v6-stopped"}
    assert wh.table("lines").count() == 14 and wh.table("lines", TIMES[3]).count() == 4
    assert len(wh.versions("lines")) == 2 and wh.clean_up(keep=2) == ([], left)
    assert other.clean_up(keep=1)[0] == [f"{scratch}/tables/lines/v7-running"]
    assert len(other.versions("lines")) == 2
    with pytest.raises(ValueError):
        wh.clean_up(keep=0)


def test_refreshes_leave_no_intermediates(spark, data_root, scratch):
    from capwarden.sources.tables import read_table
    from capwarden.warehouse.refresh import full_refresh

    root = os.path.join(data_root, "sf0.001")
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))
    assert not any("/work/" in p for p in wh._folders())
    before = wh.table("fact_capacity").agg(F.count("*"), F.sum("quantity")).first()
    wh.clean_up(keep=1)
    assert len(wh._folders()) == 7 and wh.table("fact_capacity").agg(F.count("*"), F.sum("quantity")).first() == before
