import datetime as dt
import os

import pytest
from capwarden.sources.tables import read_table
from capwarden.warehouse import refresh, repair, statements as S
from capwarden.warehouse.store import Warehouse
from tests.compare import assert_same, rows_of

PROVIDERS = "provider_id long, tax_id string, provider_name string"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_repaired_records_move_once(spark, root, scratch):
    wh = Warehouse(spark, scratch)
    refresh.full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))
    facts, rejects = rows_of(wh.table("fact_capacity")), rows_of(wh.table("rejects"))
    found = repair.repair_quarantine(wh)
    assert_same(found, root, S.QUARANTINE_REPAIR_SQL)
    moved = found.filter("repaired_by IS NOT NULL").count()
    after = rows_of(wh.table("fact_capacity"))
    assert moved and set(facts) < set(after) and [r[0] for r in after] == list(range(1, len(facts) + moved + 1))
    left = rows_of(wh.table("rejects"))
    assert set(left) < set(rejects) and len(left) == len(rejects) - moved

    published = wh.versions("fact_capacity")
    assert repair.repair_quarantine(wh).filter("repaired_by IS NOT NULL").count() == 0
    assert wh.versions("fact_capacity") == published and rows_of(wh.table("rejects")) == left


def test_a_tax_id_without_spaces_is_preferred(spark):
    providers = spark.createDataFrame([(1, "9 1", "A"), (2, "91", "B"), (3, " ", "C"), (4, "8 2", "D"), (5, None, "E")], PROVIDERS)
    waiting = spark.createDataFrame([("91-3",), (" 91",), ("82-1",), ("77",), (" ",), (None,), ("-5",)], "nit_ips string")
    found = {r.nit_ips: r.provider_id for r in repair.repaired_tax_ids(waiting, providers).collect()}
    assert found == {"91-3": 2, " 91": 2, "82-1": 4}
