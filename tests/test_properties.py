"""Cleaning rules against plain-Python versions of the same rules on generated text."""

import datetime as dt
import re

from hypothesis import given, settings, strategies as st

from capwarden.functions import cleaning as C
from capwarden.session import cluster_conf

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def py_lenient_int(v):
    if v is None:
        return 0
    t = v.strip()
    if not DECIMAL.fullmatch(t):
        return 0
    d = float(t)
    if not (-2147483649.0 < d < 2147483648.0):
        return 0
    return int(d)


def py_parent_code(v):
    return None if v is None else v.rjust(5, "0")[:5][:2]


units = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,12}(\.[0-9]{1,3})?([eE][+-]?[0-9]{1,2})?[ \t]?\Z"),
    st.sampled_from(["n/a", "NA", "", "sin dato", "5d", "1,5", "NaN", "Infinity", "1e400", " 12 "]),
    st.text(max_size=6),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(units, min_size=200, max_size=200))
def test_lenient_int_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.q for r in df.select("i", C.lenient_int("v").alias("q")).collect()}
    assert got == {i: py_lenient_int(v) for i, v in enumerate(values)}


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9]{1,7}\Z")), min_size=100, max_size=100))
def test_parent_code_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.c for r in df.select("i", C.parent_code("v").alias("c")).collect()}
    assert got == {i: py_parent_code(v) for i, v in enumerate(values)}


@settings(max_examples=1, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)), min_size=100,
                max_size=100))
def test_date_layouts_round_trip(spark, days):
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    rows = []
    for i, d in enumerate(days):
        rows.append((i, f"Fecha corte REPS: {d.isoformat()}", d))
        rows.append((i + 1000, f"{d.month}/{d.day}/{d.year}", d))
        rows.append((i + 2000, f"{months[d.month - 1]} {d.day:2d} {d.year} 12:00AM", d))
        if d.day > 12:
            rows.append((i + 3000, f"{d.day:02d}/{d.month:02d}/{d.year}", d))
    df = spark.createDataFrame(rows, "i int, v string, want date")
    bad = df.filter(~C.lenient_date("v").eqNullSafe(df["want"])).count()
    assert bad == 0


def test_cluster_conf_sizes_partitions():
    conf = cluster_conf(8000, 100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 819200
    assert int(cluster_conf(8, 10)["spark.sql.shuffle.partitions"]) == 16
