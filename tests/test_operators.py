import datetime as dt
import decimal

from pyspark.sql import functions as F

from capwarden.functions import cleaning as C
from capwarden.operators import profiling as P, quality as Q
from capwarden.operators.joins import hot_keys, skew_aware_join
from capwarden.operators.keys import dense_ids, first_per_key
from capwarden.plans import model, views


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_normalize_text(spark):
    got = [r[0] for r in one_col(spark, ["\t bogotá d.c. ", None, "  a  b "]).select(C.normalize_text("v")).collect()]
    assert got == ["BOGOTÁ D.C.", None, "A  B"]


def test_parent_code(spark):
    got = [r[0] for r in one_col(spark, ["5001", "05001", "11001", "123456", None]).select(C.parent_code("v")).collect()]
    assert got == ["05", "05", "11", "12", None]


def test_fill_default_then_normalize(spark):
    got = [r[0] for r in one_col(spark, [None, ""]).select(C.normalize_text(C.fill_default("v"))).collect()]
    assert got == ["NO REPORTA", ""]


def test_lenient_int(spark):
    values = ["12", "12.7", "-3.9", "1e2", "1,5", "5d", "NaN", "", None, " 7 ", "3000000000", "-2147483648",
              "2147483647.9", "Infinity"]
    got = [r[0] for r in one_col(spark, values).select(C.lenient_int("v")).collect()]
    assert got == [12, 12, -3, 100, 0, 0, 0, 0, 0, 7, 0, -2147483648, 2147483647, 0]


def test_units_outcome(spark):
    values = [None, "12", " 12 ", "3000000000", "-3000000000", "-3", "12.7", "1e2", "", "n/a"]
    got = [r[0] for r in one_col(spark, values).select(C.units_outcome("v")).collect()]
    assert got == ["null", "digits", "digits", "digits", "out_of_range", "negative", "fractional", "fractional",
                   "junk", "junk"]


def test_lenient_date(spark):
    values = ["Fecha corte REPS: 2024-02-29", "03/04/2024", "25/04/2024", "Nov  5 2022  1:37PM",
              "2024-02-29T10:00:00.000", "2024-02-30", "sin fecha", None, "Fecha corte REPS:  2026-01-12 ", "2026"]
    got = [r[0] for r in one_col(spark, values).select(C.lenient_date("v")).collect()]
    d = dt.date
    assert got == [d(2024, 2, 29), d(2024, 3, 4), d(2024, 4, 25), d(2022, 11, 5), d(2024, 2, 29), None, None, None,
                   d(2026, 1, 12), None]


def test_date_form(spark):
    values = ["Fecha corte REPS: 2024-02-29", "3/4/2024", "25/04/2024", "Feb 13 2026 12:00AM", "2026-02-30",
              "sin fecha", None]
    got = [r[0] for r in one_col(spark, values).select(C.date_form("v")).collect()]
    assert got == ["iso", "m_d_y", "d_m_y", "month_name", "invalid", "unparsed", "null"]


def test_freshness_bucket(spark):
    got = [r[0] for r in one_col(spark, [-1, 180, None, 181, 365, 366], "int")
           .select(C.freshness_bucket("v")).collect()]
    assert got == [C.LABEL_CURRENT] * 3 + [C.LABEL_NEEDS_UPDATE] * 2 + [C.LABEL_OUTDATED]


def test_fold_accents(spark):
    got = [r[0] for r in one_col(spark, ["Pediátrica", "ÑANDÚ", None]).select(C.fold_accents("v")).collect()]
    assert got == ["Pediatrica", "NANDU", None]


def test_dense_ids_match_global_numbering(spark):
    df = spark.createDataFrame([(i * 7 % 1000, f"r{i}") for i in range(1000)], "o long, v string")
    got = dense_ids(df, "o", "id", bucket_size=64).select("o", "id").collect()
    assert sorted((r.o, r.id) for r in got) == [(o, i + 1) for i, o in enumerate(sorted(r.o for r in got))]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(500)], "o long, k int")
    a = sorted(map(tuple, dense_ids(df, "o", "id", 50).collect()))
    b = sorted(map(tuple, dense_ids(df.repartition(13, "k"), "o", "id", 50).collect()))
    assert a == b


def test_first_per_key_keeps_whole_first_row(spark):
    rows = [(1, "800", None, "x"), (2, "800", "B", "y"), (3, None, "C", "z"), (4, None, "D", "w")]
    df = spark.createDataFrame(rows, "ord long, k string, name string, other string")
    got = {r.k: (r.ord, r.name, r.other) for r in first_per_key(df, "k", "ord", ["name", "other"]).collect()}
    assert got == {"800": (1, None, "x"), None: (3, "C", "z")}


def test_duplicate_rows_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "a int, b string")
    assert P.duplicate_rows(df).first().duplicate_rows == 2


def test_skew_aware_join_equals_plain_join(spark):
    # made-up lookup data for the test: key "hot" holds 40% of the rows
    big = spark.createDataFrame([("hot" if i % 5 < 2 else (None if i % 17 == 0 else f"k{i % 50}"), i)
                                 for i in range(2000)], "k string, i int")
    small = spark.createDataFrame([("hot", 1)] + [(f"k{j}", j) for j in range(0, 50, 2)], "sk string, v int")
    assert hot_keys(big, "k", 0.1) == ["hot"]
    for how in ("left", "inner"):
        want = sorted(map(tuple, big.join(small, big.k == small.sk, how).collect()), key=str)
        got = sorted(map(tuple, skew_aware_join(big, small, "k", "sk", how, share=0.1, salt_buckets=8).collect()),
                     key=str)
        assert got == want
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        salted = skew_aware_join(big, small, "k", "sk", "inner", share=0.1, salt_buckets=8)
        spread = salted.filter("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = big.join(small, big.k == small.sk).filter("k = 'hot'").select(F.spark_partition_id()).distinct()
        assert spread > 1 and plain.count() == 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_reasons_of_unmatched_lines(spark):
    cap = spark.createDataFrame([(1, "999", "abc"), (2, "999", "-3"), (3, None, "1"), (4, "", "2")],
                                "ingest_ord long, nit_ips string, num_cantidad_capacidad_instalada string")
    cap = cap.select("*", *[F.lit(None).cast("string").alias(c) for c in
                            ("nom_grupo_capacidad", "nom_descripcion_capacidad", "fecha_corte")])
    providers = spark.createDataFrame([(1, "800")], "provider_id long, tax_id string")
    rej = {r.reject_id: r.reason for r in model.build_rejects(
        model.resolve_providers(model.clean_capacity(cap), providers), "2027-01-01 00:00:00").collect()}
    assert rej == {1: "NIT_NO_EXISTE_EN_REPS", 2: "NIT_NO_EXISTE_EN_REPS | CANTIDAD_NO_NUMERICA",
                   3: "NIT_NULO_O_VACIO | NIT_NO_EXISTE_EN_REPS", 4: "NIT_NULO_O_VACIO | NIT_NO_EXISTE_EN_REPS"}


def test_matched_junk_and_negative_units_are_loaded(spark):
    cap = spark.createDataFrame([(1, "800", "abc"), (2, "800", "-3")],
                                "ingest_ord long, nit_ips string, num_cantidad_capacidad_instalada string")
    cap = cap.select("*", *[F.lit(None).cast("string").alias(c) for c in
                            ("nom_grupo_capacidad", "nom_descripcion_capacidad", "fecha_corte")])
    providers = spark.createDataFrame([(1, "800")], "provider_id long, tax_id string")
    fact = model.build_fact(model.resolve_providers(model.clean_capacity(cap), providers))
    assert sorted(r.quantity for r in fact.collect()) == [-3, 0]


def test_reject_summary_percent_rounds_half_up(spark):
    rows = [(i, "A" if i == 0 else "B", "capacity_reports", "{}", dt.datetime(2027, 1, 1)) for i in range(32)]
    rej = spark.createDataFrame(rows, "reject_id long, reason string, source_table string, payload string, "
                                      "rejected_at timestamp_ntz")
    got = {r.reason: r.percent for r in views.view_reject_summary(rej).collect()}
    assert got == {"A": decimal.Decimal("3.13"), "B": decimal.Decimal("96.88")}
    assert views.view_reject_summary(rej.limit(0)).count() == 0


def test_service_key_groups_case_and_trailing_spaces(spark):
    fact = spark.createDataFrame([(1, "Cama", 1), (1, "CAMA ", 2), (2, "camá", 4)],
                                 "provider_id long, service_name string, quantity int")
    prov = spark.createDataFrame([(1, "100"), (2, "100")], "provider_id long, municipality_code string")
    mun = spark.createDataFrame([("100", "M", "10")], "municipality_code string, municipality_name string, "
                                                       "department_code string")
    dep = spark.createDataFrame([("10", "D")], "department_code string, department_name string")
    got = {r.service_name: (r.total_units, r.provider_count)
           for r in views.view_capacity_by_municipality(fact, prov, mun, dep).collect()}
    assert got == {"CAMA ": (3, 1), "camá": (4, 1)}


def test_checks_fail_on_corrupted_tables(spark):
    dept = spark.createDataFrame([("05", "A"), ("05", "B"), (None, "C")], "department_code string, department_name string")
    pk = Q.check_primary_key([("dim_department", dept, "department_code")]).first()
    assert (pk.null_keys, pk.repeated_keys, pk.status) == (1, 1, Q.FAILED)
    mun = spark.createDataFrame([("5001", "X", "05"), ("99001", "Y", "99"), ("1", "Z", None)],
                                "municipality_code string, municipality_name string, department_code string")
    fk = Q.check_foreign_keys([("e", mun, "department_code", dept, "department_code")]).first()
    assert (fk.missing, fk.status) == (1, Q.FAILED)
    long = Q.with_bound_status(Q.check_lengths("t", one_col(spark, ["x" * 151, "ok", None]), {"v": 150})).first()
    assert (long.over_limit, long.status) == (1, Q.FAILED)
    ok = Q.check_primary_key([("d", dept.filter("department_name = 'A'"), "department_code")]).first()
    assert ok.status == Q.PASSED


def test_gate_verdicts(spark):
    providers = spark.createDataFrame([(1, "A")], "provider_id long, provider_name string")
    fact = spark.createDataFrame([(1,), (1,)], "provider_id long")
    rejects = spark.createDataFrame([(1,)], "reject_id long")
    staged4 = one_col(spark, [1, 2, 3, 4], "int")
    staged3 = one_col(spark, [1, 2, 3], "int")
    def verdict(df):
        return {r.check_name: r.status for r in df.collect()}
    assert verdict(Q.quality_gate(providers, fact, rejects, staged4))["summary"] == "EXITOSO"
    v = verdict(Q.quality_gate(providers, fact, rejects, staged4.limit(2)))
    assert v["row_balance"] == Q.WARNING and v["summary"] == "EXITOSO"
    orphan = fact.union(spark.createDataFrame([(2,)], "provider_id long"))
    assert verdict(Q.quality_gate(providers, orphan, rejects, staged3.union(staged3)))["summary"] == "CON_ADVERTENCIAS"


def test_orphans_count_every_line_of_a_missing_provider(spark):
    providers = spark.createDataFrame([(1,)], "provider_id long")
    fact = spark.createDataFrame([(1,), (2,), (2,), (None,)], "provider_id long")
    assert tuple(Q.check_orphans(fact, providers).first()) == ("orphans", Q.FAILED, 3, 0)
    assert tuple(Q.check_orphans(fact.limit(0), providers).first()) == ("orphans", Q.PASSED, 0, 0)


def test_skew_aware_join_keeps_rows_with_null_keys(spark):
    from capwarden.operators.joins import skew_aware_join
    big = spark.range(300).selectExpr("id", "if(id % 3 = 0, null, id % 7) as k")
    small = spark.range(5).selectExpr("id as key", "id * 10 as v")
    for hot in ([], [1]):
        for how in ("left", "inner"):
            got = skew_aware_join(big, small, "k", "key", how, hot=hot).select("id", "v")
            want = big.join(small, big["k"] == small["key"], how).select("id", "v")
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_department_share_with_negative_units(spark):
    from capwarden.plans.reports import department_capacity_share
    units = spark.createDataFrame([("05", "BEDS", 100), ("08", "BEDS", -99), ("05", "ROOMS", 3), ("08", "ROOMS", 1)],
                                  "department_code string, service_code string, total_units long")
    got = {(r.service_code, r.department_code): r.percent for r in department_capacity_share(units).collect()}
    assert got["BEDS", "05"] is None and got["BEDS", "08"] is None
    assert (float(got["ROOMS", "05"]), float(got["ROOMS", "08"])) == (75.0, 25.0)


def test_times_do_not_depend_on_the_session_zone(spark):
    import datetime as dt

    from capwarden.functions.cleaning import zoneless_time
    at, before = dt.datetime(2027, 1, 4, 3, 0, 0, 250), spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Bogota", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(zoneless_time(at).alias("t")).first().t == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
