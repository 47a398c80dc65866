"""Column helpers and small operators on hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.functions import columns as c
from tallyline.operators.snapshots import active_rows, drop_repeats, live_rows, version_at
from tallyline.operators.temporal import forward_fill, running_total


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_title_case_breaks_words_after_punctuation(spark):
    # made-up customer names
    got = _one(spark, c.title_case("s"), "s string",
               [("mARY-ann o'neil",), ("JOHN/jane DOE",), ("a.b,c d",), ("",), (None,),
                ("  two  spaces",)])
    assert got == ["Mary-Ann O'neil", "John/Jane Doe", "A.B,C D", "", None, "  Two  Spaces"]


def test_composite_key_and_full_name(spark):
    rows = [("ab", None, "j1", "HARBOR"), (None, None, None, "HARBOR"), (" x", "i", "", "M")]
    df = spark.createDataFrame(rows, "a string, b string, j string, d string")
    keys = [r[0] for r in df.select(c.composite_key("a", "b", "j", "d")).collect()]
    assert keys == ["ABJ1HARBOR", "HARBOR", " XIM"]
    names = _one(spark, c.full_name("f", "l"), "f string, l string",
                 [("Ann", "Lee"), (None, "Lee"), ("Ann", None)])
    assert names == ["Ann Lee", None, None]


def test_size_band_edges(spark):
    vals = [(Decimal(v),) if v is not None else (None,) for v in
            ("-5", "10000", "10000.01", "25000", "50000", "100000", "100000.01", None)]
    got = _one(spark, c.size_band("v"), "v decimal(18,2)", vals)
    assert got == ["0-10K", "0-10K", "10-25K", "10-25K", "25-50K", "50-100K", "100K+", "100K+"]


def test_previous_weekday_matches_python_rule(spark):
    days = [dt.date(2025, 9, 1) + dt.timedelta(days=i) for i in range(21)]
    got = _one(spark, c.previous_weekday("d"), "d date", [(d,) for d in days])
    assert got == [c.previous_sunday(d) for d in days]


def test_account_segments_and_ratios(spark):
    got = spark.createDataFrame([("12-11-5010.00",), ("SUSPENSE",), ("50",), (None,)], "a string")
    rows = got.select(c.division_of("a"), c.natural_account_of("a")).collect()
    assert [tuple(r) for r in rows] == [("12-11", "5010.00"), ("SUSPE", "USPENSE"),
                                        ("50", "50"), (None, None)]
    ratios = _one(spark, c.safe_ratio("a", "b"), "a double, b double",
                  [(1.0, 4.0), (1.0, 0.0), (None, 2.0), (3.0, None)])
    assert ratios == [0.25, 0.0, None, None]


def test_report_status_and_total_contract(spark):
    rows = [("Unstarted", True, Decimal(0), Decimal(1), Decimal(5)),
            ("Closed", None, Decimal(10), Decimal(1), None),
            ("In progress", None, Decimal(0), Decimal(2), None),
            ("In progress", True, None, Decimal(2), Decimal(5)),
            (None, False, Decimal(3), None, Decimal(5))]
    df = spark.createDataFrame(rows, "status string, job_complete boolean, "
                                     "revised_contract_amount decimal(18,2), "
                                     "co_request_contract_changes decimal(18,2), size decimal(18,2)")
    got = [tuple(r) for r in df.select(c.report_status(), c.total_contract()).collect()]
    assert got == [("Unstarted", Decimal("6.00")), ("Closed", Decimal("11.00")),
                   ("WIP", None), ("Complete", None), ("WIP", None)]


def test_live_active_version_and_repeats(spark):
    t0, t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    df = spark.createDataFrame(
        [(1, False, True, t0, t1), (1, False, True, t0, t1), (2, None, None, t1, t2),
         (3, True, False, t0, t2)],
        "row_id long, is_deleted boolean, is_active boolean, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz")
    assert live_rows(df).count() == 2
    assert active_rows(df).count() == 2
    assert drop_repeats(df).count() == 3
    assert sorted(r[0] for r in version_at(df, t1).collect()) == [1, 1, 2, 3]


def test_forward_fill_and_running_total(spark):
    df = spark.createDataFrame(
        [("k", 1, "a", 1), ("k", 2, None, 2), ("k", 3, "b", None), ("k", 4, None, 4),
         ("m", 1, None, 5)], "k string, o int, v string, n int")
    out = (df.withColumn("f", forward_fill("v", ["k"], [F.col("o")]))
             .withColumn("t", running_total("n", ["k"], [F.col("o")]))
             .orderBy("k", "o").select("f", "t").collect())
    assert [tuple(r) for r in out] == [("a", 1), ("a", 3), ("b", 3), ("b", 7), (None, 5)]


def test_assemble_timestamp(spark):
    rows = [(dt.date(2024, 3, 9), "07:05:09"), (dt.date(2024, 3, 9), None),
            (dt.date(2024, 3, 9), "7:5"), (None, "01:00:00"), (dt.date(2024, 3, 9), "9:00:00")]
    got = _one(spark, c.assemble_timestamp("d", "t"), "d date, t string", rows)
    assert got == [dt.datetime(2024, 3, 9, 7, 5, 9), None, None, None, dt.datetime(2024, 3, 9, 9)]


def test_cluster_settings_size_partitions_from_input():
    from tallyline.session import cluster_settings

    big = cluster_settings(100 * 2**40, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    small = cluster_settings(10 << 20, executor_cores=8, executors=2)
    assert int(small["spark.sql.shuffle.partitions"]) == 32
    assert "RocksDB" in big["spark.sql.streaming.stateStore.providerClass"]
