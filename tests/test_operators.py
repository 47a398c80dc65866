"""Operators checked against brute-force versions on small hand-built rows.

The rows include NULL keys, NULL dates, ties on the order and one key that
holds most rows, so the split-by-day operators are compared with plain
windows and the as-of lookup with a pairwise range join.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators.sequence import (
    day_intervals, ordered_scan, previous_value, running_aggregate, sequence_number, span_of,
)
from tallyline.operators.snapshots import latest_elements, latest_file, latest_rows
from tallyline.operators.temporal import asof_lookup, validity_intervals
from tallyline.sources.staging import stage_dealt
from tallyline.testing import normalise

SCHEMA = "id long, job string, day date, stamp string, amount decimal(18,2)"


def _rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    jobs = ["HOT"] * 6 + ["a", "b", None]
    days = [dt.date(2024, 1, d) for d in (1, 2, 2, 3, 5, 8)] + [None]
    out = []
    for i in range(n):
        amount = None if rnd.random() < 0.05 else Decimal(rnd.randint(-500, 900)) / 10
        stamp = None if rnd.random() < 0.1 else f"{rnd.randint(0, 2):02d}:00:00"
        out.append((i, rnd.choice(jobs), rnd.choice(days), stamp, amount))
    return out


@pytest.fixture(params=[1, 2, 3])
def events(spark, request):
    return spark.createDataFrame(_rows(request.param), SCHEMA)


ORDER = ("day", "stamp", "id")


def order():
    return [F.col(c).asc_nulls_last() for c in ORDER]


def _same(a, b, cols):
    return normalise(a.select(*cols).collect()) == normalise(b.select(*cols).collect())


@pytest.mark.parametrize("func", ["sum", "max"])
def test_running_aggregate_rows(events, func):
    agg = F.sum if func == "sum" else F.max
    w = (Window.partitionBy("job").orderBy(*order())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = events.withColumn("r", agg("amount").over(w))
    got = running_aggregate(events, ["job"], "day", ORDER, F.col("amount"), "r", func)
    assert _same(got, want, ["id", "r"])


def test_running_aggregate_peers(events):
    peers = ("day", "stamp")
    w = (Window.partitionBy("job").orderBy(*[F.col(c).asc_nulls_last() for c in peers])
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = events.withColumn("r", F.sum("amount").over(w))
    got = running_aggregate(events, ["job"], "day", peers, F.col("amount"), "r", peers=True)
    assert _same(got, want, ["id", "r"])


def test_previous_value_and_sequence(events):
    w = Window.partitionBy("job").orderBy(*order())
    want = (events.withColumn("p", F.lag("amount", 1).over(w))
            .withColumn("n", F.row_number().over(w))
            .withColumn("c", F.count(F.lit(1)).over(Window.partitionBy("job"))))
    got = previous_value(events, ["job"], "day", ORDER, F.col("amount"), "p")
    got = sequence_number(got, ["job"], "day", ORDER, "n").withColumnRenamed("n_count", "c")
    assert _same(got, want, ["id", "p", "n", "c"])


def test_day_intervals_match_plain_windows(events):
    want = validity_intervals(events, ["job"], order(), F.col("day").cast("timestamp_ntz"))
    got = day_intervals(events, ["job"], "day", ORDER)
    assert _same(got, want, ["id", "valid_from", "valid_to"])


def test_asof_lookup_matches_range_join(spark, events):
    right = validity_intervals(events, ["job"], order(), F.col("day").cast("timestamp_ntz"))
    probes = spark.createDataFrame(
        [(i, j, d) for i, (j, d) in enumerate(
            [(j, dt.date(2024, 1, k)) for j in ("HOT", "a", "b", None, "zz") for k in range(1, 10)]
            + [("HOT", None)])], "pid long, job string, day date")
    got = asof_lookup(probes, right, "job", F.col("day").cast("timestamp_ntz"), "valid_from",
                      "valid_to", {"hit": F.col("id")})
    r = right.select(F.col("job").alias("rj"), "valid_from", "valid_to", F.col("id").alias("hit"))
    t = F.col("day").cast("timestamp_ntz")
    want = probes.join(r, (F.col("job") == F.col("rj")) & (F.col("valid_from") <= t)
                       & (t <= F.col("valid_to")), "left")
    assert _same(got, want, ["pid", "hit"])


def test_latest_rows_keeps_ties_and_drops_null_versions(spark):
    df = spark.createDataFrame(
        [("k", 1), ("k", 3), ("k", 3), ("j", None), (None, 2), (None, 5)], "k string, v int")
    got = normalise(latest_rows(df, ["k"], "v").collect())
    assert got == normalise([("k", 3), ("k", 3), (None, 5)])


def test_latest_elements_skips_empty_newest_array(spark):
    df = spark.createDataFrame(
        [(1, 1, [10, 11]), (1, 2, []), (1, 3, None), (2, 1, [7]), (2, 2, [8, 9])],
        "id long, ts int, arr array<int>")
    got = normalise(latest_elements(df, ["id"], "ts", "arr", "i", "e").collect())
    assert got == normalise([(1, 1, 0, 10), (1, 1, 1, 11), (2, 2, 0, 8), (2, 2, 1, 9)])


def test_latest_file_breaks_ties_by_name(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("a", 1, t), ("b", 1, t), ("b", 2, t), ("b", 1, t - dt.timedelta(days=1))],
        "file_name string, line_no long, modified_at timestamp_ntz")
    got = normalise(latest_file(df).collect())
    assert got == normalise([("b", 1, t), ("b", 2, t)])



def test_running_aggregate_whole_day_peers(events):
    w = (Window.partitionBy("job").orderBy(F.col("day").asc_nulls_last())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = events.withColumn("r", F.sum("amount").over(w))
    got = running_aggregate(events, ["job"], "day", ["day"], F.col("amount"), "r", peers=True)
    assert _same(got, want, ["id", "r"])


def test_scan_shuffles_the_rows_once(spark, events):
    """The join with carried values finds the rows dealt by the window pass, NULL keys too."""
    text = "stamp"
    got = sequence_number(events, ["job"], "day", ORDER, "n").select("id", text, "n")
    with_adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = got.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", with_adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the rows; the summary is dealt by segment, by key and by segment again.
    assert plan.count("Exchange hashpartitioning") == 4


def test_values_are_carried_between_months(spark):
    rows = spark.createDataFrame(
        [(1, "a", dt.date(2024, 1, 30), None, Decimal(5)), (2, "a", dt.date(2024, 3, 2), None, None),
         (3, "a", dt.date(2024, 3, 9), None, Decimal(7)), (4, "a", None, None, None),
         (5, None, dt.date(2024, 3, 9), None, Decimal(1))], SCHEMA)
    got = ordered_scan(rows, ["job"], "day", ORDER, sums=[("total", F.col("amount"))],
                       overall=[("latest", F.col("amount"))], intervals=("start", "end", 1))
    assert [tuple(x) for x in got.orderBy("id").select("total", "latest", "end").collect()] == [
        (5, 7, dt.datetime(2024, 3, 1, 23, 59)), (5, 7, dt.datetime(2024, 3, 8, 23, 59)),
        (12, 7, None), (12, 7, dt.datetime(9999, 12, 31, 23, 59, 59)),
        (1, 1, dt.datetime(9999, 12, 31, 23, 59, 59))]


def _planned_shuffles(df):
    conf = df.sparkSession.conf
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            conf.set(name, value)
        return df.select("*")._jdf.queryExecution().executedPlan().toString().count(
            "Exchange hashpartitioning")
    finally:
        for name, value in before.items():
            conf.set(name, value)


def test_dealt_rows_stay_where_they_are(spark):
    """Scans and lookups of staged events move only what a month carries, with equal results."""
    rnd = random.Random(4)
    days = [dt.date(2024, m, d) for m in (1, 2, 4) for d in (1, 2, 15, 28)] + [None]
    plain = spark.createDataFrame(
        [(i, rnd.choice(["HOT", "HOT", "a", "b", None]), rnd.choice(days), None, Decimal(i))
         for i in range(200)], SCHEMA)
    span = span_of(["job"], "day")
    dealt = stage_dealt([plain.where("id % 2 = 0").withColumn("span", span),
                         plain.where("id % 2 = 1").withColumn("span", span)], "events", "span")
    assert dealt.count() == 200

    def steps(rows):
        rows = ordered_scan(rows, ["job"], "day", ["day", "id"], number="n",
                            sums=[("total", F.col("amount"))])
        some = rows.where("id % 7 = 0 and (job <> 'a' or day is not null)")
        periods = day_intervals(some.drop("n", "n_count", "total"), ["job"], "day", ["day", "id"])
        return asof_lookup(rows, periods, "job", F.col("day").cast("timestamp_ntz"), "valid_from",
                           "valid_to", {"hit": F.col("id")})

    got = steps(dealt)
    assert _same(got, steps(plain), ["id", "total", "n", "n_count", "hit"])
    assert got.where("hit is not null").count() > 20
    lone = ordered_scan(dealt, ["job"], "day", ["day", "id"], number="n")
    assert _planned_shuffles(lone) == 2  # the months by key and back by month
