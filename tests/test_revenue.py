"""Percentage-of-completion rules and invariants of the revenue chain."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators.sequence import span_of
from tallyline.plans import revenue as r
from tallyline.sources.staging import stage_dealt
from tallyline.testing import normalise

D = dt.date


def _completion(spark, rows):
    schema = ("event_date date, actual_complete_date date, percent_override decimal(18,2), "
              "short_rule_date date, long_rule_date date, job_type string, "
              "jtd_cost decimal(28,2), estimated_cost decimal(28,2)")
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(r.completion()).collect()]


def test_completion_rules_in_order(spark):
    day = D(2024, 6, 1)
    later, earlier = D(2024, 7, 1), D(2024, 5, 1)
    cases = [
        # actual completion reached wins over everything
        ((day, earlier, Decimal("0.30"), None, None, "04", Decimal(1), Decimal(100)), 1.0),
        # an override above 1 gives 1
        ((day, later, Decimal("1.20"), None, None, "04", Decimal(1), Decimal(100)), 1.0),
        # an override above 0 is used as is
        ((day, None, Decimal("0.30"), earlier, earlier, "02", Decimal(1), Decimal(100)), 0.3),
        # the 14-day date reached for a short-rule type
        ((day, None, None, earlier, None, "02", Decimal(1), Decimal(100)), 1.0),
        # ... but not for type 04
        ((day, None, None, earlier, None, "04", Decimal(10), Decimal(100)), 0.1),
        # the 21-day date reached with cost at 85 % of the estimate, any type
        ((day, None, None, None, earlier, "04", Decimal(85), Decimal(100)), 1.0),
        ((day, None, None, None, earlier, "04", Decimal(84), Decimal(100)), 0.84),
        # cost at least the estimate, 0 against 0 included
        ((day, None, None, None, None, "04", Decimal(0), Decimal(0)), 1.0),
        ((day, None, None, None, None, "04", Decimal(120), Decimal(100)), 1.0),
        # otherwise the ratio, negative results not clamped, 0 for a zero estimate
        ((day, None, None, None, None, "04", Decimal(-10), Decimal(100)), -0.1),
        ((day, None, None, None, None, "04", Decimal(-5), Decimal(0)), 0.0),
    ]
    got = _completion(spark, [c[0] for c in cases])
    assert [round(g, 9) for g in got] == [c[1] for c in cases]


@pytest.fixture(scope="module")
def small_revenue(spark, data_dir):
    return r.RevenueInputs.read(spark, os.path.join(data_dir, "sf0.001")).revenue_recognition()


def test_increments_sum_to_final_values(small_revenue):
    per_job = small_revenue.groupBy("job").agg(
        F.sum("incremental_cost").alias("inc_cost"),
        F.max_by("jtd_cost", "event_number").alias("last_cost"),
        F.sum("incremental_work_billed").alias("inc_billed"),
        F.max_by("jtd_work_billed", "event_number").alias("last_billed"),
        F.count(F.lit(1)).alias("n"), F.max("event_number").alias("max_n"),
        F.sum(F.col("is_latest").cast("int")).alias("latest"))
    bad = per_job.filter((F.col("inc_cost") != F.col("last_cost"))
                         | (F.col("inc_billed") != F.col("last_billed"))
                         | (F.col("n") != F.col("max_n")) | (F.col("latest") != 1))
    assert bad.count() == 0


def test_revenue_increments_sum_to_last_known_revenue(small_revenue):
    jobs = small_revenue.groupBy("job").agg(
        F.sum("incremental_revenue").alias("inc"),
        F.max_by("jtd_revenue", F.when(F.col("jtd_revenue").isNotNull(), F.col("event_number")))
        .alias("last"))
    assert jobs.count() > 0
    assert jobs.filter(~F.col("inc").eqNullSafe(F.col("last"))).count() == 0


def test_undated_contract_event_gives_the_job_its_revenue(spark):
    schema = ("job string, event_date date, cost_amount decimal(28,2), "
              "contract_value decimal(28,2), estimated_cost decimal(28,2), "
              "cost_rate decimal(9,6), cost_source string, event_type string, time_stamp string, "
              "entry_stamp timestamp_ntz, operator_stamp string")
    rate = Decimal("0.5")
    rows = [
        ("A", D(2024, 1, 1), Decimal(100), None, None, rate, "ledger", "JC cost", None, None, None),
        ("A", D(2024, 1, 5), Decimal(50), Decimal(0), None, rate, "ledger", "JC cost", None, None,
         None),
        ("A", None, Decimal(0), Decimal(1000), Decimal(500), rate, None, "Size", None, None, None),
    ]
    got = r.cumulative_cost(spark.createDataFrame(rows, schema)).orderBy(
        F.col("event_date").asc_nulls_last()).collect()
    assert [x["contract_value"] for x in got] == [1000, 1000, 1000]
    assert [x["estimated_cost"] for x in got] == [500, 500, 500]
    assert [x["jtd_cost"] for x in got] == [100, 150, 150]


def test_both_companies_of_a_job_number_make_size_events(spark):
    versions = spark.createDataFrame([
        ("22-06-17004", "HARBOR", dt.datetime(2024, 1, 2), "Roof", "06", Decimal("23128.20"),
         D(2024, 1, 1), None, None, Decimal("0.5")),
        ("22-06-17004", "METRO", dt.datetime(2024, 3, 2), "Roof VOID", "06", Decimal("10.00"),
         D(2024, 2, 1), None, None, Decimal("0.5")),
    ], "job string, dbid string, date_stamp timestamp_ntz, description string, job_type string, "
       "size decimal(18,2), new_date date, revised_comp_date date, actual_complete_date date, "
       "cost_rate decimal(9,6)")
    txns = spark.createDataFrame([], (
        "job string, transaction_type string, transaction_date date, amount decimal(18,2), "
        "date_stamp date, time_stamp string, operator_stamp string"))
    billed = spark.createDataFrame([], (
        "job string, accounting_date date, date_stamp date, time_stamp string"))
    overrides = spark.createDataFrame([], "job string, transaction_date date, time_stamp string")
    events = r.contract_events(txns, versions, billed, overrides).collect()
    assert sorted(x["amount"] for x in events) == [Decimal("10.00"), Decimal("23128.20")]
    job = r.revenue_jobs(versions).first()
    assert (job["dbid"], job["description"]) == (None, "Roof")


def test_unknown_revenue_is_not_even(spark):
    rows = [("A", Decimal(5), Decimal(5)), ("B", None, Decimal(5)), ("C", Decimal(9), Decimal(5))]
    df = spark.createDataFrame(rows, "job string, jtd_revenue decimal(28,2), "
                                     "jtd_work_billed decimal(28,2)").selectExpr(
        "*", "true as is_latest", "date'2024-01-01' as event_date", "1 as contract_value",
        "1 as estimated_cost", "1 as jtd_cost", "1 as completion")
    got = {x["job"]: x["billing_position"] for x in r.wip_schedule(df).collect()}
    assert got == {"A": "Even", "B": "Unknown", "C": "Under billed"}


def test_result_does_not_depend_on_input_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = [r.read_table(spark, root, t) for t in r.REVENUE_TABLES]
    shuffled = [t.repartition(7) for t in tables]
    a = r.RevenueInputs(*tables).revenue_recognition()
    b = r.RevenueInputs(*shuffled).revenue_recognition()
    assert normalise(a.collect()) == normalise(b.collect())


def test_excluded_jobs_and_as_of(spark, small_revenue, data_dir):
    inputs = r.RevenueInputs.read(spark, os.path.join(data_dir, "sf0.001"))
    job = small_revenue.first()["job"]
    out = r.revenue_recognition(inputs.jtd_revenue(), dt.date(2023, 1, 1), [job])
    assert out.filter(F.col("job") == job).count() == 0
    assert out.filter(F.col("event_date") > dt.date(2023, 1, 1)).count() == 0


EVENTS = ("job string, event_date date, event_type string, transaction_type string, "
          "amount decimal(28,2), cost_rate decimal(9,6), time_stamp string, "
          "entry_stamp timestamp_ntz, operator_stamp string")
LAST = dt.datetime(9999, 12, 31, 23, 59, 59)


def _contracts(spark):
    half = Decimal("0.5")
    return spark.createDataFrame([
        ("A", D(2024, 1, 1), "Size", "Size", Decimal(1000), half, "01:00:00", None, None),
        ("A", D(2024, 1, 1), "Contract Value", "Scheduled Value", Decimal(50), half, "02:00:00", None,
         None),
        ("A", D(2024, 1, 9), "Size", "Size", Decimal(400), half, "01:00:00", None, None),
        ("A", D(2024, 2, 1), "Contract Value", "Scheduled Value", Decimal(-20), half, None, None,
         None),
        ("B", D(2024, 1, 5), "Contract Value", "Scheduled Value", Decimal(7), None, None, None,
         None)], EVENTS)


def test_contract_is_the_greatest_size_plus_all_scheduled_values(spark):
    rows = r.contract_timeline(_contracts(spark)).collect()
    got = sorted((x["job"], x["event_date"], str(x["time_stamp"]), x["contract_value"],
                  x["estimated_cost"], x["valid_to"]) for x in rows)
    minute = dt.timedelta(minutes=1)
    assert got == [
        ("A", D(2024, 1, 1), "01:00:00", 1000, 500, dt.datetime(2024, 1, 1) - minute),
        ("A", D(2024, 1, 1), "02:00:00", 1050, 525, dt.datetime(2024, 1, 9) - minute),
        ("A", D(2024, 1, 9), "01:00:00", 1050, 525, dt.datetime(2024, 2, 1) - minute),
        ("A", D(2024, 2, 1), "None", 1030, 515, LAST),
        ("B", D(2024, 1, 5), "None", 7, None, LAST)]


def test_timeline_prices_costs_and_pairs_contracts_with_open_costs(spark):
    costs = spark.createDataFrame([
        (source, "A", kind, day, None, None, None, Decimal(amount),
         dt.datetime.combine(day, dt.time()), LAST)
        for source, kind, day, amount in (("ledger", "JC cost", D(2024, 1, 4), 10),
                                          ("pending", "Pending AP", D(2023, 12, 1), 3))],
        "source string, job string, type string, accounting_date date, time_stamp string, "
        "entry_stamp timestamp_ntz, operator_stamp string, amount decimal(28,2), "
        "valid_from timestamp_ntz, valid_to timestamp_ntz")
    rows = r.event_timeline(costs, r.contract_timeline(_contracts(spark))).collect()
    got = {(x["job"], x["event_date"], x["event_type"], x["cost_source"], x["cost_amount"],
            x["contract_value"]) for x in rows}
    assert len(rows) == 9 and got == {
        # costs with the contract in force that day, if any
        ("A", D(2024, 1, 4), "JC cost", "ledger", 10, 1050),
        ("A", D(2023, 12, 1), "Pending AP", "pending", 3, None),
        # contract events without cost, once for each source that has an open cost
        ("A", D(2024, 1, 1), "Size", "pending", 0, 1000),
        ("A", D(2024, 1, 1), "Contract Value", "pending", 0, 1050),
        ("A", D(2024, 1, 9), "Size", "ledger", 0, 1050),
        ("A", D(2024, 1, 9), "Size", "pending", 0, 1050),
        ("A", D(2024, 2, 1), "Contract Value", "ledger", 0, 1030),
        ("A", D(2024, 2, 1), "Contract Value", "pending", 0, 1030),
    } | {x for x in got if x[0] == "B"}
    assert {x[3] for x in got if x[0] == "B"} <= {None}


def test_daily_timeline_sums_each_type_and_starts_from_the_first_value(spark):
    rows = r.contract_timeline_daily(_contracts(spark).where("job = 'A'")).collect()
    got = sorted((x["event_date"], x["event_type"], x["contract_value"], x["valid_to"]) for x in rows)
    day = dt.timedelta(1)
    # Size and contract events take the job's first value, 1000.
    assert got == [
        (D(2024, 1, 1), "Contract Value", 1000, dt.datetime(2024, 1, 9) - day),
        (D(2024, 1, 1), "Size", 1000, dt.datetime(2024, 1, 1) - day),
        (D(2024, 1, 9), "Size", 1000, dt.datetime(2024, 2, 1) - day),
        (D(2024, 2, 1), "Contract Value", 1000, LAST)]


def test_completion_inputs_take_the_override_in_force_and_drop_void_jobs(spark):
    cumulative = spark.createDataFrame(
        [(job, day, Decimal(cost), Decimal(100)) for job, day, cost in (
            ("A", D(2024, 1, 1), 20), ("A", D(2024, 1, 5), 30), ("A", D(2024, 3, 1), 40),
            ("V", D(2024, 1, 1), 1), ("N", D(2024, 1, 1), 1), ("gone", D(2024, 1, 1), 1))],
        "job string, event_date date, jtd_cost decimal(28,2), estimated_cost decimal(28,2)")
    overrides = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 20), Decimal("0.4"))],
        "job string, valid_from timestamp_ntz, valid_to timestamp_ntz, override decimal(18,2)")
    jobs = spark.createDataFrame(
        [("A", "VOID check", "02", D(2024, 1, 1), D(2024, 2, 1)), ("V", "Roof VOID", "02", None, None),
         ("N", None, "02", None, None)],
        "job string, description string, job_type string, revised_comp_date date, "
        "actual_complete_date date")
    rows = r.completion_inputs(cumulative, overrides, jobs).collect()
    assert sorted((x["job"], x["event_date"], x["percent_override"], x["percent_complete_actual"])
                  for x in rows) == [("A", D(2024, 1, 1), None, 0.2),
                                     ("A", D(2024, 1, 5), Decimal("0.40"), 0.3),
                                     ("A", D(2024, 3, 1), None, 1.0)]
    assert {(x["short_rule_date"], x["long_rule_date"]) for x in rows} == {
        (D(2024, 1, 15), D(2024, 1, 22))}


def test_job_dimensions_meet_dealt_events_where_they_are(spark):
    events = spark.createDataFrame(
        [("A", D(2024, 1, 5), Decimal(30), Decimal(100)), ("A", None, Decimal(40), Decimal(100)),
         ("V", D(2024, 1, 1), Decimal(1), Decimal(1)), (None, D(2024, 1, 1), Decimal(1), Decimal(1))],
        "job string, event_date date, jtd_cost decimal(28,2), estimated_cost decimal(28,2)")
    overrides = spark.createDataFrame(
        [("A", dt.datetime(2023, 12, 2), dt.datetime(2024, 1, 20), Decimal("0.4"))],
        "job string, valid_from timestamp_ntz, valid_to timestamp_ntz, override decimal(18,2)")
    jobs = spark.createDataFrame(
        [("A", "Roof", "02", None, None), ("V", "Roof VOID", "02", None, None)],
        "job string, description string, job_type string, revised_comp_date date, "
        "actual_complete_date date")
    dealt = stage_dealt([events.withColumn("span", span_of(["job"], "event_date"))], "events", "span")
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        got = r.completion_inputs(dealt, overrides, jobs)
        plan = got._jdf.queryExecution().executedPlan().toString()
        rows = got.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "hashpartitioning(job#" not in plan
    assert {(x["job"], x["event_date"], x["percent_override"]) for x in rows} == {
        ("A", D(2024, 1, 5), Decimal("0.40")), ("A", None, None)}


def test_monthly_revenue_sums_events_before_they_meet_the_job_dimension(spark):
    events = spark.createDataFrame(
        [("22-04-11001", D(2024, 1, 5), Decimal(3), Decimal(2), None),
         ("22-04-11001", D(2024, 1, 9), Decimal(4), Decimal(1), Decimal(5)),
         ("22-04-11001", D(2024, 2, 1), Decimal(1), Decimal(1), None),
         ("22-04-11002", D(2024, 1, 7), None, Decimal(6), None),
         ("22-04-12003", D(2024, 1, 7), Decimal(9), Decimal(9), Decimal(9)),
         (None, D(2024, 1, 7), Decimal(8), None, None)],
        "job string, event_date date, incremental_revenue decimal(28,2), "
        "incremental_cost decimal(28,2), incremental_work_billed decimal(28,2)")
    jobs = spark.createDataFrame([("22-04-11001", "METRO"), ("22-04-11002", "METRO"),
                                  ("22-04-12003", None)], "job string, dbid string")
    monthly = r.monthly_revenue_by_division(events, jobs)
    assert {tuple(x) for x in monthly.collect()} == {
        (D(2024, 1, 1), "METRO", "11", Decimal(7), Decimal(9), Decimal(5), 2),
        (D(2024, 2, 1), "METRO", "11", Decimal(1), Decimal(1), None, 1),
        (D(2024, 1, 1), None, "12", Decimal(9), Decimal(9), Decimal(9), 1),
        (D(2024, 1, 1), None, None, Decimal(8), None, None, 0)}
    plan = monthly._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [job#" in plan[plan.index("Join LeftOuter"):]
