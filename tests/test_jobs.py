import datetime as dt
from decimal import Decimal

import pytest

from tallyline.functions.columns import previous_sunday
from tallyline.plans import jobs as j
from tallyline.plans import payables as p
from tallyline.sources.tables import schema_of
from tallyline.testing import difference

CASES = [
    (j.run_job_data_lean, j.JOB_DATA_LEAN_SQL),
    (j.run_rebuild_conversion, j.REBUILD_CONVERSION_SQL),
    (j.run_job_prior_week, j.JOB_PRIOR_WEEK_SQL),
    (j.run_estimated_cost_rate, j.ESTIMATED_COST_RATE_SQL),
    (j.run_job_data_prepared, j.JOB_DATA_PREPARED_SQL),
    (j.run_job_week_over_week, j.JOB_WEEK_OVER_WEEK_SQL),
    (j.run_active_job_master, j.ACTIVE_JOB_MASTER_SQL),
    (j.run_procurement_jobs, j.PROCUREMENT_JOBS_SQL),
    (p.run_pending_payables, p.PENDING_PAYABLES_SQL),
    (p.run_all_payables, p.ALL_PAYABLES_SQL),
    (p.run_payables_prior_week, p.PAYABLES_PRIOR_WEEK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert difference(query(spark, root), root, sql) is None


def test_previous_sunday():
    assert previous_sunday(dt.date(2025, 9, 29)) == dt.date(2025, 9, 28)
    assert previous_sunday(dt.date(2025, 9, 28)) == dt.date(2025, 9, 21)
    assert previous_sunday(dt.date(2025, 10, 4)) == dt.date(2025, 9, 28)


def test_job_data_runs(spark, root):
    df = j.run_job_data(spark, root)
    active = j.run_active_job_master(spark, root).count()
    assert df.count() >= active


def test_job_data_joins_field_facts_by_number(spark):
    """Made-up jobs: one known to the field system under two ids, one unknown, one inactive."""
    schema = schema_of("job_versions")
    rows = [{"job": "24-02-10001", "dbid": "X", "status": "In progress", "is_active": True,
             "size": Decimal(100), "revised_contract_amount": Decimal(0),
             "co_request_contract_changes": Decimal(5), "revised_start_date": dt.date(2024, 1, 1),
             "revised_comp_date": dt.date(2024, 1, 11)},
            {"job": "24-04-10001", "dbid": "X", "is_active": True},
            {"job": "24-02-10003", "dbid": "X", "is_active": False}]
    versions = spark.createDataFrame(
        [[row.get(name) for name in schema.names] for row in rows], schema)
    detail = spark.createDataFrame([(1, "24-02-10001", "Closed"), (2, "24-02-10001", "Pending Sales"),
                                    (3, "24-02-10003", "Closed")],
                                   "job_id long, job_number string, status string")
    external = spark.createDataFrame([(1, "Insurer", None), (1, None, "Administrator")],
                                     "job_id long, insurer_name string, administrator_name string")
    summary = spark.createDataFrame([(2, Decimal(70)), (2, Decimal(90))],
                                    "job_id long, total_estimates decimal(18,2)")
    day = dt.datetime(2024, 2, 1)
    milestones = spark.createDataFrame([
        (1, "Date Paid", day), (1, "Date Paid", day + dt.timedelta(3)), (1, "Date Received", day)],
        "job_id long, date_name string, value timestamp_ntz")
    got = {(x["job"], x["field_job_id"], x["field_status"], x["total_contract"],
            x["production_cycle"], x["rebuild_conversion"], x["insurer_name"],
            x["administrator_name"], x["total_estimates"], x["date_paid"])
           for x in j.job_data(versions, detail, external, summary, milestones).collect()}
    first = ("24-02-10001",)
    assert got == {
        (*first, 1, "Closed", 105, 10, "Converted", "Insurer", "Administrator", None,
         day + dt.timedelta(3)),
        (*first, 2, "Pending Sales", 105, 10, "Converted", None, None, 90, None),
        ("24-04-10001", None, None, None, None, "Converted", None, None, None, None)}
