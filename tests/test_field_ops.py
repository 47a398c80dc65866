import datetime as dt

import pytest

from tallyline.plans import field_ops as f
from tallyline.testing import difference

CASES = [
    (f.run_invoice_headers, f.INVOICE_HEADERS_SQL),
    (f.run_invoice_lines, f.INVOICE_LINES_SQL),
    (f.run_payment_lines, f.PAYMENT_LINES_SQL),
    (f.run_job_costing, f.JOB_COSTING_SQL),
    (f.run_accounting_summary, f.ACCOUNTING_SUMMARY_SQL),
    (f.run_job_detail, f.JOB_DETAIL_SQL),
    (f.run_job_customer, f.JOB_CUSTOMER_SQL),
    (f.run_job_id_lookup, f.JOB_ID_LOOKUP_SQL),
    (f.run_job_dates, f.JOB_DATES_SQL),
    (f.run_internal_participants, f.INTERNAL_PARTICIPANTS_SQL),
    (f.run_crm_internal_participants, f.CRM_INTERNAL_PARTICIPANTS_SQL),
    (f.run_external_participants, f.EXTERNAL_PARTICIPANTS_SQL),
    (f.run_crm_external_participants, f.CRM_EXTERNAL_PARTICIPANTS_SQL),
    (f.run_crm_jobs, f.CRM_JOBS_SQL),
    (f.run_participants_pivot, f.PARTICIPANTS_PIVOT_SQL),
    (f.run_milestone_pivot, f.MILESTONE_PIVOT_SQL),
    (f.run_milestone_cycle_times, f.MILESTONE_CYCLE_TIMES_SQL),
    (f.run_open_leads, f.OPEN_LEADS_SQL),
    (f.run_staff_name_comparison, f.STAFF_NAME_COMPARISON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert difference(query(spark, root), root, sql) is None


def test_job_funnel_rules(spark):
    import datetime as dt
    from decimal import Decimal

    t = dt.datetime(2024, 1, 1)
    detail = spark.createDataFrame(
        [(1, "24-02-11001", "Work in Progress", None, "02"),
         (2, "24-02-11002", "Closed", "Internal Error", "02"),
         (3, "24-02-11003", "Closed", "Lost to Competitor", "02"),
         (4, "-PAS-11004", "Work in Progress", None, "02"),
         (5, "24-02-11005", "Lead", None, "02"),
         (6, "24-04-11006", "Pending Sales", None, "04"),
         (7, "24-02-11007", "Closed", None, "02")],
        "job_id long, job_number string, status string, reason_for_closing string, "
        "job_type string").selectExpr(
        "job_id", "job_number", "'x' AS job_name", "job_type", "'d' AS division", "status",
        "reason_for_closing", f"TIMESTAMP_NTZ'{t}' AS date_added",
        f"TIMESTAMP_NTZ'{t}' AS last_update", "CAST(NULL AS BIGINT) AS associated_job_id")
    conversion = spark.createDataFrame(
        [(5, 6, "24-04-11006", "04", True)],
        "initial_job_id long, associated_job_id long, associated_job_number string, "
        "associated_job_type string, rebuild_conversion boolean")
    summary = spark.createDataFrame([(7, Decimal(0)), (3, Decimal(10))],
                                    "job_id long, total_job_cost decimal(18,2)")
    out = {r["job_id"]: r for r in f.job_funnel(detail, conversion, summary).collect()}
    assert [out[i]["potential_conversion"] for i in range(1, 8)] == [
        True, False, True, False, True, False, True]
    assert [out[i]["funnel_status"] for i in range(1, 8)] == [
        "WIP", "Closed", "Closed", "WIP", "WIP", "Unstarted", "Unsold"]
    assert out[4]["numeric_job_number"] is False and out[1]["numeric_job_number"] is True


def test_conversions_pair_won_jobs_only(spark):
    detail = spark.createDataFrame([
        (1, "24-02-10001", "02", "Work in Progress", None, 2),  # won emergency with a won rebuild
        (2, "24-04-10001", "04", "Closed", "Completed – Paid in Full ", None),
        (3, "24-02-10003", "02", "Closed", "Completed – Paid in Full", 2),  # never majority complete
        (4, "24-02-10004", "02", "Closed", "Internal Error", 2),
        (5, "24-06-10005", "06", "Invoice Pending", None, 2),
        (6, "24-02-10006", "02", "Pre-Production", None, 5),
        (7, "24-02-10007", "02", "Pre-Production", None, 4),  # its partner was lost
        (8, "24-02-10008", "02", "Pending Sales", None, 2)],
        "job_id long, job_number string, job_type string, status string, "
        "reason_for_closing string, associated_job_id long").selectExpr("*", "'n' AS job_name")
    done = dt.datetime(2024, 1, 1)
    pivot = spark.createDataFrame([(k, None if k == 3 else done) for k in range(1, 9)],
                                  "job_id long, majority_complete timestamp_ntz")
    got = {(x["initial_job_id"], x["associated_job_id"], x["potential_conversion"],
            x["rebuild_conversion"]) for x in f.job_conversion(detail, pivot).collect()}
    assert got == {(1, 2, True, True), (5, 2, False, False), (6, 5, True, False)}
