"""Feeds over records of several kinds against the SQL that states them."""

import pytest

from tallyline.plans import feeds, payroll, subsidiary
from tallyline.testing import difference

CASES = {
    "cost_codes": (feeds.run_cost_codes, feeds.COST_CODES_SQL),
    "procurement_cost_codes": (feeds.run_procurement_cost_codes, feeds.PROCUREMENT_COST_CODES_SQL),
    "project_feed": (feeds.run_project_feed, feeds.PROJECT_FEED_SQL),
    "collections": (feeds.run_collections, feeds.COLLECTIONS_SQL),
    "cash_register": (feeds.run_cash_register, feeds.CASH_REGISTER_SQL),
    "project_ledger_totals": (feeds.run_project_ledger_totals, feeds.PROJECT_LEDGER_TOTALS_SQL),
    "headcount": (feeds.run_headcount, feeds.HEADCOUNT_SQL),
    "aging_report": (feeds.run_aging_report, feeds.AGING_REPORT_SQL),
    "wip_report": (feeds.run_wip_report, feeds.WIP_REPORT_SQL),
    "crm_companies": (feeds.run_crm_companies, feeds.CRM_COMPANIES_SQL),
    "crm_individuals": (feeds.run_crm_individuals, feeds.CRM_INDIVIDUALS_SQL),
    "crm_locations": (feeds.run_crm_locations, feeds.CRM_LOCATIONS_SQL),
    "all_jobs": (subsidiary.run_all_jobs, subsidiary.ALL_JOBS_SQL),
    "subsidiary_job_data": (subsidiary.run_subsidiary_job_data, subsidiary.SUBSIDIARY_JOB_DATA_SQL),
    "unified_invoices": (subsidiary.run_unified_invoices, subsidiary.UNIFIED_INVOICES_SQL),
    "expense_allocations": (feeds.run_expense_allocations, feeds.EXPENSE_ALLOCATIONS_SQL),
    "payroll_cost_reconciliation": (payroll.run_payroll_cost_reconciliation,
        payroll.PAYROLL_COST_RECONCILIATION_SQL),
    "crm_contacts": (feeds.run_crm_contacts, feeds.CRM_CONTACTS_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_feed_matches_sql(spark, root, name):
    run, sql = CASES[name]
    assert difference(run(spark, root), root, sql) is None


def test_user_sees_granted_locations_once(spark, root):
    lines = spark.createDataFrame(
        [(("a@mail.example", "100"),), (("a@mail.example", "100"),), (("a@mail.example", None),),
         (("b@mail.example", "200"),)], "access struct<email: string, location: string>")
    files = feeds.read_table(spark, root, "payroll_files")
    got = feeds.entitled_payroll(files, lines, "a@mail.example")
    want = payroll.payroll_costing(files).where("location = '100'")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert feeds.entitled_payroll(files, lines, "A@mail.example").count() == 0
