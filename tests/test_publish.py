"""Published tables replace what they owned instead of appending."""

import datetime as dt
import os

from tallyline.plans import costs, field_ops, jobs, ledger, payroll
from tallyline.testing import normalise


def test_job_cost_table_is_partitioned_by_company_and_replaced(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "jct")
    costs.publish_job_cost_transactions(spark, root, out)
    costs.publish_job_cost_transactions(spark, root, out)
    assert sorted(p for p in os.listdir(out) if p.startswith("dbid=")) == [
        "dbid=HARBOR", "dbid=METRO", "dbid=UPLAND"]
    back = spark.read.parquet(out)
    want = costs.run_job_cost_transactions(spark, root)
    assert normalise(back.select(*want.columns).collect()) == normalise(want.collect())


def test_weekly_snapshot_rerun_replaces_its_week(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "weekly")
    jobs.publish_job_week_over_week(spark, root, out, dt.date(2026, 6, 30))
    jobs.publish_job_week_over_week(spark, root, out, dt.date(2026, 6, 30))
    jobs.publish_job_week_over_week(spark, root, out, dt.date(2026, 7, 7))
    back = spark.read.parquet(out)
    one_week = jobs.run_job_week_over_week(spark, root, dt.date(2026, 6, 30)).count()
    assert back.filter("as_of = DATE'2026-06-30'").count() == one_week
    assert back.select("as_of").distinct().count() == 2


def test_other_exports_write_and_replace(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for name, publish, run in [
        ("master", jobs.publish_active_job_master, jobs.run_active_job_master),
        ("lean", jobs.publish_job_data_lean, jobs.run_job_data_lean),
        ("crm", field_ops.publish_crm_jobs, field_ops.run_crm_jobs),
        ("detail", field_ops.publish_job_detail, field_ops.run_job_detail),
        ("payroll", payroll.publish_payroll_costing, payroll.run_payroll_costing),
        ("recon", ledger.publish_ledger_reconciliation, ledger.run_ledger_reconciliation),
        ("balances", ledger.publish_period_balances, ledger.run_period_balances),
    ]:
        out = os.path.join(scratch, name)
        publish(spark, root, out)
        publish(spark, root, out)
        assert spark.read.parquet(out).count() == run(spark, root).count(), name
