"""Streaming totals, keyed merges and incremental refreshes against full batch runs."""

import os
import shutil

from pyspark.sql import functions as F

from tallyline.plans import costs, ledger, revenue
from tallyline.sources.tables import read_table
from tallyline.streaming import incremental, job_cost_stream, merge_jobs
from tallyline.testing import difference, normalise


def _drop_files(spark, df, folder, parts):
    """Write ``df`` as one Parquet file per synced_at range (oldest first)."""
    lo, hi = df.agg(F.min("synced_at"), F.max("synced_at")).first()
    step = (hi - lo) / parts
    paths = []
    for i in range(parts):
        low = F.lit(lo + i * step).cast("timestamp_ntz")
        cond = (F.col("synced_at") >= low) if i else F.lit(True)
        if i < parts - 1:
            cond = cond & (F.col("synced_at") < F.lit(lo + (i + 1) * step).cast("timestamp_ntz"))
        path = os.path.join(folder, f"part-{i}")
        df.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, src, dest, name):
    """Copy one dropped Parquet file into the watched folder under a new name."""
    part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(src, part), os.path.join(dest, f"{name}.parquet"))


def test_stream_totals_survive_restart_and_repeats(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    feed = read_table(spark, root, "cost_entries")
    drops = _drop_files(spark, feed, os.path.join(scratch, "drops"), 3)
    watched = os.path.join(scratch, "watched")
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    os.makedirs(watched)
    # first run sees two files, one micro-batch each
    _move_in(spark, drops[0], watched, "a")
    _move_in(spark, drops[1], watched, "b")
    job_cost_stream.run_totals_stream(spark, watched, out, ckpt, file_glob="*.parquet",
                                      files_per_batch=1)
    # a restart picks up the last file and a re-delivered copy of the first
    _move_in(spark, drops[2], watched, "c")
    _move_in(spark, drops[0], watched, "d")
    job_cost_stream.run_totals_stream(spark, watched, out, ckpt, file_glob="*.parquet",
                                      files_per_batch=1)
    got = job_cost_stream.current_totals(spark, out)
    assert difference(got, root, job_cost_stream.JOB_COST_TOTALS_SQL) is None


def test_stream_totals_with_bounded_repeat_window(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    job_cost_stream.run_totals_stream(spark, root, out, ckpt, file_glob="cost_entries.parquet",
                                      repeat_window="3650 days")
    got = job_cost_stream.current_totals(spark, out)
    assert difference(got, root, job_cost_stream.JOB_COST_TOTALS_SQL) is None


def test_stream_totals_match_batch_on_sample(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = job_cost_stream.run_stream_job_cost_totals(spark, root)
    assert difference(got, root, job_cost_stream.JOB_COST_TOTALS_SQL) is None


def test_merge_ignores_batch_order_and_repeats(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    feed = read_table(spark, root, "job_versions")
    batches = merge_jobs.arrival_batches(feed, 3)
    forward, backward = os.path.join(scratch, "fwd"), os.path.join(scratch, "bwd")
    for v, b in enumerate(batches):
        merge_jobs.merge_batch(spark, forward, b, v)
    order = [batches[2], batches[0], batches[0], batches[1], batches[2]]
    for v, b in enumerate(order):
        merge_jobs.merge_batch(spark, backward, b, v)
    a = merge_jobs.current_jobs(merge_jobs.read_state(spark, forward))
    b = merge_jobs.current_jobs(merge_jobs.read_state(spark, backward))
    assert normalise(a.collect()) == normalise(b.collect())
    assert difference(a, root, merge_jobs.CURRENT_JOBS_SQL) is None


def test_merge_rerun_of_a_version_is_safe(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    feed = read_table(spark, root, "job_versions")
    table = os.path.join(scratch, "state")
    batches = merge_jobs.arrival_batches(feed, 2)
    merge_jobs.merge_batch(spark, table, batches[0], 0)
    merge_jobs.merge_batch(spark, table, batches[1], 1)
    merge_jobs.merge_batch(spark, table, batches[1], 1)
    got = merge_jobs.current_jobs(merge_jobs.read_state(spark, table))
    assert difference(got, root, merge_jobs.CURRENT_JOBS_SQL) is None


def test_incremental_ledger_reconciliation_matches_full_run(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = incremental.run_incremental_ledger_reconciliation(spark, root)
    assert difference(got, root, ledger.LEDGER_RECONCILIATION_SQL) is None


def test_incremental_revenue_matches_full_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = incremental.run_incremental_revenue_refresh(spark, root)
    want = revenue.run_revenue_recognition(spark, root)
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_ledger_refresh_notices_removed_moved_and_late_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    ce, le = read_table(spark, root, "cost_entries"), read_table(spark, root, "ledger_entries")
    table = os.path.join(scratch, "recon")
    month = F.date_format("accounting_date", "yyyy-MM")
    months = [r[0] for r in le.where("accounting_date is not null").groupBy(month).count()
              .orderBy(F.desc("count")).limit(2).collect()]
    oldest = le.agg(F.min("synced_at")).first()[0]
    late = F.col("synced_at") == F.lit(oldest).cast("timestamp_ntz")

    def check(cost, ledger_rows):
        incremental.refresh_ledger_reconciliation(spark, cost, ledger_rows, table)
        got = incremental.read_ledger_reconciliation(spark, table)
        want = ledger.ledger_reconciliation(costs.job_cost_transactions(cost),
                                            ledger.job_gl_metrics(ledger_rows))
        assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())

    check(ce, le.where(~late))
    check(ce, le)  # the late row carries the oldest time stamp of all
    check(ce, le)  # nothing changed
    emptied = F.coalesce(month == months[0], F.lit(False))
    moved = le.withColumn("accounting_date", F.when(
        month == months[1], F.add_months("accounting_date", 240).cast(
            le.schema["accounting_date"].dataType)).otherwise(F.col("accounting_date")))
    check(ce.where(~emptied), moved.where(~emptied))


def test_revenue_refresh_notices_removed_and_late_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    tables = {t: read_table(spark, root, t) for t in revenue.REVENUE_TABLES}
    table = os.path.join(scratch, "revenue")
    jobs = [r[0] for r in tables["cost_entries"].where("job is not null").groupBy("job").count()
            .orderBy(F.desc("count"), "job").limit(2).collect()]

    def without(job):
        return {t: df.where(F.coalesce(F.col("job") != job, F.lit(True)))
                if "job" in df.columns else df for t, df in tables.items()}

    incremental.refresh_revenue(spark, without(jobs[0]), table, jobs_each=5)
    changed = without(jobs[1])
    incremental.refresh_revenue(spark, changed, table)
    got = incremental.read_revenue(spark, table)
    want = revenue.RevenueInputs(*[changed[t] for t in (
        "cost_entries", "payable_headers", "payable_lines", "job_versions", "rate_cards")]
    ).revenue_recognition(revenue.DEFAULT_AS_OF)
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())
    assert got.where(F.col("job") == jobs[0]).count() > 0
