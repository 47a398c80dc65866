"""Restartable incremental refreshes of derived tables.

A stored table is made of slices: accounting months of the ledger
reconciliation, jobs of the revenue table.  Beside its rows each slice keeps one
mark, a digest of the input rows that it was built from.  A refresh compares
the marks with the inputs as they are now and recomputes the slices that
differ, so it notices late rows, removed rows and rows that moved to another
slice, whatever their time stamps say.  A slice that lost all its rows keeps its
mark alone.  Rows and marks are replaced together, partition by partition: a
refresh that stops half way is simply run again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import ntz
from tallyline.plans.costs import job_cost_transactions
from tallyline.plans.ledger import job_gl_metrics, ledger_reconciliation
from tallyline.plans.revenue import DEFAULT_AS_OF, REVENUE_TABLES, RevenueInputs
from tallyline.sources.staging import stage
from tallyline.sources.tables import read_table
from tallyline.streaming.storage import work_folder


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    """The table with its marks, or None before its first build."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _digest(hashes: Column) -> Column:
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"),
                       F.sum(hashes.cast("decimal(20,0)")).cast("string"))


def _marks(inputs: list[DataFrame], key: Column, settings: str = "") -> DataFrame:
    """``slice`` and ``mark``: a digest of all input rows of each slice and of the settings."""
    hashes = None
    for number, rows in enumerate(inputs):
        part = rows.select(key.alias("slice"),
                           F.xxhash64(F.lit(number), *[F.col(c) for c in rows.columns]).alias("hash"))
        hashes = part if hashes is None else hashes.unionByName(part)
    return (hashes.where("slice is not null").groupBy("slice")
            .agg(F.concat_ws(":", F.lit(settings), _digest(F.col("hash"))).alias("mark")))


def _changed(marks: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The slices to recompute with their new marks; the mark of a slice without input is empty."""
    if stored is None:
        return stage(marks, "changed")
    built = stored.where("mark is not null").select("slice", F.col("mark").alias("built"))
    now = F.coalesce("mark", F.lit(""))
    return stage(marks.join(built, "slice", "full").where(~now.eqNullSafe(F.col("built")))
                 .select("slice", now.alias("mark")), "changed")


def _replace_parts(rows: DataFrame, table: str, part: str, files_each: int) -> None:
    """Replace the partitions that ``rows`` holds, each written as at most ``files_each`` files."""
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(files_each))
    (rows.repartition(F.col(part), spread).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(table))


# ---------------------------------------------------------------- ledger reconciliation

def _period(date: Column) -> Column:
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(-1))


def refresh_ledger_reconciliation(spark: SparkSession, cost_entries: DataFrame,
                                  ledger_entries: DataFrame, table: str) -> None:
    """Build the reconciliation in ``table``, or recompute the months whose postings changed.

    The changed months are a set bounded by the calendar, joined by broadcast.
    """
    period = _period(F.col("accounting_date"))
    changed = _changed(_marks([cost_entries, ledger_entries], period), _stored(spark, table))
    months = F.broadcast(changed.select("slice"))

    def limit(df: DataFrame) -> DataFrame:
        return df.join(months, period == F.col("slice"), "left_semi")

    recon = ledger_reconciliation(job_cost_transactions(limit(cost_entries)),
                                  job_gl_metrics(limit(ledger_entries)))
    month = F.coalesce(F.col("year_jc") * 100 + F.col("month_jc"),
                       F.col("year_gl") * 100 + F.col("month_gl"), F.lit(-1))
    _replace_parts(recon.withColumn("slice", month)
                   .unionByName(changed, allowMissingColumns=True), table, "slice", files_each=8)


def read_ledger_reconciliation(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).where("mark is null").drop("slice", "mark")


def _midpoint(df: DataFrame) -> dt.datetime:
    """The middle of the time in which the rows arrived; any time does for an empty table."""
    lo, hi = df.agg(F.min("synced_at"), F.max("synced_at")).first()
    return lo + (hi - lo) / 2 if lo else dt.datetime(2000, 1, 1)


def run_incremental_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Build the reconciliation from rows synced up to the middle of the feed, then refresh it.

    The result equals a full rebuild over the whole tables.
    """
    table = os.path.join(work_folder(spark, "ledger-reconciliation"), "table")
    ce, le = read_table(spark, root, "cost_entries"), read_table(spark, root, "ledger_entries")
    cut = ntz(_midpoint(ce))
    refresh_ledger_reconciliation(spark, ce.filter(F.col("synced_at") <= cut),
                                  le.filter(F.col("synced_at") <= cut), table)
    refresh_ledger_reconciliation(spark, ce, le, table)
    if _stored(spark, table) is None:  # no posting has landed yet
        return ledger_reconciliation(job_cost_transactions(ce), job_gl_metrics(le))
    return read_ledger_reconciliation(spark, table)


# ---------------------------------------------------------------- revenue recognition

def refresh_revenue(spark: SparkSession, tables: dict[str, DataFrame], table: str,
                    as_of: dt.date = DEFAULT_AS_OF, jobs_each: int = 1000) -> None:
    """Build the revenue rows in ``table``, or recompute the jobs whose inputs changed.

    A vendor-invoice header belongs to the jobs of its distribution lines.
    Another ``as_of`` or another rate card changes every job.  The first build
    deals the jobs to partitions of about ``jobs_each``; a refresh copies the
    unchanged jobs of the partitions that it replaces.
    """
    ce, ph, pl, jv, cards = (tables[t] for t in (
        "cost_entries", "payable_headers", "payable_lines", "job_versions", "rate_cards"))
    headers_by_job = ph.join(pl.select("invoiceid", "job").distinct(), "invoiceid")
    rates = cards.agg(_digest(F.xxhash64(*[F.col(c) for c in cards.columns]))).first()[0]
    stored = _stored(spark, table)
    changed = _changed(_marks([ce, headers_by_job, pl, jv], F.col("job"), f"{as_of}:{rates}"),
                       stored)
    parts = (changed.count() // jobs_each + 1 if stored is None
             else stored.agg(F.max("parts")).first()[0])
    part = F.pmod(F.xxhash64("slice"), F.lit(parts)).cast("int")
    changed = changed.withColumn("part", part).withColumn("parts", F.lit(parts))
    jobs = changed.select("slice")

    def limit(df: DataFrame) -> DataFrame:
        return df.join(jobs, F.col("job") == F.col("slice"), "left_semi")

    lines = limit(pl)
    headers = ph.join(lines.select("invoiceid").distinct(), "invoiceid", "left_semi")
    inputs = RevenueInputs(limit(ce), headers, lines, limit(jv), cards)
    rows = (inputs.revenue_recognition(as_of).withColumn("slice", F.col("job"))
            .withColumn("part", part).unionByName(changed, allowMissingColumns=True))
    if stored is not None:
        kept = (stored.join(changed.select("part").distinct(), "part", "left_semi")
                .join(jobs, "slice", "left_anti"))
        rows = rows.unionByName(stage(kept, "kept"))
    _replace_parts(rows, table, "part", files_each=1)


def read_revenue(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).where("mark is null").drop("slice", "mark", "part", "parts")


def run_incremental_revenue_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build revenue from rows synced up to the middle of the job-cost feed, then refresh.

    Jobs untouched since the first build keep their rows; touched jobs are
    recomputed, so the result matches a full rerun.
    """
    table = os.path.join(work_folder(spark, "revenue"), "table")
    full = {t: read_table(spark, root, t) for t in REVENUE_TABLES}
    cut = ntz(_midpoint(full["cost_entries"]))
    early = {t: (df.filter(F.col("synced_at") <= cut) if "synced_at" in df.columns else df)
             for t, df in full.items()}
    refresh_revenue(spark, early, table)
    refresh_revenue(spark, full, table)
    if _stored(spark, table) is None:  # nothing has landed yet
        return RevenueInputs(*full.values()).revenue_recognition()
    return read_revenue(spark, table)
