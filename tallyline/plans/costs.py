"""Job-cost ledger: current transactions, billing and override step functions, cost totals.

The job-cost feed is the largest input.  Every job here starts from
:func:`job_cost_transactions` (live rows with a real cost code, one copy per
``row_id``), so filters and column pruning reach the Parquet scan once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import division_of, month_start, natural_account_of
from tallyline.operators.snapshots import drop_repeats, live_rows
from tallyline.operators.sequence import day_intervals, kept_span, ordered_scan
from tallyline.sources.sinks import publish
from tallyline.sources.tables import read_table

COST_TYPES = ("AP cost", "JC cost", "PR cost")

TRANSACTION_COLUMNS = (
    "row_id", "dbid", "job", "cost_code", "transaction_type", "transaction_date",
    "accounting_date", "amount", "batch", "invoice", "date_stamp", "time_stamp",
    "operator_stamp",
)


def job_cost_transactions(cost_entries: DataFrame,
                          types: Sequence[str] | None = None) -> DataFrame:
    """Live job-cost rows with a real cost code, posting account chosen and split.

    The posting account is the credit account, else the debit account; its
    first 5 characters are the division and its last 7 the natural account.
    With ``types`` only those transaction types are kept; the test runs before
    the repeated row ids are dropped (copies of a row id are identical), so it
    reaches the Parquet scan and the de-duplication reads only those rows.  Entries dealt by
    a column ``span`` keep it and stay where they are, since copies share it.
    """
    live = live_rows(cost_entries).filter(
        F.col("cost_code").isNotNull() & ~F.col("cost_code").endswith("-000"))
    if types is not None:
        live = live.filter(F.col("transaction_type").isin(*types))
    full = F.coalesce(F.col("credit_account"), F.col("debit_account"))
    return (drop_repeats(live, "row_id", kept_span(live))
            .select(*TRANSACTION_COLUMNS, *kept_span(live), full.alias("full_account"))
            .withColumn("division", division_of("full_account"))
            .withColumn("account", natural_account_of("full_account")))


def run_job_cost_transactions(spark: SparkSession, root: str) -> DataFrame:
    return job_cost_transactions(read_table(spark, root, "cost_entries"))


def publish_job_cost_transactions(spark: SparkSession, root: str, out: str) -> str:
    """Write the current job-cost table partitioned by company, replacing the last one."""
    return publish(run_job_cost_transactions(spark, root), out, partition_by=["dbid"])


_LIVE_COST_SQL = """
SELECT DISTINCT ON (row_id) * FROM cost_entries
WHERE is_deleted = false AND cost_code IS NOT NULL AND cost_code NOT LIKE '%-000'
"""

JOB_COST_TRANSACTIONS_SQL = f"""
WITH live AS ({_LIVE_COST_SQL})
SELECT row_id, dbid, job, cost_code, transaction_type, transaction_date, accounting_date,
       amount, batch, invoice, date_stamp, time_stamp, operator_stamp,
       coalesce(credit_account, debit_account) AS full_account,
       left(coalesce(credit_account, debit_account), 5) AS division,
       right(coalesce(credit_account, debit_account), 7) AS account
FROM live
"""


def work_billed(txns: DataFrame) -> DataFrame:
    """Job-to-date work billed per job as a step function.

    Partitioned by job number alone (company ignored); rows fully tied on
    (accounting date, date stamp, time stamp) share one running total.  Each
    row is valid from its accounting date until one minute before the next
    row's.  Totals and intervals are computed per job and month with carried
    offsets, so a job with a very large share of rows is still spread over
    many tasks.
    """
    billed = txns.filter(F.col("transaction_type") == "Work billed").select(
        "row_id", "job", "accounting_date", "date_stamp", "time_stamp", "amount", *kept_span(txns))
    peers = ("accounting_date", "date_stamp", "time_stamp")
    scanned = ordered_scan(billed, ["job"], "accounting_date", [*peers, "row_id"],
                           peer_sums=[("work_billed_to_date", F.col("amount"))], peer_by=peers,
                           intervals=("valid_from", "valid_to", 1))
    return scanned.select("row_id", "job", "accounting_date", "date_stamp", "time_stamp", "amount",
                          F.col("work_billed_to_date").cast("decimal(28,2)")
                          .alias("work_billed_to_date"), "valid_from", "valid_to",
                          *kept_span(txns))


def run_work_billed(spark: SparkSession, root: str) -> DataFrame:
    return work_billed(job_cost_transactions(read_table(spark, root, "cost_entries"),
                                             ["Work billed"]))


WORK_BILLED_SQL = f"""
WITH live AS ({_LIVE_COST_SQL}),
b AS (SELECT row_id, job, accounting_date, date_stamp, time_stamp, amount FROM live
      WHERE transaction_type = 'Work billed')
SELECT row_id, job, accounting_date, date_stamp, time_stamp, amount,
  CAST(sum(amount) OVER (PARTITION BY job ORDER BY accounting_date ASC NULLS LAST,
       date_stamp ASC NULLS LAST, time_stamp ASC NULLS LAST
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS work_billed_to_date,
  CAST(accounting_date AS TIMESTAMP) AS valid_from,
  CASE WHEN lead(1) OVER w IS NULL THEN TIMESTAMP '9999-12-31 23:59:59'
       ELSE lead(CAST(accounting_date AS TIMESTAMP)) OVER w - INTERVAL 1 MINUTE END AS valid_to
FROM b
WINDOW w AS (PARTITION BY job ORDER BY accounting_date ASC NULLS LAST, date_stamp ASC NULLS LAST,
             time_stamp ASC NULLS LAST, row_id ASC NULLS LAST)
"""


def percent_overrides(txns: DataFrame) -> DataFrame:
    """Manual percent-complete overrides per job as validity intervals on transaction date."""
    rows = txns.filter(F.col("transaction_type") == "Percent complete").select(
        "row_id", "job", "transaction_date", "date_stamp", "time_stamp",
        F.col("amount").alias("override"), *kept_span(txns))
    order = ("transaction_date", "date_stamp", "time_stamp", "row_id")
    return day_intervals(rows, ["job"], "transaction_date", order).select(
        "row_id", "job", "transaction_date", "time_stamp", "override", "valid_from", "valid_to",
        *kept_span(txns))


def run_percent_overrides(spark: SparkSession, root: str) -> DataFrame:
    return percent_overrides(job_cost_transactions(read_table(spark, root, "cost_entries"),
                                                   ["Percent complete"]))


PERCENT_OVERRIDES_SQL = f"""
WITH live AS ({_LIVE_COST_SQL}),
p AS (SELECT * FROM live WHERE transaction_type = 'Percent complete')
SELECT row_id, job, transaction_date, time_stamp, amount AS override,
  CAST(transaction_date AS TIMESTAMP) AS valid_from,
  CASE WHEN lead(1) OVER w IS NULL THEN TIMESTAMP '9999-12-31 23:59:59'
       ELSE lead(CAST(transaction_date AS TIMESTAMP)) OVER w - INTERVAL 1 MINUTE END AS valid_to
FROM p
WINDOW w AS (PARTITION BY job ORDER BY transaction_date ASC NULLS LAST, date_stamp ASC NULLS LAST,
             time_stamp ASC NULLS LAST, row_id ASC NULLS LAST)
"""


def daily_job_cost(txns: DataFrame) -> DataFrame:
    """Cost rows summed per company, job and accounting date (map-side combined)."""
    return (txns.filter(F.col("transaction_type").isin(*COST_TYPES)
                        & F.col("accounting_date").isNotNull())
            .groupBy("dbid", "job", "accounting_date")
            .agg(F.sum("amount").alias("daily_cost"), F.count(F.lit(1)).alias("entries")))


def job_cost_to_date(txns: DataFrame) -> DataFrame:
    """Daily and cumulative cost per company and job.

    Rows are first reduced to one per day with a partial aggregation, so the
    running total's window sorts days, not transactions: a job holding a large
    share of all rows still contributes at most one row per calendar day.
    """
    daily = daily_job_cost(txns)
    w = (Window.partitionBy("dbid", "job").orderBy("accounting_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("dbid", "job", "accounting_date", "daily_cost",
                        F.sum("daily_cost").over(w).cast("decimal(28,2)").alias("cost_to_date"),
                        "entries")


def run_job_cost_to_date(spark: SparkSession, root: str) -> DataFrame:
    return job_cost_to_date(job_cost_transactions(read_table(spark, root, "cost_entries"),
                                                  COST_TYPES))


JOB_COST_TO_DATE_SQL = f"""
WITH live AS ({_LIVE_COST_SQL}),
d AS (SELECT dbid, job, accounting_date, sum(amount) AS daily_cost, count(*) AS entries
      FROM live WHERE transaction_type IN ('AP cost', 'JC cost', 'PR cost')
        AND accounting_date IS NOT NULL
      GROUP BY dbid, job, accounting_date)
SELECT dbid, job, accounting_date, CAST(daily_cost AS DECIMAL(28,2)) AS daily_cost,
  CAST(sum(daily_cost) OVER (PARTITION BY dbid, job ORDER BY accounting_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cost_to_date,
  entries
FROM d
"""


def monthly_job_cost_by_type(txns: DataFrame) -> DataFrame:
    """Monthly job cost per company and job with one column per cost type."""
    rows = txns.filter(F.col("transaction_type").isin(*COST_TYPES)
                       & F.col("accounting_date").isNotNull())
    return (rows.groupBy("dbid", "job", month_start("accounting_date").alias("month"))
            .agg(*[F.sum(F.when(F.col("transaction_type") == t, F.col("amount"))).alias(
                       t.split()[0].lower() + "_cost") for t in COST_TYPES],
                 F.sum("amount").alias("total_cost")))


def run_monthly_job_cost_by_type(spark: SparkSession, root: str) -> DataFrame:
    return monthly_job_cost_by_type(job_cost_transactions(read_table(spark, root, "cost_entries"),
                                                          COST_TYPES))


MONTHLY_JOB_COST_BY_TYPE_SQL = f"""
WITH live AS ({_LIVE_COST_SQL})
SELECT dbid, job, CAST(date_trunc('month', accounting_date) AS DATE) AS month,
  CAST(sum(amount) FILTER (WHERE transaction_type = 'AP cost') AS DECIMAL(28,2)) AS ap_cost,
  CAST(sum(amount) FILTER (WHERE transaction_type = 'JC cost') AS DECIMAL(28,2)) AS jc_cost,
  CAST(sum(amount) FILTER (WHERE transaction_type = 'PR cost') AS DECIMAL(28,2)) AS pr_cost,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_cost
FROM live WHERE transaction_type IN ('AP cost', 'JC cost', 'PR cost')
  AND accounting_date IS NOT NULL
GROUP BY ALL
"""
