"""Reports over both accounting systems: the main one and the subsidiary's."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import size_band
from tallyline.plans import costs, field_ops, jobs, receivables
from tallyline.plans.feeds import kind_rows
from tallyline.sources.sinks import publish
from tallyline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 6, 30)
# The subsidiary's company code.
SUBSIDIARY = "VALLEY"
COST_TYPES = ("AP cost", "JC cost", "PR cost")
BILLED_TYPE = "Work billed"


def subsidiary_job_data(records: DataFrame, detail: DataFrame, summary: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Jobs of the subsidiary in the job report's terms, one row per job and estimate.

    A job is a customer with a parent.  Invoices up to ``as_of`` are found by
    the job's full name, cost and margin by its number in the field system.
    """
    own = kind_rows(records, "customer", "record_id").where(F.col("parent_id").isNotNull())
    estimates = kind_rows(records, "estimate", F.col("record_id").alias("estimate_id")).select(
        "estimate_id", F.col("customer_id").alias("estimate_of"),
        F.col("total_amount").alias("total_contract"))
    in_month = F.col("invoice_date") >= F.lit(as_of.replace(day=1))
    billed = (kind_rows(records, "invoice").where(F.col("invoice_date") <= F.lit(as_of))
              .groupBy(F.col("customer_name").alias("billed_to")).agg(
                  F.sum("subtotal").alias("jtd_billed"),
                  F.coalesce(F.sum(F.when(in_month, F.col("subtotal"))), F.lit(0))
                  .cast("decimal(28,2)").alias("mtd_billed"),
                  (-F.sum("applied_amount")).alias("jtd_payments")))
    # Of snapshots with the same time the one with the greatest cost counts.
    cost = detail.join(summary, "job_id").groupBy(F.col("job_number").alias("cost_of")).agg(
        F.max(F.struct("total_job_cost", "gross_profit")).alias("latest")).select(
        "cost_of", F.col("latest.total_job_cost").alias("jtd_cost"),
        F.col("latest.gross_profit").alias("margin"))
    state = F.col("job_status")
    status = (F.when(state == "NotAwarded", "Void").when(state == "Pending", "Unstarted")
              .when(state == "InProgress", "In progress").when(state == "Closed", "Closed"))
    report_status = (F.when(state == "Pending", "Unstarted").when(state == "Closed", "Closed")
                     .when(state.isNull() | state.isin("InProgress", "0"), "WIP")
                     .otherwise("Complete"))
    budget = F.col("total_contract").cast("double") * (1 - F.col("margin"))
    return (own.join(estimates, F.col("record_id") == F.col("estimate_of"), "left")
            .join(billed, F.col("full_name") == F.col("billed_to"), "left")
            .join(cost, F.col("name") == F.col("cost_of"), "left")
            .select(F.col("record_id").alias("customer_id"), "estimate_id",
                    F.col("name").alias("job"), "full_name", "parent_name",
                    status.alias("status"), report_status.alias("report_status"),
                    "total_contract", "jtd_billed", "mtd_billed", "jtd_payments", "jtd_cost",
                    F.when(budget != 0, F.col("jtd_cost").cast("double") / budget)
                    .alias("completion")))


def run_subsidiary_job_data(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    accounting = read_table(spark, root, "field_accounting")
    return subsidiary_job_data(
        read_table(spark, root, "subsidiary_accounting"),
        field_ops.job_detail(read_table(spark, root, "field_jobs")),
        field_ops.accounting_summary(accounting, field_ops.invoice_headers(accounting)), as_of)


SUBSIDIARY_JOB_DATA_SQL = f"""
WITH c AS (SELECT record_id AS customer_id, unnest(customer) FROM subsidiary_accounting
           WHERE customer.parent_id IS NOT NULL),
e AS (SELECT record_id AS estimate_id, unnest(estimate) FROM subsidiary_accounting
      WHERE estimate IS NOT NULL),
i AS (SELECT customer_name, CAST(sum(subtotal) AS DECIMAL(28,2)) AS jtd_billed,
        CAST(coalesce(sum(subtotal) FILTER (invoice_date >= DATE '2026-06-01'), 0)
             AS DECIMAL(28,2)) AS mtd_billed,
        CAST(-sum(applied_amount) AS DECIMAL(28,2)) AS jtd_payments
      FROM (SELECT unnest(invoice) FROM subsidiary_accounting WHERE invoice IS NOT NULL)
      WHERE invoice_date <= DATE '2026-06-30' GROUP BY customer_name),
f AS (SELECT d.job_number, s.total_job_cost AS jtd_cost, s.gross_profit AS margin
      FROM ({field_ops.JOB_DETAIL_SQL}) d JOIN ({field_ops.ACCOUNTING_SUMMARY_SQL}) s
        ON d.job_id = s.job_id)
SELECT c.customer_id, e.estimate_id, c.name AS job, c.full_name, c.parent_name,
  CASE job_status WHEN 'NotAwarded' THEN 'Void' WHEN 'Pending' THEN 'Unstarted'
    WHEN 'InProgress' THEN 'In progress' WHEN 'Closed' THEN 'Closed' END AS status,
  CASE WHEN job_status = 'Pending' THEN 'Unstarted' WHEN job_status = 'Closed' THEN 'Closed'
    WHEN job_status IS NULL OR job_status IN ('InProgress', '0') THEN 'WIP'
    ELSE 'Complete' END AS report_status,
  e.total_amount AS total_contract, jtd_billed, mtd_billed, jtd_payments, jtd_cost,
  CAST(jtd_cost AS DOUBLE) / nullif(CAST(e.total_amount AS DOUBLE) * (1 - margin), 0) AS completion
FROM c LEFT JOIN e ON c.customer_id = e.customer_id LEFT JOIN i ON c.full_name = i.customer_name
  LEFT JOIN f ON c.name = f.job_number
"""


def all_jobs(weekly: DataFrame, transactions: DataFrame, subsidiary: DataFrame,
             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One job report over both systems: status, contract, cost, billing, last week's figures.

    A job number that both systems hold keeps a row for each.
    """
    money = "decimal(28,2)"

    def total(condition):
        return F.sum(F.when(condition, F.col("amount")))

    kind = F.col("transaction_type")
    to_date = (transactions.where((F.col("accounting_date") <= F.lit(as_of))
                                  & kind.isin(*COST_TYPES, BILLED_TYPE))
               .groupBy(F.col("job").alias("cost_job"), F.col("dbid").alias("cost_dbid"))
               .agg(total(kind != BILLED_TYPE).alias("cost"),
                    total(kind == BILLED_TYPE).alias("billed")))
    main = (weekly.join(to_date, (F.col("job") == F.col("cost_job"))
                        & (F.col("dbid") == F.col("cost_dbid")), "left")
            .select(F.lit("main").alias("source"), "job", "dbid", "report_status",
                    F.col("total_contract").cast("decimal(19,2)").alias("total_contract"),
                    "customer_name", "cost_rate",
                    F.coalesce("cost", F.lit(0)).cast(money).alias("jtd_cost"),
                    F.coalesce("billed", F.lit(0)).cast(money).alias("jtd_billed"),
                    "prior_report_status", "prior_total_contract"))
    other = subsidiary.select(
        F.lit("subsidiary").alias("source"), "job", "report_status",
        F.col("total_contract").cast("decimal(19,2)").alias("total_contract"),
        F.col("full_name").alias("customer_name"),
        F.col("jtd_cost").cast(money).alias("jtd_cost"), "jtd_billed")
    return main.unionByName(other, allowMissingColumns=True).withColumn(
        "size_band", size_band("total_contract"))


def run_all_jobs(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return all_jobs(jobs.run_job_week_over_week(spark, root, as_of),
                    costs.job_cost_transactions(read_table(spark, root, "cost_entries"),
                                                [*COST_TYPES, BILLED_TYPE]),
                    run_subsidiary_job_data(spark, root, as_of), as_of)


def publish_all_jobs(spark: SparkSession, root: str, out: str,
                     as_of: dt.date = DEFAULT_AS_OF) -> str:
    """Write the combined report under its ``as_of`` partition; a rerun replaces it."""
    report = run_all_jobs(spark, root, as_of).withColumn("as_of", F.lit(as_of))
    return publish(report, out, partition_by=["as_of"], replace_partitions=True)


ALL_JOBS_SQL = f"""
WITH t AS (SELECT job, dbid, sum(amount) FILTER (transaction_type <> 'Work billed') AS cost,
    sum(amount) FILTER (transaction_type = 'Work billed') AS billed
  FROM ({costs.JOB_COST_TRANSACTIONS_SQL}) WHERE accounting_date <= DATE '2026-06-30'
    AND transaction_type IN ('AP cost', 'JC cost', 'PR cost', 'Work billed') GROUP BY job, dbid),
u AS (SELECT 'main' AS source, w.job, w.dbid, report_status, total_contract, customer_name,
    cost_rate, coalesce(cost, 0) AS jtd_cost, coalesce(billed, 0) AS jtd_billed,
    prior_report_status, prior_total_contract
  FROM ({jobs.JOB_WEEK_OVER_WEEK_SQL}) w LEFT JOIN t ON w.job = t.job AND w.dbid = t.dbid
  UNION ALL
  SELECT 'subsidiary', job, NULL, report_status, total_contract, full_name, NULL, jtd_cost,
    jtd_billed, NULL, NULL FROM ({SUBSIDIARY_JOB_DATA_SQL}))
SELECT source, job, dbid, report_status, CAST(total_contract AS DECIMAL(19,2)) AS total_contract,
  customer_name, CAST(cost_rate AS DECIMAL(9,6)) AS cost_rate,
  CAST(jtd_cost AS DECIMAL(28,2)) AS jtd_cost, CAST(jtd_billed AS DECIMAL(28,2)) AS jtd_billed,
  prior_report_status, CAST(prior_total_contract AS DECIMAL(19,2)) AS prior_total_contract,
  {jobs._band_sql('total_contract')} AS size_band
FROM u
"""


def unified_invoices(amounts: DataFrame, payments: DataFrame, records: DataFrame,
                     subsidiary: str = SUBSIDIARY) -> DataFrame:
    """Invoices and payments of both systems in one layout, linked by a composite invoice id.

    An invoice of the subsidiary gives an invoice row and a payment row.  Its
    job is the one whose full name the invoice carries.
    """
    columns = ["kind", "dbid", "uniqueid", "customer", "invoice", "job", "transaction_type",
               "amount", "accounting_date", "due_date"]
    names = kind_rows(records, "customer").select(F.col("full_name").alias("named"),
                                                  F.col("name").alias("job"))
    parts = [F.upper(F.coalesce(F.col(name), F.lit("")))
             for name in ("customer", "invoice", "job", "dbid")]
    entries = F.array(
        F.struct(F.lit("invoice").alias("kind"), F.col("subtotal").alias("amount")),
        F.struct(F.lit("payment").alias("kind"), F.col("applied_amount").alias("amount")))
    other = (kind_rows(records, "invoice", "record_id")
             .join(names, F.col("customer_name") == F.col("named"), "left")
             .select(F.lit(subsidiary).alias("dbid"), F.col("customer_name").alias("customer"),
                     F.col("record_id").cast("string").alias("invoice"), "job",
                     F.col("template_name").alias("transaction_type"),
                     F.col("invoice_date").alias("accounting_date"), "due_date",
                     F.inline(entries))
             .withColumn("uniqueid", F.concat(*parts)))
    return (amounts.withColumn("kind", F.lit("invoice")).select(columns)
            .unionByName(payments.withColumn("kind", F.lit("payment")).select(columns))
            .unionByName(other.select(columns)))


def run_unified_invoices(spark: SparkSession, root: str) -> DataFrame:
    return unified_invoices(receivables.run_invoice_amounts(spark, root),
                            receivables.run_invoice_payments(spark, root),
                            read_table(spark, root, "subsidiary_accounting"))


_INVOICE_COLUMNS = """dbid, uniqueid, customer, invoice, job, transaction_type, amount,
  accounting_date, due_date"""

UNIFIED_INVOICES_SQL = f"""
WITH i AS (SELECT record_id, unnest(invoice) FROM subsidiary_accounting WHERE invoice IS NOT NULL),
c AS (SELECT customer.full_name AS full_name, customer.name AS job FROM subsidiary_accounting
      WHERE customer IS NOT NULL),
s AS (SELECT 'VALLEY' AS dbid, upper(concat(customer_name, record_id, job, 'VALLEY')) AS uniqueid,
        customer_name AS customer, CAST(record_id AS VARCHAR) AS invoice, job,
        template_name AS transaction_type, invoice_date AS accounting_date, due_date, subtotal,
        applied_amount FROM i LEFT JOIN c ON i.customer_name = c.full_name)
SELECT 'invoice' AS kind, {_INVOICE_COLUMNS} FROM ({receivables.INVOICE_AMOUNTS_SQL})
UNION ALL SELECT 'payment', {_INVOICE_COLUMNS} FROM ({receivables.INVOICE_PAYMENTS_SQL})
UNION ALL SELECT 'invoice', {_INVOICE_COLUMNS} FROM (SELECT *, subtotal AS amount FROM s)
UNION ALL SELECT 'payment', {_INVOICE_COLUMNS} FROM (SELECT *, applied_amount AS amount FROM s)
"""


def subsidiary_invoice_meta(records: DataFrame, pivot: DataFrame,
                            subsidiary: str = SUBSIDIARY) -> DataFrame:
    """Customer, job, description and job staff of each of the subsidiary's invoices.

    ``uniqueid`` is that of :func:`unified_invoices`, which holds the amounts.
    """
    jobs = kind_rows(records, "customer").select(
        F.col("full_name").alias("named"), F.col("name").alias("job"),
        F.col("job_description").alias("description"))
    staff = pivot.select("job_number", "supervisor", "estimator", "coordinator", "marketing")
    parts = [F.upper(F.coalesce(F.col(name), F.lit("")))
             for name in ("customer_name", "invoice", "job", "dbid")]
    return (kind_rows(records, "invoice", "record_id")
            .join(jobs, F.col("customer_name") == F.col("named"), "left")
            .join(staff, F.col("job") == F.col("job_number"), "left")
            .select("*", F.lit(subsidiary).alias("dbid"),
                    F.col("record_id").cast("string").alias("invoice"))
            .select("dbid", F.concat(*parts).alias("uniqueid"),
                    F.upper("customer_name").alias("customer"), "invoice", "job", "description",
                    "supervisor", "estimator", "coordinator", "marketing").distinct())


def run_subsidiary_invoice_meta(spark: SparkSession, root: str) -> DataFrame:
    return subsidiary_invoice_meta(read_table(spark, root, "subsidiary_accounting"),
                                   field_ops.run_participants_pivot(spark, root))


SUBSIDIARY_INVOICE_META_SQL = f"""
WITH i AS (SELECT record_id, invoice.customer_name AS customer_name FROM subsidiary_accounting
  WHERE invoice IS NOT NULL),
c AS (SELECT customer.full_name AS full_name, customer.name AS job,
    customer.job_description AS description FROM subsidiary_accounting WHERE customer IS NOT NULL)
SELECT DISTINCT '{SUBSIDIARY}' AS dbid,
  upper(concat(customer_name, record_id, job, '{SUBSIDIARY}')) AS uniqueid,
  upper(customer_name) AS customer, CAST(record_id AS VARCHAR) AS invoice, job, description,
  supervisor, estimator, coordinator, marketing
FROM i LEFT JOIN c ON customer_name = full_name
LEFT JOIN ({field_ops.PARTICIPANTS_PIVOT_SQL}) ON job = job_number
"""
