"""Payroll export files: re-uploads, the newest file, and cost-account parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.snapshots import latest_file, latest_upload
from tallyline.plans.costs import JOB_COST_TRANSACTIONS_SQL, job_cost_transactions
from tallyline.sources.sinks import publish
from tallyline.sources.tables import read_table

# Employee-type letters of the cost account and their names.
EMPLOYEE_TYPES = (("A", "Admin"), ("F", "Field"), ("P", "Production"))
OTHER_TYPE = "N/A"
# Prefix values that mean "no prefix".
EMPTY_PREFIXES = ("0", "-")


def payroll_costing(payroll: DataFrame) -> DataFrame:
    """Parse each line's cost account into prefix, employee type, location and job.

    Dots are removed and the account is split on ``/``: part 1 holds the
    5-character prefix and the type letter, part 2 a 3-character location,
    part 3 an 11-character job.  Missing parts give NULL.  The employee id
    loses its 4th character.
    """
    parts = F.split(F.regexp_replace("account", r"\.", ""), "/")
    p1, p2, p3 = (F.get(parts, i) for i in range(3))
    head = F.substring(p1, 1, 5)
    code = F.substring(p1, 6, 1)
    letter, name = EMPLOYEE_TYPES[0]
    ee_type = F.when(code == letter, name)
    for letter, name in EMPLOYEE_TYPES[1:]:
        ee_type = ee_type.when(code == letter, name)
    ee_type = ee_type.otherwise(OTHER_TYPE)
    return payroll.select(
        "file_name", "line_no", "modified_at",
        F.concat(F.substring("id", 1, 3), F.substring("id", 5, 1 << 30)).alias("id"),
        "work_date", "hours", "wages", "pay_code",
        F.when(head.isin(*EMPTY_PREFIXES), F.lit("")).otherwise(head).alias("prefix"),
        code.alias("ee_type_code"), ee_type.alias("ee_type"),
        F.substring(p2, 1, 3).alias("location"), F.substring(p3, 1, 11).alias("job_number"))


def run_payroll_costing(spark: SparkSession, root: str) -> DataFrame:
    return payroll_costing(read_table(spark, root, "payroll_files"))


def publish_payroll_costing(spark: SparkSession, root: str, out: str) -> str:
    """Write the costed payroll table, replacing the previous one."""
    return publish(run_payroll_costing(spark, root), out)


PAYROLL_COSTING_SQL = """
WITH s AS (SELECT *, string_split(replace(account, '.', ''), '/') AS parts FROM payroll_files),
p AS (SELECT *, parts[1] AS p1, parts[2] AS p2, parts[3] AS p3 FROM s)
SELECT file_name, line_no, modified_at, substr(id, 1, 3) || substr(id, 5) AS id, work_date, hours,
  wages, pay_code,
  CASE WHEN substr(p1, 1, 5) IN ('0', '-') THEN '' ELSE substr(p1, 1, 5) END AS prefix,
  substr(p1, 6, 1) AS ee_type_code,
  CASE substr(p1, 6, 1) WHEN 'A' THEN 'Admin' WHEN 'F' THEN 'Field' WHEN 'P' THEN 'Production'
       ELSE 'N/A' END AS ee_type,
  substr(p2, 1, 3) AS location, substr(p3, 1, 11) AS job_number
FROM p
"""


def current_payroll_lines(payroll: DataFrame) -> DataFrame:
    """Lines from the latest upload of each file only, so a re-uploaded file counts once."""
    return latest_upload(payroll)


def run_current_payroll_lines(spark: SparkSession, root: str) -> DataFrame:
    return current_payroll_lines(read_table(spark, root, "payroll_files"))


CURRENT_PAYROLL_LINES_SQL = """
SELECT p.* FROM payroll_files p
JOIN (SELECT file_name, max(modified_at) AS m FROM payroll_files GROUP BY file_name) x
  ON p.file_name = x.file_name AND p.modified_at = x.m
"""


def latest_payroll_file(payroll: DataFrame) -> DataFrame:
    """All lines of the single most recently modified payroll file."""
    return latest_file(payroll).select("file_name", "line_no", "modified_at", "id",
                                       "employee_name", "work_date", "hours", "wages",
                                       "pay_code", "account")


def run_latest_payroll_file(spark: SparkSession, root: str) -> DataFrame:
    return latest_payroll_file(read_table(spark, root, "payroll_files"))


LATEST_PAYROLL_FILE_SQL = """
WITH f AS (SELECT file_name, max(modified_at) AS m FROM payroll_files GROUP BY file_name),
top AS (SELECT file_name, m FROM f ORDER BY m DESC, file_name DESC LIMIT 1)
SELECT p.file_name, line_no, modified_at, id, employee_name, work_date, hours, wages, pay_code,
  account
FROM payroll_files p JOIN top ON p.file_name = top.file_name AND p.modified_at = top.m
"""


def payroll_cost_reconciliation(payroll: DataFrame, cost_entries: DataFrame) -> DataFrame:
    """Wages paid per job and month against the payroll cost posted to job cost.

    Rows without a job form one group; rows without a date are left out.  Each
    side is summed before the two meet, so a busy job costs one row a month.
    """
    def monthly(date: str):
        return F.trunc(date, "month").alias("month")

    paid = (payroll_costing(current_payroll_lines(payroll)).where(F.col("work_date").isNotNull())
            .groupBy(F.col("job_number").alias("job"), monthly("work_date"))
            .agg(F.sum("hours").alias("hours"), F.sum("wages").alias("wages")))
    booked = (job_cost_transactions(cost_entries, ["PR cost"])
              .where(F.col("accounting_date").isNotNull())
              .groupBy("job", monthly("accounting_date")).agg(F.sum("amount").alias("posted")))
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)").alias(name)
            for name in ("hours", "wages", "posted")]
    return (paid.unionByName(booked, allowMissingColumns=True).groupBy("job", "month").agg(*sums)
            .withColumn("difference", F.col("wages") - F.col("posted")))


def run_payroll_cost_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return payroll_cost_reconciliation(read_table(spark, root, "payroll_files"),
                                       read_table(spark, root, "cost_entries"))


PAYROLL_COST_RECONCILIATION_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, modified_at FROM ({CURRENT_PAYROLL_LINES_SQL})),
u AS (SELECT job_number AS job, work_date AS day, hours, wages, 0 AS posted
      FROM ({PAYROLL_COSTING_SQL}) SEMI JOIN l USING (file_name, modified_at)
      UNION ALL
      SELECT job, accounting_date, 0, 0, amount FROM ({JOB_COST_TRANSACTIONS_SQL})
      WHERE transaction_type = 'PR cost')
SELECT job, CAST(date_trunc('month', day) AS DATE) AS month,
  CAST(coalesce(sum(hours), 0) AS DECIMAL(28,2)) AS hours,
  CAST(coalesce(sum(wages), 0) AS DECIMAL(28,2)) AS wages,
  CAST(coalesce(sum(posted), 0) AS DECIMAL(28,2)) AS posted,
  CAST(coalesce(sum(wages), 0) - coalesce(sum(posted), 0) AS DECIMAL(29,2)) AS difference
FROM u WHERE day IS NOT NULL GROUP BY ALL
"""
