"""Data-quality checks and investigations over the replicated feeds.

These answer the questions a team asks by hand when numbers look wrong:
which keys repeat, which rows have no parent, how much a partial-key join
multiplies, and what one job looks like across every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import total_contract
from tallyline.operators.snapshots import active_rows, drop_repeats, live_rows
from tallyline.sources.tables import read_table


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def key_audit(df: DataFrame, keys: list[str], parent: DataFrame,
              parent_keys: list[str] | None = None) -> DataFrame:
    """Uniqueness, NULLs and orphans of ``keys`` in one row.

    ``rows``, ``distinct_keys`` (rows with no NULL key part), ``null_keys``
    (rows with a NULL key part), ``duplicate_keys`` (keys on more than one
    row) and ``orphan_rows`` (rows whose complete key has no match in
    ``parent``).  The feed's keys are reduced with partial aggregation before
    the anti join; the result is a single global aggregate.
    """
    parent_keys = parent_keys or keys
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).withColumn("__ok", complete)
    known = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(parent_keys)]).distinct()
    cond = [F.col(k) == F.col(f"__p{i}") for i, k in enumerate(keys)]
    orphan = counts.filter("__ok").join(known, cond, "left_anti").select(
        *keys, F.col("__n").alias("__orphan"))
    flagged = counts.join(orphan, [counts[k].eqNullSafe(orphan[k]) for k in keys], "left")
    return flagged.agg(
        F.sum("__n").alias("rows"),
        F.count(F.when(F.col("__ok"), F.lit(1))).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(~F.col("__ok"), F.col("__n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col("__ok") & (F.col("__n") > 1), F.lit(1))).alias("duplicate_keys"),
        F.coalesce(F.sum("__orphan"), F.lit(0)).alias("orphan_rows"))


def entitled_rows(df: DataFrame, rights: DataFrame, user: str, keys: list[str],
                  user_col: str = "user_name") -> DataFrame:
    """Rows of ``df`` that ``user`` may see: those whose ``keys`` appear in the user's rights rows.

    The user's rights are a small set, joined as a semi join (adaptive
    execution broadcasts it when its measured size allows).
    """
    mine = (rights.filter(F.col(user_col) == user)
            .select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct())
    return df.join(mine, [F.col(k) == F.col(f"__r_{k}") for k in keys], "left_semi")


def duplicate_cost_rows(cost_entries: DataFrame) -> DataFrame:
    """Row ids of the job-cost feed that occur more than once, and whether the copies are identical.

    Identity is judged by whole-row de-duplication (NULL equal to NULL) over
    the repeated ids only, so the second pass reads just the repeats.
    """
    dups = duplicate_keys(cost_entries, ["row_id"])
    variants = (cost_entries.join(dups.select("row_id"), "row_id", "left_semi").distinct()
                .groupBy("row_id").agg(F.count(F.lit(1)).alias("__variants")))
    return dups.join(variants, "row_id", "inner").select(
        "row_id", "occurrences", (F.col("__variants") == 1).alias("identical"))


def run_duplicate_cost_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_cost_rows(read_table(spark, root, "cost_entries"))


DUPLICATE_COST_ROWS_SQL = """
WITH d AS (SELECT row_id, count(*) AS occurrences FROM cost_entries GROUP BY row_id
           HAVING count(*) > 1),
v AS (SELECT row_id, count(*) AS variants FROM (SELECT DISTINCT * FROM cost_entries)
      GROUP BY row_id)
SELECT d.row_id, occurrences, variants = 1 AS identical FROM d JOIN v ON d.row_id = v.row_id
"""


def duplicate_job_numbers(job_versions: DataFrame) -> DataFrame:
    """Job numbers held by more than one active row, with the companies holding them."""
    return (active_rows(job_versions).groupBy("job")
            .agg(F.count(F.lit(1)).alias("active_rows"),
                 F.array_join(F.array_sort(F.collect_set("dbid")), ",").alias("companies"))
            .filter(F.col("active_rows") > 1))


def run_duplicate_job_numbers(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_job_numbers(read_table(spark, root, "job_versions"))


DUPLICATE_JOB_NUMBERS_SQL = """
SELECT job, count(*) AS active_rows, string_agg(DISTINCT dbid, ',' ORDER BY dbid) AS companies
FROM job_versions WHERE is_active GROUP BY job HAVING count(*) > 1
"""


def key_audit_cost_jobs(cost_entries: DataFrame, job_versions: DataFrame) -> DataFrame:
    """Uniqueness, NULLs and orphans of the job-cost feed against the job master, in one row.

    The feed and its orphan rows are stacked and reduced by a single global
    aggregate; the orphan job list is a set of distinct job numbers.
    """
    known = job_versions.select(F.col("dbid").alias("__d"), F.col("job").alias("__j")).distinct()
    live = drop_repeats(live_rows(cost_entries), "row_id").filter(F.col("job").isNotNull())
    orphans = live.join(known, (F.col("dbid") == F.col("__d")) & (F.col("job") == F.col("__j")),
                        "left_anti")
    stacked = (cost_entries.select("row_id", "job", F.lit(False).alias("__orphan"))
               .unionByName(orphans.select("row_id", "job", F.lit(True).alias("__orphan"))))
    feed, orphan = ~F.col("__orphan"), F.col("__orphan")
    return stacked.agg(
        F.count(F.when(feed, F.lit(1))).alias("total_rows"),
        F.count_distinct(F.when(feed, F.col("row_id"))).alias("distinct_row_ids"),
        F.count(F.when(feed & F.col("job").isNull(), F.lit(1))).alias("null_jobs"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_rows"),
        F.array_join(F.array_sort(F.collect_set(F.when(orphan, F.col("job")))), ",")
        .alias("orphan_jobs"))


def run_key_audit_cost_jobs(spark: SparkSession, root: str) -> DataFrame:
    return key_audit_cost_jobs(read_table(spark, root, "cost_entries"),
                               read_table(spark, root, "job_versions"))


KEY_AUDIT_COST_JOBS_SQL = """
WITH live AS (SELECT DISTINCT ON (row_id) * FROM cost_entries WHERE is_deleted = false),
o AS (SELECT * FROM live l WHERE job IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM job_versions v WHERE v.dbid = l.dbid AND v.job = l.job))
SELECT (SELECT count(*) FROM cost_entries) AS total_rows,
  (SELECT count(DISTINCT row_id) FROM cost_entries) AS distinct_row_ids,
  (SELECT count(*) FROM cost_entries WHERE job IS NULL) AS null_jobs,
  (SELECT count(*) FROM o) AS orphan_rows,
  (SELECT coalesce(string_agg(DISTINCT job, ',' ORDER BY job), '') FROM o) AS orphan_jobs
"""


def customer_join_row_counts(job_versions: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Rows of the job-customer join with and without the company in the key.

    The join sizes are computed from per-key customer counts, so the
    multiplied rows are never materialised.
    """
    customers = live_rows(customer_master)
    by_code = customers.groupBy(F.col("customer").alias("__c1")).agg(
        F.count(F.lit(1)).alias("__n1"))
    by_code_company = customers.groupBy(F.col("customer").alias("__c2"),
                                        F.col("dbid").alias("__d2")).agg(
        F.count(F.lit(1)).alias("__n2"))
    jobs = (active_rows(job_versions)
            .join(by_code, F.col("ar_customer") == F.col("__c1"), "left")
            .join(by_code_company, (F.col("ar_customer") == F.col("__c2"))
                  & (F.col("dbid") == F.col("__d2")), "left"))
    counts = jobs.agg(F.count(F.lit(1)).alias("active_jobs"),
                      F.sum(F.coalesce("__n1", F.lit(1))).alias("rows_without_company"),
                      F.sum(F.coalesce("__n2", F.lit(1))).alias("rows_with_company"))
    return counts.select(
        "active_jobs",
        F.coalesce("rows_without_company", F.lit(0)).cast("bigint").alias("rows_without_company"),
        F.coalesce("rows_with_company", F.lit(0)).cast("bigint").alias("rows_with_company"),
        (F.coalesce("rows_without_company", F.lit(0))
         - F.coalesce("rows_with_company", F.lit(0))).cast("bigint").alias("difference"))


def run_customer_join_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return customer_join_row_counts(read_table(spark, root, "job_versions"),
                                    read_table(spark, root, "customer_master"))


CUSTOMER_JOIN_ROW_COUNTS_SQL = """
WITH j AS (SELECT * FROM job_versions WHERE is_active),
c AS (SELECT * FROM customer_master WHERE is_deleted = false),
a AS (SELECT count(*) AS n FROM j),
w1 AS (SELECT count(*) AS n FROM j LEFT JOIN c ON j.ar_customer = c.customer),
w2 AS (SELECT count(*) AS n FROM j LEFT JOIN c ON j.ar_customer = c.customer AND j.dbid = c.dbid)
SELECT a.n AS active_jobs, w1.n AS rows_without_company, w2.n AS rows_with_company,
  w1.n - w2.n AS difference
FROM a, w1, w2
"""

# Job traced by default: the one holding the largest share of job-cost rows.
DEFAULT_TRACE_JOB = "22-04-50123"


def trace_job(job_versions: DataFrame, cost_entries: DataFrame, receivable_entries: DataFrame,
              ledger_entries: DataFrame, job: str = DEFAULT_TRACE_JOB) -> DataFrame:
    """One job's rows from the job master, job cost, receivables and ledger, newest first.

    Every version, deleted and repeated row is included; each row is tagged
    with its source table and reference.
    """
    amount_type = "decimal(19,2)"
    jv = job_versions.filter(F.col("job") == job).select(
        F.lit("job_versions").alias("source"),
        F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss").alias("ref"), "dbid",
        F.col("status").alias("kind"), F.to_date("valid_from").alias("event_date"),
        total_contract().cast(amount_type).alias("amount"))
    ce = cost_entries.filter(F.col("job") == job).select(
        F.lit("cost_entries").alias("source"), F.col("row_id").cast("string").alias("ref"),
        "dbid", F.col("transaction_type").alias("kind"),
        F.col("accounting_date").alias("event_date"),
        F.col("amount").cast(amount_type).alias("amount"))
    ar = receivable_entries.filter(F.col("job") == job).select(
        F.lit("receivable_entries").alias("source"), F.col("row_id").cast("string").alias("ref"),
        "dbid", F.col("transaction_type").alias("kind"),
        F.col("accounting_date").alias("event_date"),
        F.col("amount").cast(amount_type).alias("amount"))
    gl = ledger_entries.filter(F.col("job") == job).select(
        F.lit("ledger_entries").alias("source"), F.col("entry_id").cast("string").alias("ref"),
        "dbid", F.col("account").alias("kind"), F.col("accounting_date").alias("event_date"),
        (F.col("debit") + F.col("credit")).cast(amount_type).alias("amount"))
    return (jv.unionByName(ce).unionByName(ar).unionByName(gl)
            .orderBy(F.col("event_date").desc_nulls_first(), "source", "ref"))


def run_trace_job(spark: SparkSession, root: str, job: str = DEFAULT_TRACE_JOB) -> DataFrame:
    return trace_job(read_table(spark, root, "job_versions"),
                     read_table(spark, root, "cost_entries"),
                     read_table(spark, root, "receivable_entries"),
                     read_table(spark, root, "ledger_entries"), job)


TRACE_JOB_SQL = f"""
SELECT 'job_versions' AS source, strftime(valid_from, '%Y-%m-%d %H:%M:%S') AS ref, dbid,
  status AS kind, CAST(valid_from AS DATE) AS event_date,
  CAST(CASE WHEN revised_contract_amount = 0 THEN co_request_contract_changes + size
       ELSE revised_contract_amount + co_request_contract_changes END AS DECIMAL(19,2)) AS amount
FROM job_versions WHERE job = '{DEFAULT_TRACE_JOB}'
UNION ALL
SELECT 'cost_entries', CAST(row_id AS VARCHAR), dbid, transaction_type, accounting_date,
  CAST(amount AS DECIMAL(19,2)) FROM cost_entries WHERE job = '{DEFAULT_TRACE_JOB}'
UNION ALL
SELECT 'receivable_entries', CAST(row_id AS VARCHAR), dbid, transaction_type, accounting_date,
  CAST(amount AS DECIMAL(19,2)) FROM receivable_entries WHERE job = '{DEFAULT_TRACE_JOB}'
UNION ALL
SELECT 'ledger_entries', CAST(entry_id AS VARCHAR), dbid, account, accounting_date,
  CAST(debit + credit AS DECIMAL(19,2)) FROM ledger_entries WHERE job = '{DEFAULT_TRACE_JOB}'
"""
