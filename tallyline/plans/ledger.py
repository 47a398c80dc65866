"""General ledger: job-related postings, reconciliation with job cost, and period balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import division_of, natural_account_of
from tallyline.operators.snapshots import active_rows, live_rows
from tallyline.operators.temporal import month_spine
from tallyline.plans.costs import _LIVE_COST_SQL, job_cost_transactions
from tallyline.sources.sinks import publish
from tallyline.sources.tables import read_table

# Natural accounts of income and expense postings: [4000, 8000).
INCOME_EXPENSE_RANGE = (4000, 8000)


def income_expense_rows(ledger_entries: DataFrame) -> DataFrame:
    """Live postings to income and expense accounts.

    The natural account is read as a decimal; text that is not a number is dropped.
    """
    as_number = natural_account_of("account").try_cast("decimal(18,2)")
    lo, hi = INCOME_EXPENSE_RANGE
    return live_rows(ledger_entries).filter((as_number >= lo) & (as_number < hi))


def job_gl_metrics(ledger_entries: DataFrame) -> DataFrame:
    """Income and expense postings summed per company, batch, account, job, dates and text.

    Balance sums credit plus debit row by row, so a NULL debit adds nothing to it.
    """
    keys = ["dbid", "batch", "account", "job", "accounting_date", "date_stamp",
            "transaction_desc"]
    grouped = (income_expense_rows(ledger_entries)
               .groupBy(*keys)
               .agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"),
                    F.sum(F.col("credit") + F.col("debit")).alias("balance")))
    return grouped.select("dbid", "batch", "account", division_of("account").alias("division"),
                          natural_account_of("account").alias("natural_account"), "job",
                          "accounting_date", "date_stamp", "transaction_desc", "debit", "credit",
                          "balance")


def run_job_gl_metrics(spark: SparkSession, root: str) -> DataFrame:
    return job_gl_metrics(read_table(spark, root, "ledger_entries"))


JOB_GL_METRICS_SQL = """
SELECT dbid, batch, account, left(account, 5) AS division, right(account, 7) AS natural_account,
  job, accounting_date, date_stamp, transaction_desc,
  CAST(sum(debit) AS DECIMAL(28,2)) AS debit, CAST(sum(credit) AS DECIMAL(28,2)) AS credit,
  CAST(sum(credit + debit) AS DECIMAL(29,2)) AS balance
FROM ledger_entries
WHERE is_deleted = false AND TRY_CAST(right(account, 7) AS DECIMAL(18,2)) >= 4000
  AND TRY_CAST(right(account, 7) AS DECIMAL(18,2)) < 8000
GROUP BY dbid, batch, account, job, accounting_date, date_stamp, transaction_desc
"""


def ledger_reconciliation(txns: DataFrame, gl_metrics: DataFrame) -> DataFrame:
    """Job cost against the ledger per month, year, company, batch and account.

    Both sides are aggregated before the full outer join, so the join sees
    one row per key on each side.  NULL keys never match.  A missing side
    counts 0 in the variance, so variances sum to the difference of totals.
    """
    jc = (txns.groupBy(F.col("dbid").alias("dbid_jc"), F.col("batch").alias("batch_jc"),
                       F.col("full_account").alias("account_jc"),
                       F.month("accounting_date").alias("month_jc"),
                       F.year("accounting_date").alias("year_jc"))
          .agg(F.sum("amount").alias("jc_amount")))
    gl = (gl_metrics.groupBy(F.col("dbid").alias("dbid_gl"), F.col("batch").alias("batch_gl"),
                             F.col("account").alias("account_gl"),
                             F.month("accounting_date").alias("month_gl"),
                             F.year("accounting_date").alias("year_gl"))
          .agg((-F.sum("balance")).alias("gl_amount")))
    cond = ((F.col("month_jc") == F.col("month_gl")) & (F.col("year_jc") == F.col("year_gl"))
            & (F.col("batch_jc") == F.col("batch_gl")) & (F.col("dbid_jc") == F.col("dbid_gl"))
            & (F.col("account_jc") == F.col("account_gl")))
    joined = jc.join(gl, cond, "full")
    variance = (F.coalesce(F.col("jc_amount"), F.lit(0))
                - F.coalesce(F.col("gl_amount"), F.lit(0)))
    return joined.select("dbid_jc", "batch_jc", "account_jc", "month_jc", "year_jc", "jc_amount",
                         "dbid_gl", "batch_gl", "account_gl", "month_gl", "year_gl", "gl_amount",
                         variance.cast("decimal(38,2)").alias("variance"))


def run_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ledger_reconciliation(job_cost_transactions(read_table(spark, root, "cost_entries")),
                                 job_gl_metrics(read_table(spark, root, "ledger_entries")))


def publish_ledger_reconciliation(spark: SparkSession, root: str, out: str) -> str:
    """Write the reconciliation table for reporting, replacing the previous one."""
    return publish(run_ledger_reconciliation(spark, root), out)


LEDGER_RECONCILIATION_SQL = f"""
WITH live AS ({_LIVE_COST_SQL}),
jc AS (SELECT dbid AS dbid_jc, batch AS batch_jc, coalesce(credit_account, debit_account) AS account_jc,
         CAST(month(accounting_date) AS INTEGER) AS month_jc,
         CAST(year(accounting_date) AS INTEGER) AS year_jc,
         CAST(sum(amount) AS DECIMAL(28,2)) AS jc_amount
       FROM live GROUP BY ALL),
m AS ({JOB_GL_METRICS_SQL}),
gl AS (SELECT dbid AS dbid_gl, batch AS batch_gl, account AS account_gl,
         CAST(month(accounting_date) AS INTEGER) AS month_gl,
         CAST(year(accounting_date) AS INTEGER) AS year_gl,
         CAST(-sum(balance) AS DECIMAL(38,2)) AS gl_amount
       FROM m GROUP BY ALL)
SELECT dbid_jc, batch_jc, account_jc, month_jc, year_jc, jc_amount,
  dbid_gl, batch_gl, account_gl, month_gl, year_gl, gl_amount,
  CAST(coalesce(jc_amount, 0) - coalesce(gl_amount, 0) AS DECIMAL(38,2)) AS variance
FROM jc FULL OUTER JOIN gl ON month_jc = month_gl AND year_jc = year_gl AND batch_jc = batch_gl
  AND dbid_jc = dbid_gl AND account_jc = account_gl
"""

# Natural account whose postings are traced with their job-cost context.
TRACED_ACCOUNT = "5055.00"


def _job_descriptions(job_versions: DataFrame) -> DataFrame:
    return active_rows(job_versions).select(F.col("job").alias("__djob"), "description")


def account_postings(ledger_entries: DataFrame, job_versions: DataFrame, txns: DataFrame,
                     natural_account: str = TRACED_ACCOUNT) -> DataFrame:
    """One natural account's postings with job description and latest job-cost date.

    The description joins on job number only (company ignored); the latest
    transaction date is the greatest job-cost accounting date of the same job
    and batch, aggregated before the join.
    """
    posts = live_rows(ledger_entries).filter(F.col("account").endswith(natural_account))
    latest = txns.groupBy(F.col("job").alias("__tjob"), F.col("batch").alias("__tbatch")).agg(
        F.max("accounting_date").alias("latest_txn_date"))
    return (posts.join(_job_descriptions(job_versions), F.col("job") == F.col("__djob"), "left")
            .join(latest, (F.col("job") == F.col("__tjob"))
                  & (F.col("batch") == F.col("__tbatch")), "left")
            .select("entry_id", "dbid", "batch", "account", "job", "accounting_date", "debit",
                    "credit", "description", "latest_txn_date"))


def run_account_postings(spark: SparkSession, root: str) -> DataFrame:
    return account_postings(read_table(spark, root, "ledger_entries"),
                            read_table(spark, root, "job_versions"),
                            job_cost_transactions(read_table(spark, root, "cost_entries")))


ACCOUNT_POSTINGS_SQL = f"""
WITH live AS ({_LIVE_COST_SQL}),
t AS (SELECT job, batch, max(accounting_date) AS latest_txn_date FROM live GROUP BY job, batch),
d AS (SELECT job, description FROM job_versions WHERE is_active)
SELECT e.entry_id, e.dbid, e.batch, e.account, e.job, e.accounting_date, e.debit, e.credit,
  d.description, t.latest_txn_date
FROM ledger_entries e LEFT JOIN d ON e.job = d.job
LEFT JOIN t ON e.job = t.job AND e.batch = t.batch
WHERE e.is_deleted = false AND ends_with(e.account, '{TRACED_ACCOUNT}')
"""


def account_run_postings(ledger_entries: DataFrame, job_versions: DataFrame,
                         natural_account: str = TRACED_ACCOUNT) -> DataFrame:
    """Other accounts' postings in runs and batches shared with the same set of postings.

    The run and batch tests compare with postings to accounts *other* than
    ``natural_account`` (the established filter), so nearly every posting
    qualifies; NULL runs or batches never do.  Both tests are semi joins on
    distinct keys.
    """
    others = live_rows(ledger_entries).filter(~F.col("account").endswith(natural_account))
    runs = others.select(F.col("run_number").alias("__run")).distinct()
    batches = others.select(F.col("batch").alias("__batch")).distinct()
    kept = (others.join(runs, F.col("run_number") == F.col("__run"), "left_semi")
            .join(batches, F.col("batch") == F.col("__batch"), "left_semi"))
    return (kept.join(_job_descriptions(job_versions), F.col("job") == F.col("__djob"), "left")
            .select("entry_id", "dbid", "batch", "run_number", "account", "job",
                    "accounting_date", "debit", "credit", "description"))


def run_account_run_postings(spark: SparkSession, root: str) -> DataFrame:
    return account_run_postings(read_table(spark, root, "ledger_entries"),
                                read_table(spark, root, "job_versions"))


ACCOUNT_RUN_POSTINGS_SQL = f"""
WITH o AS (SELECT * FROM ledger_entries
           WHERE is_deleted = false AND NOT ends_with(account, '{TRACED_ACCOUNT}')),
d AS (SELECT job, description FROM job_versions WHERE is_active)
SELECT o.entry_id, o.dbid, o.batch, o.run_number, o.account, o.job, o.accounting_date,
  o.debit, o.credit, d.description
FROM o LEFT JOIN d ON o.job = d.job
WHERE o.run_number IN (SELECT run_number FROM o) AND o.batch IN (SELECT batch FROM o)
"""

DEFAULT_COMPANY = "HARBOR"


def company_ledger(ledger_entries: DataFrame, dbid: str = DEFAULT_COMPANY) -> DataFrame:
    """One company's live postings with account segments."""
    rows = live_rows(ledger_entries).filter(F.col("dbid") == dbid)
    return rows.select("entry_id", "batch", "account", division_of("account").alias("division"),
                       natural_account_of("account").alias("natural_account"), "job",
                       "accounting_date", "debit", "credit", "transaction_desc")


def run_company_ledger(spark: SparkSession, root: str) -> DataFrame:
    return company_ledger(read_table(spark, root, "ledger_entries"))


COMPANY_LEDGER_SQL = f"""
SELECT entry_id, batch, account, left(account, 5) AS division, right(account, 7) AS natural_account,
  job, accounting_date, debit, credit, transaction_desc
FROM ledger_entries WHERE is_deleted = false AND dbid = '{DEFAULT_COMPANY}'
"""

# Revenue-adjustment account whose last posting marks the open period.
CLOSING_ACCOUNT = "4400.00"


def last_closed_period(ledger_entries: DataFrame, account: str = CLOSING_ACCOUNT) -> DataFrame:
    """Month end before the month of the last posting to the revenue-adjustment account.

    All rows count, deleted ones included.  A global aggregate: one row, NULL
    when the account has no posting.
    """
    d = F.max(F.when(F.col("account").endswith(account), F.col("accounting_date")))
    return ledger_entries.agg(F.last_day(F.add_months(d, -1)).alias("period_ending_date"))


def run_last_closed_period(spark: SparkSession, root: str) -> DataFrame:
    return last_closed_period(read_table(spark, root, "ledger_entries"))


LAST_CLOSED_PERIOD_SQL = f"""
SELECT last_day(max(accounting_date) - INTERVAL 1 MONTH) AS period_ending_date
FROM ledger_entries WHERE ends_with(account, '{CLOSING_ACCOUNT}')
"""

# Account categories of each class, as the second ledger product names them.
ASSET_CATEGORIES = (
    "Inventory", "Fixed Assets", "Other Current Assets", "Cash and Cash Equivalents",
    "Intercompany Receivable", "Accounts Receivable", "Deposits and Prepayments", "Goodwill",
    "Intangible Assets", "Short-Term Investments", "Accumulated Depreciation", "Other Assets",
    "Unrealized Currency Gain/Loss", "Patents", "Investment in Subsidiary",
    "Escrows and Reserves", "Long Term Investments")
EQUITY_CATEGORIES = ("Partners Equity", "Retained Earnings", "Dividend Paid")
EXPENSE_CATEGORIES = (
    "Advertising and Promotion Expense", "Other Operating Expense", "Cost of Sales Revenue",
    "Professional Services Expense", "Cost of Services Revenue", "Payroll Expense",
    "Payroll Taxes", "Travel Expense", "Cost of Goods Sold", "Other Expenses",
    "Compensation Expense", "Federal Tax", "Depreciation Expense")
LIABILITY_CATEGORIES = (
    "Accounts Payable", "Other Current Liabilities", "Accrued Liabilities",
    "Note Payable - Current", "Deferred Taxes Liabilities - Long Term",
    "Note Payable - Long Term", "Other Liabilities", "Deferred Revenue - Current")
REVENUE_CATEGORIES = (
    "Revenue", "Revenue - Sales", "Dividend Income", "Revenue - Other", "Other Income",
    "Revenue - Services", "Revenue - Products")


def account_classification(general_ledger: DataFrame) -> DataFrame:
    """Classify each ledger account from its category, normal balance and statement type.

    Listed categories decide directly.  An unlisted, non-NULL category falls
    back: debit balance-sheet accounts are Assets, debit income-statement
    accounts Expenses, and every other one a Liability (the established rule
    lets no fallback reach Revenue).  A NULL category stays unclassified.
    """
    accounts = general_ledger.select("account_no", "account_title", "account_type", "category",
                                     "normal_balance").distinct()
    cat, nb, typ = F.col("category"), F.col("normal_balance"), F.col("account_type")
    cls = (F.when(cat.isin(*ASSET_CATEGORIES), "Asset")
           .when(cat.isin(*EQUITY_CATEGORIES), "Equity")
           .when(cat.isin(*EXPENSE_CATEGORIES), "Expense")
           .when(cat.isin(*LIABILITY_CATEGORIES), "Liability")
           .when(cat.isin(*REVENUE_CATEGORIES), "Revenue")
           .when(cat.isNull(), None)
           .when((nb == "debit") & (typ == "balancesheet"), "Asset")
           .when((nb == "debit") & (typ == "incomestatement"), "Expense")
           .otherwise("Liability"))
    return accounts.withColumn("classification", cls)


def run_account_classification(spark: SparkSession, root: str) -> DataFrame:
    return account_classification(read_table(spark, root, "general_ledger"))


def _listed(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


ACCOUNT_CLASSIFICATION_SQL = f"""
SELECT account_no, account_title, account_type, category, normal_balance,
  CASE WHEN category IN ({_listed(ASSET_CATEGORIES)}) THEN 'Asset'
       WHEN category IN ({_listed(EQUITY_CATEGORIES)}) THEN 'Equity'
       WHEN category IN ({_listed(EXPENSE_CATEGORIES)}) THEN 'Expense'
       WHEN category IN ({_listed(LIABILITY_CATEGORIES)}) THEN 'Liability'
       WHEN category IN ({_listed(REVENUE_CATEGORIES)}) THEN 'Revenue'
       WHEN category IS NULL THEN NULL
       WHEN normal_balance = 'debit' AND account_type = 'balancesheet' THEN 'Asset'
       WHEN normal_balance = 'debit' AND account_type = 'incomestatement' THEN 'Expense'
       ELSE 'Liability' END AS classification
FROM (SELECT DISTINCT account_no, account_title, account_type, category, normal_balance
      FROM general_ledger)
"""


COMBO = ("account_no", "account_title", "account_type", "book_id", "currency", "entry_state")
DEFAULT_START_MONTH = "2021-01"
DEFAULT_END_MONTH = "2026-09"


def ledger_spine(general_ledger: DataFrame, start_month: str = DEFAULT_START_MONTH,
                 end_month: str = DEFAULT_END_MONTH) -> DataFrame:
    """Every account, book, currency and state combination for every month of a range.

    Each distinct combination is expanded into its months with a generator,
    not a cross join, so the work is split with the combinations.
    """
    combos = general_ledger.select(*COMBO).distinct()
    months = combos.select(*COMBO, F.posexplode(month_spine(start_month, end_month))
                           .alias("__i", "period_first_day"))
    return months.select(*COMBO, "period_first_day",
                         F.last_day("period_first_day").alias("period_last_day"),
                         F.trunc("period_first_day", "year").alias("date_year"),
                         (F.col("__i") + 1).cast("int").alias("period_index"))


def run_ledger_spine(spark: SparkSession, root: str) -> DataFrame:
    return ledger_spine(read_table(spark, root, "general_ledger"))


def _spine_sql(start: str = DEFAULT_START_MONTH, end: str = DEFAULT_END_MONTH) -> str:
    return f"""
SELECT c.*, CAST(m AS DATE) AS period_first_day, last_day(CAST(m AS DATE)) AS period_last_day,
  CAST(date_trunc('year', m) AS DATE) AS date_year,
  CAST(date_diff('month', DATE '{start}-01', CAST(m AS DATE)) + 1 AS INTEGER) AS period_index
FROM (SELECT DISTINCT {', '.join(COMBO)} FROM general_ledger) c,
  generate_series(DATE '{start}-01', DATE '{end}-01', INTERVAL 1 MONTH) AS g(m)
"""


LEDGER_SPINE_SQL = _spine_sql()


def period_balances(general_ledger: DataFrame, spine: DataFrame) -> DataFrame:
    """Monthly opening, net and closing balance per combination over the spine.

    Balance-sheet combinations accumulate from their first entry (history
    before the spine included); income-statement ones open and close at 0.
    Idle months repeat the last closing; an idle first month starts at 0.
    Entries are first summed per combination and month, so every window
    below runs over months, not entries.
    """
    monthly = (general_ledger.groupBy(*COMBO, F.trunc("entry_date", "month").alias("__month"))
               .agg(F.sum("amount").alias("__net")))
    w_hist = (Window.partitionBy(*COMBO).orderBy("__month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    monthly = monthly.withColumn("__closing", F.sum("__net").over(w_hist))
    keyed = monthly.select(*[F.col(c).alias(f"__{c}") for c in COMBO], "__month", "__net",
                           "__closing")
    cond = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in COMBO]
    cond.append(F.col("period_first_day") == F.col("__month"))
    joined = spine.join(keyed, cond, "left")
    w_spine = (Window.partitionBy(*COMBO).orderBy("period_first_day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.coalesce(F.last("__closing", ignorenulls=True).over(w_spine), F.lit(0))
    has_rows = F.col("__month").isNotNull()
    net = F.coalesce(F.col("__net"), F.lit(0))
    is_bs = F.col("account_type") == "balancesheet"
    closing = F.when(~is_bs, F.lit(0)).when(has_rows, F.col("__closing")).otherwise(carried)
    opening = F.when(~is_bs, F.lit(0)).when(has_rows, F.col("__closing") - net).otherwise(carried)
    return joined.select(*COMBO, "period_first_day",
                         opening.cast("decimal(28,2)").alias("opening"),
                         net.cast("decimal(28,2)").alias("net"),
                         closing.cast("decimal(28,2)").alias("closing"))


def run_period_balances(spark: SparkSession, root: str) -> DataFrame:
    gl = read_table(spark, root, "general_ledger")
    return period_balances(gl, ledger_spine(gl))


def publish_period_balances(spark: SparkSession, root: str, out: str) -> str:
    """Write monthly balances partitioned by month, replacing the months written."""
    return publish(run_period_balances(spark, root), out, partition_by=["period_first_day"],
                   replace_partitions=True)


_NULL_SAFE_COMBO = " AND ".join(f"s.{c} IS NOT DISTINCT FROM m.{c}" for c in COMBO)

PERIOD_BALANCES_SQL = f"""
WITH s AS ({LEDGER_SPINE_SQL}),
m0 AS (SELECT {', '.join(COMBO)}, CAST(date_trunc('month', entry_date) AS DATE) AS month,
         sum(amount) AS net FROM general_ledger GROUP BY ALL),
m AS (SELECT *, sum(net) OVER (PARTITION BY {', '.join(COMBO)} ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing FROM m0),
j AS (SELECT s.*, m.month, m.net AS mnet, m.closing AS mclosing,
        last_value(m.closing IGNORE NULLS) OVER (PARTITION BY {', '.join('s.' + c for c in COMBO)}
          ORDER BY s.period_first_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
      FROM s LEFT JOIN m ON {_NULL_SAFE_COMBO} AND s.period_first_day = m.month)
SELECT {', '.join(COMBO)}, period_first_day,
  CAST(CASE WHEN account_type IS DISTINCT FROM 'balancesheet' THEN 0
            WHEN month IS NOT NULL THEN mclosing - coalesce(mnet, 0)
            ELSE coalesce(carried, 0) END AS DECIMAL(28,2)) AS opening,
  CAST(coalesce(mnet, 0) AS DECIMAL(28,2)) AS net,
  CAST(CASE WHEN account_type IS DISTINCT FROM 'balancesheet' THEN 0
            WHEN month IS NOT NULL THEN mclosing
            ELSE coalesce(carried, 0) END AS DECIMAL(28,2)) AS closing
FROM j
"""


def retained_earnings(balances: DataFrame) -> DataFrame:
    """Running net income per book, entry state and currency; never reset at year end."""
    income = (balances.filter(F.col("account_type") == "incomestatement")
              .groupBy("book_id", "entry_state", "currency", "period_first_day")
              .agg(F.sum("net").alias("net_income")))
    w = (Window.partitionBy("book_id", "entry_state", "currency").orderBy("period_first_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return income.select("book_id", "entry_state", "currency", "period_first_day",
                         F.col("net_income").cast("decimal(28,2)").alias("net_income"),
                         F.sum("net_income").over(w).cast("decimal(28,2)")
                         .alias("retained_earnings"))


def run_retained_earnings(spark: SparkSession, root: str) -> DataFrame:
    return retained_earnings(run_period_balances(spark, root))


RETAINED_EARNINGS_SQL = f"""
WITH b AS ({PERIOD_BALANCES_SQL}),
i AS (SELECT book_id, entry_state, currency, period_first_day, sum(net) AS net_income
      FROM b WHERE account_type = 'incomestatement' GROUP BY ALL)
SELECT book_id, entry_state, currency, period_first_day,
  CAST(net_income AS DECIMAL(28,2)) AS net_income,
  CAST(sum(net_income) OVER (PARTITION BY book_id, entry_state, currency ORDER BY period_first_day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS retained_earnings
FROM i
"""
