"""Feeds and reports over records of several kinds.

The tables behind them hold one struct column per kind of record; a row fills
the struct of its own kind.  Each function picks its kind first, so the scan
reads that struct alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.hierarchy import hierarchy
from tallyline.operators.snapshots import latest_dated_file, live_rows
from tallyline.plans.payroll import payroll_costing
from tallyline.plans.quality import entitled_rows
from tallyline.sources.sinks import publish
from tallyline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 6, 30)
# How long a closed project stays in the payroll system's list.
CLOSED_PROJECT_DAYS = 60
RECENT_STATUSES = ("In progress", "Unstarted")


def kind_rows(df: DataFrame, kind: str, *others: str) -> DataFrame:
    """Rows of one kind with that struct's fields as columns, beside ``others``."""
    return df.where(F.col(kind).isNotNull()).select(*others, f"{kind}.*")


# ---------------------------------------------------------------- accounting records

def cost_codes(records: DataFrame) -> DataFrame:
    """Live job cost codes with the key that joins them to job cost."""
    codes = live_rows(kind_rows(records, "cost_code"))
    return codes.where(~F.col("cost_code").endswith("-000") & (F.col("extra") != "99-FCA")).select(
        F.concat("job", F.lit("-"), "cost_code").alias("jc_key"), "job", "dbid", "cost_code",
        "description", "status", "extra")


def run_cost_codes(spark: SparkSession, root: str) -> DataFrame:
    return cost_codes(read_table(spark, root, "accounting_records"))


COST_CODES_SQL = """
SELECT c.job || '-' || c.cost_code AS jc_key, c.job, c.dbid, c.cost_code, c.description, c.status,
  c.extra
FROM (SELECT cost_code AS c FROM accounting_records WHERE cost_code IS NOT NULL)
WHERE c.is_deleted = false AND c.cost_code NOT LIKE '%-000' AND c.extra <> '99-FCA'
"""


def procurement_cost_codes(records: DataFrame) -> DataFrame:
    """Cost-code lookup feed for the procurement system, keyed by job and cost code."""
    text = F.lit
    return kind_rows(records, "cost_code").select(
        F.col("description").alias("name"),
        F.coalesce(F.col("status").isin(*RECENT_STATUSES), text(False)).alias("active"),
        text("Job_Number").alias("lookup"), F.col("cost_code").alias("external_ref_num"),
        F.concat("job", text(" | "), "cost_code").alias("external_ref_code"),
        F.concat("description", text(" ("), "job", text(")")).alias("unique_job"),
        text("No").alias("is_default"), F.col("synced_at").alias("synced"))


def run_procurement_cost_codes(spark: SparkSession, root: str) -> DataFrame:
    return procurement_cost_codes(read_table(spark, root, "accounting_records"))


def publish_procurement_cost_codes(spark: SparkSession, root: str, out: str) -> str:
    """Write the lookup feed, replacing the previous one."""
    return publish(run_procurement_cost_codes(spark, root), out)


PROCUREMENT_COST_CODES_SQL = """
SELECT c.description AS name, coalesce(c.status IN ('In progress', 'Unstarted'), false) AS active,
  'Job_Number' AS lookup, c.cost_code AS external_ref_num,
  c.job || ' | ' || c.cost_code AS external_ref_code,
  c.description || ' (' || c.job || ')' AS unique_job, 'No' AS is_default, c.synced_at AS synced
FROM (SELECT cost_code AS c FROM accounting_records WHERE cost_code IS NOT NULL)
"""


def project_feed(records: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Project list for the payroll system: active projects and those closed lately."""
    status = F.lower("status")
    since = F.lit(as_of - dt.timedelta(days=CLOSED_PROJECT_DAYS)).cast("timestamp_ntz")
    listed = (status == "active") | ((status == "inactive") & (F.col("changed_at") >= since))
    return live_rows(kind_rows(records, "project")).where(listed).select(
        F.concat("project_id", F.lit(".")).alias("project_id"), "name", "status")


def run_project_feed(spark: SparkSession, root: str) -> DataFrame:
    return project_feed(read_table(spark, root, "accounting_records"))


def publish_project_feed(spark: SparkSession, root: str, out: str) -> str:
    """Write the project list, replacing the previous one."""
    return publish(run_project_feed(spark, root), out)


PROJECT_FEED_SQL = """
SELECT p.project_id || '.' AS project_id, p.name, p.status
FROM (SELECT project AS p FROM accounting_records WHERE project IS NOT NULL)
WHERE p.is_deleted = false AND (lower(p.status) = 'active'
  OR (lower(p.status) = 'inactive' AND p.changed_at >= DATE '2026-06-30' - INTERVAL 60 DAY))
"""


def collections(records: DataFrame) -> DataFrame:
    """Live customer receipts with their deposit, for following up collections."""
    receipts = live_rows(kind_rows(records, "receipt", "record_id"))
    return receipts.where(F.col("cash_receipt_type") != "Not Used").select(
        F.col("record_id").alias("activity_id"), "dbid", "customer", "invoice", "job",
        "activity_type", "cash_receipt_type", "amount", "activity_date", "bank_account",
        "deposit_id")


def run_collections(spark: SparkSession, root: str) -> DataFrame:
    return collections(read_table(spark, root, "accounting_records"))


COLLECTIONS_SQL = """
SELECT record_id AS activity_id, r.dbid, r.customer, r.invoice, r.job, r.activity_type,
  r.cash_receipt_type, r.amount, r.activity_date, r.bank_account, r.deposit_id
FROM (SELECT record_id, receipt AS r FROM accounting_records WHERE receipt IS NOT NULL)
WHERE r.is_deleted = false AND r.cash_receipt_type <> 'Not Used'
"""


def cash_register(records: DataFrame) -> DataFrame:
    """Bank register with each deposit compared with the customer receipts booked to it."""
    collected = (collections(records).groupBy(F.col("bank_account").alias("account_of"),
                                              F.col("deposit_id").alias("deposit_of"))
                 .agg(F.sum("amount").alias("collected")))
    return (kind_rows(records, "bank", "record_id")
            .join(collected, (F.col("bank_account") == F.col("account_of"))
                  & (F.col("deposit_id") == F.col("deposit_of")), "left")
            .select(F.col("record_id").alias("register_id"), "bank_account", "deposit_id",
                    F.substring("deposit_id", 1, 5).alias("prefix"), "type", "description",
                    "accounting_date", "subtraction", "addition", "is_posted", "is_voided",
                    "collected", (F.col("addition") - F.col("collected")).alias("difference")))


def run_cash_register(spark: SparkSession, root: str) -> DataFrame:
    return cash_register(read_table(spark, root, "accounting_records"))


CASH_REGISTER_SQL = f"""
WITH c AS (SELECT bank_account, deposit_id, CAST(sum(amount) AS DECIMAL(28,2)) AS collected
           FROM ({COLLECTIONS_SQL}) GROUP BY bank_account, deposit_id),
b AS (SELECT record_id, bank AS b FROM accounting_records WHERE bank IS NOT NULL)
SELECT record_id AS register_id, b.b.bank_account, b.b.deposit_id,
  substr(b.b.deposit_id, 1, 5) AS prefix, b.b.type, b.b.description, b.b.accounting_date,
  b.b.subtraction, b.b.addition, b.b.is_posted, b.b.is_voided, c.collected,
  CAST(b.b.addition - c.collected AS DECIMAL(29,2)) AS difference
FROM b LEFT JOIN c ON b.b.bank_account = c.bank_account AND b.b.deposit_id = c.deposit_id
"""


def expense_allocations(records: DataFrame) -> DataFrame:
    """Employee expenses with report status, split over the jobs and accounts that bear them.

    An expense without itemisation, or an itemisation without split, keeps one
    row.  The amounts are the whole expense's and repeat on each of its rows.
    """
    entries = kind_rows(records, "expense", F.col("record_id").alias("entry_id"))
    items = kind_rows(records, "itemization", F.col("record_id").alias("itemization_id")).select(
        "itemization_id", F.col("entry_id").alias("item_of"))
    splits = kind_rows(records, "split", F.col("record_id").alias("allocation_id")).select(
        "allocation_id", F.col("itemization_id").alias("split_of"),
        F.col("job").alias("allocation_job"), "division", "account_code")
    reports = kind_rows(records, "expense_report", F.col("record_id").alias("report")).select(
        "report", "approval_status_name", "payment_status_name")
    # The organisation's text starts with the job number in brackets.
    job_number = F.expr("right(left(org_unit_2, 12), 11)")
    return (entries.join(items, F.col("entry_id") == F.col("item_of"), "left")
            .join(splits, F.col("itemization_id") == F.col("split_of"), "left")
            .join(reports, F.col("report_id") == F.col("report"), "left")
            .select("entry_id", "itemization_id", "allocation_id", "user_id", "transaction_date",
                    "posted_amount", "approved_amount", "expense_type", "vendor", "org_unit_1",
                    "org_unit_2", "approval_status_name", "payment_status_name", "allocation_job",
                    "division", "account_code", job_number.alias("job_number")))


def run_expense_allocations(spark: SparkSession, root: str) -> DataFrame:
    return expense_allocations(read_table(spark, root, "accounting_records"))


EXPENSE_ALLOCATIONS_SQL = """
WITH r AS (SELECT * FROM accounting_records)
SELECT e.record_id AS entry_id, i.record_id AS itemization_id, s.record_id AS allocation_id,
  e.expense.user_id, e.expense.transaction_date, e.expense.posted_amount,
  e.expense.approved_amount, e.expense.expense_type, e.expense.vendor, e.expense.org_unit_1,
  e.expense.org_unit_2, p.expense_report.approval_status_name,
  p.expense_report.payment_status_name, s.split.job AS allocation_job, s.split.division,
  s.split.account_code, right(left(e.expense.org_unit_2, 12), 11) AS job_number
FROM r e LEFT JOIN r i ON i.itemization.entry_id = e.record_id
  LEFT JOIN r s ON s.split.itemization_id = i.record_id
  LEFT JOIN r p ON p.record_id = e.expense.report_id AND p.expense_report IS NOT NULL
WHERE e.expense IS NOT NULL
"""


# ---------------------------------------------------------------- ledger

def project_ledger_totals(ledger_entries: DataFrame) -> DataFrame:
    """Ledger totals of every job by account and for the job as a whole.

    The job rows are sums of the account rows, so the ledger is grouped once.
    """
    debit, credit = F.coalesce(F.sum("debit"), F.lit(0)), F.coalesce(F.sum("credit"), F.lit(0))
    money = "decimal(28,2)"
    live = live_rows(ledger_entries).where(F.col("job").isNotNull())
    accounts = live.groupBy("dbid", "job", F.expr("right(account, 7)").alias("account")).agg(
        debit.cast(money).alias("debit"), credit.cast(money).alias("credit"),
        F.count(F.lit(1)).alias("postings"))
    jobs = accounts.groupBy("dbid", "job").agg(
        debit.cast(money).alias("debit"), credit.cast(money).alias("credit"),
        F.sum("postings").alias("postings"))
    both = accounts.withColumn("level", F.lit("account")).unionByName(
        jobs.withColumn("level", F.lit("job")), allowMissingColumns=True)
    return both.select("level", "dbid", "job", "account", "debit", "credit",
                       (F.col("debit") + F.col("credit")).alias("balance"), "postings")


def run_project_ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    return project_ledger_totals(read_table(spark, root, "ledger_entries"))


PROJECT_LEDGER_TOTALS_SQL = """
WITH l AS (SELECT dbid, job, right(account, 7) AS account, coalesce(debit, 0) AS debit, credit
           FROM ledger_entries WHERE is_deleted = false AND job IS NOT NULL),
t AS (SELECT 'account' AS level, dbid, job, account, sum(debit) AS debit, sum(credit) AS credit,
        count(*) AS postings FROM l GROUP BY dbid, job, account
      UNION ALL
      SELECT 'job', dbid, job, NULL, sum(debit), sum(credit), count(*) FROM l GROUP BY dbid, job)
SELECT level, dbid, job, account, CAST(debit AS DECIMAL(28,2)) AS debit,
  CAST(credit AS DECIMAL(28,2)) AS credit, CAST(debit + credit AS DECIMAL(29,2)) AS balance, postings
FROM t
"""


# ---------------------------------------------------------------- uploaded files

def headcount(lines: DataFrame) -> DataFrame:
    """Current staff list: the newest headcount file with the latest rows of each associate."""
    staff = kind_rows(lines, "staff", "file_name", "line_no", "modified_at")
    newest = staff.agg(F.max(F.struct("modified_at", "file_name")).alias("newest")).select(
        F.col("newest.file_name").alias("newest_file"))
    current = staff.join(F.broadcast(newest), F.col("file_name") == F.col("newest_file")).drop(
        "newest_file")
    last = current.groupBy(F.col("associate_id").alias("last_of")).agg(
        F.max("modified_at").alias("last_at"))
    return current.join(last, F.col("associate_id").eqNullSafe(F.col("last_of"))
                        & (F.col("modified_at") == F.col("last_at"))).drop("last_of", "last_at")


def run_headcount(spark: SparkSession, root: str) -> DataFrame:
    return headcount(read_table(spark, root, "uploaded_lines"))


HEADCOUNT_SQL = """
WITH s AS (SELECT file_name, line_no, modified_at, staff FROM uploaded_lines
           WHERE staff IS NOT NULL),
f AS (SELECT * FROM s WHERE file_name = (
        SELECT file_name FROM s ORDER BY modified_at DESC, file_name DESC LIMIT 1))
SELECT file_name, line_no, modified_at, staff.associate_id, staff.position_id, staff.first_name,
  staff.last_name, staff.job_title, staff.department, staff.location, staff.position_status,
  staff.hire_date, staff.termination_date, staff.reports_to, staff.annual_salary
FROM f QUALIFY modified_at = max(modified_at) OVER (PARTITION BY staff.associate_id)
"""


def _newest_sheets(lines: DataFrame) -> DataFrame:
    """Lines of the files that share the latest date on which a file names a job."""
    return latest_dated_file(lines, valid=F.col("job").isNotNull(),
                             date_pattern=r"^(\d{4}-\d{2}-\d{2})")


def aging_report(lines: DataFrame) -> DataFrame:
    """Receivables aging from the newest sheets, each job line under its client.

    A client stands on a line of its own above its jobs.
    """
    sheets = _newest_sheets(kind_rows(lines, "aging", "file_name", "line_no"))
    above = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (sheets.withColumn("client_name", F.last("client", ignorenulls=True).over(above))
            .where(F.col("job").isNotNull())
            .select("file_name", "line_no", "client_name", "job", "current", "d1_30", "d31_60",
                    "d61_90", "over_90", "total"))


def run_aging_report(spark: SparkSession, root: str) -> DataFrame:
    return aging_report(read_table(spark, root, "uploaded_lines"))


def _newest_sheets_sql(kind: str) -> str:
    return f"""
SELECT * FROM (SELECT file_name, line_no, unnest({kind}) FROM uploaded_lines
               WHERE {kind} IS NOT NULL AND regexp_matches(file_name, '^\\d{{4}}-\\d{{2}}-\\d{{2}}'))
WHERE left(file_name, 10) = (SELECT max(left(file_name, 10)) FROM uploaded_lines
  WHERE {kind}.job IS NOT NULL AND regexp_matches(file_name, '^\\d{{4}}-\\d{{2}}-\\d{{2}}'))
"""


AGING_REPORT_SQL = f"""
WITH s AS (SELECT *, last_value(client IGNORE NULLS) OVER (
             PARTITION BY file_name ORDER BY line_no) AS client_name
           FROM ({_newest_sheets_sql('aging')}))
SELECT file_name, line_no, client_name, job, current, d1_30, d31_60, d61_90, over_90, total
FROM s WHERE job IS NOT NULL
"""


def wip_report(lines: DataFrame) -> DataFrame:
    """Work in progress of the subsidiary from its newest uploaded sheets."""
    return _newest_sheets(kind_rows(lines, "wip", "file_name", "line_no")).where(
        F.col("job").isNotNull())


def run_wip_report(spark: SparkSession, root: str) -> DataFrame:
    return wip_report(read_table(spark, root, "uploaded_lines"))


WIP_REPORT_SQL = f"""
SELECT file_name, line_no, job, team, contract, budget, cost, billed
FROM ({_newest_sheets_sql('wip')}) WHERE job IS NOT NULL
"""

DEFAULT_USER = "avery.calder@mail.example"


def entitled_payroll(payroll_files: DataFrame, lines: DataFrame, email: str = DEFAULT_USER
                     ) -> DataFrame:
    """Payroll lines that one user may see, by the locations granted to the user."""
    return entitled_rows(payroll_costing(payroll_files), kind_rows(lines, "access"), email,
                         ["location"], user_col="email")


def run_entitled_rows(spark: SparkSession, root: str) -> DataFrame:
    return entitled_payroll(read_table(spark, root, "payroll_files"),
                            read_table(spark, root, "uploaded_lines"))


# ---------------------------------------------------------------- CRM export

def _latest_documents(documents: DataFrame, kind: str) -> DataFrame:
    """The newest snapshots of each document of one kind; snapshots of the same time all stay."""
    own = documents.where(F.col(kind).isNotNull()).select(
        "document_id", "modified_at", "is_active", kind)
    last = own.groupBy(F.col("document_id").alias("last_of")).agg(
        F.max("modified_at").alias("last_at"))
    return own.join(last, (F.col("document_id") == F.col("last_of"))
                    & (F.col("modified_at") == F.col("last_at"))).drop("last_of", "last_at")


def _first(array: str) -> Column:
    return F.get(array, F.lit(0))


def crm_companies(documents: DataFrame) -> DataFrame:
    """Latest snapshot of each company, flattened for the CRM export."""
    info = "company.info"
    return _latest_documents(documents, "company").select(
        F.col("document_id").alias("company_id"), "modified_at", "is_active", f"{info}.name",
        f"{info}.company_type", _first(f"{info}.categories").alias("category"),
        _first(f"{info}.campaigns").alias("campaign"), f"{info}.parent_company_id",
        F.col(f"{info}.responsible_rep.first_name").alias("rep_first_name"),
        F.col(f"{info}.responsible_rep.last_name").alias("rep_last_name"),
        f"{info}.sales_stage").distinct()


def run_crm_companies(spark: SparkSession, root: str) -> DataFrame:
    return crm_companies(read_table(spark, root, "crm_documents"))


def publish_crm_companies(spark: SparkSession, root: str, out: str) -> str:
    """Write the company export, replacing the previous one."""
    return publish(run_crm_companies(spark, root), out)


def _latest_documents_sql(kind: str) -> str:
    return f"""(SELECT * FROM crm_documents WHERE {kind} IS NOT NULL
  QUALIFY modified_at = max(modified_at) OVER (PARTITION BY document_id))"""


CRM_COMPANIES_SQL = f"""
SELECT DISTINCT document_id AS company_id, modified_at, is_active, i.name, i.company_type,
  i.categories[1] AS category, i.campaigns[1] AS campaign, i.parent_company_id,
  i.responsible_rep.first_name AS rep_first_name, i.responsible_rep.last_name AS rep_last_name,
  i.sales_stage
FROM (SELECT *, company.info AS i FROM {_latest_documents_sql('company')})
"""


def crm_individuals(documents: DataFrame) -> DataFrame:
    """Latest snapshot of each person, flattened for the CRM export."""
    info = "individual.info"
    return _latest_documents(documents, "individual").select(
        F.col("document_id").alias("individual_id"), "modified_at", "is_active",
        f"{info}.name.first_name", f"{info}.name.last_name", f"{info}.company_id",
        f"{info}.contact_type", f"{info}.title",
        F.to_json(f"{info}.categories", {"ignoreNullFields": "false"}).alias("categories"),
        F.col(f"{info}.responsible_rep.first_name").alias("rep_first_name"),
        F.col(f"{info}.responsible_rep.last_name").alias("rep_last_name"),
        f"{info}.sales_stage").distinct()


def run_crm_individuals(spark: SparkSession, root: str) -> DataFrame:
    return crm_individuals(read_table(spark, root, "crm_documents"))


def publish_crm_individuals(spark: SparkSession, root: str, out: str) -> str:
    """Write the person export, replacing the previous one."""
    return publish(run_crm_individuals(spark, root), out)


CRM_INDIVIDUALS_SQL = f"""
SELECT DISTINCT document_id AS individual_id, modified_at, is_active, i.name.first_name,
  i.name.last_name, i.company_id, i.contact_type, i.title,
  CAST(to_json(i.categories) AS VARCHAR) AS categories,
  i.responsible_rep.first_name AS rep_first_name, i.responsible_rep.last_name AS rep_last_name,
  i.sales_stage
FROM (SELECT *, individual.info AS i FROM {_latest_documents_sql('individual')})
"""


def crm_locations(documents: DataFrame) -> DataFrame:
    """Latest snapshot of each provider location with address and contacts for the CRM export."""
    return _latest_documents(documents, "location").select(
        F.col("document_id").alias("location_id"), "location.provider_id", "modified_at",
        "location.name", "location.main_phone", "location.address.line1", "location.address.city",
        "location.address.state", "location.address.postal_code",
        F.col("location.primary_contact.first_name").alias("contact_first_name"),
        F.col("location.primary_contact.last_name").alias("contact_last_name"),
        F.col("location.development_manager.first_name").alias("manager_first_name"),
        F.col("location.development_manager.last_name").alias("manager_last_name")).distinct()


def run_crm_locations(spark: SparkSession, root: str) -> DataFrame:
    return crm_locations(read_table(spark, root, "crm_documents"))


def publish_crm_locations(spark: SparkSession, root: str, out: str) -> str:
    """Write the location export, replacing the previous one."""
    return publish(run_crm_locations(spark, root), out)


CRM_LOCATIONS_SQL = f"""
SELECT DISTINCT document_id AS location_id, l.provider_id, modified_at, l.name, l.main_phone,
  l.address.line1, l.address.city, l.address.state, l.address.postal_code,
  l.primary_contact.first_name AS contact_first_name,
  l.primary_contact.last_name AS contact_last_name,
  l.development_manager.first_name AS manager_first_name,
  l.development_manager.last_name AS manager_last_name
FROM (SELECT *, location AS l FROM {_latest_documents_sql('location')})
"""


ADDRESS_FIELDS = ("line1", "city", "state", "postal_code")


def crm_contacts(documents: DataFrame) -> DataFrame:
    """Contacts of each company with their three addresses, e-mail and phone for the CRM export.

    They come from the newest snapshot that lists any, so an emptied list
    brings back the contacts before it.
    """
    listed = documents.where(F.size("company.contacts") > 0)
    contact = _latest_documents(listed, "company").select(
        F.col("document_id").alias("company_id"), F.explode("company.contacts").alias("contact"))
    addresses = [F.col(f"contact.{prefix}address.{field}").alias(prefix + field)
                 for prefix in ("", "billing_", "mailing_") for field in ADDRESS_FIELDS]
    return contact.select(
        "company_id", "contact.contact_id", "contact.email",
        F.col("contact.main_phone.number").alias("phone"), "contact.main_phone.extension",
        *addresses).distinct()


def run_crm_contacts(spark: SparkSession, root: str) -> DataFrame:
    return crm_contacts(read_table(spark, root, "crm_documents"))


def publish_crm_contacts(spark: SparkSession, root: str, out: str) -> str:
    """Write the contact export, replacing the previous one."""
    return publish(run_crm_contacts(spark, root), out)


CRM_CONTACTS_SQL = """
WITH d AS (SELECT document_id, modified_at, company.contacts AS contacts FROM crm_documents
           WHERE len(company.contacts) > 0
           QUALIFY modified_at = max(modified_at) OVER (PARTITION BY document_id)),
c AS (SELECT document_id AS company_id, unnest(contacts) AS c FROM d)
SELECT DISTINCT company_id, c.contact_id, c.email, c.main_phone.number AS phone,
  c.main_phone.extension, c.address.line1, c.address.city, c.address.state, c.address.postal_code,
  c.billing_address.line1 AS billing_line1, c.billing_address.city AS billing_city,
  c.billing_address.state AS billing_state, c.billing_address.postal_code AS billing_postal_code,
  c.mailing_address.line1 AS mailing_line1, c.mailing_address.city AS mailing_city,
  c.mailing_address.state AS mailing_state, c.mailing_address.postal_code AS mailing_postal_code
FROM c
"""


# ---------------------------------------------------------------- reporting lines

def hierarchy_paths(staff: DataFrame, companies: DataFrame) -> DataFrame:
    """Reporting line of every associate and group structure of every company.

    ``staff`` are the rows of :func:`headcount`, of which an associate's last
    line names the manager; ``companies`` those of :func:`crm_companies`.
    """
    people = staff.where("associate_id IS NOT NULL").groupBy(F.col("associate_id").alias("id")).agg(
        F.max_by("reports_to", "line_no").alias("parent_id"))
    groups = companies.groupBy(F.col("company_id").cast("string").alias("id")).agg(
        F.max("parent_company_id").cast("string").alias("parent_id"))
    return hierarchy(people).select(F.lit("staff").alias("kind"), "*").unionByName(
        hierarchy(groups).select(F.lit("company").alias("kind"), "*"))


def run_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy_paths(run_headcount(spark, root), run_crm_companies(spark, root))


def _paths_sql(kind: str, nodes: str) -> str:
    return f"""
SELECT '{kind}' AS kind, n.id, n.parent_id, p.ids[1] AS root_id,
  CAST(len(p.ids) - 1 AS INTEGER) AS depth, array_to_string(p.ids, '/') AS path,
  CASE WHEN p.id IS NOT NULL THEN (SELECT count(*) FROM {kind}_paths x
    WHERE list_contains(x.ids, n.id) AND x.id <> n.id) END AS below, p.id IS NULL AS in_cycle
FROM {nodes} n LEFT JOIN {kind}_paths p ON n.id = p.id"""


def _walk_sql(kind: str, nodes: str) -> str:
    return f"""{kind}_paths AS (
  SELECT id, [id] AS ids FROM {nodes}
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM {nodes})
  UNION ALL
  SELECT n.id, list_append(p.ids, n.id) FROM {nodes} n JOIN {kind}_paths p ON n.parent_id = p.id)"""


HIERARCHY_PATHS_SQL = f"""
WITH RECURSIVE people AS (SELECT associate_id AS id, arg_max_null(reports_to, line_no) AS parent_id
    FROM ({HEADCOUNT_SQL}) WHERE associate_id IS NOT NULL GROUP BY associate_id),
firms AS (SELECT CAST(company_id AS VARCHAR) AS id, CAST(max(parent_company_id) AS VARCHAR)
    AS parent_id FROM ({CRM_COMPANIES_SQL}) GROUP BY company_id),
{_walk_sql('staff', 'people')}, {_walk_sql('company', 'firms')}
{_paths_sql('staff', 'people')} UNION ALL {_paths_sql('company', 'firms')}
"""
