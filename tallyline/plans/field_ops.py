"""Field-operations system: snapshot logs of job documents and their accounting view.

The field system appends a whole document on every change.  These jobs pick
the latest snapshot (or, for arrays, the latest snapshot that still holds
elements) and open nested arrays into flat rows with their 0-based positions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import full_name, size_band, title_case
from tallyline.operators.names import compared_name, similar_names
from tallyline.operators.snapshots import active_rows, latest_elements, latest_rows
from tallyline.sources.sinks import publish
from tallyline.sources.tables import read_table

# ---------------------------------------------------------------- accounting view

def invoice_headers(field_accounting: DataFrame) -> DataFrame:
    """One row per invoice of each job's latest snapshot that holds invoices."""
    inv = latest_elements(field_accounting, ["job_id"], "modified_at", "invoices",
                          "invoice_index", "inv")
    return inv.select("job_id", "modified_at", "invoice_index",
                      *[F.col(f"inv.{c}").alias(c) for c in
                        ("invoice_id", "amount", "tax", "invoice_balance", "date_added",
                         "date_invoiced")])


def run_invoice_headers(spark: SparkSession, root: str) -> DataFrame:
    return invoice_headers(read_table(spark, root, "field_accounting"))


def _latest_holding_sql(table: str, array: str, distinct: bool = False) -> str:
    src = f"(SELECT DISTINCT * FROM {table})" if distinct else table
    return f"""
    SELECT h.* FROM {src} h
    JOIN (SELECT job_id, max(modified_at) AS m FROM {table} WHERE len({array}) > 0
          GROUP BY job_id) x ON h.job_id = x.job_id AND h.modified_at = x.m
    WHERE len(h.{array}) > 0"""


INVOICE_HEADERS_SQL = f"""
WITH l AS ({_latest_holding_sql('field_accounting', 'invoices')}),
e AS (SELECT job_id, modified_at, generate_subscripts(invoices, 1) - 1 AS idx,
             unnest(invoices) AS inv FROM l)
SELECT job_id, modified_at, CAST(idx AS INTEGER) AS invoice_index, inv.invoice_id,
       inv.amount, inv.tax, inv.invoice_balance, inv.date_added, inv.date_invoiced
FROM e
"""


def invoice_lines(field_accounting: DataFrame) -> DataFrame:
    """Line items of each invoice of the chosen snapshots, with both positions.

    The snapshot is chosen on invoices before line items are opened, so an
    invoice without line items gives no row.
    """
    inv = latest_elements(field_accounting, ["job_id"], "modified_at", "invoices",
                          "invoice_index", "inv")
    lines = inv.select("job_id", "modified_at", "invoice_index",
                       F.col("inv.invoice_id").alias("invoice_id"),
                       F.posexplode("inv.line_items").alias("line_index", "li"))
    return lines.select("job_id", "modified_at", "invoice_index", "line_index", "invoice_id",
                        *[F.col(f"li.{c}").alias(c) for c in
                          ("line_item_id", "item_description", "rate", "extended_amount",
                           "line_date")])


def run_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return invoice_lines(read_table(spark, root, "field_accounting"))


INVOICE_LINES_SQL = f"""
WITH l AS ({_latest_holding_sql('field_accounting', 'invoices')}),
e AS (SELECT job_id, modified_at, generate_subscripts(invoices, 1) - 1 AS idx,
             unnest(invoices) AS inv FROM l),
f AS (SELECT job_id, modified_at, idx, inv.invoice_id AS invoice_id,
             generate_subscripts(inv.line_items, 1) - 1 AS lidx, unnest(inv.line_items) AS li
      FROM e)
SELECT job_id, modified_at, CAST(idx AS INTEGER) AS invoice_index,
       CAST(lidx AS INTEGER) AS line_index, invoice_id, li.line_item_id, li.item_description,
       li.rate, li.extended_amount, li.line_date
FROM f
"""


def payment_lines(field_accounting: DataFrame) -> DataFrame:
    """One row per payment of each job's latest snapshot that holds payments."""
    pay = latest_elements(field_accounting, ["job_id"], "modified_at", "payments",
                          "payment_index", "p")
    return pay.select("job_id", "modified_at", "payment_index",
                      *[F.col(f"p.{c}").alias(c) for c in
                        ("payment_id", "invoice_id", "amount", "discount_amount", "date_paid",
                         "mode")])


def run_payment_lines(spark: SparkSession, root: str) -> DataFrame:
    return payment_lines(read_table(spark, root, "field_accounting"))


PAYMENT_LINES_SQL = f"""
WITH l AS ({_latest_holding_sql('field_accounting', 'payments')}),
e AS (SELECT job_id, modified_at, generate_subscripts(payments, 1) - 1 AS idx,
             unnest(payments) AS p FROM l)
SELECT job_id, modified_at, CAST(idx AS INTEGER) AS payment_index, p.payment_id, p.invoice_id,
       p.amount, p.discount_amount, p.date_paid, p.mode
FROM e
"""


def job_costing(field_accounting: DataFrame) -> DataFrame:
    """One row per cost line of each job's latest snapshot that holds cost lines."""
    cst = latest_elements(field_accounting, ["job_id"], "modified_at", "job_costings",
                          "costing_index", "c")
    return cst.select("job_id", "modified_at", "costing_index",
                      *[F.col(f"c.{c}").alias(c) for c in
                        ("job_costing_id", "cost_date", "quantity", "rate", "extended",
                         "category")])


def run_job_costing(spark: SparkSession, root: str) -> DataFrame:
    return job_costing(read_table(spark, root, "field_accounting"))


JOB_COSTING_SQL = f"""
WITH l AS ({_latest_holding_sql('field_accounting', 'job_costings')}),
e AS (SELECT job_id, modified_at, generate_subscripts(job_costings, 1) - 1 AS idx,
             unnest(job_costings) AS c FROM l)
SELECT job_id, modified_at, CAST(idx AS INTEGER) AS costing_index, c.job_costing_id,
       c.cost_date, c.quantity, c.rate, c.extended, c.category
FROM e
"""


def accounting_summary(field_accounting: DataFrame, headers: DataFrame) -> DataFrame:
    """Latest accounting summary per job with margins as fractions and invoiced tax."""
    latest = latest_rows(field_accounting.drop("invoices", "payments", "job_costings"),
                         ["job_id"], "modified_at")
    tax = headers.groupBy("job_id").agg(F.sum("tax").alias("invoice_tax"))
    pct = {"gross_profit": "gross_profit_pct", "labor_gp": "labor_gp_pct",
           "materials_gp": "materials_gp_pct", "subtrade_gp": "subtrade_gp_pct"}
    return (latest.join(tax, "job_id", "left")
            .select("job_id", "modified_at", "total_estimates", "total_job_cost", "labor_cost",
                    "subtrade_cost",
                    *[(F.col(src).cast("double") / 100).alias(name) for name, src in pct.items()],
                    "invoice_tax", size_band("total_estimates").alias("estimate_band")))


def run_accounting_summary(spark: SparkSession, root: str) -> DataFrame:
    fa = read_table(spark, root, "field_accounting")
    return accounting_summary(fa, invoice_headers(fa))


ACCOUNTING_SUMMARY_SQL = f"""
WITH h AS ({INVOICE_HEADERS_SQL}),
t AS (SELECT job_id, CAST(sum(tax) AS DECIMAL(28,2)) AS invoice_tax FROM h GROUP BY job_id),
l AS (SELECT f.* FROM field_accounting f
      JOIN (SELECT job_id, max(modified_at) m FROM field_accounting GROUP BY job_id) x
        ON f.job_id = x.job_id AND f.modified_at = x.m)
SELECT l.job_id, modified_at, total_estimates, total_job_cost, labor_cost, subtrade_cost,
  CAST(gross_profit_pct AS DOUBLE) / 100 AS gross_profit,
  CAST(labor_gp_pct AS DOUBLE) / 100 AS labor_gp,
  CAST(materials_gp_pct AS DOUBLE) / 100 AS materials_gp,
  CAST(subtrade_gp_pct AS DOUBLE) / 100 AS subtrade_gp,
  invoice_tax,
  CASE WHEN total_estimates <= 10000 THEN '0-10K' WHEN total_estimates <= 25000 THEN '10-25K'
       WHEN total_estimates <= 50000 THEN '25-50K' WHEN total_estimates <= 100000 THEN '50-100K'
       ELSE '100K+' END AS estimate_band
FROM l LEFT JOIN t ON l.job_id = t.job_id
"""

# ---------------------------------------------------------------- job documents

JOB_INFO_FIELDS = ("job_number", "job_name", "associated_job_id", "division", "status",
                   "date_added", "date_last_update", "reason_for_closing")


def latest_snapshots(field_jobs: DataFrame) -> DataFrame:
    """Each job id's latest snapshots; ties all survive, identical rows count once."""
    return latest_rows(field_jobs, ["job_id"], "modified_at").distinct()


def job_detail(field_jobs: DataFrame) -> DataFrame:
    """Current job per job number: the highest job id's latest snapshot.

    Both maxima (job id per number, snapshot time per id) are judged over all
    rows; NULL job numbers form one group.
    """
    flat = field_jobs.select("job_id", "modified_at",
                             *[F.col(f"job_info.{c}").alias(c) for c in JOB_INFO_FIELDS])
    top_id = flat.groupBy(F.col("job_number").alias("__n")).agg(F.max("job_id").alias("__id"))
    top_ts = flat.groupBy(F.col("job_id").alias("__j")).agg(F.max("modified_at").alias("__ts"))
    kept = (flat.join(top_id, F.col("job_number").eqNullSafe(F.col("__n"))
                      & (F.col("job_id") == F.col("__id")))
                .join(top_ts, (F.col("job_id") == F.col("__j"))
                      & (F.col("modified_at") == F.col("__ts"))))
    return kept.select(
        "job_id", "modified_at", "job_number", "job_name", "associated_job_id", "division",
        "status", "date_added",
        F.coalesce("date_last_update", "date_added").alias("last_update"),
        "reason_for_closing", F.substring("job_number", 4, 2).alias("job_type")).distinct()


def run_job_detail(spark: SparkSession, root: str) -> DataFrame:
    return job_detail(read_table(spark, root, "field_jobs"))


def publish_job_detail(spark: SparkSession, root: str, out: str) -> str:
    """Write the current field job table, replacing the previous one."""
    return publish(run_job_detail(spark, root), out)


JOB_DETAIL_SQL = """
WITH f AS (SELECT job_id, modified_at, job_info.* FROM field_jobs),
n AS (SELECT job_number, max(job_id) AS mid FROM f GROUP BY job_number),
t AS (SELECT job_id, max(modified_at) AS mts FROM f GROUP BY job_id)
SELECT DISTINCT f.job_id, f.modified_at, f.job_number, job_name, associated_job_id, division,
  status, date_added, coalesce(date_last_update, date_added) AS last_update,
  reason_for_closing, substr(f.job_number, 4, 2) AS job_type
FROM f JOIN n ON f.job_number IS NOT DISTINCT FROM n.job_number AND f.job_id = n.mid
JOIN t ON f.job_id = t.job_id AND f.modified_at = t.mts
"""


def job_customer(field_jobs: DataFrame) -> DataFrame:
    """Customer of each job from its latest snapshot: title-cased name and each address."""
    latest = latest_snapshots(field_jobs.select("job_id", "modified_at", "customer"))
    rows = latest.select("job_id", F.col("customer.individual_id").alias("individual_id"),
                         title_case(full_name("customer.first_name", "customer.last_name"))
                         .alias("customer_name"),
                         F.explode("customer.addresses").alias("a"))
    return rows.select("job_id", "individual_id", "customer_name",
                       *[F.col(f"a.{c}").alias(c) for c in
                         ("line1", "line2", "city", "state", "postal_code", "country")]).distinct()


def run_job_customer(spark: SparkSession, root: str) -> DataFrame:
    return job_customer(read_table(spark, root, "field_jobs"))


def _title_case_sql(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"range(1, length({expr}) + 1), lambda i: CASE WHEN i = 1 OR substr({expr}, i - 1, 1) "
            f"IN (' ', '-', '/', '.', ',') THEN upper(substr({expr}, i, 1)) "
            f"ELSE lower(substr({expr}, i, 1)) END), '') END")


JOB_CUSTOMER_SQL = f"""
WITH l AS (SELECT f.* FROM field_jobs f
      JOIN (SELECT job_id, max(modified_at) m FROM field_jobs GROUP BY job_id) x
        ON f.job_id = x.job_id AND f.modified_at = x.m),
e AS (SELECT job_id, customer.individual_id AS individual_id,
             customer.first_name || ' ' || customer.last_name AS nm,
             unnest(customer.addresses) AS a FROM l)
SELECT DISTINCT job_id, individual_id, {_title_case_sql('nm')} AS customer_name,
  a.line1, a.line2, a.city, a.state, a.postal_code, a.country
FROM e
"""


def job_id_lookup(field_jobs: DataFrame) -> DataFrame:
    """Distinct (job id, job number) pairs from each id's latest snapshots."""
    latest = latest_rows(field_jobs.select("job_id", "modified_at",
                                           F.col("job_info.job_number").alias("job_number")),
                         ["job_id"], "modified_at")
    return latest.select("job_id", "job_number").distinct()


def run_job_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    return job_id_lookup(read_table(spark, root, "field_jobs"))


JOB_ID_LOOKUP_SQL = """
SELECT DISTINCT f.job_id, f.job_info.job_number AS job_number FROM field_jobs f
JOIN (SELECT job_id, max(modified_at) m FROM field_jobs GROUP BY job_id) x
  ON f.job_id = x.job_id AND f.modified_at = x.m
"""


def job_dates(field_jobs: DataFrame) -> DataFrame:
    """One row per milestone entry of each job's latest snapshot holding dates."""
    d = latest_elements(field_jobs, ["job_id"], "modified_at", "dates", "date_index", "d",
                        distinct_snapshots=True)
    return d.select("job_id", "modified_at", "date_index",
                    F.col("d.date_name").alias("date_name"),
                    F.col("d.date_type_id").alias("date_type_id"),
                    F.col("d.value").alias("value"),
                    full_name("d.entered_by.first_name", "d.entered_by.last_name")
                    .alias("entered_by"),
                    F.col("d.when_entered").alias("when_entered"))


def run_job_dates(spark: SparkSession, root: str) -> DataFrame:
    return job_dates(read_table(spark, root, "field_jobs"))


JOB_DATES_SQL = f"""
WITH l AS ({_latest_holding_sql('field_jobs', 'dates', distinct=True)}),
e AS (SELECT job_id, modified_at, generate_subscripts(dates, 1) - 1 AS idx,
             unnest(dates) AS d FROM l)
SELECT job_id, modified_at, CAST(idx AS INTEGER) AS date_index, d.date_name, d.date_type_id,
  d.value, d.entered_by.first_name || ' ' || d.entered_by.last_name AS entered_by,
  d.when_entered
FROM e
"""


def internal_participants(field_jobs: DataFrame) -> DataFrame:
    """Staff on each job: id, full name and role from the latest snapshot holding staff."""
    p = latest_elements(field_jobs, ["job_id"], "modified_at", "internal_participants",
                        "participant_index", "p", distinct_snapshots=True)
    return p.select("job_id", "modified_at", "participant_index",
                    F.col("p.id").alias("participant_id"),
                    full_name("p.first_name", "p.last_name").alias("full_name"),
                    F.col("p.role").alias("role"))


def run_internal_participants(spark: SparkSession, root: str) -> DataFrame:
    return internal_participants(read_table(spark, root, "field_jobs"))


INTERNAL_PARTICIPANTS_SQL = f"""
WITH l AS ({_latest_holding_sql('field_jobs', 'internal_participants', distinct=True)}),
e AS (SELECT job_id, modified_at, generate_subscripts(internal_participants, 1) - 1 AS idx,
             unnest(internal_participants) AS p FROM l)
SELECT job_id, modified_at, CAST(idx AS INTEGER) AS participant_index, p.id AS participant_id,
  p.first_name || ' ' || p.last_name AS full_name, p.role
FROM e
"""


def crm_internal_participants(field_jobs: DataFrame) -> DataFrame:
    """Job staff for the CRM export with first and last names kept apart."""
    p = latest_elements(field_jobs, ["job_id"], "modified_at", "internal_participants",
                        "participant_index", "p", distinct_snapshots=True)
    return p.select("job_id", "participant_index", F.col("p.id").alias("participant_id"),
                    *[F.col(f"p.{c}").alias(c) for c in ("role", "first_name", "last_name")])


def run_crm_internal_participants(spark: SparkSession, root: str) -> DataFrame:
    return crm_internal_participants(read_table(spark, root, "field_jobs"))


CRM_INTERNAL_PARTICIPANTS_SQL = f"""
WITH l AS ({_latest_holding_sql('field_jobs', 'internal_participants', distinct=True)}),
e AS (SELECT job_id, generate_subscripts(internal_participants, 1) - 1 AS idx,
             unnest(internal_participants) AS p FROM l)
SELECT job_id, CAST(idx AS INTEGER) AS participant_index, p.id AS participant_id, p.role,
  p.first_name, p.last_name
FROM e
"""


def _relations(field_jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    companies = latest_elements(field_jobs, ["job_id"], "modified_at", "company_relations",
                                "relation_index", "c", distinct_snapshots=True)
    people = latest_elements(field_jobs, ["job_id"], "modified_at", "individual_relations",
                             "relation_index", "i", distinct_snapshots=True)
    return companies, people


def external_participants(field_jobs: DataFrame) -> DataFrame:
    """First related company of each job with its matching contact and role columns.

    Only the element at index 0 is kept, so a job shows an insurer or an
    administrator, never both.
    """
    companies, people = _relations(field_jobs)
    first_co = companies.filter(F.col("relation_index") == 0).select(
        "job_id", F.col("c.company_id").alias("company_id"),
        F.col("c.company_name").alias("company_name"),
        F.col("c.relationship_type").alias("relationship_type"),
        F.col("c.relationship_type_name").alias("relationship_type_name"))
    first_person = people.filter(F.col("relation_index") == 0).select(
        F.col("job_id").alias("__job"), F.col("i.relationship_type").alias("__type"),
        full_name("i.first_name", "i.last_name").alias("contact_name"))
    joined = first_co.join(first_person, (F.col("job_id") == F.col("__job"))
                           & (F.col("relationship_type") == F.col("__type")), "left")
    name = F.col("relationship_type_name")
    return joined.select(
        "job_id", "company_id", "company_name", "relationship_type", "relationship_type_name",
        "contact_name",
        F.when(name == "Insurance Company", F.col("company_name")).alias("insurer_name"),
        F.when(name == "Third Party Administrator", F.col("company_name"))
        .alias("administrator_name")).distinct()


def run_external_participants(spark: SparkSession, root: str) -> DataFrame:
    return external_participants(read_table(spark, root, "field_jobs"))


_RELATIONS_SQL = f"""
c AS (SELECT job_id, generate_subscripts(company_relations, 1) - 1 AS idx,
             unnest(company_relations) AS c
      FROM ({_latest_holding_sql('field_jobs', 'company_relations', distinct=True)})),
i AS (SELECT job_id, generate_subscripts(individual_relations, 1) - 1 AS idx,
             unnest(individual_relations) AS i
      FROM ({_latest_holding_sql('field_jobs', 'individual_relations', distinct=True)}))
"""

EXTERNAL_PARTICIPANTS_SQL = f"""
WITH {_RELATIONS_SQL}
SELECT DISTINCT c.job_id, c.c.company_id, c.c.company_name, c.c.relationship_type,
  c.c.relationship_type_name, i.i.first_name || ' ' || i.i.last_name AS contact_name,
  CASE WHEN c.c.relationship_type_name = 'Insurance Company' THEN c.c.company_name END
    AS insurer_name,
  CASE WHEN c.c.relationship_type_name = 'Third Party Administrator' THEN c.c.company_name END
    AS administrator_name
FROM c LEFT JOIN i ON c.job_id = i.job_id AND i.idx = 0
  AND c.c.relationship_type = i.i.relationship_type
WHERE c.idx = 0
"""


def crm_external_participants(field_jobs: DataFrame) -> DataFrame:
    """Every related company paired with the contact of the same index and type."""
    companies, people = _relations(field_jobs)
    co = companies.select("job_id", "relation_index",
                          *[F.col(f"c.{c}").alias(c) for c in
                            ("relationship_type", "relationship_type_name", "company_id",
                             "company_name")])
    ppl = people.select(F.col("job_id").alias("__job"), F.col("relation_index").alias("__idx"),
                        F.col("i.relationship_type").alias("__type"),
                        *[F.col(f"i.{c}").alias(c) for c in
                          ("individual_id", "first_name", "last_name")])
    joined = co.join(ppl, (F.col("job_id") == F.col("__job"))
                     & (F.col("relation_index") == F.col("__idx"))
                     & (F.col("relationship_type") == F.col("__type")), "inner")
    return joined.select("job_id", "relation_index", "relationship_type",
                         "relationship_type_name", "company_id", "company_name",
                         "individual_id", "first_name", "last_name")


def run_crm_external_participants(spark: SparkSession, root: str) -> DataFrame:
    return crm_external_participants(read_table(spark, root, "field_jobs"))


CRM_EXTERNAL_PARTICIPANTS_SQL = f"""
WITH {_RELATIONS_SQL}
SELECT c.job_id, CAST(c.idx AS INTEGER) AS relation_index, c.c.relationship_type,
  c.c.relationship_type_name, c.c.company_id, c.c.company_name, i.i.individual_id,
  i.i.first_name, i.i.last_name
FROM c JOIN i ON c.job_id = i.job_id AND c.idx = i.idx
  AND c.c.relationship_type = i.i.relationship_type
"""


def crm_jobs(field_jobs: DataFrame) -> DataFrame:
    """Latest job snapshot flattened for the CRM export."""
    latest = latest_snapshots(field_jobs)
    return latest.select("job_id", "modified_at",
                         *[F.col(f"job_info.{c}").alias(c) for c in JOB_INFO_FIELDS],
                         F.col("customer.individual_id").alias("customer_id"),
                         F.col("customer.first_name").alias("customer_first_name"),
                         F.col("customer.last_name").alias("customer_last_name"))


def run_crm_jobs(spark: SparkSession, root: str) -> DataFrame:
    return crm_jobs(read_table(spark, root, "field_jobs"))


def publish_crm_jobs(spark: SparkSession, root: str, out: str) -> str:
    """Write the CRM job export folder, replacing the previous export."""
    return publish(run_crm_jobs(spark, root), out)


CRM_JOBS_SQL = """
WITH l AS (SELECT DISTINCT f.* FROM field_jobs f
      JOIN (SELECT job_id, max(modified_at) m FROM field_jobs GROUP BY job_id) x
        ON f.job_id = x.job_id AND f.modified_at = x.m)
SELECT job_id, modified_at, job_info.job_number, job_info.job_name, job_info.associated_job_id,
  job_info.division, job_info.status, job_info.date_added, job_info.date_last_update,
  job_info.reason_for_closing, customer.individual_id AS customer_id,
  customer.first_name AS customer_first_name, customer.last_name AS customer_last_name
FROM l
"""

# ---------------------------------------------------------------- pivots

# Staff roles as the field system spells them, with the output column of each.
STAFF_ROLES = (
    ("accounting", "Accounting"),
    ("supervisor", "Supervisor"),
    ("general_manager", "General Manager"),
    ("program_coordinator", "Program Coordinator"),
    ("operations_manager", "Operations Manager"),
    ("quality_control", "QualityControl"),
    ("estimator", "Estimator"),
    ("coordinator", "Coordinator"),
    ("marketing", "Marketing"),
    ("business_manager", "Business Manager"),
    ("received_by", "ReceivedBy"),
    ("rss", "RSS"),
    ("remote_estimating", "Remote Estimating"),
)
# Second spelling of the operations-manager role, used when the first has no name.
OPS_MANAGER_ALIAS = "Ops. Manager"


def participants_pivot(participants: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per job with the staff name in each role (greatest name per role).

    A single grouped pass with one conditional maximum per role.
    """
    aggs = [F.max(F.when(F.col("role") == role, F.col("full_name"))).alias(name)
            for name, role in STAFF_ROLES]
    aggs.append(F.max(F.when(F.col("role") == OPS_MANAGER_ALIAS, F.col("full_name")))
                .alias("__ops"))
    pivot = (participants.groupBy("job_id").agg(*aggs)
             .withColumn("operations_manager", F.coalesce("operations_manager", "__ops"))
             .drop("__ops"))
    return (pivot.join(lookup, "job_id", "left")
            .select("job_id", "job_number", *[name for name, _ in STAFF_ROLES]))


def run_participants_pivot(spark: SparkSession, root: str) -> DataFrame:
    fj = read_table(spark, root, "field_jobs")
    return participants_pivot(internal_participants(fj), job_id_lookup(fj))


PARTICIPANTS_PIVOT_SQL = f"""
WITH p AS ({INTERNAL_PARTICIPANTS_SQL}),
k AS ({JOB_ID_LOOKUP_SQL}),
g AS (SELECT job_id,
  {', '.join(f"max(full_name) FILTER (WHERE role = '{role}') AS {name}"
             for name, role in STAFF_ROLES)},
  max(full_name) FILTER (WHERE role = '{OPS_MANAGER_ALIAS}') AS ops_alias
  FROM p GROUP BY job_id)
SELECT g.job_id, k.job_number,
  {', '.join('coalesce(operations_manager, ops_alias) AS operations_manager'
             if name == 'operations_manager' else name for name, _ in STAFF_ROLES)}
FROM g LEFT JOIN k ON g.job_id = k.job_id
"""

# Milestone names as the field system spells them, with the output column of each.
MILESTONES = (
    ("received", "Date Received"),
    ("contacted", "Date Contacted"),
    ("inspected", "Date Inspected"),
    ("estimate_sent", "Date Estimate Sent"),
    ("work_authorized", "Date of Work Authorization"),
    ("estimate_approved", "Date Estimate Approved"),
    ("started", "Date Started"),
    ("majority_complete", "Date of Majority Completion"),
    ("cos", "Date of COS"),
    ("paid", "Date Paid"),
    ("closed", "Date Closed"),
    ("inventoried", "Date Inventoried"),
    ("target_completion", "Date Target Completion"),
    ("into_production", "Into Production Date"),
    ("invoiced", "Date Invoiced"),
    ("date_of_loss", "Date of Loss"),
    ("target_start", "Target Start Date"),
)


def milestone_pivot(dates: DataFrame) -> DataFrame:
    """Earliest date of each key milestone per job, one column per milestone."""
    return dates.groupBy("job_id").agg(
        *[F.min(F.when(F.col("date_name") == label, F.col("value"))).alias(name)
          for name, label in MILESTONES])


def run_milestone_pivot(spark: SparkSession, root: str) -> DataFrame:
    return milestone_pivot(job_dates(read_table(spark, root, "field_jobs")))


MILESTONE_PIVOT_SQL = f"""
WITH d AS ({JOB_DATES_SQL})
SELECT job_id,
  {', '.join(f"min(value) FILTER (WHERE date_name = '{label}') AS {name}"
             for name, label in MILESTONES)}
FROM d GROUP BY job_id
"""

# Day lags between milestones: (output column, from milestone, to milestone).
# Two lags keep the argument order of their established definitions, which
# runs opposite to their names.
CYCLE_LAGS = (
    ("received_to_contact", "received", "contacted"),
    ("received_to_inspected", "received", "inspected"),
    ("production_cycle", "started", "majority_complete"),
    ("invoice_lag", "majority_complete", "invoiced"),
    ("collection_lag", "invoiced", "closed"),
    ("full_cycle", "received", "majority_complete"),
    ("received_to_date_inspected", "received", "inspected"),
    ("received_to_date_estimate_approved", "received", "estimate_approved"),
    ("started_to_majority_complete", "started", "majority_complete"),
    ("received_to_started", "received", "started"),
    ("received_to_work_auth", "received", "work_authorized"),
    ("work_auth_to_estimate_approved", "work_authorized", "estimate_approved"),
    ("estimate_approved_to_cos", "cos", "estimate_approved"),
    ("estimate_approved_to_majority_complete", "majority_complete", "estimate_approved"),
    ("received_to_cos", "received", "cos"),
)
EMERGENCY_TYPE = "02"
REBUILD_TYPE = "04"


def milestone_cycle_times(pivot: DataFrame, lookup: DataFrame, detail: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """Milestone dates per job with the day lags between them and a past-target-start flag.

    Lags count midnights crossed (calendar days).  The estimate lag runs from
    majority completion for emergency jobs, otherwise from receipt.
    """
    job_type = detail.select(F.col("job_id").alias("__jid"),
                             F.col("job_type").alias("detail_job_type")).distinct()
    base = (pivot.join(lookup, "job_id", "left")
            .join(job_type, F.col("job_id") == F.col("__jid"), "left").drop("__jid"))

    def lag(a: str, b: str):
        return F.datediff(F.to_date(b), F.to_date(a))

    estimate_lag = F.when(F.col("detail_job_type") == EMERGENCY_TYPE,
                          lag("majority_complete", "estimate_sent")).otherwise(
        lag("received", "estimate_sent"))
    return base.select(
        "job_id", "job_number", F.col("detail_job_type").alias("job_type"),
        *[name for name, _ in MILESTONES],
        estimate_lag.alias("estimate_repair_lag"),
        *[lag(a, b).alias(name) for name, a, b in CYCLE_LAGS],
        F.coalesce(F.to_date("target_start") < F.lit(as_of), F.lit(False))
        .alias("past_target_start"))


def run_milestone_cycle_times(spark: SparkSession, root: str,
                              as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    fj = read_table(spark, root, "field_jobs")
    return milestone_cycle_times(milestone_pivot(job_dates(fj)), job_id_lookup(fj),
                                 job_detail(fj), as_of)


def _cycle_times_sql(as_of: dt.date = dt.date(2026, 6, 30)) -> str:
    lags = ",\n  ".join(
        f"CAST(CAST({b} AS DATE) - CAST({a} AS DATE) AS INTEGER) AS {name}"
        for name, a, b in CYCLE_LAGS)
    return f"""
WITH p AS ({MILESTONE_PIVOT_SQL}), k AS ({JOB_ID_LOOKUP_SQL}),
t AS (SELECT DISTINCT job_id AS jid, job_type AS detail_job_type FROM ({JOB_DETAIL_SQL}))
SELECT p.job_id, k.job_number, t.detail_job_type AS job_type,
  {', '.join('p.' + name for name, _ in MILESTONES)},
  CASE WHEN t.detail_job_type = '{EMERGENCY_TYPE}'
       THEN CAST(CAST(estimate_sent AS DATE) - CAST(majority_complete AS DATE) AS INTEGER)
       ELSE CAST(CAST(estimate_sent AS DATE) - CAST(received AS DATE) AS INTEGER)
  END AS estimate_repair_lag,
  {lags},
  coalesce(CAST(target_start AS DATE) < DATE '{as_of.isoformat()}', false) AS past_target_start
FROM p LEFT JOIN k ON p.job_id = k.job_id LEFT JOIN t ON p.job_id = t.jid
"""


MILESTONE_CYCLE_TIMES_SQL = _cycle_times_sql()

# Field statuses of a job that is open and won.
OPEN_STATUSES = ("Work in Progress", "Invoice Pending", "Pre-Production", "Accounts Receivable",
                 "Waiting for Final Closure", "Completed without Paperwork")
# Closing reason of a job paid in full; it is stored with and without a trailing space.
PAID_IN_FULL = ("Completed – Paid in Full", "Completed – Paid in Full ")


def won_jobs(detail: DataFrame, pivot: DataFrame) -> DataFrame:
    """Field jobs that were won: open, or closed, paid in full and majority complete."""
    joined = detail.join(pivot.select("job_id", "majority_complete"), "job_id", "inner")
    won = (F.col("status").isin(*OPEN_STATUSES)
           | ((F.col("status") == "Closed") & F.col("majority_complete").isNotNull()
              & F.col("reason_for_closing").isin(*PAID_IN_FULL)))
    return joined.filter(won)


def job_conversion(detail: DataFrame, pivot: DataFrame) -> DataFrame:
    """Pairs each won job with its won associated job and flags conversions.

    Potential: the first job is an emergency job.  Converted: both jobs are
    emergency or rebuild jobs.
    """
    won = won_jobs(detail, pivot)
    initial = won.select(F.col("job_id").alias("initial_job_id"),
                         F.col("job_number").alias("initial_job_number"),
                         F.col("job_type").alias("initial_job_type"),
                         F.col("status").alias("initial_job_status"),
                         F.col("reason_for_closing").alias("initial_close_reason"),
                         F.col("associated_job_id").alias("__assoc"))
    assoc = won.select(F.col("job_id").alias("associated_job_id"),
                       F.col("job_number").alias("associated_job_number"),
                       F.col("job_type").alias("associated_job_type"),
                       F.col("status").alias("associated_job_status"),
                       F.col("reason_for_closing").alias("associated_close_reason"),
                       F.col("job_name").alias("associated_job_name"))
    pairs = initial.join(assoc, F.col("__assoc") == F.col("associated_job_id"), "inner").drop(
        "__assoc")
    pair_types = (EMERGENCY_TYPE, REBUILD_TYPE)
    return pairs.withColumns({
        "potential_conversion": F.col("initial_job_type") == EMERGENCY_TYPE,
        "rebuild_conversion": F.col("initial_job_type").isin(*pair_types)
        & F.col("associated_job_type").isin(*pair_types),
    })


def run_job_conversion(spark: SparkSession, root: str) -> DataFrame:
    fj = read_table(spark, root, "field_jobs")
    return job_conversion(job_detail(fj), milestone_pivot(job_dates(fj)))


def open_leads(detail: DataFrame, job_versions: DataFrame) -> DataFrame:
    """Field jobs whose number the accounting system does not know yet."""
    known = active_rows(job_versions).select(F.col("job").alias("__job"))
    return (detail.join(known, F.col("job_number") == F.col("__job"), "left_anti")
            .select("job_id", "job_number", "job_name", "status", "date_added"))


def run_open_leads(spark: SparkSession, root: str) -> DataFrame:
    return open_leads(job_detail(read_table(spark, root, "field_jobs")),
                      read_table(spark, root, "job_versions"))


OPEN_LEADS_SQL = f"""
WITH d AS ({JOB_DETAIL_SQL})
SELECT job_id, job_number, job_name, status, date_added FROM d
WHERE NOT EXISTS (SELECT 1 FROM job_versions v WHERE v.is_active AND v.job = d.job_number)
"""


# Field statuses that count as not started in the funnel.
UNSTARTED_STATUSES = ("Unknown Status", "Pending Sales")
# Closing reason that takes a job out of the conversion funnel.
INTERNAL_ERROR = "Internal Error"
# Job-number prefix of jobs left out of the conversion funnel.
EXCLUDED_PREFIX = "-PAS"


def job_funnel(detail: DataFrame, conversion: DataFrame, summary: DataFrame) -> DataFrame:
    """Field job detail for the sales funnel.

    Adds the converted partner (from pairs flagged as rebuild conversions),
    whether the job number is numeric once dashes are removed, a funnel
    status (Unsold when closed at zero cost, else Closed; Unstarted for unknown
    status and pending sales; else WIP) and the potential-conversion flag: an
    emergency job (number not starting with ``-PAS``) whose partner is a
    rebuild, or that has no partner and is open, or closed for any reason but
    an internal error.  A job with several converted partners has a row for each.
    """
    partner = conversion.filter(F.col("rebuild_conversion")).select(
        F.col("initial_job_id").alias("__jid"),
        F.col("associated_job_id").alias("partner_job_id"),
        F.col("associated_job_number").alias("partner_job_number"),
        F.col("associated_job_type").alias("partner_job_type")).distinct()
    cost = summary.groupBy(F.col("job_id").alias("__cid")).agg(
        F.max("total_job_cost").alias("total_job_cost"))
    joined = (detail.join(partner, F.col("job_id") == F.col("__jid"), "left")
              .join(cost, F.col("job_id") == F.col("__cid"), "left").drop("__jid", "__cid"))
    digits = F.regexp_replace("job_number", "-", "")
    numeric = (digits.try_cast("double").isNotNull() & ~F.trim(digits).rlike("[dDfF]$"))
    status = (F.when((F.col("status") == "Closed") & (F.col("total_job_cost") == 0), "Unsold")
              .when(F.col("status") == "Closed", "Closed")
              .when(F.col("status").isin(*UNSTARTED_STATUSES), "Unstarted")
              .otherwise("WIP"))
    no_partner = (F.when(F.col("status").isin(*OPEN_STATUSES), True)
                  .when(F.col("status") == "Closed",
                        F.coalesce(F.col("reason_for_closing") != INTERNAL_ERROR, F.lit(True)))
                  .otherwise(False))
    in_funnel = ((F.col("job_type") == EMERGENCY_TYPE)
                 & ~F.col("job_number").startswith(EXCLUDED_PREFIX))
    potential = (F.when(~in_funnel, False)
                 .when(F.col("partner_job_type") == REBUILD_TYPE, True)
                 .when(F.col("partner_job_type").isNull(), no_partner)
                 .otherwise(False))
    return joined.select(
        "job_id", "job_number", "job_name", "job_type", "division", "status",
        "reason_for_closing", "date_added", "last_update", "associated_job_id",
        "partner_job_id", "partner_job_number", "total_job_cost",
        F.coalesce(numeric, F.lit(False)).alias("numeric_job_number"),
        status.alias("funnel_status"),
        F.coalesce(potential, F.lit(False)).alias("potential_conversion"))


def run_job_funnel(spark: SparkSession, root: str) -> DataFrame:
    fj = read_table(spark, root, "field_jobs")
    fa = read_table(spark, root, "field_accounting")
    detail = job_detail(fj)
    conversion = job_conversion(detail, milestone_pivot(job_dates(fj)))
    return job_funnel(detail, conversion, accounting_summary(fa, invoice_headers(fa)))


def staff_name_comparison(pivot: DataFrame, job_versions: DataFrame) -> DataFrame:
    """Field staff names beside the accounting job master's, for manual clean-up."""
    jobs = active_rows(job_versions).select(
        F.col("job").alias("__job"), "dbid", F.col("supervisor").alias("acct_supervisor"),
        F.col("estimator").alias("acct_estimator"),
        F.col("coordinator").alias("acct_coordinator"))
    joined = pivot.join(jobs, F.col("job_number") == F.col("__job"), "left")
    match = (F.col("supervisor").isNotNull() & F.col("acct_supervisor").isNotNull()
             & (F.col("supervisor") == F.col("acct_supervisor")))
    return joined.select(
        "job_id", "job_number", F.col("supervisor").alias("field_supervisor"),
        F.col("estimator").alias("field_estimator"),
        F.col("coordinator").alias("field_coordinator"), "dbid",
        F.col("acct_supervisor").alias("supervisor"), F.col("acct_estimator").alias("estimator"),
        F.col("acct_coordinator").alias("coordinator"),
        F.coalesce(match, F.lit(False)).alias("names_match"))


def run_staff_name_comparison(spark: SparkSession, root: str) -> DataFrame:
    fj = read_table(spark, root, "field_jobs")
    pivot = participants_pivot(internal_participants(fj), job_id_lookup(fj))
    return staff_name_comparison(pivot, read_table(spark, root, "job_versions"))


STAFF_NAME_COMPARISON_SQL = f"""
WITH p AS ({PARTICIPANTS_PIVOT_SQL})
SELECT p.job_id, p.job_number, p.supervisor AS field_supervisor, p.estimator AS field_estimator,
  p.coordinator AS field_coordinator, v.dbid, v.supervisor, v.estimator, v.coordinator,
  coalesce(p.supervisor IS NOT NULL AND v.supervisor IS NOT NULL
           AND p.supervisor = v.supervisor, false) AS names_match
FROM p LEFT JOIN (SELECT * FROM job_versions WHERE is_active) v ON p.job_number = v.job
"""


def staff_name_suggestions(pivot: DataFrame, job_versions: DataFrame,
                           max_distance: int = 2) -> DataFrame:
    """Accounting spellings for field-system staff names that the job master lacks.

    Names are compared without regard to case and extra white space.  ``rank``
    orders a name's suggestions by distance, then by spelling; a name without
    any has one row of NULLs.
    """
    def staff(df: DataFrame) -> DataFrame:
        names = F.explode(F.array("supervisor", "estimator", "coordinator"))
        return (df.select(names.alias("stored")).distinct()
                .withColumn("name", compared_name("stored")).where("name <> ''"))

    known = staff(active_rows(job_versions))
    unknown = staff(pivot).join(known.select("name"), "name", "left_anti")
    close = similar_names(unknown.select("name").distinct(), known.select("name").distinct(),
                          max_distance)
    spelled = close.join(known, F.col("right_name") == F.col("name")).select(
        "left_name", F.col("stored").alias("accounting_name"), "distance")
    best = Window.partitionBy("field_name").orderBy("distance", "accounting_name")
    return (unknown.join(spelled, F.col("name") == F.col("left_name"), "left")
            .select(F.col("stored").alias("field_name"), "accounting_name", "distance")
            .withColumn("rank", F.when(F.col("distance").isNotNull(), F.row_number().over(best))))


def run_staff_name_suggestions(spark: SparkSession, root: str,
                               max_distance: int = 2) -> DataFrame:
    return staff_name_suggestions(run_participants_pivot(spark, root),
                                  read_table(spark, root, "job_versions"), max_distance)


# Milestones in the order in which a job should pass them.
EXPECTED_STEPS = ("received", "contacted", "inspected", "work_authorized", "estimate_approved",
                  "started", "majority_complete", "cos", "invoiced", "closed")


def milestone_paths(dates: DataFrame) -> DataFrame:
    """The order in which each job passed its milestones and how it departs from the expected one.

    ``path`` lists the steps by time.  ``skipped`` steps have no date although a
    later one has, ``repeated`` ones have several, and ``out_of_order`` ones
    were first reached before a step that should come sooner.  ``path_jobs``
    counts the jobs with the same path.
    """
    labels = dict(MILESTONES)
    place = F.lit(None).cast("int")
    for k, step in enumerate(EXPECTED_STEPS):
        place = F.when(F.col("date_name") == labels[step], k).otherwise(place)
    steps = (dates.where(F.col("value").isNotNull()).select("job_id", "value", place.alias("place"))
             .where("place IS NOT NULL").distinct())
    jobs = steps.groupBy("job_id").agg(
        F.array_sort(F.collect_list(F.struct("value", "place"))).alias("passed"),
        F.max("place").alias("furthest"),
        *[F.min(F.when(F.col("place") == k, F.col("value"))).alias(step)
          for k, step in enumerate(EXPECTED_STEPS)],
        *[F.count_if(F.col("place") == k).alias(f"times_{step}")
          for k, step in enumerate(EXPECTED_STEPS)])

    def listed(test) -> Column:
        return F.array_join(F.array_compact(F.array(*[
            F.when(test(k, step), step) for k, step in enumerate(EXPECTED_STEPS)])), ",")

    def too_early(k: int, step: str) -> Column:
        sooner = [F.col(x) for x in EXPECTED_STEPS[:k]]
        return F.col(step) < (F.greatest(*sooner) if k > 1 else sooner[0]) if k else F.lit(False)

    names = F.array(*[F.lit(step) for step in EXPECTED_STEPS])
    paths = jobs.select(
        "job_id", F.array_join(F.transform("passed", lambda x: names[x["place"]]), ">").alias("path"),
        listed(lambda k, step: F.col(step).isNull() & (F.col("furthest") > k)).alias("skipped"),
        listed(lambda k, step: F.col(f"times_{step}") > 1).alias("repeated"),
        listed(too_early).alias("out_of_order"))
    common = paths.groupBy(F.col("path").alias("same_path")).agg(F.count(F.lit(1)).alias("path_jobs"))
    return paths.join(common, F.col("path") == F.col("same_path")).drop("same_path")


def run_milestone_paths(spark: SparkSession, root: str) -> DataFrame:
    return milestone_paths(job_dates(read_table(spark, root, "field_jobs")))
