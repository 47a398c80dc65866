"""Accounting job master: status, contract, cost rates and week-over-week figures.

The job master is a versioned table.  Reports read the active version of each
job; the weekly comparison reads the version valid last Sunday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import (
    left, ntz, previous_sunday, report_status, right, size_band, total_contract,
)
from tallyline.operators.snapshots import active_rows, live_rows, version_at
from tallyline.sources.sinks import publish
from tallyline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 6, 30)


def new_date() -> Column:
    """Reporting date of a job by its report status.

    WIP: the later of revised and actual start, or revised then estimated
    start when there is no actual start.  Complete: revised completion.
    Closed: actual, else revised completion.  Unstarted: NULL.
    """
    rs = F.col("report_status")
    actual, revised = F.col("actual_start_date"), F.col("revised_start_date")
    wip = F.when(actual.isNull(), F.coalesce(revised, F.col("estimated_start_date"))).otherwise(
        F.greatest(revised, actual))
    return (F.when(rs == "WIP", wip)
            .when(rs == "Complete", F.col("revised_comp_date"))
            .when(rs == "Closed", F.coalesce("actual_complete_date", "revised_comp_date")))


def with_job_status(jobs: DataFrame) -> DataFrame:
    """Add report status, total contract and new date to job master rows."""
    return (jobs.withColumn("report_status", report_status())
                .withColumn("total_contract", total_contract())
                .withColumn("new_date", new_date()))


def job_data_lean(job_versions: DataFrame) -> DataFrame:
    """Active job rows with report status, total contract, new date and size band."""
    jobs = with_job_status(active_rows(job_versions))
    return jobs.select("job", "dbid", "status", "report_status", "total_contract", "new_date",
                       F.datediff("revised_comp_date", "revised_start_date")
                       .alias("production_cycle"),
                       size_band("total_contract").alias("size_band"))


def run_job_data_lean(spark: SparkSession, root: str) -> DataFrame:
    return job_data_lean(read_table(spark, root, "job_versions"))


def publish_job_data_lean(spark: SparkSession, root: str, out: str) -> str:
    """Write the job table partitioned by company, replacing the previous one."""
    return publish(run_job_data_lean(spark, root), out, partition_by=["dbid"])


_STATUS_SQL = """
CASE WHEN status = 'Unstarted' THEN 'Unstarted' WHEN status = 'Closed' THEN 'Closed'
     WHEN coalesce(job_complete, false) THEN 'Complete' ELSE 'WIP' END"""
_CONTRACT_SQL = """
CASE WHEN revised_contract_amount = 0 THEN co_request_contract_changes + size
     ELSE revised_contract_amount + co_request_contract_changes END"""


def _band_sql(expr: str) -> str:
    return (f"CASE WHEN {expr} <= 10000 THEN '0-10K' WHEN {expr} <= 25000 THEN '10-25K' "
            f"WHEN {expr} <= 50000 THEN '25-50K' WHEN {expr} <= 100000 THEN '50-100K' "
            f"ELSE '100K+' END")


JOB_DATA_LEAN_SQL = f"""
WITH j AS (SELECT *, {_STATUS_SQL} AS report_status, {_CONTRACT_SQL} AS total_contract
           FROM job_versions WHERE is_active)
SELECT job, dbid, status, report_status, total_contract,
  CASE WHEN report_status = 'WIP' THEN
         CASE WHEN actual_start_date IS NULL THEN coalesce(revised_start_date, estimated_start_date)
              WHEN revised_start_date IS NULL OR actual_start_date > revised_start_date
                THEN actual_start_date ELSE revised_start_date END
       WHEN report_status = 'Complete' THEN revised_comp_date
       WHEN report_status = 'Closed' THEN coalesce(actual_complete_date, revised_comp_date)
  END AS new_date,
  CAST(revised_comp_date - revised_start_date AS INTEGER) AS production_cycle,
  {_band_sql('total_contract')} AS size_band
FROM j
"""


def rebuild_conversion(job_versions: DataFrame) -> DataFrame:
    """Flag emergency (type 02) jobs that have a rebuild (type 04) sharing year and serial.

    The match counts come from a grouped count joined back by key, so the
    ``n/a`` key shared by most jobs is counted with a partial aggregation rather
    than a window over one huge partition.
    """
    jobs = active_rows(job_versions).withColumn(
        "match_key", F.when(F.col("job_type").isin("02", "04"),
                            F.concat(left("job", 2), right("job", 5))).otherwise("n/a"))
    counts = jobs.groupBy(F.col("match_key").alias("__k")).agg(
        F.count(F.lit(1)).alias("match_count"))
    flag = (F.when(F.col("job_type").isNotNull() & (F.col("job_type") != "02"), "n/a")
            .when(F.col("match_count") > 1, "Converted").otherwise("Not Converted"))
    return (jobs.join(counts, F.col("match_key") == F.col("__k"), "inner")
            .select("job", "dbid", "job_type", "match_key", "match_count",
                    flag.alias("rebuild_conversion")))


def run_rebuild_conversion(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_conversion(read_table(spark, root, "job_versions"))


REBUILD_CONVERSION_SQL = """
WITH j AS (SELECT *, CASE WHEN job_type IN ('02', '04') THEN left(job, 2) || right(job, 5)
                          ELSE 'n/a' END AS match_key
           FROM job_versions WHERE is_active),
c AS (SELECT match_key, count(*) AS match_count FROM j GROUP BY match_key)
SELECT job, dbid, job_type, j.match_key, match_count,
  CASE WHEN job_type IS NOT NULL AND job_type <> '02' THEN 'n/a'
       WHEN match_count > 1 THEN 'Converted' ELSE 'Not Converted' END AS rebuild_conversion
FROM j JOIN c ON j.match_key = c.match_key
"""


def job_prior_week(job_versions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Job versions as they stood at 00:00 on the last Sunday before ``as_of``."""
    t = dt.datetime.combine(previous_sunday(as_of), dt.time())
    jobs = version_at(job_versions, t)
    return jobs.select("job", "dbid", "status", report_status().alias("report_status"),
                       total_contract().alias("total_contract"),
                       ntz(t).alias("snapshot_date"))


def run_job_prior_week(spark: SparkSession, root: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return job_prior_week(read_table(spark, root, "job_versions"), as_of)


def _prior_week_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    t = previous_sunday(as_of).isoformat()
    return f"""
SELECT job, dbid, status, {_STATUS_SQL} AS report_status, {_CONTRACT_SQL} AS total_contract,
  TIMESTAMP '{t} 00:00:00' AS snapshot_date
FROM job_versions
WHERE valid_from <= TIMESTAMP '{t} 00:00:00' AND TIMESTAMP '{t} 00:00:00' <= valid_to
"""


JOB_PRIOR_WEEK_SQL = _prior_week_sql()

# Company whose older jobs use a flat rate and whose newer jobs use the
# prevailing-wage or alternative band cards.
SPECIAL_COMPANY = "HARBOR"
# Flat estimated-cost rate of the special company's jobs up to year 23.
FLAT_RATE = "0.4"


def estimated_cost_rate(job_versions: DataFrame, rate_cards: DataFrame,
                        special_company: str = SPECIAL_COMPANY) -> DataFrame:
    """Estimated cost as a share of contract for each active job.

    First match wins: the job's own override when above 0; the flat rate for
    the special company's jobs of year 23 or earlier; the division card for
    other jobs of year 23 or earlier; from year 24 the type-and-band card for
    other companies, and for the special company the prevailing card when
    daily entry is required, else its alternative band card.  Several
    matching card rows give several rates.  Jobs meet the cards on card,
    company and division or type; limits are tested on those few rows.
    """
    jobs = with_job_status(active_rows(job_versions)).select(
        "job", "dbid", "job_type", "daily_entry_control", "cost_rate_override",
        "total_contract",
        F.substring("job", 1, 2).try_cast("int").alias("year"),
        F.substring("job", 7, 2).alias("division"))
    special = F.col("dbid") == special_company
    year = F.col("year")
    rule = (F.when(F.col("cost_rate_override") > 0, 1)
            .when(special & (year <= 23), 2)
            .when(year <= 23, 3)
            .when(~special & (year >= 24), 4)
            .when(special & (year >= 24) & (F.col("daily_entry_control") == "Y"), 5)
            .when(special & (year >= 24), 6)
            .otherwise(0))
    jobs = jobs.withColumn("rule", rule)
    r = F.col("rule")
    jobs = jobs.withColumn("its_card", F.when(r == 3, "division").when(r == 4, "band").when(
        r == 5, "prevailing").when(r == 6, "band_alt")).withColumn(
        "its_code", F.when(r == 3, F.col("division")).otherwise(F.col("job_type")))
    cards = rate_cards.select(
        "card", F.col("dbid").alias("c_dbid"), "lower_limit", "upper_limit",
        F.when(F.col("card") == "division", F.col("division")).otherwise(F.col("type_number"))
        .alias("code"), F.col("cost_rate").alias("c_rate"))
    in_band = (~F.col("card").isin("band", "band_alt")
               | F.col("total_contract").between(F.col("lower_limit"), F.col("upper_limit")))
    joined = jobs.join(cards, (F.col("its_card") == F.col("card")) & (F.col("dbid") == F.col("c_dbid"))
                       & (F.col("its_code") == F.col("code")) & in_band, "left")
    rate = (F.when(r == 1, F.col("cost_rate_override"))
            .when(r == 2, F.lit(FLAT_RATE).cast("decimal(9,6)"))
            .otherwise(F.col("c_rate")))
    return joined.select("job", "dbid", rate.alias("cost_rate")).distinct()


def run_estimated_cost_rate(spark: SparkSession, root: str) -> DataFrame:
    return estimated_cost_rate(read_table(spark, root, "job_versions"),
                               read_table(spark, root, "rate_cards"))


ESTIMATED_COST_RATE_SQL = f"""
WITH j AS (SELECT job, dbid, job_type, daily_entry_control, cost_rate_override,
             {_CONTRACT_SQL} AS total_contract, TRY_CAST(substr(job, 1, 2) AS INTEGER) AS year,
             substr(job, 7, 2) AS division
           FROM job_versions WHERE is_active),
r AS (SELECT *, CASE WHEN cost_rate_override > 0 THEN 1
        WHEN dbid = '{SPECIAL_COMPANY}' AND year <= 23 THEN 2
        WHEN year <= 23 THEN 3
        WHEN dbid <> '{SPECIAL_COMPANY}' AND year >= 24 THEN 4
        WHEN dbid = '{SPECIAL_COMPANY}' AND year >= 24 AND daily_entry_control = 'Y' THEN 5
        WHEN dbid = '{SPECIAL_COMPANY}' AND year >= 24 THEN 6 ELSE 0 END AS rule FROM j)
SELECT DISTINCT r.job, r.dbid,
  CASE WHEN rule = 1 THEN cost_rate_override WHEN rule = 2 THEN CAST({FLAT_RATE} AS DECIMAL(9,6))
       ELSE c.cost_rate END AS cost_rate
FROM r LEFT JOIN rate_cards c ON c.dbid = r.dbid AND (
  (rule = 3 AND c.card = 'division' AND c.division = r.division)
  OR (rule = 4 AND c.card = 'band' AND c.type_number = r.job_type
      AND c.lower_limit <= r.total_contract AND r.total_contract <= c.upper_limit)
  OR (rule = 5 AND c.card = 'prevailing' AND c.type_number = r.job_type)
  OR (rule = 6 AND c.card = 'band_alt' AND c.type_number = r.job_type
      AND c.lower_limit <= r.total_contract AND r.total_contract <= c.upper_limit))
"""


def job_data_prepared(job_versions: DataFrame, customer_master: DataFrame,
                      rates: DataFrame) -> DataFrame:
    """Active jobs with customer name and cost rate, joined on partial keys as the source does.

    The customer join ignores the company and the rate join uses the job
    number alone, so a code or number held by two companies multiplies rows;
    that is intended and exposed by the row-count checks.
    """
    jobs = with_job_status(active_rows(job_versions))
    customers = live_rows(customer_master).select(F.col("customer").alias("__cust"),
                                                  F.col("name").alias("customer_name"))
    rate = rates.select(F.col("job").alias("__job"), "cost_rate")
    return (jobs.join(customers, F.col("ar_customer") == F.col("__cust"), "left")
            .join(rate, F.col("job") == F.col("__job"), "left")
            .select("job", "dbid", "report_status", "total_contract", "customer_name",
                    "cost_rate"))


def run_job_data_prepared(spark: SparkSession, root: str) -> DataFrame:
    jv = read_table(spark, root, "job_versions")
    return job_data_prepared(jv, read_table(spark, root, "customer_master"),
                             estimated_cost_rate(jv, read_table(spark, root, "rate_cards")))


JOB_DATA_PREPARED_SQL = f"""
WITH j AS (SELECT *, {_STATUS_SQL} AS report_status, {_CONTRACT_SQL} AS total_contract
           FROM job_versions WHERE is_active),
c AS (SELECT customer, name FROM customer_master WHERE is_deleted = false),
r AS ({ESTIMATED_COST_RATE_SQL})
SELECT j.job, j.dbid, report_status, total_contract, c.name AS customer_name, r.cost_rate
FROM j LEFT JOIN c ON j.ar_customer = c.customer LEFT JOIN r ON j.job = r.job
"""


def job_week_over_week(prepared: DataFrame, prior: DataFrame) -> DataFrame:
    """Current job figures beside last Sunday's, joined on job and company."""
    p = prior.select(F.col("job").alias("__job"), F.col("dbid").alias("__dbid"),
                     F.col("report_status").alias("prior_report_status"),
                     F.col("total_contract").alias("prior_total_contract"))
    return (prepared.join(p, (F.col("job") == F.col("__job")) & (F.col("dbid") == F.col("__dbid")),
                          "left")
            .select("job", "dbid", "report_status", "total_contract", "customer_name",
                    "cost_rate", "prior_report_status", "prior_total_contract",
                    (F.col("total_contract") - F.col("prior_total_contract"))
                    .alias("contract_change")))


def run_job_week_over_week(spark: SparkSession, root: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    jv = read_table(spark, root, "job_versions")
    prepared = job_data_prepared(jv, read_table(spark, root, "customer_master"),
                                 estimated_cost_rate(jv, read_table(spark, root, "rate_cards")))
    return job_week_over_week(prepared, job_prior_week(jv, as_of))


def publish_job_week_over_week(spark: SparkSession, root: str, out: str,
                               as_of: dt.date = DEFAULT_AS_OF) -> str:
    """Write the weekly snapshot under its ``as_of`` partition; a rerun replaces it."""
    df = run_job_week_over_week(spark, root, as_of).withColumn("as_of", F.lit(as_of))
    return publish(df, out, partition_by=["as_of"], replace_partitions=True)


JOB_WEEK_OVER_WEEK_SQL = f"""
WITH p AS ({JOB_DATA_PREPARED_SQL}), w AS ({JOB_PRIOR_WEEK_SQL})
SELECT p.job, p.dbid, p.report_status, p.total_contract, p.customer_name, p.cost_rate,
  w.report_status AS prior_report_status, w.total_contract AS prior_total_contract,
  p.total_contract - w.total_contract AS contract_change
FROM p LEFT JOIN w ON p.job = w.job AND p.dbid = w.dbid
"""


def active_job_master(job_versions: DataFrame) -> DataFrame:
    """The full active job master for export, with one column renamed."""
    return active_rows(job_versions).withColumnRenamed("cost_rate_override", "cost_rate_pct")


def run_active_job_master(spark: SparkSession, root: str) -> DataFrame:
    return active_job_master(read_table(spark, root, "job_versions"))


def publish_active_job_master(spark: SparkSession, root: str, out: str) -> str:
    """Write the export folder, replacing the previous export."""
    return publish(run_active_job_master(spark, root), out)


ACTIVE_JOB_MASTER_SQL = """
SELECT * RENAME (cost_rate_override AS cost_rate_pct) FROM job_versions WHERE is_active
"""


def procurement_jobs(job_versions: DataFrame) -> DataFrame:
    """Job lookup rows for a procurement system: label, active flag and references."""
    jobs = active_rows(job_versions)
    return jobs.select(
        F.concat(F.col("description"), F.lit(" ("), F.col("job"), F.lit(")")).alias("name"),
        F.coalesce(F.col("status") == "In progress", F.lit(False)).alias("active"),
        F.lit("Job Number").alias("lookup"), "description",
        F.col("job").alias("external_ref"), F.col("synced_at").alias("synced"))


def run_procurement_jobs(spark: SparkSession, root: str) -> DataFrame:
    return procurement_jobs(read_table(spark, root, "job_versions"))


PROCUREMENT_JOBS_SQL = """
SELECT description || ' (' || job || ')' AS name, coalesce(status = 'In progress', false) AS active,
  'Job Number' AS lookup, description, job AS external_ref, synced_at AS synced
FROM job_versions WHERE is_active
"""


# Milestones whose latest date the job report shows.
LATEST_MILESTONES = (("date_of_cos", "Date of COS"), ("date_paid", "Date Paid"),
                     ("date_majority_complete", "Date of Majority Completion"),
                     ("date_target_completion", "Date Target Completion"))


def job_data(job_versions: DataFrame, detail: DataFrame, external: DataFrame,
             summary: DataFrame, milestones: DataFrame) -> DataFrame:
    """Wide current job report.

    Active job rows with status, contract, new date, size band and rebuild
    flag, plus from the field system (matched on job number): field status,
    insurer and administrator, total estimates and the latest date of four
    milestones: certificate of satisfaction, payment, majority completion and
    target completion.  Field facts are reduced to one row per job id before the
    joins so no join multiplies the job rows beyond the field system's own
    job-number duplicates.
    """
    lean = with_job_status(active_rows(job_versions))
    rebuild = rebuild_conversion(job_versions).select(
        F.col("job").alias("__rj"), F.col("dbid").alias("__rd"), "rebuild_conversion"
    ).dropDuplicates(["__rj", "__rd"])
    field = detail.select(F.col("job_number").alias("__num"), F.col("job_id").alias("field_job_id"),
                          F.col("status").alias("field_status"))
    ext = external.groupBy(F.col("job_id").alias("__ej")).agg(
        F.max("insurer_name").alias("insurer_name"),
        F.max("administrator_name").alias("administrator_name"))
    est = summary.groupBy(F.col("job_id").alias("__sj")).agg(
        F.max("total_estimates").alias("total_estimates"))
    ms = milestones.filter(F.col("date_name").isin(*[name for _, name in LATEST_MILESTONES])).groupBy(
        F.col("job_id").alias("__mj")).agg(*[
            F.max(F.when(F.col("date_name") == name, F.col("value"))).alias(column)
            for column, name in LATEST_MILESTONES])
    out = (lean.join(rebuild, (F.col("job") == F.col("__rj")) & (F.col("dbid") == F.col("__rd")),
                     "left")
           .join(field, F.col("job") == F.col("__num"), "left")
           .join(ext, F.col("field_job_id") == F.col("__ej"), "left")
           .join(est, F.col("field_job_id") == F.col("__sj"), "left")
           .join(ms, F.col("field_job_id") == F.col("__mj"), "left"))
    return out.select(
        "job", "dbid", "description", "status", "report_status", "job_type", "total_contract",
        "new_date", F.datediff("revised_comp_date", "revised_start_date").alias("production_cycle"),
        size_band("total_contract").alias("size_band"), "rebuild_conversion", "ar_customer",
        "supervisor", "estimator", "coordinator", "size", "revised_contract_amount",
        "co_request_contract_changes", "cost_rate_override", "revised_comp_date",
        "actual_complete_date", "field_job_id", "field_status", "insurer_name",
        "administrator_name", "total_estimates", *[column for column, _ in LATEST_MILESTONES])


def run_job_data(spark: SparkSession, root: str) -> DataFrame:
    from tallyline.plans import field_ops

    fj = read_table(spark, root, "field_jobs")
    fa = read_table(spark, root, "field_accounting")
    return job_data(read_table(spark, root, "job_versions"), field_ops.job_detail(fj),
                    field_ops.external_participants(fj),
                    field_ops.accounting_summary(fa, field_ops.invoice_headers(fa)),
                    field_ops.job_dates(fj))
