"""Percentage-of-completion revenue recognition.

The chain turns job-cost transactions, unposted payables and the job master
into revenue earned per job and event:

1. step functions of contract value, cost, billing and manual overrides;
2. an event timeline pairing each cost with the contract then in force, and
   each contract change with the cost interval then open;
3. job-to-date cost and completion per event by the rules below;
4. earned revenue, increments between events and job-level flags.

Completion on an event date, first match wins: actual completion date
reached gives 1; an override above 1 gives 1; an override above 0 gives the
override; the 14-day date reached for job types 01, 02, 05, 06, 08 and 10
gives 1; the 21-day date reached with cost at least 85 % of the estimate
gives 1; cost at least the estimate gives 1; otherwise cost over estimate
(0 for a zero estimate).

All steps partition by job number (company ignored, as the accounting
system's job-cost ledger does), use a total event order so that every run
gives the same increments, and join step functions with
:func:`~tallyline.operators.temporal.asof_lookup`, which costs one sort per
job instead of a pair check per interval.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import assemble_timestamp, at_midnight, safe_ratio
from tallyline.operators.snapshots import active_rows
from tallyline.operators.sequence import (
    SPAN, day_intervals, kept_span, nulls_last_key, ordered_scan, running_aggregate, span_of,
)
from tallyline.operators.temporal import asof_lookup
from tallyline.plans.costs import (
    COST_TYPES, job_cost_transactions, percent_overrides, work_billed,
)
from tallyline.plans.jobs import estimated_cost_rate, with_job_status
from tallyline.plans.payables import pending_payables
from tallyline.sources.staging import stage, stage_dealt
from tallyline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 6, 30)

# Transaction types that change the scheduled contract value.
CONTRACT_TYPES = ("Scheduled value", "Aprvd schdl val chng", "Pndng schdl val chng",
                  "Pndng schd val chg 2")
# Job types completed 14 days after revised completion; type 04 gets 21 days.
SHORT_RULE_TYPES = ("01", "02", "05", "06", "08", "10")
LONG_RULE_TYPE = "04"
SHORT_RULE_DAYS = 14
LONG_RULE_DAYS = 21
LONG_RULE_MIN_COMPLETION = 0.85
OVERRUN_FACTOR = 1.25
TO_COMPLETE_RANGE = (0.65, 0.99)
TO_COMPLETE_IDLE_DAYS = 60

SCHEDULED = "Scheduled Value"
# Landed tables the chain reads, in the order RevenueInputs takes them.
REVENUE_TABLES = ("cost_entries", "payable_headers", "payable_lines", "job_versions",
                  "rate_cards")
SIZE = "Size"


# Total order of a job's contract events: date, time, kind, stamps, then amount.
EVENT_ORDER = ("event_date", "time_stamp", "event_type", "entry_stamp", "operator_stamp",
               "amount")


# ---------------------------------------------------------------- inputs

def revenue_versions(job_versions: DataFrame, rates: DataFrame) -> DataFrame:
    """Every active job version with the job number's greatest estimated cost rate.

    A number held by two companies has two rows, so both companies' sizes and
    dates make events.
    """
    jobs = with_job_status(active_rows(job_versions)).select(
        "job", "dbid", "date_stamp", "description", "job_type", "size", "new_date",
        "revised_comp_date", "actual_complete_date")
    rate = rates.groupBy(F.col("job").alias("__rj")).agg(F.max("cost_rate").alias("cost_rate"))
    return jobs.join(rate, F.col("job") == F.col("__rj"), "left").drop("__rj")


def revenue_jobs(versions: DataFrame) -> DataFrame:
    """One row per job number with its description, type, dates and company.

    Of two companies' versions the one not marked void, then the one stamped
    last, describes the job.  ``dbid`` is NULL for a number that they share.
    """
    void = F.col("description").isNull() | F.col("description").rlike("(VOID|JNS)$")
    pick = F.struct((~void).alias("live"), "date_stamp", "dbid", "description", "job_type",
                    "revised_comp_date", "actual_complete_date")
    return versions.groupBy("job").agg(
        F.max(pick).alias("j"), F.min("dbid").alias("__low"), F.max("dbid").alias("__high")).select(
        "job", F.when(F.col("__low") == F.col("__high"), F.col("__low")).alias("dbid"),
        "j.description", "j.job_type", "j.revised_comp_date", "j.actual_complete_date")


def contract_events(txns: DataFrame, versions: DataFrame, billed: DataFrame,
                    overrides: DataFrame) -> DataFrame:
    """Dated, stamped events that set or re-evaluate a job's contract value.

    Kinds: summed non-zero scheduled values and their approved or pending
    changes ('Contract Value'); the job's size on its new date ('Size'); and
    zero-amount events that force a recalculation: revised completion plus 14
    or 21 days, actual completion, each work-billed entry and each percent
    override.  Only jobs of the job master take part; each active version of
    a job makes its own size and date events.
    """
    known = versions.select("job", "cost_rate").distinct()
    sched = (txns.filter(F.col("transaction_type").isin(*CONTRACT_TYPES)
                         & (F.col("amount") != 0))
             .withColumn("entry_stamp", assemble_timestamp(F.col("date_stamp"), F.col("time_stamp")))
             .groupBy("job", F.col("transaction_date").alias("event_date"), "time_stamp",
                      "entry_stamp", "operator_stamp")
             .agg(F.sum("amount").alias("amount"))
             .join(known, "job", "inner")
             .select("job", "event_date", F.lit("Contract Value").alias("event_type"),
                     F.lit(SCHEDULED).alias("transaction_type"), "amount", "cost_rate",
                     "time_stamp", "entry_stamp", "operator_stamp"))
    stamp_time = F.date_format("date_stamp", "HH:mm:ss")

    def job_event(kind: str, date: Column, cond: Column, amount: Column | None = None,
                  ttype: str = SCHEDULED) -> DataFrame:
        return versions.filter(cond).select(
            "job", date.alias("event_date"), F.lit(kind).alias("event_type"),
            F.lit(ttype).alias("transaction_type"),
            (amount if amount is not None else F.lit(0)).cast("decimal(28,2)").alias("amount"),
            "cost_rate", stamp_time.alias("time_stamp"),
            F.col("date_stamp").alias("entry_stamp"),
            F.lit(None).cast("string").alias("operator_stamp"))

    size = job_event(SIZE, F.col("new_date"), F.col("size") != 0, F.col("size"), SIZE)
    short = job_event("Little Rule non 04", F.date_add("revised_comp_date", SHORT_RULE_DAYS),
                      F.col("job_type").isin(*SHORT_RULE_TYPES)
                      & F.col("revised_comp_date").isNotNull())
    long_ = job_event("Little Rule 04", F.date_add("revised_comp_date", LONG_RULE_DAYS),
                      (F.col("job_type") == LONG_RULE_TYPE)
                      & F.col("revised_comp_date").isNotNull())
    done = job_event("Complete Date", F.col("actual_complete_date"),
                     F.col("actual_complete_date").isNotNull())

    def marker(df: DataFrame, kind: str, date: str) -> DataFrame:
        return (df.join(known, "job", "inner")
                .select("job", F.col(date).alias("event_date"), F.lit(kind).alias("event_type"),
                        F.lit(SCHEDULED).alias("transaction_type"),
                        F.lit(0).cast("decimal(28,2)").alias("amount"), "cost_rate",
                        "time_stamp", "entry_stamp", F.lit(None).cast("string")
                        .alias("operator_stamp"))
                .distinct())

    wb = marker(billed.withColumn("entry_stamp", assemble_timestamp(F.col("date_stamp"),
                                                                    F.col("time_stamp"))),
                "Work Billed", "accounting_date")
    pc = marker(overrides.withColumn("entry_stamp", F.lit(None).cast("timestamp_ntz")),
                "Percent Complete", "transaction_date")
    return (sched.unionByName(size).unionByName(short).unionByName(long_)
            .unionByName(done).unionByName(wb).unionByName(pc))


def contract_timeline(events: DataFrame) -> DataFrame:
    """Contract value per job over time as validity intervals.

    Contract = running maximum of size (0 before any) plus the running sum of
    scheduled values, row by row in event order; estimated cost = contract x
    cost rate.  Each event is valid until one minute before the next.  The
    running values are computed per job and month with carried offsets.
    """
    size_value = F.when(F.col("transaction_type") == SIZE, F.col("amount"))
    sched_value = F.when(F.col("transaction_type") == SCHEDULED, F.col("amount")).otherwise(0)
    rows = ordered_scan(events, ["job"], "event_date", EVENT_ORDER,
                        maxes=[("size_so_far", size_value)],
                        sums=[("scheduled_so_far", sched_value)],
                        intervals=("valid_from", "valid_to", 1))
    contract = (F.coalesce(F.col("size_so_far"), F.lit(0))
                + F.col("scheduled_so_far")).cast("decimal(28,2)")
    return (rows.withColumn("contract_value", contract).drop("size_so_far", "scheduled_so_far")
            .withColumn("estimated_cost", (F.col("contract_value") * F.col("cost_rate"))
                        .cast("decimal(28,2)")))


def cost_event_parts(txns: DataFrame, pending: DataFrame) -> list[DataFrame]:
    """The cost events of posted job cost and those of unposted payables."""
    ledger = (txns.filter(F.col("transaction_type").isin(*COST_TYPES))
              .groupBy(*kept_span(txns), "job", "accounting_date", "transaction_type", "date_stamp",
                       "time_stamp", "operator_stamp")
              .agg(F.sum("amount").alias("amount"))
              .select(F.lit("ledger").alias("source"), "job",
                      F.col("transaction_type").alias("type"), "accounting_date", "time_stamp",
                      assemble_timestamp(F.col("date_stamp"), F.col("time_stamp")).alias("entry_stamp"),
                      "operator_stamp", "amount", F.col("date_stamp").cast("timestamp_ntz")
                      .alias("__tie"), *kept_span(txns)))
    unposted = (pending.groupBy("job", "accounting_date", "date_stamp", "inserted_by")
                .agg(F.sum("amount").alias("amount"))
                .select(F.lit("pending").alias("source"), "job", F.lit("Pending AP").alias("type"),
                        "accounting_date", F.lit(None).cast("string").alias("time_stamp"),
                        F.col("date_stamp").alias("entry_stamp"),
                        F.col("inserted_by").alias("operator_stamp"), "amount",
                        F.col("date_stamp").alias("__tie")))
    order = ("accounting_date", "time_stamp", "type", "entry_stamp", "operator_stamp", "__tie",
             "amount")
    if kept_span(txns):
        unposted = unposted.withColumn(SPAN, span_of(["job"], "accounting_date"))
    return [day_intervals(part, ["job"], "accounting_date", order).drop("__tie")
            for part in (ledger, unposted)]


def cost_events(txns: DataFrame, pending: DataFrame) -> DataFrame:
    """Cost events per job from posted job cost and unposted payables.

    Each source gets its own validity intervals on accounting date.
    """
    ledger, unposted = cost_event_parts(txns, pending)
    return ledger.unionByName(unposted)


def run_cost_events(spark: SparkSession, root: str) -> DataFrame:
    return cost_events(job_cost_transactions(read_table(spark, root, "cost_entries"), COST_TYPES),
                       pending_payables(read_table(spark, root, "payable_headers"),
                                        read_table(spark, root, "payable_lines")))


COST_EVENTS_SQL = """
WITH live AS (SELECT DISTINCT ON (row_id) * FROM cost_entries
  WHERE is_deleted = false AND cost_code IS NOT NULL AND cost_code NOT LIKE '%-000'),
l AS (SELECT 'ledger' AS source, job, transaction_type AS type, accounting_date, time_stamp,
        CASE WHEN regexp_full_match(time_stamp, '\\d{1,2}:\\d{2}:\\d{2}')
             THEN CAST(date_stamp AS TIMESTAMP) + CAST(time_stamp AS INTERVAL) END AS entry_stamp,
        operator_stamp, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
        CAST(date_stamp AS TIMESTAMP) AS tie
      FROM live WHERE transaction_type IN ('AP cost', 'JC cost', 'PR cost')
      GROUP BY job, accounting_date, transaction_type, date_stamp, time_stamp, operator_stamp),
pp AS (SELECT l.job, h.accounting_date, h.date_stamp, h.inserted_by, l.amount
       FROM payable_lines l JOIN payable_headers h ON l.invoiceid = h.invoiceid
       WHERE l.is_active AND h.is_active AND h.deleted = 0 AND h.inserted_in_ap = 0),
p AS (SELECT 'pending' AS source, job, 'Pending AP' AS type, accounting_date,
        CAST(NULL AS VARCHAR) AS time_stamp, date_stamp AS entry_stamp,
        inserted_by AS operator_stamp, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
        date_stamp AS tie
      FROM pp GROUP BY job, accounting_date, date_stamp, inserted_by),
b AS (SELECT * FROM l UNION ALL SELECT * FROM p)
SELECT source, job, type, accounting_date, time_stamp, entry_stamp, operator_stamp, amount,
  CAST(accounting_date AS TIMESTAMP) AS valid_from,
  CASE WHEN lead(1) OVER w IS NULL THEN TIMESTAMP '9999-12-31 23:59:59'
       ELSE lead(CAST(accounting_date AS TIMESTAMP)) OVER w - INTERVAL 1 MINUTE END AS valid_to
FROM b
WINDOW w AS (PARTITION BY source, job ORDER BY accounting_date ASC NULLS LAST,
  time_stamp ASC NULLS LAST, type ASC NULLS LAST, entry_stamp ASC NULLS LAST,
  operator_stamp ASC NULLS LAST, tie ASC NULLS LAST, amount ASC NULLS LAST)
"""

COST_SOURCES = ("ledger", "pending")


def event_timeline_parts(costs: DataFrame, contracts: DataFrame) -> list[DataFrame]:
    """The priced cost events and the contract events of the timeline."""
    priced = asof_lookup(
        costs, contracts, "job", at_midnight("accounting_date"), "valid_from", "valid_to",
        {"contract_value": F.col("contract_value"), "estimated_cost": F.col("estimated_cost"),
         "cost_rate": F.col("cost_rate")})
    cost_rows = priced.select(
        "job", F.col("accounting_date").alias("event_date"),
        F.col("amount").alias("cost_amount"), "contract_value", "estimated_cost", "cost_rate",
        F.col("source").alias("cost_source"), F.col("type").alias("event_type"), "time_stamp",
        "entry_stamp", "operator_stamp", *kept_span(costs))
    open_cost = asof_lookup(
        contracts, costs, "job", at_midnight("event_date"), "valid_from", "valid_to",
        {"source": F.col("source")}, channel="source", channels=COST_SOURCES)
    sources = F.array_compact(F.array(*[F.col(f"source_{s}") for s in COST_SOURCES]))
    contract_rows = open_cost.select(
        "job", "event_date", F.lit(0).cast("decimal(28,2)").alias("cost_amount"),
        "contract_value", "estimated_cost", "cost_rate",
        F.explode_outer(sources).alias("cost_source"), "event_type", "time_stamp",
        "entry_stamp", "operator_stamp", *kept_span(contracts))
    return [cost_rows, contract_rows]


def event_timeline(costs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Cost events with the contract in force, plus contract events at zero cost.

    A contract event is paired with the cost interval open at its date in
    each cost source, so it can appear once per source (or once with no
    source when none is open).
    """
    cost_rows, contract_rows = event_timeline_parts(costs, contracts)
    return cost_rows.unionByName(contract_rows)


TIMELINE_ORDER = ("event_date", "time_stamp", "event_type", "entry_stamp", "operator_stamp",
                  "cost_amount", "cost_source", "contract_value")


def cumulative_cost(timeline: DataFrame) -> DataFrame:
    """Job-to-date cost on every timeline event.

    The cost is a running sum by date, equal for all events of one date,
    computed per job and month with carried offsets.  A NULL or zero contract,
    estimate or rate takes the job's latest value that is neither; events
    without a date count as the latest.
    """
    filled = ("contract_value", "estimated_cost", "cost_rate")
    rows = ordered_scan(timeline, ["job"], "event_date", TIMELINE_ORDER,
                        peer_sums=[("jtd_cost", F.col("cost_amount"))], peer_by=["event_date"],
                        overall=[(f"__last_{c}", F.when(F.col(c) != 0, F.col(c))) for c in filled])

    def backfill(col: str) -> Column:
        return F.when(F.col(col).isNull() | (F.col(col) == 0),
                      F.coalesce(F.col(f"__last_{col}"), F.col(col))).otherwise(F.col(col))

    rows = rows.withColumns({c: backfill(c) for c in filled})
    return rows.select("job", "event_date", "cost_amount", *filled,
                       F.col("jtd_cost").cast("decimal(28,2)").alias("jtd_cost"),
                       "cost_source", "event_type", "time_stamp", "entry_stamp", "operator_stamp",
                       *kept_span(timeline))


def completion_inputs(cumulative: DataFrame, overrides: DataFrame, jobs: DataFrame) -> DataFrame:
    """Attach the override in force, completion dates and actual completion to each event.

    Jobs whose description is NULL or ends in VOID or JNS are dropped.
    """
    with_override = asof_lookup(cumulative, overrides, "job", at_midnight("event_date"),
                                "valid_from", "valid_to", {"percent_override": F.col("override")})
    dims = jobs.select(F.col("job").alias("__jj"), "description", "job_type",
                       "revised_comp_date", "actual_complete_date")
    desc = F.col("description")
    keep = (desc.isNotNull() & ~F.substring(desc, -4, 4).contains("VOID")
            & ~F.substring(desc, -3, 3).contains("JNS"))
    if kept_span(cumulative):
        # Brought to the months of their jobs, the dimensions meet dealt events where they are,
        # however many jobs there are.
        months = cumulative.select(F.col(SPAN).alias("__js")).distinct()
        dims = months.join(dims.filter(keep), F.col("__js.job") == F.col("__jj"), "inner")
        joined = with_override.join(dims, F.col(SPAN) == F.col("__js"), "inner")
    else:
        joined = with_override.join(dims, F.col("job") == F.col("__jj"), "inner").filter(keep)
    actual = (F.when(F.col("actual_complete_date") <= F.col("event_date"), F.lit(1.0))
              .when(F.col("jtd_cost") >= F.col("estimated_cost"), F.lit(1.0))
              .otherwise(safe_ratio("jtd_cost", "estimated_cost")))
    return joined.select(
        *cumulative.columns, "percent_override", "job_type", "revised_comp_date",
        "actual_complete_date",
        F.date_add("revised_comp_date", SHORT_RULE_DAYS).alias("short_rule_date"),
        F.date_add("revised_comp_date", LONG_RULE_DAYS).alias("long_rule_date"),
        actual.alias("percent_complete_actual"))


def completion() -> Column:
    """Share of the contract earned on an event, by the rules in the module notes."""
    date = F.col("event_date")
    ratio = safe_ratio("jtd_cost", "estimated_cost")
    override = F.col("percent_override").cast("double")
    return (F.when(F.col("actual_complete_date") <= date, F.lit(1.0))
            .when(override > 1, F.lit(1.0))
            .when(override > 0, override)
            .when((F.col("short_rule_date") <= date)
                  & F.col("job_type").isin(*SHORT_RULE_TYPES), F.lit(1.0))
            .when((F.col("long_rule_date") <= date) & (ratio >= LONG_RULE_MIN_COMPLETION),
                  F.lit(1.0))
            .when(F.col("jtd_cost") >= F.col("estimated_cost"), F.lit(1.0))
            .otherwise(ratio))


def jtd_revenue(inputs: DataFrame, billed: DataFrame) -> DataFrame:
    """Earned revenue to date on each event, date-passed flags and billed to date."""
    with_billed = asof_lookup(inputs, billed, "job", at_midnight("event_date"), "valid_from",
                              "valid_to", {"__billed": F.col("work_billed_to_date")})
    date = F.col("event_date")
    return with_billed.select(
        *inputs.columns,
        (F.col("short_rule_date") <= date).alias("short_rule_passed"),
        (F.col("long_rule_date") <= date).alias("long_rule_passed"),
        completion().alias("completion"),
        F.round(completion() * F.col("contract_value").cast("double"), 2)
        .cast("decimal(28,2)").alias("jtd_revenue"),
        F.coalesce(F.col("__billed"), F.lit(0)).cast("decimal(28,2)").alias("jtd_work_billed"))


def revenue_recognition(jtd: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                        excluded_jobs: Sequence[str] = ()) -> DataFrame:
    """Revenue, cost and billing increments per job and event up to ``as_of``, with job flags.

    Flags: cost overrun when the latest cost exceeds 1.25 x the latest
    estimate; to complete when the latest completion is 65-99 % and the last
    event is more than 60 days before ``as_of``; has size; is latest.
    An increment is the change since the last known value (0 before any), so
    a job's increments add up to its last known value.  All are computed per job
    and month with values carried between months.
    """
    rows = jtd.filter(F.col("event_date") <= F.lit(as_of))
    if excluded_jobs:
        rows = rows.filter(~F.col("job").isin(*excluded_jobs))
    cum = ("jtd_revenue", "jtd_cost", "jtd_work_billed")
    rows = ordered_scan(rows, ["job"], "event_date", TIMELINE_ORDER,
                        last_known=[(f"__prev_{c}", F.col(c)) for c in cum],
                        overall=[("__last", F.struct("jtd_cost", "estimated_cost", "completion")),
                                 ("latest_event_date", F.col("event_date")),
                                 ("__size", F.when(F.col("event_type") == SIZE, F.lit(True)))],
                        number="event_number")

    def inc(col: str) -> Column:
        return (F.col(col) - F.coalesce(f"__prev_{col}", F.lit(0))).cast("decimal(28,2)")

    rows = rows.withColumns({"latest_completion": F.col("__last.completion"),
                             "has_size": F.coalesce("__size", F.lit(False))})
    lo, hi = TO_COMPLETE_RANGE
    return rows.select(
        *[c for c in jtd.columns if c != SPAN],
        inc("jtd_revenue").alias("incremental_revenue"),
        inc("jtd_cost").alias("incremental_cost"),
        inc("jtd_work_billed").alias("incremental_work_billed"),
        "event_number",
        F.coalesce(F.col("__last.jtd_cost") > F.col("__last.estimated_cost") * OVERRUN_FACTOR,
                   F.lit(False))
        .alias("cost_overrun"),
        "latest_event_date", "latest_completion",
        F.coalesce(F.col("latest_completion").between(lo, hi)
                   & (F.col("latest_event_date") < F.date_sub(F.lit(as_of),
                                                              TO_COMPLETE_IDLE_DAYS)),
                   F.lit(False)).alias("to_complete"),
        "has_size",
        (F.col("event_number") == F.col("event_number_count")).alias("is_latest"))


# ---------------------------------------------------------------- assembled runs

class RevenueInputs:
    """The revenue chain over one set of landed tables, each layer built once.

    Every layer that later layers read is written once to the shared
    checkpoint folder and read back: the job-cost transactions, the job
    dimension, billing and override intervals, the contract events and
    timeline, the cost events, the event timeline and, for the increments, the
    job-to-date revenue.  Each plan then spans few steps (the split-by-month
    operators read their input twice, so unstaged layers would double the
    plan at every step), lineage is cut at every layer, and the job-cost feed
    is scanned and de-duplicated once.

    The layers of events are staged dealt by job and month, so the scans and lookups of
    later steps find each event where it is; only sums and states of months move.
    """

    def __init__(self, cost_entries: DataFrame, payable_headers: DataFrame,
                 payable_lines: DataFrame, job_versions: DataFrame, rate_cards: DataFrame):
        self._layers: dict[str, DataFrame] = {}
        self._sources = (cost_entries, payable_headers, payable_lines, job_versions, rate_cards)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "RevenueInputs":
        return cls(*[read_table(spark, root, t) for t in REVENUE_TABLES])

    def _layer(self, name: str, build) -> DataFrame:
        if name not in self._layers:
            df = build()
            self._layers[name] = stage(df, name)
        return self._layers[name]

    def _dealt(self, name: str, build) -> DataFrame:
        if name not in self._layers:
            self._layers[name] = stage_dealt(build(), name, SPAN)
        return self._layers[name]

    @property
    def txns(self) -> DataFrame:
        used = (*CONTRACT_TYPES, *COST_TYPES, "Work billed", "Percent complete")
        # The date of the events that a transaction makes.
        day = F.when(F.col("transaction_type").isin(*CONTRACT_TYPES, "Percent complete"),
                     F.col("transaction_date")).otherwise(F.col("accounting_date"))
        entries = self._sources[0].withColumn(SPAN, span_of(["job"], day)).repartition(SPAN)
        return self._dealt("revenue_txns", lambda: [
            job_cost_transactions(entries, used)
            .select("row_id", "job", "transaction_type", "transaction_date", "accounting_date",
                    "amount", "date_stamp", "time_stamp", "operator_stamp", SPAN)])

    @property
    def versions(self) -> DataFrame:
        _, _, _, jv, rc = self._sources
        return self._layer("revenue_versions",
                           lambda: revenue_versions(jv, estimated_cost_rate(jv, rc)))

    @property
    def jobs(self) -> DataFrame:
        return self._layer("revenue_jobs", lambda: revenue_jobs(self.versions))

    @property
    def pending(self) -> DataFrame:
        _, ph, pl, _, _ = self._sources
        return pending_payables(ph, pl)

    @property
    def billed(self) -> DataFrame:
        return self._dealt("work_billed", lambda: [work_billed(self.txns)])

    @property
    def overrides(self) -> DataFrame:
        return self._dealt("percent_overrides", lambda: [percent_overrides(self.txns)])

    def contract_events(self) -> DataFrame:
        return self._dealt("contract_events", lambda: [contract_events(
            self.txns, self.versions, self.billed, self.overrides)
            .withColumn(SPAN, span_of(["job"], "event_date"))])

    def contract_timeline(self) -> DataFrame:
        return self._dealt("contract_timeline",
                           lambda: [contract_timeline(self.contract_events())])

    def cost_events(self) -> DataFrame:
        return self._dealt("cost_events",
                           lambda: cost_event_parts(self.txns, self.pending))

    def event_timeline(self) -> DataFrame:
        return self._dealt("event_timeline", lambda: event_timeline_parts(
            self.cost_events(), self.contract_timeline()))

    def cumulative_cost(self) -> DataFrame:
        return cumulative_cost(self.event_timeline())

    def completion_inputs(self) -> DataFrame:
        return completion_inputs(self.cumulative_cost(), self.overrides, self.jobs)

    def jtd_revenue(self) -> DataFrame:
        return jtd_revenue(self.completion_inputs(), self.billed)

    def revenue_recognition(self, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
        return revenue_recognition(
            self._dealt("jtd_revenue", lambda: [self.jtd_revenue()]), as_of)


def run_contract_events(spark: SparkSession, root: str) -> DataFrame:
    return RevenueInputs.read(spark, root).contract_events().drop(SPAN)


def run_contract_timeline(spark: SparkSession, root: str) -> DataFrame:
    return RevenueInputs.read(spark, root).contract_timeline().drop(SPAN)


def run_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    return RevenueInputs.read(spark, root).event_timeline().drop(SPAN)


def run_cumulative_cost(spark: SparkSession, root: str) -> DataFrame:
    return RevenueInputs.read(spark, root).cumulative_cost().drop(SPAN)


def run_completion_inputs(spark: SparkSession, root: str) -> DataFrame:
    return RevenueInputs.read(spark, root).completion_inputs().drop(SPAN)


def run_jtd_revenue(spark: SparkSession, root: str) -> DataFrame:
    return RevenueInputs.read(spark, root).jtd_revenue().drop(SPAN)


def run_revenue_recognition(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return RevenueInputs.read(spark, root).revenue_recognition(as_of)


def unbilled_jobs(revenue: DataFrame) -> DataFrame:
    """Revenue rows of jobs that have a size event but no net billing.

    The rows are staged, since they are read twice: by the grouped pass that finds
    the jobs and by the semi join.  The jobs are staged too, so that a list of
    ordinary length is known to be short and the rows stay where they are.
    """
    revenue = stage(revenue, "revenue")
    jobs = (revenue.groupBy(F.col("job").alias("__uj"))
            .agg(F.max("has_size").alias("__size"),
                 F.sum("incremental_work_billed").alias("__billed"))
            .filter(F.col("__size") & (F.col("__billed") == 0)))
    return revenue.join(stage(jobs.select("__uj"), "unbilled"), F.col("job") == F.col("__uj"),
                        "left_semi")


def run_unbilled_jobs(spark: SparkSession, root: str) -> DataFrame:
    return unbilled_jobs(run_revenue_recognition(spark, root))


def wip_schedule(revenue: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Over or under billing per job at ``as_of`` from its latest recognised event.

    ``earned_minus_billed`` above 0 means the job is under-billed (revenue
    earned but not yet invoiced); below 0 over-billed.  A job without a known
    contract or estimate has no earned revenue and the position ``Unknown``.
    """
    latest = revenue.filter(F.col("is_latest"))
    diff = (F.col("jtd_revenue") - F.col("jtd_work_billed")).cast("decimal(28,2)")
    return latest.select(
        "job", F.lit(as_of).alias("as_of"), F.col("event_date").alias("latest_event_date"),
        "contract_value", "estimated_cost", "jtd_cost", "completion",
        F.col("jtd_revenue").alias("earned_revenue"),
        F.col("jtd_work_billed").alias("billed_to_date"), diff.alias("earned_minus_billed"),
        F.when(diff > 0, "Under billed").when(diff < 0, "Over billed").when(diff == 0, "Even")
        .otherwise("Unknown")
        .alias("billing_position"))


def run_wip_schedule(spark: SparkSession, root: str,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return wip_schedule(run_revenue_recognition(spark, root, as_of), as_of)


def monthly_revenue_by_division(revenue: DataFrame, jobs: DataFrame) -> DataFrame:
    """Recognised revenue, cost and billing increments per month, company and division.

    The job's company and division come from the revenue job dimension (one
    row per job number), so the join cannot multiply revenue.  The company is
    NULL where two companies share the job number.  Events are summed per job and
    month first, so only those sums meet the dimension, however many jobs there are.
    """
    dims = jobs.select(F.col("job").alias("__mj"), "dbid",
                       F.substring("job", 7, 2).alias("division"))
    sums = {"revenue": "incremental_revenue", "cost": "incremental_cost",
            "billed": "incremental_work_billed"}
    by_job = revenue.groupBy("job", F.trunc("event_date", "month").alias("month")).agg(
        *[F.sum(column).alias(name) for name, column in sums.items()])
    return (by_job.join(dims, F.col("job") == F.col("__mj"), "left")
            .groupBy("month", "dbid", "division")
            .agg(*[F.sum(name).cast("decimal(28,2)").alias(name) for name in sums],
                 F.count_distinct("job").alias("jobs")))


def run_monthly_revenue_by_division(spark: SparkSession, root: str,
                                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    inputs = RevenueInputs.read(spark, root)
    return monthly_revenue_by_division(inputs.revenue_recognition(as_of), inputs.jobs)


def contract_timeline_daily(events: DataFrame) -> DataFrame:
    """Earlier contract-value form kept for comparison reports.

    A running sum per job and transaction type by date (dates tie as peers),
    one-day validity intervals per job, and 'Size' and 'Contract Value'
    events replaced by the job's first value when that is not NULL.
    """
    rows = running_aggregate(events, ["job", "transaction_type"], "event_date", ["event_date"],
                             F.col("amount"), "contract_value", peers=True)
    rows = (rows.withColumn("contract_value", F.col("contract_value").cast("decimal(28,2)"))
            .withColumn("estimated_cost",
                        (F.col("contract_value") * F.col("cost_rate")).cast("decimal(28,2)")))
    rows = day_intervals(rows, ["job"], "event_date", EVENT_ORDER, gap_minutes=24 * 60)
    first = nulls_last_key(("event_date", "time_stamp", "event_type", "entry_stamp",
                       "operator_stamp", "amount"))
    firsts = rows.groupBy(F.col("job").alias("__fj")).agg(
        F.min_by("contract_value", first).alias("__fc"),
        F.min_by("estimated_cost", first).alias("__fe"))
    rows = rows.join(firsts, F.col("job").eqNullSafe(F.col("__fj")), "left")
    fill = F.col("event_type").isin(SIZE, "Contract Value")
    return rows.select(
        "job", "event_date", "event_type", "transaction_type", "valid_from", "valid_to",
        "cost_rate",
        F.when(fill, F.coalesce("__fc", "contract_value")).otherwise(F.col("contract_value"))
        .alias("contract_value"),
        F.when(fill, F.coalesce("__fe", "estimated_cost")).otherwise(F.col("estimated_cost"))
        .alias("estimated_cost"))


def run_contract_timeline_daily(spark: SparkSession, root: str) -> DataFrame:
    return contract_timeline_daily(RevenueInputs.read(spark, root).contract_events().drop(SPAN))
