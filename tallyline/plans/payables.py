"""Vendor invoices entered in the payables front end but not yet posted.

Headers and distribution lines are both versioned; the current view reads
active versions, the weekly view reads the versions valid last Sunday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import ntz, previous_sunday
from tallyline.operators.ranges import overlap_join
from tallyline.operators.snapshots import active_rows, version_at
from tallyline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 6, 30)

LINE_COLUMNS = ("invoiceid", "distseq", "job", "cost_code", "category", "amount",
                "expense_account")
HEADER_COLUMNS = ("vendor", "invoice", "accounting_date", "date_stamp", "inserted_by")
OUTPUT_COLUMNS = ("invoiceid", "distseq", "vendor", "invoice", "job", "cost_code", "category",
                  "amount", "expense_account", "accounting_date", "date_stamp", "inserted_by")


def _pairs(lines: DataFrame, headers: DataFrame) -> DataFrame:
    h = headers.select(F.col("invoiceid").alias("__inv"), *HEADER_COLUMNS, "deleted",
                       "inserted_in_ap")
    return lines.select(*LINE_COLUMNS).join(h, F.col("invoiceid") == F.col("__inv"), "inner")


def _pending(pairs: DataFrame) -> DataFrame:
    return pairs.filter((F.col("deleted") == 0) & (F.col("inserted_in_ap") == 0))


def pending_payables(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distribution lines of active, undeleted vendor invoices not yet posted."""
    return _pending(_pairs(active_rows(lines), active_rows(headers))).select(*OUTPUT_COLUMNS)


def run_pending_payables(spark: SparkSession, root: str) -> DataFrame:
    return pending_payables(read_table(spark, root, "payable_headers"),
                            read_table(spark, root, "payable_lines"))


def all_payables(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """All current distribution lines with their header's deleted and posted flags."""
    return _pairs(active_rows(lines), active_rows(headers)).select(
        *OUTPUT_COLUMNS, "deleted", "inserted_in_ap")


def run_all_payables(spark: SparkSession, root: str) -> DataFrame:
    return all_payables(read_table(spark, root, "payable_headers"),
                        read_table(spark, root, "payable_lines"))


def payables_prior_week(headers: DataFrame, lines: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pending payables as they stood at 00:00 last Sunday, both tables read at that instant."""
    t = dt.datetime.combine(previous_sunday(as_of), dt.time())
    pairs = _pending(_pairs(version_at(lines, t), version_at(headers, t)))
    return pairs.select(*OUTPUT_COLUMNS, ntz(t).alias("snapshot_date"))


def run_payables_prior_week(spark: SparkSession, root: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return payables_prior_week(read_table(spark, root, "payable_headers"),
                               read_table(spark, root, "payable_lines"), as_of)


def unposted_cost_history(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Periods in which each vendor-invoice line was entered but not posted.

    Every version of a line meets the versions of its header that were
    neither deleted nor posted, whatever the active flags say.  The rows whose
    period covers a moment are the lines pending at that moment.
    """
    period = ("invoiceid", "valid_from", "valid_to")
    pending = headers.where((F.col("deleted") == 0) & (F.col("inserted_in_ap") == 0)).select(
        *period, "vendor", "invoice", "accounting_date")
    met = overlap_join(lines.select(*period, "distseq", "job", "cost_code", "amount"), pending,
                       ["invoiceid"])
    return met.select(
        "left.invoiceid", "left.distseq", "right.vendor", "right.invoice", "right.accounting_date",
        "left.job", "left.cost_code", "left.amount",
        F.greatest("left.valid_from", "right.valid_from").alias("pending_from"),
        F.least("left.valid_to", "right.valid_to").alias("pending_to"))


def run_unposted_cost_history(spark: SparkSession, root: str) -> DataFrame:
    return unposted_cost_history(read_table(spark, root, "payable_headers"),
                                 read_table(spark, root, "payable_lines"))


UNPOSTED_COST_HISTORY_SQL = """
SELECT l.invoiceid, l.distseq, h.vendor, h.invoice, h.accounting_date, l.job, l.cost_code, l.amount,
  greatest(l.valid_from, h.valid_from) AS pending_from, least(l.valid_to, h.valid_to) AS pending_to
FROM payable_lines l JOIN payable_headers h ON l.invoiceid = h.invoiceid
WHERE h.deleted = 0 AND h.inserted_in_ap = 0 AND l.valid_from <= l.valid_to
  AND h.valid_from <= h.valid_to AND l.valid_from <= h.valid_to AND h.valid_from <= l.valid_to
"""

_SELECT = """l.invoiceid, l.distseq, h.vendor, h.invoice, l.job, l.cost_code, l.category,
  l.amount, l.expense_account, h.accounting_date, h.date_stamp, h.inserted_by"""

PENDING_PAYABLES_SQL = f"""
SELECT {_SELECT} FROM payable_lines l JOIN payable_headers h ON l.invoiceid = h.invoiceid
WHERE l.is_active AND h.is_active AND h.deleted = 0 AND h.inserted_in_ap = 0
"""

ALL_PAYABLES_SQL = f"""
SELECT {_SELECT}, h.deleted, h.inserted_in_ap
FROM payable_lines l JOIN payable_headers h ON l.invoiceid = h.invoiceid
WHERE l.is_active AND h.is_active
"""


def _prior_week_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    t = f"TIMESTAMP '{previous_sunday(as_of).isoformat()} 00:00:00'"
    return f"""
SELECT {_SELECT}, {t} AS snapshot_date
FROM payable_lines l JOIN payable_headers h ON l.invoiceid = h.invoiceid
WHERE l.valid_from <= {t} AND {t} <= l.valid_to AND h.valid_from <= {t} AND {t} <= h.valid_to
  AND h.deleted = 0 AND h.inserted_in_ap = 0
"""


PAYABLES_PRIOR_WEEK_SQL = _prior_week_sql()
