"""Column expressions shared by the pipelines.

All are built from Spark's native functions so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Open end of a validity interval, as written by the interval builders.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)

# Upper limits (inclusive) and labels of the contract-size bands.
SIZE_BANDS = ((10000, "0-10K"), (25000, "10-25K"), (50000, "25-50K"), (100000, "50-100K"))
TOP_BAND = "100K+"

# Characters after which a new word starts when names are title-cased.
WORD_BREAKS = " -/.,"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime) -> Column:
    """A zone-free timestamp literal.

    Built from text, so the result does not depend on the session's or the
    machine's time zone (a Python datetime literal would be shifted by them).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def open_end() -> Column:
    """The open-end sentinel as a zone-free timestamp literal."""
    return ntz(OPEN_END)


def size_band(value: str | Column) -> Column:
    """Band a money value with inclusive upper limits; NULL falls in the top band."""
    v = col_of(value)
    expr = None
    for limit, label in SIZE_BANDS:
        expr = (F.when(v <= limit, label) if expr is None else expr.when(v <= limit, label))
    return expr.otherwise(TOP_BAND)


def composite_key(*parts: str | Column) -> Column:
    """Upper-cased parts concatenated with no separator, NULL parts as empty text."""
    return F.concat(*[F.coalesce(F.upper(col_of(p)), F.lit("")) for p in parts])


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def title_case(value: str | Column) -> Column:
    """Capitalise each word: first letter upper, the rest lower.

    A word starts at the beginning and after any of ``WORD_BREAKS``.  The text is
    split just after each break character, each piece is capitalised and the
    pieces are joined back, all with native array functions.
    """
    pieces = F.split(col_of(value), r"(?<=[ \-/.,])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                    F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(capped, "")


def left(value: str | Column, n: int) -> Column:
    return F.substring(col_of(value), 1, n)


def right(value: str | Column, n: int) -> Column:
    """Last ``n`` characters (the whole text when it is shorter)."""
    v = col_of(value)
    return F.when(F.length(v) <= n, v).otherwise(F.substring(v, -n, n))


def division_of(account: str | Column) -> Column:
    """Division segment of a ``DD-CC-NNNN.NN`` account: its first 5 characters."""
    return left(account, 5)


def natural_account_of(account: str | Column) -> Column:
    """Natural-account segment of a ``DD-CC-NNNN.NN`` account: its last 7 characters."""
    return right(account, 7)


def at_midnight(date: str | Column) -> Column:
    """A date as a zone-free timestamp at 00:00."""
    return col_of(date).cast("timestamp_ntz")


def assemble_timestamp(date: str | Column, time_text: str | Column) -> Column:
    """A date plus an ``HH:MM:SS`` time text as a zone-free timestamp.

    NULL when the time is NULL or not of that shape; no time zone is involved.
    """
    d, t = col_of(date), col_of(time_text)
    parts = F.split(t, ":")
    valid = t.rlike(r"^\d{1,2}:\d{2}:\d{2}$")
    offset = F.make_dt_interval(F.lit(0), F.get(parts, 0).cast("int"),
                                F.get(parts, 1).cast("int"), F.get(parts, 2).cast("int"))
    return F.when(valid, d.cast("timestamp_ntz") + offset)


def minus_minutes(ts: Column, minutes: int = 1) -> Column:
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def previous_sunday(as_of: dt.date) -> dt.date:
    """The latest Sunday strictly before ``as_of``."""
    back = (as_of.weekday() - 6) % 7 or 7
    return as_of - dt.timedelta(days=back)


def previous_weekday(date: str | Column, day: str = "SU") -> Column:
    """Column form of :func:`previous_sunday` for any weekday code."""
    d = col_of(date)
    return F.date_sub(F.next_day(F.date_sub(d, 1), day), 7)


def report_status(status: str | Column = "status",
                  job_complete: str | Column = "job_complete") -> Column:
    """'Unstarted' and 'Closed' pass through; else 'WIP' unless the job is complete."""
    s, done = col_of(status), col_of(job_complete)
    return (F.when(s == "Unstarted", "Unstarted")
            .when(s == "Closed", "Closed")
            .when(F.coalesce(done, F.lit(False)), "Complete")
            .otherwise("WIP"))


def total_contract(revised: str | Column = "revised_contract_amount",
                   changes: str | Column = "co_request_contract_changes",
                   size: str | Column = "size") -> Column:
    """Requested changes plus the revised contract, or plus ``size`` when the revised is 0."""
    r, c, s = col_of(revised), col_of(changes), col_of(size)
    return F.when(r == 0, c + s).otherwise(r + c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; 0 for a zero divisor, NULL for NULL input."""
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def year_start(date: str | Column) -> Column:
    return F.trunc(col_of(date), "year")


def month_start(date: str | Column) -> Column:
    return F.trunc(col_of(date), "month")


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Map a frame onto a target layout.

    Columns come out in the target's order and types; the ones the frame
    lacks are NULL.  ``schema`` is a StructType or a DDL string.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType)
                       .alias(f.name) for f in target.fields])
