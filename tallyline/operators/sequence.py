"""Ordered computations per key that stay parallel when one key is huge.

A running total, a previous-row value or an event number over a key's rows
is naturally a window partitioned by the key, which puts every row of a key
in one task.  When one job holds a large share of all rows that task holds
it too.  These operators split each key's rows into segments (calendar months
of a date), compute within each segment in parallel, and correct each segment
with a value carried over from earlier segments.  The carried values come
from a per-(key, segment) summary table, which is small: one row per key
and month, however many rows a month holds.

Rows whose segment value is NULL form one last segment, matching an order
that sorts NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyline.functions.columns import open_end

SPAN = "span"


def kept_span(df: DataFrame) -> list[str]:
    """The column ``span``, if the rows have it, to be selected with others."""
    return [SPAN] if SPAN in df.columns else []


def span_of(keys: Sequence[str], day: str | Column) -> Column:
    """A key and the month of a date: the span of rows that an ordered scan takes together."""
    return F.struct(*keys, F.trunc(day, "month").alias("__seg"))


def nulls_last_key(cols: Sequence[str]) -> Column:
    """A struct whose ordering equals ascending order on ``cols`` with NULLs last."""
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c)
                      for c in cols])


def ordered_scan(df: DataFrame, keys: Sequence[str], segment: str, order: Sequence[str], *,
                 sums: Sequence[tuple[str, Column]] = (),
                 maxes: Sequence[tuple[str, Column]] = (),
                 peer_sums: Sequence[tuple[str, Column]] = (), peer_by: Sequence[str] = (),
                 previous: Sequence[tuple[str, Column]] = (),
                 last_known: Sequence[tuple[str, Column]] = (),
                 overall: Sequence[tuple[str, Column]] = (), number: str | None = None,
                 intervals: tuple[str, str, int] | None = None) -> DataFrame:
    """Several ordered computations over each key's rows in one split-by-segment pass.

    ``order`` lists columns sorted ascending with NULLs last and must start
    with ``segment``: a date, whose months are the segments, or another type, whose
    values are.  Outputs, each named by its first element:

    * ``sums`` / ``maxes``: running sum / maximum, row by row;
    * ``peer_sums``: running sum in which rows tied on ``peer_by`` (which
      must also start with ``segment``) share one total;
    * ``previous``: the previous row's value (NULL for a key's first row);
    * ``last_known``: the latest value before the row that is not NULL;
    * ``number``: 1-based position, plus ``<number>_count``, the key's rows;
    * ``intervals``: ``(start_name, end_name, gap_minutes)`` validity
      intervals on the segment date as :func:`day_intervals` describes;
    * ``overall``: the value in the key's last row that has one, for all its rows.

    The input is read twice: once for the within-segment window pass and
    once for the per-(key, segment) summary whose carried values are joined
    back.  Both sides of that join are dealt by the key and segment of the window
    pass, so the rows are shuffled once.  A column ``span``, made by :func:`span_of` from the
    same keys and date, is kept and used as it is: rows dealt by it are not shuffled.
    """
    by_month = isinstance(df.schema[segment].dataType, DateType)
    # Structs with NULL fields equal each other, so NULL keys and segments match in the join.
    span = SPAN if SPAN in df.columns else "__k"
    rows = df if span == SPAN else df.withColumn(
        span, span_of(keys, segment) if by_month else F.struct(*keys, F.col(segment).alias("__seg")))
    for out, value in (*sums, *maxes, *peer_sums, *previous, *last_known, *overall):
        rows = rows.withColumn(f"__v_{out}", value)
    w = Window.partitionBy(span).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {}
    for out, _ in sums:
        local[f"__l_{out}"] = F.sum(f"__v_{out}").over(run)
    for out, _ in maxes:
        local[f"__l_{out}"] = F.max(f"__v_{out}").over(run)
    if peer_sums:
        wp = (Window.partitionBy(span)
              .orderBy(*[F.col(c).asc_nulls_last() for c in peer_by])
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        for out, _ in peer_sums:
            local[f"__l_{out}"] = F.sum(f"__v_{out}").over(wp)
    for out, _ in previous:
        local[f"__l_{out}"] = F.lag(f"__v_{out}", 1).over(w)
    for out, _ in last_known:
        local[f"__l_{out}"] = F.last(f"__v_{out}", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1))
    if previous or number:
        local["__pos"] = F.row_number().over(w)
    if intervals:
        local["__has_next"] = F.lead(F.lit(1), 1).over(w).isNotNull()
        local["__next"] = F.lead(segment, 1).over(w)
    scanned = rows.withColumns(local) if local else rows

    aggs = [F.sum(f"__v_{out}").alias(f"__s_{out}") for out, _ in (*sums, *peer_sums)]
    aggs += [F.max(f"__v_{out}").alias(f"__s_{out}") for out, _ in maxes]
    last = nulls_last_key(order)
    aggs += [F.max_by(f"__v_{out}", last).alias(f"__s_{out}") for out, _ in previous]
    aggs += [F.max_by(f"__v_{out}", F.when(F.col(f"__v_{out}").isNotNull(), last))
             .alias(f"__s_{out}") for out, _ in (*last_known, *overall)]
    aggs += [F.count(F.lit(1)).alias("__n"), F.min(segment).alias("__first")]
    summary = rows.groupBy(span).agg(*aggs)
    key = [F.col(f"{span}.{k}") for k in keys]
    ws = Window.partitionBy(*key).orderBy(F.col(f"{span}.__seg").asc_nulls_last())
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    throughout = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = [F.sum(f"__s_{out}").over(before).alias(f"__c_{out}") for out, _ in (*sums, *peer_sums)]
    carry += [F.max(f"__s_{out}").over(before).alias(f"__c_{out}") for out, _ in maxes]
    carry += [F.lag(f"__s_{out}", 1).over(ws).alias(f"__c_{out}") for out, _ in previous]
    carry += [F.last(f"__s_{out}", ignorenulls=True).over(before).alias(f"__c_{out}")
              for out, _ in last_known]
    carry += [F.last(f"__s_{out}", ignorenulls=True).over(throughout).alias(f"__c_{out}")
              for out, _ in overall]
    if number:
        carry += [F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__c_pos"),
                  F.sum("__n").over(throughout).alias(f"{number}_count")]
    if intervals:
        carry += [F.lead("__first", 1).over(ws).alias("__next_first"),
                  F.lead(F.lit(1), 1).over(ws).isNotNull().alias("__later")]
    joined = scanned.join(summary.select(F.col(span).alias("__s_k"), *carry),
                          F.col(span) == F.col("__s_k"), "left")

    def plus(local_col: str, carried: str) -> Column:
        lc, cc = F.col(local_col), F.col(carried)
        return F.when(lc.isNull() & cc.isNull(), F.lit(None)).otherwise(
            F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0)))

    outputs = {}
    for out, _ in (*sums, *peer_sums):
        outputs[out] = plus(f"__l_{out}", f"__c_{out}")
    for out, _ in maxes:
        outputs[out] = F.greatest(F.col(f"__l_{out}"), F.col(f"__c_{out}"))
    for out, _ in previous:
        outputs[out] = F.when(F.col("__pos") == 1, F.col(f"__c_{out}")).otherwise(
            F.col(f"__l_{out}"))
    for out, _ in last_known:
        outputs[out] = F.coalesce(f"__l_{out}", f"__c_{out}")
    for out, _ in overall:
        outputs[out] = F.col(f"__c_{out}")
    if number:
        outputs[number] = (F.col("__pos") + F.col("__c_pos")).cast("int")
    if intervals:
        start_name, end_name, gap = intervals
        step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap))
        outputs[start_name] = F.col(segment).cast("timestamp_ntz")
        outputs[end_name] = (
            F.when(F.col("__has_next"), F.col("__next").cast("timestamp_ntz") - step)
            .when(F.col("__later"), F.col("__next_first").cast("timestamp_ntz") - step)
            .otherwise(open_end()))
    result = joined.withColumns(outputs)
    kept = set(df.columns) | set(outputs) | ({f"{number}_count"} if number else set())
    return result.drop(*[c for c in result.columns if c not in kept])


def running_aggregate(df: DataFrame, keys: Sequence[str], segment: str, order: Sequence[str],
                      value: Column, out: str, func: str = "sum",
                      peers: bool = False) -> DataFrame:
    """Cumulative ``sum`` or ``max`` of ``value`` over each key's rows in ``order``.

    With ``peers`` rows tied on the whole order share one total.
    """
    if peers:
        return ordered_scan(df, keys, segment, order, peer_sums=[(out, value)], peer_by=order)
    if func == "sum":
        return ordered_scan(df, keys, segment, order, sums=[(out, value)])
    return ordered_scan(df, keys, segment, order, maxes=[(out, value)])


def previous_value(df: DataFrame, keys: Sequence[str], segment: str, order: Sequence[str],
                   value: Column, out: str) -> DataFrame:
    """The previous row's ``value`` in each key's order (NULL for the first row)."""
    return ordered_scan(df, keys, segment, order, previous=[(out, value)])


def sequence_number(df: DataFrame, keys: Sequence[str], segment: str, order: Sequence[str],
                    out: str) -> DataFrame:
    """1-based position of each row in its key's order, and the key's row count."""
    return ordered_scan(df, keys, segment, order, number=out)


def day_intervals(df: DataFrame, keys: Sequence[str], day: str, order: Sequence[str],
                  gap_minutes: int = 1, start_name: str = "valid_from",
                  end_name: str = "valid_to") -> DataFrame:
    """Validity intervals on a date column, computed segment by segment.

    Equal to :func:`tallyline.operators.temporal.validity_intervals` with the
    start at the date's midnight: each row ends ``gap_minutes`` before the
    next row's start, so every row but the last of a day ends before it
    starts; the last row of a day ends before the next day present (NULL when
    the next rows have no date), and the key's last row gets the open end.
    """
    return ordered_scan(df, keys, day, order, intervals=(start_name, end_name, gap_minutes))
