"""Step functions over time: validity intervals, as-of lookups and month spines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import ntz, open_end
from tallyline.operators.sequence import SPAN, kept_span

_MIN_TS = dt.datetime(1, 1, 1)


def validity_intervals(df: DataFrame, partition_by: Sequence[str | Column],
                       order_by: Sequence[Column], start: Column,
                       gap: str = "minute", start_name: str = "valid_from",
                       end_name: str = "valid_to") -> DataFrame:
    """Turn events into ``[start, end]`` rows of a step function.

    ``end`` is the next row's start minus one ``gap`` (minute or day) in the
    given order; the last row of a partition gets the open-end sentinel and a
    row followed by one with a NULL start gets NULL.  Rows sharing a start get
    ``end < start`` except the last, so at most one of them covers an instant.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    step = (F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1)) if gap == "minute"
            else F.make_dt_interval(F.lit(1)))
    nxt = F.lead(F.col(start_name), 1).over(w)
    has_next = F.lead(F.lit(1), 1).over(w).isNotNull()
    return (df.withColumn(start_name, start)
              .withColumn(end_name, F.when(has_next, nxt - step).otherwise(open_end())))


def asof_lookup(left: DataFrame, right: DataFrame, key: str, at: Column,
                start: str, end: str, payload: Mapping[str, Column],
                channel: str | None = None, channels: Sequence[str] = ()) -> DataFrame:
    """Attach to each ``left`` row the ``right`` interval that covers ``at``.

    Same result as a left join on ``key`` and ``at BETWEEN start AND end`` when
    the right intervals of a key do not overlap, which holds for intervals
    made by :func:`validity_intervals` (a degenerate ``end < start`` row never
    matches).  No pair of rows is ever tested:

    1. right intervals are reduced to the best one per ``(key, start)``, the
       one with the greatest ``(start, end)``;
    2. left rows are reduced to their distinct ``(key, at)`` points;
    3. both point sets are sorted once per key and each left point carries
       the best interval starting at or before it (a running maximum);
    4. the resolved points are joined back to the left rows on
       ``(key, at)`` and the interval's end is re-tested.

    Only step 3 sorts by key, and it sees distinct instants, not rows; the
    row-level work is an equi-join on ``(key, at)`` that spreads a hot key
    over its instants.  NULL keys and NULL instants never match.  ``payload``
    maps output names to expressions over ``right``.

    If ``left`` has a column ``span`` made of the key and the month of ``at``
    (:func:`~tallyline.operators.sequence.span_of`), intervals and instants must be whole
    days.  The points of step 2 are then months, each resolved point holds until the next
    one, and the rows are joined by ``span``, where rows dealt by it stay.  A
    month has at most 31 points besides its own, so a row meets few of them.

    With ``channel``, the right rows form separate interval sets per value in
    ``channels`` (for example one per source); each left row then gets one
    match per channel, in columns named ``<payload>_<channel value>``.
    """
    names = list(payload)
    cand = F.struct(F.col(start).cast("timestamp_ntz").alias("s"),
                    F.coalesce(F.col(end).cast("timestamp_ntz"),
                               ntz(_MIN_TS)).alias("e"),
                    *[payload[n].alias(n) for n in names])
    groups = [None] if not channel else list(channels)
    cand_cols = {g: f"__c_{g}" if g else "__c" for g in groups}
    dealt = kept_span(right)
    rows = right.select(F.col(key).alias("__key"), F.col(start).cast("timestamp_ntz")
                        .alias("__t"), *([F.col(channel).alias("__chan")] if channel else []),
                        cand.alias("__cand"), *dealt)
    rows = rows.filter(F.col("__key").isNotNull() & F.col("__t").isNotNull())
    best = rows.groupBy(*dealt, "__key", "__t").agg(*[
        F.max(F.col("__cand") if g is None else F.when(F.col("__chan") == g, F.col("__cand")))
        .alias(cand_cols[g]) for g in groups]).drop(SPAN)
    by_span = SPAN in left.columns
    instant = at.cast("timestamp_ntz")
    probe = (F.col(f"{SPAN}.{key}"), F.col(f"{SPAN}.__seg").cast("timestamp_ntz")) if by_span else (
        F.col(key), instant)
    points = (left.select(*kept_span(left), probe[0].alias("__key"), probe[1].alias("__t"))
              .filter(F.col("__key").isNotNull() & F.col("__t").isNotNull()).distinct().drop(SPAN))
    both = (points.withColumn("__probe", F.lit(True))
            .unionByName(best.withColumn("__probe", F.lit(False)), allowMissingColumns=True))
    w = (Window.partitionBy("__key").orderBy("__t")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    latest = [F.max(c).over(w).alias(c) for c in cand_cols.values()]
    if by_span:
        following = F.lead("__t", 1).over(Window.partitionBy("__key").orderBy("__t"))
        resolved = both.select(
            F.struct(F.col("__key").alias(key), F.trunc("__t", "month").alias("__seg")).alias("__rs"),
            F.col("__t").alias("__from"), following.alias("__to"), *latest)
        on = ((F.col(SPAN) == F.col("__rs")) & (instant >= F.col("__from"))
              & (F.col("__to").isNull() | (instant < F.col("__to"))))
    else:
        resolved = both.select(F.col("__key").alias("__rk"), F.col("__t").alias("__rt"), "__probe",
                               *latest).filter(F.col("__probe")).drop("__probe")
        # Joined on the left columns themselves: the next lookup at the same instants finds the
        # rows dealt as it needs them.
        on = (F.col(key) == F.col("__rk")) & (instant == F.col("__rt"))
    joined = left.join(resolved, on, "left")
    outputs = []
    for g, c in cand_cols.items():
        hit = F.col(c).isNotNull() & (F.col(f"{c}.e") >= instant)
        outputs += [F.when(hit, F.col(f"{c}.{n}")).alias(f"{n}_{g}" if g else n) for n in names]
    return joined.select(*left.columns, *outputs)


def month_spine(start_month: str, end_month: str) -> Column:
    """Array of the first days of every month from ``start_month`` to ``end_month`` (``YYYY-MM``).

    Used with ``explode`` to give each row one copy per month without a join.
    """
    first = F.to_date(F.lit(f"{start_month}-01"))
    last = F.to_date(F.lit(f"{end_month}-01"))
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def running_total(value: str | Column, partition_by: Sequence[str | Column],
                  order_by: Sequence[Column], peers: bool = False) -> Column:
    """Cumulative sum; with ``peers`` rows tied on the order share one total."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    frame = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
             else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(frame)


def forward_fill(value: str | Column, partition_by: Sequence[str | Column],
                 order_by: Sequence[Column]) -> Column:
    """Carry the last non-NULL value down the ordered rows of a partition."""
    w = (Window.partitionBy(*partition_by).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value) if isinstance(value, str) else value
    return F.last(v, ignorenulls=True).over(w)
