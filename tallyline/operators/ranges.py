"""Ranges that meet ranges: overlapping validity periods and amounts that use each other up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.sequence import ordered_scan

# Into how many parts a key with many rows is cut.
PARTS = 1000


def _part(cuts: Column, at: Column) -> Column:
    """Number of the part that ``at`` falls into; a key without cuts has part 0 alone."""
    return F.coalesce(F.size(F.filter(cuts, lambda cut: cut <= at)), F.lit(0))


def starts_within(ranges: DataFrame, points: DataFrame, keys: Sequence[str],
                  start: str = "valid_from", end: str = "valid_to",
                  most_together: int = 64) -> DataFrame:
    """Pairs of a range and a point row of the same key that starts inside the range.

    Both frames hold ``keys``, ``start`` and ``end``; both ends are included.
    Returns the rows of a pair as structs ``range`` and ``point``, each pair once.

    Where a key has more than ``most_together`` points, their times are cut into
    parts that hold about equally many.  A point lies in one part and a range
    is copied to each part that it reaches, so pairs are tested only where a
    range and a point come close, and one key's parts spread over many tasks.
    NULL keys and NULL ends never match.
    """
    cuts = (points.groupBy(*[F.col(k).alias(f"__{k}") for k in keys])
            .agg(F.count(F.lit(1)).alias("__n"), F.percentile_approx(
                start, [k / PARTS for k in range(1, PARTS)], 10 * PARTS).alias("__cuts"))
            .where(F.col("__n") > most_together)
            .withColumn("__cuts", F.array_distinct("__cuts")).drop("__n"))

    def placed(df: DataFrame, name: str) -> DataFrame:
        same = [F.col(k) == F.col(f"__{k}") for k in keys]
        return df.join(cuts, same, "left").select(
            *[F.col(k).alias(f"__{name}_{k}") for k in keys],
            F.struct(*df.columns).alias(name), "__cuts")

    reach = F.sequence(_part(F.col("__cuts"), F.col(f"range.{start}")),
                       _part(F.col("__cuts"), F.col(f"range.{end}")))
    left = (placed(ranges.where(F.col(start) <= F.col(end)), "range")
            .withColumn("__range_part", F.explode(reach)).drop("__cuts"))
    right = (placed(points.where(F.col(start) <= F.col(end)), "point")
             .withColumn("__point_part", _part(F.col("__cuts"), F.col(f"point.{start}")))
             .drop("__cuts"))
    meet = [F.col(f"__range_{k}") == F.col(f"__point_{k}") for k in (*keys, "part")]
    return left.join(right, [
        *meet, F.col(f"point.{start}").between(F.col(f"range.{start}"), F.col(f"range.{end}"))
    ]).select("range", "point")


def overlapping_pairs(df: DataFrame, keys: Sequence[str], start: str = "valid_from",
                      end: str = "valid_to", most_together: int = 64) -> DataFrame:
    """Every unordered pair of different rows of one key that share an instant.

    Returns structs ``first`` and ``second``, the row that starts earlier
    first.  Rows that are equal in all columns count once.
    """
    rows = df.select(start, end, *[c for c in df.columns if c not in (start, end)]).distinct()
    return (starts_within(rows, rows, keys, start, end, most_together)
            .where(F.col("range") < F.col("point"))
            .select(F.col("range").alias("first"), F.col("point").alias("second")))


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 start: str = "valid_from", end: str = "valid_to",
                 most_together: int = 64) -> DataFrame:
    """Pairs of a left and a right row of the same key that share an instant, as two structs.

    Of two ranges that meet one starts inside the other, so two joins find every pair once.
    """
    later_right = starts_within(left, right, keys, start, end, most_together).select(
        F.col("range").alias("left"), F.col("point").alias("right"))
    later_left = starts_within(right, left, keys, start, end, most_together).where(
        F.col(f"range.{start}") < F.col(f"point.{start}")).select(
        F.col("point").alias("left"), F.col("range").alias("right"))
    return later_right.unionByName(later_left)


def use_up(rows: DataFrame, keys: Sequence[str], side: Column, day: str, order: Sequence[str],
           amount: str, step: int = 1_000_000) -> DataFrame:
    """Set two queues of amounts against each other, first in first out, within each key.

    ``side`` is true for the rows of the first queue.  The rows of a side, in
    ``order`` (which starts with the date ``day``), fill adjoining ranges of one
    running total, and two rows meet where their ranges overlap.  Returns the
    keys, structs ``first`` and ``second`` of the rows that meet and the
    ``used`` amount; what is left of a longer queue comes with a NULL in the
    other's place.  Amounts must be above 0; NULL keys form one key.

    No pair is tested: all starts are sorted into one line and each takes the
    range that is open on either side.  The line is sorted in pieces of
    ``step``, so a key with very many rows spreads over many tasks.
    """
    total = "decimal(38,2)"
    queued = ordered_scan(rows.withColumn("__side", side), [*keys, "__side"], day, order,
                          sums=[("__to", F.col(amount))])
    row = F.struct(F.col("__to").cast(total).alias("to"), F.struct(*rows.columns).alias("row"))
    starts = queued.select(*keys, (F.col("__to") - F.col(amount)).cast(total).alias("__at"),
                           F.when(F.col("__side"), row).alias("__first"),
                           F.when(~F.col("__side"), row).alias("__second"))
    ends = queued.groupBy(*keys, "__side").agg(F.max("__to").cast(total).alias("__at"))
    line = (starts.unionByName(ends.drop("__side"), allowMissingColumns=True)
            .groupBy(*keys, "__at").agg(F.max("__first").alias("__first"),
                                        F.max("__second").alias("__second"))
            .withColumn("__piece", F.floor(F.col("__at") / step).cast("bigint")))
    sides = ("__first", "__second")
    line = ordered_scan(line, keys, "__piece", ["__piece", "__at"],
                        last_known=[(f"{c}_before", F.col(c)) for c in sides])
    for c in sides:
        current = F.coalesce(F.col(c), F.col(f"{c}_before"))
        line = line.withColumn(c, F.when(current["to"] > F.col("__at"), current))
    used = F.least("__first.to", "__second.to") - F.col("__at")
    return line.where("__first IS NOT NULL OR __second IS NOT NULL").select(
        *keys, F.col("__first.row").alias("first"), F.col("__second.row").alias("second"),
        used.alias("used"))
