"""Row-level comparison of two results that opens only the parts that differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame,
                 levels: Sequence[int] = (1 << 10, 1 << 20)) -> DataFrame:
    """Distinct rows that two results with the same columns do not hold equally often.

    Returns the columns, ``change`` ('added', 'removed' or 'changed'),
    ``rows_before`` and ``rows_after``.  NULL equals NULL.

    Rows fall into ranges by their hash.  A range whose row count and sum of
    hashes agree holds the same rows on both sides and is left closed; the
    others are split again at the next of ``levels``, and only rows of ranges
    that still differ are shuffled and counted.  The sums are combined before
    the shuffle, so comparing two equal results of any size moves no rows.
    """
    columns = before.columns
    mark = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])  # hashes skip NULLs
    both = before.withColumn("__side", F.lit(1)).unionByName(
        after.withColumn("__side", F.lit(-1))).withColumn("__mark", mark)
    for ranges in levels:
        place = F.pmod("__mark", F.lit(ranges)).alias("__range")
        differing = both.groupBy(place).agg(
            F.sum("__side").alias("rows"),
            F.sum(F.col("__side") * F.col("__mark").cast("decimal(20,0)")).alias("marks")).where(
            "rows <> 0 OR marks <> 0").select("__range")
        both = both.withColumn("__range", place).join(differing, "__range", "left_semi")
    counted = both.groupBy(*columns).agg(
        F.count_if(F.col("__side") == 1).alias("rows_before"),
        F.count_if(F.col("__side") == -1).alias("rows_after"))
    return counted.where("rows_before <> rows_after").select(
        *columns, F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
        .otherwise("changed").alias("change"), "rows_before", "rows_after")
