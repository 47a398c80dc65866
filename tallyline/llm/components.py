"""Connected components of a link table, one small join per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.sources.staging import stage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-link the neighbours of every node to its smallest neighbour (or itself)."""
    around = links if larger_only else links.unionByName(
        links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = stage(around.select(F.col("high").alias("node"), F.col("low").alias("other")),
                   "around")
    least = stage(around.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")), "least")
    moved = around.join(least, "node")
    if larger_only:
        pairs = moved.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    else:
        pairs = moved.where("other > node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return pairs.where("high <> low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two id columns ``high`` and ``low``.  Alternating re-linking
    of larger and of smaller neighbours turns every component into a star
    around its smallest node; the number of rounds grows with the logarithm of
    a component's width.  Every round is a written table, so nothing is
    recomputed from the start when an executor is lost.  Returns ``node`` and
    ``root`` for every node but the roots themselves.
    """
    links = stage(links.where("high <> low").select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
        .distinct(), "links")

    def mark(table: DataFrame):
        return table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast(
            "decimal(38,0)"))).first()

    before = mark(links)
    while before[0]:
        links = stage(_to_smallest(stage(_to_smallest(links, False), "larger"), True), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
