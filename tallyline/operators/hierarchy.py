"""Paths through parent links of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.sources.staging import stage


def hierarchy(nodes: DataFrame) -> DataFrame:
    """Root, depth, path and number of descendants for every id of a table of parent links.

    ``nodes`` has one row for each ``id`` with its ``parent_id``.  An id whose
    parent is NULL or not in the table is a root.  Returns both columns with
    ``root_id``, ``depth``, ``path`` (the ids from root to id, joined by '/'),
    ``below`` and ``in_cycle``; ids whose parents never reach a root are in a
    cycle or under one, and have NULL in the other columns.

    Every round doubles the distance that each id has looked up, so the rounds
    grow with the logarithm of the depth.  A round that brings no further id to
    its root leaves only cycles, because a deeper id would have passed one that
    had just arrived.
    """
    known = nodes.select(F.col("id").alias("known"))
    inside = nodes.join(known, F.col("parent_id") == F.col("known"), "left")
    state = stage(inside.select(
        "id", "parent_id", F.col("known").alias("up"),
        F.array_compact(F.array("known")).alias("above")), "links")
    waiting = state.where("up IS NOT NULL").count()
    while waiting:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"),
                             F.col("above").alias("further"))
        further = F.coalesce("further", F.array().cast("array<string>"))
        state = stage(state.join(ahead, "up", "left").select(
            "id", "parent_id", F.col("next").alias("up"),
            F.concat("above", further).alias("above")), "links")
        before, waiting = waiting, state.where("up IS NOT NULL").count()
        if waiting == before:
            break
    rooted = F.col("up").isNull()
    below = (state.where(rooted).select(F.explode("above").alias("ancestor"))
             .groupBy("ancestor").agg(F.count(F.lit(1)).alias("n")))
    line = F.reverse(F.concat(F.array("id"), "above"))
    return state.join(below, F.col("id") == F.col("ancestor"), "left").select(
        "id", "parent_id", F.when(rooted, line[0]).alias("root_id"),
        F.when(rooted, F.size("above")).alias("depth"),
        F.when(rooted, F.array_join(line, "/")).alias("path"),
        F.when(rooted, F.coalesce("n", F.lit(0))).cast("bigint").alias("below"),
        (~rooted).alias("in_cycle"))
