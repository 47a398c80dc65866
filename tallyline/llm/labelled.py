"""Labelled examples for the corpus classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(id_column: str) -> Column:
    """Whether the row belongs to the fold that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % FOLDS == 0, F.lit(False))


def examples(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str,
             most: int) -> DataFrame:
    """Up to ``most`` labelled rows outside the held-out fold: ``docs`` with ``label``.

    Beyond that number the rows whose hashed id is smallest are taken, a choice
    that later runs repeat.  Only their ids are sent to all tasks.  Rows with a
    NULL id or label are left out.
    """
    chosen = (labels.select(F.col(id_column).alias("labelled_id"),
                            F.col(label_column).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("labelled_id").isNotNull()
                     & ~is_held_out("labelled_id"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(most))
    return docs.join(F.broadcast(chosen), docs[id_column] == F.col("labelled_id")).drop(
        "labelled_id")
