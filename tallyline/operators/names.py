"""Names that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compared_name(name: str | Column) -> Column:
    """The name in lower case, outer white space removed and inner runs of it as one space."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"\s+", " "), "^ | $", "")


def _shortened(name: Column, most: int) -> Column:
    """The name and all forms of it with up to ``most`` characters left out."""
    def drop_one(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))), lambda i: F.concat(
            F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))))

    forms = F.array(name)
    for _ in range(most):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, drop_one))))
    return forms


def similar_names(left: DataFrame, right: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of a ``left`` and a ``right`` name at most ``max_distance`` edits apart.

    Both frames have one column ``name`` without repeats.  Two names so close
    have a form in common once each has lost up to ``max_distance`` characters,
    so only names that share such a form are compared, and no pair is missed.
    Returns ``left_name``, ``right_name`` and ``distance``.
    """
    def forms(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.col("name").alias(side), F.explode(
            _shortened(F.col("name"), max_distance)).alias("form"))

    pairs = forms(left, "left_name").join(forms(right, "right_name"), "form").select(
        "left_name", "right_name").distinct()
    return pairs.withColumn("distance", F.levenshtein("left_name", "right_name")).where(
        F.col("distance") <= max_distance)
