"""Current and as-of state from replicated feeds.

Feeds arrive soft-deleted (a boolean delete flag), versioned (active flag and
validity range), repeated (the same row landed twice) or as snapshot logs
(the whole entity appended on each change).  These operators turn them into
the rows a report should see.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ntz


def live_rows(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows whose delete flag is false; a NULL flag counts as deleted."""
    return df.filter(F.col(flag) == F.lit(False))


def active_rows(df: DataFrame, flag: str = "is_active") -> DataFrame:
    """Current versions of a versioned table; a NULL flag counts as inactive."""
    return df.filter(F.col(flag) == F.lit(True))


def version_at(df: DataFrame, instant: dt.datetime | Column,
               start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Versions valid at ``instant``, both ends inclusive, whatever the active flag says."""
    at = instant if isinstance(instant, Column) else ntz(instant)
    return df.filter((F.col(start) <= at) & (at <= F.col(end)))


def drop_repeats(df: DataFrame, key: str = "row_id", within: Sequence[str] = ()) -> DataFrame:
    """Keep one row per replication key; the feed lands some rows twice, identically.

    ``within`` names columns that copies share and by which the rows are already dealt.
    """
    return df.dropDuplicates([*within, key])


def latest_rows(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows whose ``version`` equals the greatest one of their key.

    Ties all survive and NULL versions never do; NULL keys form one group.  The
    maxima are computed with a partial (map-side) aggregation and joined back,
    so a key holding a large share of all rows is split by adaptive skew-join
    handling instead of landing in one window task.
    """
    tags = [f"__key{i}" for i in range(len(keys))]
    latest = df.groupBy(*[F.col(k).alias(t) for k, t in zip(keys, tags)]).agg(
        F.max(version).alias("__latest"))
    cond = [F.col(k).eqNullSafe(F.col(t)) for k, t in zip(keys, tags)]
    cond.append(F.col(version) == F.col("__latest"))
    return df.join(latest, cond, "inner").drop(*tags, "__latest")


def latest_elements(df: DataFrame, keys: Sequence[str], version: str, array: str,
                    index_name: str, element_name: str = "element",
                    distinct_snapshots: bool = False) -> DataFrame:
    """Open the ``array`` of each key's latest snapshot that holds at least one element.

    Empty or NULL arrays are skipped before the latest version is chosen, so a
    newest snapshot with an empty array brings back the previous snapshot's
    elements.  Returns the keys, the version, a 0-based ``index_name`` and the
    element struct as ``element_name``.  With ``distinct_snapshots`` identical
    snapshot rows count once.
    """
    holding = df.filter(F.size(array) > 0)
    if not distinct_snapshots:
        holding = holding.select(*keys, version, array)
    chosen = latest_rows(holding, keys, version)
    if distinct_snapshots:
        chosen = chosen.distinct()
    return chosen.select(*keys, version, F.posexplode(array).alias(index_name, element_name))


def latest_file(df: DataFrame, file: str = "file_name", modified: str = "modified_at") -> DataFrame:
    """All rows of the single most recently modified file.

    The newest file is the one whose greatest modification time is the
    greatest overall, ties going to the greatest file name.  Finding it is a
    global aggregate over (file, time) that yields one row; the rows are then
    selected by an equality filter.
    """
    per_file = df.groupBy(file).agg(F.max(modified).alias("__m"))
    newest = per_file.agg(F.max(F.struct(F.col("__m"), F.col(file))).alias("__n")).select(
        F.col("__n.__m").alias("__m"), F.col(f"__n.{file}").alias("__f"))
    return (df.join(F.broadcast(newest),
                    (F.col(file) == F.col("__f")) & (F.col(modified) == F.col("__m")), "inner")
            .drop("__m", "__f"))


def latest_upload(df: DataFrame, file: str = "file_name", modified: str = "modified_at") -> DataFrame:
    """Rows from the latest upload of each file, so a re-uploaded file counts once."""
    return latest_rows(df, [file], modified)


def latest_dated_file(df: DataFrame, file: str = "file_name", valid: Column | None = None,
                      date_pattern: str = r"(\d{4}-\d{2}-\d{2})") -> DataFrame:
    """Rows of the files stamped with the newest date found among ``valid`` rows.

    The date is the first ``YYYY-MM-DD`` in the file name.  Several files of
    one date (for example one per branch) are all kept.  The newest date is
    a one-row aggregate, so broadcasting it is bounded.
    """
    stamped = df.withColumn("__d", F.regexp_extract(F.col(file), date_pattern, 1).try_cast("date"))
    pool = stamped.filter(valid) if valid is not None else stamped
    newest = pool.agg(F.max("__d").alias("__newest"))
    return (stamped.join(F.broadcast(newest), F.col("__d") == F.col("__newest"), "inner")
            .drop("__d", "__newest"))
