"""Upsert replicated job versions into a current job table keyed by job and company.

The table keeps, per key, the version with the greatest ``valid_from`` seen so
far, inactive ones included as tombstones, so a late batch holding an older
active version cannot bring a deleted job back.  Merging is a keyed maximum,
which makes the result independent of batch order and size, and merging a
batch twice a no-op.  Every merge writes a new state version into its own
partition; a restart re-runs the interrupted version, replacing whatever
part of it was written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import ntz
from tallyline.operators.snapshots import latest_rows
from tallyline.sources.tables import read_table
from tallyline.streaming.storage import work_folder

KEYS = ("job", "dbid")
COLUMNS = ("job", "dbid", "status", "job_complete", "size", "revised_contract_amount",
           "co_request_contract_changes", "valid_from", "synced_at", "is_active")


def merge_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """New state: per key, the newest version of the old state and the batch."""
    rows = batch.select(*COLUMNS)
    if state is not None:
        rows = state.select(*COLUMNS).unionByName(rows)
    return latest_rows(rows, list(KEYS), "valid_from").distinct()


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64(*KEYS), F.lit(parts)).cast("int")


def read_state(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """State at ``version`` (default: the newest written): the latest of each part up to then."""
    log = spark.read.parquet(table)
    if version is not None:
        log = log.filter(F.col("version") <= version)
    newest = log.groupBy("part").agg(F.max("version").alias("version"))  # a row for each part
    return log.join(F.broadcast(newest), ["part", "version"]).drop("part", "version")


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, version: int,
                parts: int = 64) -> None:
    """Merge ``batch`` onto the state before ``version`` and write what it changes as ``version``.

    The state is dealt to ``parts`` by a hash of the key.  Only parts with a
    key of the batch are read and written; the others keep their last version.
    """
    previous = None
    if version > 0:
        touched = F.broadcast(batch.select(_part(parts).alias("touched")).distinct())
        previous = read_state(spark, table, version - 1).join(
            touched, _part(parts) == F.col("touched"), "left_semi")
    (merge_state(previous, batch).withColumn("part", _part(parts))
     .withColumn("version", F.lit(version)).repartition("part").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part", "version").parquet(table))


def current_jobs(state: DataFrame) -> DataFrame:
    """The published table: keys whose newest version is active."""
    return state.filter(F.col("is_active") == F.lit(True)).select(*COLUMNS[:-1])


def arrival_batches(job_versions: DataFrame, count: int) -> list[DataFrame]:
    """Split the feed into ``count`` batches by equal ranges of sync time, oldest first."""
    lo, hi = job_versions.agg(F.min("synced_at"), F.max("synced_at")).first()
    if lo is None:
        return [job_versions]
    step = (hi - lo) / count
    t = F.col("synced_at")
    batches = []
    for i in range(count):
        cond = t >= ntz(lo + i * step) if i else F.lit(True)
        if i < count - 1:
            cond = cond & (t < ntz(lo + (i + 1) * step))
        batches.append(job_versions.filter(cond))
    return batches


def run_merge_current_jobs(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Merge a folder's job versions batch by batch, in sync order, and return the table."""
    table = os.path.join(work_folder(spark, "current-jobs"), "state")
    feed = read_table(spark, root, "job_versions")
    if feed.isEmpty():
        return current_jobs(feed)
    for version, batch in enumerate(arrival_batches(feed, batches)):
        merge_batch(spark, table, batch, version)
    return current_jobs(read_state(spark, table))


CURRENT_JOBS_SQL = """
WITH m AS (SELECT job, dbid, max(valid_from) AS v FROM job_versions GROUP BY job, dbid)
SELECT DISTINCT j.job, j.dbid, status, job_complete, size, revised_contract_amount,
  co_request_contract_changes, valid_from, synced_at
FROM job_versions j JOIN m ON j.job = m.job AND j.dbid = m.dbid AND j.valid_from = m.v
WHERE j.is_active
"""
