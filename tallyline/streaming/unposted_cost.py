"""Vendor cost entered but not yet posted, kept by job from two streams.

Invoice headers and distribution lines arrive separately and in any order.  A
stream-to-stream join pairs them on the invoice, and each micro-batch writes
the totals of its new pairs by job and invoice into a partition named by its
batch id.  A batch that is replayed after a stop replaces its partition, so no
row is lost or counted twice.  The table of totals by job is then replaced.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.snapshots import active_rows
from tallyline.plans.payables import PENDING_PAYABLES_SQL
from tallyline.sources.sinks import publish
from tallyline.sources.tables import schema_of, table_path
from tallyline.streaming.storage import work_folder

PARTS = ("job string, invoiceid bigint, amount decimal(28,2), lines bigint, oldest_date date, "
         "batch_id bigint")


def feed(spark: SparkSession, name: str, pattern: str,
         files_per_batch: int | None = None) -> DataFrame:
    """One payables table as a stream of the files that match ``pattern``."""
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def pending_pairs(headers: DataFrame, lines: DataFrame, lateness: str | None = None) -> DataFrame:
    """Active lines joined to active headers that are neither deleted nor posted.

    By default each side is kept until its partner comes, however late.  With
    ``lateness`` (for example ``"30 days"``) the two are expected within that
    span of each other's ``synced_at``, and older rows are forgotten, which
    bounds the state.
    """
    waiting = active_rows(headers).where((F.col("deleted") == 0) & (F.col("inserted_in_ap") == 0))
    left = active_rows(lines).select(
        "invoiceid", "job", "amount", F.col("synced_at").cast("timestamp").alias("line_at"))
    right = waiting.select(F.col("invoiceid").alias("header_of"), "accounting_date",
                           F.col("synced_at").cast("timestamp").alias("header_at"))
    meet = F.col("invoiceid") == F.col("header_of")
    if lateness:
        left, right = left.withWatermark("line_at", lateness), right.withWatermark(
            "header_at", lateness)
        span = F.expr(f"INTERVAL {lateness}")
        meet = (meet & (F.col("line_at") >= F.col("header_at") - span)
                & (F.col("line_at") <= F.col("header_at") + span))
    return left.join(right, meet).select("invoiceid", "job", "amount", "accounting_date")


def job_totals(parts: DataFrame) -> DataFrame:
    """Totals by job from totals by job and invoice."""
    return (parts.groupBy("job", "invoiceid").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines"),
        F.min("oldest_date").alias("oldest_date"))
        .groupBy("job").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("invoices"), F.min("oldest_date").alias("oldest_date")))


def read_parts(spark: SparkSession, out: str) -> DataFrame:
    """What all batches have written; no rows if there was none."""
    try:
        return spark.read.schema(PARTS).parquet(os.path.join(out, "parts"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PARTS)


def run_unposted_stream(spark: SparkSession, headers: str, lines: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, lateness: str | None = None) -> None:
    """Take in all files that now match ``headers`` and ``lines``, then stop.

    Run it again, or on a schedule, for new files.  The table of totals lies
    in ``<out>/totals``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy("job", "invoiceid").agg(
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
            F.count(F.lit(1)).alias("lines"), F.min("accounting_date").alias("oldest_date"))
        publish(parts.withColumn("batch_id", F.lit(batch_id)), os.path.join(out, "parts"),
                partition_by=["batch_id"], replace_partitions=True)
        publish(job_totals(read_parts(spark, out)), os.path.join(out, "totals"))

    pairs = pending_pairs(feed(spark, "payable_headers", headers, files_per_batch),
                          feed(spark, "payable_lines", lines, files_per_batch), lateness)
    (pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
     .foreachBatch(write).trigger(availableNow=True).start().awaitTermination())


def run_unposted_cost_stream(spark: SparkSession, root: str) -> DataFrame:
    """Read both payables tables to the end as streams and return the totals by job."""
    folder = work_folder(spark, "unposted-cost")
    # A stream takes a pattern that matches a file or a folder, but not the path of a file.
    headers, lines = [f"{path[:-1]}[{path[-1]}]" for path in (
        table_path(root, "payable_headers"), table_path(root, "payable_lines"))]
    out = os.path.join(folder, "out")
    run_unposted_stream(spark, headers, lines, out, os.path.join(folder, "checkpoint"))
    return job_totals(read_parts(spark, out))


UNPOSTED_COST_SQL = f"""
SELECT job, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS lines,
  count(DISTINCT invoiceid) AS invoices, min(accounting_date) AS oldest_date
FROM ({PENDING_PAYABLES_SQL}) GROUP BY job
"""
