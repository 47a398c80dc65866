"""Job-to-date cost per company and job, maintained from the job-cost feed read as a stream.

The feed is read with its declared schema.  Repeated ``row_id`` values are
dropped across micro-batches by a keyed de-duplication whose state lives in
the checkpoint, and totals are kept by a stateful aggregation.  Each
micro-batch appends the new totals of the keys it touched to a log partition
named by its batch id; rewriting a batch id replaces that partition, so a
restart that replays the last batch never double counts.  The current
totals are the newest log row per key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.snapshots import latest_rows
from tallyline.plans.costs import COST_TYPES
from tallyline.sources.tables import schema_of, table_path
from tallyline.streaming.storage import work_folder

TOTAL_KEYS = ("dbid", "job")


def cost_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Read job-cost Parquet files matching ``file_glob`` in ``folder`` as a stream.

    The declared schema is used; new files dropped into the folder are picked
    up by the next trigger.
    """
    reader = (spark.readStream.schema(schema_of("cost_entries"))
              .option("pathGlobFilter", file_glob))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def streaming_totals(stream: DataFrame, repeat_window: str | None = None) -> DataFrame:
    """Totals per company and job from a stream of job-cost rows.

    By default every ``row_id`` ever seen is remembered, so a copy arriving
    at any later time is dropped (exact, with state growing with the feed;
    use a RocksDB state store for large feeds).  With ``repeat_window`` (for
    example ``"7 days"``) copies are assumed to arrive within that span of
    ``synced_at``; ids older than the watermark are forgotten, which bounds
    the state.
    """
    live = stream.filter((F.col("is_deleted") == F.lit(False)) & F.col("cost_code").isNotNull()
                         & ~F.col("cost_code").endswith("-000")
                         & F.col("transaction_type").isin(*COST_TYPES))
    rows = live.select("row_id", *TOTAL_KEYS, "amount", "accounting_date",
                       F.col("synced_at").cast("timestamp").alias("synced"))
    if repeat_window:
        once = (rows.withWatermark("synced", repeat_window)
                .dropDuplicatesWithinWatermark(["row_id"]))
    else:
        once = rows.dropDuplicates(["row_id"])
    return once.groupBy(*TOTAL_KEYS).agg(
        F.sum("amount").alias("total_cost"), F.count(F.lit(1)).alias("entries"),
        F.max("accounting_date").alias("last_accounting_date"))


def _append_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
    return write


def run_totals_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      file_glob: str = "*.parquet", files_per_batch: int | None = None,
                      repeat_window: str | None = None) -> None:
    """Process every matching file now in ``source`` and stop; rerun to pick up new files."""
    query = (streaming_totals(cost_stream(spark, source, file_glob, files_per_batch),
                              repeat_window)
             .writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_append_batch(out))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The newest total per key from the batch log; no rows if no batch was written."""
    try:
        log = spark.read.parquet(out)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        log = spark.createDataFrame([], (
            "dbid string, job string, total_cost decimal(28,2), entries bigint, "
            "last_accounting_date date, batch_id int"))
    return latest_rows(log, list(TOTAL_KEYS), "batch_id").select(
        *TOTAL_KEYS, F.col("total_cost").cast("decimal(28,2)").alias("total_cost"), "entries",
        "last_accounting_date")


def run_stream_job_cost_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the job-cost feed, one file or a folder of them, and return the totals."""
    folder = work_folder(spark, "job-cost-totals")
    # A stream takes a pattern that matches a file or a folder, but not the path of a file.
    table = table_path(root, "cost_entries")
    run_totals_stream(spark, f"{table[:-1]}[{table[-1]}]", os.path.join(folder, "totals"),
                      os.path.join(folder, "checkpoint"))
    return current_totals(spark, os.path.join(folder, "totals"))


JOB_COST_TOTALS_SQL = """
WITH live AS (SELECT DISTINCT ON (row_id) * FROM cost_entries
  WHERE is_deleted = false AND cost_code IS NOT NULL AND cost_code NOT LIKE '%-000')
SELECT dbid, job, CAST(sum(amount) AS DECIMAL(28,2)) AS total_cost, count(*) AS entries,
  max(accounting_date) AS last_accounting_date
FROM live WHERE transaction_type IN ('AP cost', 'JC cost', 'PR cost')
GROUP BY dbid, job
"""
