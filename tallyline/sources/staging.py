"""Staged intermediate tables.

A pipeline that reads one intermediate result several times writes it once as
Parquet under the session's shared checkpoint folder and reads it back.  This
cuts the lineage (a lost executor re-reads the table instead of recomputing
the chain), lets later steps prune columns and push filters into the staged
scan, and keeps repeated sub-plans from being recomputed per use.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.streaming.storage import work_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint location and read it back."""
    spark = df.sparkSession
    path = os.path.join(work_folder(spark, "stage"), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_dealt(parts: Sequence[DataFrame], name: str, by: str) -> DataFrame:
    """Stage the rows of all ``parts`` dealt into buckets by one column.

    Windows, groupings and joins by that column read the buckets as they are, without a
    shuffle.  Parts that are already dealt by it are written where they are, which a
    union of them would not be.  The catalog names the table only until it is read back.
    """
    spark = parts[0].sparkSession
    path = os.path.join(work_folder(spark, "stage"), name)
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for part in parts:
        (part.select(*parts[0].columns).repartition(buckets, by).write.mode("append")
         .format("parquet").option("path", path).option("compression", "zstd")
         .bucketBy(buckets, by).saveAsTable(table))
    staged = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return staged
