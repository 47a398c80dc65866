"""Writers for published results.

Every publish replaces what it owns: a whole folder, or with ``replace_partitions``
only the partitions present in the new data, so a rerun for the same key never
appends a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (),
            replace_partitions: bool = False) -> str:
    """Write ``df`` as Parquet to ``path``, replacing the previous export.

    With ``replace_partitions`` only the partitions that ``df`` holds are
    overwritten (dynamic partition overwrite); other partitions stay.
    """
    writer = df.write.mode("overwrite")
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_view(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Name a result for SQL users, optionally renaming its columns by position."""
    named = df.toDF(*columns) if columns else df
    named.createOrReplaceTempView(name)
    return named
