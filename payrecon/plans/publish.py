"""Writing a job's result to its own place, where a rerun replaces it.

Each job has one folder per input location (``payrecon.plans.storage.output_path``), a plain Spark
table that any tool can open.  A rerun overwrites that table whole; batches of a partitioned
table are replaced one by one, so those that a run doesn't write stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` in place of the table at ``path`` and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    # an empty partitioned table has no file to take the columns from
    return df.sparkSession.read.schema(df.schema).parquet(path)
