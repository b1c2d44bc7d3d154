"""Reading the export tables with their file order.

The report date is the first valid order date *in file order*, and several
checks report a row's position, so every export row gets a 0-based
``row_order``: files in ascending path order, then rows within a file.  Jobs that only need
the first row, such as the report, compare file and position instead of numbering rows.

For Parquet the position inside a file is Spark's hidden ``_metadata.row_index``
column, read together with the data; no extra pass is made over a table stored as
one file.  When a table spans several files, the offset of each file is the row
count of all files before it: one tiny aggregate per file, a running sum over the
file list, and a join against that offset table, broadcast while the number of
input files (known from the file listing before any job runs) stays under
``FILE_OFFSETS_BROADCAST_MAX``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_ORDER = "row_order"

#: Largest number of input files whose offset table is broadcast (about 100 bytes a file).
FILE_OFFSETS_BROADCAST_MAX = 100_000

#: The export tables a reconciliation reads.
TERRITORY_TABLE = "asm_territory"
ORDERS_TABLE = "pg_orders"
PAYMENTS_TABLE = "pg_payments"
WORKBOOKS_TABLE = "export_workbooks"
BATCHES_TABLE = "batch_workbooks"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` in a folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def file_offsets(df: DataFrame, file_col: str) -> DataFrame:
    """Per file, the number of rows in all files whose path sorts before it.

    One row per file: the aggregate is as small as the file listing, and the
    running sum is ordered by path, so it needs one tiny single-partition window.
    """
    per_file = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select(file_col, F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("bigint").alias("_offset"))


def number_rows(df: DataFrame, file_col: str, pos: Column, n_files: int | None, out: str = ROW_ORDER) -> DataFrame:
    """Add ``out`` = offset of the row's file + its 0-based position ``pos`` in the file.

    ``pos`` must be dense (0, 1, 2, ...) within each file.  ``n_files`` is the
    number of distinct files when known; with one file the offset is 0 and no
    extra job runs.
    """
    if n_files is not None and n_files <= 1:
        return df.withColumn(out, pos.cast("bigint"))
    offsets = file_offsets(df, file_col)
    if n_files is not None and n_files <= FILE_OFFSETS_BROADCAST_MAX:
        offsets = F.broadcast(offsets)
    return df.join(offsets, file_col, "left").withColumn(out, (F.col("_offset") + pos).cast("bigint")).drop("_offset")


def number_like_source(df: DataFrame, path: str, file_col: str, pos: Column, out: str = ROW_ORDER) -> DataFrame:
    """Number rows that came from the files at ``path`` as ``read_with_file_order`` numbers the whole table."""
    source = df.sparkSession.read.parquet(path).select(F.col("_metadata.file_path").alias(file_col))
    return df.join(file_offsets(source, file_col), file_col, "left").withColumn(out, F.col("_offset") + pos).drop("_offset")


def read_with_file_order(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read Parquet at ``path`` and add ``row_order``: the row's number in file order.

    Jobs that only compare rows need no numbers.  With ``numbered`` false, ``row_order`` is the pair of
    file path and position wherever a table has several files; it sorts alike and needs no join.
    """
    raw = spark.read.parquet(path)
    n_files = len(raw.inputFiles())
    if n_files <= 1:
        # one file: the position in the file is the row's place in the table
        return raw.select("*", F.col("_metadata.row_index").cast("bigint").alias(ROW_ORDER))
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")]
    if not numbered:
        return raw.select("*", F.struct(*place).alias(ROW_ORDER))
    scan = raw.select("*", *place)
    return number_rows(scan, "_file", F.col("_pos"), n_files).drop("_file", "_pos")


def read_table(spark: SparkSession, tables_dir: str, name: str, *, with_row_order: bool = False) -> DataFrame:
    path = table_path(tables_dir, name)
    if with_row_order:
        return read_with_file_order(spark, path)
    return spark.read.parquet(path)
