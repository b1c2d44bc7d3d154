"""Reading an export table as a stream of files.

New export files dropped into a table's folder are picked up as they arrive.
The stream carries each row's file and its position in the file (Spark's hidden
``_metadata`` columns), so jobs can tell which file row they are looking at.
A table stored as one file is streamed from its folder with a glob filter, since
the file source watches folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.plans.storage import job_path, source_key


#: Columns that tell a row's file and its place there.
FILE, POSITION = "_file", "_pos"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file) with ``_file`` and ``_pos`` columns."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        stream = reader.parquet(path)
    else:
        folder, name = path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    return stream.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(POSITION))


#: Layout version of the streaming state; a new layout starts fresh checkpoints.
STATE_VERSION = "v2"


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of one streaming job over one source.

    The source path and the state layout version are part of the name, so a
    checkpoint never resumes over another source's files or an older layout.
    """
    return job_path(spark, "streams", job, STATE_VERSION, source_key(source))
