"""Helpers that several text operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.plans.storage import work_dir

WORD_CLASS = r"[^\x20\x09-\x0D]"
SPACE_CLASS = r"[\x20\x09-\x0D]"
DEFAULT_FOLDS = 4
HELD_OUT_FOLD = 2


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run, below the shared folder that the session names."""
    return f"{work_dir(spark)}/payrecon/llm/{job}-{uuid.uuid4().hex}"


def persisted(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage, held in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{work_dir(df.sparkSession)}/payrecon/checkpoints")
    return df.checkpoint(eager=True)


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from training: the fold of its id's CRC-32 is the held-out one."""
    remainder = F.crc32(doc_id.cast("string").cast("binary")) % DEFAULT_FOLDS
    return F.coalesce(remainder == HELD_OUT_FOLD, F.lit(False))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def small(df: DataFrame, rows: int) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``rows`` rows; it should be persisted."""
    return F.broadcast(df) if df.count() <= rows else df


def bounded_sample(df: DataFrame, by: str, per_value: int, max_values: int) -> DataFrame:
    """At most about ``per_value`` rows for each of the ``max_values`` commonest values of ``by``.

    Rows are picked by a hash of all their columns, so the same table gives the same
    sample.  Only the counts of ``by`` reach the driver.
    """
    counts = (
        df.where(F.col(by).isNotNull()).groupBy(by).count().orderBy(F.desc("count"), by).limit(max_values).collect()
    )
    keep = F.lit(False)
    draw = F.pmod(F.xxhash64(*df.columns), F.lit(1_000_000))
    for value, count in counts:
        keep = keep | ((F.col(by) == F.lit(value)) & (draw < int(1_000_000 * min(1.0, per_value / count))))
    return df.where(keep)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once and read back from a compressed table in the shared folder.

    For large tables: a lost executor costs one read of its part, not the work before it.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
