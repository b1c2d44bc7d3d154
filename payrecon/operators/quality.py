"""Data-quality checks on the raw exports.

These jobs explain the numbers rather than change them: which amount and date
texts are unreadable, which rows repeat, which territory codes conflict, which
payments arrive late, and which status and gateway labels each channel counts.
Nothing is removed from the report's inputs; quarantine lists are reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions.dates import lenient_timestamp
from payrecon.functions.money import amount_or_null, lenient_amount
from payrecon.functions.rules import (
    ORDER_GATEWAY,
    ORDER_SUCCESS_STATUS,
    PAYMENT_GATEWAY,
    PAYMENT_SUCCESS_STATUS,
    counted,
)

#: Rows per block of the late-arrival scan; each block is ordered in one task.
LATE_SCAN_BLOCK_ROWS = 1 << 20


def coerce_amounts(*raw_texts: DataFrame) -> DataFrame:
    """Each distinct amount text (null being one value) with its cent value and validity.

    Every input is a one-column frame of ``raw`` texts; they are deduplicated
    together, with a partial distinct inside each task before the shuffle.
    """
    texts = raw_texts[0]
    for more in raw_texts[1:]:
        texts = texts.unionByName(more)
    distinct = texts.select(F.col("raw").cast("string").alias("raw")).distinct()
    parsed = amount_or_null(F.col("raw"))
    return distinct.select("raw", lenient_amount(F.col("raw")).alias("amount"), parsed.isNotNull().alias("valid"))


def coerce_dates(raw_texts: DataFrame) -> DataFrame:
    """Each distinct date text (null being one value) with its timestamp and validity."""
    distinct = raw_texts.select(F.col("raw").cast("string").alias("raw")).distinct()
    ts = lenient_timestamp(F.col("raw"))
    return distinct.select("raw", ts.alias("added_date"), ts.isNotNull().alias("valid"))


def invalid_amount_rows(orders_raw: DataFrame, payments_raw: DataFrame) -> DataFrame:
    """Order and payment rows whose amount text is unreadable (null included).

    Inputs are conformed with ``keep_raw=True``.
    """
    o = orders_raw.where(amount_or_null("amount_raw").isNull()).select(
        F.lit("pg_orders").alias("source_table"), "row_order", F.col("amount_raw").alias("raw")
    )
    p = payments_raw.where(amount_or_null("total_amount_raw").isNull()).select(
        F.lit("pg_payments").alias("source_table"), "row_order", F.col("total_amount_raw").alias("raw")
    )
    return o.unionByName(p)


def invalid_date_rows(orders_raw: DataFrame) -> DataFrame:
    """Orders whose date text is present but no valid date; null dates are missing, not invalid."""
    bad = F.col("added_date_raw").isNotNull() & lenient_timestamp("added_date_raw").isNull()
    return orders_raw.where(bad).select("row_order", "request_no", F.col("added_date_raw").alias("raw"))


def row_digest(raw: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """A SHA-256 digest of all columns as text, equal only for rows that are equal in each; nulls equal nulls."""
    texts = [F.col(f"`{c}`").cast("string") for c in raw.columns if c not in exclude]
    # each text after its length, so that no two different rows read the same
    whole = F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts])
    return F.sha2(whole.cast("binary"), 256)


def repeated_keys(raw: DataFrame, key: str, exclude: tuple[str, ...] = ("row_order",),
                  count_values_of: str | None = None) -> DataFrame:
    """Keys held by two or more rows: their rows and distinct whole-row variants.

    Whole rows are compared by a SHA-256 digest of all columns as text (nulls equal to
    nulls), so that long texts never travel: a shuffled row holds the key and the digest.
    Exact copies are combined inside each task first.  ``count_values_of`` adds the
    number of distinct values of that column among the key's rows, null counting
    as one value.
    """
    values = [] if count_values_of is None else [F.col(f"`{count_values_of}`").alias("_value")]
    rows = raw.select(F.col(f"`{key}`"), *values, row_digest(raw, exclude).alias("_digest"))
    variants = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants")]
    if values:
        aggs.append(F.count_distinct(F.struct("_value")).alias("values"))
    return variants.groupBy(F.col(f"`{key}`")).agg(*aggs).where(F.col("rows") > 1)


def territory_code_conflicts(territory: DataFrame) -> DataFrame:
    """Codes listed more than once (null being one code), and how many (head, asm) pairs they name."""
    per_code = territory.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("head", "asmname")).alias("pairs"),
    )
    return per_code.where(F.col("rows") > 1).select("code", "rows", "pairs", (F.col("pairs") > 1).alias("conflicting"))


def status_gateway_profile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows per distinct raw (status, gateway) label in each export, and whether its channel counts them."""
    def profile(df: DataFrame, table: str, gateway: str, status: str) -> DataFrame:
        return df.groupBy("status", "pg_type").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("source_table"), "status", "pg_type", "rows",
            counted("status", "pg_type", gateway, status).alias("counted"),
        )

    return profile(orders, "pg_orders", ORDER_GATEWAY, ORDER_SUCCESS_STATUS).unionByName(
        profile(payments, "pg_payments", PAYMENT_GATEWAY, PAYMENT_SUCCESS_STATUS)
    )


def late_rows(payments: DataFrame, threshold_seconds: int = 3600,
              block_rows: int = LATE_SCAN_BLOCK_ROWS) -> DataFrame:
    """Payments created more than ``threshold_seconds`` before the latest payment above them in file order.

    A running maximum over the whole export, computed without one global sort:
    rows are cut into blocks of consecutive ``row_order``; each block's maximum
    is taken, a prefix maximum runs over the (few) blocks, and a running maximum
    within each block finishes the job in one task per block.
    """
    p = payments.select("row_order", "payment_id", "created_at").withColumn(
        "_blk", F.floor(F.col("row_order") / F.lit(block_rows)).cast("bigint")
    )
    per_block = p.groupBy("_blk").agg(F.max("created_at").alias("_bmax"))
    before_block = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select("_blk", F.max("_bmax").over(before_block).alias("_prior"))
    before_row = Window.partitionBy("_blk").orderBy("row_order").rowsBetween(Window.unboundedPreceding, -1)
    scanned = p.withColumn("_inblk", F.max("created_at").over(before_row)).join(prior, "_blk", "left")
    latest = F.greatest(F.col("_inblk"), F.col("_prior"))
    late = F.col("created_at") < latest - F.make_dt_interval(secs=F.lit(threshold_seconds))
    return scanned.where(late).select(
        "row_order", "payment_id", "created_at",
        F.timestamp_diff("SECOND", F.col("created_at"), latest).cast("bigint").alias("lag_seconds"),
    )
