"""Money and active-outlet figures per head and ASM.

Both channels are stacked into one *activity* frame of
``(keys..., channel, head, asm, retailer, amount)`` rows and aggregated twice:

1. per ``(keys, head, asm, retailer)``: rows and money per channel;
2. per ``(keys, head, asm)``: sums, and counts of non-null retailers active in
   each channel and in either.

Both steps are ordinary hash aggregates with a map-side partial step, so a hot
retailer (or the hot trading code) is combined inside each task before any
shuffle, and the outlet counts need no ``count(DISTINCT)`` expansion.  The
combined outlet count is distinct *within* an ASM; anything above that level
adds those counts up, as the report does.

Credited rows are those with both a head and an ASM.  Payment rows that reach no
head are kept as one *unmatched bucket* per scope (null head, null ASM, null
retailer), so the unmatched amount comes out of the same aggregation pass.
Rows with a head but no ASM are dropped here: they are neither credited nor
unmatched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.functions.money import TOTAL_TYPE, as_total

PG2 = "PG-2"
PG5 = "PG-5"

MEASURES = ("ftd_pg2", "outlets_pg2", "ftd_pg5", "outlets_pg5", "total_pg", "total_outlets")


def credited() -> Column:
    """An attributed row is credited when it reached both a head and an ASM."""
    return F.col("head").isNotNull() & F.col("asmname").isNotNull()


def channel_rows(attributed: DataFrame, channel: str, amount_col: str, keys: Sequence[str] = (),
                 keep_unmatched: bool = False) -> DataFrame:
    """Activity rows of one channel: credited rows, plus the unmatched bucket if asked."""
    is_credited = credited()
    rows = attributed.where(is_credited | F.col("head").isNull()) if keep_unmatched else attributed.where(is_credited)
    return rows.select(
        *keys,
        F.lit(channel).alias("channel"),
        F.col("head"),
        F.when(is_credited, F.col("asmname")).alias("asm"),
        F.when(is_credited, F.col("retailer")).alias("retailer"),
        F.col(amount_col).alias("amount"),
    )


def activity(attributed_orders: DataFrame, attributed_payments: DataFrame, keys: Sequence[str] = (),
             with_unmatched: bool = True, order_keys: Sequence[Column] | None = None,
             payment_keys: Sequence[Column] | None = None) -> DataFrame:
    """Stack both channels.  ``order_keys``/``payment_keys`` give per-channel expressions for ``keys``."""
    pg2 = attributed_orders
    pg5 = attributed_payments
    if order_keys is not None:
        pg2 = pg2.select("*", *[c.alias(k) for c, k in zip(order_keys, keys)])
    if payment_keys is not None:
        pg5 = pg5.select("*", *[c.alias(k) for c, k in zip(payment_keys, keys)])
    return channel_rows(pg2, PG2, "amount", keys).unionByName(
        channel_rows(pg5, PG5, "total_amount", keys, keep_unmatched=with_unmatched)
    )


def outlet_totals(rows: DataFrame, keys: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Per (keys, head, asm, retailer): row counts and money of each channel (null money when none).

    ``extra`` adds aggregate columns to the same pass.
    """
    is2 = F.col("channel") == PG2
    is5 = F.col("channel") == PG5
    return rows.groupBy(*keys, "head", "asm", "retailer").agg(
        F.count(F.when(is2, 1)).alias("pg2_rows"),
        F.sum(F.when(is2, F.col("amount"))).alias("pg2_amount"),
        F.count(F.when(is5, 1)).alias("pg5_rows"),
        F.sum(F.when(is5, F.col("amount"))).alias("pg5_amount"),
        *extra,
    )


def asm_totals(outlets: DataFrame, keys: Sequence[str] = (), more: Sequence[str] = ()) -> DataFrame:
    """Per (keys, head, asm): the six report measures, row counts of each channel, and sums of ``more`` money columns."""
    has_retailer = F.col("retailer").isNotNull()
    ftd_pg2 = as_total(F.coalesce(F.sum("pg2_amount"), F.lit(0)))
    ftd_pg5 = as_total(F.coalesce(F.sum("pg5_amount"), F.lit(0)))
    grouped = outlets.groupBy(*keys, "head", "asm").agg(
        ftd_pg2.alias("ftd_pg2"),
        F.count(F.when(has_retailer & (F.col("pg2_rows") > 0), 1)).alias("outlets_pg2"),
        ftd_pg5.alias("ftd_pg5"),
        F.count(F.when(has_retailer & (F.col("pg5_rows") > 0), 1)).alias("outlets_pg5"),
        F.count(F.when(has_retailer, 1)).alias("total_outlets"),
        F.sum("pg2_rows").alias("pg2_rows"),
        F.sum("pg5_rows").alias("pg5_rows"),
        *[as_total(F.coalesce(F.sum(m), F.lit(0))).alias(m) for m in more],
    )
    return grouped.select(
        *keys, "head", "asm", "ftd_pg2", "outlets_pg2", "ftd_pg5", "outlets_pg5",
        as_total(F.col("ftd_pg2") + F.col("ftd_pg5")).alias("total_pg"),
        "total_outlets", "pg2_rows", "pg5_rows", *more,
    )


def is_bucket() -> Column:
    return F.col("head").isNull()


def is_active() -> Column:
    """The report keeps an ASM only if either channel's sum is above zero."""
    return (F.col("ftd_pg2") > 0) | (F.col("ftd_pg5") > 0)


def comparison(per_asm: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Both channels side by side for every credited (head, asm), before the activity filter."""
    return per_asm.where(~is_bucket()).select(*keys, "head", "asm", *MEASURES)


def summary(per_asm: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The report's detail rows: credited pairs with positive money in at least one channel."""
    return comparison(per_asm, keys).where(is_active())


def unmatched_totals(per_asm: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per scope, the money and rows of payments that reach no head (absent when there are none)."""
    return per_asm.where(is_bucket()).select(*keys, F.col("ftd_pg5").alias("amount"), F.col("pg5_rows").alias("rows"))


def channel_summary(attributed: DataFrame, amount_col: str, ftd: str, outlets: str,
                    keys: Sequence[str] = ()) -> DataFrame:
    """One channel on its own: money and distinct non-null retailers per (head, asm)."""
    rows = attributed.where(credited())
    return rows.groupBy(*keys, F.col("head"), F.col("asmname").alias("asm")).agg(
        as_total(F.sum(amount_col)).alias(ftd),
        F.count_distinct("retailer").alias(outlets),
    )


def combined_outlets(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null retailers per (head, asm) across both channels' credited rows."""
    credited_rows = rows.where(~is_bucket() & F.col("retailer").isNotNull())
    return credited_rows.groupBy(*keys, "head", "asm").agg(F.count_distinct("retailer").alias("total_outlets"))


def roster(territory: DataFrame) -> DataFrame:
    """Every known ASM: distinct non-null (head, asm) pairs of the territory map, texts exact."""
    return (
        territory.where(F.col("head").isNotNull() & F.col("asmname").isNotNull())
        .select("head", F.col("asmname").alias("asm"))
        .distinct()
    )


def roster_summary(roster_df: DataFrame, comparison_df: DataFrame) -> DataFrame:
    """Every known ASM with its figures, zeros for idle ones; no activity filter.

    Both sides are bounded by the territory map (one row per known pair), so the
    join is a small one whatever the size of the exports.
    """
    joined = roster_df.join(comparison_df, ["head", "asm"], "left")
    zero = F.lit(0)
    return joined.select(
        "head", "asm",
        *[
            F.coalesce(F.col(m), zero.cast(TOTAL_TYPE) if m.startswith(("ftd", "total_pg")) else zero.cast("bigint")).alias(m)
            for m in MEASURES
        ],
    )
