"""Where the money goes: anomalies, leakage and fan-out behind the report.

The report adds unmatched payments to its grand total as one number, drops
unmapped order money silently, removes ASMs without positive money and counts a
retailer under every ASM it trades with.  These jobs list the rows and pairs
behind each of those effects.  They all build on a ``Reconciliation`` and share
its lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.functions.money import TOTAL_TYPE, as_total
from payrecon.operators import attribution as att
from payrecon.operators.report import grand_total, head_subtotals
from payrecon.operators.summary import asm_totals, is_active, summary, unmatched_totals
from payrecon.plans.reconciliation import Reconciliation
from payrecon.plans.storage import computed_once

LEAKAGE_CATEGORIES = (
    "pg2_credited", "pg2_suppressed", "pg2_code_not_mapped", "pg2_no_head", "pg2_no_asm",
    "pg5_credited", "pg5_suppressed", "pg5_no_order", "pg5_code_not_mapped", "pg5_no_head", "pg5_no_asm",
)


def _pairs(rec: Reconciliation, df: DataFrame) -> DataFrame:
    # (head, asm) pairs of a per-ASM result: a subset of the roster, whose size
    # is checked on the map, so broadcast whenever the roster fits
    pairs = df.select("head", "asm").distinct()
    return F.broadcast(pairs) if rec.broadcast_pairs else pairs


def unmatched_reason() -> Column:
    return (
        F.when(~F.col("order_found"), "no_order")
        .when(~F.col("mapped"), "code_not_mapped")
        .otherwise("no_head")
    )


def unmatched_payment_anomalies(rec: Reconciliation) -> DataFrame:
    """Every accepted payment row (after fan-out) that reaches no head, with the reason."""
    rows = rec.attributed_payments.where(F.col("head").isNull())
    return rows.select(
        "row_order", "payment_id", "order_id", F.col("total_amount").alias("amount"),
        "request_no", "code", unmatched_reason().alias("reason"),
    )


def unmapped_orders(rec: Reconciliation) -> DataFrame:
    """Captured orders credited nowhere, with the reason (no territory row, no head, no ASM)."""
    rows = rec.attributed_orders.where(F.col("head").isNull() | F.col("asmname").isNull())
    reason = (
        F.when(~F.col("mapped"), "code_not_mapped").when(F.col("head").isNull(), "no_head").otherwise("no_asm")
    )
    return rows.select("row_order", "request_no", "code", "retailer", "amount", reason.alias("reason"))


def vanished_rows(rec: Reconciliation) -> DataFrame:
    """Rows of either channel that reach a head but no ASM: neither credited nor unmatched."""
    def pick(df: DataFrame, channel: str, amount: str) -> DataFrame:
        return df.where(F.col("head").isNotNull() & F.col("asmname").isNull()).select(
            F.lit(channel).alias("channel"), "row_order", "head", "retailer", F.col(amount).alias("amount")
        )

    return pick(rec.attributed_orders, "PG-2", "amount").unionByName(
        pick(rec.attributed_payments, "PG-5", "total_amount")
    )


def suppressed(rec: Reconciliation) -> DataFrame:
    """Credited ASMs that the report drops because neither channel's sum is positive."""
    return rec.channel_comparison.where(~is_active()).select("head", "asm", "ftd_pg2", "ftd_pg5", "total_outlets")


def idle_asms(rec: Reconciliation) -> DataFrame:
    """Known ASMs with no credited row at all."""
    return rec.roster.join(_pairs(rec, rec.channel_comparison), ["head", "asm"], "left_anti")


def money_leakage(rec: Reconciliation) -> DataFrame:
    """Rows and money of each channel by where they end up; always all eleven categories.

    The attributed rows are first reduced to one row per (channel, head, asm, base
    category) with a map-side partial aggregate.  That small table is computed once; the
    suppressed pairs (credited pairs without positive money in either channel) come from it too.
    """
    def base(df: DataFrame, prefix: str, amount: str, has_order: bool) -> DataFrame:
        order_found = F.col("order_found") if has_order else F.lit(True)
        category = (
            F.when(F.col("head").isNotNull() & F.col("asmname").isNotNull(), "credited")
            .when(F.col("head").isNotNull(), "no_asm")
            .when(~order_found, "no_order")
            .when(~F.col("mapped"), "code_not_mapped")
            .otherwise("no_head")
        )
        credited = category == "credited"
        return df.select(
            F.lit(prefix).alias("prefix"), category.alias("base"),
            F.when(credited, F.col("head")).alias("head"), F.when(credited, F.col("asmname")).alias("asm"),
            F.col(amount).alias("amount"),
        )

    rows = base(rec.attributed_orders, "pg2_", "amount", False).unionByName(
        base(rec.attributed_payments, "pg5_", "total_amount", True)
    )
    grouped = computed_once(rows.groupBy("prefix", "base", "head", "asm").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    ))
    per_pair = grouped.where(F.col("base") == "credited").groupBy("head", "asm").agg(
        F.sum(F.when(F.col("prefix") == "pg2_", F.col("amount"))).alias("_m2"),
        F.sum(F.when(F.col("prefix") == "pg5_", F.col("amount"))).alias("_m5"),
    )
    positive = (F.coalesce(F.col("_m2"), F.lit(0)) > 0) | (F.coalesce(F.col("_m5"), F.lit(0)) > 0)
    supp = per_pair.where(~positive).select("head", "asm", F.lit(True).alias("_supp"))
    if rec.broadcast_pairs:
        supp = F.broadcast(supp)
    tagged = grouped.join(supp, ["head", "asm"], "left")
    category = F.concat(
        F.col("prefix"),
        F.when((F.col("base") == "credited") & F.coalesce(F.col("_supp"), F.lit(False)), "suppressed")
        .otherwise(F.col("base")),
    )
    totals = tagged.groupBy(category.alias("category")).agg(
        F.sum("rows").alias("rows"), as_total(F.sum("amount")).alias("amount")
    )
    spark = rec.orders.sparkSession
    # the fixed list of categories, so that empty ones report zeros
    categories = spark.createDataFrame([(c,) for c in LEAKAGE_CATEGORIES], "category string")
    return (
        categories.join(totals, "category", "left")
        .select(
            "category",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("amount"), F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE).alias("amount"),
        )
    )


def double_channel_orders(rec: Reconciliation) -> DataFrame:
    """Captured orders that also have accepted payments: money credited in both channels.

    Payments are first reduced to one row per order number (count and sum, with a
    map-side partial aggregate), so the join with orders is one-to-one.
    """
    per_order = rec.accepted_payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), as_total(F.sum("total_amount")).alias("payment_amount")
    )
    return rec.captured_orders.join(per_order, rec.captured_orders["request_no"] == per_order["order_id"], "inner").select(
        "row_order", "request_no", "retailer", "amount", "payments", "payment_amount"
    )


def payment_fanout(rec: Reconciliation) -> DataFrame:
    """Accepted payments that turn into several attributed rows, and the money that adds.

    Computed from multiplicities instead of the multiplied rows: territory rows
    per code (bounded by the map, broadcast), then per order number the number of
    orders and of attributed rows they yield (one partial aggregate over orders),
    then one lookup per payment.
    """
    territory = rec.territory
    per_code = territory.groupBy(F.col("code").alias("_t_code")).agg(F.count(F.lit(1)).alias("_tcount"))
    per_order = (
        att.lookup_join(rec.orders.select("row_order", "request_no", "code"), per_code, "code", "_t_code",
                        null_keys_match=rec.null_keys_match, broadcast=rec.broadcast_territory)
        .groupBy("request_no")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum(F.coalesce(F.col("_tcount"), F.lit(1))).alias("_attributed"))
    )
    payments = rec.accepted_payments
    keyed = payments.withColumn("_p_key", att._spread_null_key(F.col("order_id"), F.col("row_order")))
    joined = keyed.join(per_order, keyed["_p_key"] == per_order["request_no"], "left")
    # a payment without an order carries a null code, which meets every null
    # territory code; their number is one small count over the map
    null_codes = territory.where(F.col("code").isNull()).count() if rec.null_keys_match else 0
    orphan = F.lit(max(1, null_codes))
    order_rows = F.coalesce(F.col("_orders"), F.lit(1))
    attributed = F.coalesce(F.col("_attributed"), orphan)
    out = joined.select(
        "row_order", "payment_id", order_rows.cast("bigint").alias("order_rows"),
        attributed.cast("bigint").alias("attributed_rows"), "total_amount",
    ).where(F.col("attributed_rows") > 1)
    return out.select(
        "row_order", "payment_id", "order_rows", "attributed_rows",
        as_total(F.col("total_amount") * (F.col("attributed_rows") - 1)).alias("extra_amount"),
    )


def _reported_outlets(rec: Reconciliation) -> tuple[DataFrame, DataFrame]:
    """The report's detail rows, and the per-outlet totals behind them (retailer non-null), from one pass."""
    outlets = computed_once(rec.outlets)
    details = summary(asm_totals(outlets))
    named = outlets.where(F.col("head").isNotNull() & F.col("retailer").isNotNull())
    return details, named.join(_pairs(rec, details), ["head", "asm"], "left_semi")


def multi_asm_retailers(rec: Reconciliation) -> DataFrame:
    """Retailers active under two or more reported ASMs, which the totals count more than once."""
    per_retailer = _reported_outlets(rec)[1].groupBy("retailer").agg(
        F.count(F.lit(1)).alias("asms"), F.count_distinct("head").alias("heads")
    )
    return per_retailer.where(F.col("asms") >= 2)


def retailer_channel_overlap(rec: Reconciliation) -> DataFrame:
    """Per reported ASM, outlets active in both channels, only the order channel, or only payments."""
    named, in2, in5 = F.col("retailer").isNotNull(), F.col("pg2_rows") > 0, F.col("pg5_rows") > 0
    per_pair = rec.outlets.where(F.col("head").isNotNull()).groupBy("head", "asm").agg(
        F.sum("pg2_amount").alias("ftd_pg2"), F.sum("pg5_amount").alias("ftd_pg5"),
        F.count(F.when(named & in2 & in5, 1)).alias("both"),
        F.count(F.when(named & in2 & ~in5, 1)).alias("pg2_only"),
        F.count(F.when(named & in5 & ~in2, 1)).alias("pg5_only"),
    )
    return per_pair.where(is_active()).select("head", "asm", "both", "pg2_only", "pg5_only")


def outlet_activity(rec: Reconciliation) -> DataFrame:
    """Rows and money per outlet within each credited (head, asm), both channels, no activity filter."""
    outlets = rec.outlets.where(F.col("head").isNotNull() & F.col("retailer").isNotNull())
    zero = F.lit(0).cast(TOTAL_TYPE)
    return outlets.select(
        "head", "asm", "retailer",
        F.col("pg2_rows").cast("bigint").alias("pg2_rows"),
        F.coalesce(as_total(F.col("pg2_amount")), zero).alias("pg2_amount"),
        F.col("pg5_rows").cast("bigint").alias("pg5_rows"),
        F.coalesce(as_total(F.col("pg5_amount")), zero).alias("pg5_amount"),
    )


def head_distinct_outlets(rec: Reconciliation) -> DataFrame:
    """Per reported head: the report's added-up outlet count next to the truly distinct count."""
    details, outlets = _reported_outlets(rec)
    distinct = outlets.groupBy("head").agg(F.count_distinct("retailer").alias("distinct_outlets"))
    summed = details.groupBy("head").agg(F.sum("total_outlets").cast("bigint").alias("summed_outlets"))
    return summed.join(distinct, "head", "left").select(
        "head", "summed_outlets", F.coalesce(F.col("distinct_outlets"), F.lit(0)).cast("bigint").alias("distinct_outlets")
    )


def balance_check(rec: Reconciliation) -> DataFrame:
    """Grand total against head subtotals plus the unmatched amount; no row for an empty report."""
    per_asm = computed_once(rec.per_asm)
    subtotals = head_subtotals(per_asm).select(F.lit("sub").alias("_k"), "ftd_pg5", "total_pg")
    grand = grand_total(per_asm).select(F.lit("grand").alias("_k"), "ftd_pg5", "total_pg")
    bucket = unmatched_totals(per_asm).select(F.lit("unmatched").alias("_k"), F.col("amount").alias("ftd_pg5"), F.col("amount").alias("total_pg"))
    parts = subtotals.unionByName(grand).unionByName(bucket)

    def total(kind: str, col: str) -> Column:
        return as_total(F.coalesce(F.sum(F.when(F.col("_k") == kind, F.col(col))), F.lit(0)))

    checked = parts.agg(
        total("sub", "ftd_pg5").alias("subtotal_pg5"),
        total("sub", "total_pg").alias("subtotal_total"),
        total("unmatched", "ftd_pg5").alias("unmatched"),
        total("grand", "ftd_pg5").alias("grand_pg5"),
        total("grand", "total_pg").alias("grand_total"),
        F.count(F.when(F.col("_k") == "grand", 1)).alias("_grand_rows"),
    )
    balanced = (F.col("grand_pg5") == F.col("subtotal_pg5") + F.col("unmatched")) & (
        F.col("grand_total") == F.col("subtotal_total") + F.col("unmatched")
    )
    return checked.where(F.col("_grand_rows") > 0).select(
        "subtotal_pg5", "subtotal_total", "unmatched", "grand_pg5", "grand_total", balanced.alias("balanced")
    )


def reference_shape() -> Column:
    """What is wrong with a payment's order reference, judged from its text alone."""
    ref = F.col("order_id")
    return (
        F.when(ref.isNull(), "null")
        .when(F.upper(ref).startswith("TEST"), "test_value")
        .when(ref != F.trim(ref), "padded")
        .when(ref.rlike(r"\A[0-9]+\.0+\z"), "decimal_suffix")
        .when(ref.rlike(r"\A[0-9]+\z"), "unknown_number")
        .otherwise("other")
    )


def unmatched_by_order_reference(rec: Reconciliation) -> DataFrame:
    """Unmatched payment money by the shape of the order reference and the reason it found no head."""
    rows = rec.attributed_payments.where(F.col("head").isNull())
    shaped = rows.select(
        F.when(F.col("order_found"), "matched_order").otherwise(reference_shape()).alias("reference"),
        unmatched_reason().alias("reason"),
        "total_amount",
    )
    return shaped.groupBy("reference", "reason").agg(
        F.count(F.lit(1)).alias("rows"), as_total(F.sum("total_amount")).alias("amount")
    )


def payment_amount_mismatch(rec: Reconciliation) -> DataFrame:
    """Accepted payments whose amount differs from the amount of the order they match.

    The report never compares the two; this lists the pairs that disagree, one
    row per (payment row, matching order row), with the difference.
    """
    orders = rec.orders.select(F.col("request_no").alias("_m_request_no"), F.col("row_order").alias("order_row"),
                               F.col("amount").alias("order_amount"))
    payments = rec.accepted_payments.where(F.col("order_id").isNotNull())
    joined = payments.join(orders, payments["order_id"] == orders["_m_request_no"], "inner")
    return joined.where(F.col("total_amount") != F.col("order_amount")).select(
        F.col("row_order").alias("payment_row"), "payment_id", "order_id", "order_row", "order_amount",
        "total_amount", (F.col("total_amount") - F.col("order_amount")).cast("decimal(19,2)").alias("difference"),
    )
