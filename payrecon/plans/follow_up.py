"""Lists to act on: what to repair, whom to ask and who stopped trading.

The report tells how much money reached nobody.  These jobs say what to do about it: which
order references and codes only need another spelling, which order a payment without one
probably belongs to, who most likely owns an unmapped code, where orders and payments of the
payment gateway disagree, whose credit belongs to refunded orders, and which outlets are gone.
Amounts and names follow the report's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions.money import TOTAL_TYPE, as_total
from payrecon.functions.rules import ORDER_SUCCESS_STATUS, PAYMENT_GATEWAY, gateway_is, status_is
from payrecon.operators import attribution as att
from payrecon.operators import summary as summ
from payrecon.operators.quality import row_digest
from payrecon.plans.reconciliation import Reconciliation
from payrecon.plans.storage import computed_once
from payrecon.sources.schema import conform_orders, conform_payments

REFUNDED = "refunded"
#: A payment belongs to an order at most this long after it.
PAYMENT_WINDOW_HOURS = 24


def _paid_orders(orders: DataFrame) -> Column:
    """Orders of the payment gateway that were captured."""
    return F.coalesce(gateway_is("pg_type", PAYMENT_GATEWAY) & status_is("status", ORDER_SUCCESS_STATUS), F.lit(False))


def order_payment_reconciliation(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Captured orders of the payment gateway against accepted payments, one row per order reference.

    Rows that are equal in every column of their export count once; a digest stands for the whole row,
    so long remarks are not shuffled.  Each side is reduced to one row per reference and both are
    stacked and added up, so that several orders and several payments of one reference never
    multiply.  Null references form one row.
    """
    orders, payments = (raw.withColumn("digest", row_digest(raw)) for raw in (raw_orders, raw_payments))
    orders = conform_orders(orders, order_col=None, keep=["digest"])
    payments = conform_payments(payments, order_col=None, keep=["digest"])
    counted, no_money = _paid_orders(orders), F.lit(None).cast("decimal(18,2)")
    # orders that don't count only tell that their number is known
    order_rows = orders.select(
        F.col("request_no").alias("order_ref"), F.lit(True).alias("is_order"), counted.alias("counted"),
        F.when(counted, F.col("amount")).otherwise(no_money).alias("amount"),
        F.when(counted, F.col("digest")).alias("digest"),
    )
    payment_rows = att.accepted_payments(payments).select(
        F.col("order_id").alias("order_ref"), F.lit(False).alias("is_order"), F.lit(True).alias("counted"),
        F.col("total_amount").alias("amount"), "digest",
    )

    def side(is_order: Column, name: str) -> list[Column]:
        of_side = is_order & F.col("counted")
        return [F.count(F.when(of_side, 1)).alias(f"{name}_rows"),
                F.coalesce(as_total(F.sum(F.when(of_side, F.col("amount")))), F.lit(0).cast(TOTAL_TYPE)).alias(f"{name}_amount")]

    is_order = F.col("is_order")
    merged = order_rows.unionByName(payment_rows).distinct().groupBy("order_ref").agg(
        *side(is_order, "order"), *side(~is_order, "payment"), F.max("is_order").alias("known")
    )
    outcome = (
        F.when((F.col("order_rows") > 0) & (F.col("payment_rows") > 0),
               F.when(F.col("order_amount") == F.col("payment_amount"), "agrees").otherwise("differs"))
        .when(F.col("order_rows") > 0, "not_paid")
        .when(F.col("known"), "not_captured")
        .otherwise("unknown_order")
    )
    return merged.where((F.col("order_rows") > 0) | (F.col("payment_rows") > 0)).select(
        "order_ref", outcome.alias("outcome"), "order_rows", "order_amount", "payment_rows", "payment_amount"
    )


def alike(key: Column) -> Column:
    """What two spellings of one key have in common: no outer spaces, no final ``.0``, no leading zeros, lower case."""
    whole = F.regexp_replace(F.trim(key), r"\.0\z", "")
    return F.lower(F.regexp_replace(whole, r"\A0+(?=[\s\S])", ""))


def _unmapped(rec: Reconciliation) -> tuple[DataFrame, DataFrame]:
    """Captured orders without a territory row, and all matched payments with ``mapped``, neither multiplied."""
    codes = rec.territory.dropDuplicates(["code"])
    return rec.attributed_orders.where(~F.col("mapped")), att.attribute(
        rec.matched_payments, codes, null_keys_match=rec.null_keys_match, broadcast=rec.broadcast_territory
    )


def key_repairs(rec: Reconciliation) -> DataFrame:
    """Existing keys that differ only in spelling from order references and codes that match nothing.

    One row per ``field``, key as ``found`` and key as ``suggested``, with the rows and money that the repair would
    bring back.  A key with several candidates has several rows.
    """
    orders, payments = _unmapped(rec)
    no_order = ~F.col("order_found")
    lost = payments.where(no_order | ~F.col("mapped")).select(
        F.when(no_order, "order_id").otherwise("code").alias("field"),
        F.when(no_order, F.col("order_id")).otherwise(F.col("code")).alias("found"), F.col("total_amount").alias("amount"),
    ).unionByName(orders.select(F.lit("code").alias("field"), F.col("code").alias("found"), "amount"))
    keys = lost.where(F.col("found").isNotNull()).groupBy("field", "found").agg(
        F.count(F.lit(1)).alias("rows"), as_total(F.sum("amount")).alias("amount")
    )
    candidates = rec.orders.select(F.lit("order_id").alias("field"), F.col("request_no").alias("suggested")).unionByName(
        rec.territory.select(F.lit("code").alias("field"), F.col("code").alias("suggested"))
    ).where(F.col("suggested").isNotNull())
    joined = keys.withColumn("_alike", alike(F.col("found"))).join(
        candidates.withColumn("_alike", alike(F.col("suggested"))), ["field", "_alike"]
    )
    return joined.select("field", "found", "suggested", "rows", "amount").distinct()


def proposed_owners(rec: Reconciliation) -> DataFrame:
    """For each code missing from the map, the head and ASM under which its outlets have most credited rows."""
    orders, payments = _unmapped(rec)
    waiting = orders.select("code", "retailer", "amount").unionByName(
        payments.where(~F.col("mapped")).select("code", "retailer", F.col("total_amount").alias("amount"))
    ).where(F.col("code").isNotNull())
    # one row per code and outlet carries both its share of the sums and its vote
    outlets = waiting.groupBy("code", "retailer").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    credited = rec.outlets.where(F.col("head").isNotNull() & F.col("retailer").isNotNull()).select(
        "retailer", "head", "asm", (F.col("pg2_rows") + F.col("pg5_rows")).alias("credited")
    )
    waits = outlets.groupBy("code").agg(
        F.sum("rows").alias("rows"), as_total(F.sum("amount")).alias("amount"), F.count("retailer").alias("outlets")
    )
    votes = outlets.select("code", "retailer").join(credited, "retailer").groupBy("code", "head", "asm").agg(
        F.sum("credited").alias("support")
    )
    best = votes.groupBy(F.col("code").alias("_code")).agg(
        F.min(F.struct((-F.col("support")).alias("less"), "head", "asm")).alias("best"), F.sum("support").alias("known")
    )
    zero = F.lit(0).cast("bigint")
    return waits.join(best, F.col("code") == F.col("_code"), "left").select(
        "code", "rows", "amount", "outlets", "best.head", "best.asm",
        F.coalesce(-F.col("best.less"), zero).alias("support"), F.coalesce("known", zero).alias("known"),
    )


def likely_orders(rec: Reconciliation) -> DataFrame:
    """Payments without an order, and captured unpaid orders of equal amount placed shortly before.

    Amount and day decide which rows meet, so no payment is compared with all orders.
    """
    positive = F.col("amount") > 0
    lost = rec.matched_payments.where(~F.col("order_found")).select(
        "payment_id", "order_id", "created_at", F.col("total_amount").alias("amount")
    ).where(positive & F.col("created_at").isNotNull()).distinct()
    paid = rec.accepted_payments.select(F.col("order_id").alias("request_no")).where(F.col("request_no").isNotNull())
    open_orders = rec.orders.where(_paid_orders(rec.orders) & positive & F.col("added_date").isNotNull()).select(
        "request_no", "added_date", "amount"
    ).distinct().join(paid, "request_no", "left_anti")
    day = F.to_date("created_at")
    days = F.explode(F.sequence(F.date_sub(day, -(-PAYMENT_WINDOW_HOURS // 24)), day)).alias("_day")
    pairs = lost.select("*", days).join(open_orders.withColumn("_day", F.to_date("added_date")), ["amount", "_day"])
    latest = F.col("added_date") + F.expr(f"INTERVAL {PAYMENT_WINDOW_HOURS} HOURS")
    fitting = pairs.where(F.col("created_at").between(F.col("added_date"), latest))
    same = [F.count(F.lit(1)).over(Window.partitionBy(key)) for key in ("payment_id", "request_no")]
    delay = F.timestamp_diff("SECOND", F.col("added_date"), F.col("created_at"))
    return fitting.select(
        "payment_id", "order_id", "created_at", "request_no", "added_date", "amount", delay.alias("delay_seconds"),
        ((same[0] == 1) & (same[1] == 1)).alias("only_choice"),
    )


def refunded_credit(rec: Reconciliation) -> DataFrame:
    """Per head and ASM with refunded orders, the credited money of those orders next to all its money."""
    refunded = rec.orders.where(status_is("status", REFUNDED)).select(F.col("request_no").alias("_ref")).union(
        rec.payments.where(status_is("status", REFUNDED)).select("order_id")
    ).distinct()
    rows = summ.activity(rec.attributed_orders, rec.attributed_payments, ("ref",), with_unmatched=False,
                         order_keys=[F.col("request_no")], payment_keys=[F.col("order_id")])
    is_pg2, zero = F.col("channel") == summ.PG2, F.lit(0).cast("decimal(18,2)")
    per_order = rows.groupBy("head", "asm", "ref").agg(
        F.sum(F.when(is_pg2, F.col("amount")).otherwise(zero)).alias("pg2"),
        F.sum(F.when(is_pg2, zero).otherwise(F.col("amount"))).alias("pg5"),
    )
    tagged = per_order.join(refunded, per_order["ref"] == refunded["_ref"], "left")
    was = F.col("_ref").isNotNull()
    totals = tagged.groupBy("head", "asm").agg(
        as_total(F.sum(F.when(was, F.col("pg2")))).alias("refunded_pg2"),
        as_total(F.sum(F.when(was, F.col("pg5")))).alias("refunded_pg5"),
        F.count("_ref").alias("refunded_orders"), as_total(F.sum(F.col("pg2") + F.col("pg5"))).alias("total_pg"),
    )
    return totals.where(F.col("refunded_orders") > 0)


def retailer_churn(rec: Reconciliation) -> DataFrame:
    """Outlets active under an ASM in one calendar month and not in the next, and whether they trade elsewhere.

    A month is judged only if the next one is complete: some credited row is dated on its last day or later.
    """
    rows = summ.activity(rec.attributed_orders, rec.attributed_payments, ("day",), with_unmatched=False,
                         order_keys=[F.to_date("added_date")], payment_keys=[F.to_date("created_at")])
    months = rows.where(F.col("retailer").isNotNull()).groupBy(
        F.trunc("day", "month").alias("month"), "head", "asm", "retailer"
    ).agg(as_total(F.sum("amount")).alias("amount"), F.max("day").alias("last_day"))
    # undated rows form one month that drops out here, so that dates are parsed once
    months = computed_once(months.where(F.col("month").isNotNull()))
    latest = months.agg(F.max("last_day")).first()[0]
    number = F.year("month") * 12 + F.month("month")

    def next_month(*keys: str) -> Column:
        return F.count(F.lit(1)).over(Window.partitionBy(*keys).orderBy(number).rangeBetween(1, 1)) > 0

    judged = months.select("*", next_month("head", "asm", "retailer").alias("stays"), next_month("retailer").alias("moved"))
    complete = F.last_day(F.add_months("month", 1)) <= F.lit(latest).cast("date")
    return judged.where(~F.col("stays") & complete).select("month", "head", "asm", "retailer", "amount", "moved")
