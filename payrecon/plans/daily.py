"""The report's detail rows per calendar day.

Order money belongs to the day of the order's ``AddedDate`` (rows without a
valid date belong to no day); payment money to the day the gateway created the
payment.  Matching payments to orders ignores dates.  Within a day the rules of
the report hold: money and outlets per (head, asm), kept when either channel's
sum is positive.  The day is just one more grouping key of the same two
aggregates, so all days are computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.operators import summary as summ
from payrecon.plans.reconciliation import Reconciliation

DAY = "day"


def daily_summary(rec: Reconciliation) -> DataFrame:
    keys = (DAY,)
    rows = summ.activity(
        rec.attributed_orders, rec.attributed_payments, keys, with_unmatched=False,
        order_keys=[F.to_date("added_date")], payment_keys=[F.to_date("created_at")],
    )
    # rows without a day form one group that is dropped after the first
    # aggregate: a filter on the day itself would be pushed down to the scan and
    # parse every order date a second time
    outlets = summ.outlet_totals(rows, keys, extra=[F.count(DAY).alias("_dated")])
    outlets = outlets.where(F.col("_dated") > 0).drop("_dated")
    return summ.summary(summ.asm_totals(outlets, keys), keys)


def outlet_first_seen(rec: Reconciliation) -> DataFrame:
    """Per (head, asm, retailer), the first day the outlet was credited in either channel.

    Days are order dates for the order channel and payment creation dates for
    the payment channel; rows without a valid date and rows without a retailer
    are left out.  Counting outlets by their first day gives newly active
    merchants per day.
    """
    keys = (DAY,)
    rows = summ.activity(
        rec.attributed_orders, rec.attributed_payments, keys, with_unmatched=False,
        order_keys=[F.to_date("added_date")], payment_keys=[F.to_date("created_at")],
    ).where(F.col("retailer").isNotNull())
    dated = F.when(F.col(DAY).isNotNull(), F.struct(F.col(DAY), F.col("channel")))
    first = rows.groupBy("head", "asm", "retailer").agg(
        F.min(DAY).alias("first_day"), F.min_by("channel", dated).alias("first_channel")
    )
    # outlets never credited on a valid day drop out here, after the aggregate,
    # so the order dates are parsed once
    return first.where(F.col("first_day").isNotNull())


WEEK = "week_start"


def weekly_trend(rec: Reconciliation) -> DataFrame:
    """Per credited (head, asm) and calendar week (Monday start): both channels' money and outlets,
    next to the same ASM's total money of the calendar week before (0.00 when it had none).

    Weeks use the same days as the daily report.  Outlets are distinct within the
    week.  A gap week counts as zero rather than reaching back to an older week.  An ASM
    that stops trading still has a row, with no money, for the week after its last one, unless
    the data ends before that week.
    """
    keys = (WEEK,)
    rows = summ.activity(
        rec.attributed_orders, rec.attributed_payments, keys, with_unmatched=False,
        order_keys=[F.date_trunc("week", F.to_date("added_date")).cast("date")],
        payment_keys=[F.date_trunc("week", F.to_date("created_at")).cast("date")],
    )
    outlets = summ.outlet_totals(rows, keys, extra=[F.count(WEEK).alias("_dated")])
    outlets = outlets.where(F.col("_dated") > 0).drop("_dated")
    weeks = summ.comparison(summ.asm_totals(outlets, keys), keys)
    # each week's row also serves the week after it, so the joins below this run once
    zero, money = F.lit(0).cast(summ.TOTAL_TYPE), ("ftd_pg2", "ftd_pg5", "total_pg")
    own = F.struct(F.col(WEEK), *money, F.col("total_outlets"), zero.alias("prev_total_pg"))
    later = F.struct(
        F.date_add(WEEK, 7).alias(WEEK), *[zero.alias(c) for c in money],
        F.lit(0).cast("bigint").alias("total_outlets"), F.col("total_pg").alias("prev_total_pg"),
    )
    last = F.max(WEEK).over(Window.partitionBy())
    both = weeks.select("head", "asm", last.alias("_last"), F.inline(F.array(own, later))).where(F.col(WEEK) <= F.col("_last"))
    added = [F.sum(c).cast(summ.TOTAL_TYPE).alias(c) for c in (*money, "prev_total_pg")]
    joined = both.groupBy(WEEK, "head", "asm").agg(*added, F.sum("total_outlets").alias("total_outlets"))
    return joined.select(
        WEEK, "head", "asm", *money, "total_outlets", "prev_total_pg",
        (F.col("total_pg") - F.col("prev_total_pg")).cast(summ.TOTAL_TYPE).alias("change_pg"),
    )
