"""The reconciliation as one lazy plan.

``Reconciliation`` takes the three conformed inputs and exposes every
intermediate result of the job as a DataFrame: the channel inputs, the
attributed rows, the activity frame, per-outlet and per-ASM totals, the report
and its parts.  Nothing runs until a result is written or collected; all
results share one lineage, so Spark plans each of them as a single job that
reads payments once and orders twice (once for the order channel, once as the
lookup of payments), with the territory map broadcast.

``scope`` names columns that split the job into independent reconciliations run
side by side, for example one per export batch: payments then match only orders
of the same scope, and every aggregate and the report numbering run per scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions.rules import ORDER_GATEWAY, ORDER_SUCCESS_STATUS, PAYMENT_GATEWAY, PAYMENT_SUCCESS_STATUS
from payrecon.operators import attribution as att
from payrecon.operators import report as rep
from payrecon.operators import summary as summ


class Reconciliation:
    """Captured orders and accepted payments credited to head and ASM."""

    def __init__(self, territory: DataFrame, orders: DataFrame, payments: DataFrame, *,
                 null_keys_match: bool = True, filter_payment_gateway: bool | None = None,
                 scope: Sequence[str] = (), broadcast_territory: bool | None = None,
                 order_gateway: str = ORDER_GATEWAY, order_status: str = ORDER_SUCCESS_STATUS,
                 payment_gateway: str = PAYMENT_GATEWAY, payment_status: str = PAYMENT_SUCCESS_STATUS):
        self.territory = territory
        self.orders = orders
        self.payments = payments
        self.null_keys_match = null_keys_match
        self.filter_payment_gateway = filter_payment_gateway
        self.scope = tuple(scope)
        self._broadcast = broadcast_territory
        self.order_gateway = order_gateway
        self.order_status = order_status
        self.payment_gateway = payment_gateway
        self.payment_status = payment_status

    # -- inputs of the two channels -------------------------------------------------

    @cached_property
    def broadcast_territory(self) -> bool:
        if self._broadcast is None:
            return att.fits_broadcast(self.territory)
        return self._broadcast

    @cached_property
    def broadcast_pairs(self) -> bool:
        """Whether lists of (head, asm) pairs can be broadcast.

        Every such list is a subset of the roster (distinct pairs of the map),
        so the roster's size, checked once on the map alone, bounds them all.
        """
        if self.broadcast_territory:
            return True
        return att.fits_broadcast(self.roster)

    @cached_property
    def captured_orders(self) -> DataFrame:
        return att.captured_orders(self.orders, self.order_gateway, self.order_status)

    @cached_property
    def accepted_payments(self) -> DataFrame:
        return att.accepted_payments(self.payments, self.payment_gateway, self.payment_status,
                                     self.filter_payment_gateway)

    # -- attribution ----------------------------------------------------------------

    def attribute(self, rows: DataFrame) -> DataFrame:
        # a map with the scope's columns holds one map per scope
        own_maps = [c for c in self.scope if c in self.territory.columns]
        return att.attribute(rows, self.territory, null_keys_match=self.null_keys_match,
                             broadcast=self.broadcast_territory, scope=own_maps)

    @cached_property
    def attributed_orders(self) -> DataFrame:
        return self.attribute(self.captured_orders)

    @cached_property
    def matched_payments(self) -> DataFrame:
        adaptive = self.payments.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        hot = () if adaptive else att.hot_order_ids(self.accepted_payments)
        return att.match_payments(self.accepted_payments, self.orders, self.scope, hot=hot)

    @cached_property
    def attributed_payments(self) -> DataFrame:
        return self.attribute(self.matched_payments)

    # -- aggregation ----------------------------------------------------------------

    @cached_property
    def activity(self) -> DataFrame:
        """Credited rows of both channels plus the unmatched payment bucket."""
        return summ.activity(self.attributed_orders, self.attributed_payments, self.scope)

    @cached_property
    def outlets(self) -> DataFrame:
        return summ.outlet_totals(self.activity, self.scope)

    @cached_property
    def per_asm(self) -> DataFrame:
        return summ.asm_totals(self.outlets, self.scope)

    @cached_property
    def channel_comparison(self) -> DataFrame:
        return summ.comparison(self.per_asm, self.scope)

    @cached_property
    def asm_summary(self) -> DataFrame:
        return summ.summary(self.per_asm, self.scope)

    @cached_property
    def unmatched(self) -> DataFrame:
        """Money and rows of accepted payments that reach no head; one row, zeros when none."""
        rows = summ.unmatched_totals(self.per_asm, self.scope)
        if self.scope:
            return rows
        return rows.agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(summ.TOTAL_TYPE).alias("amount"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )

    # -- report ---------------------------------------------------------------------

    @cached_property
    def report(self) -> DataFrame:
        return rep.report(self.per_asm, self.scope)

    @cached_property
    def head_subtotals(self) -> DataFrame:
        return rep.head_subtotals(self.per_asm, self.scope)

    @cached_property
    def grand_total(self) -> DataFrame:
        return rep.grand_total(self.per_asm, self.scope)

    def report_date(self) -> DataFrame:
        return rep.report_date(self.orders)

    def report_title(self, as_of=None) -> DataFrame:
        return rep.report_title(self.orders, as_of)

    # -- the channels on their own --------------------------------------------------

    @cached_property
    def channel_pg2(self) -> DataFrame:
        return summ.channel_summary(self.attributed_orders, "amount", "ftd_pg2", "outlets_pg2", self.scope)

    @cached_property
    def channel_pg5(self) -> DataFrame:
        return summ.channel_summary(self.attributed_payments, "total_amount", "ftd_pg5", "outlets_pg5", self.scope)

    @cached_property
    def combined_outlets(self) -> DataFrame:
        return summ.combined_outlets(
            summ.activity(self.attributed_orders, self.attributed_payments, self.scope, with_unmatched=False),
            self.scope,
        )

    @cached_property
    def roster(self) -> DataFrame:
        return summ.roster(self.territory)

    @cached_property
    def roster_summary(self) -> DataFrame:
        return summ.roster_summary(self.roster, self.channel_comparison)
