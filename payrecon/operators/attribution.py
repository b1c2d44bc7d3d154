"""Selecting each channel's rows and attributing them to the sales hierarchy.

* ``captured_orders``: the order channel's rows (gateway exactly ``PG-2``,
  status ``captured`` in any case).
* ``accepted_payments``: the payment channel's rows (status ``accepted`` in any
  case, and gateway exactly ``PG-5`` when the export has a gateway column).
* ``attribute``: left join of rows to the territory map on ``code``.
* ``match_payments``: left join of payments to *all* orders on the order number.

Joins keep bag semantics: a code listed twice in the map, or an order number
exported twice, multiplies the rows it meets.  By default a null code equals
every null territory code (the lookup behaves like a dataframe merge); pass
``null_keys_match=False`` for SQL semantics.

Physical plan: the territory map is a dimension of fixed size, so it is
broadcast once its row count has been checked against a bound
(``fits_broadcast``); the hot trading code that carries a large share of all
rows then never meets a shuffle.  Above the bound the join is a salted shuffle
join: every territory row is copied into ``SALT_BUCKETS`` buckets and every
fact row picks one bucket from its position, so one hot code (or the null code
shared by all payments without an order) spreads over that many reducers
instead of one.  The payment-to-order join
is the one large-to-large join; payments without an order number cannot match,
so their null key is replaced by a value no order number can take, spread by
the row's position, to keep those rows from piling onto one reducer.  Adaptive
execution splits a very frequent order number; sessions without it find such
numbers with a sketch first and salt them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.functions.rules import (
    ORDER_GATEWAY,
    ORDER_SUCCESS_STATUS,
    PAYMENT_GATEWAY,
    PAYMENT_SUCCESS_STATUS,
    gateway_is,
    status_is,
)
from payrecon.sources.schema import known_absent

#: Largest territory map, in rows, that is broadcast to every task.
TERRITORY_BROADCAST_MAX_ROWS = 500_000
#: Copies of each territory row in a shuffled lookup; a hot code spreads over this many tasks.
SALT_BUCKETS = 32
#: An order number with more than this share of all payments is joined apart where Spark doesn't split it.
HOT_ORDER_SHARE = 0.001


def fits_broadcast(df: DataFrame, max_rows: int = TERRITORY_BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def captured_orders(orders: DataFrame, gateway: str = ORDER_GATEWAY, status: str = ORDER_SUCCESS_STATUS) -> DataFrame:
    """Orders of the order channel.  The gateway test reaches the Parquet scan as a pushed filter."""
    return orders.where(gateway_is("pg_type", gateway) & status_is("status", status))


def has_gateway_column(payments: DataFrame) -> bool:
    """Whether payments have gateway labels: false only without the column or if its export had none."""
    return "pg_type" in payments.columns and not known_absent(payments, "pg_type")


def accepted_payments(payments: DataFrame, gateway: str = PAYMENT_GATEWAY, status: str = PAYMENT_SUCCESS_STATUS,
                      filter_gateway: bool | Column | None = None) -> DataFrame:
    """Payments of the payment channel.

    The gateway test applies only when the export has a gateway column
    (``filter_gateway=None`` detects it from the conformed schema); without one,
    every accepted payment belongs to the channel.  A boolean column decides per
    row, for inputs stacked from exports with and without the column.
    """
    if filter_gateway is None:
        filter_gateway = has_gateway_column(payments)
    cond = status_is("status", status)
    if isinstance(filter_gateway, Column):
        cond = cond & (~filter_gateway | gateway_is("pg_type", gateway))
    elif filter_gateway:
        cond = gateway_is("pg_type", gateway) & cond
    return payments.where(cond)


def territory_lookup(territory: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return territory.select(
        *[F.col(c).alias(f"_t_{c}") for c in scope],
        F.col("code").alias("_t_code"),
        F.col("head"),
        F.col("asmname"),
        F.lit(True).alias("_t_hit"),
    )


def _bucket(rows: DataFrame, buckets: int) -> Column:
    # a deterministic bucket per row: from its file position when it has one
    spread = F.col("row_order") if "row_order" in rows.columns else F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    return F.pmod(F.xxhash64(spread), F.lit(buckets)).cast("int")


def lookup_join(rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str, *, null_keys_match: bool,
                broadcast: bool, salt_buckets: int = SALT_BUCKETS, scope: Sequence[str] = ()) -> DataFrame:
    """Left join of fact rows to a lookup on one key: broadcast, or salted when shuffled.

    Every column of ``scope`` must also equal its ``_t_`` counterpart.
    """
    if broadcast:
        left, right = rows, F.broadcast(lookup)
    else:
        right = lookup.withColumn("_l_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        left = rows.withColumn("_salt", _bucket(rows, salt_buckets))
    key = left[row_key].eqNullSafe(right[lookup_key]) if null_keys_match else left[row_key] == right[lookup_key]
    for c in scope:
        key = key & (F.col(c) == F.col(f"_t_{c}"))
    if not broadcast:
        key = key & (left["_salt"] == right["_l_salt"])
    joined = left.join(right, key, "left")
    return joined.drop("_l_salt", "_salt") if not broadcast else joined


def attribute(rows: DataFrame, territory: DataFrame, *, null_keys_match: bool = True,
              broadcast: bool | None = None, salt_buckets: int = SALT_BUCKETS, scope: Sequence[str] = ()) -> DataFrame:
    """Rows with ``head``, ``asmname`` and ``mapped`` from the territory rows sharing their code.

    One output row per equal territory row; with none, one row with null head
    and asmname and ``mapped`` false.  ``mapped`` is true even when the matched
    territory row has a null head.  ``scope`` columns (for example an export batch with a map of
    its own) must match too.
    """
    if broadcast is None:
        broadcast = fits_broadcast(territory)
    joined = lookup_join(rows, territory_lookup(territory, scope), "code", "_t_code", null_keys_match=null_keys_match,
                         broadcast=broadcast, salt_buckets=salt_buckets, scope=scope)
    mapped = F.coalesce(F.col("_t_hit"), F.lit(False))
    return joined.withColumn("mapped", mapped).drop("_t_code", "_t_hit", *[f"_t_{c}" for c in scope])


def orders_lookup(orders: DataFrame, scope: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """The order columns a payment needs: order number, code and retailer."""
    return orders.select(
        *[F.col(c).alias(f"_o_{c}") for c in scope],
        *carry,
        F.col("request_no").alias("_o_request_no"),
        F.col("code"),
        F.col("retailer"),
        F.lit(True).alias("_o_hit"),
    )


def _spread_null_key(key: Column, spread: Column) -> Column:
    # A null order number matches nothing; give it a value that no order number
    # can take ("\u0000" never starts a request number) so that such rows spread
    # over all reducers instead of piling onto the one that owns null.
    return F.coalesce(key, F.concat(F.lit("\u0000"), spread.cast("string")))


def hot_order_ids(payments: DataFrame, share: float = HOT_ORDER_SHARE) -> list[str]:
    """Order numbers that may hold more than ``share`` of the payments: all that do, and at most 1 / share.

    They come from Spark's frequent-items sketch, one pass over a single column.
    """
    named = payments.select("order_id").where(F.col("order_id").isNotNull())
    return list(named.stat.freqItems(["order_id"], share).first()[0] or [])


def match_payments(payments: DataFrame, orders: DataFrame, scope: Sequence[str] = (), carry: Sequence[str] = (),
                   hot: Sequence[str] = (), salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Payments with ``request_no``, ``code``, ``retailer`` and ``order_found`` from equal orders.

    Orders of any status and gateway match.  Order numbers compare as exact text.
    ``scope`` columns (for example an export batch) must match too; ``carry`` names further
    columns of the order that the payment takes on.  Payments of ``hot`` order numbers are dealt
    over ``salt_buckets`` tasks, and only those orders are copied to each.
    """
    lookup = orders_lookup(orders, scope, carry)
    spread = F.col("row_order") if "row_order" in payments.columns else F.xxhash64(*payments.columns)
    keyed = payments.withColumn("_p_key", _spread_null_key(F.col("order_id"), spread))
    # by name: payments and orders may come from one table, where columns of both sides are the same
    cond = F.col("_p_key") == F.col("_o_request_no")
    for c in scope:
        cond = cond & (F.col(c) == F.col(f"_o_{c}"))
    if hot:
        buckets = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
        copies = F.when(F.col("_o_request_no").isin(*hot), buckets).otherwise(F.array(F.lit(0)))
        lookup = lookup.withColumn("_o_salt", F.explode(copies))
        keyed = keyed.withColumn("_salt", F.when(F.col("order_id").isin(*hot), _bucket(payments, salt_buckets)).otherwise(0))
        cond = cond & (F.col("_salt") == F.col("_o_salt"))
    joined = keyed.join(lookup, cond, "left").drop("_salt", "_o_salt", *[f"_o_{c}" for c in scope])
    return (
        joined.withColumn("request_no", F.col("_o_request_no"))
        .withColumn("order_found", F.coalesce(F.col("_o_hit"), F.lit(False)))
        .drop("_p_key", "_o_request_no", "_o_hit")
    )
