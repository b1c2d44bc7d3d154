"""The two channels' selection rules.

Constants that decide which rows count: the order gateway read from the order
export, the payment gateway read from the payment export, and the success status
of each.  The gateway label is compared exactly (case matters, nothing is
trimmed); the status is compared after lower-casing only.  Null fails both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gateway and success status of the order channel.
ORDER_GATEWAY = "PG-2"
ORDER_SUCCESS_STATUS = "captured"
# Gateway and success status of the payment channel.
PAYMENT_GATEWAY = "PG-5"
PAYMENT_SUCCESS_STATUS = "accepted"


def gateway_is(pg_type: Column | str, gateway: str) -> Column:
    c = F.col(pg_type) if isinstance(pg_type, str) else pg_type
    return c == F.lit(gateway)


def status_is(status: Column | str, wanted: str) -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.lower(c) == F.lit(wanted.lower())


def counted(status: Column | str, pg_type: Column | str, gateway: str, wanted_status: str) -> Column:
    """True when a row belongs to a channel; null inputs give false, never null."""
    return F.coalesce(gateway_is(pg_type, gateway) & status_is(status, wanted_status), F.lit(False))
