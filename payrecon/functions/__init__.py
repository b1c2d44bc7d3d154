"""Column expressions shared by every job: money, dates and channel rules."""

from payrecon.functions.dates import TITLE_PREFIX, date_label, lenient_timestamp, title
from payrecon.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    amount_is_valid,
    amount_or_null,
    as_total,
    lenient_amount,
    zero_total,
)
from payrecon.functions.rules import (
    ORDER_GATEWAY,
    ORDER_SUCCESS_STATUS,
    PAYMENT_GATEWAY,
    PAYMENT_SUCCESS_STATUS,
    counted,
    gateway_is,
    status_is,
)

__all__ = [
    "AMOUNT_TYPE",
    "ORDER_GATEWAY",
    "ORDER_SUCCESS_STATUS",
    "PAYMENT_GATEWAY",
    "PAYMENT_SUCCESS_STATUS",
    "TITLE_PREFIX",
    "TOTAL_TYPE",
    "amount_is_valid",
    "amount_or_null",
    "as_total",
    "counted",
    "date_label",
    "gateway_is",
    "lenient_amount",
    "lenient_timestamp",
    "status_is",
    "title",
    "zero_total",
]
