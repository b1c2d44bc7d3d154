"""Reading and conforming the inputs: export tables, their file order, and workbooks."""

from payrecon.sources.schema import (
    ORDER_FIELDS,
    PAYMENT_FIELDS,
    PAYMENT_SHEET_FIELDS,
    TERRITORY_FIELDS,
    Field,
    MissingColumnsError,
    conform_orders,
    conform_payments,
    conform_territory,
    input_schema_check,
    source_column,
)
from payrecon.sources.tables import (
    ORDERS_TABLE,
    PAYMENTS_TABLE,
    ROW_ORDER,
    TERRITORY_TABLE,
    WORKBOOKS_TABLE,
    number_rows,
    read_table,
    read_with_file_order,
    table_path,
)
from payrecon.sources.workbook import (
    ORDER_SHEET,
    PAYMENT_SHEET,
    WorkbookHeaderError,
    decode_workbook,
    scan_order_workbooks,
    scan_payment_workbooks,
    scan_workbooks,
)

__all__ = [
    "ORDERS_TABLE",
    "ORDER_FIELDS",
    "ORDER_SHEET",
    "PAYMENTS_TABLE",
    "PAYMENT_FIELDS",
    "PAYMENT_SHEET_FIELDS",
    "PAYMENT_SHEET",
    "ROW_ORDER",
    "TERRITORY_FIELDS",
    "TERRITORY_TABLE",
    "WORKBOOKS_TABLE",
    "Field",
    "MissingColumnsError",
    "WorkbookHeaderError",
    "conform_orders",
    "conform_payments",
    "conform_territory",
    "decode_workbook",
    "input_schema_check",
    "number_rows",
    "read_table",
    "read_with_file_order",
    "scan_order_workbooks",
    "scan_payment_workbooks",
    "scan_workbooks",
    "source_column",
    "table_path",
]
