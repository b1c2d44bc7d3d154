"""Header resolution and conforming of the three inputs.

Exports come with loosely kept headers.  Each input declares, per canonical
column, which header serves it, whether it is required and whether the header is
matched ignoring case (the first header from the left whose lower-case form
equals the wanted one).  A table missing required headers fails before any data
work, naming every missing header at once.

Conforming renames columns by position first, so headers that differ only in
case (``Status`` next to ``STATUS``) never make Spark's case-insensitive resolver
ambiguous; then it selects the canonical columns.  Nothing is trimmed or case
folded: texts stay as exported, amounts and dates are parsed leniently, and extra
columns are dropped before any join, so they can never collide with lookup
columns.  All of this works on the schema only and starts no Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.functions.dates import lenient_timestamp
from payrecon.functions.money import lenient_amount
from payrecon.sources.tables import ROW_ORDER

# Key of the column metadata that records which source header fed a column.
SOURCE_KEY = "source_column"


@dataclass(frozen=True)
class Field:
    """One canonical column of an input and the header that serves it."""

    canonical: str
    header: str
    required: bool = True
    any_case: bool = False
    checked: bool = True  # listed in the header check report


# Territory map: every header exact and required.
TERRITORY_FIELDS = (
    Field("code", "code"),
    Field("head", "head"),
    Field("asmname", "asmname"),
    Field("parentcode", "parentcode"),
)

# Order export: identifiers exact; status, gateway and amount in any case; the date optional.
ORDER_FIELDS = (
    Field("request_no", "RequestNo"),
    Field("code", "code"),
    Field("retailer", "Retailer"),
    Field("status", "Status", any_case=True),
    Field("pg_type", "PGType", any_case=True),
    Field("amount", "Amount", any_case=True),
    Field("added_date", "AddedDate", required=False, any_case=True),
)

# Payment export as stored in the table: exact headers; the gateway optional.
PAYMENT_FIELDS = (
    Field("order_id", "OrderId"),
    Field("status", "Status"),
    Field("total_amount", "TotalAmount"),
    Field("pg_type", "PGType", required=False),
    Field("payment_id", "PaymentId", required=False, checked=False),
    Field("created_at", "CreatedAt", required=False, checked=False),
)

# Payment export as a spreadsheet names its headers with spaces.
PAYMENT_SHEET_FIELDS = (
    Field("order_id", "Order Id"),
    Field("status", "Status"),
    Field("total_amount", "Total Amount"),
    Field("pg_type", "PGType", required=False),
    Field("payment_id", "Payment Id", required=False, checked=False),
    Field("created_at", "Created At", required=False, checked=False),
)


class MissingColumnsError(ValueError):
    """A table lacks required headers; the message names every one of them."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table}: missing required column(s): {', '.join(self.missing)}")

    @classmethod
    def of_tables(cls, problems: list[tuple[str, list[str]]]) -> MissingColumnsError:
        """One error for several tables, whose message names each table with its own columns."""
        error = cls("; ".join(table for table, _ in problems), [c for _, missing in problems for c in missing])
        error.args = ("; ".join(str(cls(table, missing)) for table, missing in problems),)
        return error


def resolve(columns: list[str], fields: tuple[Field, ...]) -> dict[str, int | None]:
    """Position of the header serving each canonical column, or None."""
    found: dict[str, int | None] = {}
    for f in fields:
        pos = None
        for i, name in enumerate(columns):
            if name == f.header or (f.any_case and name.lower() == f.header.lower()):
                pos = i
                break
        found[f.canonical] = pos
    return found


def missing_headers(columns: list[str], fields: tuple[Field, ...]) -> list[str]:
    found = resolve(columns, fields)
    return [f.header for f in fields if f.required and found[f.canonical] is None]


def require(columns: list[str], fields: tuple[Field, ...], table: str) -> dict[str, int | None]:
    missing = missing_headers(columns, fields)
    if missing:
        raise MissingColumnsError(table, missing)
    return resolve(columns, fields)


def _positional(df: DataFrame) -> tuple[DataFrame, list[str]]:
    names = [f"_c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), names


def source_column(df: DataFrame, canonical: str) -> str | None:
    """The source header a conformed column came from, None if it was absent."""
    return df.schema[canonical].metadata.get(SOURCE_KEY)


def known_absent(df: DataFrame, canonical: str) -> bool:
    """Whether a conformed column stands for a header that its export lacked.

    An expression on the column drops that mark, and so do frames built elsewhere;
    their columns count as present.
    """
    metadata = df.schema[canonical].metadata
    return SOURCE_KEY in metadata and metadata[SOURCE_KEY] is None


def request_text(col: Column, data_type: T.DataType) -> Column:
    """An order number as plain decimal text: no leading zeros, no ``.0``."""
    if isinstance(data_type, T.IntegralType):
        return col.cast("string")
    if isinstance(data_type, (T.FractionalType,)):
        whole = col.try_cast(T.DecimalType(38, 0))
        return F.when(col == whole, whole.cast("string")).otherwise(col.cast("string"))
    return col.cast("string")


def _order_column(df: DataFrame, order_col: str | None) -> Column:
    if order_col is None:
        return F.lit(None).cast("bigint")
    if order_col not in df.columns:
        raise ValueError(f"file-order column {order_col!r} not found; read the table with read_with_file_order")
    return _as_order(df, order_col, F.col(order_col))


def _as_order(df: DataFrame, order_col: str, col: Column) -> Column:
    # a pair of file and position stays as it is
    return col if isinstance(df.schema[order_col].dataType, T.StructType) else col.cast("bigint")


def conform_territory(raw: DataFrame, table: str = "asm_territory") -> DataFrame:
    """Territory map in canonical form: code, head, asmname, parentcode as text, every row kept."""
    found = require(raw.columns, TERRITORY_FIELDS, table)
    df, cols = _positional(raw)
    return df.select(
        *[
            F.col(cols[found[f.canonical]]).cast("string").alias(f.canonical, metadata={SOURCE_KEY: f.header})
            for f in TERRITORY_FIELDS
        ]
    )


def conform_orders(raw: DataFrame, table: str = "pg_orders", order_col: str | None = ROW_ORDER,
                   fields: tuple[Field, ...] = ORDER_FIELDS, keep_raw: bool = False,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Orders in canonical form, file order kept, lenient amount and date.

    With ``keep_raw`` the source texts of the amount and the date are kept as
    ``amount_raw`` and ``added_date_raw`` for quality checks.  ``keep`` names further
    columns that stay as they are.
    """
    order = _order_column(raw, order_col)
    names = [c for c in raw.columns if c != order_col]
    found = require(names, fields, table)
    df, cols = _positional(raw)
    if order_col:
        order = _as_order(raw, order_col, F.col(cols[raw.columns.index(order_col)]))

    def pos(name: str) -> int | None:
        p = found[name]
        return None if p is None else raw.columns.index(names[p])

    def meta(p: int | None) -> dict:
        return {SOURCE_KEY: None if p is None else raw.columns[p]}

    rq, amount, date = pos("request_no"), pos("amount"), pos("added_date")
    return df.select(
        order.alias(ROW_ORDER),
        request_text(F.col(cols[rq]), raw.schema.fields[rq].dataType).alias("request_no", metadata=meta(rq)),
        *[
            F.col(cols[pos(name)]).cast("string").alias(name, metadata=meta(pos(name)))
            for name in ("code", "retailer", "status", "pg_type")
        ],
        lenient_amount(F.col(cols[amount])).alias("amount", metadata=meta(amount)),
        (
            lenient_timestamp(F.col(cols[date])).alias("added_date", metadata=meta(date))
            if date is not None
            else F.lit(None).cast("timestamp_ntz").alias("added_date", metadata=meta(None))
        ),
        *(
            [
                F.col(cols[amount]).cast("string").alias("amount_raw"),
                (F.col(cols[date]).cast("string") if date is not None else F.lit(None).cast("string")).alias("added_date_raw"),
            ]
            if keep_raw
            else []
        ),
        *[F.col(cols[raw.columns.index(name)]).alias(name) for name in keep],
    )


def _timestamp(col: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return col.cast("timestamp_ntz")
    return lenient_timestamp(col)


def loose_amount_header(columns: list[str]) -> str | None:
    """The first header naming a total amount, else the first naming an amount (any case)."""
    lower = [(c, c.lower()) for c in columns]
    for c, low in lower:
        if "total" in low and "amount" in low:
            return c
    return next((c for c, low in lower if "amount" in low), None)


def conform_payments(raw: DataFrame, table: str = "pg_payments", order_col: str | None = ROW_ORDER,
                     fields: tuple[Field, ...] = PAYMENT_FIELDS, keep_raw: bool = False,
                     strict: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Payments in canonical form: ids and labels unchanged, lenient amount, file order kept.

    The amount comes from the exact amount header.  Only when that header is
    absent and ``strict`` is false, the first header naming a total amount (else
    any amount) serves instead.  With ``keep_raw`` the source text of the amount
    is kept as ``total_amount_raw``.  ``keep`` names further columns that stay as they are.
    """
    order = _order_column(raw, order_col)
    names = [c for c in raw.columns if c != order_col]
    amount_field = next(f for f in fields if f.canonical == "total_amount")
    if not strict and amount_field.header not in names:
        fallback = loose_amount_header(names)
        if fallback is not None:
            fields = tuple(Field(f.canonical, fallback, f.required, False, f.checked) if f is amount_field else f
                           for f in fields)
    found = require(names, fields, table)
    df, cols = _positional(raw)
    if order_col:
        order = _as_order(raw, order_col, F.col(cols[raw.columns.index(order_col)]))

    def pos(name: str) -> int | None:
        p = found[name]
        return None if p is None else raw.columns.index(names[p])

    def text(name: str) -> Column:
        p = pos(name)
        if p is None:
            return F.lit(None).cast("string").alias(name, metadata={SOURCE_KEY: None})
        dt = raw.schema.fields[p].dataType
        return request_text(F.col(cols[p]), dt).alias(name, metadata={SOURCE_KEY: raw.columns[p]})

    created = pos("created_at")
    return df.select(
        order.alias(ROW_ORDER),
        text("payment_id"),
        text("order_id"),
        text("status"),
        text("pg_type"),
        lenient_amount(F.col(cols[pos("total_amount")])).alias("total_amount", metadata={SOURCE_KEY: raw.columns[pos("total_amount")]}),
        (
            _timestamp(F.col(cols[created]), raw.schema.fields[created].dataType).alias("created_at", metadata={SOURCE_KEY: raw.columns[created]})
            if created is not None
            else F.lit(None).cast("timestamp_ntz").alias("created_at", metadata={SOURCE_KEY: None})
        ),
        *([F.col(cols[pos("total_amount")]).cast("string").alias("total_amount_raw")] if keep_raw else []),
        *[F.col(cols[raw.columns.index(name)]).alias(name) for name in keep],
    )


SCHEMA_CHECK_SCHEMA = "table_name string, canonical string, required boolean, source_column string, ok boolean"


def header_check_rows(table: str, columns: list[str], fields: tuple[Field, ...]) -> list[tuple]:
    found = resolve(columns, fields)
    ok = not missing_headers(columns, fields)
    return [
        (table, f.header, f.required, None if found[f.canonical] is None else columns[found[f.canonical]], ok)
        for f in fields
        if f.checked
    ]


def _inputs(territory_columns: list[str], orders_columns: list[str], payments_columns: list[str]):
    return [
        ("asm_territory", territory_columns, TERRITORY_FIELDS),
        ("pg_orders", orders_columns, ORDER_FIELDS),
        ("pg_payments", payments_columns, PAYMENT_FIELDS),
    ]


def check_headers(territory_columns: list[str], orders_columns: list[str], payments_columns: list[str]) -> None:
    """Raise before any data work when a required header is missing, naming every one of them."""
    problems = [(name, missing_headers(cols, fields))
                for name, cols, fields in _inputs(territory_columns, orders_columns, payments_columns)]
    problems = [(n, m) for n, m in problems if m]
    if problems:
        raise MissingColumnsError.of_tables(problems)


def input_schema_check(spark: SparkSession, territory_columns: list[str], orders_columns: list[str],
                       payments_columns: list[str], *, fail: bool = True) -> DataFrame:
    """One row per (table, canonical column): the header serving it and whether the table passes.

    With ``fail`` the call raises before any data work when a required header
    is missing, naming every missing header of each failing table.
    """
    if fail:
        check_headers(territory_columns, orders_columns, payments_columns)
    rows = [row for name, cols, fields in _inputs(territory_columns, orders_columns, payments_columns)
            for row in header_check_rows(name, cols, fields)]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)
