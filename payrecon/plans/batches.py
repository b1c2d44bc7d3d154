"""Reports straight from spreadsheet files, one per export batch or one over all of them.

Two layouts of files form batches:

* ``exports``: ``<day>/orders_<part>`` and ``<day>/payments_<part>`` belong together as ``<day>/<part>``,
  and all batches share one territory map;
* ``folders``: every folder is a batch with its own ``territory.xlsx``, ``orders.xlsx`` and ``payments.xlsx``.

Every workbook is decoded once, in parallel, into one table of sheet records.  A file that is
absent, can't be read or lacks a required header rejects its own batch, which is left out whole.
The others are reconciled side by side: all joins, aggregates and line numbers run per batch, in one
Spark job and without a loop over batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions.dates import lenient_timestamp
from payrecon.functions.money import lenient_amount
from payrecon.operators import attribution as att
from payrecon.operators import report as rep
from payrecon.operators import summary as summ
from payrecon.plans.reconciliation import Reconciliation
from payrecon.sources.schema import SOURCE_KEY
from payrecon.sources.workbook import (
    ORDER_REPORT_SHEET,
    PAYMENT_SHEET,
    TERRITORY_SHEET,
    SheetColumn,
    file_name,
    scan_batches,
)

BATCH = "batch"
ORDERS, PAYMENTS, TERRITORY = "orders", "payments", "territory"


@dataclass(frozen=True)
class Layout:
    """How files form batches: patterns for batch and kind, the sheets, and the files that each batch must have."""

    batch: str
    kind: str
    sheets: Mapping[str, tuple[SheetColumn, ...]]
    required_files: Sequence[str] = ()


EXPORTS = Layout(r"([^/]+)/(?:orders|payments)_([^/]*)$", r"/(orders|payments)_[^/]*$",
                 {ORDERS: ORDER_REPORT_SHEET, PAYMENTS: PAYMENT_SHEET})
FOLDERS = Layout(r"([^/]+)/([^/]*)$", r"/(territory|orders|payments)\.xlsx$",
                 {TERRITORY: TERRITORY_SHEET, ORDERS: ORDER_REPORT_SHEET, PAYMENTS: PAYMENT_SHEET},
                 ("orders.xlsx", "payments.xlsx", "territory.xlsx"))


def sheet_records(files: DataFrame, layout: Layout, tasks: int) -> DataFrame:
    """All records of all batches, with one more row per file that tells what it lacks."""
    path = F.col("path")
    day = F.regexp_extract(path, layout.batch, 1)
    batch = day if layout.required_files else F.concat_ws("/", day, F.regexp_extract(path, layout.batch, 2))
    return scan_batches(files.withColumns({BATCH: batch, "kind": F.regexp_extract(path, layout.kind, 1)}), layout.sheets, tasks)


def batch_files(records: DataFrame, layout: Layout) -> DataFrame:
    """One row per batch: ``missing`` files and headers in binary order (a file that can't be read counts as missing).

    ``faults`` says why files can't be read, and ``payment_gateway`` whether the payments have a gateway header.
    """
    named = records.where(F.col("sheet_row").isNull()).withColumn("file", file_name("source_file"))
    headers = F.transform("missing", lambda header: F.concat("file", F.lit(": "), header))
    per_batch = named.groupBy(BATCH).agg(
        F.collect_set(F.when(F.col("fault").isNull(), F.col("file"))).alias("readable"),
        F.flatten(F.collect_list(headers)).alias("headers"),
        F.collect_list(F.concat_ws(": ", F.when(F.col("fault").isNotNull(), F.col("file")), "fault")).alias("notes"),
        F.collect_set(F.when(F.col("fault").isNotNull(), F.col("file"))).alias("unreadable"),
        F.coalesce(F.bool_or(F.when(F.col("kind") == PAYMENTS, F.array_contains("headers", "pg_type"))), F.lit(False))
        .alias("payment_gateway"),
    )
    required = F.array(*map(F.lit, layout.required_files)).cast("array<string>")
    absent = F.array_union(F.array_except(required, F.col("readable")), F.col("unreadable"))
    return per_batch.select(
        BATCH, F.sort_array(F.array_distinct(F.concat(absent, "headers"))).alias("missing"),
        F.filter("notes", lambda note: note != "").alias("faults"), "payment_gateway",
    )


def rejected_batches(batches: DataFrame) -> DataFrame:
    return batches.where(F.size("missing") > 0)


def _sheets(records: DataFrame, accepted: DataFrame, kind: str) -> DataFrame:
    rows = records.where((F.col("kind") == kind) & F.col("sheet_row").isNotNull()).drop("headers", "missing")
    return rows.join(accepted.select(BATCH, "payment_gateway"), BATCH)


def sheet_orders(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Order records of accepted batches in canonical form; a sheet's rows are in order by their number."""
    return _sheets(records, accepted, ORDERS).select(
        F.col("sheet_row").cast("long").alias("row_order"), "request_no", "code", "retailer", "status", "pg_type",
        lenient_amount("amount").alias("amount"), lenient_timestamp("added_date").alias("added_date"), BATCH,
    )


def sheet_payments(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Payment records of accepted batches in canonical form, with whether their file has gateway labels."""
    return _sheets(records, accepted, PAYMENTS).select(
        F.col("sheet_row").cast("long").alias("row_order"), "payment_id", "order_id", "status",
        F.col("pg_type").alias("pg_type", metadata={SOURCE_KEY: "PGType"}),
        lenient_amount("total_amount").alias("total_amount"), lenient_timestamp("created_at").alias("created_at"),
        "payment_gateway", BATCH,
    )


def sheet_territory(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """The territory maps of accepted batches, each with its batch."""
    return _sheets(records, accepted, TERRITORY).select(BATCH, "code", "head", "asmname", "parentcode")


def batch_reconciliation(records: DataFrame, batches: DataFrame, territory: DataFrame | None = None) -> Reconciliation:
    """All accepted batches side by side, with ``territory`` or each with its own map."""
    accepted = batches.where(F.size("missing") == 0)
    maps = sheet_territory(records, accepted) if territory is None else territory
    return Reconciliation(maps, sheet_orders(records, accepted), sheet_payments(records, accepted), scope=(BATCH,),
                          filter_payment_gateway=F.col("payment_gateway"))


def period_report(records: DataFrame, batches: DataFrame) -> DataFrame:
    """One report over all accepted batches, in which payments find orders of every batch.

    An order belongs to the ASM that its own batch's map names.  A payment follows its order, and without one
    its own batch's map.  ``carried_pg5`` is the money credited through an order of another batch.
    """
    accepted = batches.where(F.size("missing") == 0)
    maps, orders = sheet_territory(records, accepted), sheet_orders(records, accepted)
    payments = att.accepted_payments(sheet_payments(records, accepted), filter_gateway=F.col("payment_gateway"))
    matched = att.match_payments(payments.withColumnRenamed(BATCH, "own_batch"), orders, carry=(BATCH,))
    of_other = F.coalesce(F.col(BATCH) != F.col("own_batch"), F.lit(False))
    matched = matched.withColumns({"of_other": of_other, BATCH: F.coalesce(BATCH, "own_batch")})
    credited_orders, credited_payments = (
        att.attribute(rows, maps, scope=(BATCH,)) for rows in (att.captured_orders(orders), matched)
    )
    rows = summ.activity(credited_orders, credited_payments, ("carried",), order_keys=[F.lit(False)],
                         payment_keys=[F.col("of_other")])
    carried, more = F.sum(F.when(F.col("carried") & F.col("head").isNotNull(), F.col("amount"))), ("carried_pg5",)
    outlets = summ.outlet_totals(rows, extra=[carried.alias(more[0])])
    report = rep.report(summ.asm_totals(outlets, more=more), more=more)
    columns = [c for c in rep.REPORT_COLUMNS for c in ((c, *more) if c == "ftd_pg5" else (c,))]
    return report.select(*columns)


def territory_history(records: DataFrame) -> DataFrame:
    """Every unbroken run of successive maps in which a code belonged to a head and ASM.

    Maps follow each other in the order of their batches' names; a map that can't be read or lacks a header is
    passed over.  Repeated rows of a map count once, and nulls are equal.
    """
    of_maps = records.where(F.col("kind") == TERRITORY)
    whole = of_maps.where(F.col("sheet_row").isNull() & F.col("fault").isNull() & (F.size("missing") == 0)).select(BATCH)
    # one row per batch
    numbered = whole.select(BATCH, F.row_number().over(Window.orderBy(BATCH)).alias("map"),
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("all_maps"))
    entry = ("code", "head", "asm")
    entries = of_maps.where(F.col("sheet_row").isNotNull()).select(BATCH, "code", "head", F.col("asmname").alias("asm"))
    held = entries.distinct().join(numbered, BATCH)
    run = F.col("map") - F.row_number().over(Window.partitionBy(*entry).orderBy("map"))
    return held.withColumn("run", run).groupBy(*entry, "run").agg(
        F.min(BATCH).alias("first_batch"), F.max(BATCH).alias("last_batch"), F.count(F.lit(1)).alias("maps"),
        (F.max("map") == F.max("all_maps")).alias("current"),
    ).drop("run")


def batch_titles(rec: Reconciliation, batches: DataFrame, as_of: str | None = None) -> DataFrame:
    """The title of every accepted batch, also of one without orders."""
    accepted = batches.where(F.size("missing") == 0).select(BATCH)
    dates = rep.report_date(rec.orders, (BATCH,)).drop("date_label")
    return rep.titled(accepted.join(dates, BATCH, "left"), as_of).select(BATCH, "title")


def with_rejected(reports: DataFrame, titles: DataFrame, batches: DataFrame) -> DataFrame:
    """Report rows with their title, and one row with line 0 for each rejected batch, naming what it lacks."""
    lines = reports.join(titles, BATCH).withColumn("missing", F.lit(None).cast("array<string>"))
    rejected = rejected_batches(batches).select(
        BATCH, F.lit(0).alias("line_no"), F.lit("rejected").alias("row_kind"), "missing"
    )
    both = lines.unionByName(rejected, allowMissingColumns=True)
    return both.select(BATCH, *rep.REPORT_COLUMNS, "title", "missing")
