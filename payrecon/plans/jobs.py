"""Ready-made jobs over a folder of export tables.

Each job takes a ``SparkSession`` and the folder holding the tables
``asm_territory``, ``pg_orders``, ``pg_payments`` and ``export_workbooks`` (as
``<name>.parquet``) and returns its result as a DataFrame.  Jobs that also
publish a table (the report, quarantine lists, per-batch reports) write it under
the session's shared output folder (see ``payrecon.plans.storage``) and return
what they wrote.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators import approx as apx
from payrecon.operators import attribution as att
from payrecon.operators import quality as qual
from payrecon.operators import report as rep
from payrecon.operators import summary as summ
from payrecon.plans import batches as bat
from payrecon.plans import daily as day
from payrecon.plans import diagnostics as diag
from payrecon.plans import follow_up as act
from payrecon.plans.reconciliation import Reconciliation
from payrecon.plans.publish import replace_table
from payrecon.plans.storage import output_path
from payrecon.sources import schema as sch
from payrecon.sources import tables as tab
from payrecon.sources import workbook as wb

_log = logging.getLogger(__name__)

#: Last day of the exports' period, the date of raw-file reports whose orders carry none.
PERIOD_END = "2026-12-31"
#: At most so many rejected batches are logged; all of them are in the table of batches.
REJECTIONS_LOGGED = 100

# -- inputs ---------------------------------------------------------------------------


def territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed territory map of a tables folder."""
    return sch.conform_territory(tab.read_table(spark, tables_dir, tab.TERRITORY_TABLE))


def raw_orders(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame:
    """The order export with its file order."""
    return tab.read_with_file_order(spark, tab.table_path(tables_dir, tab.ORDERS_TABLE), numbered)


def raw_payments(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame:
    """The payment export with its file order."""
    return tab.read_with_file_order(spark, tab.table_path(tables_dir, tab.PAYMENTS_TABLE), numbered)


def orders(spark: SparkSession, tables_dir: str, keep_raw: bool = False) -> DataFrame:
    """The conformed order export of a tables folder."""
    return sch.conform_orders(raw_orders(spark, tables_dir), keep_raw=keep_raw)


def payments(spark: SparkSession, tables_dir: str, keep_raw: bool = False) -> DataFrame:
    """The conformed payment export of a tables folder."""
    return sch.conform_payments(raw_payments(spark, tables_dir), keep_raw=keep_raw)


def reconciliation(spark: SparkSession, tables_dir: str, numbered: bool = False, **kw) -> Reconciliation:
    """The reconciliation of the folder's three tables, headers checked first.

    ``numbered`` is for results that show row numbers.
    """
    raw_t = tab.read_table(spark, tables_dir, tab.TERRITORY_TABLE)
    raw_o = raw_orders(spark, tables_dir, numbered)
    raw_p = raw_payments(spark, tables_dir, numbered)
    sch.check_headers(raw_t.columns, [c for c in raw_o.columns if c != tab.ROW_ORDER],
                      [c for c in raw_p.columns if c != tab.ROW_ORDER])
    return Reconciliation(sch.conform_territory(raw_t), sch.conform_orders(raw_o), sch.conform_payments(raw_p), **kw)


def check_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of the three inputs; raises naming every missing required column."""
    cols = [tab.read_table(spark, tables_dir, t).columns for t in (tab.TERRITORY_TABLE, tab.ORDERS_TABLE, tab.PAYMENTS_TABLE)]
    return sch.input_schema_check(spark, *cols)


# -- conforming and parsing -----------------------------------------------------------


def input_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source header serves each canonical column of the three inputs, and whether each table passes."""
    return check_inputs(spark, tables_dir)


def conform_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The territory map in canonical form: code, head, asmname, parentcode as exported, every row kept."""
    return territory(spark, tables_dir)


def conform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in canonical form with file order, lenient amounts and lenient dates."""
    return orders(spark, tables_dir)


def conform_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments in canonical form with file order and lenient amounts; ids and labels as exported."""
    return payments(spark, tables_dir)


def coerce_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct amount text of both exports with its cent value and whether it is readable."""
    o = orders(spark, tables_dir, keep_raw=True).select(F.col("amount_raw").alias("raw"))
    p = payments(spark, tables_dir, keep_raw=True).select(F.col("total_amount_raw").alias("raw"))
    return qual.coerce_amounts(o, p)


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order-date text with its timestamp and whether it is a valid date."""
    return qual.coerce_dates(orders(spark, tables_dir, keep_raw=True).select(F.col("added_date_raw").alias("raw")))


def _quarantine(spark: SparkSession, df: DataFrame, name: str, tables_dir: str) -> DataFrame:
    """Publish quarantined rows as their own table and return what was written."""
    return replace_table(df, output_path(spark, f"quarantine/{name}", tables_dir))


def invalid_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list (published) of order and payment rows whose amount is unreadable and counts as 0."""
    rows = qual.invalid_amount_rows(orders(spark, tables_dir, keep_raw=True), payments(spark, tables_dir, keep_raw=True))
    return _quarantine(spark, rows, "invalid_amount_rows", tables_dir)


def invalid_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list (published) of orders whose date text is present but no valid date."""
    rows = qual.invalid_date_rows(orders(spark, tables_dir, keep_raw=True))
    return _quarantine(spark, rows, "invalid_date_rows", tables_dir)


def status_gateway_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw status and gateway label in each export, and whether its channel counts them."""
    return qual.status_gateway_profile(orders(spark, tables_dir), payments(spark, tables_dir))


def duplicate_request_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers exported more than once: copies, distinct variants and distinct statuses."""
    raw = tab.read_table(spark, tables_dir, tab.ORDERS_TABLE)
    sch.require(raw.columns, sch.ORDER_FIELDS, tab.ORDERS_TABLE)
    status = raw.columns[sch.resolve(raw.columns, sch.ORDER_FIELDS)["status"]]
    rep_keys = qual.repeated_keys(raw, "RequestNo", exclude=(), count_values_of=status)
    return rep_keys.select(F.col("RequestNo").alias("request_no"), "rows", "variants", F.col("values").alias("statuses"))


def duplicate_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment ids exported more than once: copies and distinct variants."""
    raw = tab.read_table(spark, tables_dir, tab.PAYMENTS_TABLE)
    return qual.repeated_keys(raw, "PaymentId", exclude=()).select(
        F.col("PaymentId").alias("payment_id"), "rows", "variants"
    )


def territory_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed more than once in the map, and whether they name different (head, ASM) pairs."""
    return qual.territory_code_conflicts(territory(spark, tables_dir))


def late_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments created more than an hour before the latest payment above them in the export."""
    return qual.late_rows(payments(spark, tables_dir))


# -- channels and attribution ---------------------------------------------------------


def captured_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order channel's input: orders of gateway PG-2 with status captured."""
    return reconciliation(spark, tables_dir, numbered=True).captured_orders.select("row_order", "request_no", "code", "retailer", "amount")


def accepted_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment channel's input: accepted payments of gateway PG-5."""
    return reconciliation(spark, tables_dir, numbered=True).accepted_payments.select("row_order", "payment_id", "order_id", "total_amount")


def accepted_payments_from(payments_df: DataFrame) -> DataFrame:
    """Accepted payments of conformed payments, with the gateway test decided by their headers."""
    return att.accepted_payments(payments_df).select("row_order", "payment_id", "order_id", "total_amount")


def attribute_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured orders with the head and ASM of every territory row sharing their code."""
    return reconciliation(spark, tables_dir, numbered=True).attributed_orders.select(
        "row_order", "request_no", "code", "retailer", "amount", "head", "asmname", "mapped"
    )


MATCH_COLUMNS = ("row_order", "payment_id", "order_id", "total_amount", "request_no", "code", "retailer", "order_found")


def match_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payments with the code and retailer of every order sharing their order number."""
    return reconciliation(spark, tables_dir, numbered=True).matched_payments.select(*MATCH_COLUMNS)


def attribute_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched payments with the head and ASM of every territory row sharing their order's code."""
    return reconciliation(spark, tables_dir, numbered=True).attributed_payments.select(*MATCH_COLUMNS, "head", "asmname", "mapped")


# -- per-ASM figures ------------------------------------------------------------------


def channel_pg2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-channel money and distinct outlets per head and ASM, before the activity filter."""
    return reconciliation(spark, tables_dir).channel_pg2


def channel_pg5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-channel money and distinct outlets per head and ASM, before the activity filter."""
    return reconciliation(spark, tables_dir).channel_pg5


def combined_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct outlets per head and ASM across both channels."""
    return reconciliation(spark, tables_dir).combined_outlets


def channel_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both channels side by side per head and ASM, with combined outlets and total money."""
    return reconciliation(spark, tables_dir).channel_comparison


def asm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's detail rows: ASMs with positive money in at least one channel."""
    return reconciliation(spark, tables_dir).asm_summary


def asm_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known ASM: distinct (head, ASM) pairs of the territory map."""
    return summ.roster(territory(spark, tables_dir))


def roster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known ASM with its figures, zeros for idle ones."""
    return reconciliation(spark, tables_dir).roster_summary


def idle_asms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known ASMs without any credited order or payment."""
    return diag.idle_asms(reconciliation(spark, tables_dir))


def suppressed_asms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASMs with credited activity that the report drops because neither sum is positive."""
    return diag.suppressed(reconciliation(spark, tables_dir))


def outlet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and money per outlet within each head and ASM, both channels."""
    return diag.outlet_activity(reconciliation(spark, tables_dir))


def multi_asm_retailers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retailers active under several reported ASMs, which the totals count more than once."""
    return diag.multi_asm_retailers(reconciliation(spark, tables_dir))


def retailer_channel_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reported ASM, outlets active in both channels, only orders, or only payments."""
    return diag.retailer_channel_overlap(reconciliation(spark, tables_dir))


def head_distinct_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per head, the report's added-up outlet count next to the truly distinct count."""
    return diag.head_distinct_outlets(reconciliation(spark, tables_dir))


def approx_outlet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based outlet counts per head and ASM for each channel and combined."""
    rec = reconciliation(spark, tables_dir)
    return apx.approx_outlet_counts(apx.pair_sketches(rec.activity))


def approx_head_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct outlets per reported head."""
    rec = reconciliation(spark, tables_dir)
    return apx.approx_head_outlets(apx.pair_sketches(rec.activity))


def outlet_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and ASM, the first day it was credited in either channel (newly active merchants)."""
    return day.outlet_first_seen(reconciliation(spark, tables_dir))


def asm_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ASM and calendar week, money and outlets next to the previous week's total money."""
    return day.weekly_trend(reconciliation(spark, tables_dir))


def daily_asm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's detail rows per calendar day (order date, payment creation date)."""
    return day.daily_summary(reconciliation(spark, tables_dir))


# -- anomalies ------------------------------------------------------------------------


def unmatched_payment_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted payment row that reaches no head, with the reason."""
    return diag.unmatched_payment_anomalies(reconciliation(spark, tables_dir)).drop("row_order")


def unmatched_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money and rows of the unmatched payments, which the grand total adds to PG-5."""
    return reconciliation(spark, tables_dir).unmatched


def unmapped_pg2_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured orders credited nowhere, with the reason; their money is in no total."""
    return diag.unmapped_orders(reconciliation(spark, tables_dir, numbered=True))


def vanished_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of either channel that reach a head but no ASM: neither credited nor unmatched."""
    return diag.vanished_rows(reconciliation(spark, tables_dir, numbered=True))


def money_leakage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and money of both channels by where they end up, eleven fixed categories."""
    return diag.money_leakage(reconciliation(spark, tables_dir))


def double_channel_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured orders that also have accepted payments, money credited in both channels."""
    return diag.double_channel_orders(reconciliation(spark, tables_dir, numbered=True))


def payment_order_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payments multiplied by repeated order numbers or codes, and the money added."""
    return diag.payment_fanout(reconciliation(spark, tables_dir, numbered=True))


def unmatched_by_order_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched payment money by the shape of the order reference and the reason."""
    return diag.unmatched_by_order_reference(reconciliation(spark, tables_dir))


def payment_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payments whose amount differs from their order's amount."""
    return diag.payment_amount_mismatch(reconciliation(spark, tables_dir, numbered=True))


# -- what to do about it --------------------------------------------------------------


def order_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured PG-5 orders against accepted payments: agreeing, differing, unpaid, or without a captured order."""
    return act.order_payment_reconciliation(
        tab.read_table(spark, tables_dir, tab.ORDERS_TABLE), tab.read_table(spark, tables_dir, tab.PAYMENTS_TABLE)
    )


def key_repair_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings that order references and codes without a match need, with the money each would bring back."""
    return act.key_repairs(reconciliation(spark, tables_dir))


def retailer_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlets active under an ASM in one month and not in the next."""
    return act.retailer_churn(reconciliation(spark, tables_dir))


def refunded_credit_by_asm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited money of refunded orders per ASM, which the report counts in full."""
    return act.refunded_credit(reconciliation(spark, tables_dir))


def propose_asm_for_unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A likely owner for every code missing from the map, with the money that waits for it."""
    return act.proposed_owners(reconciliation(spark, tables_dir))


def suggest_orders_for_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely orders of payments whose order reference is lost or wrong."""
    return act.likely_orders(reconciliation(spark, tables_dir))


# -- the report -----------------------------------------------------------------------


def publish_report(rec: Reconciliation, path: str, as_of: _dt.date | str | None = None, fmt: str = "parquet") -> None:
    """Write the report with its title line to ``path``, in place of an earlier report."""
    title_text = rec.report_title(as_of).first()["title"]
    rep.write_report(rec.report, title_text, path, fmt=fmt, display_headers=fmt == "csv")


def asm_pg_business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: checked inputs, the report written with its title, and returned."""
    rec = reconciliation(spark, tables_dir)
    path = output_path(spark, "asm_pg_business_report", tables_dir)
    publish_report(rec, path)
    return spark.read.parquet(path).select(*rep.REPORT_COLUMNS)


def report_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written as CSV under its display headers with its title, then read back."""
    rec = reconciliation(spark, tables_dir)
    path = output_path(spark, "report_csv", tables_dir)
    publish_report(rec, path, fmt="csv")
    return rep.read_report_csv(spark, path)


def report_sql_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with SQL join semantics: null codes match nothing."""
    return reconciliation(spark, tables_dir, null_keys_match=False).report


def head_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One subtotal per reported head, outlet counts added up."""
    return reconciliation(spark, tables_dir).head_subtotals


def grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's last line, unmatched money included in PG-5."""
    return reconciliation(spark, tables_dir).grand_total


def report_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance law: grand total = head subtotals + unmatched amount."""
    return diag.balance_check(reconciliation(spark, tables_dir))


def report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first valid order date in file order and its label."""
    return rep.report_date(sch.conform_orders(raw_orders(spark, tables_dir, numbered=False)))


def report_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's title line, dated by the report date or today."""
    return rep.report_title(sch.conform_orders(raw_orders(spark, tables_dir, numbered=False)))


# -- workbooks ------------------------------------------------------------------------


def workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spreadsheet export files, one row per file."""
    return tab.read_table(spark, tables_dir, tab.WORKBOOKS_TABLE)


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-export workbooks decoded into one table of sheet records."""
    return wb.scan_order_workbooks(workbooks(spark, tables_dir))


def workbook_scan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-export workbooks decoded into one table of sheet records."""
    return wb.scan_payment_workbooks(workbooks(spark, tables_dir))


def _decoded_batches(spark: SparkSession, files: DataFrame, layout: bat.Layout, home: str) -> tuple[DataFrame, DataFrame]:
    """Every workbook decoded once into a table, and the batches that they form; rejected ones are logged."""
    records = replace_table(bat.sheet_records(files, layout, spark.sparkContext.defaultParallelism * 4), f"{home}/sheets")
    batches = replace_table(bat.batch_files(records, layout), f"{home}/batches")
    log_rejected(batches)
    return records, batches


def log_rejected(batches: DataFrame) -> None:
    """Warn about batches that get no report, naming what each lacks."""
    for row in bat.rejected_batches(batches).orderBy(bat.BATCH).limit(REJECTIONS_LOGGED).collect():
        _log.warning("batch %s has no report; missing: %s; faults: %s", row.batch, ", ".join(row.missing), row.faults)


def batch_reports_from_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per export batch straight from the workbooks, each written as a text file of its own.

    A batch with a workbook that can't be read or lacks required headers gets no report; it is logged
    and listed with its faults in the table ``batches``, and the others go on.
    """
    home = output_path(spark, "batch_reports", tables_dir)
    records, batches = _decoded_batches(spark, workbooks(spark, tables_dir), bat.EXPORTS, home)
    rec = bat.batch_reconciliation(records, batches, territory(spark, tables_dir))
    reports = replace_table(rec.report.select(bat.BATCH, *rep.REPORT_COLUMNS), f"{home}/rows")
    rep.write_printed_reports(reports, bat.batch_titles(rec, batches), bat.BATCH, f"{home}/reports")
    return reports


def report_from_raw_files(spark: SparkSession, tables_dir: str, as_of: str = PERIOD_END) -> DataFrame:
    """One report per folder of raw spreadsheets, against the folder's own territory map.

    Each is written as a text file under ``reports``.  A folder with a faulty file gives one row that names
    what it lacks instead, and stops no other.
    """
    home = output_path(spark, "report_from_raw_files", tables_dir)
    files = tab.read_table(spark, tables_dir, tab.BATCHES_TABLE)
    records, batches = _decoded_batches(spark, files, bat.FOLDERS, home)
    rec = bat.batch_reconciliation(records, batches)
    titles = bat.batch_titles(rec, batches, as_of)
    reports = replace_table(bat.with_rejected(rec.report, titles, batches), f"{home}/rows")
    rep.write_printed_reports(reports.where("line_no > 0"), titles, bat.BATCH, f"{home}/reports")
    return reports


def territory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ASM held each code in which batches, from the maps in the batch folders."""
    home, files = output_path(spark, "territory_history", tables_dir), tab.read_table(spark, tables_dir, tab.BATCHES_TABLE)
    maps = files.where(F.col("path").endswith("/territory.xlsx"))
    records = bat.sheet_records(maps, bat.FOLDERS, spark.sparkContext.defaultParallelism * 4)
    return bat.territory_history(replace_table(records, f"{home}/sheets"))
