"""Streaming versions of the report, as export files arrive.

All jobs read an export table as a file stream, keep their progress in a checkpoint (a restart
resumes after the last finished micro-batch), and treat late rows like any other: nothing is
dropped for lateness, so there is no watermark.

A micro-batch is summed up by itself and writes only its own sums, to a folder named by its
number; a batch that Spark repeats after a stop overwrites that folder with the same sums, so no row is
lost or counted twice.  Results are the sums of all batches added up.

* ``stream_report``: the report while payments stream in against fixed orders and territory.
* ``stream_pg2_by_asm``: the order channel per ASM as orders stream in.
* ``stream_hourly_pg5``: PG-5 money and outlets per ASM in one-hour windows of payment creation time.
* ``stream_current_orders``: the last exported state of every order.
* ``stream_unmatched_alerts``: every unmatched accepted payment, appended once by Spark's file sink.
* ``stream_sheets``: the records of spreadsheets, decoded once when they arrive.

Payments look their orders up in a table that is stored by order number once per start, so a
micro-batch shuffles its own payments and not the orders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payrecon.functions.money import as_total
from payrecon.operators import attribution as att
from payrecon.operators import report as rep
from payrecon.operators import summary as summ
from payrecon.plans import batches as bat
from payrecon.plans import jobs
from payrecon.plans.diagnostics import unmatched_reason
from payrecon.plans.publish import replace_table
from payrecon.plans.storage import source_key
from payrecon.sources.schema import conform_orders, conform_payments
from payrecon.sources.tables import BATCHES_TABLE, ORDERS_TABLE, PAYMENTS_TABLE, number_like_source, table_path
from payrecon.streaming.sources import FILE, POSITION, read_stream, stream_home

OUTLET = ("head", "asm", "retailer")


def _run(writer: DataStreamWriter, home: str, once: bool):
    """Start a query; with ``once``, process what is there and stop."""
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}
    query = writer.option("checkpointLocation", f"{home}/checkpoint").trigger(**trigger).start()
    if once:
        query.awaitTermination()
    return query


def _add_up(rows: DataFrame, sums: Callable[[DataFrame], DataFrame], home: str, once: bool,
            publish: Callable[[DataFrame], object] | None = None):
    """Write the ``sums`` of every micro-batch of ``rows`` by themselves, then ``publish`` those of all batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sums(batch).write.mode("overwrite").parquet(f"{home}/sums/batch={batch_id}")
        if publish:
            publish(batch.sparkSession.read.parquet(f"{home}/sums"))

    return _run(rows.writeStream.foreachBatch(write), home, once)


def stored_lookup(orders: DataFrame, home: str) -> DataFrame:
    """What payments need of every order, stored in buckets by order number."""
    spark, name = orders.sparkSession, f"payrecon_orders_{source_key(home)}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lookup = orders.select("request_no", "code", "retailer").write.mode("overwrite").option("path", f"{home}/orders")
    lookup.bucketBy(buckets, "request_no").sortBy("request_no").saveAsTable(name)
    return spark.table(name)


def _attributed_payments(spark: SparkSession, payments_path: str, orders: DataFrame, territory: DataFrame, home: str,
                         max_files_per_trigger: int | None) -> DataFrame:
    """Accepted payments of a stream with their order, head and ASM."""
    payments = conform_payments(read_stream(spark, payments_path, max_files_per_trigger), order_col=POSITION, keep=[FILE])
    matched = att.match_payments(att.accepted_payments(payments), stored_lookup(orders, home))
    return att.attribute(matched, territory)


def stream_report(spark: SparkSession, payments_path: str, orders: DataFrame, territory: DataFrame, home: str,
                  once: bool = True, max_files_per_trigger: int | None = None, as_of=None) -> str:
    """Keep the report at ``home/report`` current while payments stream in."""
    out, fixed = f"{home}/report", {}

    def order_side() -> DataFrame:
        # the fixed orders are summed up on the first update only; a run without new payments does no work
        if not fixed:
            pg2 = summ.channel_rows(att.attribute(att.captured_orders(orders), territory), summ.PG2, "amount")
            fixed["outlets"] = replace_table(summ.outlet_totals(pg2), f"{home}/pg2_outlets")
            fixed["title"] = rep.report_title(orders, as_of).first()["title"]
        return fixed["outlets"]

    def publish(payments: DataFrame) -> None:
        both = order_side().unionByName(payments.drop("batch"))
        totals = [F.sum(c).alias(c) for c in ("pg2_rows", "pg2_amount", "pg5_rows", "pg5_amount")]
        report = rep.report(summ.asm_totals(both.groupBy(*OUTLET).agg(*totals)))
        rep.write_report(report, fixed["title"], out)

    attributed = _attributed_payments(spark, payments_path, orders, territory, home, max_files_per_trigger)
    rows = summ.channel_rows(attributed, summ.PG5, "total_amount", keep_unmatched=True)
    _add_up(rows, summ.outlet_totals, home, once, publish)
    return out


def stream_pg2_by_asm(spark: SparkSession, orders_path: str, territory: DataFrame, home: str, once: bool = True,
                      max_files_per_trigger: int | None = None) -> str:
    """Keep the order channel's money and outlets per ASM at ``home/channel_pg2`` as orders stream in."""
    orders = conform_orders(read_stream(spark, orders_path, max_files_per_trigger), order_col=POSITION)
    rows, out = summ.channel_rows(att.attribute(att.captured_orders(orders), territory), summ.PG2, "amount"), f"{home}/channel_pg2"

    def publish(sums: DataFrame) -> None:
        outlets = sums.groupBy(*OUTLET).agg(F.sum("pg2_amount").alias("amount"))
        replace_table(outlets.groupBy("head", "asm").agg(
            as_total(F.sum("amount")).alias("ftd_pg2"), F.count("retailer").alias("outlets_pg2")
        ), out)

    _add_up(rows, summ.outlet_totals, home, once, publish)
    return out


def stream_hourly_pg5(spark: SparkSession, payments_path: str, orders: DataFrame, territory: DataFrame, home: str,
                      once: bool = True, max_files_per_trigger: int | None = None) -> str:
    """PG-5 money and outlets per ASM in one-hour windows of payment creation, at ``home/hourly_pg5``."""
    keys, out = ("window_start",), f"{home}/hourly_pg5"
    attributed = _attributed_payments(spark, payments_path, orders, territory, home, max_files_per_trigger)
    hour = F.window("created_at", "1 hour").start
    rows = summ.channel_rows(attributed.withColumn("window_start", hour), summ.PG5, "total_amount", keys)

    def publish(sums: DataFrame) -> None:
        outlets = sums.groupBy(*keys, *OUTLET).agg(F.sum("pg5_rows").alias("rows"), F.sum("pg5_amount").alias("amount"))
        replace_table(outlets.groupBy(*keys, "head", "asm").agg(
            as_total(F.sum("amount")).alias("ftd_pg5"), F.count("retailer").alias("outlets_pg5"), F.sum("rows").alias("rows")
        ), out)

    _add_up(rows, lambda batch: summ.outlet_totals(batch, keys), home, once, publish)
    return out


ORDER_STATE = ("code", "retailer", "status", "pg_type", "amount", "added_date")


def stream_current_orders(spark: SparkSession, orders_path: str, home: str, once: bool = True,
                          max_files_per_trigger: int | None = None) -> None:
    """Follow the last exported state of every order; ``current_orders`` reads it.

    An order's last row in file order wins (files by path, then rows), whenever its file arrives.
    """
    orders = conform_orders(read_stream(spark, orders_path, max_files_per_trigger), order_col=POSITION, keep=[FILE])
    last = F.struct(FILE, "row_order").alias("last")

    def newest(batch: DataFrame) -> DataFrame:
        rows = batch.select("request_no", last, F.struct(*ORDER_STATE).alias("state"))
        return rows.groupBy("request_no").agg(
            F.max("last").alias("last"), F.max_by("state", "last").alias("state"), F.count(F.lit(1)).alias("versions")
        )

    _add_up(orders, newest, home, once)


def current_orders(spark: SparkSession, home: str) -> DataFrame:
    """One row per order number with the values of its last row, and the number of its rows."""
    states = spark.read.parquet(f"{home}/sums").groupBy("request_no").agg(
        F.max_by("state", "last").alias("state"), F.sum("versions").alias("versions")
    )
    return states.select("request_no", "state.*", "versions")


ALERT_COLUMNS = ("row_order", "payment_id", "order_id", "amount", "request_no", "code", "reason")


def stream_unmatched_alerts(spark: SparkSession, payments_path: str, orders: DataFrame, territory: DataFrame,
                            home: str, once: bool = True, max_files_per_trigger: int | None = None) -> None:
    """Append every unmatched accepted payment once to the table ``home/alerts``, with its file and place there."""
    attributed = _attributed_payments(spark, payments_path, orders, territory, home, max_files_per_trigger)
    alerts = attributed.where(F.col("head").isNull()).select(
        FILE, F.col("row_order").alias(POSITION), "payment_id", "order_id", F.col("total_amount").alias("amount"),
        "request_no", "code", unmatched_reason().alias("reason"),
    )
    _run(alerts.writeStream.format("parquet").option("path", f"{home}/alerts"), home, once)


def read_alerts(spark: SparkSession, home: str, payments_path: str) -> DataFrame:
    """All alerts; ``row_order`` is the payment's place among all files that are there now."""
    alerts = spark.read.parquet(f"{home}/alerts")
    return number_like_source(alerts, payments_path, FILE, F.col(POSITION)).select(*ALERT_COLUMNS)


def stream_sheets(spark: SparkSession, files_path: str, home: str, once: bool = True) -> None:
    """Decode every workbook of the batch folders once, when it arrives, and append its records to ``home/sheets``."""
    files = read_stream(spark, files_path).drop(FILE, POSITION)
    records = bat.sheet_records(files, bat.FOLDERS, spark.sparkContext.defaultParallelism * 4)
    _run(records.writeStream.format("parquet").option("path", f"{home}/sheets"), home, once)


# -- the jobs over a folder of export tables ----------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return jobs.territory(spark, tables_dir), jobs.orders(spark, tables_dir)


def streaming_asm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report kept current while ``pg_payments`` streams in; returns the published report."""
    territory, orders = _tables(spark, tables_dir)
    source = table_path(tables_dir, PAYMENTS_TABLE)
    out = stream_report(spark, source, orders, territory, stream_home(spark, "asm_report", source))
    return spark.read.parquet(out).select(*rep.REPORT_COLUMNS)


def streaming_pg2_by_asm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-channel money and outlets per ASM kept current while ``pg_orders`` streams in."""
    source = table_path(tables_dir, ORDERS_TABLE)
    home = stream_home(spark, "pg2_by_asm", source)
    return spark.read.parquet(stream_pg2_by_asm(spark, source, jobs.territory(spark, tables_dir), home))


def hourly_pg5_by_asm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-channel money and outlets per ASM and creation hour while ``pg_payments`` streams in."""
    territory, orders = _tables(spark, tables_dir)
    source = table_path(tables_dir, PAYMENTS_TABLE)
    return spark.read.parquet(stream_hourly_pg5(spark, source, orders, territory, stream_home(spark, "hourly_pg5", source)))


def streaming_unmatched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for unmatched accepted payments, appended once each while ``pg_payments`` streams in."""
    territory, orders = _tables(spark, tables_dir)
    source = table_path(tables_dir, PAYMENTS_TABLE)
    home = stream_home(spark, "unmatched_alerts", source)
    stream_unmatched_alerts(spark, source, orders, territory, home)
    return read_alerts(spark, home, source)


def streaming_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last state of every order while ``pg_orders`` streams in, kept as the table ``current``."""
    source = table_path(tables_dir, ORDERS_TABLE)
    home = stream_home(spark, "current_orders", source)
    stream_current_orders(spark, source, home)
    return replace_table(current_orders(spark, home), f"{home}/current")


def period_report_from_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report over all batch folders so far, written to ``report``; a later run decodes only new files.

    Batches that lack a file or header are left out, logged, and listed in the table ``batches``.
    """
    source = table_path(tables_dir, BATCHES_TABLE)
    home = stream_home(spark, "period_report", source)
    stream_sheets(spark, source, home)
    records = spark.read.parquet(f"{home}/sheets")
    batches = replace_table(bat.batch_files(records, bat.FOLDERS), f"{home}/batches")
    jobs.log_rejected(batches)
    return replace_table(bat.period_report(records, batches), f"{home}/report")
