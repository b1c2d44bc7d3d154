"""Streaming jobs resume from their checkpoints and end at the batch results."""

import collections

from pyspark.sql import functions as F

from payrecon import Reconciliation
from payrecon.plans import jobs
from payrecon.plans.diagnostics import unmatched_payment_anomalies
from payrecon.sources import conform_payments, read_with_file_order
from payrecon.streaming import jobs as sj
from tests.conftest import data_root

SOURCE = data_root() / "sf0.001"
REPORT_COLUMNS = ["line_no", "row_kind", "head", "asm", "ftd_pg2", "outlets_pg2", "ftd_pg5", "outlets_pg5", "total_pg",
                  "total_outlets"]


def counter(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_alerts_and_report_survive_a_restart_and_a_file_that_sorts_first(spark, tmp_path):
    exports, home = tmp_path / "payments", str(tmp_path / "home")
    raw = spark.read.parquet(str(SOURCE / "pg_payments.parquet"))
    first = raw.limit(raw.count() // 2)
    first.coalesce(1).write.parquet(str(exports / "part=b"))
    territory, orders = jobs.territory(spark, str(SOURCE)), jobs.orders(spark, str(SOURCE))

    def run():
        sj.stream_unmatched_alerts(spark, str(exports), orders, territory, home + "/alerts")
        return sj.stream_report(spark, str(exports), orders, territory, home + "/report")

    run()
    # more files arrive, and sort before the one already read; the restarted streams take only the new ones
    raw.exceptAll(first).coalesce(1).write.parquet(str(exports / "part=a"))
    run()
    # a rerun with nothing new changes nothing
    published = spark.read.parquet(run())

    whole = read_with_file_order(spark, str(exports))
    rec = Reconciliation(territory, orders, conform_payments(whole.drop("part")))
    alerts = sj.read_alerts(spark, home + "/alerts", str(exports))
    assert counter(alerts, sj.ALERT_COLUMNS) == counter(unmatched_payment_anomalies(rec), sj.ALERT_COLUMNS)
    assert counter(published, REPORT_COLUMNS) == counter(rec.report, REPORT_COLUMNS)
    assert published.select("title").distinct().count() == 1


def test_a_repeated_batch_counts_once(spark, tmp_path):
    home, folder = str(tmp_path / "home"), str(SOURCE)
    source, territory = str(SOURCE / "pg_payments.parquet"), jobs.territory(spark, folder)
    args = (spark, source, jobs.orders(spark, folder), territory, home)
    want = counter(spark.read.parquet(sj.stream_report(*args)), REPORT_COLUMNS)
    # without its commit, Spark takes the batch for one that was stopped half-way and runs it again
    for commit in (tmp_path / "home/checkpoint/commits").glob("*0*"):
        commit.unlink()
    assert counter(spark.read.parquet(sj.stream_report(*args)), REPORT_COLUMNS) == want
    assert len(list((tmp_path / "home/sums").glob("batch=*"))) == 1


def test_a_batch_does_not_shuffle_the_orders(spark, tmp_path):
    orders, payments = jobs.orders(spark, str(SOURCE)), jobs.payments(spark, str(SOURCE))
    lookup = sj.stored_lookup(orders, str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sj.att.match_payments(payments, lookup)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1


def test_hourly_and_order_streams_match_batch(spark, tmp_path):
    territory, orders = jobs.territory(spark, str(SOURCE)), jobs.orders(spark, str(SOURCE))
    home = str(tmp_path / "home")
    hourly = spark.read.parquet(sj.stream_hourly_pg5(
        spark, str(SOURCE / "pg_payments.parquet"), orders, territory, home + "/hourly", max_files_per_trigger=1))
    rec = jobs.reconciliation(spark, str(SOURCE))
    credited = rec.attributed_payments.where(F.col("head").isNotNull() & F.col("asmname").isNotNull())
    want = credited.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start"),
                            "head", F.col("asmname").alias("asm")).agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("ftd_pg5"),
        F.count_distinct("retailer").alias("outlets_pg5"), F.count(F.lit(1)).alias("rows"))
    cols = ["window_start", "head", "asm", "ftd_pg5", "outlets_pg5", "rows"]
    assert counter(hourly, cols) == counter(want, cols)

    pg2 = spark.read.parquet(sj.stream_pg2_by_asm(spark, str(SOURCE / "pg_orders.parquet"), territory, home + "/pg2"))
    cols = ["head", "asm", "ftd_pg2", "outlets_pg2"]
    assert counter(pg2, cols) == counter(rec.channel_pg2, cols)


def test_the_last_row_in_file_order_is_an_orders_state(spark, tmp_path):
    exports, home = tmp_path / "orders", str(tmp_path / "home")
    header = "RequestNo long, code string, Retailer string, Status string, PGType string, Amount string, AddedDate string"

    def export(name, *rows):
        spark.createDataFrame([(*r, "PG-2", "1", None) for r in rows], header).coalesce(1).write.parquet(str(exports / name))
        sj.stream_current_orders(spark, str(exports), home)

    export("day=2", (1, "A", "R1", "created"), (1, None, "R1", "captured"), (2, "B", "R2", "created"))
    # this file comes later but sorts first: it adds versions and new orders, and changes no state
    export("day=1", (1, "Z", "R9", "failed"), (3, "C", None, "created"))
    export("day=3", (2, "B", None, "captured"), (2, "B", None, "captured"))
    sj.stream_current_orders(spark, str(exports), home)
    found = sj.current_orders(spark, home).select("request_no", "code", "retailer", "status", "versions")
    assert sorted(map(tuple, found.collect())) == [
        ("1", None, "R1", "captured", 3), ("2", "B", None, "captured", 3), ("3", "C", None, "created", 1),
    ]
