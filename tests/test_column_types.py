"""Inputs whose columns hold numbers, or lost what the reader knew about them."""

from decimal import Decimal

from pyspark.sql import functions as F

from payrecon.functions.money import amount_or_null
from payrecon.operators.attribution import accepted_payments
from payrecon.plans import jobs
from payrecon.sources import conform_payments
from payrecon.sources.schema import check_headers
from tests.conftest import data_root

SOURCE = str(data_root() / "sf0.001")


def test_large_numeric_amounts_are_kept(spark):
    rows = [(12_500_000.0,), (0.005,), (1e30,), (float("nan"),), (float("inf"),), (None,)]
    frame = spark.createDataFrame(rows, "x double").select(amount_or_null("x"))
    assert [r[0] for r in frame.collect()] == [Decimal("12500000.00"), Decimal("0.01"), None, None, None, None]
    text = spark.createDataFrame([("1.25E7",), (" 7.5 ",)], "x string").select(amount_or_null("x"))
    assert [r[0] for r in text.collect()] == [None, Decimal("7.50")]


def test_gateway_filter_survives_expressions_and_plain_frames(spark):
    raw = jobs.raw_payments(spark, SOURCE)
    payments = conform_payments(raw)
    want = accepted_payments(payments).count()
    assert 0 < want < accepted_payments(payments, filter_gateway=False).count()
    assert accepted_payments(payments.withColumn("pg_type", F.trim("pg_type"))).count() == want
    plain = spark.createDataFrame([("accepted", "PG-5"), ("accepted", "PG-2")], "status string, pg_type string")
    assert accepted_payments(plain).count() == 1
    without = conform_payments(raw.drop("PGType"))
    assert accepted_payments(without).count() == accepted_payments(payments, filter_gateway=False).count()


def test_missing_columns_are_named_with_their_table():
    try:
        check_headers(["code"], ["RequestNo"], [])
        raise AssertionError("nothing was missing")
    except ValueError as error:
        tables = dict(part.split(": missing required column(s): ") for part in str(error).split("; "))
    assert set(tables) == {"asm_territory", "pg_orders", "pg_payments"}
    assert "Status" in tables["pg_orders"] and "head" in tables["asm_territory"]
