import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrecon.functions import amount_is_valid, date_label, lenient_amount, lenient_timestamp

AMOUNTS = [
    ("500", "500.00", True),
    ("-40.00", "-40.00", True),
    ("12.345", "12.35", True),
    ("12.344", "12.34", True),
    ("-0.005", "-0.01", True),
    ("+7", "7.00", True),
    ("  8.5 ", "8.50", True),
    ("5.", "5.00", True),
    (".5", "0.50", True),
    ("0007.10", "7.10", True),
    ("9999999999999999.99", "9999999999999999.99", True),
    ("99999999999999999", "0.00", False),
    ("9999999999999999.995", "0.00", False),
    ("1,250.00", "0.00", False),
    ("abc", "0.00", False),
    ("N/A", "0.00", False),
    ("-", "0.00", False),
    ("NaN", "0.00", False),
    ("inf", "0.00", False),
    ("1.2.3", "0.00", False),
    ("1e3", "0.00", False),
    ("", "0.00", False),
    ("   ", "0.00", False),
    ("5\n", "0.00", False),
    ("\t5", "0.00", False),
    (None, "0.00", False),
]


def test_lenient_amount(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "raw string")
    got = df.select("raw", lenient_amount("raw").alias("amount"), amount_is_valid("raw").alias("valid")).collect()
    assert [(r["raw"], str(r["amount"]), r["valid"]) for r in got] == AMOUNTS
    assert dict(df.select(lenient_amount("raw").alias("a")).dtypes)["a"] == "decimal(18,2)"


DATES = [
    ("2026-10-01 00:02:02", dt.datetime(2026, 10, 1, 0, 2, 2)),
    ("2026-10-01T23:59:59", dt.datetime(2026, 10, 1, 23, 59, 59)),
    ("2026-10-01", dt.datetime(2026, 10, 1)),
    ("05/03/2026 10:07", dt.datetime(2026, 3, 5, 10, 7)),
    ("29/02/2024 10:00", dt.datetime(2024, 2, 29, 10, 0)),
    ("31/02/2026 10:00", None),
    ("29/02/2026 10:00", None),
    ("0000-00-00 00:00:00", None),
    ("0000-01-01", None),
    ("2026-13-01", None),
    ("2026-10-01 24:00:00", None),
    ("2026-10-01 23:60:00", None),
    ("2026-10-01 23:59:60", None),
    ("2026-1-01", None),
    ("2026-10-01 1:00:00", None),
    ("2026-10-01 10:00", None),
    ("5/3/2026 10:07", None),
    ("05/03/2026", None),
    (" 2026-10-01", None),
    ("2026-10-01 ", None),
    ("not a date", None),
    ("", None),
    (None, None),
]


def test_lenient_timestamp(spark):
    df = spark.createDataFrame([(d,) for d, _ in DATES], "raw string")
    out = df.select("raw", lenient_timestamp("raw").alias("ts"))
    assert dict(out.dtypes)["ts"] == "timestamp_ntz"
    assert [(r["raw"], r["ts"]) for r in out.collect()] == DATES


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        # a wall-clock time that does not exist in New York (spring forward)
        df = spark.createDataFrame([("2026-03-08 02:30:00",)], "raw string")
        assert df.select(lenient_timestamp("raw")).first()[0] == dt.datetime(2026, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_date_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),), (dt.date(2026, 12, 31),)], "d date")
    assert [r[0] for r in df.select(date_label("d")).collect()] == ["05 MAR 2024", "31 DEC 2026"]
    ts = spark.createDataFrame([("2026-10-01 00:02:02",)], "raw string").select(lenient_timestamp("raw").alias("t"))
    assert ts.select(date_label("t")).first()[0] == "01 OCT 2026"


def test_amount_sum_type(spark):
    df = spark.createDataFrame([("1.10",), ("2.20",)], "raw string").select(lenient_amount("raw").alias("a"))
    total = df.agg(F.sum("a").alias("s"))
    assert total.dtypes == [("s", "decimal(28,2)")]
    assert total.first()["s"] == Decimal("3.30")
