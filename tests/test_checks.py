"""Quality checks, diagnostics and sketches on small built tables and on the worked example."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from payrecon.operators import quality as qual
from payrecon.plans import diagnostics as diag
from tests.test_worked_example import build


def test_late_rows_blockwise_equals_running_max(spark):
    base = dt.datetime(2026, 10, 1)
    minutes = [0, 10, 200, 30, 400, 399, 100, 500, 20, 20, 620, 559, 560, 700, 1]
    rows = [(i, f"p{i}", base + dt.timedelta(minutes=m, microseconds=7 * i)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "row_order bigint, payment_id string, created_at timestamp_ntz")
    want = []
    latest = None
    for i, pid, ts in rows:
        if latest is not None and ts < latest - dt.timedelta(hours=1):
            want.append((i, pid, ts, int((latest - ts).total_seconds() // 1)))
        latest = ts if latest is None else max(latest, ts)
    for block in (1, 2, 4, 1 << 20):
        got = sorted(tuple(r) for r in qual.late_rows(df, block_rows=block).collect())
        assert got == want


def test_repeated_keys_counts_variants(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (1, "b", None), (2, "a", "x"), (3, None, None), (3, None, None)],
        "k bigint, status string, note string",
    )
    got = {r["k"]: (r["rows"], r["variants"], r["values"]) for r in
           qual.repeated_keys(df, "k", exclude=(), count_values_of="status").collect()}
    assert got == {1: (3, 2, 2), 3: (2, 1, 1)}


def test_territory_conflicts(spark, frame):
    t = frame("code,head,asmname\nC1,N,A\nC1,N,A\nC2,N,A\nC2,S,B\n,N,A\n,N,A\nC3,N,A\n", with_row_order=False)
    got = {r["code"]: (r["rows"], r["pairs"], r["conflicting"]) for r in qual.territory_code_conflicts(t).collect()}
    assert got == {"C1": (2, 1, False), "C2": (2, 2, True), None: (2, 1, False)}


def test_anomaly_reasons_and_leakage(frame):
    rec = build(frame)
    reasons = sorted((r["order_id"], r["reason"], str(r["amount"])) for r in diag.unmatched_payment_anomalies(rec).collect())
    assert reasons == [("R08", "code_not_mapped", "8.00"), ("R11", "no_head", "9.00"), ("R99", "no_order", "7.00")]
    leak = {r["category"]: (r["rows"], str(r["amount"])) for r in diag.money_leakage(rec).collect()}
    assert len(leak) == 11
    assert leak["pg5_no_order"] == (1, "7.00") and leak["pg5_code_not_mapped"] == (1, "8.00")
    assert leak["pg5_no_head"] == (1, "9.00")
    assert leak["pg2_suppressed"] == (1, "-40.00")
    assert leak["pg2_no_asm"] == (1, "60.00") and leak["pg5_no_asm"] == (1, "13.00")
    assert leak["pg2_code_not_mapped"] == (1, "70.00")
    assert leak["pg2_no_head"] == (0, "0.00")
    vanished = sorted((r["channel"], str(r["amount"])) for r in diag.vanished_rows(rec).collect())
    assert vanished == [("PG-2", "60.00"), ("PG-5", "13.00")]
    unmapped = sorted((r["request_no"], r["reason"]) for r in diag.unmapped_orders(rec).collect())
    assert unmapped == [("R08", "code_not_mapped"), ("R12", "no_asm")]


def test_overlap_multi_asm_and_distinct_heads(frame):
    rec = build(frame)
    overlap = {(r["head"], r["asm"]): (r["both"], r["pg2_only"], r["pg5_only"])
               for r in diag.retailer_channel_overlap(rec).collect()}
    assert overlap == {("North", "ASM-A"): (1, 1, 1), ("North", "ASM-B"): (0, 1, 0), ("South", "ASM-C"): (0, 0, 1)}
    multi = {r["retailer"]: (r["asms"], r["heads"]) for r in diag.multi_asm_retailers(rec).collect()}
    assert multi == {"M1": (2, 1)}
    heads = {r["head"]: (r["summed_outlets"], r["distinct_outlets"]) for r in diag.head_distinct_outlets(rec).collect()}
    assert heads == {"North": (4, 3), "South": (1, 1)}
    assert {(r["head"], r["asm"]) for r in diag.idle_asms(rec).collect()} == {("West", "ASM-F")}
    assert [(r["asm"], str(r["ftd_pg2"])) for r in diag.suppressed(rec).collect()] == [("ASM-D", "-40.00")]


def test_double_channel_and_fanout(frame):
    rec = build(frame)
    double = sorted((r["request_no"], r["payments"], str(r["payment_amount"]))
                    for r in diag.double_channel_orders(rec).collect())
    # captured order-channel orders with accepted payments, mapped or not
    assert double == [("R01", 1, "10.00"), ("R08", 1, "8.00"), ("R12", 1, "13.00")]
    assert diag.payment_fanout(rec).count() == 0
    check = diag.balance_check(rec).first()
    assert check["balanced"] and check["unmatched"] == Decimal("24.00")


def test_fanout_counts_multiplied_rows(frame):
    # order R09 exported twice and code C3 listed twice: one payment becomes four rows
    from tests.fixtures_worked import ORDERS, TERRITORY

    rec = build(frame, territory=TERRITORY.strip("\n") + "\nC3,South,ASM-C,P2",
                orders=ORDERS.strip("\n") + "\nR09,C3,M5,,PG-5,300.00,,lookup only")
    got = [(r["payment_id"], r["order_rows"], r["attributed_rows"], str(r["extra_amount"]))
           for r in diag.payment_fanout(rec).collect()]
    assert got == [(None, 2, 4, "900.00")]
