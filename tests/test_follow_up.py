"""Follow-up lists on small tables whose results are worked out by hand."""

from decimal import Decimal

import pytest

from payrecon import Reconciliation
from payrecon.plans import follow_up as act
from payrecon.sources import conform_orders, conform_payments, conform_territory

TERRITORY = """
code,head,asmname,parentcode
001,North,Ann,
DB7,North,Ben,
DB8,South,Cid,
"""
ORDERS = """
RequestNo,code,Retailer,Status,PGType,Amount,AddedDate
11,001,R1,captured,PG-2,100,2026-10-05 10:00:00
11,001,R1,captured,PG-2,100,2026-10-05 10:00:00
12,1,R1,captured,PG-2,30,2026-10-06
13,db7,R2,captured,PG-2,5,2026-11-07
14,XX,R1,captured,PG-2,7,2026-11-08
21,DB7,R2,captured,PG-5,50,2026-10-09 09:00:00
21,DB7,R2,captured,PG-5,50,2026-10-09 09:00:00
21,DB7,R2,captured,PG-5,20,2026-10-09 09:00:00
22,DB7,R2,captured,PG-5,40,2026-10-10 09:00:00
23,DB8,R3,created,PG-5,60,2026-10-11 09:00:00
24,DB8,R3,REFUNDED,PG-5,60,2026-10-11 09:00:00
25,DB8,R1,captured,PG-2,1,2026-12-31 09:00:00
26,DB8,R1,captured,PG-2,1,2026-11-30 09:00:00
"""
PAYMENTS = """
PaymentId,OrderId,Status,TotalAmount,PGType,CreatedAt
p1,21,Accepted,35,PG-5,2026-10-09 10:00:00
p1,21,Accepted,35,PG-5,2026-10-09 10:00:00
p2,21,Accepted,35,PG-5,2026-10-09 11:00:00
p3,23,Accepted,60,PG-5,2026-10-11 10:00:00
p4,24,Accepted,60,PG-5,2026-10-11 10:00:00
p5,024.0,Accepted,9,PG-5,2026-10-12 10:00:00
p6,TEST-1,Accepted,40,PG-5,2026-10-11 09:00:00
p7,,Accepted,40,PG-5,2026-10-11 09:00:01
p8,,Accepted,2,PG-5,2026-10-11 09:00:01
"""


@pytest.fixture(scope="module")
def tables(frame):
    return frame(TERRITORY, with_row_order=False), frame(ORDERS), frame(PAYMENTS)


@pytest.fixture(scope="module")
def rec(tables):
    territory, orders, payments = tables
    return Reconciliation(conform_territory(territory), conform_orders(orders), conform_payments(payments))


def rows(df, *columns):
    return sorted((tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()), key=str)


def test_both_sides_of_the_gateway(tables):
    _, orders, payments = tables
    found = act.order_payment_reconciliation(orders.drop("row_order"), payments.drop("row_order"))
    assert rows(found, *found.columns) == sorted([
        ("21", "agrees", 2, 70, 2, 70),  # exact copies count once, on either side
        ("22", "not_paid", 1, 40, 0, 0),
        ("23", "not_captured", 0, 0, 1, 60),
        ("24", "not_captured", 0, 0, 1, 60),
        ("024.0", "unknown_order", 0, 0, 1, 9),
        ("TEST-1", "unknown_order", 0, 0, 1, 40),
        (None, "unknown_order", 0, 0, 2, 42),
    ], key=str)


def test_spellings_that_would_match(rec):
    assert rows(act.key_repairs(rec), "field", "found", "suggested", "rows", "amount") == [
        ("code", "1", "001", 1, 30), ("code", "db7", "DB7", 1, 5), ("order_id", "024.0", "24", 1, 9),
    ]


def test_every_candidate_of_a_key_is_suggested(rec, frame):
    twice = conform_territory(frame(TERRITORY + " 1 ,East,Eve,\n001,East,Eve,\n", with_row_order=False))
    found = act.key_repairs(Reconciliation(twice, rec.orders, rec.payments)).where("found = '1'")
    assert rows(found, "suggested", "rows", "amount") == [(" 1 ", 1, 30), ("001", 1, 30)]


def test_outlets_that_stop_trading(rec):
    # R1 leaves Ann after October but trades under Cid in November; R3 and R2 are gone.  December is the last month
    found = rows(act.retailer_churn(rec).selectExpr("month(month) m", "asm", "retailer", "amount", "moved"), "*")
    assert found == [(10, "Ann", "R1", 200, True), (10, "Ben", "R2", 315, False), (10, "Cid", "R3", 120, False)]


def test_a_month_is_judged_only_when_the_next_is_complete(rec):
    short = rec.orders.where("request_no <> '25' AND request_no <> '26'")
    assert act.retailer_churn(Reconciliation(rec.territory, short, rec.payments)).count() == 0


def test_refunded_orders_in_the_credit(rec):
    columns = ["asm", "refunded_pg2", "refunded_pg5", "refunded_orders", "total_pg"]
    assert rows(act.refunded_credit(rec), *columns) == [("Cid", 0, 60, 1, 122)]


def test_owners_by_where_outlets_trade(rec):
    columns = ["code", "rows", "amount", "outlets", "head", "asm", "support", "known"]
    assert rows(act.proposed_owners(rec), *columns) == [
        # R1 has two credited rows under Ann and two under Cid: the smaller head wins
        ("1", 1, 30, 1, "North", "Ann", 2, 4), ("XX", 1, 7, 1, "North", "Ann", 2, 4), ("db7", 1, 5, 1, "North", "Ben", 9, 9),
    ]


def test_orders_for_payments_without_one(rec):
    # p6 comes exactly 24 hours after order 22, p7 a second later
    columns = ["payment_id", "request_no", "amount", "delay_seconds", "only_choice"]
    assert rows(act.likely_orders(rec), *columns) == [("p6", "22", 40, 86400, True)]
