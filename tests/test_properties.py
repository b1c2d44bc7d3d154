"""Generated inputs with nulls, repeated keys and junk, checked against a brute-force report."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrecon import Reconciliation
from payrecon.functions.money import AMOUNT_TYPE
from tests import brute_force

CODES = st.sampled_from(["C1", "C2", "C3", "c1", "C1 ", None])
HEADS = st.sampled_from(["North", "South", "North ", "Total Zone", None])
ASMS = st.sampled_from(["A", "B", "a", "Ä", None])
RETAILERS = st.sampled_from(["R1", "R2", "r1", "R1 ", None])
AMOUNTS = st.sampled_from([Decimal("10.00"), Decimal("-5.50"), Decimal("0.00"), Decimal("3.33"), Decimal("-20.00")])
ORDER_STATUS = st.sampled_from(["captured", "CAPTURED", " captured", "failed", None])
PAYMENT_STATUS = st.sampled_from(["Accepted", "accepted ", "Rejected", None])
GATEWAYS = st.sampled_from(["PG-2", "PG-5", "pg-2", "PG-2 ", None])
REQUEST_NOS = st.sampled_from(["1", "2", "3", "4"])

territory_rows = st.lists(st.fixed_dictionaries({"code": CODES, "head": HEADS, "asmname": ASMS}), max_size=6)
order_rows = st.lists(st.fixed_dictionaries({
    "request_no": REQUEST_NOS, "code": CODES, "retailer": RETAILERS, "status": ORDER_STATUS,
    "pg_type": GATEWAYS, "amount": AMOUNTS}), max_size=8)
payment_rows = st.lists(st.fixed_dictionaries({
    "order_id": st.one_of(REQUEST_NOS, st.just(None), st.just("9")), "status": PAYMENT_STATUS,
    "pg_type": GATEWAYS, "total_amount": AMOUNTS}), max_size=8)


def frames(spark, territory, orders, payments):
    t = spark.createDataFrame([(r["code"], r["head"], r["asmname"], "P") for r in territory],
                              "code string, head string, asmname string, parentcode string")
    o = spark.createDataFrame(
        [(i, r["request_no"], r["code"], r["retailer"], r["status"], r["pg_type"], r["amount"], None)
         for i, r in enumerate(orders)],
        "row_order bigint, request_no string, code string, retailer string, status string, pg_type string, "
        "amount decimal(18,2), added_date timestamp_ntz",
    )
    p = spark.createDataFrame(
        [(i, f"pay{i}", r["order_id"], r["status"], r["pg_type"], r["total_amount"], None) for i, r in enumerate(payments)],
        "row_order bigint, payment_id string, order_id string, status string, pg_type string, "
        "total_amount decimal(18,2), created_at timestamp_ntz",
    )
    return t, o, p


def as_tuples(df):
    return [tuple(r) for r in df.orderBy("line_no").collect()]


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(territory=territory_rows, orders=order_rows, payments=payment_rows, null_keys_match=st.booleans())
def test_report_matches_brute_force(spark, territory, orders, payments, null_keys_match):
    t, o, p = frames(spark, territory, orders, payments)
    rec = Reconciliation(t, o, p, null_keys_match=null_keys_match, filter_payment_gateway=True)
    want, unmatched = brute_force.report(territory, orders, payments, null_keys_match)
    got = as_tuples(rec.report)
    assert got == want
    assert rec.unmatched.first()["amount"] == unmatched
    # the same answer whatever the partitioning of the inputs, and with the salted lookup
    shuffled = Reconciliation(t.repartition(3), o.repartition(5, "code"), p.repartition(2),
                              null_keys_match=null_keys_match, filter_payment_gateway=True,
                              broadcast_territory=False)
    assert as_tuples(shuffled.report) == want


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(territory=territory_rows, orders=order_rows, payments=payment_rows)
def test_report_laws(spark, territory, orders, payments):
    t, o, p = frames(spark, territory, orders, payments)
    rec = Reconciliation(t, o, p, filter_payment_gateway=True)
    for r in rec.channel_comparison.collect():
        assert max(r["outlets_pg2"], r["outlets_pg5"]) <= r["total_outlets"] <= r["outlets_pg2"] + r["outlets_pg5"]
        assert r["total_pg"] == r["ftd_pg2"] + r["ftd_pg5"]
    rows = rec.report.collect()
    if rows:
        subs = [r for r in rows if r["row_kind"] == "subtotal"]
        grand = [r for r in rows if r["row_kind"] == "grand_total"][0]
        unmatched = rec.unmatched.first()["amount"]
        assert grand["ftd_pg5"] == sum(r["ftd_pg5"] for r in subs) + unmatched
        assert grand["total_pg"] == sum(r["total_pg"] for r in subs) + unmatched
        assert grand["total_outlets"] == sum(r["total_outlets"] for r in subs)
        assert [r["line_no"] for r in rows] == sorted(r["line_no"] for r in rows)
    else:
        assert rec.grand_total.count() == 0


def test_amount_type_of_generated_frames(spark):
    t, o, p = frames(spark, [], [], [])
    assert dict(o.dtypes)["amount"] == "decimal(18,2)" and AMOUNT_TYPE.simpleString() == "decimal(18,2)"
    assert Reconciliation(t, o, p, filter_payment_gateway=True).report.count() == 0
    assert o.select(F.lit(1)).count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(territory=territory_rows, orders_a=order_rows, orders_b=order_rows, payments_a=payment_rows,
       payments_b=payment_rows)
def test_scoped_report_equals_separate_reports(spark, territory, orders_a, orders_b, payments_a, payments_b):
    # two independent batches run side by side give each batch's own report
    t, oa, pa = frames(spark, territory, orders_a, payments_a)
    _, ob, pb = frames(spark, territory, orders_b, payments_b)
    o = oa.withColumn("batch", F.lit("a")).unionByName(ob.withColumn("batch", F.lit("b")))
    p = pa.withColumn("batch", F.lit("a")).unionByName(pb.withColumn("batch", F.lit("b")))
    scoped = Reconciliation(t, o, p, scope=("batch",), filter_payment_gateway=True).report
    for name, oo, pp in (("a", oa, pa), ("b", ob, pb)):
        alone = as_tuples(Reconciliation(t, oo, pp, filter_payment_gateway=True).report)
        got = [tuple(r)[1:] for r in scoped.where(F.col("batch") == name).orderBy("line_no").collect()]
        assert got == alone
