import datetime as dt

import pytest

from payrecon import Reconciliation
from payrecon.operators import report as rep
from payrecon.sources import (
    PAYMENT_SHEET_FIELDS,
    MissingColumnsError,
    conform_orders,
    conform_payments,
    conform_territory,
    input_schema_check,
)
from tests.fixtures_worked import EXPECTED_REPORT, ORDERS, PAYMENTS, TERRITORY
from tests.test_worked_example import rows


def rename_header(text, old, new):
    head, rest = text.strip("\n").split("\n", 1)
    return ",".join(new if h == old else h for h in head.split(",")) + "\n" + rest


def drop_columns(text, *names):
    lines = text.strip("\n").split("\n")
    keep = [i for i, h in enumerate(lines[0].split(",")) if h not in names]
    return "\n".join(",".join(c for i, c in enumerate(line.split(",")) if i in keep) for line in lines)


def report_of(frame, territory=TERRITORY, orders=ORDERS, payments=PAYMENTS, **kw):
    t = conform_territory(frame(territory, with_row_order=False))
    o = conform_orders(frame(orders))
    p = conform_payments(frame(payments), fields=PAYMENT_SHEET_FIELDS)
    return Reconciliation(t, o, p, **kw)


def test_missing_territory_columns_named_together(frame):
    with pytest.raises(MissingColumnsError) as err:
        conform_territory(frame(drop_columns(TERRITORY, "head", "parentcode"), with_row_order=False))
    assert err.value.missing == ["head", "parentcode"]
    assert "head" in str(err.value) and "parentcode" in str(err.value)


def test_request_number_header_is_exact(frame):
    with pytest.raises(MissingColumnsError) as err:
        conform_orders(frame(rename_header(ORDERS, "RequestNo", "requestno")))
    assert err.value.missing == ["RequestNo"]


def test_status_gateway_amount_any_case(frame):
    orders = rename_header(rename_header(rename_header(ORDERS, "Status", "STATUS"), "PGType", "pgtype"), "Amount", "AMOUNT")
    assert rows(report_of(frame, orders=orders).report) == EXPECTED_REPORT


def test_headers_differing_only_in_case(frame):
    # the first matching header from the left serves the column; the later one is ignored
    orders = ORDERS.strip("\n").split("\n")
    orders = [orders[0] + ",STATUS"] + [line + ",failed" for line in orders[1:]]
    assert rows(report_of(frame, orders="\n".join(orders)).report) == EXPECTED_REPORT


def test_orders_without_date_column_use_as_of(frame):
    rec = report_of(frame, orders=drop_columns(ORDERS, "AddedDate"))
    assert rows(rec.report) == EXPECTED_REPORT
    title = rec.report_title(as_of=dt.date(2026, 12, 31)).first()
    assert (title["report_date"], title["date_label"]) == (dt.date(2026, 12, 31), "31 DEC 2026")
    assert title["title"] == "ASM WISE PG BUSINESS WITH MERCHANT COUNT 31 DEC 2026"


def test_no_valid_date_falls_back(frame):
    orders = ORDERS.replace("2024-03-05 10:00:00", "").replace("2024-03-04 09:00:00", "").replace("2024-03-06 09:00:00", "")
    o = conform_orders(frame(orders))
    assert rep.report_date(o).first()["report_date"] is None
    assert rep.report_title(o, as_of="2026-12-31").first()["date_label"] == "31 DEC 2026"


def test_lowercase_payment_gateway_header_means_no_gateway_test(frame):
    rec = report_of(frame, payments=rename_header(PAYMENTS, "PGType", "pgtype"))
    grand = [r for r in rec.report.collect() if r["row_kind"] == "grand_total"][0]
    assert str(grand["ftd_pg5"]) == "359.00" and grand["outlets_pg5"] == 4


def test_refund_column_before_amount_is_ignored(frame):
    payments = PAYMENTS.strip("\n").split("\n")
    payments = ["Total Refund Amount," + payments[0]] + ["999.00," + line for line in payments[1:]]
    assert rows(report_of(frame, payments="\n".join(payments)).report) == EXPECTED_REPORT


def test_extra_lookup_named_columns_are_harmless(frame):
    payments = PAYMENTS.strip("\n").split("\n")
    payments = [payments[0] + ",code,Retailer"] + [line + ",C7,MX" for line in payments[1:]]
    orders = ORDERS.strip("\n").split("\n")
    orders = [orders[0] + ",head"] + [line + ",Nowhere" for line in orders[1:]]
    rec = report_of(frame, payments="\n".join(payments), orders="\n".join(orders))
    assert rows(rec.report) == EXPECTED_REPORT


def test_all_null_statuses_count_nothing(frame):
    payments = PAYMENTS.strip("\n").split("\n")
    blanked = [payments[0]] + [",".join(c if i != 1 else "" for i, c in enumerate(line.split(","))) for line in payments[1:]]
    rec = report_of(frame, payments="\n".join(blanked))
    grand = [r for r in rec.report.collect() if r["row_kind"] == "grand_total"][0]
    assert (str(grand["ftd_pg5"]), grand["outlets_pg5"], str(grand["total_pg"])) == ("0.00", 0, "375.50")


def test_head_named_total_is_a_detail(frame):
    territory = TERRITORY.replace("C3,South,ASM-C", "C3,Total Care,ASM-C")
    kinds = {(r["head"], r["row_kind"]) for r in report_of(frame, territory=territory).report.collect()}
    assert ("Total Care", "detail") in kinds and ("Total Care Total", "subtotal") in kinds


def test_input_schema_check_rows(spark):
    df = input_schema_check(
        spark,
        ["code", "head", "asmname", "parentcode"],
        ["RequestNo", "code", "Retailer", "STATUS", "pgtype", "Amount", "Remarks"],
        ["PaymentId", "OrderId", "Status", "TotalRefundAmount", "TotalAmount", "pgtype"],
    )
    got = {(r["table_name"], r["canonical"]): (r["required"], r["source_column"], r["ok"]) for r in df.collect()}
    assert len(got) == 15
    assert got[("pg_orders", "Status")] == (True, "STATUS", True)
    assert got[("pg_orders", "AddedDate")] == (False, None, True)
    assert got[("pg_payments", "TotalAmount")] == (True, "TotalAmount", True)
    assert got[("pg_payments", "PGType")] == (False, None, True)


def test_input_schema_check_fails_before_work(spark):
    with pytest.raises(MissingColumnsError) as err:
        input_schema_check(spark, ["code"], ["RequestNo", "code", "Retailer", "Status", "PGType", "Amount"],
                           ["OrderId", "Status", "TotalAmount"])
    assert err.value.missing == ["head", "asmname", "parentcode"]
    rows_ = input_schema_check(spark, ["code"], ["RequestNo"], ["OrderId"], fail=False).collect()
    assert {r["table_name"] for r in rows_ if not r["ok"]} == {"asm_territory", "pg_orders", "pg_payments"}


def test_loose_amount_header_only_when_asked(frame):
    payments = rename_header(PAYMENTS, "Total Amount", "Paid Total Amount (INR)")
    with pytest.raises(MissingColumnsError):
        conform_payments(frame(payments), fields=PAYMENT_SHEET_FIELDS)
    loose = conform_payments(frame(payments), fields=PAYMENT_SHEET_FIELDS, strict=False)
    strict = conform_payments(frame(PAYMENTS), fields=PAYMENT_SHEET_FIELDS)
    assert [r["total_amount"] for r in loose.collect()] == [r["total_amount"] for r in strict.collect()]
    # an exact header always wins over a looser match standing before it
    both = PAYMENTS.strip("\n").split("\n")
    both = ["Refund Total Amount," + both[0]] + ["1.00," + line for line in both[1:]]
    exact = conform_payments(frame("\n".join(both)), fields=PAYMENT_SHEET_FIELDS, strict=False)
    assert [r["total_amount"] for r in exact.collect()] == [r["total_amount"] for r in strict.collect()]
