import datetime as dt

import pytest

from payrecon.plans import jobs
from payrecon.plans import batches as bat
from payrecon.sources import ORDER_SHEET, PAYMENT_SHEET, WorkbookHeaderError, conform_territory, decode_workbook
from payrecon.sources.workbook import scan_order_workbooks, scan_payment_workbooks
from tests.xlsx_builder import Num, build_xlsx

# All codes, ids and amounts below are made up for the tests.
ORDER_ROWS = {
    1: ["RequestNo", "CODE", "Retailer", "STATUS", "pgtype", "amount", "AddedDate"],
    2: [Num("4000000000005"), "DB1", "RT1", "captured", "PG-2", Num("100.5"), "2026-10-06 01:00:00"],
    3: [Num("4.000000000006E12"), "DB1", "RT1 ", "Captured", "PG-2", "1,200.00", None],
    5: [Num("4000000000007.0"), None, "RT2", "captured", "PG-5", "NA", "N/A"],
    6: [None, None, None, None, None, None, None],
    7: ["4000000000008", "DB2", "rt3", "captured", "PG-2", Num("-3"), "#N/A"],
}

PAYMENT_ROWS = {
    1: ["Status", "Order Id", "Payment Id", "Total Amount", "PGType", "Created At"],
    2: ["Accepted", "4000000000007", "pay_a", Num("30"), "PG-5", "2026-10-06 02:00:00"],
    3: ["accepted", "4000000000005", "pay_b", Num("4.25"), "PG-5", "2026-10-06 03:00:00"],
    4: ["Accepted", "4000000000005.0", "pay_c", Num("1"), "PG-5", "2026-10-06 04:00:00"],
    5: ["Accepted", "999", "pay_d", Num("2"), "PG-5", "2026-10-06 05:00:00"],
}


@pytest.mark.parametrize("shared", [True, False])
def test_decode_orders(shared):
    recs = list(decode_workbook("/x/orders_b1.xlsx", build_xlsx(ORDER_ROWS, shared), ORDER_SHEET))
    assert recs == [
        ("/x/orders_b1.xlsx", 2, "4000000000005", "DB1", "RT1", "captured", "PG-2", "100.5", "2026-10-06 01:00:00"),
        ("/x/orders_b1.xlsx", 3, "4000000000006", "DB1", "RT1 ", "Captured", "PG-2", "1,200.00", None),
        ("/x/orders_b1.xlsx", 5, "4000000000007", None, "RT2", "captured", "PG-5", None, None),
        ("/x/orders_b1.xlsx", 7, "4000000000008", "DB2", "rt3", "captured", "PG-2", "-3", None),
    ]


def test_decode_payments_by_name_in_any_position():
    recs = list(decode_workbook("/x/payments_b1.xlsx", build_xlsx(PAYMENT_ROWS), PAYMENT_SHEET))
    assert recs[0] == ("/x/payments_b1.xlsx", 2, "pay_a", "4000000000007", "Accepted", "30", "PG-5", "2026-10-06 02:00:00")
    assert [r[3] for r in recs] == ["4000000000007", "4000000000005", "4000000000005.0", "999"]


def test_missing_header_names_file():
    rows = {1: ["RequestNo", "code", "Retailer", "Status"], 2: [Num("1"), "a", "b", "c"]}
    with pytest.raises(WorkbookHeaderError) as err:
        list(decode_workbook("/x/orders_bad.xlsx", build_xlsx(rows), ORDER_SHEET))
    assert "/x/orders_bad.xlsx" in str(err.value) and "PGType" in str(err.value) and "Amount" in str(err.value)


def _files(spark, files):
    return spark.createDataFrame(
        [(p, dt.datetime(2026, 10, 7), len(c), c) for p, c in files.items()],
        "path string, modificationTime timestamp, length bigint, content binary",
    )


def test_scan_in_spark(spark):
    files = {
        "/landing/exports/2026-10-06/orders_b00.xlsx": build_xlsx(ORDER_ROWS),
        "/landing/exports/2026-10-07/orders_b00.xlsx": build_xlsx({1: ORDER_ROWS[1][:6], 2: ORDER_ROWS[2][:6]}),
        "/landing/exports/2026-10-06/payments_b00.xlsx": build_xlsx(PAYMENT_ROWS),
    }
    orders = scan_order_workbooks(_files(spark, files)).collect()
    assert len(orders) == 5
    assert {r["source_file"] for r in orders} == {p for p in files if "orders_" in p}
    no_date = [r for r in orders if "10-07" in r["source_file"]]
    assert no_date[0]["added_date"] is None and no_date[0]["sheet_row"] == 2
    payments = scan_payment_workbooks(_files(spark, files)).collect()
    assert sorted(r["payment_id"] for r in payments) == ["pay_a", "pay_b", "pay_c", "pay_d"]


def test_scan_fails_naming_file(spark):
    files = {"/landing/exports/2026-10-06/orders_bad.xlsx": build_xlsx({1: ["RequestNo"], 2: [Num("1")]})}
    with pytest.raises(Exception) as err:
        scan_order_workbooks(_files(spark, files)).collect()
    assert "orders_bad.xlsx" in str(err.value)


def _decoded(spark, files, layout=bat.EXPORTS):
    records = bat.sheet_records(_files(spark, files), layout, 2).cache()
    return records, bat.batch_files(records, layout)


def test_batch_reports_are_independent(spark, frame):
    territory = conform_territory(frame("code,head,asmname,parentcode\nDB1,North,A1,P\nDB2,North,A2,P\n", with_row_order=False))
    order_rows = dict(ORDER_ROWS)
    order_rows[1] = ["RequestNo", "code", "Retailer", "STATUS", "pgtype", "amount", "AddedDate"]
    files = {
        "/landing/exports/2026-10-06/orders_b00.xlsx": build_xlsx(order_rows),
        "/landing/exports/2026-10-06/payments_b00.xlsx": build_xlsx(PAYMENT_ROWS),
        # the second batch pays for an order of the first batch: it must not match
        "/landing/exports/2026-10-07/orders_b01.xlsx": build_xlsx({1: order_rows[1], 2: ORDER_ROWS[7]}),
        "/landing/exports/2026-10-07/payments_b01.xlsx": build_xlsx(
            {1: ["Order Id", "Status", "Total Amount"], 2: ["4000000000005", "Accepted", Num("50")]}
        ),
    }
    out = bat.batch_reconciliation(*_decoded(spark, files), territory).report
    got = {(r["batch"], r["line_no"]): (r["row_kind"], r["head"], r["asm"], str(r["ftd_pg2"]), r["outlets_pg2"],
                                        str(r["ftd_pg5"]), r["outlets_pg5"], str(r["total_pg"]), r["total_outlets"])
           for r in out.collect()}
    b0, b1 = "2026-10-06/b00.xlsx", "2026-10-07/b01.xlsx"
    # batch 0: orders 05 (100.50) and 06 (unreadable amount, 0) credit A1 with RT1 and 'RT1 ';
    # payment pay_b (4.25) matches order 05; pay_a matches an order without code; pay_c and pay_d match nothing
    assert got[(b0, 1)] == ("detail", "North", "A1", "100.50", 2, "4.25", 1, "104.75", 2)
    # A2 nets -3.00 and has no payments, so it is suppressed
    assert got[(b0, 2)] == ("subtotal", "North Total", "", "100.50", 2, "4.25", 1, "104.75", 2)
    # unmatched: pay_a (order without a mapped code) 30, pay_c and pay_d (no order) 1 + 2
    assert got[(b0, 3)] == ("grand_total", "Grand Total", "", "100.50", 2, "37.25", 1, "137.75", 2)
    assert len([k for k in got if k[0] == b0]) == 3
    # batch 1 has only a negative order and an unmatched payment: an empty report
    assert [k for k in got if k[0] == b1] == []


def test_a_faulty_workbook_fails_only_its_own_batch(spark, tmp_path):
    header = ["RequestNo", "code", "Retailer", "Status", "PGType", "Amount"]
    files = {
        "/landing/exports/2026-10-06/orders_b00.xlsx": build_xlsx({1: header, 2: ORDER_ROWS[2][:6]}),
        "/landing/exports/2026-10-06/payments_b00.xlsx": build_xlsx(PAYMENT_ROWS),
        "/landing/exports/2026-10-06/orders_b01.xlsx": build_xlsx({1: header, 2: ORDER_ROWS[2][:6]}),
        "/landing/exports/2026-10-06/payments_b01.xlsx": build_xlsx({1: ["Order Id", "Status"], 2: ["1", "Accepted"]}),
    }
    files["/landing/exports/2026-10-06/orders_b02.xlsx"] = build_xlsx({1: ["RequestNo", "CODE", *header[2:]]})
    files["/landing/exports/2026-10-06/orders_b03.xlsx"] = b"no workbook at all"
    _, batches = _decoded(spark, files)
    assert {r.batch: r.missing for r in bat.rejected_batches(batches).collect()} == {
        "2026-10-06/b01.xlsx": ["payments_b01.xlsx: Total Amount"], "2026-10-06/b02.xlsx": ["orders_b02.xlsx: code"],
        "2026-10-06/b03.xlsx": ["orders_b03.xlsx"],
    }
    reports = {}
    for code in ("DB1", "unused"):
        folder = str(tmp_path / code)
        _files(spark, files).write.parquet(f"{folder}/export_workbooks.parquet")
        spark.createDataFrame([(code, "North", "A1", "P")], "code string, head string, asmname string, parentcode string") \
            .write.parquet(f"{folder}/asm_territory.parquet")
        reports[code] = jobs.batch_reports_from_workbooks(spark, folder)
    assert {r["batch"] for r in reports["DB1"].collect()} == {"2026-10-06/b00.xlsx"}
    # nothing maps: an empty report with all of its columns
    assert reports["unused"].count() == 0 and reports["unused"].columns == reports["DB1"].columns


def test_payment_headers_are_exact_and_three_are_required():
    rows = {1: ["STATUS", "Order Id", "Status", "Total Amount", "pgtype"], 2: ["x", "4000000000005", "Accepted", Num("3"), "PG-2"]}
    recs = list(decode_workbook("/x/payments_b2.xlsx", build_xlsx(rows), PAYMENT_SHEET))
    assert recs == [("/x/payments_b2.xlsx", 2, None, "4000000000005", "Accepted", "3", None, None)]
    with pytest.raises(WorkbookHeaderError, match="payments_b2.xlsx.*Order Id, Total Amount"):
        list(decode_workbook("/x/payments_b2.xlsx", build_xlsx({1: ["ORDER ID", "Status"]}), PAYMENT_SHEET))


def test_order_headers_take_the_first_match_from_the_left():
    rows = {1: ["RequestNo", "code", "Retailer", "STATUS", "Status", "PGType", "Amount"],
            2: [Num("1"), "c", "r", "first", "second", "PG-2", Num("1")]}
    recs = list(decode_workbook("/x/orders_b3.xlsx", build_xlsx(rows), ORDER_SHEET))
    assert recs[0][5] == "first"


def test_scan_reads_a_folder_of_files(spark, tmp_path):
    folder = tmp_path / "exports" / "2026-10-06"
    folder.mkdir(parents=True)
    (folder / "orders_b00.xlsx").write_bytes(build_xlsx(ORDER_ROWS))
    (folder / "payments_b00.xlsx").write_bytes(build_xlsx(PAYMENT_ROWS))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(str(tmp_path / "exports" / "*"))
    orders = scan_order_workbooks(files).collect()
    assert len(orders) == 4 and all(r["source_file"].endswith("orders_b00.xlsx") for r in orders)
    assert len(scan_payment_workbooks(files).collect()) == 4
