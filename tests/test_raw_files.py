"""Reports from folders of raw spreadsheets, worked out by hand."""

from decimal import Decimal

import pytest

from payrecon.plans import batches as bat
from payrecon.plans import jobs
from payrecon.sources import ORDER_SHEET, decode_workbook
from payrecon.streaming import jobs as streaming
from tests.xlsx_builder import Num, Styled, build_xlsx

MAP = ["code", "head", "asmname", "parentcode"]
ORDERS = ["RequestNo", "code", "Retailer", "STATUS", "pgtype", "Amount", "AddedDate"]
PAYMENTS = ["Order Id", "Status", "Total Amount"]


def folder(name, territory, orders, payments, headers=PAYMENTS):
    files = {"territory": [MAP, *territory], "orders": [ORDERS, *orders], "payments": [headers, *payments]}
    return {f"/in/{name}/{kind}.xlsx": build_xlsx({i + 1: row for i, row in enumerate(rows)}, formats=[0, 22])
            for kind, rows in files.items()}


FIRST = folder("a", [["C1", "North", "Ann"], [None, "North", "Nil"]],
               [[Num("1.0"), "C1", "R1", "Captured", "PG-2", Num("10"), Styled("46300.5", 1)],
                [Num("2"), "C1", "R2", "created", "PG-5", Num("7")]],
               [["2", "ACCEPTED", Num("7")], ["3", "Accepted", Num("5")], ["99", "Accepted", Num("2")]])
# here payments have gateway labels, and the code belongs to someone else
SECOND = folder("b", [["C1", "South", "Ben"]], [[Num("3"), "C1", "R1", "created", "PG-5", Num("5")]],
                [["3", "Accepted", Num("1"), "PG-5"], ["3", "Accepted", Num("100"), "PG-2"], ["2", "Accepted", Num("4"), "PG-5"]],
                [*PAYMENTS, "PGType"])
UNREADABLE = folder("c", [["C1", "East", "Cid"]], [], []) | {"/in/c/orders.xlsx": b"PK but no workbook"}
LACKING = folder("d", [], [], [], ["Order Id", "status"])
EMPTY = folder("e", [["C9", "West", "Dan"]], [[Num("5"), "C1", "R1", "Captured", "PG-2", Num("10")]], [])
del LACKING["/in/d/territory.xlsx"]


def table(spark, files, path, mode="append"):
    rows = [(p, bytearray(c)) for p, c in files.items()]
    spark.createDataFrame(rows, "path string, content binary").write.mode(mode).parquet(f"{path}/batch_workbooks.parquet")


@pytest.fixture
def out(spark, tmp_path):
    spark.conf.set("payrecon.output.dir", str(tmp_path / "out"))
    yield tmp_path / "out"
    spark.conf.unset("payrecon.output.dir")


def lines(df, *columns):
    rows = df.select(*columns).collect()
    return sorted(tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in rows)


def printed(out, batch):
    file, = out.glob(f"payrecon/report_from_raw_files/*/reports/batch={batch}/*.txt")
    return file.read_text().splitlines()


def test_each_folder_gives_its_report_and_a_faulty_one_stops_no_other(spark, out, tmp_path):
    tables = str(tmp_path / "tables")
    table(spark, FIRST | SECOND | UNREADABLE | LACKING | EMPTY, tables)
    found = jobs.report_from_raw_files(spark, tables)
    assert lines(found.where("line_no > 0"), "batch", "line_no", "head", "asm", "ftd_pg2", "ftd_pg5", "total_outlets") == [
        # payments without an order meet the map's rows without a code
        ("a", 1, "North", "Ann", 10, 7, 2), ("a", 2, "North", "Nil", 0, 7, 0), ("a", 3, "North Total", "", 10, 14, 2),
        ("a", 4, "Grand Total", "", 10, 14, 2),
        ("b", 1, "South", "Ben", 0, 1, 1), ("b", 2, "South Total", "", 0, 1, 1), ("b", 3, "Grand Total", "", 0, 5, 1),
    ]
    rejected = found.where("line_no = 0").select("batch", "row_kind", "missing", "head", "title").collect()
    assert sorted(map(tuple, rejected)) == [
        ("c", "rejected", ["orders.xlsx"], None, None),
        ("d", "rejected", ["payments.xlsx: Status", "payments.xlsx: Total Amount", "territory.xlsx"], None, None),
    ]
    titles = {r.batch: r.title[-11:] for r in found.where("line_no = 1").collect()}
    assert titles == {"a": "05 OCT 2026", "b": "31 DEC 2026"}
    assert printed(out, "a")[0].endswith(" 05 OCT 2026") and printed(out, "a")[2] == "North,Ann,10.00,1,7.00,1,17.00,2"
    assert len(printed(out, "a")) == 6 and len(printed(out, "e")) == 2

    # a rerun replaces a report whole and leaves those of other batches
    table(spark, FIRST | {"/in/a/payments.xlsx": build_xlsx({1: PAYMENTS})}, tables, "overwrite")
    jobs.report_from_raw_files(spark, tables)
    assert printed(out, "a")[2:] == ["North,Ann,10.00,1,0.00,0,10.00,1", 'North Total,"",10.00,1,0.00,0,10.00,1',
                                     'Grand Total,"",10.00,1,0.00,0,10.00,1']
    assert len(printed(out, "b")) == 5


def test_the_period_report_credits_payments_of_other_batches(spark, out, tmp_path, monkeypatch):
    tables = str(tmp_path / "tables")
    table(spark, FIRST | LACKING, tables)
    columns = ["line_no", "head", "asm", "ftd_pg2", "ftd_pg5", "carried_pg5", "total_outlets"]
    alone = streaming.period_report_from_raw_files(spark, tables)
    assert lines(alone, *columns)[0] == (1, "North", "Ann", 10, 7, 0, 2)
    shared = [c for c in alone.columns if c != "carried_pg5"]
    own = jobs.report_from_raw_files(spark, tables).where("line_no > 0")
    assert lines(alone, *shared) == lines(own, *shared)

    table(spark, SECOND, tables)
    found = streaming.period_report_from_raw_files(spark, tables)
    assert lines(found, *columns) == [
        # a's payment of 5 finds order 3 in b; b's payment of 4 finds order 2 in a; 99 is in no batch
        (1, "North", "Ann", 10, 11, 4, 2), (2, "North", "Nil", 0, 2, 0, 0), (3, "North Total", "", 10, 13, 4, 2),
        (4, "South", "Ben", 0, 6, 5, 1), (5, "South Total", "", 0, 6, 5, 1), (6, "Grand Total", "", 10, 19, 9, 3),
    ]
    sheets, = out.glob("payrecon/streams/period_report/*/*/sheets")
    records = spark.read.parquet(str(sheets))
    assert records.where("sheet_row is null").count() == len(FIRST | LACKING | SECOND)


def test_territory_history_follows_codes_through_the_maps(spark):
    names = {"m1": [["C1", "N", "Ann"], ["C1", "N", "Ann"], [None, "N", None]], "m2": [["C1", "N", "Ben"], [None, "N", None]],
             "m4": [["C1", "N", "Ann"], ["C1", "N", "Ben"]]}
    files = {f"/in/{name}/territory.xlsx": build_xlsx({1: MAP, **{i + 2: r for i, r in enumerate(rows)}})
             for name, rows in names.items()} | {"/in/m3/territory.xlsx": build_xlsx({1: MAP[:2], 2: ["C7", "N"]})}
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    found = bat.territory_history(bat.sheet_records(df, bat.FOLDERS, 2))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("C1", "N", "Ann", "m1", "m1", 1, False), ("C1", "N", "Ann", "m4", "m4", 1, True),
        ("C1", "N", "Ben", "m2", "m4", 2, True), (None, "N", None, "m1", "m2", 2, False),
    ], key=str)


def test_date_cells_read_as_dates():
    formats = [0, 14, 'yyyy\\-mm\\-dd "at" hh:mm', '0.00 "days"', "[Red]General", "#,##0"]
    row = [Styled("46300.25", i) for i in range(6)]
    wide = build_xlsx({1: ORDERS, 2: [*row, Styled("-3", 1)]}, formats=formats)
    _, _, *cells = next(decode_workbook("x", wide, ORDER_SHEET))
    assert cells == ["46300.25", "2026-10-05 06:00:00", "2026-10-05 06:00:00", "46300.25", "46300.25", "46300.25", "-3"]
    old = build_xlsx({1: ORDERS, 2: [Styled(n, 0) for n in ("1", "59", "61", "60.99999999")]}, formats=[22])
    _, _, *cells = next(decode_workbook("x", old, ORDER_SHEET))
    assert cells[:4] == ["1900-01-01 00:00:00", "1900-02-28 00:00:00", "1900-03-01 00:00:00", "1900-03-01 00:00:00"]
    apple = build_xlsx({1: ORDERS, 2: [Styled("1", 0)]}, formats=[22], from_1904=True)
    assert next(decode_workbook("x", apple, ORDER_SHEET))[2] == "1904-01-02 00:00:00"
