from decimal import Decimal

import pytest

from payrecon import Reconciliation
from payrecon.sources import PAYMENT_SHEET_FIELDS, conform_orders, conform_payments, conform_territory
from tests.fixtures_worked import EXPECTED_REPORT, ORDERS, PAYMENTS, TERRITORY


def build(frame, territory=TERRITORY, orders=ORDERS, payments=PAYMENTS, **kw):
    t = conform_territory(frame(territory, with_row_order=False))
    o = conform_orders(frame(orders))
    p = conform_payments(frame(payments), fields=PAYMENT_SHEET_FIELDS)
    return Reconciliation(t, o, p, **kw)


def rows(df):
    out = []
    for r in df.orderBy("line_no").collect():
        out.append(tuple(str(v) if isinstance(v, Decimal) else v for v in r))
    return out


def test_report_matches_worked_example(frame):
    rec = build(frame)
    assert rows(rec.report) == EXPECTED_REPORT
    assert [tuple(r) for r in rec.report.dtypes] == [
        ("line_no", "int"), ("row_kind", "string"), ("head", "string"), ("asm", "string"),
        ("ftd_pg2", "decimal(28,2)"), ("outlets_pg2", "bigint"), ("ftd_pg5", "decimal(28,2)"),
        ("outlets_pg5", "bigint"), ("total_pg", "decimal(28,2)"), ("total_outlets", "bigint"),
    ]


def test_unmatched_and_date(frame):
    rec = build(frame)
    u = rec.unmatched.collect()[0]
    assert (str(u["amount"]), u["rows"]) == ("24.00", 3)
    d = rec.report_date().collect()[0]
    assert d["date_label"] == "05 MAR 2024"
    t = rec.report_title().collect()[0]
    assert t["title"] == "ASM WISE PG BUSINESS WITH MERCHANT COUNT 05 MAR 2024"


def test_roster_keeps_idle_asm(frame):
    rec = build(frame)
    pairs = {(r["head"], r["asm"]) for r in rec.roster.collect()}
    assert pairs == {("North", "ASM-A"), ("North", "ASM-B"), ("South", "ASM-C"), ("South", "ASM-D"), ("West", "ASM-F")}
    idle = {(r["head"], r["asm"], r["total_pg"]) for r in rec.roster_summary.collect() if r["asm"] == "ASM-F"}
    assert idle == {("West", "ASM-F", Decimal("0.00"))}


def _grand(df):
    g = [r for r in df.collect() if r["row_kind"] == "grand_total"]
    if not g:
        return None
    r = g[0]
    return (str(r["ftd_pg2"]), r["outlets_pg2"], str(r["ftd_pg5"]), r["outlets_pg5"], str(r["total_pg"]), r["total_outlets"])


def _drop_column(text, name):
    lines = text.strip("\n").split("\n")
    idx = lines[0].split(",").index(name)
    return "\n".join(",".join(c for i, c in enumerate(line.split(",")) if i != idx) for line in lines)


def _add_lines(text, *extra):
    return text.strip("\n") + "\n" + "\n".join(extra)


def _only(text, *keep_first_fields):
    lines = text.strip("\n").split("\n")
    return "\n".join([lines[0]] + [line for line in lines[1:] if line.split(",")[0] in keep_first_fields])


ORDER_R09 = "R09,C3,M5,,PG-5,300.00,,lookup only"


@pytest.mark.parametrize(
    "name, change, n_rows, grand",
    [
        ("no payment gateway column", {"payments": _drop_column(PAYMENTS, "PGType")}, 6,
         ("375.50", 3, "359.00", 4, "734.50", 5)),
        ("repeated territory row", {"territory": _add_lines(TERRITORY, "C3,South,ASM-C,P2")}, 6,
         ("375.50", 3, "654.00", 3, "1029.50", 5)),
        ("repeated order", {"orders": _add_lines(ORDERS, ORDER_R09)}, 6,
         ("375.50", 3, "654.00", 3, "1029.50", 5)),
        ("null territory code", {"territory": _add_lines(TERRITORY, ",West,ASM-G,P4")}, 8,
         ("375.50", 3, "354.00", 3, "729.50", 5)),
        ("nothing maps", {"territory": _only(TERRITORY, "C7")}, 0, None),
        ("maps but nets negative", {"territory": _only(TERRITORY, "C4")}, 0, None),
        ("no payments", {"payments": PAYMENTS.strip("\n").split("\n")[0]}, 4,
         ("375.50", 3, "0.00", 0, "375.50", 3)),
        ("negative order returns with a payment", {"payments": _add_lines(PAYMENTS, "R10,Accepted,1.00,PG-5,x")}, 7,
         ("335.50", 4, "355.00", 4, "690.50", 6)),
        ("negative unmatched payment", {"payments": PAYMENTS.replace("R99,Accepted,7.00", "R99,Accepted,-100.00")}, 6,
         ("375.50", 3, "247.00", 3, "622.50", 5)),
    ],
)
def test_variants(frame, name, change, n_rows, grand):
    rec = build(frame, **change)
    assert rec.report.count() == n_rows, name
    assert _grand(rec.report) == grand, name


def test_sql_null_keys(frame):
    # with SQL join semantics the null-code territory row collects nothing
    rec = build(frame, territory=_add_lines(TERRITORY, ",West,ASM-G,P4"), null_keys_match=False)
    assert _grand(rec.report) == ("375.50", 3, "354.00", 3, "729.50", 5)
    assert rec.report.count() == 6


def test_salted_lookup_gives_the_same_report(frame):
    # the shuffled, salted territory lookup used above the broadcast bound
    assert rows(build(frame, broadcast_territory=False).report) == EXPECTED_REPORT
    variant = build(frame, territory=_add_lines(TERRITORY, ",West,ASM-G,P4", "C3,South,ASM-C,P2"),
                    broadcast_territory=False)
    same = build(frame, territory=_add_lines(TERRITORY, ",West,ASM-G,P4", "C3,South,ASM-C,P2"))
    assert rows(variant.report) == rows(same.report)


def test_empty_report_keeps_its_schema(frame):
    # a map whose only code no order uses: unmatched money exists, but no ASM is reported
    rec = build(frame, territory=_only(TERRITORY, "C7"))
    assert rec.report.count() == 0
    assert rec.grand_total.count() == 0
    assert rec.unmatched.first()["amount"] > 0
    assert rec.report.dtypes == build(frame).report.dtypes
