"""Independent control figures: a reconciliation derived from the star-schema tables.

The territory, orders and payments below are built from customer, nation,
region, orders and lineitem with deliberate dirt (null heads and ASMs, repeated
territory rows, an idle ASM, unreadable amounts and dates, unmatched payments),
and the figures were worked out separately from the rules.
"""

from decimal import Decimal

import pytest

from payrecon import Reconciliation
from payrecon.plans.diagnostics import unmatched_payment_anomalies
from payrecon.sources import conform_orders, conform_payments, conform_territory
from tests.conftest import data_root

TERRITORY_SQL = """
SELECT 'C' || CAST(c_custkey AS STRING) AS code,
       CASE WHEN c_custkey % 29 <> 0 THEN r_name END AS head,
       CASE WHEN c_custkey % 31 <> 0 THEN n_name END AS asmname,
       'P' || CAST(c_nationkey AS STRING) AS parentcode
FROM (SELECT c_custkey, c_nationkey FROM customer WHERE c_custkey % 17 <> 0
      UNION ALL
      SELECT c_custkey, c_nationkey FROM customer WHERE c_custkey % 97 = 1) c
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
UNION ALL
SELECT 'C-IDLE', 'IDLE HEAD', 'IDLE ASM', 'P-IDLE'
"""

ORDERS_SQL = """
SELECT o_orderkey AS row_order,
       'R' || CAST(o_orderkey AS STRING) AS RequestNo,
       'C' || CAST(o_custkey AS STRING) AS code,
       CASE WHEN o_orderkey % 41 <> 0
            THEN 'M' || CAST(o_custkey - o_custkey % 2 AS STRING) || '-' || CAST(o_orderkey % 5 AS STRING)
       END AS Retailer,
       CASE WHEN o_orderkey % 37 = 0 THEN NULL
            WHEN o_orderstatus = 'F' THEN 'captured'
            WHEN o_orderstatus = 'O' THEN 'CAPTURED'
            ELSE 'failed' END AS Status,
       CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 'PG-2'
            WHEN o_orderpriority = '3-MEDIUM' THEN 'pg-2'
            ELSE 'PG-5' END AS PGType,
       CASE WHEN o_orderkey % 43 = 0 THEN 'abc'
            ELSE CAST(CAST(o_totalprice AS DECIMAL(18,2)) AS STRING) END AS Amount,
       CASE WHEN o_orderkey % 47 = 0 THEN 'not a date'
            ELSE CAST(CAST(o_orderdate AS DATE) AS STRING) END AS AddedDate
FROM orders
"""

PAYMENTS_SQL = """
SELECT row_number() OVER (ORDER BY l_orderkey, l_linenumber, l_partkey) - 1 AS row_order,
       CASE WHEN l_partkey % 23 = 0 THEN 'X' ELSE 'R' END || CAST(l_orderkey AS STRING) AS OrderId,
       CASE WHEN l_partkey % 53 = 0 THEN NULL
            WHEN l_returnflag = 'A' THEN 'Accepted'
            WHEN l_returnflag = 'N' THEN 'ACCEPTED'
            ELSE 'Rejected' END AS Status,
       CASE WHEN l_partkey % 59 = 0 THEN '1,200'
            ELSE CAST(CAST(l_extendedprice AS DECIMAL(18,2)) AS STRING) END AS TotalAmount,
       CASE WHEN l_linestatus = 'F' THEN 'PG-5' ELSE 'PG-2' END AS PGType
FROM lineitem
"""

# scale: report rows, grand total (six measures), unmatched amount, unmatched rows by reason, date label
CONTROL = {
    "sf0.001": (31, ("79290845.63", 263, "101500207.94", 482, "180791053.57", 512), "15527238.48",
                {"no_order": 76, "code_not_mapped": 141, "no_head": 79}, "27 JUL 1997"),
    "sf0.01": (31, ("833972392.99", 2565, "998618800.66", 4870, "1832591193.65", 5082), "131798932.06",
               {"no_order": 847, "code_not_mapped": 1078, "no_head": 583}, "28 MAY 1997"),
    "sf0.1": (31, ("8451772926.56", 26058, "10034308734.04", 48823, "18486081660.60", 51007), "1322532332.24",
              {"no_order": 8538, "code_not_mapped": 10939, "no_head": 5915}, "13 NOV 1996"),
}


@pytest.mark.parametrize("scale", sorted(CONTROL))
def test_control_figures(spark, scale):
    folder = data_root() / scale
    for name in ("customer", "nation", "region", "orders", "lineitem"):
        spark.read.parquet(str(folder / f"{name}.parquet")).createOrReplaceTempView(name)
    rec = Reconciliation(
        conform_territory(spark.sql(TERRITORY_SQL)),
        conform_orders(spark.sql(ORDERS_SQL)),
        conform_payments(spark.sql(PAYMENTS_SQL)),
    )
    n_rows, grand, unmatched, reasons, label = CONTROL[scale]
    report = rec.report.collect()
    assert len(report) == n_rows
    g = [r for r in report if r["row_kind"] == "grand_total"][0]
    assert (str(g["ftd_pg2"]), g["outlets_pg2"], str(g["ftd_pg5"]), g["outlets_pg5"], str(g["total_pg"]),
            g["total_outlets"]) == grand
    assert rec.unmatched.first()["amount"] == Decimal(unmatched)
    got = {r["reason"]: r["n"] for r in unmatched_payment_anomalies(rec).groupBy("reason").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == reasons
    assert rec.report_date().first()["date_label"] == label
