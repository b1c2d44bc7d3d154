"""One order number with a tenth of all payments does not land in one task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from payrecon import Reconciliation
from payrecon.operators import attribution as att


@pytest.fixture
def without_adaptive_execution(spark):
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_hot_orders_spread_over_tasks(spark, without_adaptive_execution):
    number = F.when(F.col("id") % 10 == 0, "hot").when(F.col("id") % 10 == 1, None).otherwise(F.col("id").cast("string"))
    payments = spark.range(20_000).select(
        F.col("id").alias("row_order"), number.alias("order_id"), F.lit("accepted").alias("status"), F.lit("PG-5").alias("pg_type")
    )
    orders = spark.range(20_000).select(
        F.when(F.col("id") < 2, "hot").otherwise(F.col("id").cast("string")).alias("request_no"), F.lit("C").alias("code"),
        F.col("id").cast("string").alias("retailer"),
    )
    assert "hot" in att.hot_order_ids(payments)
    rec = Reconciliation(spark.createDataFrame([], "code string, head string, asmname string"), orders, payments)
    found = rec.matched_payments
    of_hot = found.where("order_id = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    # both orders of that number multiply its 2,000 payments, as without salting
    assert sum(r["count"] for r in of_hot) == 4_000 and len(of_hot) > 4
    plain = att.match_payments(payments, orders)
    columns = ["row_order", "request_no", "retailer", "order_found"]
    assert Counter(map(tuple, found.select(columns).collect())) == Counter(map(tuple, plain.select(columns).collect()))
