"""Physical-plan shape of the report: pushed filters, broadcast lookups, no Python, no pair explosion."""

import pytest
from payrecon.plans import diagnostics, jobs, reconciliation, storage
from tests.conftest import data_root

SOURCE = str(data_root() / "sf0.001")


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_report_plan_shape(spark):
    rec = jobs.reconciliation(spark, SOURCE)
    text = formatted(rec.report)
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text
    # payments are read once; orders twice (channel input and payment lookup); the map is broadcast
    assert text.count("pg_payments.parquet]") == 1
    assert text.count("pg_orders.parquet]") == 2
    assert "BroadcastHashJoin" in text
    assert "EqualTo(PGType,PG-2)" in text and "EqualTo(PGType,PG-5)" in text
    # the order scans read only the columns they use
    assert "Remarks" not in text


def test_territory_above_bound_is_not_broadcast(spark):
    rec = jobs.reconciliation(spark, SOURCE, broadcast_territory=False)
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = formatted(rec.attributed_orders.select("*"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    assert "BroadcastHashJoin" not in text
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text


@pytest.mark.parametrize("query", ["multi_asm_retailers", "retailer_channel_overlap", "head_distinct_outlets",
                                   "money_leakage_summary", "report_balance_check"])
def test_inputs_are_read_once_per_use(spark, monkeypatch, query):
    plans = []

    def computed_once(df):
        plans.append(formatted(df))
        return storage.computed_once(df)

    monkeypatch.setattr(diagnostics, "computed_once", computed_once)
    monkeypatch.setattr(reconciliation.att, "fits_broadcast", lambda df: True)
    plans.append(formatted(getattr(jobs, query)(spark, SOURCE)))
    # once as the order channel and once as the payments' lookup; payments once
    assert sum(p.count("pg_orders.parquet]") for p in plans) == 2
    assert sum(p.count("pg_payments.parquet]") for p in plans) == 1


def test_a_report_over_many_files_numbers_no_rows(spark, tmp_path):
    for table in ("asm_territory", "pg_orders", "pg_payments"):
        rows = spark.read.parquet(f"{SOURCE}/{table}.parquet")
        rows.repartitionByRange(3, rows.columns[0]).write.parquet(str(tmp_path / f"{table}.parquet"))
    rec = jobs.reconciliation(spark, str(tmp_path))
    assert "_offset" not in formatted(rec.report) and "_offset" not in formatted(rec.report_title())
    want = jobs.reconciliation(spark, SOURCE).report
    assert sorted(map(tuple, rec.report.collect())) == sorted(map(tuple, want.collect()))
    numbered = jobs.reconciliation(spark, str(tmp_path), numbered=True)
    assert rec.report_title("2020-01-01").collect() == numbered.report_title("2020-01-01").collect()
    assert numbered.orders.selectExpr("count(distinct row_order) = max(row_order) + 1").first()[0]
