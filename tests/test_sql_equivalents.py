"""Every job with a plain-SQL restatement gives the same multiset of rows in DuckDB."""

import collections
import datetime as dt
import decimal

import duckdb
import pytest

from payrecon.plans import jobs
from payrecon.plans import sql_equivalents as S
from payrecon.streaming import jobs as streaming
from tests.conftest import data_root

TABLES = ("asm_territory", "pg_orders", "pg_payments", "export_workbooks")


def statements():
    out = {}
    for name in dir(S):
        if name.endswith("_SQL") and name not in ("BASE_SQL", "AMOUNT_SHAPE_SQL") and isinstance(getattr(S, name), str):
            query = name[: -len("_SQL")].lower()
            fn = getattr(jobs, query, None) or getattr(streaming, query, None)
            if fn is not None:
                out[query] = (fn, getattr(S, name))
    return out


STATEMENTS = statements()


def folders():
    root = data_root()
    return [p for p in (root / "sf0.001", root / "odd") if p.exists()]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def output_dir(spark, tmp_path_factory):
    old = spark.conf.get("payrecon.output.dir", None)
    spark.conf.set("payrecon.output.dir", str(tmp_path_factory.mktemp("outputs")))
    yield
    if old is None:
        spark.conf.unset("payrecon.output.dir")
    else:
        spark.conf.set("payrecon.output.dir", old)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_core_query_has_a_statement():
    for name in ("asm_pg_business_report", "channel_pg2", "channel_pg5", "unmatched_payment_anomalies",
                 "grand_total", "head_subtotals", "streaming_asm_report", "hourly_pg5_by_asm"):
        assert name in STATEMENTS


@pytest.mark.parametrize("folder", folders(), ids=lambda p: p.name)
@pytest.mark.parametrize("query", sorted(STATEMENTS))
def test_job_matches_statement(spark, output_dir, folder, query):
    fn, sql = STATEMENTS[query]
    got = collections.Counter(tuple(norm(v) for v in r) for r in fn(spark, str(folder)).collect())
    want = collections.Counter(tuple(norm(v) for v in r) for r in duck(folder).sql(sql).fetchall())
    assert got == want
