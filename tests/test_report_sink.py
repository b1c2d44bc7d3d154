"""The published report reads back exactly: display headers, title, spaces kept."""

from payrecon.operators import report as rep
from payrecon.plans import jobs
from payrecon.plans.storage import output_path
from tests.conftest import data_root
from tests.test_worked_example import build


def test_csv_round_trip_keeps_names(frame, tmp_path):
    # a head with a trailing space must stay its own head after the round trip
    from tests.fixtures_worked import TERRITORY

    rec = build(frame, territory=TERRITORY.replace("C2,North,ASM-B", "C2,North ,ASM-B"))
    path = str(tmp_path / "report")
    rep.write_report(rec.report, "T", path, fmt="csv", display_headers=True)
    # a second run replaces the first
    rep.write_report(rec.report, "T", path, fmt="csv", display_headers=True)
    back = rep.read_report_csv(rec.orders.sparkSession, path)
    assert back.columns == ["title", *rep.REPORT_COLUMNS]
    assert sorted(tuple(r)[1:] for r in back.collect()) == sorted(tuple(r) for r in rec.report.collect())
    assert {r["head"] for r in back.collect()} >= {"North", "North ", "North Total", "North  Total"}


def test_parquet_output_replaced_on_rerun(spark, tmp_path):
    folder = str(data_root() / "sf0.001")
    spark.conf.set("payrecon.output.dir", str(tmp_path))
    try:
        first = sorted(tuple(r) for r in jobs.asm_pg_business_report(spark, folder).collect())
        second = sorted(tuple(r) for r in jobs.asm_pg_business_report(spark, folder).collect())
        assert first == second
        # a plain read of the output folder gives one report after two runs
        written = spark.read.parquet(output_path(spark, "asm_pg_business_report", folder))
        assert written.count() == len(first)
        assert written.select("title").distinct().count() == 1
        back = jobs.report_sink_roundtrip(spark, folder)
        assert sorted(tuple(r)[1:] for r in back.collect()) == first
    finally:
        spark.conf.unset("payrecon.output.dir")
