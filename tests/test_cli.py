"""The command line writes each job to its own folder under --out and replaces it on a rerun."""

from payrecon.__main__ import job_names, main
from tests.conftest import data_root

SOURCE = str(data_root() / "sf0.001")


def test_cli_report_and_job(spark, tmp_path):
    out, kept = str(tmp_path), tmp_path / "notes.txt"
    kept.write_text("not an output")
    main(["report", "--tables", SOURCE, "--out", out, "--format", "csv"])
    main(["report", "--tables", SOURCE, "--out", out])
    once = spark.read.parquet(f"{out}/report")
    lines = once.count()
    assert "title" in once.columns and lines > 0
    main(["report", "--tables", SOURCE, "--out", out])
    assert spark.read.parquet(f"{out}/report").count() == lines
    assert "unmatched_amount" in job_names() and "streaming_asm_report" in job_names()
    main(["job", "unmatched_amount", "--tables", SOURCE, "--out", out])
    assert spark.read.parquet(f"{out}/unmatched_amount").count() == 1
    assert kept.read_text() == "not an output"
