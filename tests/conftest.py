import csv
import io
import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (the TEST_DATA_DIR setting, required)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("payrecon-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.executorEnv.PYTHONPATH", str(REPO))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        import tempfile

        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="payrecon-ckpt-"))
    yield session


def text_frame(spark, text: str, with_row_order: bool = True):
    """A DataFrame of string columns from CSV text; empty fields are null.

    ``row_order`` numbers the rows in the order written, as a file scan would.
    """
    reader = csv.reader(io.StringIO(text.strip("\n")))
    header = next(reader)
    rows = [[None if v == "" else v for v in r] for r in reader]
    cols = list(header)
    if with_row_order:
        rows = [[*r, i] for i, r in enumerate(rows)]
        cols.append("row_order")
    schema = ", ".join(f"`{c}` string" for c in header) + (", row_order bigint" if with_row_order else "")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def frame(spark):
    def make(text: str, with_row_order: bool = True):
        return text_frame(spark, text, with_row_order)

    return make
