"""Lenient parsing against plain-Python statements of the same rules, on generated texts."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payrecon.functions import lenient_amount, lenient_timestamp
from payrecon.sources import read_with_file_order

SHAPE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
LIMIT = Decimal("9999999999999999.99")


def python_amount(text):
    if text is None:
        return Decimal("0.00")
    t = text.strip(" ")
    if not SHAPE.fullmatch(t):
        return Decimal("0.00")
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")
    return value if abs(value) <= LIMIT else Decimal("0.00")


FORMS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d", "%d/%m/%Y %H:%M"]
SHAPES = [r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", r"\d{4}-\d{2}-\d{2}",
          r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}"]


def python_date(text):
    if text is None:
        return None
    for form, shape in zip(FORMS, SHAPES):
        if re.fullmatch(shape, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, form)
            except ValueError:
                return None
    return None


amount_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{0,18}(\.[0-9]{0,4})? ?\Z"),
    st.text(alphabet="0123456789.,-+ eE", max_size=12),
    st.sampled_from(["NaN", "abc", "1,250.00", "1.2.3", "", " ", "-", "N/A"]),
)

date_texts = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, h, mi, s, f: f.format(y=y, m=m, d=d, h=h, mi=mi, s=s),
              st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
              st.integers(0, 61),
              st.sampled_from(["{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}", "{y:04d}-{m:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}",
                               "{y:04d}-{m:02d}-{d:02d}", "{d:02d}/{m:02d}/{y:04d} {h:02d}:{mi:02d}", "{d}/{m}/{y} {h}:{mi}"])),
    st.text(alphabet="0123456789-/: T", max_size=20),
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(amount_texts, min_size=1, max_size=60))
def test_amounts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(lenient_amount("raw")).collect()]
    assert got == [python_amount(t) for t in texts]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(date_texts, min_size=1, max_size=60))
def test_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r[0] for r in df.select(lenient_timestamp("raw")).collect()]
    want = []
    for t in texts:
        d = python_date(t)
        # year 0 has no calendar date
        want.append(None if d is None or d.year < 1 else d)
    assert got == want


def test_row_order_spans_files_in_path_order(spark, tmp_path):
    folder = tmp_path / "export"
    for name, start, n in (("b", 100, 3), ("a", 0, 2), ("c", 200, 4)):
        spark.range(start, start + n, numPartitions=1).write.parquet(str(folder / f"part={name}"))
    got = sorted((r["row_order"], r["id"]) for r in read_with_file_order(spark, str(folder)).collect())
    assert got == list(enumerate([0, 1, 100, 101, 102, 200, 201, 202, 203]))
