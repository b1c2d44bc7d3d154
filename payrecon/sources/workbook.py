"""Spreadsheet exports: turn a folder of ``.xlsx`` files into one table.

Gateways and sales teams hand over their exports as workbooks.  This job reads
every file of a kind (order exports or payment exports) and returns one row per
sheet record with its source file and 1-based sheet row, so the rest of the
pipeline can treat workbooks like any other table.

Each file is one unit of work: the file rows are spread over partitions by path
and every partition decodes its files in a Python worker (``mapInArrow``), so
files decode in parallel and no file passes through the Spark driver.  The
decoding itself is a small reader of the Office Open XML sheet format built on
``zipfile`` and ``xml.etree`` (no spreadsheet library is needed on executors);
it streams the sheet XML, so a large sheet is never held as a tree.

Cell rules: row 1 holds the headers; a later row with at least one non-empty cell
is a record.  Text cells keep their text, spaces included.  Numeric cells give the
number in plain notation, whole numbers without a point (a request number stored
as ``4000000000005.0`` reads ``4000000000005``), unless the cell's format shows a date:
such cells read as ``yyyy-MM-dd HH:mm:ss``.  Absent cells and the text
markers in ``NULL_MARKERS`` read as null.  A file missing a required header fails
the job with the file's name and every missing header.
"""

from __future__ import annotations

import io
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation
from itertools import islice
from xml.etree import ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text cell values that mean "no value", as spreadsheet exports write them.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

_MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


@dataclass(frozen=True)
class SheetColumn:
    """An output column and the header whose cells fill it."""

    name: str
    header: str
    required: bool = True
    any_case: bool = False


# Order export workbooks: headers matched ignoring case; the date column may be absent.
ORDER_SHEET = (
    SheetColumn("request_no", "RequestNo", any_case=True),
    SheetColumn("code", "code", any_case=True),
    SheetColumn("retailer", "Retailer", any_case=True),
    SheetColumn("status", "Status", any_case=True),
    SheetColumn("pg_type", "PGType", any_case=True),
    SheetColumn("amount", "Amount", any_case=True),
    SheetColumn("added_date", "AddedDate", required=False, any_case=True),
)

# Order export workbooks as the report reads them: identifiers exact, the
# status, gateway, amount and date headers in any case.
ORDER_REPORT_SHEET = (
    SheetColumn("request_no", "RequestNo"),
    SheetColumn("code", "code"),
    SheetColumn("retailer", "Retailer"),
    SheetColumn("status", "Status", any_case=True),
    SheetColumn("pg_type", "PGType", any_case=True),
    SheetColumn("amount", "Amount", any_case=True),
    SheetColumn("added_date", "AddedDate", required=False, any_case=True),
)

# Payment export workbooks: every header exact, in any position.  The gateway header counts
# only when spelled exactly, so without it every accepted payment is PG-5.
PAYMENT_SHEET = (
    SheetColumn("payment_id", "Payment Id", required=False),
    SheetColumn("order_id", "Order Id"),
    SheetColumn("status", "Status"),
    SheetColumn("total_amount", "Total Amount"),
    SheetColumn("pg_type", "PGType", required=False),
    SheetColumn("created_at", "Created At", required=False),
)

# Territory maps: every header exact and required.
TERRITORY_SHEET = tuple(SheetColumn(name, name) for name in ("code", "head", "asmname", "parentcode"))

#: File-name prefix of each kind of export.
ORDERS_PREFIX = "orders_"
PAYMENTS_PREFIX = "payments_"


#: What reading a damaged, encrypted or foreign file raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, ValueError, LookupError, EOFError, RuntimeError)


class WorkbookHeaderError(ValueError):
    """A workbook lacks required headers, listed in ``missing``."""

    def __init__(self, path: str, missing: list[str]):
        super().__init__(f"{path}: missing required header(s): {', '.join(missing)}")
        self.missing = missing


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _plain_number(text: str) -> str:
    """A numeric cell in plain notation: whole numbers without a point."""
    try:
        value = Decimal(text)
    except InvalidOperation:
        return text
    if not value.is_finite():
        return text
    if value == value.to_integral_value():
        return str(int(value))
    if "e" in text.lower():
        return format(value, "f")
    return text


# Number formats that every workbook knows under these ids and that show a date or time.
DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
# What in a format is text, colour or condition and not a field of the date.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')


@dataclass(frozen=True)
class DateCells:
    """The cell styles of a workbook that show dates, and the day from which it counts."""

    styles: frozenset[str]
    day_zero: datetime

    @classmethod
    def of(cls, zf: zipfile.ZipFile) -> DateCells:
        names, styles = zf.namelist(), set()
        if "xl/styles.xml" in names:
            root = ET.fromstring(zf.read("xl/styles.xml"))
            formats = {f.get("numFmtId"): f.get("formatCode", "") for f in root.iter(f"{_MAIN_NS}numFmt")}
            cell_formats = root.find(f"{_MAIN_NS}cellXfs")
            for i, xf in enumerate(cell_formats if cell_formats is not None else ()):
                number = xf.get("numFmtId", "0")
                own = _FORMAT_TEXT.sub("", formats[number]).lower() if number in formats else ""
                if int(number) in DATE_FORMAT_IDS or (own != "general" and any(field in own for field in "ymdhs")):
                    styles.add(str(i))
        from_1904 = False
        if "xl/workbook.xml" in names:
            settings = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{_MAIN_NS}workbookPr")
            from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        return cls(frozenset(styles), datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30))

    def text(self, number: str) -> str | None:
        """The date of a serial number to the second, None if it is outside the calendar."""
        try:
            days = float(number)
            # workbooks that count from 1900 have a 29th of February in that year, which never was
            early = self.day_zero.year == 1899 and days < 60
            day = self.day_zero + timedelta(days=int(early), seconds=round(days * 86400))
        except (ValueError, OverflowError):
            return None
        return day.strftime("%Y-%m-%d %H:%M:%S") if day.year >= 1900 else None


def _text_of(elem: ET.Element) -> str:
    # inline strings and shared strings: plain <t> or rich-text runs <r><t>, but not the
    # phonetic guides <rPh><t> that may follow them
    guides = {t for guide in elem.iter(f"{_MAIN_NS}rPh") for t in guide.iter(f"{_MAIN_NS}t")}
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN_NS}t") if t not in guides)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = next(wb.iter(f"{_MAIN_NS}sheet"))
        rel_id = sheet.get(f"{_REL_NS}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else "xl/" + target
                if path in names:
                    return path
    except (KeyError, StopIteration, ET.ParseError):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if not sheets:
        raise ValueError("workbook has no worksheet")
    return sheets[0]


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN_NS}si")]


def _cell_value(cell: ET.Element, shared: list[str], dates: DateCells) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        is_elem = cell.find(f"{_MAIN_NS}is")
        return None if is_elem is None else _text_of(is_elem)
    v = cell.find(f"{_MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind == "n":
        date = dates.text(v.text) if cell.get("s") in dates.styles else None
        return date or _plain_number(v.text)
    return v.text  # str (formula result), e (error), d (ISO date)


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Yield (1-based sheet row, {0-based column: cell text}) for rows that have cells."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared, dates = _shared_strings(zf), DateCells.of(zf)
    with zf.open(_first_sheet_path(zf)) as sheet:
        next_row = 1
        for _, elem in ET.iterparse(sheet, events=("end",)):
            if elem.tag != f"{_MAIN_NS}row":
                continue
            row_no = int(elem.get("r") or next_row)
            next_row = row_no + 1
            cells: dict[int, str | None] = {}
            col_pos = 0
            for cell in elem.iter(f"{_MAIN_NS}c"):
                ref = _CELL_REF.match(cell.get("r") or "")
                col = _column_index(ref.group(1)) if ref else col_pos
                col_pos = col + 1
                cells[col] = _cell_value(cell, shared, dates)
            elem.clear()
            if cells:
                yield row_no, cells


def _match_headers(headers: dict[int, str | None], spec: tuple[SheetColumn, ...]) -> dict[str, int | None]:
    ordered = sorted((i, h) for i, h in headers.items() if h is not None)
    found: dict[str, int | None] = {}
    for col in spec:
        # the first header from the left that matches, exactly or (if allowed) in any case
        found[col.name] = next(
            (i for i, h in ordered if h == col.header or (col.any_case and h.lower() == col.header.lower())), None
        )
    return found


def decode_workbook(path: str, content: bytes, spec: tuple[SheetColumn, ...],
                    null_markers: tuple[str, ...] = NULL_MARKERS) -> Iterator[tuple]:
    """Records of one workbook as tuples (source_file, sheet_row, *spec columns)."""
    markers = frozenset(null_markers)
    rows = iter_sheet_rows(content)
    header_row = next(rows, None)
    headers = header_row[1] if header_row and header_row[0] == 1 else {}
    found = _match_headers(headers, spec)
    missing = [c.header for c in spec if c.required and found[c.name] is None]
    if missing:
        raise WorkbookHeaderError(path, missing)
    positions = [found[c.name] for c in spec]
    for row_no, cells in rows:
        if not any(v not in (None, "") for v in cells.values()):
            continue
        values = []
        for p in positions:
            v = None if p is None else cells.get(p)
            values.append(None if v is None or v in markers else v)
        yield (path, row_no, *values)


def _decode_partition(spec: tuple[SheetColumn, ...], null_markers: tuple[str, ...], batch_rows: int):
    import pyarrow as pa

    names = ["source_file", "sheet_row", *[c.name for c in spec]]
    schema = pa.schema(
        [pa.field("source_file", pa.string()), pa.field("sheet_row", pa.int32())]
        + [pa.field(n, pa.string()) for n in names[2:]]
    )

    def run(batches):
        buffer: list[tuple] = []
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                for record in decode_workbook(path, content, spec, null_markers):
                    buffer.append(record)
                    if len(buffer) >= batch_rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*buffer), schema)], names=names)
                        buffer = []
        if buffer:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*buffer), schema)], names=names)

    return run


def sheet_schema(spec: tuple[SheetColumn, ...]) -> str:
    return ", ".join(["source_file string", "sheet_row int", *[f"{c.name} string" for c in spec]])


def file_name(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)


def scan_workbooks(files: DataFrame, spec: tuple[SheetColumn, ...], prefix: str | None = None,
                   null_markers: tuple[str, ...] = NULL_MARKERS, batch_rows: int = 8192,
                   files_per_task: int = 1) -> DataFrame:
    """Decode workbook files into one table of records.

    ``files`` has one row per file with ``path`` and ``content`` columns: the
    ``export_workbooks`` table, or ``spark.read.format("binaryFile").load(glob)``.
    ``prefix`` keeps only files whose name starts with it.
    """
    chosen = files.select("path", "content")
    if prefix is not None:
        chosen = chosen.where(file_name("path").startswith(prefix))
    n_files = chosen.select("path").count()
    n_parts = max(1, -(-n_files // max(1, files_per_task)))
    # a file listing read with the binaryFile source is already split per file; a table
    # holding many files per row group is dealt out in turn, so that every task gets its share
    if chosen.rdd.getNumPartitions() < n_parts:
        chosen = chosen.repartition(n_parts)
    decode = _decode_partition(spec, tuple(null_markers), batch_rows)
    return chosen.mapInArrow(decode, sheet_schema(spec))


#: Columns of ``scan_batches`` besides those of the sheets.
BATCH_SHEET_TYPES = (("batch", "string"), ("kind", "string"), ("source_file", "string"), ("sheet_row", "int"),
                     ("headers", "array<string>"), ("missing", "array<string>"), ("fault", "string"))


def scan_batches(files: DataFrame, sheets: Mapping[str, tuple[SheetColumn, ...]], tasks: int) -> DataFrame:
    """Decode workbooks of several kinds, in which one faulty file stops no other.

    ``files`` has ``path``, ``content``, ``batch`` and ``kind``, a key of ``sheets``.  All records form one table with the
    columns of every kind.  After its records each file has a row without ``sheet_row``: the columns whose ``headers`` it
    has, the required headers that are ``missing``, and the ``fault`` if it can't be read.  A file with either may have
    some records, so leave out its batch.
    """
    names = list(dict.fromkeys(c.name for spec in sheets.values() for c in spec))
    types = [*BATCH_SHEET_TYPES, *[(n, "string") for n in names]]

    def records(file: dict) -> Iterator[dict]:
        spec = sheets[file["kind"]]
        known = {"batch": file["batch"], "kind": file["kind"], "source_file": file["path"]}
        about: dict = {"headers": [], "missing": []}
        try:
            found = _match_headers(dict(next(iter_sheet_rows(file["content"]), (1, {}))[1]), spec)
            about["headers"] = [name for name, at in found.items() if at is not None]
            for _, row, *values in decode_workbook(file["path"], file["content"], spec):
                yield known | {"sheet_row": row} | dict(zip((c.name for c in spec), values))
        except WorkbookHeaderError as error:
            about["missing"] = error.missing
        except UNREADABLE as error:
            about["fault"] = f"{type(error).__name__}: {error}"
        yield known | about

    def decode(batches):
        import pyarrow as pa

        kinds = {"string": pa.string(), "int": pa.int32(), "array<string>": pa.list_(pa.string())}
        schema = pa.schema([(name, kinds[kind]) for name, kind in types])
        for batch in batches:
            for file in batch.to_pylist():
                rows = records(file)
                while part := list(islice(rows, 8192)):
                    yield pa.RecordBatch.from_pylist(part, schema)

    chosen = files.select("path", "content", "batch", "kind").where(F.col("kind").isin(*sheets))
    return chosen.repartition(tasks).mapInArrow(decode, ", ".join(f"{name} {kind}" for name, kind in types))


def scan_order_workbooks(files: DataFrame, spec: tuple[SheetColumn, ...] = ORDER_SHEET, **kw) -> DataFrame:
    """Order-export workbooks (file names starting ``orders_``) as one table."""
    return scan_workbooks(files, spec, ORDERS_PREFIX, **kw)


def scan_payment_workbooks(files: DataFrame, spec: tuple[SheetColumn, ...] = PAYMENT_SHEET, **kw) -> DataFrame:
    """Payment-export workbooks (file names starting ``payments_``) as one table."""
    return scan_workbooks(files, spec, PAYMENTS_PREFIX, **kw)


# Executors decode with the functions of this module; ship them by value so that
# workers need only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
