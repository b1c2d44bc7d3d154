"""The report layout: detail rows, head subtotals, grand total, date and title.

Layout rules:

* detail rows are the ASMs with positive money in at least one channel, sorted
  by head, then ASM, in binary order;
* each head's details are followed by its subtotal, labelled ``<head> Total``,
  summing all six measures (outlet counts are added up, not recounted);
* one grand total comes last, labelled ``Grand Total``; its PG-5 money and
  total money also include the unmatched payments, its outlet counts do not;
* with no detail rows the report is empty, even when unmatched money exists;
* ASM is the empty string on total rows, and ``line_no`` numbers rows from 1.

The three levels come from one ``GROUPING SETS`` aggregate over the detail rows
plus the unmatched bucket (which reaches only the grand total).  Its input is one
row per reported ASM, so the report is as small as the territory map however
large the exports are; the numbering window runs over that small result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions.dates import date_label, title
from payrecon.functions.money import as_total
from payrecon.operators.summary import MEASURES, is_active, is_bucket

REPORT_COLUMNS = ("line_no", "row_kind", "head", "asm", *MEASURES)
GRAND_TOTAL_LABEL = "Grand Total"
SUBTOTAL_SUFFIX = " Total"

#: The report's columns under the headers a reader of the workbook version knows.
DISPLAY_HEADERS = {
    "head": "Head",
    "asm": "ASM",
    "ftd_pg2": "FTD PG-2",
    "outlets_pg2": "Outlet Count PG-2",
    "ftd_pg5": "FTD PG-5",
    "outlets_pg5": "Outlet Count PG-5",
    "total_pg": "Total PG",
    "total_outlets": "Total Outlet Count",
}


def report_levels(per_asm: DataFrame, keys: Sequence[str] = (), more: Sequence[str] = ()) -> DataFrame:
    """Detail (gid 0), head (gid 1) and grand (gid 3) rows before labelling."""
    rows = per_asm.where(is_bucket() | is_active()).withColumn("_real", F.when(is_bucket(), 0).otherwise(1))
    sets = [[*keys, "head", "asm"], [*keys, "head"], [*keys]]
    levels = rows.groupingSets(sets, *keys, "head", "asm").agg(
        *[
            (as_total(F.sum(m)) if m in ("ftd_pg2", "ftd_pg5", "total_pg", *more) else F.sum(m).cast("bigint")).alias(m)
            for m in (*MEASURES, *more)
        ],
        F.sum("_real").alias("_reals"),
        F.grouping_id().alias("_gid"),
    )
    # keep levels that cover at least one reported ASM: this drops the bucket's
    # own detail and head rows, and the grand total of an empty report
    return levels.where(F.col("_reals") > 0).drop("_reals")


def _gid_level(keys: Sequence[str]) -> Column:
    # grouping_id counts keys too; the low two bits belong to (head, asm)
    return F.col("_gid").bitwiseAND(F.lit(3))


def layout(levels: DataFrame, keys: Sequence[str] = (), more: Sequence[str] = ()) -> DataFrame:
    level = _gid_level(keys)
    is_grand = level == 3
    order = Window.partitionBy(*keys).orderBy(
        is_grand.cast("int"), F.col("head"), level, F.col("asm")
    ) if keys else Window.orderBy(is_grand.cast("int"), F.col("head"), level, F.col("asm"))
    return levels.select(
        *keys,
        F.row_number().over(order).cast("int").alias("line_no"),
        F.when(level == 0, "detail").when(level == 1, "subtotal").otherwise("grand_total").alias("row_kind"),
        F.when(level == 0, F.col("head"))
        .when(level == 1, F.concat(F.col("head"), F.lit(SUBTOTAL_SUFFIX)))
        .otherwise(F.lit(GRAND_TOTAL_LABEL))
        .alias("head"),
        F.when(level == 0, F.col("asm")).otherwise(F.lit("")).alias("asm"),
        *MEASURES, *more,
    )


def report(per_asm: DataFrame, keys: Sequence[str] = (), more: Sequence[str] = ()) -> DataFrame:
    """The full report from per-ASM totals (unmatched bucket included), with ``more`` money columns added up alike."""
    return layout(report_levels(per_asm, keys, more), keys, more)


def head_subtotals(per_asm: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    levels = report_levels(per_asm, keys).where(_gid_level(keys) == 1)
    return levels.select(*keys, "head", F.concat(F.col("head"), F.lit(SUBTOTAL_SUFFIX)).alias("label"), *MEASURES)


def grand_total(per_asm: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return report_levels(per_asm, keys).where(_gid_level(keys) == 3).select(*keys, *MEASURES)


def report_date(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The first valid order date in file order over all orders, and its label; nulls if none.

    Rows without a valid date get no ordering value, so ``min_by`` skips them;
    the date is parsed once per row, inside the aggregate (a separate filter
    would parse it a second time).
    """
    dated = F.when(F.col("added_date").isNotNull(), F.col("row_order"))
    first = orders.groupBy(*keys).agg(F.min_by("added_date", dated).alias("report_date"))
    return first.select(*keys, "report_date", date_label("report_date").alias("date_label"))


def report_title(orders: DataFrame, as_of: _dt.date | str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """The title row: the report date (or ``as_of``, default today, when there is none), label and title."""
    return titled(report_date(orders, keys).drop("date_label"), as_of)


def titled(dates: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """``dates`` with a ``report_date`` in every row, its label and the title."""
    fallback = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    dated = dates.withColumn("report_date", F.coalesce(F.to_date("report_date"), fallback))
    return dated.withColumn("date_label", date_label("report_date")).withColumn("title", title(F.col("date_label")))


def with_display_headers(report_df: DataFrame) -> DataFrame:
    return report_df.select(*[F.col(c).alias(DISPLAY_HEADERS.get(c, c)) for c in report_df.columns])


#: Writer options under which a head with a trailing space stays its own head.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Types of the report's columns, for reading a written report back.
REPORT_TYPES = {
    "title": "string", "line_no": "int", "row_kind": "string", "head": "string", "asm": "string",
    "ftd_pg2": "decimal(28,2)", "outlets_pg2": "bigint", "ftd_pg5": "decimal(28,2)", "outlets_pg5": "bigint",
    "total_pg": "decimal(28,2)", "total_outlets": "bigint",
}


def read_report_csv(spark, path: str) -> DataFrame:
    """Read a report written as CSV with display headers back to canonical names and types."""
    raw = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    canonical = {v: k for k, v in DISPLAY_HEADERS.items()}
    cols = []
    for header in raw.columns:
        name = canonical.get(header, header)
        col = F.col(f"`{header}`").cast(REPORT_TYPES.get(name, "string"))
        if name == "asm":
            col = F.coalesce(col, F.lit(""))
        cols.append(col.alias(name))
    return raw.select(*cols)


def write_report(report_df: DataFrame, title_text: str, path: str, fmt: str = "parquet",
                 display_headers: bool = False) -> None:
    """Write the report with its title line to the folder ``path``, in place of what it held.

    Every row carries the title, so the output stays one self-describing table.
    The report is small (bounded by the territory map), so it is written as one file.
    """
    out = report_df.select(F.lit(title_text).alias("title"), *report_df.columns)
    if display_headers:
        out = with_display_headers(out)
    writer = out.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        # names keep their spaces: a head with a trailing space is its own head
        writer.option("header", True).options(**KEEP_SPACES).csv(path)
    else:
        writer.format(fmt).save(path)


def write_printed_reports(report_df: DataFrame, titles: DataFrame, key: str, path: str) -> None:
    """Write one comma-separated text file per value of ``key``: title line, headers, then the rows.

    ``titles`` has one row per report, also for those without rows.  A report written before for
    the same value is replaced whole; those of other values stay.
    """
    shown = [F.col(c).cast("string").alias(c) for c in DISPLAY_HEADERS]
    rows = report_df.select(key, F.col("line_no").alias("line"), F.to_csv(F.struct(*shown), KEEP_SPACES).alias("value"))
    headers = ",".join(DISPLAY_HEADERS.values())
    top = F.inline(F.array(
        F.struct(F.lit(-1).alias("line"), F.col("title").alias("value")),
        F.struct(F.lit(0).alias("line"), F.lit(headers).alias("value")),
    ))
    lines = titles.select(key, top).unionByName(rows).repartition(key).sortWithinPartitions(key, "line")
    lines.select(key, "value").write.partitionBy(key).mode("overwrite").option("partitionOverwriteMode", "dynamic").text(path)
