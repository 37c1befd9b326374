"""Sheets of any layout: header, date column and number columns are found from the cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import SERIAL_ORIGIN
from tidemark.functions.names import joined_name
from tidemark.functions.numbers import parse_number

#: What the header of a date column contains, in any case.
DATE_WORDS = "date|time|year|month"
#: A column of one year, such as 2024 or the forecast 2025F.
YEAR = "^[0-9]{4}F?$"
#: Spreadsheet day numbers that count as dates.
LAST_DAY_NUMBER = 50_000


def _date(text):
    """A day, the last day of a month, or a spreadsheet day number."""
    whole = F.when(text.rlike(r"^[0-9]{1,5}(\.0+)?$"), text.try_cast("double").cast("int"))
    return F.coalesce(
        F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date")),
        F.when(text.rlike("^[0-9]{4}-[0-9]{2}$"), F.last_day(F.concat(text, F.lit("-01")).try_cast("date"))),
        F.when(whole.between(1, LAST_DAY_NUMBER), F.date_add(F.lit(SERIAL_ORIGIN), whole)),
    )


def layouts(cells: DataFrame) -> DataFrame:
    """``doc, sheet, head, key, dated``: each sheet's header row and the column that names its rows.

    The header is the first row of two or more cells of which one speaks of a
    date; that cell, the leftmost if there are several, heads the date column.
    Without one it is the first row with more than three years right of column 0,
    and the rows are named in column 0.  Sheets with neither have no layout.
    """
    dated = F.min(F.when(F.col("text").rlike(f"(?i){DATE_WORDS}"), F.col("col")))
    years = F.count_if((F.col("col") > 0) & F.col("text").rlike(YEAR))
    rows = cells.groupBy("doc", "sheet", "row").agg(F.count(F.lit(1)).alias("n"), dated.alias("key"), years.alias("years"))
    by_date = F.min(F.when((F.col("n") >= 2) & F.col("key").isNotNull(), F.struct("row", "key")))
    by_year = F.min(F.when(F.col("years") > 3, F.struct("row", F.lit(0).alias("key"))))
    found = rows.groupBy("doc", "sheet").agg(by_date.alias("by_date"), by_year.alias("by_year"))
    return found.withColumn("at", F.coalesce("by_date", "by_year")).where("at is not null").select(
        "doc", "sheet", F.col("at.row").alias("head"), F.col("at.key").alias("key"), F.col("by_date").isNotNull().alias("dated")
    )


def sheet_series(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc, sheet, row, col, series, date, value`` of every number with a date, and the sheets without a layout.

    Below a dated header, a row's date holds for the numbers under all other header
    cells but those with '%', which name the series.  Below a header of years, the
    text in column 0 names the series and the year gives the date, 1 January.
    Blank cells do not count.
    """
    cells = cells.withColumn("text", F.regexp_replace("text", r"^\s+|\s+$", "")).where("text <> ''")
    # Cells shrink so much when moved that Spark would merge most sheets into a few large tasks; a given number stays.
    cells = cells.repartition(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc", "sheet")
    found = layouts(cells)
    column, line = Window.partitionBy("doc", "sheet", "col"), Window.partitionBy("doc", "sheet", "row")
    placed = (
        cells.join(found, ["doc", "sheet"])
        .where("row >= head")
        .withColumn("header", F.max(F.when(F.col("row") == F.col("head"), F.col("text"))).over(column))
        .withColumn("label", F.max(F.when(F.col("col") == F.col("key"), F.col("text"))).over(line))
        .where("row > head and col <> key")
    )
    by_year = F.when(F.col("header").rlike(YEAR) & F.col("label").isNotNull(), F.make_date(F.left("header", F.lit(4)).try_cast("int"), F.lit(1), F.lit(1)))
    by_date = F.when(~F.col("header").contains("%"), _date(F.col("label")))
    series = placed.select(
        "doc",
        "sheet",
        "row",
        "col",
        joined_name(F.when(F.col("dated"), F.col("header")).otherwise(F.col("label"))).alias("series"),
        F.when(F.col("dated"), by_date).otherwise(by_year).alias("date"),
        parse_number(F.col("text")).alias("value"),
    ).where("date is not null and value is not null")
    return series, cells.select("doc", "sheet").distinct().join(found, ["doc", "sheet"], "left_anti")
