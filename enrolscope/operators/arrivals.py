"""Timeliness of the extract files: lines that arrive after their own month.

Each extract file is named for the month it delivers (``{fact}_{yyyymm}_{batch}.csv``,
revisions ending ``_rev1.csv``).  Lines dated in an earlier month are late; they
restate months that were already reported, so their share tells how far back
monthly figures keep moving.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILE_MONTH = r"_([0-9]{4})([0-9]{2})_"


def file_month(source_file):
    """``yyyy-MM`` of the month a file delivers, from its name; null if the name has none."""
    year = F.regexp_extract(source_file, _FILE_MONTH, 1)
    month = F.regexp_extract(source_file, _FILE_MONTH, 2)
    return F.when(year != "", F.concat(year, F.lit("-"), month))


def _month_index(month):
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def late_line_share(prepared: dict[str, DataFrame]) -> DataFrame:
    """Per fact and file month: dated lines, late lines, their share and mean lateness in months.

    Only prepared lines with a month count; a line is late when its month is before the
    month its file delivers.  The aggregation combines map-side, so it is one pass.
    """
    parts = [df.select(F.lit(fact).alias("fact"), file_month(F.col("source_file")).alias("file_month"), "month")
             for fact, df in prepared.items()]
    lines = reduce(DataFrame.unionByName, parts).where(F.col("month").isNotNull() & F.col("file_month").isNotNull())
    lag = _month_index(F.col("file_month")) - _month_index(F.col("month"))
    agg = lines.groupBy("fact", "file_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > 0).alias("late_lines"),
        F.avg(F.when(lag > 0, lag)).alias("mean_months_late"),
    )
    return agg.select("fact", "file_month", "lines", "late_lines",
                      (F.col("late_lines") / F.col("lines")).alias("late_share"), "mean_months_late")
