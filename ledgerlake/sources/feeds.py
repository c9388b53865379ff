"""Read the raw ledger feeds from a folder of Parquet or CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerlake.functions.dates import parse_feed_date
from ledgerlake.schemas import FEEDS
from ledgerlake.sources import csv

STAMPS = ("load_date", "line_no")       # told by the delivery, not by its files


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed, read with its declared schema (never inferred)."""
    return spark.read.schema(FEEDS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Feeds:
    """The six feeds of one delivery folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return read_feed(self.spark, self.folder, name)
        raise AttributeError(name)


class CsvFeeds:
    """The six feeds of one delivery as ``;`` CSV files, read lazily by name.

    FOLDER/NAME.csv is a file or a folder of files. Columns are taken by position, those of the chart of
    accounts by header name; the currency feed is in code page 866. Dates are year-month-day or
    day-month-year. Files with a date (year-month-day) in their path were delivered on that day, others
    on ``day``; ``line_no`` counts the lines of a feed, file after file.
    """

    def __init__(self, spark: SparkSession, folder: str, day: dt.date):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.day = day

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FEEDS:
            raise AttributeError(name)
        return self.numbered(name).select(*FEEDS[name].fieldNames())

    def numbered(self, name: str) -> DataFrame:
        """The feed with ``load_date``, ``line_no``, and each line's ``file`` and ``line`` in it."""
        fields = [f for f in FEEDS[name].fields if f.name not in STAMPS]
        # Dates are read as text first, as their layouts differ.
        layout = StructType([StructField(f.name, StringType()) if isinstance(f.dataType, DateType) else f
                             for f in fields])
        path = f"{self.folder}/{name}.csv"
        if name == "ledger_account":
            lines = csv.read_by_header(self.spark, path, layout, line_sep=None, places=True)
        else:
            read = csv.read_cp866 if name == "currency_version" else csv.read_positional
            lines = read(self.spark, path, layout, places=True)
        below = F.substring_index("file", f"{name}.csv", -1)
        day = F.coalesce(F.try_to_date(F.regexp_extract(below, r".*(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd"), F.lit(self.day))
        return csv.number_lines(lines).select(
            *[_date(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DateType) else f.name for f in fields],
            day.alias("load_date"), "line_no", "file", "line")


def _date(text: Column) -> Column:
    return F.coalesce(parse_feed_date(text), F.try_to_date(text, "dd-MM-yyyy"))
