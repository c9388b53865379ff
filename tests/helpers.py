"""Small-table builders and comparisons for the tests."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import FEEDS


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.00000001"))


def feed(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A feed frame with the feed's schema; missing columns are NULL."""
    schema = FEEDS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(r) for r in rows)
