"""Key ranges of about equal size, for work that needs a table's global order.

The bounds only balance the work: every result built on them is the same whatever they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_bounds(df: DataFrame, key: str, parts: int) -> list[int]:
    """At most ``parts`` ascending keys of the table; each is the largest key of its range.

    key: an integer column. An empty table, or one with null keys only, has no bounds.
    """
    steps = [i / parts for i in range(1, parts + 1)]
    row = df.agg(F.percentile_approx(key, steps, max(10_000, 20 * parts)), F.max(key)).first()
    return sorted({*(row[0] or []), *([] if row[1] is None else [row[1]])})


def text_bounds(df: DataFrame, key: str, parts: int, per_part: int = 50) -> list[str]:
    """At most ``parts - 1`` ascending bounds for a string column, read off a small sample.

    The sample grows with the number of ranges (``per_part`` keys for each), not with the table.
    """
    rows = max(1, df.count())
    taken = df.select(key).sample(min(1.0, parts * per_part / rows), seed=7).collect()
    keys = sorted(r[0] for r in taken)
    return sorted({keys[i * len(keys) // parts] for i in range(1, parts)}) if keys else []


def range_of(key: Column, bounds: list) -> Column:
    """Index of the first bound that isn't below the key, by binary search; 0 for a null key."""
    if not bounds:
        return F.lit(0)
    table = F.array(*[F.lit(b) for b in bounds])
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) < key, at + step).otherwise(at))
