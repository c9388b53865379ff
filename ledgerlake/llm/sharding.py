"""Reproducible shuffled shards: row numbers go through a keyed permutation.

Shard and slot are computed from a row's number in key order, so any worker can tell where a row
went, and which row a shard holds at a slot, without a lookup table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.permutation import Shuffle
from ledgerlake.llm.ranges import key_bounds, partitions, range_of


def number_rows(df: DataFrame, key: str, into: str = "row_number") -> tuple[DataFrame, int]:
    """Number the rows from 0 in ascending key order, null keys first; also return their count.

    Rows that share a key are told apart by a hash of all their columns; equal rows can't be told
    apart, and share out their numbers in any order. Rows are numbered within key ranges, and the
    ranges' counts (one number each) give the offsets.
    """
    bounds = key_bounds(df, key, 4 * partitions(df))
    at = range_of(F.col(key), bounds)
    counts = dict(df.groupBy(at.alias("at")).count().collect())
    totals = list(accumulate((counts.get(i, 0) for i in range(len(bounds) + 1)), initial=0))
    rows = df.select(F.struct("*").alias("row"), at.alias("at"))
    order = Window.partitionBy("at").orderBy(F.col(f"row.`{key}`").asc_nulls_first(), F.xxhash64("row"))
    offset = F.get(F.array(*[F.lit(t) for t in totals]), F.col("at"))
    number = (F.row_number().over(order) - 1 + offset).cast("long")
    kept = [F.col(f"row.`{c}`") for c in df.columns if c != into]
    return rows.select(*kept, number.alias(into)), totals[-1]


def shard(df: DataFrame, shards: int, key: str = "doc_id", seed: str = "shards") -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 within each shard).

    Shard sizes differ by one row at most. The same rows, seed and number of shards give the same
    shards on every run, however the table is partitioned. An empty table stays empty.
    """
    numbered, n = number_rows(df, key, "__row_number")
    place = Shuffle(df.sparkSession, n, seed).place(F.col("__row_number"))
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    return (numbered.select(*kept, place.alias("__place"))
            .select(*kept, (F.col("__place") % shards).cast("int").alias("shard"),
                    F.call_function("div", F.col("__place"), F.lit(shards)).alias("slot")))
