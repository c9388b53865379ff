"""Warehouse tables as Parquet folders under one root.

Large tables are partitioned by their business date, so replacing a day
(or a report period) rewrites only that partition through Spark's dynamic
partition overwrite. A requested slice that recomputes to no rows is cleared
by overwriting its partition with an empty frame. Small dimension tables are
rewritten whole after their new contents are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.schemas import AUDIT_LOG, FORM101, REJECTED_LINE, SET_ASIDE_LINE, TABLES
from ledgerlake.session import shared_dir

# Tables that record what runs did; a reset leaves them as they are.
LOGS = ("audit_log", "rejected_line", "set_aside_line")

# Tables whose rows come out of a shuffle in few, large pieces already.
LARGE = ("posting", "turnover", "balance_mart")

CODEC = "zstd"

# Table name -> partition column (None: unpartitioned).
PARTITIONS: dict[str, str | None] = {
    "balance": "on_date",
    "account": "data_actual_date",
    "currency": None,
    "posting": "oper_date",
    "rate": None,
    "ledger": None,
    "turnover": "on_date",
    "balance_mart": "on_date",
    "form101": "from_date",
    "form101_copy": None,
    "audit_log": None,
    "rejected_line": None,
    "set_aside_line": None,
}

SCHEMAS: dict[str, StructType] = dict(TABLES, form101_copy=FORM101, audit_log=AUDIT_LOG,
                                      rejected_line=REJECTED_LINE, set_aside_line=SET_ASIDE_LINE)


class Warehouse:
    """Named tables of one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        shared_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> StructType:
        return SCHEMAS[name]

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists, asked of its Hadoop file system."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return bool(path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(path))

    def read(self, name: str) -> DataFrame:
        """The table's rows, or an empty frame of its schema if never written."""
        schema = self.schema(name)
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    def _conform(self, name: str, rows: DataFrame) -> DataFrame:
        schema = self.schema(name)
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _by_partition(self, name: str, rows: DataFrame) -> DataFrame:
        """Bring a partition's rows together before they are written, so that each partition gets a
        few files; Spark splits the large ones at its advisory size.

        That shuffles every row, so the ``LARGE`` tables go without: each task writes its own file into
        each partition.
        """
        part = PARTITIONS[name]
        return rows.hint("rebalance", F.col(part)) if part and name not in LARGE else rows

    def create(self, name: str) -> None:
        """Create the table empty unless it exists."""
        if not self.exists(name):
            writer = self.spark.createDataFrame([], self.schema(name)).write.mode("overwrite")
            part = PARTITIONS[name]
            if part:
                writer = writer.partitionBy(part)
            writer.parquet(self.path(name))

    def reset(self) -> None:
        """Leave every data table empty and typed, used, new or missing; the logs keep their rows.

        Each table is emptied by one overwrite with no rows, so a failure leaves it as it was or empty.
        """
        for name in SCHEMAS:
            if name in LOGS or not self.exists(name):
                self.create(name)
                continue
            writer = (self.spark.createDataFrame([], self.schema(name)).write.mode("overwrite")
                      .option("partitionOverwriteMode", "static"))
            part = PARTITIONS[name]
            (writer.partitionBy(part) if part else writer).parquet(self.path(name))

    def initialize(self) -> None:
        """Create every warehouse table empty and typed, leaving existing ones as they are."""
        for name in SCHEMAS:
            self.create(name)

    def overwrite(self, name: str, rows: DataFrame) -> int:
        """Replace the whole table; returns the rows written.

        The new contents are checkpointed first, so a table can be rewritten
        from its own rows.
        """
        rows = self._conform(name, rows).checkpoint(eager=True)
        writer = self._by_partition(name, rows).write.mode("overwrite").option("compression", CODEC)
        part = PARTITIONS[name]
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(name))
        return rows.count()

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows; returns how many were written."""
        self.create(name)
        obs = Observation()
        observed = self._by_partition(name, self._conform(name, rows)).observe(obs, F.count(F.lit(1)).alias("n"))
        writer = observed.write.mode("append").option("compression", CODEC)
        part = PARTITIONS[name]
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(name))
        return int(obs.get.get("n") or 0)

    def replace_slices(self, name: str, rows: DataFrame, values) -> int:
        """Replace the partitions ``values`` of a partitioned table with ``rows``.

        Partitions outside ``values`` are untouched; requested partitions with
        no new rows end up empty. Returns the rows written.
        """
        part = PARTITIONS[name]
        values = sorted(set(values))
        self.create(name)
        rows = self._by_partition(name, self._conform(name, rows).where(F.col(part).isin(*values)))
        obs = Observation()
        observed = rows.observe(obs, F.count(F.lit(1)).alias("n"),
                                F.collect_set(F.col(part)).alias("written"))
        (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
         .partitionBy(part).parquet(self.path(name)))
        result = obs.get
        empty = self.spark.createDataFrame(
            [], StructType([f for f in self.schema(name).fields if f.name != part]))
        for value in set(values).difference(result.get("written") or []):
            if self.exists(f"{name}/{part}={value}"):
                empty.write.mode("overwrite").parquet(f"{self.path(name)}/{part}={value}")
        return int(result.get("n") or 0)
