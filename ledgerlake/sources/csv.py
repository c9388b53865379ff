"""Semicolon-separated CSV: feed scans and report export and import.

Feeds are read with every column as text and cast explicitly; schemas are
never inferred. Exports write a header, ``;`` separators, CRLF line ends,
NULL as an empty field and decimals in plain notation, without trimming
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from ledgerlake.operators.joins import broadcast_if_small

# The 128 characters of code page 866 above ASCII, in byte order 0x80-0xFF,
# and the ISO-8859-1 characters that stand for the same bytes.
CP866_HIGH = bytes(range(0x80, 0x100)).decode("cp866")
LATIN1_HIGH = "".join(chr(c) for c in range(0x80, 0x100))

PLACES = ("file", "_block", "_at")      # columns that tell where a line stands


def _text_schema(names) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def _places(wanted: bool) -> list[Column]:
    """Where each line stands, for ``number_lines``."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_at")] if wanted else []


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of a scan that was asked for ``places``, however its files were split.

    ``line`` counts from 1 within ``file``, the header left out; ``line_no`` counts on over all files in
    the order of their paths. Each task reads its blocks from front to back, so the lines of a block
    follow from the block's first line and the counts of the blocks before it; only these go round.
    """
    blocks = lines.groupBy("file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = lambda w: F.coalesce(F.sum("_n").over(w.orderBy("file", "_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = blocks.select("file", "_block", "_first", before(Window.partitionBy("file")).alias("_in_file"),
                            before(Window.partitionBy()).alias("_in_all"))
    place = F.col("_at") - F.col("_first") + 1
    return (lines.join(broadcast_if_small(offsets), ["file", "_block"])
            .withColumns({"line": place + F.col("_in_file"), "line_no": place + F.col("_in_all")})
            .drop("_block", "_at", "_first", "_in_file", "_in_all"))


def read_positional(spark: SparkSession, path: str, schema: StructType, places: bool = False) -> DataFrame:
    """Read a ``;`` CSV by column position, discarding its header names.

    Every field is read as text; a line with another number of fields fails
    the read, whichever columns are selected from it. Empty text
    stays empty text (``NA`` and ``NULL`` stay text too); other columns are
    cast to ``schema``, where an empty field becomes NULL.
    """
    raw = (spark.read.schema(_text_schema([f.name for f in schema.fields]))
           .option("sep", ";").option("header", True).option("mode", "FAILFAST")
           .option("recursiveFileLookup", True).option("enforceSchema", True).option("encoding", "UTF-8")
           .option("columnPruning", False)
           .csv(path))
    return raw.select(*[_cast_field(f) for f in schema.fields], *_places(places))


def _cast_field(field: StructField):
    col = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.coalesce(col, F.lit("")).alias(field.name)
    return F.when(col == "", None).otherwise(col).cast(field.dataType).alias(field.name)


def read_cp866(spark: SparkSession, path: str, schema: StructType, places: bool = False) -> DataFrame:
    """Read a ``;`` CSV delivered in code page 866.

    Bytes are read as ISO-8859-1 (one character per byte) and the upper
    half is mapped to the cp866 characters with ``translate``, so decoding
    runs inside the JVM with no codec configuration.
    """
    raw = (spark.read.schema(_text_schema([f.name for f in schema.fields]))
           .option("sep", ";").option("header", True).option("mode", "FAILFAST")
           .option("encoding", "ISO-8859-1").option("columnPruning", False).csv(path))
    decoded = raw.select(*[F.translate(F.col(f.name), LATIN1_HIGH, CP866_HIGH).alias(f.name)
                           for f in schema.fields], *_places(places))
    return decoded.select(*[_cast_field(f) for f in schema.fields], *(PLACES if places else ()))


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as ``;`` CSV with a header into folder ``path``; returns rows written.

    ``single_file`` gathers the rows into one file; use it only for small
    outputs such as a report.
    """
    texts = df.select(*[
        (F.col(f.name).cast("string") if isinstance(f.dataType, DecimalType) else F.col(f.name))
        .alias(f.name) for f in df.schema.fields])
    if single_file:
        texts = texts.coalesce(1)
    obs = Observation()
    counted = texts.observe(obs, F.count(F.lit(1)).alias("n"))
    (counted.write.mode("overwrite").option("sep", ";").option("header", True)
     .option("lineSep", "\r\n").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8").csv(path))
    return int(obs.get.get("n") or 0)


def read_by_header(spark: SparkSession, path: str, schema: StructType,
                   strict_names: bool = True, line_sep: str | None = "\r\n", places: bool = False) -> DataFrame:
    """Read a ``;`` CSV binding columns by header name and cast them to ``schema``.

    Names are matched without regard to case. Reordered columns load; missing
    ones become NULL; an unknown name fails before anything is read. Exactly
    empty fields are NULL; other text is kept as is. Without ``line_sep`` any
    usual line end counts.
    """
    reader = spark.read.option("sep", ";").option("header", True)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    header = [n.lower() for n in reader.csv(path).columns]
    unknown = [n for n in header if n not in schema.fieldNames()]
    if strict_names and unknown:
        raise ValueError(f"unknown columns in {path}: {unknown}")
    raw = (reader.schema(_text_schema(header)).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST")
           .option("columnPruning", False).csv(path))
    return raw.select(*[
        (F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).cast(f.dataType)
         if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields], *_places(places))
