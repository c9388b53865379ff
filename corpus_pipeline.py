"""Corpus preparation from raw documents to token ids, in five stages.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the same
columns; the last one adds their token ids. Stages are written as Parquet in between, so a lost
executor never sets the run back by more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, mixing, quality, queries, simhash, surrogates
from ledgerlake.session import new_run_dir


def _with_text(docs: DataFrame, change: Callable[[DataFrame], DataFrame], text: str) -> DataFrame:
    """The documents that ``change`` returns, with the column ``text`` of its result as their text.

    ``change`` sees the other columns as one, so none of them can clash with those that it adds.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"])
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return change(docs.select(others.alias("doc"), "text")).select(
        *[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and documents that fail the rules or lose too much text."""
    return _with_text(docs, lambda rows: quality.judge(rows).where("kept"), "clean_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return _with_text(docs, lambda rows: surrogates.replace_entities(rows, queries.SURROGATE_KEY), "text")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or repeatedly."""
    return mixing.take_mix(docs, queries.SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the byte-level token ids, packed as little-endian unsigned 32-bit integers, and their number."""
    coded = bpe.encode_documents(docs, queries.vocabulary("byte_bpe_50k.json"))
    return coded.withColumn("n_tokens", F.call_function("div", F.octet_length("ids"), F.lit(4)))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs, base = queries.documents(spark, folder), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        target = f"{base}/stage-{number}"
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
