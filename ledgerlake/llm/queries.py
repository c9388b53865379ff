"""The corpus operators over a folder of tables, with the settings of a production run.

Each function takes (spark, folder) and works on the whole ``documents`` or ``pages`` table. Digests
stand for long results such as token ids, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    bpe,
    centroids,
    collocations,
    licenses,
    lzprints,
    mixing,
    quality,
    repeats,
    sharding,
    simhash,
    surrogates,
    tokenfiles,
    urlrules,
)
from ledgerlake.llm.text import full_text
from ledgerlake.session import new_run_dir, shared_dir

SURROGATE_KEY = "corpus"
SHARDS = 40
SOURCE_WEIGHTS = [5, 2, 1]
END_OF_DOCUMENT = 2
URL_RULES = [          # host, path, verdict
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in the place of personal data and secrets."""
    docs = documents(spark, folder).select("doc_id", "text")
    return surrogates.replace_entities(docs, SURROGATE_KEY)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's byte-level token ids and of their decoded text."""
    path = vocabulary("byte_bpe_50k.json")
    coded = bpe.encode_documents(documents(spark, folder).select("doc_id", "text"), path).drop("text")
    return bpe.decode_documents(coded, path).select(
        "doc_id", F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle over 40 shards of equal row counts."""
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(full_text("text")) + 16).cast("long").alias("size"),
        F.crc32(full_text("text").cast("binary")).alias("text_crc32"))
    return sharding.shard(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The longest allow or block rule that fits each page's URL, and the verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlrules.apply_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes from each document, repeats counted."""
    mixed = mixing.mix(documents(spark, folder), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("repeats")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether line-first cleaning keeps it."""
    return quality.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "kept_percent")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in a document."""
    return licenses.scan_licenses(documents(spark, folder))


def compression_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of each document, compared with an edited version and the next document."""
    return lzprints.compare_edited(documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as random-access token files and digest them as read back."""
    shared_dir(spark)
    target = new_run_dir(spark, "tokens")
    tokenfiles.write_token_files(documents(spark, folder), target, vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT)
    return tokenfiles.read_token_files(spark, target).withColumnRenamed("key", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of 20 words that stand earlier are taken out."""
    return repeats.remove_repeats(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding among 40, after five rounds of k-means on whole numbers."""
    return centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two to four words per language that hold together best."""
    return collocations.collocations(documents(spark, folder))
