"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; two texts are linked when few of them differ. Cut into six blocks, two
fingerprints that differ in at most four bits agree in two blocks at least. So every distinct
fingerprint goes to the 15 shards named by its pairs of blocks, and each shard's BK-tree is searched
where the shard's members meet. No tree is larger than CELL_PRINTS allows: larger shards are split
into cells, and every pair of cells has a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bktree import links
from ledgerlake.llm.text import ascii_lower, full_text, shingle_hashes, words
from ledgerlake.operators.graph import connected_components
from ledgerlake.session import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
CELL_PRINTS = 10_000
HASHES_AT_ONCE = 1 << 20


def majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """For each list of 64-bit hashes the number whose bits are set in over half of them."""
    values = hashes.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))
    prints = np.zeros(len(hashes), np.int64)
    start = 0
    for i, end in enumerate(ends):
        counts = np.zeros(64, np.int64)
        for at in range(start, end, HASHES_AT_ONCE):
            part = values[at:min(end, at + HASHES_AT_ONCE)]
            counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        prints[i] = np.packbits(counts * 2 > end - start).view(np.int64)[0]
        start = end
    return prints


def _add_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array(majority_bits(batch.column(1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "print"])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``print``, the SimHash of the text's word shingles, of each document.

    A text without words has the fingerprint 0.
    """
    tokens = words(ascii_lower(full_text(text)))
    hashed = docs.select(F.col(key).alias("id"), shingle_hashes(tokens, shingle).alias("hashes"))
    kind = hashed.schema["id"].dataType.simpleString()
    return hashed.mapInArrow(_add_prints, f"id {kind}, print bigint")


def _shards(prints: Column, radius: int) -> Column:
    """Names of the shards of a fingerprint: all pairs of its radius + 2 blocks, with their bits."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    pairs = [signed(a | b) for a, b in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), prints.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(pairs)])


def _tree_links(radius: int):
    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def linked(shards: pa.Array) -> pa.Array:
        prints = shards.flatten().to_numpy(zero_copy_only=False)
        sizes = shards.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        member, first = links(prints.view(np.uint64), sizes, radius)
        pairs = pa.StructArray.from_arrays([pa.array(prints[member]), pa.array(prints[first])], ["a", "b"])
        ends = np.searchsorted(member, np.concatenate([[0], np.cumsum(sizes)]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
    return linked


def print_links(prints: DataFrame, radius: int = MAX_BITS, cell_prints: int = CELL_PRINTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of one another.

    prints: one column ``print`` without repeats. Groups of linked fingerprints come out as stars,
    so their links grow with their members and not with their pairs.
    """
    placed = prints.select("print", F.explode(_shards(F.col("print"), radius)).alias("shard"))
    shared = (placed.groupBy("shard").count().where("count > 1")
              .select("shard", F.ceil(F.col("count") / cell_prints).cast("int").alias("cells")))
    cell = F.pmod(F.xxhash64("print"), F.col("cells")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    members = (placed.join(shared, "shard").withColumn("cell", cell).withColumn("other", other)
               .groupBy("shard", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"))
               .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))
    return members.select(F.explode(_tree_links(radius)(F.col("prints"))).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One row per document: ``key``, ``print`` and ``component_id``, the smallest key that chains
    of linked documents reach from it.

    Texts without words share the fingerprint 0 and are linked like any others. Rows with a null
    key join their group but never name it; a group of such rows only has a null ``component_id``.
    """
    shared_dir(docs.sparkSession)
    printed = fingerprints(docs, key, text, shingle).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("id").alias("first_id")).checkpoint()
    edges = print_links(distinct.select("print"), radius).checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = connected_components(nodes, edges).select(F.col("node").alias("print"), "component")
    named = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (printed.join(named.join(ids, "component").select("print", "component_id"), "print")
            .select(F.col("id").alias(key), "print", "component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest key, with all its columns.

    Rows are told apart by key and text together: different texts under one key, or under none, are
    different documents, and of rows equal in both one stays.
    """
    row = F.struct(F.col(key).alias("key"), F.md5(F.col(text).cast("binary")).alias("digest"))
    groups = near_duplicates(docs.select(row.alias("row"), text), "row", text, shingle, radius)
    first = groups.where(F.col("row") == F.col("component_id")).select("row").distinct()
    once = docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc")).dropDuplicates(["row"])
    return once.join(first, "row", "left_semi").select("doc.*")
