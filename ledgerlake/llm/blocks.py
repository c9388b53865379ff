"""Blocks of documents that fit a worker's memory, and numbers in the place of their words.

Work that compares the words of all documents runs block by block. Blocks exchange only what they
have in common: each tells the hashes it holds, and is told which of them others hold as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.ranges import key_bounds, range_of

BLOCK_BYTES = 8 << 20
MOST_BOUNDS = 2000


def in_key_order(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``block``: blocks follow one another in ascending key order; rows of one key share a block.

    Blocks hold about ``block_bytes`` of text each. At most MOST_BOUNDS ranges have bounds of their
    own; larger tables cut every range evenly by key. key: an integer column; null keys come first.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    bounds = key_bounds(docs, key, min(blocks, MOST_BOUNDS))
    if not bounds:
        return docs.withColumn("block", F.lit(0).cast("bigint"))
    cuts = -(-blocks // len(bounds))
    at = range_of(F.col(key), bounds)
    low = F.get(F.array(*[F.lit(float(b)) for b in [bounds[0] - 1, *bounds]]), at)
    high = F.get(F.array(*[F.lit(float(b)) for b in bounds]), at)
    part = F.least(F.greatest(F.floor((F.col(key) - low) / (high - low + 1) * cuts), F.lit(0)), F.lit(cuts - 1))
    return docs.withColumn("block", F.coalesce(at * F.lit(cuts).cast("bigint") + part, F.lit(0).cast("bigint")))


def spread(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``block``: documents dealt evenly, by a hash of their key, over blocks of about ``block_bytes``."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return docs.withColumn("block", F.pmod(F.xxhash64(key, F.length(text)), F.lit(-(-size // block_bytes) or 1)))


def word_hashes(words: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process: eight bytes are mixed in at a time."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1]
    padded = (data.to_pybytes() if data else b"") + bytes(8)
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    at, left = ends[:-1].astype(np.int64), np.diff(ends).astype(np.int64)
    hashes, live = left.astype(np.uint64), np.flatnonzero(left)
    while live.size:
        spare = np.maximum(8 - left[live], 0).astype(np.uint64) * np.uint64(8)
        hashes[live] = mixed(hashes[live], eight[at[live]] << spare)
        at[live] += 8
        left[live] -= 8
        live = live[left[live] > 0]
    return hashes


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two, in their order."""
    h = a ^ (a >> np.uint64(29))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h += b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def held_by(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the known ones."""
    if not known.size:
        return np.zeros(values.shape, bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), known.size - 1)] == values
