"""Token-id files with random access: directly addressable codes in document order.

Ids are cut into chunks of eight bits. The first level holds every id's lowest chunk and one bit
that tells whether the id goes on; the next level holds the second chunks of those that do, and so
on. A directory of counts per 512 bits gives the place of an id's next chunk, so any token is read
by a few look-ups and no block is decoded.

The files are Parquet with one row per document (key, range, n_tokens, codes); each key range is one
file, in ascending order.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.pieces import TAIL, Memo, pieces
from ledgerlake.llm.ranges import key_bounds, partitions, range_of
from ledgerlake.llm.text import full_text

BLOCK = 64                        # bytes of a continuation bitmap per directory entry


def pack(ids: np.ndarray) -> bytes:
    """Code ids level by level: their number, then chunks, bitmap and directory of each level."""
    out = []
    while True:
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK), dtype=np.uint32) \
            if len(bits) else np.empty(0, np.uint32)
        ranks = (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4")
        out += [np.uint32(len(ids)).astype("<u4").tobytes(), (ids & 0xFF).astype(np.uint8).tobytes(),
                bits.tobytes(), ranks.tobytes()]
        if not more.any():
            return b"".join(out)
        ids = ids[more] >> 8


def _levels(codes: bytes):
    """(chunks, bitmap, directory) of each level, as views of the bytes."""
    at = 0
    while at < len(codes):
        n = int.from_bytes(codes[at:at + 4], "little")
        size = -(-n // 8)
        ends = np.cumsum([at + 4, n, size, 4 * -(-size // BLOCK)])
        chunks, bits, ranks = (memoryview(codes)[a:b] for a, b in zip(ends, ends[1:]))
        yield np.frombuffer(chunks, np.uint8), np.frombuffer(bits, np.uint8), np.frombuffer(ranks, "<u4")
        at = int(ends[-1])


def token_at(codes: bytes, i: int) -> int:
    """The i-th id, without decoding any other."""
    value = shift = 0
    for chunks, bits, ranks in _levels(codes):
        value |= int(chunks[i]) << shift
        byte, bit = divmod(i, 8)
        if not bits[byte] >> bit & 1:
            break
        block = byte // BLOCK
        before = np.bitwise_count(bits[block * BLOCK:byte]).sum(dtype=np.int64)
        i = int(ranks[block] + before) + (int(bits[byte]) & (1 << bit) - 1).bit_count()
        shift += 8
    return value


def unpack(codes: bytes) -> np.ndarray:
    """All ids, as little-endian unsigned 32-bit integers."""
    ids = np.empty(0, "<u4")
    for chunks, bits, _ in reversed(list(_levels(codes))):
        longer, ids = ids, chunks.astype("<u4")
        if longer.size:
            ids[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= longer << 8
    return ids


LATIN = re.compile("[\0-\u012f\u0131-\u024f]+")    # all but the dotted capital I


class PieceTokenizer:
    """A vocabulary of the tokenizers library that drops white space, with remembered pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.pieces, self.stems = Memo(900_000), Memo(800_000)

    @staticmethod
    def _stem_and_tail(piece: str) -> tuple[str, str]:
        """Part the signs after a word from it, so that the word is learned once for all of them.

        The vocabulary ignores case. Small letters are made here only where they can't depend on the
        library: in Latin words of letters only, as special tokens are told apart by case.
        """
        stem = piece.rstrip(TAIL)
        if not stem[-1:].lower().isalpha():
            return piece, ""
        word = stem.lstrip(" ")
        return word.lower() if word.isalpha() and LATIN.fullmatch(word) else word, piece[len(stem):]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, stems: list[str]) -> dict[str, bytes]:
        """Encode stems. Those of letters only are one word each, and go through in one call."""
        single = [s for s in stems if s.isalpha() and LATIN.fullmatch(s)]
        ids = self._ids(" ".join(single))
        ends = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
        packed = ids.tobytes()
        learned = {s: packed[a:b] for s, (a, b) in zip(single, pairwise(ends), strict=True)}
        return learned | {s: self._ids(s).tobytes() for s in stems if s not in learned}

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed as little-endian unsigned 32-bit integers."""
        cut, known, stems = pieces(text), self.pieces, self.stems
        known.make_room()
        stems.make_room()
        ids = list(map(known.get, cut))
        missing = {cut[i] for i, found in enumerate(ids) if found is None}
        parted = {p: self._stem_and_tail(p) for p in missing}
        if new := list({s for pair in parted.values() for s in pair if s and s not in stems}):
            stems |= self._learn(new)
        known |= {p: stems.get(stem, b"") + stems.get(tail, b"") for p, (stem, tail) in parted.items()}
        ids = b"".join([known[cut[i]] if found is None else found for i, found in enumerate(ids)])
        known.forget_long(missing)
        stems.forget_long(new)
        return ids


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker process and file."""
    return PieceTokenizer(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add the end id and write the codes in ascending key order.

    tokenizer: path of the vocabulary file, readable on every executor. A null text counts as empty
    and has the end id only. key: an integer column; null keys come first.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def codes(texts: pa.Array) -> pa.Array:
        encode = piece_tokenizer(tokenizer).encode
        return pa.array([pack(np.frombuffer(encode(t) + end, "<u4")) for t in texts.to_pylist()], pa.binary())

    parts = partitions(docs)
    bounds = key_bounds(docs, key, parts)
    (docs.select(F.col(key).alias("key"), codes(full_text(text)).alias("codes"))
     .withColumn("range", range_of(F.col("key"), bounds))
     .repartitionById(max(1, len(bounds)), F.col("range")).sortWithinPartitions("key", "codes")
     .write.option("compression", "zstd").parquet(folder))


@F.arrow_udf(T.StructType().add("n_tokens", T.LongType()).add("crc32", T.LongType()))
def token_digest(codes: pa.Array) -> pa.Array:
    """Number and CRC-32 of a document's ids."""
    ids = [unpack(c) for c in codes.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([len(i) for i in ids], pa.int64()),
                                       pa.array([crc32(i.tobytes()) for i in ids], pa.int64())], ["n_tokens", "crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: key, start (ids of all documents before it), n_tokens and
    ids_crc32. Starts are summed within each file and then over the files, one number for each.
    """
    rows = (spark.read.parquet(folder)
            .select("key", "range", F.col("_metadata.row_index").alias("at"), token_digest("codes").alias("ids"))
            .select("key", "range", "at", "ids.n_tokens", "ids.crc32"))
    within = Window.partitionBy("range").orderBy("at")
    counted = rows.withColumn("upto", F.sum("n_tokens").over(within)).checkpoint()
    files = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counted.groupBy("range").agg(F.max("upto").alias("total"))
               .select("range", F.coalesce(F.sum("total").over(files), F.lit(0)).alias("before")))
    return (counted.join(F.broadcast(offsets), "range")
            .select("key", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens",
                    F.col("crc32").alias("ids_crc32")))
