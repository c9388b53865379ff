"""Fingerprints of texts by the phrases that Lempel-Ziv compression would find in them.

A text is parsed from left to right into the shortest phrases not seen before. Texts that compress
well together share many phrases, so the overlap of their phrase sets is a likeness much like that
of compression. A fingerprint holds the smallest hashes of the phrase set and estimates the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.ranges import key_bounds, partitions, range_of
from ledgerlake.llm.text import full_text

HASHES = 128
ROWS_AT_ONCE = 1000


def phrases(data: bytes, known: set[bytes], start: int = 0) -> tuple[list[bytes], int]:
    """Parse ``data`` from ``start`` on into phrases that aren't known yet, and add them to ``known``.

    Also returns where the rest begins that is a phrase seen before. With a phrase all its beginnings
    are known, so a phrase's length is searched for from the length of the one before it.
    """
    end, n, found = len(data), 1, []
    while start < end:
        n = min(n, end - start)
        phrase = data[start:start + n]
        if phrase in known:
            while phrase in known:
                n += 1
                if start + n > end:
                    return found, start
                phrase = data[start:start + n]
        else:
            while n > 1 and (shorter := data[start:start + n - 1]) not in known:
                n -= 1
                phrase = shorter
        known.add(phrase)
        found.append(phrase)
        start += n
    return found, start


def phrase_hashes(found: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(crc32, found), np.uint32, len(found)) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA77)
    hashes.sort()
    return hashes


def smallest(*hashes: np.ndarray) -> str:
    """The smallest different hashes in ascending order, eight hexadecimal digits each."""
    together = np.concatenate(hashes)
    together.sort()
    first = np.ones(len(together), bool)
    np.not_equal(together[1:], together[:-1], out=first[1:])
    return together[first][:HASHES].astype(">u4").tobytes().hex()


def fingerprint(text: str) -> str:
    """The smallest hashes of the text's phrases; "" for no text."""
    return smallest(phrase_hashes(phrases(text.encode(), set())[0]))


def common_start(a: bytes, b: bytes) -> int:
    """Length of the start that two strings have in common, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint_versions(text: str, edited: str) -> tuple[str, str]:
    """Fingerprints of two versions of a text; what they have in common at the start is parsed once."""
    a, b = text.encode(), edited.encode()
    same = common_start(a, b)
    known: set[bytes] = set()
    start, at = phrases(a[:same], known)
    rest, _ = phrases(a, known, at)
    known.difference_update(rest)
    other, _ = phrases(b, known, at)
    shared = phrase_hashes(start)
    return smallest(shared, phrase_hashes(rest)), smallest(shared, phrase_hashes(other))


def likeness(a: str, b: str) -> float:
    """Estimated overlap of two phrase sets, 0 to 1: the share of the smallest hashes of both
    together that each of them has. Two empty texts are alike, an empty and another one are not.
    """
    both = np.frombuffer(bytes.fromhex(a + b), ">u4").astype(np.uint32)
    if not both.size:
        return 1.0
    both.sort()
    shared = both[1:] == both[:-1]                  # a hash that both have stands there twice
    place = np.arange(1, both.size) - np.cumsum(shared) + 1
    different = both.size - int(shared.sum())
    return int((shared & (place <= HASHES)).sum()) / min(different, HASHES)


@F.arrow_udf(T.StringType())
def lz_fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint column of a text column; null counts as the empty text."""
    return pa.array([fingerprint(t or "") for t in texts.to_pylist()], pa.string())


@F.arrow_udf(T.DoubleType())
def lz_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprint columns."""
    return pa.array([likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())],
                    pa.float64())


def in_descending_order(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, list]:
    """Lay the documents out so that the next row of a part is the next one in descending key order.

    Returns the rows (key, text, part, guest, tie) and their order within a part; after the last
    document comes the first. Key ranges are ordered apart. The largest key of a range also goes to
    the range above, as what follows that range's last document: drop these ``guest`` rows in the end.
    key: an integer column without nulls; rows that share a key follow one another by their text.
    """
    bounds = key_bounds(docs, key, 8 * partitions(docs))
    at, ranges = range_of(F.col(key), bounds), max(1, len(bounds))
    # Every range ends with one of the bounds.
    is_last = F.col(key) == F.get(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), at)
    place = lambda part, guest: F.struct(part.alias("part"), F.lit(guest).alias("guest"))
    places = F.when(is_last, F.array(place(at, False), place((at + 1) % ranges, True))).otherwise(
        F.array(place(at, False)))
    rows = (docs.select(key, text, F.xxhash64(text).alias("tie"), F.explode(places).alias("to"))
            .select(key, text, "tie", "to.part", "to.guest"))
    return rows, ["guest", F.desc(key), "tie"]


COMPARED = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(part, guest, key, text) of each row with the text of the part's next row; "" after the last."""
    held = None
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if held:
                yield *held, row[3] if row[0] == held[0] else ""
            held = row
    if held:
        yield *held, ""


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", *[column.split()[0] for column in COMPARED.split(", ")]]
    before, part_before, done = None, None, []
    for part, guest, key, text, following in _with_next(batches):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        prints = fingerprint_versions(text, edited)
        if before and part == part_before:
            done.append((*before, likeness(before[3], prints[0])))
        before, part_before = None, part
        if not guest:                   # a guest only lends its fingerprint to the row before it
            before = (key, len(text), sha256(edited.encode()).hexdigest(), *prints, likeness(*prints))
        if len(done) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names)


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each document against an edited version and its neighbour.

    In the edited version the last third of the characters gives way to as many from the start of the
    next document in descending key order, or to all of it if it is shorter. Returns key, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness of the
    document's fingerprint to the edited version's and to the next document's). Null texts are empty.
    """
    rows, order = in_descending_order(docs.select(F.col(key).cast("long").alias(key), full_text(text).alias(text)), key, text)
    return (rows.repartition("part").sortWithinPartitions("part", *order).select("part", "guest", key, text)
            .mapInArrow(_compare_neighbours, f"key long, {COMPARED}").withColumnRenamed("key", key))
