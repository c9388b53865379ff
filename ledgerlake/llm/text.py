"""Text expressions shared by the corpus operators: words, lines, shingle hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def full_text(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def shingle_hashes(tokens: Column, size: int) -> Column:
    """XXH64 (seed 42) of every run of ``size`` words, joined by spaces, repeats included.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    def hashes(ws: Column) -> Column:
        shingle = lambda i: F.xxhash64(F.array_join(F.slice(ws, i + 1, size), " "))
        return (F.when(F.size(ws) == 0, F.array().cast("array<bigint>"))
                .otherwise(F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - size, F.lit(0))),
                                       shingle)))
    return bind(tokens, hashes)
