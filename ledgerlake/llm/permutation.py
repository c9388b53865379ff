"""A keyed permutation of the numbers below n, as column expressions.

A number is written as a pair (left, right) with left < a and right < b. Each round adds a keyed
hash of one half to the other, modulo its size, which can be undone; so every round is one-to-one
(a Feistel network over the grid a x b).
"""

from __future__ import annotations

import hashlib
from math import isqrt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text import bind

ROUNDS = 4


def _round_keys(key: str) -> list[int]:
    digest = lambda i: hashlib.blake2b(f"{key}/{i}".encode(), digest_size=8).digest()
    return [int.from_bytes(digest(i), "little", signed=True) for i in range(ROUNDS)]


def _mix(half: Column, round_key: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(half, round_key), F.lit(size))


def _pair(left: Column, right: Column) -> Column:
    return F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))


def _through(number: Column, a: int, keys: list[int], one_round) -> Column:
    """Apply the rounds to a number's pair and put the pair together again."""
    start = bind(number, lambda x: _pair(x % a, F.call_function("div", x, F.lit(a))))
    rounds = F.array(*[F.lit(k) for k in keys])
    return F.aggregate(rounds, start, one_round, lambda p: p["right"] * a + p["left"])


def permute(number: Column, a: int, b: int, key: str) -> Column:
    """The place of ``number`` in a keyed shuffle of 0 .. a * b - 1."""
    def one_round(p: Column, k: Column) -> Column:
        left = F.pmod(p["left"] + _mix(p["right"], k, a), F.lit(a))
        return bind(left, lambda l: _pair(l, F.pmod(p["right"] + _mix(l, k, b), F.lit(b))))
    return _through(number, a, _round_keys(key), one_round)


def unpermute(place: Column, a: int, b: int, key: str) -> Column:
    """The number that ``permute`` sends to ``place``."""
    def one_round(p: Column, k: Column) -> Column:
        right = F.pmod(p["right"] - _mix(p["left"], k, b), F.lit(b))
        return bind(right, lambda r: _pair(F.pmod(p["left"] - _mix(r, k, a), F.lit(a)), r))
    return _through(place, a, _round_keys(key)[::-1], one_round)


class Shuffle:
    """A keyed shuffle of 0 .. n - 1 for any n, by walking cycles of a slightly larger grid."""

    def __init__(self, spark: SparkSession, n: int, key: str):
        self.n, self.key = n, key
        self.a = isqrt(max(n, 1) - 1) + 1
        self.b = -(-max(n, 1) // self.a)
        self.steps = self._longest_walk(spark)

    def _longest_walk(self, spark: SparkSession) -> int:
        """Most steps any number below n takes until it lands below n again.

        Only the grid's places from n on, fewer than its width, can prolong a walk.
        """
        grid = (self.a, self.b, self.key)
        outside = spark.range(self.n, self.a * self.b).where(unpermute(F.col("id"), *grid) < self.n)
        steps = 1
        while not outside.isEmpty():
            steps += 1
            outside = outside.select(permute(F.col("id"), *grid).alias("id")).where(F.col("id") >= self.n)
        return steps

    def _walk(self, start: Column, step) -> Column:
        walk = F.sequence(F.lit(1), F.lit(self.steps))
        more = lambda at, i: F.when((i > 1) & (at < self.n), at).otherwise(
            step(at, self.a, self.b, self.key))
        return F.aggregate(walk, start.cast("long"), more)

    def place(self, row: Column) -> Column:
        return self._walk(row, permute)

    def row(self, place: Column) -> Column:
        """The row that the shuffle puts at ``place``."""
        return self._walk(place, unpermute)
