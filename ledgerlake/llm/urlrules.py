"""Allow and block rules for hosts and paths, matched to URLs by a sort-merge range join.

A host is written back to front, ``com.example.www.``, so that a rule's host and all its subdomains
form one interval of the sort order. URLs and rules are sorted together, and one sweep keeps a stack
of the rules whose interval is open. Ranges of the order are swept apart; a rule is copied to every
range that its interval reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.ranges import partitions, range_of, text_bounds
from ledgerlake.llm.text import ascii_lower


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, with A to Z in small letters."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def interval_key(host: Column) -> Column:
    """The host's labels back to front, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class Open:
    """The rules of one host while the sweep is inside its interval, by path."""

    def __init__(self, key: str):
        self.key, self.rules, self.lengths = key, {}, []

    def add(self, path: str, rule: tuple[str, str]) -> None:
        self.rules[path] = min(rule, self.rules.get(path, rule))
        self.lengths = sorted({len(p) for p in self.rules}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((r for n in self.lengths if (r := self.rules.get(path[:n]))), None)


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through rules and URLs in order; give each URL the longest rule that fits it."""
    stack: list[Open] = []
    for batch in batches:
        fitting, urls = [], []
        key, path, rule, verdict = (batch.column(n).to_pylist() for n in ("key", "path", "rule", "verdict"))
        for i, at in enumerate(key):
            while stack and not at.startswith(stack[-1].key):
                stack.pop()
            if rule[i] is not None:
                if not stack or stack[-1].key != at:
                    stack.append(Open(at))
                stack[-1].add(path[i], (rule[i], verdict[i]))
            else:
                fits = [r for host in stack if (r := host.longest(path[i]))]
                urls.append(i)
                fitting.append(max(fits, key=lambda r: len(r[0]), default=(None, None)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(urls, pa.int64())),
             pa.array([r for r, _ in fitting], pa.string()), pa.array([v for _, v in fitting], pa.string())],
            ["row", "rule", "verdict"])


def apply_rules(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    rules: columns host, path and verdict. A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest fitting rule wins, host and path counted together. Two
    verdicts for one rule: the first in alphabetical order. Without a fitting rule, as for a null
    URL or one without ``://``, ``rule`` is null and the verdict is ``default``.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    row = F.struct(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    # The hash parts the URLs of one host among ranges. It has no dot, so no rule's key ends in it.
    urls = pages.select(row.alias("row")).select(
        F.concat(interval_key(F.col("row.host")), F.hex(F.xxhash64("row"))).alias("key"),
        F.col("row.path").alias("path"), "row")
    parts = partitions(pages)
    bounds = text_bounds(urls, "key", parts)
    start = interval_key(ascii_lower(F.col("host")))
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))    # "/" comes right after "."
    opened = (rules.select(start.alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict")
              .withColumn("part", F.explode(F.sequence(range_of(F.col("key"), bounds), range_of(end, bounds)))))
    both = urls.withColumn("part", range_of(F.col("key"), bounds)).unionByName(opened, allowMissingColumns=True)
    swept = (both.repartitionById(parts, F.col("part")).sortWithinPartitions("key", F.col("rule").isNull())
             .mapInArrow(sweep, f"row {urls.schema['row'].dataType.simpleString()}, rule string, verdict string"))
    return swept.select("row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
