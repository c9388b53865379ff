"""Find licence notices in texts: MinHash bands retrieve templates, exact containment verifies them.

A text's word shingles are cut into blocks, and every two neighbouring blocks form a window, so each
window overlaps the next by half. Blocks double in size from level to level, and a template is looked
for at the level whose blocks just hold it; wherever it stands, one window contains it whole. There
the window shares at least a fifth of its shingles with the template, an eighth for the shortest
notices, and one of the BANDS smallest hashes agrees with a probability of 0.998 at least. Only
windows that hold a shingle of some template are compared. SPDX lines name their licences themselves
and are read as they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.license_texts import TEMPLATES
from ledgerlake.llm.text import full_text, shingle_hashes

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8
BANDS = 48              # one hash each: a band agrees as often as the shingle sets overlap
FIRST_BLOCK = 4         # shingles
SHINGLES_AT_ONCE = 1 << 20
_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(1 << 62, size=BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# A line that names licences by their SPDX identifiers, and one identifier with what may follow it.
SPDX_LINE = r"(?i)(?<![\p{L}\p{N}])SPDX-License-Identifier:[^\r\n]*"
SPDX_NAME = re.compile(r"[\s(\"']*([a-z0-9][\w.\-]*)\+?(?:\s+with\s+[\w.\-]+)?[\s)]*(and\b|or\b)?", re.I)


def spdx_names(line: str) -> list[str]:
    """The licences of an SPDX line, named as in TEMPLATES where they stand there."""
    known, names, at = {name.lower(): name for name in TEMPLATES}, [], line.index(":") + 1
    while found := SPDX_NAME.match(line, at):
        name = re.sub("-(only|or-later)$", "", found[1], flags=re.I)
        name = "BSD" if re.match(r"bsd-\d-clause", name, re.I) else known.get(name.lower(), name)
        if name.upper() not in ("NONE", "NOASSERTION"):
            names.append(name)
        if not found[2]:
            break
        at = found.end()
    return names


def _spdx_lines(text: Column) -> Column:
    """Each SPDX line with the number of words before it and after the line before."""
    size = lambda part: F.size(notice_words(part))
    lines = F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(0))
    return F.when(text.rlike(SPDX_LINE), F.zip_with(lines, F.split(text, SPDX_LINE), lambda line, gap: F.struct(
        line.alias("line"), F.when(line.isNotNull(), size(line)).alias("words"), size(gap).alias("gap"))))


def notice_words(text: Column) -> Column:
    """Runs of letters and digits in small letters, so that signs and line breaks don't matter."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _block_minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each block and band the smallest of the block's hashes, each times the band's factor."""
    minima = np.empty((len(starts), BANDS), np.uint64)
    for band, factor in enumerate(FACTORS):
        minima[:, band] = np.minimum.reduceat(hashes * factor, starts)
    return minima


class Templates:
    """Shingle sets of the notices, by the level of blocks at which they are looked for."""

    def __init__(self, shingles: list[tuple[str, list[int]]]):
        self.names = [name for name, _ in shingles]
        self.sets = [np.unique(np.array(s, np.int64)) for _, s in shingles]
        self.minima = [_block_minima(s.view(np.uint64), np.array([0]))[0] for s in self.sets]
        size = lambda s: max(0, int(np.ceil(np.log2(len(s) / FIRST_BLOCK))))
        self.levels = [size(s) for _, s in shingles]
        self.shingles = np.unique(np.concatenate(self.sets))
        self.marks = np.zeros(1 << 20, bool)        # by the last bits of a shingle: whether it may be known
        self.marks[self.shingles & len(self.marks) - 1] = True

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are shingles of any template."""
        known = self.marks[hashes & len(self.marks) - 1]
        maybe = np.flatnonzero(known)
        known[maybe] = np.isin(hashes[maybe], self.shingles)
        return known

    def find(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """(text, template, containment, first shingle of the window, places of the template's
        shingles from there on) of each verified window.

        hashes: shingles of several texts in a row; starts, ends: where each text lies.
        """
        known = self._known(hashes)
        upto = np.concatenate([[0], np.cumsum(known)])
        held = np.flatnonzero(upto[ends] > upto[starts])        # other texts can't hold a notice
        if not len(held):
            return
        pick = np.concatenate([np.arange(starts[i], ends[i]) for i in held])
        hashes, known, ends = hashes[pick], known[pick], np.cumsum(ends[held] - starts[held])
        starts = np.concatenate([[0], ends[:-1]])
        counts = -(-(ends - starts) // FIRST_BLOCK)
        text = np.repeat(np.arange(len(starts)), counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = starts[text] + number * FIRST_BLOCK
        minima, size = _block_minima(hashes.view(np.uint64), begin), FIRST_BLOCK
        known = np.logical_or.reduceat(known, begin)
        for level in range(max(self.levels) + 1):
            after = np.append(text[1:] == text[:-1], False)     # whether the text has a next block
            near = np.flatnonzero(known | after & np.roll(known, -1))
            window, pair = minima[near], after[near]
            window[pair] = np.minimum(window[pair], minima[near[pair] + 1])
            for t in (t for t, at in enumerate(self.levels) if at == level):
                for w in near[(window == self.minima[t]).any(axis=1)]:
                    part = hashes[begin[w]:min(begin[w] + 2 * size, ends[text[w]])]
                    contained = np.isin(self.sets[t], part).mean()
                    if contained >= MIN_CONTAINED:
                        places = np.flatnonzero(np.isin(part, self.sets[t]))
                        yield held[text[w]], t, contained, begin[w] - starts[text[w]], places
            first = np.flatnonzero(number % 2 == 0)       # merge blocks in pairs for the next level
            minima, known = np.minimum.reduceat(minima, first, axis=0), np.logical_or.reduceat(known, first)
            text, number, begin, size = text[first], number[first] // 2, begin[first], size * 2

    @staticmethod
    def best(found: list[tuple[int, float, int, str, np.ndarray]]) -> Iterator[tuple[int, str, float, int]]:
        """The best window for each text and licence. Where notices of several licences match the
        same words, as versions of one licence do, only those that are contained best count."""
        seen: set[tuple[int, str]] = set()
        holders: dict[tuple[int, int], tuple[float, str]] = {}      # the best match of each shingle
        for text, share, at, name, places in sorted(found, key=lambda f: (f[0], -f[1], f[2])):
            spots = [(text, at + p) for p in places.tolist()]
            better = sum(spot in holders and holders[spot][0] > share and holders[spot][1] != name for spot in spots)
            if 2 * better > len(spots):
                continue
            for spot in spots:
                holders.setdefault(spot, (share, name))
            if (text, name) not in seen:
                seen.add((text, name))
                yield text, name, share, at


def _spans(lengths: np.ndarray, overlap: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Groups of (text, start, end, start of the whole text) of about SHINGLES_AT_ONCE shingles; a
    longer text is cut into spans that overlap by the widest window."""
    ends = np.cumsum(lengths)
    group, held = [], 0
    for i, (start, end) in enumerate(zip(ends - lengths, ends)):
        for at in range(start, end, SHINGLES_AT_ONCE):
            stop = min(end, at + SHINGLES_AT_ONCE + overlap)
            group.append((i, at, stop, start))
            held += stop - at
            if held >= SHINGLES_AT_ONCE:
                yield tuple(np.array(c, np.int64) for c in zip(*group))
                group, held = [], 0
    if group:
        yield tuple(np.array(c, np.int64) for c in zip(*group))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """One row per document and licence found: key, license, containment and at.

    A notice is found where at least 0.8 of a template's five-word shingles lie in one window of the
    text; ``at`` is the word at which the best such window begins. An SPDX line counts as a notice of
    each licence that it names, with or without a template. Templates need five words, and they are
    sent to every task. Null, empty and shorter texts have no
    rows; repeated rows of the table are scanned and returned one by one.
    """
    spark = docs.sparkSession
    notices = [(name, notice) for name, all_of in templates.items() for notice in all_of]
    table = spark.createDataFrame(notices, "name string, notice string")
    known = Templates([(r[0], r[1]) for r in table.select(
        "name", shingle_hashes(notice_words(F.col("notice")), SHINGLE_WORDS)).collect()])
    widest = 2 * FIRST_BLOCK << max(known.levels)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            values = lists.flatten().to_numpy(zero_copy_only=False)
            found = []
            for texts, starts, ends, wholes in _spans(lists.value_lengths().to_numpy(zero_copy_only=False), widest):
                low = starts[0]
                for i, t, share, at, places in known.find(values[low:ends[-1]], starts - low, ends - low):
                    found.append((int(texts[i]), float(share), int(at + starts[i] - wholes[i]), known.names[t], places))
            for i, lines in enumerate(batch.column("spdx").to_pylist()):
                at = 0
                for part in lines or []:
                    at += part["gap"]
                    if part["line"] is not None:
                        found += [(i, 1.0, at, name, np.empty(0, int)) for name in spdx_names(part["line"])]
                        at += part["words"]
            rows, names, shares, places = zip(*known.best(found)) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                 pa.array(shares, pa.float64()), pa.array(places, pa.int64())],
                ["key", "license", "containment", "at"])

    hashed = docs.select(F.col(key).alias("key"),
                         shingle_hashes(notice_words(full_text(text)), SHINGLE_WORDS).alias("hashes"),
                         _spdx_lines(F.col(text)).alias("spdx"))
    kind = hashed.schema["key"].dataType.simpleString()
    return (hashed.mapInArrow(scan, f"key {kind}, license string, containment double, at bigint")
            .withColumnRenamed("key", key))
