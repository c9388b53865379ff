"""Collocations: phrases whose words stand together more often than apart.

Every word opens one window of up to four words, padded where its piece of text ends. Only these
longest windows are counted; sums over their beginnings (ROLLUP) give the counts of all shorter
phrases. As a phrase is never more frequent than the pairs and triples of words in it, windows end
before the first one that is too rare in the whole corpus. Blocks of documents find those out by
telling each other the hashes and counts of theirs: first of pairs, then of triples of frequent pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import held_by, mixed, spread, word_hashes
from ledgerlake.llm.text import full_text
from ledgerlake.session import shared_dir

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
ABSORBED_PERCENT = 80
# Hashes of words and pairs keep 40 bits: where two agree by chance, a rare pair is merely counted on.
SPARE_BITS = np.uint64(24)
BREAK = b"\xff"                 # stands for the end of a piece; no UTF-8 text holds this byte
_SIGNS = b".,;:!?\n\v\f\r"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _SIGNS, b"abcdefghijklmnopqrstuvwxyz" + BREAK * len(_SIGNS))


class _Language:
    """The words of one language's texts in a block, in order."""

    def __init__(self, lang: str, texts: list[str]):
        signs = BREAK.join(t.encode() for t in texts).translate(_LETTERS)
        coded = pa.array([*signs.replace(BREAK, b" \xff ").split(), *[BREAK] * LONGEST], pa.binary()).dictionary_encode()
        self.words, self.codes = coded.dictionary, coded.indices.to_numpy()
        self.is_word = self.codes != self.words.index(pa.scalar(BREAK, pa.binary())).as_py()
        self.names = mixed(word_hashes(self.words), word_hashes(pa.array([lang.encode()], pa.binary())))[self.codes]

    def phrases(self, shorter: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words begin, and their hashes, given where those one word shorter do."""
        at = np.flatnonzero(shorter[:-1] & shorter[1:]) if size > 1 else np.flatnonzero(shorter)
        hashes = self.names[at]
        for lead in range(1, size):
            hashes = mixed(hashes, self.names[at + lead])
        return at, hashes >> SPARE_BITS

    def frequent(self, shorter: np.ndarray, size: int, told: np.ndarray, min_count: int) -> np.ndarray:
        """Whether a phrase of ``size`` words that is frequent in the corpus begins at each place."""
        at, hashes = self.phrases(shorter, size)
        distinct, place, n = np.unique(hashes, return_inverse=True, return_counts=True)
        result = np.zeros(len(self.codes), bool)
        result[at] = ((n >= min_count) | held_by(distinct, told))[place]
        return result

    def windows(self, told: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
        """The different windows, as rows of word codes with -1 for padding, and their counts."""
        pair = self.frequent(self.is_word, 2, told, min_count)
        triple = self.frequent(pair, 3, told, min_count)
        at = np.flatnonzero(self.is_word)
        reaches = [self.frequent(self.is_word, 1, told, min_count)[at], pair[at], triple[at], triple[at] & triple[at + 1]]
        columns, names = [], np.zeros(len(at), np.uint64)
        for lead, reached in enumerate(reaches):
            columns.append(np.where(reached, self.codes[at + lead], -1))
            names = mixed(names, columns[-1].astype(np.int64).view(np.uint64))
        _, one, n = np.unique(names, return_index=True, return_counts=True)
        codes = np.stack(columns)[:, one]
        order = np.lexsort(codes[::-1])             # neighbours that begin alike are packed better
        return codes[:, order], n[order]


def _languages(rows: pa.Table):
    by_lang: dict[str, list[str]] = {}
    for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
        by_lang.setdefault(lang, []).append(text)
    return by_lang.items()


def _hashes(frequent: pa.Table) -> np.ndarray:
    return frequent["hash"].to_numpy().astype(np.int64).view(np.uint64)


def count_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``words`` (an array of one to four) and ``f``, their count, for phrases found often enough.

    One row per language has no words: the number of all its words, whatever their count.
    """
    blocks = (spread(docs.select(key, F.coalesce(lang, F.lit("und")).alias("lang"), full_text(text).alias("text")), key, "text")
              .select("block", "lang", "text").groupBy("block"))

    def tell(block: tuple, hashes: list[np.ndarray]) -> pa.Table:
        names, n = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
        return pa.table({"block": pa.array([block[0].as_py()] * len(n), pa.int64()), "hash": names.view(np.int64), "n": n})

    def pairs(block: tuple, rows: pa.Table) -> pa.Table:
        parts = [_Language(*group) for group in _languages(rows)]
        return tell(block, [p.phrases(p.is_word, size)[1] for p in parts for size in (1, 2)])

    def triples(block: tuple, rows: pa.Table, frequent: pa.Table) -> pa.Table:
        told, parts = _hashes(frequent), [_Language(*group) for group in _languages(rows)]
        return tell(block, [p.phrases(p.frequent(p.is_word, 2, told, min_count), 3)[1] for p in parts])

    def windows(block: tuple, rows: pa.Table, frequent: pa.Table) -> pa.Table:
        told, tables = _hashes(frequent), [empty]
        for name, texts in _languages(rows):
            part = _Language(name, texts)
            codes, n = part.windows(told, min_count)
            words = [part.words.take(pa.array(c, mask=c < 0)).fill_null(b"").cast(pa.string()) for c in codes]
            tables.append(pa.table([pa.array([name] * len(n), pa.string()), *words, n], [*columns, "n"]))
        return pa.concat_tables(tables)

    def frequent(told: DataFrame) -> DataFrame:
        """What each block has to be told; it knows by itself what it holds often enough."""
        total = F.sum("n").over(Window.partitionBy("hash"))
        return (told.withColumn("total", total).where((F.col("total") >= min_count) & (F.col("n") < min_count))
                .select("block", "hash"))

    columns = ["lang", *[f"w{i}" for i in range(1, LONGEST + 1)]]
    empty = pa.table([pa.array([], pa.string())] * len(columns) + [pa.array([], pa.int64())], [*columns, "n"])
    counts = "block bigint, hash bigint, n bigint"
    known = frequent(blocks.applyInArrow(pairs, counts))
    known = known.unionByName(frequent(blocks.cogroup(known.groupBy("block")).applyInArrow(triples, counts)))
    found = blocks.cogroup(known.groupBy("block")).applyInArrow(
        windows, ", ".join(f"{c} string" for c in columns) + ", n bigint")
    # Blocks share most of their windows, and ROLLUP makes six rows of each: add them up first.
    sums = found.groupBy(*columns).agg(F.sum("n").alias("n")).rollup(*columns).agg(F.sum("n").alias("f"))
    words = F.filter(F.array(*columns[1:]), lambda w: w.isNotNull())
    # A beginning that reaches into the padding is a shorter phrase, which has a row of its own.
    return (sums.where(F.col("lang").isNotNull()).select("lang", words.alias("words"), "f")
            .where((F.size("words") == 0) | (~F.array_contains("words", "") & (F.col("f") >= min_count))))


def collocations(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                 min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words per language, by how firmly they hold together.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line ends; a phrase lies
    within a piece. A phrase found ``a`` times scores 2,000,000 a / (l + r), rounded down, at its
    weakest cut into a first part found ``l`` times and a rest found ``r`` times. A phrase gives way
    to a longer one around it that has at least 80 % of its count. Returns lang, rank, phrase, a, l, r,
    n (words of the language) and score. Null languages count as ``und``, null texts as empty.
    """
    shared_dir(docs.sparkSession)
    counted = count_phrases(docs, key, text, lang, min_count).checkpoint()
    phrases = counted.where(F.size("words") > 0).select("lang", "words", "f")
    part = lambda name, f: phrases.select("lang", F.col("words").alias(name), F.col("f").alias(f))
    candidates = phrases.where(F.size("words") > 1)
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", 1, F.col("k")).alias("head"), F.expr("slice(words, k + 1, size(words) - k)").alias("rest"))
    exact = lambda c: c.cast("decimal(20,0)")
    score = F.call_function("div", exact(F.col("f")) * F.lit(2_000_000).cast("decimal(7,0)"), exact(F.col("l")) + exact(F.col("r")))
    weakest = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"])
               .groupBy("lang", "words", "f").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> "
                   "transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")
    around = (candidates.where(F.size("words") > 2).select("lang", "f", F.explode(inner).alias("words"))
              .groupBy("lang", "words").agg(F.max("f").alias("longer")))
    absorbed = 100 * exact(F.col("longer")) >= ABSORBED_PERCENT * exact(F.col("f"))
    kept = weakest.join(around, ["lang", "words"], "left").where(F.col("longer").isNull() | ~absorbed)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    ranked = (kept.withColumn("phrase", F.array_join("words", " ")).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    totals = counted.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
