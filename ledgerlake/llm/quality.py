"""Line-first cleaning: drop the lines that fail a rule, then documents that lose too much text.

All rules are column expressions over one row, so nothing is shuffled and a document of any length
stays in its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import WORD, bind, full_text, words

MIN_WORDS = 20            # shorter documents are rejected
MAX_REPEAT_PERCENT = 30   # words in repeated windows, of all words
REPEAT_WINDOW = 8         # words
MIN_KEPT_PERCENT = 50     # characters that must survive the line rules

SYMBOLS = "#*$%&|<>"
# Phrases of page furniture; they only count in short lines.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|accept (all )?cookies|we use cookies|privacy policy|"
    r"terms of (use|service)|enable javascript|subscribe to our|sign up for our|click here|"
    r"read more|skip to content|share on (facebook|twitter)|powered by)\b")
BOILERPLATE_WORDS = 20
# A line ends like a sentence, or at least holds the end of one. The signs of Latin, Cyrillic and Greek
# texts are tried first, as a search for many signs beyond ASCII is slow.
_AFTER_END = r"[\"'”’»)\]」』]*(\s|$)"
SENTENCE_END = r"[.!?:;]" + _AFTER_END
# Ellipsis, Chinese and Japanese, Indian, Arabic, Armenian, Ethiopic, Khmer, Burmese and Tibetan signs.
OTHER_SENTENCE_END = r"[…。！？．｡।॥۔؟։።፧፨។៕၊။།༎]" + _AFTER_END
# Thai and Lao part sentences by a space only. An item of a list needs no end if it says something.
NO_END_NEEDED = r"[\p{IsThai}\p{IsLao}]{4}|^\s*(?:[-*•–]|\d{1,3}[.)])\s+(?:\S+\s+){3}"
# Signs that part the links of a menu, standing alone.
MENU_SIGN = r"(?<!\S)[|>»•·›/](?!\S)"
# Words with a tail of repeated signs, but for doubled ! and ? and the end of Markdown emphasis.
NOISY_WORD = r"(?<![#*$%&<>!?|])(?![!?]{2}(?!\S))[#*$%&<>!?|]{2,}(?!\S)"
EMPHASIS = r"(?<![*\S])(\*{2,3})(?=[^\s*])([^*]*[^\s*])\1"
MIN_NOISY_WORDS = 2


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def failing(line: Column) -> Column:
    """Whether a line is noise, a menu, page furniture or text without any sentence."""
    n_words = F.size(words(line))
    n_noisy = _count(F.regexp_replace(line, EMPHASIS, "$2"), NOISY_WORD)
    noisy = line.rlike(NOISY_WORD) & (n_noisy >= MIN_NOISY_WORDS) & (n_noisy * 10 > n_words)
    menu = line.rlike(MENU_SIGN) & (_count(line, MENU_SIGN) * 5 > n_words)
    furniture = (F.length(line) < 300) & line.rlike(BOILERPLATE) & (n_words <= BOILERPLATE_WORDS)
    endless = ~line.rlike(SENTENCE_END) & ~line.rlike(OTHER_SENTENCE_END) & ~line.rlike(NO_END_NEEDED)
    return endless | noisy | menu | furniture


def repeated_words(tokens: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    def windows(ws: Column) -> Column:
        one = lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(size)])
        return F.when(F.size(ws) < size, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(ws) - size), one))

    def covered(starts: Column) -> Column:
        reach = lambda at, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - at, F.lit(size)))
        return F.aggregate(F.transform(starts, reach), F.lit(0).cast("long"), lambda a, x: a + x)

    def repeats(marks: Column) -> Column:
        """Starts of the windows whose hash stands beside its equal in sorted order."""
        same = lambda m, i: ((F.get(marks, i - 1)["hash"] == m["hash"])
                             | (F.get(marks, i + 1)["hash"] == m["hash"]))
        return F.sort_array(F.transform(F.filter(marks, same), lambda m: m["at"]))

    def count(hashes: Column) -> Column:
        marks = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
                .otherwise(bind(bind(marks, repeats), covered)))

    return bind(bind(tokens, windows), count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the document rules read, and ``base_failed``.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier one) and n_repeat_words. A null text has none of them and fails.
    """
    whole = full_text(text)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    repeats = bind(words(whole), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"), repeated_words(ws).alias("n_repeat_words")))
    counted = docs.withColumns({
        "__words": repeats,
        "n_symbols": _count(whole, f"[{SYMBOLS}]").cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    n, again = F.col("__words.n_words"), F.col("__words.n_repeat_words")
    return counted.withColumns({
        "n_words": n, "word_chars": F.col("__words.word_chars"), "n_repeat_words": again,
        "base_failed": (n < MIN_WORDS) | (again * 100 > n * MAX_REPEAT_PERCENT)}).drop("__words")


def clean_lines(docs: DataFrame, text: str = "text", into: str = "clean_text") -> DataFrame:
    """Add the text without its failing lines, and ``kept_percent``: its share of the characters.

    Blank lines stay. An empty text keeps 0 percent.
    """
    lines = F.split(full_text(text), "\n")
    cleaned = F.array_join(F.filter(lines, lambda x: ~x.rlike(WORD) | ~failing(x)), "\n")
    return docs.withColumn(into, cleaned).withColumn("kept_percent", F.coalesce(F.try_divide(
        F.length(F.col(into)) * 100.0, F.length(full_text(text))), F.lit(0.0)))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``measure``, the cleaned text and ``kept``, the verdict on the document."""
    judged = clean_lines(measure(docs, text), text)
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("kept_percent") >= MIN_KEPT_PERCENT))
