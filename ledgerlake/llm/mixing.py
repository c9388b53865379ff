"""Mix sources to target weights by a hash threshold per source.

Each document has a hash, and a source takes its documents up to a threshold. The thresholds come
from histograms: sizes are summed by source and hash bucket, the bucket where the budget runs out is
found, and only that bucket is split further. Nothing is sorted, and the mix is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import full_text, words
from ledgerlake.session import shared_dir

BUCKET_BITS = 12      # 4,096 buckets per source and level
LEVELS = 4
HASH_BITS = BUCKET_BITS * LEVELS
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's share of all words: ``source``, ``source_size`` and ``target``.

    sizes: columns source and size. The sources, in code-point order and null last, take the weights
    in turn. No target exceeds max_repeats times its source's size; what a source can't take goes to
    the others by weight. In the end every source takes ``rate * weight`` words or its most, where
    the rate is found along the sources in order of the rate at which they are full.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("most", F.col("source_size") * float(max_repeats))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    fuller = Window.orderBy("full_at", "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(fuller), F.lit(0.0))
    rate = ((F.sum("source_size").over(everything) - before("most"))
            / (F.sum("weight").over(everything) - before("weight")))
    open_rate = F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "rate"))).over(everything)
    return (sources.withColumn("rate", rate)
            .withColumn("target", F.least("most", F.coalesce(open_rate["rate"], F.lit(0.0)) * F.col("weight")))
            .select("source", "source_size", "target"))


def _bucket(level: int) -> Column:
    return F.shiftright("hash", HASH_BITS - BUCKET_BITS * (level + 1))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source how often it is taken whole (``repeats``) and the hash below which its
    documents are taken once more (``threshold``), so that the words come nearest to the target.

    sized: columns source, size and hash, a number of 48 bits.
    """
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    state = (targets.withColumn("repeats", repeats.cast("int"))
             .withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size"))
             .withColumn("bucket", F.lit(0).cast("long")))
    for level in range(LEVELS):
        inside = sized.alias("d").join(state.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        if level:
            inside = inside.where(_bucket(level - 1) == F.col("bucket"))
        sums = (inside.groupBy("s.source", _bucket(level).alias("next")).agg(F.sum("size").alias("words")))
        below = F.sum("words").over(Window.partitionBy("source").orderBy("next")) - F.col("words")
        reached = (sums.withColumn("below", below).alias("h")
                   .join(state.alias("s"), F.col("h.source").eqNullSafe(F.col("s.source")))
                   .where(F.col("below") <= F.col("left"))
                   .groupBy("s.source").agg(F.max(F.struct("next", "below", "words")).alias("at")))
        state = (state.alias("s").join(reached.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")), "left")
                 .select("s.source", "source_size", "target", "repeats",
                         (F.col("left") - F.coalesce("at.below", F.lit(0))).alias("left"),
                         F.coalesce("at.next", F.shiftleft("bucket", BUCKET_BITS)).alias("bucket"),
                         F.coalesce("at.words", F.lit(0)).alias("last_words")).checkpoint())
    # The last bucket holds one document as a rule: take it if that comes nearer to the target.
    return state.select("source", "source_size", "target", "repeats", (
        F.col("bucket") + F.when(F.col("left") * 2 > F.col("last_words"), 1).otherwise(0)).alias("threshold"))


def _planned(docs: DataFrame, weights: list[float], key: str, text: str, source: str,
             max_repeats: int, seed: str) -> tuple[DataFrame, DataFrame, Column]:
    """The documents' sizes and hashes, the thresholds of all sources, and the hash expression."""
    shared_dir(docs.sparkSession)
    # The text counts too, so that rows with one key or none are still chosen one by one.
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 64 - HASH_BITS)
    sized = docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                        F.size(words(full_text(text))).cast("long").alias("size"), hashed.alias("hash")).checkpoint()
    return sized, thresholds(sized, source_targets(sized, weights, max_repeats).checkpoint()), hashed


def _times() -> Column:
    return F.col("repeats") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)


def mix(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
        source: str = "source", max_repeats: int = MAX_REPEATS, seed: str = "mix") -> DataFrame:
    """How often the mix takes each document: one row per document.

    Columns: key, source, size (words of the text; none for null), source_size, target and repeats,
    0 to max_repeats. The choice depends on the key, the text and the seed only, so reruns agree; rows
    that share both key and text are taken together.
    """
    sized, plan, _ = _planned(docs, weights, key, text, source, max_repeats, seed)
    return (sized.alias("d").join(plan.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select(F.col("id").alias(key), F.col("d.source").alias(source), "size", "source_size", "target",
                    _times().alias("repeats")))


def take_mix(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
             source: str = "source", max_repeats: int = MAX_REPEATS, seed: str = "mix") -> DataFrame:
    """The documents as ``mix`` takes them: left out, once or repeatedly, with all their columns."""
    _, plan, hashed = _planned(docs, weights, key, text, source, max_repeats, seed)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), hashed.alias("hash"))
    taken = rows.join(plan, F.col("doc")[source].eqNullSafe(F.col("source"))).where(_times() > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), _times()))).select("doc.*")
