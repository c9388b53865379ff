"""Removal of long passages that stand earlier in the corpus.

Documents are laid out in blocks in key order. Recompression gives every window of words a core, a
high-level symbol that all its copies share. Blocks first tell the cores they hold: only windows
whose core another block holds too can repeat beyond their block. Their signatures then verify the
repeat, and the earliest block that has one keeps the passage.
"""

from __future__ import annotations

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.blocks import held_by, in_key_order, word_hashes
from ledgerlake.llm.recompression import windows

WINDOW_WORDS = 20
WORDS_AT_ONCE = 1 << 16


class _Words:
    """The words of a block's texts and the windows that lie within one text."""

    def __init__(self, texts: pa.ChunkedArray, size: int):
        cut = [(t or "").encode().split() for t in texts.to_pylist()]       # at ASCII white space
        self.words = [w for ws in cut for w in ws]
        self.ends = np.cumsum([0, *map(len, cut)])
        coded = pa.array(self.words, pa.binary()).dictionary_encode()
        names = word_hashes(coded.dictionary)[coded.indices.to_numpy()] if self.words else np.empty(0, np.uint64)
        first = np.zeros(len(names) + 1, bool)
        first[self.ends] = True
        room = np.repeat(self.ends[1:], np.diff(self.ends)) - np.arange(len(names))
        self.size, self.starts = size, np.flatnonzero(room >= size)
        # Some texts at a time, so that the rounds stay within the processor's cache.
        steps = np.arange(0, len(names) + WORDS_AT_ONCE, WORDS_AT_ONCE)
        bounds = self.ends[np.unique(np.searchsorted(self.ends, steps).clip(max=len(cut)))]
        places = np.searchsorted(self.starts, bounds)
        parts = [windows(names[a:b], first[a:b], self.starts[i:j] - a, size)
                 for (a, b), (i, j) in zip(pairwise(bounds), pairwise(places))]
        self.signatures, self.cores = np.concatenate(parts, 1) if parts else np.empty((2, 0), np.uint64)

    def keep(self, seen: np.ndarray) -> np.ndarray:
        """Whether each word stays: it doesn't if a window over it is in ``seen`` or came before."""
        again = np.ones(len(self.starts), bool)
        again[np.unique(self.signatures, return_index=True)[1]] = False
        again |= held_by(self.signatures, seen)
        change = np.zeros(len(self.words) + 1, np.int64)
        change[self.starts[again]] += 1
        change[self.starts[again] + self.size] -= 1
        return np.cumsum(change[:-1]) == 0


def _hashes(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.int64).view(np.uint64)


def _told(block: tuple, values: np.ndarray) -> pa.Table:
    values = np.unique(values).view(np.int64)
    return pa.table({"block": pa.array(np.full(len(values), block[0].as_py()), pa.int64()), "hash": values})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Take out every word covered by a window of ``size`` words that also starts earlier.

    Earlier means in a row with a smaller key, or further up in the same text. Rows with a null key
    come first, and rows that share a key follow one another by their text, null texts first. Windows
    are judged on the input, not on what is left. Returns all columns, with ``text`` as the words that
    stay, joined by one space, and adds ``n_words`` (before) and ``n_removed``. A null text has none.

    key: an integer column. Names and signatures have 64 bits.
    """
    schema = docs.drop("block", "n_words", "n_removed").schema
    blocks = in_key_order(docs.select(*schema.names), key, text)
    by_block = lambda df: df.groupBy("block")

    def cores(block: tuple, rows: pa.Table) -> pa.Table:
        return _told(block, _Words(rows[text], size).cores)

    def signatures(block: tuple, rows: pa.Table, shared: pa.Table) -> pa.Table:
        if not rows.num_rows or not shared.num_rows:
            return _told(block, np.empty(0, np.uint64))
        found = _Words(rows[text], size)
        return _told(block, found.signatures[held_by(found.cores, _hashes(shared["hash"]))])

    def clean(block: tuple, rows: pa.Table, seen: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows.select([key, text]), sort_keys=[(key, "ascending"), (text, "ascending")],
                                null_placement="at_start")
        rows = rows.take(order)
        found = _Words(rows[text], size)
        keep = found.keep(_hashes(seen["hash"]))
        left = np.concatenate([[0], np.cumsum(keep)])[found.ends]
        stay = keep.tolist()
        texts = [b" ".join(compress(found.words[a:b], stay[a:b])).decode() for a, b in pairwise(found.ends.tolist())]
        rows = rows.select(schema.names)
        rows = rows.set_column(schema.names.index(text), text, pa.array(texts, pa.string()))
        n_words = np.diff(found.ends)
        return rows.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_words - np.diff(left)))

    hashes = "block bigint, hash bigint"
    same = Window.partitionBy("hash")
    told = by_block(blocks).applyInArrow(cores, hashes)
    shared = told.withColumn("n", F.count(F.lit(1)).over(same)).where("n > 1").drop("n")
    told = by_block(blocks).cogroup(by_block(shared)).applyInArrow(signatures, hashes)
    seen = told.withColumn("earliest", F.min("block").over(same)).where("block > earliest").drop("earliest")
    result = T.StructType([*schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return by_block(blocks).cogroup(by_block(seen)).applyInArrow(clean, result)
