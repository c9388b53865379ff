"""Byte-pair encoding by a merge automaton: encode texts to token ids and decode them again.

The merge list is compiled, in order of priority, into a deterministic automaton whose arcs are
labelled with tokens: the paths it accepts are exactly the sequences the merge procedure yields.
Each merge (u, v) -> w is one gadget on the automaton built so far:

* a new state w, which may be followed by whatever may follow v;
* an arc labelled w from every state that has an arc u leading on to v;
* the arc v leaves the state u, since from now on u and v are always merged.

With tens of thousands of tokens the finished arc table would hold billions of entries, so a row
is kept as its difference from the row it was copied from: the gadget's two parts and its rank.
``MergeAutomaton.follows`` reads one arc from these tables.
"""

from __future__ import annotations

import json
from array import array
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.pieces import TAIL, Memo, pieces
from ledgerlake.llm.text import full_text

# The word pattern of byte-level vocabularies: contractions, then letters, digits and other signs,
# each with one leading space, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Arcs, and words and pieces of text, remembered per worker; they bound its memory.
ARC_ENTRIES, TEXT_ENTRIES = 200_000, 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """Deterministic automaton over tokens, compiled from merges in order of priority."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        size = max(vocabulary.values()) + 1
        self.born = array("q", [-1]) * size     # rank of the merge that made a token; -1: a byte
        self.left, self.right = array("q", range(size)), array("q", range(size))
        self.merged: dict[tuple[int, int], int] = {}
        self.labels = {bytes([b]): vocabulary[bytes([b])] for b in range(256)}
        for rank, (u, v) in enumerate(merges):
            a, b, w = vocabulary[u], vocabulary[v], vocabulary[u + v]
            self.merged.setdefault((a, b), rank)
            # A token that no path reaches gets no arc.
            if u in self.labels and v in self.labels and self.follows(a, b, rank):
                self.born[w], self.left[w], self.right[w] = rank, a, b
                self.labels[u + v] = w
        self.arcs = Memo(ARC_ENTRIES)
        self.starts = {label[:n] for label in self.labels for n in range(1, len(label) + 1)}

    def follows(self, s: int, t: int, before: int = 1 << 40) -> bool:
        """Whether state s has an arc t once the gadgets up to rank ``before`` are in place."""
        born, merged = self.born, self.merged
        while merged.get((s, t), before) >= before:
            made, other = born[t], born[s]
            if made > other:          # the arc was added beside the arc of t's left part
                before, t = made + 1, self.left[t]
            elif other > made:        # the row of s was copied from its right part
                before, s = other, self.right[s]
            elif made < 0:
                return True
            else:
                before, s, t = made, self.right[s], self.left[t]
        return False

    def arc(self, s: int, t: int) -> bool:
        if (known := self.arcs.get((s, t))) is None:
            known = self.arcs.keep((s, t), self.follows(s, t))
        return known

    def encode(self, word: bytes) -> list[int]:
        """The labels of the one accepted path that spells the word."""
        if (whole := self.labels.get(word)) is not None:
            return [whole]
        labels, starts, end = self.labels, self.starts, len(word)
        path, ends, choices, closed = [], [], [], set()
        at = 0
        while at < end:
            if len(choices) == len(path):      # reached at for the first time: longest arc first
                arcs, n = [], at + 1
                while n <= end and (piece := word[at:n]) in starts:
                    if (label := labels.get(piece)) is not None:
                        arcs.append((n, label))
                    n += 1
                choices.append(arcs)
            arcs = choices[-1]
            while arcs:
                to, label = arcs.pop()
                if to not in closed and (not path or self.arc(path[-1], label)):
                    path.append(label)
                    ends.append(to)
                    at = to
                    break
            else:                              # no way on from here: step back
                closed.add(at)
                choices.pop()
                path.pop()
                ends.pop()
                at = ends[-1] if ends else 0
        return path


class Codec:
    """Texts to packed ids (unsigned 32-bit, little-endian) and back, for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {to_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.automaton = MergeAutomaton(vocabulary, [(to_bytes(u), to_bytes(v)) for u, v in pairs])
        self.added = {t: i.to_bytes(4, "little") for t, i in added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.label = {i: t for t, i in vocabulary.items()}
        self.label |= {i: t.encode() for t, i in added.items()}
        self.words, self.pieces = Memo(TEXT_ENTRIES), Memo(TEXT_ENTRIES)

    def _word(self, word: str) -> bytes:
        ids = array("I", self.automaton.encode(word.encode())).tobytes()
        return self.words.keep(word, ids)

    def _piece(self, piece: str) -> bytes:
        known, encode = self.words.get, self._word
        stem = piece.rstrip(TAIL)
        if stem[1:].isalpha() and (stem[0] == " " or stem[0].isalpha()):     # a word and its signs
            cut = [stem, piece[len(stem):]] if len(stem) < len(piece) else [stem]
        else:
            cut = WORDS.findall(piece)
        ids = b"".join([known(w) or encode(w) for w in cut])
        return self.pieces.keep(piece, ids)

    def _plain(self, text: str) -> bytes:
        cut, encode = pieces(text), self._piece
        found = list(map(self.pieces.get, cut))
        return b"".join([encode(cut[i]) if ids is None else ids for i, ids in enumerate(found)])

    def encode(self, text: str) -> bytes:
        """Added tokens in the text get their own ids; what lies between them is encoded apart."""
        if not any(token in text for token in self.added):
            return self._plain(text)
        return b"".join(self.added.get(part) or self._plain(part) for part in self.cut.split(text))

    def decode(self, ids: bytes) -> str:
        """Emit the label of each arc; bytes that aren't valid UTF-8 become U+FFFD."""
        return b"".join(map(self.label.__getitem__, array("I", ids))).decode("utf-8", "replace")


@cache
def codec(path: str) -> Codec:
    """One codec per worker process and file."""
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text",
                     ids: str = "ids") -> DataFrame:
    """Add each text's token ids, packed as little-endian unsigned 32-bit integers.

    tokenizer: path of a byte-level vocabulary file, readable on every executor. Special tokens
    in a text get their own ids; none are added. A null text has no ids, like an empty one.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        one = codec(tokenizer).encode
        return pa.array([one(t) for t in texts.to_pylist()], pa.binary())

    # Spark repeats a deterministic function wherever its column is used, and encodes a text twice.
    return docs.withColumn(ids, encode.asNondeterministic()(full_text(text)))


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "ids",
                     text: str = "text") -> DataFrame:
    """Set ``text`` to the text that the packed ids spell; null ids spell the empty text."""
    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        one = codec(tokenizer).decode
        return pa.array([one(p or b"") for p in packed.to_pylist()], pa.string())

    return docs.withColumn(text, decode(ids))
