"""Recompression of word sequences: names for runs and pairs, the same wherever they occur.

In each round, neighbouring symbols give way to one new symbol: first the runs of a repeated symbol,
then pairs. A hash deals all symbols to two sides, and a pair is a left symbol followed by a right
one, so pairs never overlap. A new symbol's name is a hash of what it stands for. Tasks therefore
agree on all names without asking one another, and equal stretches of text get equal symbols, but
for a few at their borders.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from ledgerlake.llm.blocks import mixed

RUN_EVERY = 8                   # rounds from one naming of runs to the next
WEIGHT = np.uint64(0x9E3779B97F4A7C15)      # any odd number, to tell the left symbol from the right one


def _runs(names, first):
    """Whether a symbol opens a new one when runs are named, and the name it then has."""
    opens = first.copy()
    opens[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(opens)
    length = np.diff(at, append=len(names)).astype(np.uint64)
    return opens, at, np.where(length > 1, mixed(names[at], length), names[at])


def _pairs(names, first, right):
    """The same when pairs are named."""
    opens = np.ones(len(names), bool)
    opens[1:] = first[1:] | right[:-1] | ~right[1:]
    at = np.flatnonzero(opens)
    new = names[at]
    pair = np.diff(at, append=len(names)) == 2
    new[pair] = mixed(names[at[pair]], names[at[pair] + 1])
    return opens, at, new


def windows(names: np.ndarray, first: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Signature and core of the window of ``size`` words at each start.

    names: a hash of each word. first: whether a text begins there; no window may go beyond its text.

    What becomes of a window's outermost symbols depends on the words around it, so each round takes
    them off. The symbols taken off spell the window: they are its signature, and equal windows have
    equal ones. Those left last are its core, the highest symbols that any text holding it must have.
    """
    signature, core = np.zeros((2, len(starts)), np.uint64)
    live = np.arange(len(starts))
    low, high, taken = starts, starts + size, signature.copy()
    for turn in count():
        if not live.size:
            return signature, core
        left, right = names.take(low), names.take(high - 1)
        if turn % RUN_EVERY == 0:
            opens, at, new = _runs(names, first)
            place = np.cumsum(opens) - 1
            a, b = place.take(low), place.take(high - 1)
            ends = np.append(at[1:], len(names))
            length_left = np.minimum(ends.take(a), high) - low
            length_right = high - np.maximum(at.take(b), low)
            taken = mixed(mixed(taken, left * WEIGHT + right), (length_left * (size + 1) + length_right).astype(np.uint64))
            low, high = a + 1, b
        else:
            side = mixed(names, np.uint64(turn)) >> np.uint64(63) == 1
            opens, at, new = _pairs(names, first, side)
            before = np.concatenate([[0], np.cumsum(opens), [len(at) + 1]])       # new symbols up to here
            off_left, off_right = side.take(low), ~side.take(high - 1)
            taken = mixed(taken, left * off_left * WEIGHT + right * off_right)
            low, high = before.take(low + off_left + 1) - 1, before.take(high - off_right)
        over = np.flatnonzero(low >= high)
        signature[live.take(over)], core[live.take(over)] = taken.take(over), mixed(left.take(over), right.take(over))
        going = np.flatnonzero(low < high)
        live, low, high, taken = live.take(going), low.take(going), high.take(going), taken.take(going)
        names, first = new, first[at]
