"""BK-trees over 64-bit fingerprints: children are keyed by their Hamming distance to the parent.

``links`` builds the trees of many small shards at once, level by level, and searches them for
every fingerprint of the shard.
"""

from __future__ import annotations

import numpy as np

EDGES = 65              # distances 0 .. 64
PAIRS_AT_ONCE = 2_000_000


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def build(prints: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Insert every fingerprint below its root; return the edges' sorted keys and their children.

    roots: for each fingerprint the index of its shard's first one. An edge's key is
    parent * 65 + distance, so the children within a span of distances lie side by side.
    """
    waiting = np.flatnonzero(roots != np.arange(len(prints)))
    at, keys, children = roots[waiting], [], []
    while waiting.size:
        edge = at * EDGES + _distance(prints[waiting], prints[at])
        taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(taken)
        children.append(waiting[first])
        at = waiting[first][which]            # the first on an edge becomes its child
        below = waiting != at                 # the others go on from there
        waiting, at = waiting[below], at[below]
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return keys[order], children[order]


def search(prints: np.ndarray, keys: np.ndarray, children: np.ndarray, queries: np.ndarray,
           roots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) within the radius, following only edges that can lead to one."""
    found = []
    nodes = roots
    while queries.size:
        distance = _distance(prints[queries], prints[nodes])
        near = (distance <= radius) & (queries != nodes)
        found.append((queries[near], nodes[near]))
        low = np.searchsorted(keys, nodes * EDGES + np.maximum(distance - radius, 0))
        high = np.searchsorted(keys, nodes * EDGES + np.minimum(distance + radius, EDGES - 1), "right")
        fan = high - low
        step = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
        nodes = children[np.repeat(low, fan) + step]
        queries = np.repeat(queries, fan)
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (queries, queries)


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked pairs; a group bears its smallest index."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (group[group] != group).any():
            group = group[group]


def links(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the fingerprints of each shard that lie within the radius of one another.

    prints: all shards' fingerprints, one shard after the other; sizes: their lengths. Returns
    (member, first): one link for each fingerprint that isn't the first of its group, which is
    enough to connect whatever is linked in the shard.
    """
    starts = np.cumsum(sizes) - sizes
    roots = np.repeat(starts, sizes)
    keys, children = build(prints, roots)
    group = np.arange(len(prints))
    work = np.cumsum(np.repeat(sizes, sizes))      # pairs at most, query by query
    at = 0
    while at < len(prints):
        done = work[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(work, done + PAIRS_AT_ONCE)))
        queries = np.arange(at, min(end, len(prints)))
        group = _join(group, *search(prints, keys, children, queries, roots[queries], radius))
        at = end
    member = np.flatnonzero(group != np.arange(len(prints)))
    return member, group[member]
