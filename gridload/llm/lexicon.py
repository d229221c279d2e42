"""A word lexicon as a minimal acyclic automaton with numbers as output.

Words that end alike share states. Every edge carries how many words sort
before those behind it, so the numbers along a word's path add up to its rank
among all words. The tables are plain arrays in one file, which many processes
can map into memory at once; lookups follow all words of a batch together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def compile_lexicon(words: Sequence[bytes]) -> np.ndarray:
    """Compile sorted, distinct, non-empty words. Rows: edge key (state * 256 +
    byte), target state, words before; the last row tells final states apart."""
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def settle(node: list) -> int:
        shape = (node[0], tuple(node[1]))
        if shape not in known:
            known[shape] = len(states)
            states.append(shape)
        return known[shape]

    def close(path: list, depth: int) -> None:
        while len(path) > depth + 1:
            byte, node = path.pop()
            path[-1][1][1].append((byte, settle(node)))

    path: list = [(0, [False, []])]
    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(path, shared)
        path.extend((byte, [False, []]) for byte in word[shared:])
        path[-1][1][0] = True
        last = word
    close(path, 0)
    root = settle(path[0][1])

    size = [0] * len(states)
    edges = []
    for state, (final, out) in enumerate(states):  # targets come first
        before = int(final)
        for byte, target in out:
            edges.append((state * 256 + byte, target, before))
            before += size[target]
        size[state] = before
    finals = [(-1 - state, root, 0) for state, (final, _) in enumerate(states) if final]
    return np.array(sorted(edges + finals) or [(-1, root, 0)], np.int64).T.copy()


def lookup(lexicon: np.ndarray, words: Sequence[bytes]) -> np.ndarray:
    """Rank of each word in the lexicon, -1 for unknown words."""
    keys, targets, before = lexicon
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(words), np.uint8)
    rank = np.full(len(words), -1, np.int64)
    alive = np.flatnonzero(sizes > 0)
    state, total = np.full(len(alive), targets[0]), np.zeros(len(alive), np.int64)
    step = 0
    while len(alive):
        key = state * 256 + data[starts[alive] + step]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        found = keys[at] == key
        alive, at = alive[found], at[found]
        state, total = targets[at], total[found] + before[at]
        step += 1
        ended = sizes[alive] == step
        final = -1 - state[ended]
        at = np.minimum(np.searchsorted(keys, final), len(keys) - 1)
        rank[alive[ended]] = np.where(keys[at] == final, total[ended], -1)
        alive, state, total = alive[~ended], state[~ended], total[~ended]
    return rank
