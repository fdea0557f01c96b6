"""Suffix arrays of many short byte strings at once, in numpy.

The strings lie in one buffer, each followed by a separator.  A suffix ends
at its string's separator; equal suffixes are ordered by position.
"""

from __future__ import annotations

import numpy as np

_LOW = np.array([0xFFFFFFFFFFFFFFFF ^ ((1 << (64 - 8 * n)) - 1) for n in range(9)], dtype=np.uint64)


class Texts:
    """Byte strings joined for suffix sorting.

    ``symbols`` holds each byte plus one, and 0 as separator, so the bytes
    must be UTF-8 (which never uses 255).  ``rest`` is the number of bytes
    from each position to the end of its string.
    """

    def __init__(self, strings: list[bytes]):
        self.symbols = np.frombuffer(b"".join(s + b"\xff" for s in strings), dtype=np.uint8) + np.uint8(1)
        self.ends = np.cumsum([len(s) + 1 for s in strings], dtype=np.int64) - 1
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if strings else self.ends
        n = len(self.symbols)
        self.rest = np.repeat(self.ends, self.ends - self.starts + 1) - np.arange(n)
        word = np.zeros(n + 8, dtype=np.uint64)
        word[:n] = self.symbols
        for step in (1, 2, 4):
            word[:-step] = (word[:-step] << np.uint64(8 * step)) | word[step:]
        #: The eight symbols from each position on, first symbol highest, zeros after the string's end.
        self.words = word[:n] & _LOW[np.minimum(self.rest, 8)]

    def word(self, at: np.ndarray, depth: int) -> np.ndarray:
        """The eight symbols ``depth`` after each position in ``at``; zeros beyond the string."""
        return self.words[at + np.minimum(depth, self.rest[at])]


def _sort_directly(texts: Texts, at: np.ndarray) -> np.ndarray:
    """Sort suffixes eight symbols at a time; only ties are looked at further."""
    order = at[np.argsort(texts.word(at, 0), kind="stable")]
    tied, depth = np.arange(len(order)), 0
    group = np.zeros(len(order), dtype=np.int64)
    while len(tied):
        word = texts.word(order[tied], depth)
        new = np.concatenate([[True], (word[1:] != word[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(new)
        # A tie goes on where at least two suffixes agree and none has ended before.
        more = (np.bincount(group)[group] > 1) & (texts.rest[order[tied]] >= depth + 8)
        tied, group = tied[more], group[more]
        depth += 8
        if len(tied):
            by = np.lexsort((texts.word(order[tied], depth), group))
            order[tied] = order[tied][by]
    return order


def suffix_array(texts: Texts) -> np.ndarray:
    """Start positions of all suffixes in order, by two-stage sorting.

    Only suffixes smaller than their successor (the suffix one symbol later)
    are sorted directly.  Every other suffix is induced: buckets of equal
    first symbols are scanned in ascending order, and each suffix found puts
    its predecessor, if that is larger, at the next place of its own bucket.
    """
    symbols = texts.symbols
    n = len(symbols)
    if not n:
        return np.zeros(0, dtype=np.int64)
    # A suffix is smaller than its successor if the next different symbol is larger.
    change = np.flatnonzero(np.concatenate([symbols[1:] != symbols[:-1], [True]]))
    rises = np.concatenate([symbols[change[:-1] + 1] > symbols[change[:-1]], [False]])
    smaller = np.repeat(rises, np.diff(change, prepend=-1))
    separators = symbols == 0
    direct = _sort_directly(texts, np.flatnonzero(smaller & ~separators))
    sizes = np.bincount(symbols, minlength=256)
    heads = np.cumsum(sizes) - sizes
    tails = heads + sizes
    out = np.empty(n, dtype=np.int64)
    out[:sizes[0]] = texts.ends
    sorted_sizes = np.bincount(symbols[direct], minlength=256)
    done = 0
    for symbol in range(1, 256):
        k = sorted_sizes[symbol]
        out[tails[symbol] - k:tails[symbol]] = direct[done:done + k]
        done += k
    filled = heads.copy()
    for symbol in np.flatnonzero(sizes):
        if symbol:  # runs of one symbol: each suffix induces the one before it
            wave = out[heads[symbol]:filled[symbol]]
            while len(wave):
                wave = wave[wave > 0] - 1
                wave = wave[(symbols[wave] == symbol) & ~smaller[wave]]
                out[filled[symbol]:filled[symbol] + len(wave)] = wave
                filled[symbol] += len(wave)
        found = out[heads[symbol]:tails[symbol]]
        before = found[found > 0] - 1
        first = symbols[before]
        before, first = before[first > symbol], first[first > symbol]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        count = np.bincount(first, minlength=256)
        out[np.repeat(filled - (np.cumsum(count) - count), count) + np.arange(len(before))] = before
        filled += count
    return out


def shared_with_neighbour(texts: Texts, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each position's suffix shares its first ``length`` bytes with an adjacent one in ``order``."""
    shared = np.zeros(len(order), dtype=bool)
    pair = np.flatnonzero((texts.rest[order[1:]] >= length) & (texts.rest[order[:-1]] >= length))
    for depth in range(0, length, 8):
        differ = texts.word(order[pair], depth) ^ texts.word(order[pair + 1], depth)
        pair = pair[(differ & _LOW[min(8, length - depth)]) == 0]
    shared[order[pair]] = shared[order[pair + 1]] = True
    return shared
