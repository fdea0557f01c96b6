"""Words and word shingles of many texts at once, as hashes in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

BLOCK = 1 << 18
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes, so that each bit depends on all."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slide(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``span`` neighbours."""
    step, n = 1, len(values) - span + 1
    while 2 * step <= span:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:n], values[span - step:span - step + n])


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.array([1] + [b] * size, dtype=np.uint64).cumprod(dtype=np.uint64)
                 for b in (base, pow(base, -1, 1 << 64)))


def text_blocks(texts: Iterable[str | None], limit: int = BLOCK) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts (NULL: empty) in lists of about ``limit`` bytes, each with its first text's index."""
    block, size, first = [], 0, 0
    for i, text in enumerate(texts):
        block.append((text or "").encode())
        size += len(block[-1])
        if size >= limit:
            yield first, block
            block, size, first = [], 0, i + 1
    if block:
        yield first, block


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``."""
    power, inverse = _powers(1 << max(18, len(data).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


class Words:
    """The words of some texts: runs of bytes other than ASCII blanks.

    ``text`` is the text of each word, ``start`` and ``end`` its bytes in the
    joined ``data``, ``hashes`` its 64-bit hash, and ``counts`` the number of
    words of each text.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
        edge = np.diff(_BLANK[self.data].view(np.int8))
        self.start, self.end = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
        sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        self.first = np.cumsum(sizes) - sizes + 1
        self.counts = np.diff(np.searchsorted(self.start, self.first + sizes - 1), prepend=0)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = hash_spans(self.data, self.start, self.end)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words in one text; a shorter text gives one of all its words."""
        n = len(self.start)
        if not n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        last = np.cumsum(self.counts)[self.text]  # the text's end, in words
        begin = last - self.counts[self.text]
        at = np.arange(n)
        at = at[(at + width <= last) | (at == begin)]
        out = np.zeros(len(at), dtype=np.uint64)
        for i in range(width):
            word = at + i
            inside = word < last[at]
            out = np.where(inside, out * np.uint64(0xBF58476D1CE4E5B9) + self.hashes[np.minimum(word, n - 1)], out)
        return at, mix(out)
