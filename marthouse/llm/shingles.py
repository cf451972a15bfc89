"""Sets of word shingles, as 64-bit hashes computed for whole blocks of texts at once.

A text is lower-cased (A-Z only) and split at space, tab, line feed, vertical tab, form feed and
carriage return.  Its set holds every run of ``width`` words; a text with fewer words has its whole
word sequence as one shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marthouse.llm.texts import text_blocks

WIDTH = 5
#: Bytes of text that are hashed together; the hashing takes about 25 times as much memory.
HASHED_BYTES = 1 << 19
_rng = np.random.default_rng(20240501)
_BYTE = _rng.integers(1, 2**64, 256, np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd number and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_STEP, _BACK)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a block, and where each text's words begin among them."""
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~_SPACE[data]
    first = inside[:n].copy()
    first[1:] &= ~inside[:n - 1] if n else first[1:]
    breaks = offsets[(offsets > 0) & (offsets < n)]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first)
    last = inside[:n] & ~inside[1:]
    last[breaks - 1] = inside[breaks - 1]
    ends = np.flatnonzero(last) + 1
    up, down = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text in turn."""
    for _, data, offsets in text_blocks(column, HASHED_BYTES):
        words, bounds = word_hashes(data, offsets)
        place = powers(width)[0]
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        runs = np.zeros(len(words), np.uint64)
        for k in range(width):
            runs += padded[k:k + len(words)] * place[k + 1]
        runs = mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                found = np.sort(runs[a:b - width + 1])
                fresh = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                yield found[fresh]
            elif b > a:
                yield mix((words[a:b] * place[1:b - a + 1]).sum(keepdims=True, dtype=np.uint64))
            else:
                yield np.empty(0, np.uint64)
