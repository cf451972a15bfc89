"""Equal fixed-length windows among many byte strings, by blockwise suffix sorting with a difference cover.

Suffixes are taken one bucket of first bytes at a time and sorted by their first 32 bytes.  Longer
ties are not read on: positions whose number modulo 31 lies in a difference cover are ranked once,
and for any two suffixes some shift below 31 moves both onto the cover, where one comparison of
ranks decides.  Memory stays in proportion to the block.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo 31 occurs between two of these numbers.
COVER = np.array([1, 5, 11, 24, 25, 27])
PERIOD = 31
BUCKET = 1 << 18
_in_cover = np.zeros(PERIOD, bool)
_in_cover[COVER] = True
_numbers = np.arange(PERIOD)
#: For residues a and b the least shift that moves both onto the cover.
SHIFT = np.array([[next(k for k in range(PERIOD) if _in_cover[(a + k) % PERIOD] and _in_cover[(b + k) % PERIOD])
                   for b in range(PERIOD)] for a in range(PERIOD)])


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes at every position as one number that sorts as they do."""
    out = data.astype(np.uint64)
    for k in (1, 2, 4):
        out = (out << np.uint64(8 * k)) | np.concatenate([out[k:], np.zeros(k, np.uint64)])
    return out


def _cover_ranks(words: np.ndarray, near: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the cover positions in the 31 bytes from each of ``near``; equal for equal next ``length`` bytes or more."""
    marks = np.zeros(len(words) + 1, np.int32)
    np.add.at(marks, near, 1)
    np.add.at(marks, near + PERIOD, -1)
    np.cumsum(marks, out=marks)
    spots = np.flatnonzero((marks[:-1] > 0) & np.resize(_in_cover, len(words)))
    keys = [words[np.minimum(spots + k, len(words) - 1)] for k in range(0, length, 8)]
    order = np.lexsort(keys[::-1])
    fresh = np.zeros(len(spots), bool)
    for key in keys:
        fresh[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.zeros(len(words), np.int32)
    ranks[spots[order]] = np.cumsum(fresh)
    return ranks


def _resolve(suffixes: np.ndarray, group: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Orders suffixes within their (contiguous, ascending) groups by comparing cover ranks with pivots."""
    out, slots, group = suffixes.copy(), np.arange(len(suffixes)), group.copy()
    while len(slots):
        here = out[slots]
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(slots)]]))
        pivot = np.repeat(here[starts + sizes // 2], sizes)
        shift = SHIFT[here % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[here + shift] - ranks[pivot + shift])
        key = np.repeat(np.arange(len(starts)), sizes) * 3 + side + 1
        order = np.argsort(key, kind="stable")
        out[slots], key = here[order], key[order]
        open_ = (key % 3 != 1) & (np.bincount(key)[key] > 1)
        slots, group = slots[open_], key[open_]
    return out


def repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts`` whether the ``length`` bytes there equal those at an earlier entry of ``starts``.

    ``data`` must go on for ``length + 48`` bytes after the last start; the order of ``starts`` says
    what is earlier.
    """
    words = _words(data)
    found = np.zeros(len(starts), bool)
    by_first = np.argsort(words[starts], kind="stable")
    edges = np.flatnonzero(np.diff(words[starts[by_first]])) + 1
    at = 0
    while at < len(starts):
        k = np.searchsorted(edges, at + BUCKET, "right") - 1
        end = len(starts) if at + BUCKET >= len(starts) else int(edges[k]) if k >= 0 and edges[k] > at else (
            int(edges[k + 1]) if k + 1 < len(edges) else len(starts))
        _mark_bucket(words, starts, by_first[at:end], length, found)
        at = end
    return found


def _mark_bucket(words: np.ndarray, starts: np.ndarray, bucket: np.ndarray, length: int, found: np.ndarray) -> None:
    keys = [words[starts[bucket] + k] for k in (0, 8, 16, 24)]
    order = np.lexsort(keys[::-1])
    new = np.ones(len(bucket) + 1, bool)
    new[1:-1] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    tied = ~(new[:-1] & new[1:])
    entries, group = bucket[order][tied], np.cumsum(new[:-1])[tied]
    if not len(entries):
        return
    places = starts[entries]
    ranks = _cover_ranks(words, places, length)
    by_place = np.argsort(places, kind="stable")
    sorted_places = _resolve(places, group, ranks)
    entry_at = entries[by_place][np.searchsorted(places[by_place], sorted_places)]
    differ = np.ones(len(entries), bool)
    differ[1:] = False
    for k in [*range(0, length - 7, 8), length - 8]:
        word = words[sorted_places + k]
        differ[1:] |= word[1:] != word[:-1]
    first = np.minimum.reduceat(entry_at, np.flatnonzero(differ))
    found[entry_at] = entry_at != first[np.cumsum(differ) - 1]
