"""Settles equal pieces of text within a batch, before they are compared over the whole corpus."""

from __future__ import annotations

import numpy as np

from marthouse.llm.shingles import mix


def copies_in_batch(digests: tuple[np.ndarray, ...], ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which pieces of text have the digests of a piece that starts earlier (smaller id, then start) in the same batch.

    These are settled before any shuffle, so a piece that very many texts share reaches the shuffle
    once for each batch and not once for each text.
    """
    order = np.lexsort((starts, ids, *digests))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for d in digests:
        new[1:] |= d[order[1:]] != d[order[:-1]]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(order), bool)
    out[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    return out


def own_number(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for each place in the corpus, which spreads rows that need no comparison over the tasks."""
    return mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places.astype(np.uint64)).view(np.int64)
