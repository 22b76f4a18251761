"""Word hashes of a text, computed for all its bytes at once."""

from __future__ import annotations

import numpy as np

# what a UTF-8 byte belongs to: 0 white space or control, 1 a word, 2 a run of symbols
KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() or b == 95 else 2
                 for b in range(256)], np.uint8)
_RNG = np.random.default_rng(20)
BYTE = _RNG.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
PLACE = _RNG.integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def word_hashes(data: bytes, symbols: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words in UTF-8 ``data``, with their start and end bytes.

    Words are runs of letters, digits and underscores; with ``symbols``, runs of
    other visible characters count too. Equal words hash alike; unequal ones
    differ but for chance, or if they first differ by a swap 64 bytes apart.
    """
    text = np.frombuffer(data, np.uint8)
    kind = KIND[text]
    edges = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    if not len(edges):
        return np.zeros(0, np.uint64), edges, edges
    starts, ends = edges[:-1], edges[1:]
    keep = kind[starts] > 0 if symbols else kind[starts] == 1
    place = np.arange(edges[0], edges[-1]) - np.repeat(starts, ends - starts)
    hashes = np.add.reduceat(BYTE[text[edges[0]:edges[-1]]] * PLACE[place & 63], starts - edges[0])
    hashes ^= hashes >> np.uint64(29)
    return hashes[keep], starts[keep], ends[keep]
