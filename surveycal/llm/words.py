"""Hashes of words and of word runs, computed for many words at once.

Words are runs of bytes other than ASCII white space in the UTF-8 form of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

GROUP_BYTES = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in a byte array."""
    inside = np.concatenate([[False], ~WHITE_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash a word: a polynomial of its bytes, in which later bytes have lower powers."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    total = np.zeros(len(starts), dtype=np.uint64)
    longest_first = np.argsort(-lengths, kind="stable")
    heads, counts = starts[longest_first], np.bincount(lengths)
    longer = len(lengths) - np.cumsum(counts)  # words with more than i bytes
    for i in range(len(counts) - 1):
        part = total[: longer[i]]
        part *= FACTOR
        part += mix(data[heads[: longer[i]] + i].astype(np.uint64) + np.uint64(1))
    out = np.empty_like(total)
    out[longest_first] = total
    return mix(out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` neighbouring words."""
    n = len(hashes) - length + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(length if n > 0 else 0):
        total = total * FACTOR + hashes[i : i + n]
    return mix(total)


def hashed_texts(texts: Iterable[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order. Null texts have no words.

    ``lower`` makes A-Z and a-z alike.  Texts are hashed in groups of bounded size.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode()
        group.append(data.lower() if lower else data)
        size += len(data) + 1
        if size > GROUP_BYTES:
            yield from _hashed_group(group)
            group, size = [], 0
    yield from _hashed_group(group)


def _hashed_group(group: list[bytes]) -> Iterator[np.ndarray]:
    if group:
        starts, ends = word_spans(data := np.frombuffer(b" ".join(group), dtype=np.uint8))
        borders = np.cumsum([len(text) + 1 for text in group])[:-1]
        yield from np.split(word_hashes(data, starts, ends), np.searchsorted(starts, borders))
