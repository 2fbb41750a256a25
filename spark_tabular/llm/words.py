"""Hashed words of whole texts, computed for a chunk of texts at a time with NumPy.

A word is a run of bytes other than ASCII white space (space, \\t, \\n, \\v, \\f,
\\r). Its 64-bit hash is a polynomial of randomised byte values, taken from
prefix sums, so no Python object is made per word. Runs of words are hashed
from the word hashes in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SPACES = b" \t\n\v\f\r"
CHUNK_BYTES = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_RUN_BASE = np.uint64(0xD1342543DE82EF95)
_RUN_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[65:91] = _BYTE_VALUE[97:123]


@lru_cache(maxsize=6)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least n of them."""
    return _powers(int(base), 1 << max(16, int(n).bit_length()))[:n]


@dataclass
class Words:
    """Words of several texts: text i owns words offsets[i] to offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_words(texts: list[bytes], lower: bool = False) -> Words:
    """Hash the words of UTF-8 texts; ``lower`` reads A-Z as a-z."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    space = IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    values = (_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[data]
    values *= powers(_BASE, len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    hashes = mix((total[ends] - total[starts]) * powers(_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends)


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive values; element i covers values i to i + n - 1."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_RUN_BASE, len(hashes)), dtype=np.uint64)])
    return mix((total[n:] - total[:-n]) * powers(_RUN_INVERSE, len(hashes))[: len(hashes) - n + 1])


def chunks(texts: Iterable[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, in chunks of about ``most`` bytes, with the first one's position.

    Null counts as empty. A longer text makes a chunk of its own: texts are never cut.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > most:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held
