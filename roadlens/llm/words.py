"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_PRIME = 0x100000001B3
#: ``bytes.lower`` and ``bytes.split`` treat A-Z and these separators alike.
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def chunks(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """``texts`` in lists of about ``size`` characters; null texts are empty, a longer text stands at the end of its list."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        held += len(chunk[-1])
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """The words (runs of bytes other than ASCII blanks) of ``texts``.

    ``data`` holds the bytes of all texts with blanks around each; ``starts`` and ``sizes``
    place the words in it, ``doc`` is the text of each word and ``per_doc`` the number of
    words of each text.
    """

    def __init__(self, texts: list[str], lower: bool = True):
        parts = [t.encode("utf-8", "surrogatepass") for t in texts]
        joined = b" " + b" ".join(parts) + b" "
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        edges = np.flatnonzero(np.diff(BLANK[self.data].view(np.int8)))
        self.starts, ends = edges[::2] + 1, edges[1::2] + 1
        self.sizes = ends - self.starts
        self.doc = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), self.starts - 1, side="right")
        self.per_doc = np.bincount(self.doc, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers = np.cumprod(np.full(int(self.sizes.max()), _PRIME, np.uint64))
        firsts = np.cumsum(self.sizes) - self.sizes
        inside = np.arange(int(self.sizes.sum())) - np.repeat(firsts, self.sizes)
        values = _byte_values()[self.data[inside + np.repeat(self.starts, self.sizes)]] * powers[inside]
        return mix(np.add.reduceat(values, firsts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
