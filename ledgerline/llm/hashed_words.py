"""Words of many texts as 64-bit hashes, computed on whole byte buffers at once.

Words are runs of bytes other than blanks (space and 0x09 to 0x0D); A to Z count as lower
case. A word's hash is a polynomial over random values of its bytes, so one running product
serves all words of a buffer, and no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in buffers of about this size; a longer text has a buffer of its own.
BUFFER_BYTES = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype="uint8")
LOWER[0x41:0x5B] += 32
VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype="uint64")[LOWER]
VALUES[BLANK] = 0
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the polynomial's base and of its inverse, as far as they were needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, "uint64")

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = (np.full(n, base, "uint64") for base in (BASE, INVERSE))
            self.up[0] = self.down[0] = 1
            self.up, self.down = np.multiply.accumulate(self.up), np.multiply.accumulate(self.down)


POWERS = Powers()


@dataclass
class Words:
    """Word hashes of several texts, where each text's begin, and each word's last two bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    endings: np.ndarray

    def each(self) -> Iterator[np.ndarray]:
        """The word hashes of one text after the other."""
        for a, b in zip(self.starts[:-1], self.starts[1:]):
            yield self.hashes[a:b]


def hash_buffer(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that lie between ``offsets`` in ``data``."""
    if not len(data):
        return Words(np.empty(0, "uint64"), np.zeros(len(offsets), "int64"), np.empty(0, "uint16"))
    POWERS.reach(len(data))
    filled = ~BLANK[data]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    inner = offsets[offsets < len(data)]
    first[inner] = filled[inner]  # a text's first word doesn't continue the text before
    at = np.flatnonzero(first)
    if not len(at):
        return Words(np.empty(0, "uint64"), np.zeros(len(offsets), "int64"), np.empty(0, "uint16"))
    hashes = mix(np.add.reduceat(VALUES[data] * POWERS.up[:len(data)], at) * POWERS.down[at])
    last = at + np.add.reduceat(filled.astype("int64"), at) - 1
    endings = LOWER[data[last]].astype("uint16") * 256 + np.where(last > at, LOWER[data[last - 1]], 0)
    return Words(hashes, np.searchsorted(at, offsets), endings)


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """Words of all texts in order, some texts at a time; a null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], "uint8") if texts.buffers()[2] else np.empty(0, "uint8")
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BUFFER_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield hash_buffer(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end
