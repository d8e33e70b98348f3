"""64-bit hashes of all words of many texts at once, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are read in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1_000_000
#: An odd multiplier has an inverse modulo two to the power of 64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2 ** 64)
#: A fixed random number for each byte value.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2 ** 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different inputs stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a factor modulo two to the power of 64."""
    result = np.full(max(n, 1), factor, np.uint64)
    result[0] = 1
    return np.multiply.accumulate(result)


class WordHasher:
    """Splits texts into words (runs of anything but ASCII white space) and hashes each."""

    def __init__(self, lower: bool):
        table = np.arange(256)
        if lower:
            table[65:91] += 32
        self.values = BYTE_VALUES[table]
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.up = self.down = powers(1, 1)

    def slices(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """First and last text of each slice, the hashes of its words, and the text number of each word."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        data = column.buffers()[2]
        content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
            hashes, places = self.words(content[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
            yield first, last, hashes, places
            first = last

    def words(self, content: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every word of adjoining texts."""
        n = len(content)
        if n >= len(self.up):
            self.up, self.down = powers(FACTOR, n + 1), powers(INVERSE, n + 1)
        inside = ~self.space[content]
        # A word starts after white space or at the start of a text, and ends likewise.
        before = np.concatenate(([False], inside))
        before[ends] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.concatenate((inside, [False]))
        after[ends] = False
        stops = np.flatnonzero(inside & ~after[1:]) + 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values[content] * self.up[:n])))
        hashes = (sums[stops] - sums[starts]) * self.down[starts]
        return mix(hashes), np.searchsorted(ends, starts, "right") - 1


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; the last ``size - 1`` starts have none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = mix(total + words[k:k + n] + np.uint64(k + 1))
    return total
