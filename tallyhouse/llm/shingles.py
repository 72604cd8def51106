"""Word shingles of a text as sorted 64-bit hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 18
SPACE = re.compile(rb"[\x20\x09-\x0d]")
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0 up to ``count``, modulo 2 to the 64th."""
    factors = np.full(count + 1, base, "u8")
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Shingler:
    """Hashes the distinct runs of ``width`` words of texts.

    Letters A-Z count as lower case, and words are split by ASCII white space alone.  A
    text with fewer words has its whole sequence as its one shingle.
    """

    def __init__(self, width: int = 5):
        self.width = width
        random = np.random.default_rng(1)
        self.factors = random.integers(1, 1 << 63, width, "u8") * 2 + 1
        self.bytes = random.integers(1, 1 << 63, 256, "u8") * 2 + 1
        self.base = int(random.integers(1, 1 << 61)) * 8 + 5
        self.powers = self.inverses = np.ones(1, "u8")

    def word_hashes(self, text: bytes) -> Iterator[np.ndarray]:
        """The words' hashes, a block of text at a time; blocks end at white space.

        A word's hash is a polynomial of its bytes.  Running sums over the block give those
        of all words at once, each shifted by the place where its word starts.
        """
        start = 0
        while start < len(text):
            cut = SPACE.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            block = np.frombuffer(text, "u1", end - start, start)
            start = end
            if len(block) >= len(self.powers):
                size = max(len(block), BLOCK)
                self.powers = powers(self.base, size)
                self.inverses = powers(pow(self.base, -1, 1 << 64), size)
            edges = np.flatnonzero(np.diff(IS_SPACE[block], prepend=True, append=True))
            sums = np.zeros(len(block) + 1, "u8")
            np.cumsum(self.bytes[block] * self.powers[:len(block)], out=sums[1:])
            first, after = edges[::2], edges[1::2]
            found = (sums[after] - sums[first]) * self.inverses[first]
            yield self.mix(found)

    def mix(self, numbers: np.ndarray) -> np.ndarray:
        numbers = (numbers ^ (numbers >> np.uint64(32))) * self.factors[0]
        return numbers ^ (numbers >> np.uint64(29))

    def all_hashes(self, text: str | None) -> np.ndarray:
        """The shingles in text order, repeats included."""
        words = np.concatenate([np.zeros(0, "u8"), *self.word_hashes((text or "").encode().lower())])
        if not len(words):
            return words
        if len(words) < self.width:
            words = np.pad(words, (0, self.width - len(words)))
        count = len(words) - self.width + 1
        mixed = words[:count] * self.factors[0]
        for i in range(1, self.width):
            mixed += words[i:i + count] * self.factors[i]
        return self.mix(mixed)

    def hashes(self, text: str | None) -> np.ndarray:
        """The distinct shingles, sorted."""
        return np.unique(self.all_hashes(text))
