"""NumPy word index for a chunk of texts, with 64-bit word and n-gram hashes."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

# Bases for independent rolling hashes. Any large odd numbers work.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95

_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any key differs from the previous row."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def mark_duplicates_in_group(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of hashes that are duplicated within their group, including first occurrences."""
    keys = hashes + mix64(group_ids.astype(np.uint64))
    order = np.argsort(keys)
    equals_previous = ~mark_run_starts(keys[order])
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = equals_previous | np.roll(equals_previous, -1)
    return is_duplicate


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class WordIndex:
    """A flat index of the whitespace-delimited words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at index ``first[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        # Pad with spaces so an 8-byte read from any position in a word stays in bounds.
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        self.blank = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        word_bounds = np.flatnonzero(self.blank[1:] != self.blank[:-1]) + 1
        self.starts = word_bounds[0::2].copy()
        self.ends = word_bounds[1::2].copy()
        text_bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.first = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in 8-byte blocks and vectorized across words."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(HASH_BASE)
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).astype(
                np.uint64
            )
            block = blocks[self.starts[pending] + offset] << excess_bits
            hashes[pending] = mix64(hashes[pending] + mix64(block))
            pending = np.flatnonzero(lengths > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that does not cross a text boundary."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.first, window_counts) + concat_ranges(window_counts)

    def rolling_hashes(
        self, starts: np.ndarray, width: int | np.ndarray, base: int = HASH_BASE
    ) -> np.ndarray:
        """Return the Rabin-Karp hash (a polynomial in ``base`` modulo 2**64) of the ``width`` words at each start.

        Each hash is a difference of two prefix sums, rescaled to the window start, so cost is independent of width.
        """
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self)), out=prefix_sums[1:])
        return (prefix_sums[starts + width] - prefix_sums[starts]) * _powers(
            pow(base, -1, 2**64), len(self)
        )[starts]

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of words covered by at least one window. ``starts`` must not contain duplicates."""
        deltas = np.zeros(len(self) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + width] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))
