"""A minimal perfect hash function over 64-bit keys, using about three bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit; the rest are rehashed into a smaller
array at the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from collections.abc import Sequence

import numpy as np

from inkmeter.llm.batches import lengths_to_offsets, mix64

WORD_BITS = 64
BITS_PER_KEY = 2


def _hash_to_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys) + np.uint64(level)) % np.uint64(num_words * WORD_BITS)
    ).astype(np.int64)


class PerfectHash:
    """Maps each of the ``n`` keys it was built from to a unique slot from 0 to ``n - 1``."""

    def __init__(self, bits: np.ndarray, level_words: Sequence[int]):
        self.bits = bits
        self.level_words = list(level_words)
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            num_words = len(keys) * BITS_PER_KEY // WORD_BITS + 1
            positions = _hash_to_positions(keys, len(levels), num_words)
            collision_free = (
                np.bincount(positions, minlength=num_words * WORD_BITS) == 1
            )
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        return cls(
            np.concatenate([np.zeros(0, "<u8"), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or another key's slot, so verify matches with a fingerprint."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words):
            word, bit = np.divmod(
                _hash_to_positions(keys[pending], level, num_words), WORD_BITS
            )
            word = word + word_offset
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = (self.bits[word] & mask) != 0
            slots[pending[found]] = (
                self._set_before[word] + np.bitwise_count(self.bits[word] & (mask - 1))
            )[found]
            pending = pending[~found]
            word_offset = word_offset + num_words
        return slots
