"""Words of a text as numbers, for operators that hash word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Distinct words a task remembers before it starts afresh.
REMEMBERED = 500_000


class WordHashes(dict):
    """64-bit hash of each word, remembered since words repeat."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    value = np.full(count, n, np.uint64)
    for i in range(n):
        value = mixed(value + hashes[i : i + count])
    return value
