"""Hashing of words and word shingles, shared by the operators on whole texts.

A word is a run of characters without white space, lower-cased and reduced to
its letters and digits, so case, punctuation and symbols stuck to a word don't
hide a copy.  Runs without letters or digits are no words.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Memo(dict):
    """A dictionary that computes missing values with ``self.make(key)`` and
    forgets everything once it holds ``limit`` entries, so that a task's memory
    stays bounded while frequent words are worked out once.

    A Python worker goes on from one operator to the next.  So whenever ``IDLE`` more
    values have been computed in the process, those dictionaries that needed none of
    them are emptied.  Keys of more than ``LONGEST`` characters aren't kept."""

    IDLE, LONGEST = 50_000, 100
    _every: list[Memo] = []
    _computed = 0

    def __init__(self, make, limit: int = 500_000):
        super().__init__()
        self.make, self.limit, self.used = make, limit, False
        Memo._every.append(self)

    def __missing__(self, key):
        if len(key) > self.LONGEST:
            return self.make(key)
        if len(self) >= self.limit:
            self.clear()
        self.used = True
        Memo._computed += 1
        if Memo._computed % self.IDLE == 0:
            for memo in Memo._every:
                if not memo.used:
                    memo.clear()
                memo.used = False
        value = self[key] = self.make(key)
        return value


def _hash_word(run: str) -> bytes:
    word = run.lower()
    if not word.isalnum():
        word = "".join(filter(str.isalnum, word))
    return xxhash.xxh3_64_digest(word) if word else b""


_HASHES = Memo(_hash_word, limit=200_000)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """The 64-bit hashes of a text's words, in order."""
    return np.frombuffer(b"".join(map(_HASHES.__getitem__, (text or "").split())), np.uint64)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = words[:count].copy()
    for i in range(1, size):
        total = total * _STEP + words[i : i + count]
    return mix(total)
