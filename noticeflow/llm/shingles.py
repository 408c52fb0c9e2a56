"""Sets of word shingles as sorted arrays of 64-bit hashes.

Words are what lies between blanks (space, tab, line breaks); A-Z count as
a-z. A shingle is hashed as the run of bytes from its first to its last word
with single spaces between. Running sums of polynomials modulo a prime give
the hash of every run at once, without a loop over words.
"""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PRIME = (1 << 31) - 1
_BASES = 0x2F0B4C47, 0x5851F42D


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, or the prime itself for 0, in a few cheap steps."""
    p = np.uint64(_PRIME)
    for _ in range(3):
        x = (x & p) + (x >> np.uint64(31))
    return x


class _Powers:
    """Powers of a base and of its inverse modulo the prime, made as far as needed."""

    def __init__(self, base: int):
        self._base = base
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, _reduced(self.up * np.uint64(pow(self._base, k, _PRIME)))])
            self.down = np.concatenate([self.down, _reduced(self.down * np.uint64(pow(self._base, -k, _PRIME)))])
        return self.up[:n], self.down[:n]


_powers = [_Powers(b) for b in _BASES]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every part of them is random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHashes:
    """62-bit hashes of any runs of a byte array, spread over 64 bits.

    Modulo a power of two, some pairs of patterned texts would always be hashed alike; modulo a prime none are.
    Sums may overflow; their differences don't for runs of less than 32 MB."""

    def __init__(self, data: np.ndarray):
        values = data.astype(np.uint64) + np.uint64(1)
        self._lanes = []
        for powers in _powers:
            up, down = powers.upto(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(values * up[:-1], out=sums[1:])
            self._lanes.append((sums, down))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end] for each pair of bounds."""
        a, b = (_reduced(_reduced(sums[ends] - sums[starts]) * down[starts]) for sums, down in self._lanes)
        return mix((a << np.uint64(32) | b) + mix((ends - starts).astype(np.uint64)))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text, sorted. A text of fewer words is one
    shingle; a null text, or one without words, has none."""
    if not text:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    blank = _BLANK[raw]
    first = blank[:-1] & ~blank[1:]  # the blank in front of each word
    keep = ~blank
    keep[:-1] |= first
    data = np.where(blank, np.uint8(0x20), raw)[keep]
    starts = np.flatnonzero(data == 0x20) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    ends = np.append(starts[1:] - 1, len(data))
    k = min(words, len(starts))
    return np.unique(RunHashes(data)(starts[:len(starts) - k + 1], ends[k - 1:]))


def set_key(shingles: np.ndarray) -> bytes:
    """16 bytes that equal sets share."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
