"""Fingerprints of word sequences, computed for all spans of a text at once.

A text becomes its words, each followed by one separator byte.  Prefix sums
of two polynomials over those bytes, each modulo a prime, give the fingerprint
of any run of words in constant time, so the fingerprints of every window of a
text cost a few vectorised passes over its bytes, whatever the window length.
"""

from __future__ import annotations

import numpy as np

_SPACE = 32
# Bytes summed before the next remainder: with byte values under 2**16 and powers under 2**31 the sum fits 63 bits.
_BLOCK = 1 << 16


class _Polynomial:
    """The sum of byte values times powers of a base, modulo a prime under 2**31."""

    def __init__(self, prime: int, seed: int) -> None:
        random = np.random.Generator(np.random.PCG64(seed))
        self.prime, self.base = prime, int(random.integers(1 << 20, prime))
        self.values = random.choice(np.arange(1, 1 << 16, dtype=np.uint64), 256, replace=False)
        self.inverse = pow(self.base, -1, prime)
        self.up, self.down = self._powers(self.base), self._powers(self.inverse)

    def _powers(self, base: int) -> np.ndarray:
        powers = [1]
        for _ in range(_BLOCK):
            powers.append(powers[-1] * base % self.prime)
        return np.array(powers, np.uint64)

    def at_edges(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each edge, the sum over the bytes before it and the power that moves a run starting there to the front."""
        prime = np.uint64(self.prime)
        sums, down = np.zeros(len(edges), np.uint64), np.ones(len(edges), np.uint64)
        total, up, back = 0, 1, 1
        for start in range(0, len(data), _BLOCK):
            block = data[start:start + _BLOCK]
            so_far = np.cumsum(self.values[block] * self.up[:len(block)])
            here = slice(*np.searchsorted(edges, [start + 1, start + len(block) + 1]))
            within = edges[here] - start
            sums[here], down[here] = so_far[within - 1] % prime, self.down[within]
            if start:
                sums[here] = (sums[here] * np.uint64(up) + np.uint64(total)) % prime
                down[here] = down[here] * np.uint64(back) % prime
            total = (int(so_far[-1]) * up + total) % self.prime
            up, back = up * int(self.up[_BLOCK]) % self.prime, back * int(self.down[_BLOCK]) % self.prime
        return sums, down

    def runs(self, sums: np.ndarray, down: np.ndarray, left: np.ndarray | slice, right: np.ndarray | slice) -> np.ndarray:
        prime = np.uint64(self.prime)
        return (sums[right] + prime - sums[left]) * down[left] % prime


# The two largest primes under 2**31.
_POLYNOMIALS = [_Polynomial(2147483647, 20), _Polynomial(2147483629, 21)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order and low bits are as good as random."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class WordText:
    """The words of a UTF-8 text, parted at space, tab, newline, vertical tab, form feed and carriage return."""

    def __init__(self, text: bytes) -> None:
        words = text.split()
        self.count = len(words)
        if self.count:
            data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
            edges = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
            self._parts = [(polynomial, *polynomial.at_edges(data, edges)) for polynomial in _POLYNOMIALS]

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Fingerprints of the word runs [start, end)."""
        high, low = (polynomial.runs(sums, down, starts, ends) for polynomial, sums, down in self._parts)
        return mix(high << np.uint64(31) | low)

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of every run of ``length`` words, by first word; none if the text is shorter."""
        if self.count < length:
            return np.zeros(0, np.uint64)
        return self.spans(slice(self.count - length + 1), slice(length, None))
