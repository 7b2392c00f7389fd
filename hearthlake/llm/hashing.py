"""Rolling hashes for symbol and word n-grams."""

from dataclasses import dataclass

import numpy as np

# The rolling hash base and the bit-mixing multiplier. Both are odd, so they are invertible modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_IS_WORD_BYTE = bytes(value not in _WHITE_SPACE for value in range(256))


@dataclass(frozen=True)
class ByteWords:
    """Words split on ASCII whitespace, stored as concatenated bytes (``letters``) and word boundary ``offsets``."""

    letters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, utf8: bytes) -> "ByteWords":
        starts, ends = word_spans(utf8)
        offsets = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(ends - starts, out=offsets[1:])
        return cls(np.frombuffer(utf8.translate(None, _WHITE_SPACE), np.uint8), offsets)

    def gram_hashes(self, k: int) -> np.ndarray:
        """Return the rolling hash of the concatenated bytes in each window of ``k`` words."""
        return _span_hashes(self.letters, self.offsets[:-k], self.offsets[k:])


def word_spans(utf8: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of words delimited by ASCII whitespace."""
    in_word = np.frombuffer(b"\0" + utf8.translate(_IS_WORD_BYTE) + b"\0", bool)
    (boundaries,) = (in_word[1:] != in_word[:-1]).nonzero()
    return boundaries[::2], boundaries[1::2]


def rolling_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Return the signed 64-bit Karp-Rabin hash of each window of ``k`` symbols. The cost is independent of ``k``."""
    return _span_hashes(symbols, slice(max(len(symbols) - k + 1, 0)), slice(k, None))


def _span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute the rolling hashes of all spans in one vectorized pass.

    Before bit mixing, each hash is a difference of prefix sums divided by the power of the base at the span's start.
    """
    n = len(symbols)
    powers, inverses = (
        _PRECOMPUTED_POWERS if n <= _PRECOMPUTED_POWERS.shape[1] else _powers(n)
    )
    prefix_sums = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * powers[:n], out=prefix_sums[1:])
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX_MULTIPLIER
    return hashes.view(np.int64)


def _powers(n: int) -> np.ndarray:
    """Return the first ``n`` powers of the base and their modular inverses."""
    return (
        np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        .repeat(n, axis=1)
        .cumprod(axis=1)
    )


_PRECOMPUTED_POWERS = _powers(1 << 17)
