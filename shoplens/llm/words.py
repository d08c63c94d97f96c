"""Words and 64-bit word hashes of whole texts, computed array-at-a-time.

A word is a run of characters other than the ASCII white space (blank, tab,
line feed, vertical tab, form feed, carriage return); A-Z count as a-z.  Both
rules work on UTF-8 bytes, where no byte of a longer character is ASCII.
"""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_VALUES[_SPACE] = 0
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Extend the tables of powers of the base, and of its inverse modulo 2**64, to ``n`` entries."""
    global _powers, _inverses
    if len(_powers) < n:
        n = 1 << (n - 1).bit_length()
        base = np.full(n, _BASE)
        base[0] = 1
        inverse = np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64)))
        inverse[0] = 1
        _powers, _inverses = np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text with A-Z lower-cased; null counts as empty."""
    return text.encode("utf-8", "surrogatepass").lower() if text else b""


def word_hashes(data: bytes) -> np.ndarray:
    """The 64-bit hash of each word, in order.

    A polynomial hash of each word's bytes, read off running sums over the
    text.  Long texts go through in pieces cut at white space, so memory
    beyond the result stays bounded (except by a single longer word).
    """
    parts, at = [], 0
    while at < len(data):
        end = at + _CHUNK
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        buf = np.frombuffer(data[at:end], np.uint8)
        parts.append(_piece_hashes(buf))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _piece_hashes(buf: np.ndarray) -> np.ndarray:
    _grow(len(buf) + 1)
    space = np.concatenate(([True], _SPACE[buf], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[buf] * _powers[:len(buf)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words (the whole text as one run if shorter)."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = out * _BASE + hashes[k:k + n]
    return mix(out)
