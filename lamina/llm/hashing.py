"""Vectorised 64-bit hashes of byte ranges and word shingles (numpy, per text)."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U64 = np.uint64
_BASE = 6364136223846793005
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.int64).astype(U64)

#: Bytes of a very long text that are hashed at a time.
STRETCH = 1 << 21

#: ASCII upper case becomes lower case and ASCII punctuation a space; other bytes stay.
_WORD_BYTES = bytes(
    ord(chr(i).lower()) if chr(i).isalnum() or i >= 128 else 32 for i in range(256))


@lru_cache(maxsize=8)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse (modulo 2**64), ``size`` of each."""
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, U64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    return tables[0], tables[1]


def powers(least: int) -> tuple[np.ndarray, np.ndarray]:
    """Power tables with at least ``least`` entries; sizes are powers of two and are kept."""
    return _powers(1 << max(18, int(least).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    out = values ^ (values >> U64(32))
    out *= U64(0xD6E8FEB86659FD93)
    out ^= out >> U64(32)
    out *= U64(0xD6E8FEB86659FD93)
    out ^= out >> U64(32)
    return out


class RangeHasher:
    """Hashes any byte range of one text in constant time; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray):
        self._up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(_BYTE_CODES[data] * self._up[:len(data)], out=self._sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes."""
        count = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:-width]) * self._down[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values, in log2(width) passes."""
    out, done = values, 1
    while done * 2 <= width:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    if width > done:
        rest = width - done
        out = np.minimum(out[:-rest], out[rest:])
    return out


def word_bytes(text: str | None) -> bytes:
    """The words of a text in lower case, one space apart.

    ASCII punctuation separates words. A text with nothing but punctuation
    keeps its own characters, so that such texts still compare; a null, empty
    or blank text gives no bytes.
    """
    if not text:
        return b""
    raw = text.lower().encode("utf-8", "surrogatepass")
    return b" ".join(raw.translate(_WORD_BYTES).split()) or b" ".join(raw.split())


def shingle_hashes(words: bytes, size: int) -> np.ndarray:
    """One hash per run of ``size`` words (repeats kept); fewer words make a single shingle."""
    if not words:
        return np.zeros(0, U64)
    data = np.frombuffer(words, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    count = max(1, len(starts) - size + 1)
    starts, ends = starts[:count], ends[-count:]
    # A very long text is hashed in stretches, so memory stays bounded.
    cuts = np.searchsorted(starts, np.arange(0, len(data), STRETCH))
    parts = []
    for first, last in zip(cuts, [*cuts[1:], count]):
        if last > first:
            base = starts[first]
            hasher = RangeHasher(data[base:ends[last - 1]])
            parts.append(hasher.ranges(starts[first:last] - base, ends[first:last] - base))
    return np.concatenate(parts)
