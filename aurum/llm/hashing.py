"""Word, shingle and window hashes of a text as numpy arrays.

Words are runs of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D).  All functions are pure, so a task that runs
again gives the same values.
"""

from __future__ import annotations

import re

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20  # bytes hashed at once, so that long texts need little memory

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def seeds(count: int, seed: int) -> np.ndarray:
    """Fixed pseudo-random 64-bit numbers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN + np.uint64(seed))


_BYTES = seeds(256, 7)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < count:
        base = int(GOLDEN)
        steps = np.full(max(count, 2 * len(_powers)), base, np.uint64)
        steps[0] = 1
        backs = np.full(len(steps), pow(base, -1, 1 << 64), np.uint64)
        backs[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(backs)
    return _powers[:count], _inverses[:count]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any slice follows."""
    up, _ = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of slices; equal content gives equal hashes wherever it stands."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    gaps = np.ones(len(raw) + 2, bool)
    gaps[1:-1] = _IS_SPACE[raw]
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    return edges[::2], edges[1::2]


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a UTF-8 text and the byte at which it starts."""
    parts, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        cut = _SPACE.search(data, at + BLOCK)
        end = cut.start() if cut else len(data)
        raw = np.frombuffer(data, np.uint8, end - at, at)
        starts, ends = word_bounds(raw)
        parts.append(slice_hashes(prefix_sums(_LOWER[raw]), starts, ends))
        places.append(starts + at)
        at = end
    return np.concatenate(parts), np.concatenate(places)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, A-Z read as a-z; none for a null text."""
    return _words((text or "").encode())[0]


def joined_word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of texts one after another, and where each text's words begin; the last bound is their end.

    For many short texts, this takes far less time than one call for each.
    """
    data = [(text or "").encode() for text in texts]
    words, starts = _words(b" ".join(data))
    return words, np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in data)]))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; shorter texts count as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = words[:count]
    for step in range(1, size):
        out = mix(out * GOLDEN + words[step:step + count])
    return out


def byte_codes(data: bytes) -> np.ndarray:
    """The 64-bit codes of bytes, the input of ``prefix_sums``."""
    return _BYTES[np.frombuffer(data, np.uint8)]
