"""64-bit hashes of words, word runs and byte ranges, computed with numpy inside tasks.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D, so
they can be found in UTF-8 without decoding it.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def prefix_hash(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial hash; entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _powers_of(_BASE, len(data)), dtype=np.uint64, out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal ranges hash alike wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _powers_of(_INVERSE, len(prefix))[starts])


def sliding_hash(prefix: np.ndarray, width: int) -> np.ndarray:
    """``range_hash`` of every ``width`` consecutive bytes."""
    return mix((prefix[width:] - prefix[:-width]) * _powers_of(_INVERSE, len(prefix) - width))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last one."""
    padded = np.ones(len(data) + 2, dtype=bool)
    padded[1:-1] = IS_SPACE[data]
    change = np.flatnonzero(padded[1:] != padded[:-1])
    return change[::2], change[1::2]


def window_hash(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out = out * _WORD_BASE + words[k:k + n]
    return mix(out)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words, A-Z lower-cased.

    A text with fewer words counts as one run; a text without words has none.
    """
    data = text_bytes(text)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = range_hash(prefix_hash(data, LOWER_VALUES), starts, ends)
    if len(words) < width:
        return window_hash(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hash(words, width))
