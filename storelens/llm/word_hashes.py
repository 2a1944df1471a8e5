"""Words of many texts as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Its hash is a polynomial over its bytes, read off prefix sums, so a batch of
texts takes a handful of numpy passes instead of one Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_code = _lower.astype(np.uint64) + np.uint64(1)
_space = np.zeros(256, dtype=bool)
_space[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is uniform."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64; kept, and regrown when a longer one is needed."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about SLICE_BYTES: first row, end row, bytes, row offsets.

    Null texts have no bytes.
    """
    if texts.null_count:
        texts = texts.fill_null(b"")
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, int(bounds[first]) + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield (first, end, data[bounds[first]:bounds[end]],
               bounds[first:end + 1].astype(np.int64) - int(bounds[first]))
        first = end


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data``, and where each text's words begin.

    ``bounds`` holds each text's first byte and the end; the second result has
    one entry more than there are texts.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_space[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text's edge also ends a word that runs up to it.
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts + 1] & inside[cuts]]
    begins[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_code[data] * _power(BASE, len(data))[:len(data)], dtype=np.uint64, out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power(INVERSE, len(data))[start]
    return mix(hashes + (end - start).astype(np.uint64)), np.searchsorted(start, bounds)


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words."""
    out = hashes[:max(0, len(hashes) - n + 1)]
    for i in range(1, n):
        out = mix(out * np.uint64(BASE) + hashes[i:i + len(out)])
    return out
