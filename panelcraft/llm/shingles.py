"""Hashed word shingles of whole texts, a batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20  # bytes hashed at once
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15
# A fixed random 64-bit value for each byte; polynomials over them identify words.
_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64 - 1, 256, np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit."""
    x = x ^ np.uint64(seed * 0xD1B54A32D192ED03 % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the polynomial's base and of its inverse modulo 2^64, on demand."""

    up = down = np.ones(0, np.uint64)

    @classmethod
    def upto(cls, n: int) -> None:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers, dtype=np.uint64))


def hashed_words(texts: pa.Array, separator: np.ndarray):
    """(hash, begin and end of every word, index of each text's first word and the end, all bytes).

    Words are runs of bytes for which ``separator``, a table of 256, is false;
    A to Z count as lower-case. Null texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    space = separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[True], space[:-1]]) | edge[:-1] if len(data) else edge[:0]
    after = np.concatenate([space[1:], [True]]) | edge[1:] if len(data) else edge[:0]
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # whole words of about one segment
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SEGMENT)))
        low, high = starts[first], ends[last - 1]
        Powers.upto(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_VALUE[_LOWER[data[low:high]]] * Powers.up[: high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[end] - sums[begin]) * Powers.down[begin])
        first = last
    return hashes, starts, ends, np.searchsorted(starts, offsets), data


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of each text's first word and the end).

    Words are runs of characters other than space and U+0009 to U+000D, with
    A to Z lower-cased. Null texts have no words.
    """
    hashes, _, _, bounds, _ = hashed_words(texts, _SPACE)
    return hashes, bounds


def shingle_hashes(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the hashes of its shingles of ``size`` words, with repeats.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        whole = mix(whole + words[i: i + len(whole)], i + 1)
    out = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            out.append(whole[begin: end - size + 1])
        else:
            one = np.zeros(min(1, end - begin), np.uint64)
            for i, word in enumerate(words[begin:end]):
                one = mix(one + word, i + 1)
            out.append(one if not len(one) else mix(one, 1000 + int(end - begin)))
    return out
