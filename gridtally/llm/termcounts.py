"""Count terms of texts: packed into words and radix-sorted if short, sorted as bytes in separate buckets if long."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Bytes of text counted in one go; a longer text is counted alone.
CHUNK = 16 << 20

# Bytes of terms: ASCII letters, and all bytes of other characters.  Capitals count as small letters.
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_IN_TERM = np.zeros(256, bool)
_IN_TERM[97:123] = _IN_TERM[128:] = True
# Masks that keep the first n bytes of a big-endian word.
_FIRST = np.array([0] + [((1 << 8 * n) - 1) << (64 - 8 * n) for n in range(1, 9)], np.uint64)


def radix_order(word: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` rearranged so that ``word[order]`` ascends; equal words keep their order.  Sorts 16 bits at a time."""
    spread = np.bitwise_or.reduce(word) ^ np.bitwise_and.reduce(word)
    for shift in range(0, 8 * word.dtype.itemsize, 16):
        if (int(spread) >> shift) & 0xFFFF:
            digit = (word >> word.dtype.type(shift)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(keys: Sequence[np.ndarray], texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, length and number of different texts of each run of equal ``keys``, all sorted."""
    new = np.ones(len(texts), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    first = np.flatnonzero(new)
    new_text = new.copy()
    new_text[1:] |= texts[1:] != texts[:-1]
    return first, np.diff(np.append(first, len(texts))), np.add.reduceat(new_text.astype(np.int64), first)


def _spread(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of spans, one span after the other, and where each span begins in that list."""
    offsets = np.concatenate([[0], np.cumsum(size)])
    return offsets, np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)


def count_terms(texts: Sequence[bytes], groups: Sequence[int]) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Count each term within each group of texts, one batch of results per size of terms.

    Yields arrays: group, term, how often it occurs, and in how many texts.  A
    text is numbered by its place, ``groups`` by small whole numbers.
    """
    data = _SMALL[np.frombuffer(b"\n".join([*texts, b"", b"\0" * 16]), np.uint8)]
    inside = _IN_TERM[data].view(np.int8)
    change = np.diff(inside, prepend=np.int8(0))
    begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    if not len(begin):
        return
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(text_ends, begin, side="right").astype(np.uint32)
    group = np.asarray(groups, np.uint32)[text]
    length = end - begin
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))

    def result(rows: np.ndarray, keys: Sequence[np.ndarray]):
        first, count, in_texts = _runs([group[rows], *keys], text[rows])
        picked = rows[first]
        offsets, places = _spread(begin[picked], length[picked])
        terms = pa.Array.from_buffers(
            pa.large_string(), len(picked), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])])
        return group[picked], terms, count, in_texts

    for low, high in ((1, 8), (9, 16)):
        rows = np.flatnonzero((length >= low) & (length <= high))
        if not len(rows):
            continue
        packed = [words[begin[rows]].astype(np.uint64) & _FIRST[np.minimum(length[rows], 8)]]
        if high > 8:
            packed.append(words[begin[rows] + 8].astype(np.uint64) & _FIRST[length[rows] - 8])
        order = np.arange(len(rows))
        for word in reversed([group[rows], *packed]):
            order = radix_order(word, order)
        yield result(rows[order], [word[order] for word in packed])

    long = np.flatnonzero(length > 16)
    width = np.ceil(np.log2(length[long])).astype(int)
    for bits in np.unique(width):
        rows = long[width == bits]
        size = 1 << int(bits)
        held = np.zeros(len(rows) * size, np.uint8)
        held[_spread(np.arange(len(rows)) * size, length[rows])[1]] = data[_spread(begin[rows], length[rows])[1]]
        packed = held.view(f"S{size}")
        order = np.argsort(packed, kind="stable")
        order = radix_order(group[rows], order)
        yield result(rows[order], [packed[order]])


def chunks(sizes: Sequence[int], limit: int = CHUNK) -> Iterator[slice]:
    """Cut a batch of texts into runs of at most ``limit`` bytes, or of one text."""
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += size + 1
    if begin < len(sizes):
        yield slice(begin, len(sizes))
