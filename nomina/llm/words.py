"""Hashed words and word shingles of whole Arrow batches of texts, computed column-wise with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Two words have equal hashes when they are equal after lower-casing A to Z (64-bit
hashes: accidental collisions are out of reach for any corpus size in use).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed in one step: bounds the working arrays whatever the length of a text.
SEGMENT_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; a null text has no bytes."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _segment_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of `data`; no word runs across a position in `breaks`."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    kept = np.flatnonzero(inside)
    at = np.searchsorted(kept, starts)
    lengths = np.diff(np.append(at, len(kept)))
    place = np.arange(len(kept)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
    sums = np.add.reduceat(_BYTE[_LOWER[data[kept]]] * powers[place], at)
    return mix(sums + lengths.astype(np.uint64)), starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words (one more than texts)."""
    data, offsets = _text_bytes(texts)
    hashes, starts, begin = [], [], 0
    while begin < len(data):
        end = min(begin + SEGMENT_BYTES, len(data))
        while end < len(data):  # grow to the next white space or text start, so that no word is cut
            ahead = data[end - 1 : end - 1 + SEGMENT_BYTES]
            gap = np.flatnonzero(_SPACE[ahead])
            nearest = np.searchsorted(offsets, end)
            stop = min(end + int(gap[0]) if len(gap) else end - 1 + len(ahead), int(offsets[nearest]))
            if len(gap) or stop == offsets[nearest]:
                end = stop
                break
            end = stop + 1
        end = min(end, len(data))
        low, high = np.searchsorted(offsets, [begin, end])
        breaks = offsets[low:high] - begin
        h, s = _segment_words(data[begin:end], breaks[breaks < end - begin])
        hashes.append(h)
        starts.append(s + begin)
        begin = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text, in order and with repeats.

    A text with fewer than `size` words has its whole sequence as one shingle; a text without words
    has none.
    """
    counts = np.diff(offsets)
    full = np.maximum(counts - size + 1, 0)
    sums = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        sums += words[k : k + len(sums)] * mix(np.array([k + 1], dtype=np.uint64))
    out_offsets = np.concatenate([[0], np.cumsum(np.where((counts > 0) & (full == 0), 1, full))])
    out = np.empty(out_offsets[-1], dtype=np.uint64)
    whole = np.repeat(full > 0, np.diff(out_offsets))
    out[whole] = sums[np.repeat(offsets[:-1] - np.cumsum(full) + full, full) + np.arange(full.sum())]
    for i in np.flatnonzero((counts > 0) & (full == 0)):
        own = words[offsets[i] : offsets[i + 1]]
        ranks = mix(np.arange(1, len(own) + 1, dtype=np.uint64) * _BASE)
        out[out_offsets[i]] = (own * ranks).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), out_offsets


def slices(batch: pa.RecordBatch, column: str, most: int = 8 * SEGMENT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces whose texts have about `most` bytes; one longer text is a piece alone."""
    _, offsets = _text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
