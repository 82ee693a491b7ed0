"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow columns.

A word is a run of bytes other than space and the control characters 9 to 13.
No Python object is made per word.  A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes looked at together; texts are only cut at white space.
PIECE = 1 << 18
#: Words with more bytes are hashed one by one.
LONG_WORD = 256

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_piece(data: np.ndarray, breaks: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``data``; no word reaches over ``breaks``."""
    size = len(data)
    word = np.zeros(size + 2, dtype=bool)
    inside = word[1:-1]
    np.take(_IS_WORD, data, out=inside)
    first, last = inside & ~word[:-2], inside & ~word[2:]
    cuts = breaks[np.searchsorted(breaks, 1) : np.searchsorted(breaks, size)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, lengths = np.flatnonzero(first), np.flatnonzero(last)
    lengths += 1
    lengths -= starts
    padded = np.zeros(size + 8, dtype=np.uint8)
    padded[:size] = _LOWER[data] if lower else data
    eights = np.ndarray((size + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = mix((eights[starts] & _MASKS[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _ODD)
    rest, done = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD)), 8
    while len(rest):
        left = lengths[rest] - done
        hashes[rest] = mix(hashes[rest] * _ODD + (eights[starts[rest] + done] & _MASKS[np.minimum(left, 8)]))
        done += 8
        rest = rest[left > 8]
    for at in np.flatnonzero(lengths > LONG_WORD):
        text = padded[starts[at] : starts[at] + lengths[at]].tobytes()
        hashes[at] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")
    return starts, hashes


def _cut_after_space(data: np.ndarray, start: int) -> int:
    """Where the piece that begins at ``start`` ends: after white space, or at the end."""
    end = start + PIECE
    while end < len(data):
        spaces = np.flatnonzero(~_IS_WORD[data[end : end + PIECE]])
        if len(spaces):
            return end + int(spaces[0]) + 1
        end += PIECE
    return len(data)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, content = texts.buffers()
    if not len(texts) or content is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(places, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(content, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 bounds of the words of each stretch between offsets."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = _cut_after_space(data, at)
        found, hashed = _hash_piece(data[at:end], offsets - at, lower)
        starts.append(found + at)
        hashes.append(hashed)
        at = end
    if not starts:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 bounds of each text's words."""
    return hash_words(*text_buffers(texts), lower)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position that has so many."""
    count = len(hashes) - length + 1
    if count <= 0 or length < 1:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:count].copy()
    for step in range(1, length):
        total *= _ODD
        total += hashes[step : step + count]
    return mix(total)


def slices(batch: pa.RecordBatch | pa.Table, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut rows into runs of about ``most_bytes`` of text, one row at least."""
    _, offsets = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def shingle_sets(texts: pa.Array, width: int, lower: bool = True) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``width`` words, sorted by hash.

    A text with fewer words has its whole sequence as the only member; one
    without words has none.
    """
    hashes, bounds = word_hashes(texts, lower)
    runs = windows(hashes, width)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        else:
            yield windows(hashes[start:end], int(end - start))
