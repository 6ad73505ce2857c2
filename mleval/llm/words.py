"""Splitting and hashing the words of many texts at once.

The functions work on a whole Arrow batch with numpy instead of word by word:
word borders come from a table of byte classes (every separator is ASCII, so
UTF-8 bytes can be classified one by one), and hashes are 64-bit values
computed for all words together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
#: Text bytes handled at once; bounds the memory of a Python worker, which takes
#: up to fifty times as much for the arrays of a slice.
SLICE_BYTES = 1 << 19
#: Words longer than this are hashed one by one.
LONG_WORD = 1024


def byte_class(separators: Iterable[int]) -> np.ndarray:
    """Which of the 256 byte values belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
NON_SPACE = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of lower-case ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts, padded by eight zeros
    begin: np.ndarray  # byte offset of each word
    end: np.ndarray
    first: np.ndarray  # index of each text's first word; one more at the end


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most `limit` bytes of text, or
    a single row with a longer one."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> U(32))
    h *= U(0xD6E8FEB86659FD93)
    h ^= h >> U(29)
    return h


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Words of every text; a null text has none."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    part = raw.slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes() if raw is not None and len(column) else b""
    data = np.frombuffer((part.translate(LOWER) if lower else part) + bytes(8), dtype=np.uint8)
    offsets = offsets - offsets[0]
    inside = word_bytes[data[:-8]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]  # a word ends with its text
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    begin = np.flatnonzero(opens)
    return Words(data, begin, np.flatnonzero(closes) + 1, np.searchsorted(begin, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time."""
    length = words.end - words.begin
    lanes = np.ndarray((len(words.data) - 7,), dtype="<u8", buffer=words.data, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=U)
    h = length.astype(U) * U(0x9E3779B97F4A7C15)
    active, done = np.flatnonzero(length <= LONG_WORD), 0
    while len(active):
        lane = lanes[words.begin[active] + done] & keep[np.minimum(length[active] - done, 8)]
        h[active] = mix(h[active] ^ mix(lane + U(0x632BE59BD9B4E019)))
        done += 8
        active = active[length[active] > done]
    for i in np.flatnonzero(length > LONG_WORD):
        h[i] = int.from_bytes(hashlib.blake2b(words.data[words.begin[i] : words.end[i]].tobytes(), digest_size=8).digest(), "little")
    return h


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive items, by its first item.

    Runs of doubled length are joined from two halves; the last step joins
    two runs that overlap."""
    join = lambda a, b: mix(a * U(0x9FB21C651E98DF25) + mix(b))
    h, size = items, 1
    while 2 * size <= length:
        h = join(h[: max(0, len(h) - size)], h[size:])
        size *= 2
    if size < length:
        n = max(0, len(items) - length + 1)
        h = join(h[:n], h[length - size : length - size + n])
    return h


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Indices of the words at which a run of `length` words of one text starts."""
    usable = np.zeros(first[-1] + 1, dtype=np.int32)
    has = np.diff(first) >= length
    np.add.at(usable, first[:-1][has], 1)
    np.add.at(usable, first[1:][has] - length + 1, -1)
    return np.flatnonzero(np.cumsum(usable[:-1]) > 0)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of `size` positions lie in any of the given runs."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0
