"""Words, shingles and their 64-bit codes for whole Arrow columns of text.

A text column is one run of bytes with row offsets, so words are found and hashed with array
operations over many documents at once. Texts are taken whole; a block only decides how many of
them are in memory together. Every separator is an ASCII byte, which never occurs inside a
multi-byte UTF-8 character. A-Z count as a-z. Null texts are read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_BYTES = np.arange(256)
#: Bytes inside words: all but blank, tab, line feed, vertical tab, form feed, carriage return.
SPACED = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes inside words: digits, letters and everything beyond ASCII.
PLAIN = (_BYTES >= 0x80) | np.isin(_BYTES, [ord(c) for c in (
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")])

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()
_PLACES = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of a block: ``row`` of each word, its byte range, its code; ``first[r]`` is the number
    of words before row ``r``. ``data`` holds the block's bytes, ``offsets`` its rows' ranges."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets into them, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds about ``block_bytes`` of text; a longer
    text makes a piece of its own."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(at, at[begin] + block_bytes, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_codes`` reads the code of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_MULTIPLIER, len(data)), out=sums[1:])
    return sums


def span_codes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit codes of byte ranges; equal texts (up to A-Z case) have equal codes anywhere."""
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start]
               + (end - start).astype(np.uint64))


def words(column: pa.Array, inside: np.ndarray = SPACED) -> Words:
    """The words of every text: maximal runs of ``inside`` bytes that do not cross rows."""
    data, offsets = text_bytes(column)
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = word[1:-1][edge]
    ends[edge - 1] = word[1:-1][edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, row, start, end,
                 span_codes(prefix_codes(data), start, end), first)


def shingles(w: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each row's runs of ``width`` words, in text order, and the number before each row.
    A row with fewer words has its whole sequence as one shingle; one without words has none."""
    count = np.diff(w.first)
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    before = np.concatenate([[0], np.cumsum(made)])
    row = np.repeat(np.arange(len(count)), made)
    at = w.first[row] + np.arange(before[-1]) - before[row]
    length = np.minimum(count, width)[row]
    total = length.astype(np.uint64)
    padded = np.concatenate([w.code, np.zeros(width, np.uint64)])
    for place in range(width):
        total += np.where(length > place, padded[at + place] * _PLACES[place], np.uint64(0))
    return mix(total), before


def distinct_sorted(codes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct codes in ascending order, and the number before each row."""
    codes = codes.copy()
    for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
        if b - a > 1:
            codes[a:b].sort()
    keep = np.ones(len(codes), bool)
    keep[1:] = codes[1:] != codes[:-1]
    keep[before[:-1][before[:-1] < len(codes)]] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[before]


def signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))
