"""Hashes of all words of an Arrow text column, computed on its byte buffer.

White space and ASCII signs are single bytes in UTF-8 and never part of another
character, so words can be cut and hashed on the raw bytes.  A word's hash is
the polynomial of its bytes' random codes modulo 2**64, taken from running
sums, and then mixed; it depends on nothing but the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time: bounds the temporary arrays (about 60 bytes per byte), which every core's worker holds.
BLOCK_BYTES = 256 << 10

_RANDOM = np.random.default_rng(20240229)
_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# For terms: every ASCII byte that is neither a letter nor a digit separates.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value's information over all its bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept and grown by doubling."""
    have = _POWERS.get(base, np.ones(1, np.uint64))
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _POWERS[base] = have
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets in them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``block_bytes``: first row, end row, bytes, row offsets."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each byte range; equal bytes get equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z read as a-z, and the index of each row's first word.

    The second array has one entry more than there are rows.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    filled = offsets[:-1] < offsets[1:]
    opens = inside[1:-1] & ~inside[:-2]
    opens[offsets[:-1][filled]] = inside[1:-1][offsets[:-1][filled]]
    closes = inside[1:-1] & ~inside[2:]
    closes[offsets[1:][filled] - 1] = inside[1:-1][offsets[1:][filled] - 1]
    starts = np.flatnonzero(opens)
    return hash_ranges(LOWER_ASCII[data], starts, np.flatnonzero(closes) + 1), np.searchsorted(starts, offsets)


def space_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows where a run of spaces begins: chunk starts, ends and the rows' chunk bounds.

    The space that opens a chunk is left out; a row's first chunk starts with the row.
    """
    spaces = np.zeros(len(data) + 1, bool)
    spaces[1:] = data == 0x20
    opens = spaces[1:] & ~spaces[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[firsts] = True
    cuts = np.flatnonzero(opens)
    first = np.zeros(len(data), bool)
    first[firsts] = True
    ends = np.append(cuts[1:], len(data))
    return cuts + ~first[cuts], ends, np.searchsorted(cuts, offsets)


def ragged(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value runs of the given rows one after another, and their new bounds."""
    counts = np.diff(bounds)[rows]
    ends = np.cumsum(counts)
    places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(bounds[:-1][rows] - (ends - counts), counts)
    return values[places], np.concatenate([[0], ends])


def distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and the new row bounds."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, rows))
    values = values[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    counts = np.bincount(rows[keep], minlength=len(bounds) - 1)
    return values[keep], np.concatenate([[0], np.cumsum(counts)])
