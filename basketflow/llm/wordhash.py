"""Words of whole texts as arrays, for operators that hash every word of a corpus.

A word is a run of UTF-8 bytes other than the six ASCII white-space bytes
(space and 0x09 to 0x0D). The helpers work on the byte buffers of Arrow
string columns, many texts at a time, so no Python object is made per word.
Texts are handled in blocks of a few megabytes, which bounds the memory of a
task by one block or by the longest single text.

A null text has no words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[ord("A") : ord("Z") + 1] += 32

#: Bytes between words: the six ASCII white-space bytes.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Bytes between words when punctuation doesn't count: ASCII but for letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@dataclass
class Words:
    """The words of a block of texts: byte spans, and each text's range of words."""

    rows: slice
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def owner(self) -> np.ndarray:
        """For each word, the index of its text within the block."""
        return np.repeat(np.arange(len(self.word_offsets) - 1), self.counts)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        if size > 4 * BLOCK_BYTES:  # a single very long text: not worth keeping
            return up, down
        _tables["up"], _tables["down"] = up, down
    return _tables["up"], _tables["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def word_blocks(
    texts: pa.Array | pa.ChunkedArray, between: np.ndarray = WHITE_SPACE, block_bytes: int = BLOCK_BYTES
) -> Iterator[Words]:
    """Split a string column into blocks of texts with the spans of the words ``between`` sets apart."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    base = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(chunk):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(chunk))
            span = data[offsets[first] : offsets[last]]
            yield _split(span, between, offsets[first : last + 1] - offsets[first], slice(base + first, base + last))
            first = last
        base += len(chunk)


def _split(data: np.ndarray, between: np.ndarray, text_offsets: np.ndarray, rows: slice) -> Words:
    inside = np.empty(len(data) + 1, dtype=bool)
    inside[:-1] = ~between[data]
    inside[-1] = False
    begins, stops = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops &= ~inside[1:]
    edges = text_offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(rows, data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets))


def span_hashes(words: Words, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; with ``fold_case``, A-Z count as a-z."""
    codes = _BYTE_CODES[FOLD_CASE] if fold_case else _BYTE_CODES
    up, down = _power_tables(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(codes[words.data] * up[: len(words.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(words, words.starts, words.ends, fold_case)


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` successive word hashes, over text borders too."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)


def within_text(words: Words, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie in a single text, by their first word."""
    n = len(words.starts) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    owner = words.owner()
    return owner[:n] == owner[length - 1 :]
