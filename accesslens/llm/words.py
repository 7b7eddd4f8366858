"""Words, word windows and their 64-bit hashes, computed on Arrow text buffers.

A word is a run of bytes other than space and ``\\t`` to ``\\r``. Texts are
handled in chunks of about half a megabyte, so memory does not depend on the batch
size; a single longer text forms a chunk of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 512 << 10

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_CODES = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; kept, and grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(n + n // 4 + 1024, base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for every span, from one running sum."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(_MULTIPLIER, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(codes) + 1)[starts])


@dataclass
class Words:
    """The words of some texts. ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        last = np.repeat(self.first[1:], self.counts)
        begin = np.flatnonzero(np.arange(len(self.hashes)) + size <= last)
        if not len(begin):
            return begin, np.empty(0, dtype=np.uint64)
        return begin, _span_hashes(self.hashes, begin, begin + size)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each (plus the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(
    texts: pa.Array, lower: bool = False, also_split: Callable[[np.ndarray], np.ndarray] | None = None, between: np.ndarray = _IS_SPACE
) -> Words:
    """Find and hash the words of ``texts``; NULL counts as empty.

    ``lower`` folds A-Z first. ``also_split`` may flag further word starts,
    given the bytes (see the tokenizer in ``packing``). ``between`` tells for
    each byte value whether it separates words instead of belonging to one.
    """
    data, offsets = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    if not n:
        none = np.empty(0, dtype=np.int64)
        return Words(data, none, none, np.zeros(len(offsets), dtype=np.int64), np.empty(0, dtype=np.uint64))
    word = ~between[data]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = word[edges]
    if also_split is not None:
        opens |= also_split(data)
    closes = word.copy()
    closes[:-1] &= ~word[1:] | opens[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _span_hashes(_CODES[data], starts, ends))


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``CHUNK_BYTES`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop
