"""Words of many texts at once, as byte spans and 64-bit hashes in NumPy arrays.

Operators that need Python run over Arrow batches. These helpers find the words of
a whole batch without a Python loop over words: the bytes of all texts lie in one
array, a table says which bytes belong to words, and a rolling polynomial gives
each word its hash. Hashes depend on the bytes alone, so they agree between
executors and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of a Python worker (a longer text is handled alone).
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])
_LETTER_OR_DIGIT = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
#: Which bytes belong to words: all but ASCII white space; letters and digits; letters. Bytes of non-ASCII
#: characters count as letters.
NOT_SPACE, ALPHANUMERIC, LETTERS = ~_WHITE, _LETTER_OR_DIGIT, _LETTER
#: Each byte with A-Z in lower case.
LOWER_A_TO_Z = np.arange(256, dtype=np.uint8)
LOWER_A_TO_Z[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for factor in (_BASE, inverse):
        p = np.full(n + 1, factor, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """``text`` holds the bytes of all texts; word i is ``text[start[i]:end[i]]``; text k has the words
    ``first[k]:first[k + 1]`` and the bytes ``offset[k]:offset[k + 1]``."""

    text: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def span_hash(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function that hashes the bytes from each of the given starts to its end."""
        n = len(self.text)
        power, inverse = _powers(max(SLICE_BYTES, 1 << (n - 1).bit_length() if n else 0))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.text] * power[:n], out=total[1:])
        return lambda start, end: mix((total[end] - total[start]) * inverse[start])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        return self.span_hash()(self.start, self.end)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sums of per-word values (rows) over each text."""
        running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
        return running[self.first[1:]] - running[self.first[:-1]]

    def string(self, i: int) -> str:
        return self.text[self.start[i]:self.end[i]].tobytes().decode("utf-8", "replace")


def find_words(texts: pa.Array, member: np.ndarray = NOT_SPACE) -> Words:
    """The maximal runs of ``member`` bytes within each text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offset = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offset[0]:offset[-1]] if data is not None else np.zeros(0, np.uint8)
    offset = offset - offset[0]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = member[raw]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = offset[1:-1]
    cut = cut[(cut > 0) & (cut < len(raw))]
    begins[cut] = inside[1:-1][cut]
    ends[cut - 1] = inside[1:-1][cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(raw, offset, start, end, np.searchsorted(start, offset))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and for each text its first run (with the end)."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    run = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        run = mix(run * _BASE + hashes[k: len(hashes) - size + 1 + k])
    count = np.maximum(np.diff(first) - size + 1, 0)
    starts = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], count)
    return run[at], starts


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def list_array(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose row k holds ``values[starts[k]:starts[k + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, kind))
