"""Words of many texts at once, as numpy arrays read straight from Arrow string columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 18

# The ASCII white space between words: space, tab, line feed, vertical tab, form feed, return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits; bytes of other scripts belong to words.
_MARKS = np.ones(256, bool)
_MARKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_FOLD = np.arange(256)
_FOLD[0x41:0x5B] += 32

# One random odd number per byte value; upper-case ASCII letters share that of the lower-case one.
_CODES = (np.random.default_rng(20231).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2)
          + np.uint64(1))[_FOLD]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BATCH_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * BATCH_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """Some texts as UTF-8: `data`, and where each begins (`offsets`, one more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rows: slice):
        self.data, self.offsets, self.rows = data, offsets, rows

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words:
    """The words of `Texts`: `start` and `end` in its data, `hash`, and `first` word of each text."""

    def __init__(self, start, end, hashes, first):
        self.start, self.end, self.hash, self.first = start, end, hashes, first

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(column: pa.Array | pa.ChunkedArray, batch_bytes: int = BATCH_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of about `batch_bytes`; a longer text is a run of its own.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, data = column.buffers()
    places = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(places, places[at] + batch_bytes, "right")) - 1)
        to = min(to, len(column))
        yield Texts(data[places[at]:places[to]], places[at:to + 1] - places[at], slice(at, to))
        at = to


def words(texts: Texts, letters_only: bool = False) -> Words:
    """Split texts at ASCII white space, or with `letters_only` at anything but letters and digits.

    Hashes are of 64 bits and ignore the case of A-Z.
    """
    inside = ~(_MARKS if letters_only else _SPACE)[texts.data]
    n = len(inside)
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[texts.data] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power(_INVERSE, n + 1)[start]
                 + (end - start).astype(np.uint64))
    return Words(start, end, hashes, np.searchsorted(start, texts.offsets))


def chains(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` neighbours, whichever text they are in."""
    n = len(hashes) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of `length` words, sorted, and where those of each text begin.

    A text of fewer words has its whole sequence as its only run; a text without words has none.
    """
    runs, parts = chains(found.hash, length), []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= length:
            run = np.sort(runs[a:b - length + 1])
            keep = np.ones(len(run), bool)
            np.not_equal(run[1:], run[:-1], out=keep[1:])
            parts.append(run[keep])
        else:
            parts.append(chains(found.hash[a:b], b - a) if b > a else found.hash[:0])
    first = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), first


def sparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; memory of those done with goes back to the machine, where idle workers would keep it."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def per_text(column: str, schema: pa.Schema, make: Callable[[Texts, pa.RecordBatch], dict]):
    """A function for `mapInArrow` that calls `make` on each run of texts and the rows they are from.

    `make` returns the result's columns, which may have any number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            for texts in slices(batch.column(column)):
                rows = batch.slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                out = make(texts, rows)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x, f.type)
                     for f, x in ((f, out[f.name]) for f in schema)], schema=schema)

    return run


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column: the values of each row lie between one entry of `first` and the next."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))
