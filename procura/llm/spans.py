"""Vectorized helpers on Arrow text columns: byte buffers, words, sequence hashes.

A whole column is handled as one UTF-8 byte buffer with document offsets, so
the per-word work runs in numpy instead of a Python loop.
"""

from __future__ import annotations

import ctypes
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words are runs of other bytes than space, tab, newline, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Elements hashed at once; bounds the memory of the prefix sums.
BLOCK = 1 << 20


def _odd_powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64."""
    steps = np.full(count, base & (2**64 - 1), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_powers = {"up": _odd_powers(BASE, BLOCK), "down": _odd_powers(INVERSE, BLOCK)}

#: A fixed pseudo-random 64-bit code for each byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, size=256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def release() -> None:
    """Give freed memory back to the system. Spark keeps its Python workers, and idle ones would hold it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def releasing(run):
    """``run``, a function for ``mapInArrow``, with a release of memory at its end."""
    @wraps(run)
    def wrapped(batches):
        yield from run(batches)
        release()

    return wrapped


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one byte array and its n + 1 offsets; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def text_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The string column with these bytes and n + 1 offsets."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def packed_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column: the raw bytes of ``values``, cut at n + 1 offsets."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets * values.itemsize, dtype=np.int64)),
        pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def packed_values(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """What ``packed_column`` packed; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, kind), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    values = whole[at[0]:at[-1]].view(kind)
    return values, (at - at[0]) // values.itemsize


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 offsets of documents in words."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate([inside[1:], [False]])
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash modulo 2**64 of each range of ``codes``.

    Ranges ascend by start. Equal sequences get equal hashes wherever they
    are. With ``table``, codes are looked up in it, block by block.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, low + BLOCK // 2)))
        high = int(ends[i:j].max())
        size = high - low
        if size + 1 > len(_powers["up"]):
            _powers["up"], _powers["down"] = _odd_powers(BASE, 2 * size), _odd_powers(INVERSE, 2 * size)
        part = codes[low:high] if table is None else table[codes[low:high]]
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(part * _powers["up"][:size], out=sums[1:])
        first, last = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[last] - sums[first]) * _powers["down"][first]
        i = j
    return mix(out)


def gather(pool: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` that start at ``begins`` and have these sizes, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.arange(total) + np.repeat(begins - (ends - sizes), sizes)]


def slices(batches, column: str, most: int = 4 << 20):
    """Record batches cut into pieces of at most ``most`` bytes in ``column``, or of one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        low = 0
        while low < len(sizes):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] - sizes[low] + most, side="right")))
            yield batch.slice(low, high - low)
            low = high
