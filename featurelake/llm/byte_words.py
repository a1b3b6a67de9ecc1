"""Words, lines and hashes of many texts at once, as NumPy arrays over UTF-8 bytes.

The operators run inside ``mapInArrow``. Each Arrow batch is cut into blocks of a
megabyte or so of text, so that a task's memory does not follow the batch size;
only a single text longer than a block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 3 << 18
TABLE_BLOCK_BYTES = 3 << 19  # for operators that look words up in a WordTable, which costs the same for any block

BATCH_BYTES = 12 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE = b" \t\n\v\f\r"
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(WHITESPACE)] = False


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps the rest."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = lower_ascii()


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless it has a limit of its own.

    A task holds each batch several times, in the JVM and in Python, and Spark's default is 64 MB.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, offsets)``: row ``i`` holds bytes ``offsets[i]:offsets[i+1]``. Null texts are empty."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
            data, offsets = binary_parts(texts.slice(first, last - first))
            yield batch.slice(first, last - first), data, offsets
            first = last


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_binary array without nulls, and its offsets from 0."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    data = np.frombuffer(data, np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0]))
    return data, offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A large_binary array over the given bytes."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def segment_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment ``offsets[i]:offsets[i+1]``: bytes times a random factor of their place, summed."""
    lengths = np.diff(offsets)
    result = lengths.astype(np.uint64)
    filled = lengths > 0
    if filled.any():
        places = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        factors = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        values = factors[places]
        values *= data.astype(np.uint64) + np.uint64(1)
        result[filled] += np.add.reduceat(values, offsets[:-1][filled])
    return mix(result)


@dataclass
class Words:
    """The words of a block: their bytes without gaps, where each begins in the block, and each text's first word."""

    data: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def array(self) -> pa.Array:
        return binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        return segment_hashes(self.data, self.offsets)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Cut each text into maximal runs of the bytes marked in ``word_bytes``."""
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    places = np.flatnonzero(begins)
    kept = np.cumsum(inside, dtype=np.int32)  # a text has less than 2 GB
    starts = kept[places].astype(np.int64) - 1
    total = int(kept[-1]) if len(kept) else 0
    return Words(data[inside], np.append(starts, total), places, np.searchsorted(places, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; the last ``size - 1`` places have none."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    result = np.full(count, size, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            result = result * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count]
    return mix(result)


class WordTable:
    """Remembers what was worked out for each distinct word, across the blocks and tasks of one Python worker.

    ``compute`` turns a list of new words (bytes) into one array of numbers per word.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], dtype=np.int32, limit: int = 600_000):
        self.compute, self.dtype, self.limit = compute, dtype, limit
        self.clear()

    def clear(self) -> None:
        self.keys = pa.array([], pa.large_binary())
        self.values = np.zeros(0, self.dtype)
        self.ends = np.zeros(1, np.int64)

    def lookup(self, words: pa.Array) -> np.ndarray:
        """The number of each word in this table; new words are added first."""
        coded = words.dictionary_encode()
        if len(self.keys) > self.limit:
            self.clear()
        found = pc.index_in(coded.dictionary, value_set=self.keys)
        fresh = coded.dictionary.filter(pc.is_null(found))
        if len(fresh):
            values = self.compute(fresh.to_pylist())
            sizes = np.fromiter(map(len, values), np.int64, len(values))
            flat = np.concatenate([np.asarray(v, self.dtype) for v in values]) if sizes.any() else self.values[:0]
            self.values = np.concatenate([self.values, flat])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            numbers = np.full(len(found), 0, np.int64)
            known = found.is_valid().to_numpy(zero_copy_only=False)
            numbers[known] = found.drop_null().to_numpy()
            numbers[~known] = len(self.keys) + np.arange(len(fresh))
            self.keys = pa.concat_arrays([self.keys, fresh])
        else:
            numbers = found.to_numpy(zero_copy_only=False).astype(np.int64)
        return numbers[coded.indices.to_numpy(zero_copy_only=False)] if len(coded) else np.zeros(0, np.int64)

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the numbered words, one after the other, and how many each has."""
        starts = self.ends[numbers]
        sizes = self.ends[numbers + 1] - starts
        places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        return self.values[places], sizes


def sums_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i+1]]`` for each row."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return totals[first[1:]] - totals[first[:-1]]
