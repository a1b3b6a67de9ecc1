"""Benchmark passages in training documents, found by Wu-Manber multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark items. A shift
table over blocks of two words tells how far the search may jump when a block ends no
pattern; where it may end one, the block's bucket lists the patterns with that ending,
and a direct comparison of all ten words confirms them. The search runs over many
stretches of text at once, as NumPy arrays, inside the tasks that read the documents:
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.byte_words import LOWER, Words, split_words, sums_by_row, text_blocks, use_small_batches

WINDOW_WORDS = 10
BLOCK_ITEM_BYTES = 16 << 20
_STRETCH = 256
_TABLE_BITS = 20

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(LOWER[data], offsets, WORD_BYTES)


def _block_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first.astype(np.int64) * 0x9E3779B1 + second) & 0x7FFFFFFF) >> (31 - _TABLE_BITS)


@dataclass
class Patterns:
    """Patterns of one length: their word numbers, sorted by the key of their last block, with shift table and buckets."""

    words: np.ndarray
    items: list[np.ndarray]

    def __post_init__(self):
        size = self.words.shape[1]
        self.block = min(2, size)
        self.shift = np.full(1 << _TABLE_BITS, size - self.block + 1, np.uint8)
        for end in range(self.block - 1, size):
            np.minimum.at(self.shift, self._keys(self.words, end), size - 1 - end)
        keys = self._keys(self.words, size - 1)
        order = np.argsort(keys, kind="stable")
        self.words, self.items = self.words[order], [self.items[i] for i in order]
        self.bucket = np.searchsorted(keys[order], np.arange((1 << _TABLE_BITS) + 1))

    def _keys(self, words: np.ndarray, end: int) -> np.ndarray:
        last = words[:, end]
        return _block_keys(words[:, end - 1] if self.block == 2 else np.zeros_like(last), last)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where patterns begin in ``text`` (word numbers), and which pattern."""
        size = self.words.shape[1]
        at = np.arange(size - 1, len(text), _STRETCH)
        stop = np.minimum(at + _STRETCH, len(text))
        ends = []
        while len(at):
            keys = _block_keys(text[at - 1] if self.block == 2 else np.zeros_like(text[at]), text[at])
            shift = self.shift[keys]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        keys = _block_keys(text[ends - 1] if self.block == 2 else np.zeros_like(text[ends]), text[ends])
        low, high = self.bucket[keys], self.bucket[keys + 1]
        places, found = [], []
        while len(ends):
            some = low < high
            ends, low, high = ends[some], low[some], high[some]
            same = np.ones(len(ends), bool)
            for k in range(size):
                same[same] = text[ends[same] - size + 1 + k] == self.words[low[same], k]
            places.append(ends[same] - size + 1)
            found.append(low[same])
            low = low + 1
        return np.concatenate(places or [ends]), np.concatenate(found or [ends])


def build_patterns(texts: pa.Array, window: int) -> tuple[pa.Array, list[Patterns]]:
    """The vocabulary of the items and their windows by length; an item shorter than a window is one pattern."""
    _, data, offsets = next(text_blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 62))
    words = _words(data, offsets)
    coded = words.array().dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32) + 1
    by_size: dict[int, dict[tuple, set[int]]] = {}
    for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        size = min(window, b - a)
        for start in range(a, b - size + 1 if size else a):
            by_size.setdefault(size, {}).setdefault(tuple(numbers[start : start + size]), set()).add(item)
    patterns = [
        Patterns(np.array(list(found), np.int32).reshape(-1, size), [np.array(sorted(x)) for x in found.values()])
        for size, found in sorted(by_size.items())
    ]
    return coded.dictionary, patterns


def _marked(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, patterns: list[Patterns], item_ids: list[str]):
    """Add to each document the places of hit words and the ids of the items found."""
    for block, data, offsets in text_blocks(batches, "text"):
        words = _words(data, offsets)
        known = pc.fill_null(pc.index_in(words.array(), value_set=vocabulary), -1).to_numpy(zero_copy_only=False) + 1
        rows = words.rows
        gaps = np.arange(len(known)) + rows
        text = np.zeros(len(known) + len(block) + 1, np.int32)  # a word of no pattern stands between texts
        text[gaps] = known
        change = np.zeros(len(text) + 1, np.int64)
        pairs = set()
        for group in patterns:
            places, found = group.search(text)
            np.add.at(change, places, 1)
            np.add.at(change, places + group.words.shape[1], -1)
            owners = rows[np.searchsorted(gaps, places)]
            seen = np.unique(np.stack([owners, found], 1), axis=0) if len(found) else np.zeros((0, 2), int)
            pairs.update((int(row), item_ids[i]) for row, p in seen for i in group.items[p])
        hit = np.flatnonzero(np.cumsum(change)[:-1][gaps] > 0)
        per_row = np.searchsorted(hit, words.first)
        within = hit - words.first[rows[hit]]
        items: list[list[str]] = [[] for _ in range(len(block))]
        for row, item in pairs:
            items[row].append(item)
        old = block.column("hit_words").to_pylist(), block.column("items").to_pylist()
        hits = [np.union1d(a, within[x:y]).astype(np.int64) for a, x, y in zip(old[0], per_row[:-1], per_row[1:])]
        items = [sorted({*a, *b}) for a, b in zip(old[1], items)]
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), block.column("text"), pa.array(words.counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            ["id", "text", "n_words", "hit_words", "items"],
        )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Every document with its text, number of words, places of words inside benchmark windows, and the items found.

    Words are runs of letters, digits and non-ASCII characters, compared without ASCII case. Null and
    wordless texts contain nothing and null or wordless items occur nowhere; items with equal texts are all found.
    The benchmark is taken in blocks of bounded size, each sent to all tasks; every document is searched
    for every block in turn.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).where(
        F.col("item").isNotNull() & F.col("text").isNotNull()
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_ITEM_BYTES
    use_small_batches(documents.sparkSession)
    marked = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hit_words"), F.array().cast("array<string>").alias("items"),
    )
    kind = marked.schema["id"].dataType.simpleString()
    schema = f"id {kind}, text string, n_words long, hit_words array<long>, items array<string>"
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).toArrow()
        sent = documents.sparkSession.sparkContext.broadcast((part["item"].to_pylist(), part["text"].combine_chunks()))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, texts = sent.value
            vocabulary, patterns = build_patterns(texts, window) if len(ids) else (pa.array([], pa.large_binary()), [])
            yield from _marked(batches, vocabulary, patterns, ids)

        marked = marked.mapInArrow(search, schema)
    return marked.withColumnRenamed("id", id_column)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the benchmark items it contains."""
    found = find_benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )
