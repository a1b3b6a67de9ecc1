"""Fixed-size training batches without padding or mixed documents, by binary decomposition.

A tokenized document of length L is cut into one piece per set bit of L, longest
first, after as many full-size pieces as fit. Every piece is a sequence of its own:
its length is a power of two, so pieces of one length stack into dense batches, no
token is padding and no sequence attends across documents. ``bucket`` (the length's
logarithm) is the column to partition or batch by.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.byte_words import LOWER, NOT_SPACE, TABLE_BLOCK_BYTES, WordTable, binary_array, split_words, text_blocks, use_small_batches

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

# Runs of these bytes are always one pre-token: a-z, and the two-byte letters from U+00E0 to U+00FF but for the division sign.
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = True

_WORKER: dict[str, tuple] = {}


def _tokenizer(path: str):
    """The tokenizer and its table of known words, loaded once in each Python worker."""
    if path not in _WORKER:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(words: list[bytes]) -> list:
            ids = []
            for start in range(0, len(words), 10_000):  # the tokenizer's results take far more memory than the ids
                texts = [w.decode() for w in words[start : start + 10_000]]
                ids += [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return ids

        _WORKER[path] = tokenizer, WordTable(encode)
    return _WORKER[path]


def _cut_marks(lowered: np.ndarray) -> np.ndarray:
    """Places where a pre-token surely ends: between a letter and ASCII punctuation other than an apostrophe."""
    letter = _LETTERS[lowered]
    accented = np.zeros(len(lowered), bool)
    accented[1:] = (lowered[:-1] == 0xC3) & (lowered[1:] >= 0xA0) & (lowered[1:] != 0xB7)
    mark = (lowered > 32) & (lowered < 127) & ~letter & (lowered != 39) & ~((lowered >= 48) & (lowered <= 57))
    cuts = np.zeros(len(lowered), bool)
    cuts[1:] = mark[1:] & (letter | accented)[:-1]
    return cuts


def token_ids(data: np.ndarray, offsets: np.ndarray, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, one after the other, and each text's number of ids.

    The tokenizer drops white space and lower-cases, so equal words have equal ids wherever they
    stand and each distinct word is encoded once. Texts that may hold a special token's
    string (``<|``) are encoded whole.
    """
    tokenizer, table = _tokenizer(tokenizer_path)
    lowered = LOWER[data]
    words = split_words(lowered, offsets)
    inside = np.zeros(len(data) + 1, np.int32)
    np.cumsum(NOT_SPACE[lowered], dtype=np.int32, out=inside[1:])
    cuts = np.flatnonzero(_cut_marks(lowered))
    starts = np.union1d(words.offsets[:-1], inside[cuts])
    numbers = table.lookup(binary_array(words.data, np.append(starts, len(words.data))))
    ids, sizes = table.gather(numbers)
    text_starts = np.searchsorted(starts, inside[offsets])
    ends = np.concatenate([[0], np.cumsum(sizes)])[text_starts]
    counts = np.diff(ends)

    opens = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    special = np.unique(np.searchsorted(offsets, opens, "right") - 1)
    if len(special):
        parts = np.split(ids, ends[1:-1])
        for row in special:
            text = data[offsets[row] : offsets[row + 1]].tobytes().decode()
            parts[row] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, ids.dtype)
            counts[row] = len(parts[row])
        ids = np.concatenate(parts)
    return ids, counts


def piece_lengths(length: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """``length`` as full pieces and then its set bits, longest first."""
    full, rest = divmod(length, longest)
    return [longest] * full + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece with its token ids; each piece is a sequence of a power-of-two length.

    Every document ends with ``end_id``, so a null or empty text gives one piece of one token.
    Ids may repeat or be null: each row is a document of its own. ``longest`` must be a power of two.
    Columns: the id, ``start``, ``length``, ``bucket``, ``token_ids``, ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    use_small_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches, "text", TABLE_BLOCK_BYTES):
            ids, counts = token_ids(data, offsets, tokenizer_path)
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            lengths = [piece_lengths(int(n) + 1, longest) for n in counts]
            pieces = np.fromiter(map(len, lengths), np.int64, len(lengths))
            flat = np.concatenate([np.array(x, np.int64) for x in lengths])
            bounds = np.concatenate([[0], np.cumsum(flat)])
            owner = np.repeat(np.arange(len(counts)), pieces)
            starts = bounds[:-1] - (ends - counts + np.arange(len(counts)))[owner]
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(owner)), pa.array(starts), pa.array(flat), tokens, pa.array((counts + 1)[owner])],
                ["id", "start", "length", "token_ids", "doc_tokens"],
            )

    packed = rows.mapInArrow(pack, f"id {kind}, start long, length long, token_ids array<int>, doc_tokens long")
    return packed.select(
        F.col("id").alias(id_column), "start", "length", F.log2("length").cast("int").alias("bucket"), "token_ids",
        "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def token_digests(packed: DataFrame, column: str = "token_ids") -> DataFrame:
    """Replace the token ids by ``ids_crc32``, the checksum of their little-endian 32-bit form."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(column)
            bounds = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [pa.array(sums, pa.int64()) if n == column else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, ["ids_crc32" if n == column else n for n in batch.schema.names])

    schema = ", ".join("ids_crc32 long" if n == column else f"`{n}` {kind}" for n, kind in packed.dtypes)
    return packed.mapInArrow(digest, schema)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences, with checksums in place of the token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_digests(pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path))
