"""A fixed-size filter for reading only some documents' texts, without a join that moves texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def slot_of(column: Column) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def membership(ids: DataFrame) -> np.ndarray:
    """A bit table of fixed size with the slots of all ids set."""
    slot = slot_of(F.col("id")) + 1  # the bitmap functions count from 1
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def listed_texts(texts: DataFrame, ids: DataFrame) -> tuple[DataFrame, Callable]:
    """Texts with their slots, and a function that drops from Arrow batches the rows of ids that are surely not listed."""
    bits = texts.sparkSession.sparkContext.broadcast(membership(ids))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array((bits.value[slots // 8] >> (slots % 8) & 1).astype(bool)))

    return texts.select("id", "text", slot_of(F.col("id")).alias("slot")), drop
