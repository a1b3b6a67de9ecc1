"""Removal of every byte that lies in a long passage which also begins elsewhere in the corpus.

Suffixes are sorted, but not all of them: each window of ``length`` bytes picks the anchor
in its first part whose next bytes hash lowest, so equal windows pick equal places, and
neighbouring windows mostly share one. Only suffixes that begin at anchors whose following
bytes occur again are exchanged.

Tasks sort their suffixes and send them as front-coded runs: the length of the prefix shared
with the suffix before, and the rest. The runs of a bucket are merged by a loser tree that
keeps the common prefix of each contender with the last winner and never compares those
bytes again. The merged order's common prefixes give, for every distance between a window's
start and its anchor, the suffixes that agree to the window's end; of these, the ones that
also agree before the anchor are repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.byte_words import mix, text_blocks, use_small_batches
from featurelake.session import store

PASSAGE_BYTES = 200
GRAM_BYTES = 16
RUN_SUFFIXES = 60_000
BUCKET_SUFFIXES = 40_000
MAX_FILTER_BITS = 1 << 30
_BITMAP_BITS = 32768


def _span(length: int) -> int:
    """From how many places at a window's beginning its anchor is picked."""
    return length * 3 // 5


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, 0, (1,)).copy()


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a block: row, place, nearest and farthest window start before it, and a hash of what surely follows."""
    count = len(data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    eight = _eight_bytes(data)
    with np.errstate(over="ignore"):
        grams = eight.copy()
        grams[:-8] += mix(eight[8:])
        ranks = mix(grams) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(data), dtype=np.uint64)
        width, span = 1, _span(length)
        while 2 * width <= span:
            ranks[:-width] = np.minimum(ranks[:-width], ranks[width:])
            width *= 2
        lowest = np.minimum(ranks[:count], ranks[span - width : span - width + count])
        places = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts = np.flatnonzero(rows[:count] == rows[length - 1 :])
        places = places[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (places[1:] != places[:-1]) | (rows[starts[1:]] != rows[starts[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1 if len(first) else first
        at = places[first]
        sure = length - span + 1
        keys = np.zeros(len(at), np.uint64)
        for step in [*range(0, sure - 8, 8), sure - 8]:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + eight[at + step])
    return rows[starts[first]], at, at - starts[last], at - starts[first], keys


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share at least ``known`` bytes."""
    size = min(len(a), len(b))
    if a[known:size] == b[known:size]:
        return size
    differ = int.from_bytes(a[known:size], "little") ^ int.from_bytes(b[known:size], "little")
    return known + ((differ & -differ).bit_length() - 1) // 8


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of suffixes (strings, and common prefixes with the one before).

    Returns (run, place in it) in sorted order and each suffix's common prefix with the one before it.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    at = [0] * size
    heads: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs whose ``shared`` count from the same string."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        same = common_prefix(x, y, shared[a])
        if (x[same:], a) > (y[same:], b):
            a, b = b, a
        shared[b] = same
        return a, b

    winners = list(range(size))
    level = size
    while level > 1:
        level //= 2
        for node in range(level):
            winners[node], losers[level + node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[0]
    order, prefixes = [], []
    while heads[best] is not None:
        order.append((best, at[best]))
        prefixes.append(shared[best])
        at[best] += 1
        strings, within = runs[best]
        if at[best] < len(strings):
            heads[best], shared[best] = strings[at[best]], within[at[best]]
        else:
            heads[best] = None
        node = (size + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, prefixes


def _front_coded(entries: list[tuple]) -> dict:
    """A sorted run as columns: shared prefix lengths, rest lengths and one compressed string of the rests and left parts."""
    shared, rests, before = [], [], b""
    for suffix, *_ in entries:
        same = common_prefix(before, suffix, 0)
        shared.append(same)
        rests.append(suffix[same:])
        before = suffix
    numbers = np.array([shared, [len(r) for r in rests], [e[2] for e in entries], [len(e[1]) for e in entries]], "<u2")
    text = b"".join(rests) + b"".join(e[1] for e in entries)
    return {
        "numbers": numbers.tobytes(), "text_bytes": len(text), "text": pa.compress(text, "zstd", asbytes=True),
        "ids": [e[3] for e in entries], "places": [e[4] for e in entries],
    }


def _decoded(numbers: bytes, text_bytes: int, text: bytes) -> tuple[list[bytes], list[int], np.ndarray, list[bytes]]:
    """Suffixes, common prefixes, nearest distances and left parts of a run."""
    shared, sizes, nearest, lefts = np.frombuffer(numbers, "<u2").reshape(4, -1).astype(np.int64)
    raw = pa.decompress(text, text_bytes, "zstd", asbytes=True) if text_bytes else b""
    suffixes, before, start = [], b"", 0
    for same, size in zip(shared.tolist(), sizes.tolist()):
        before = before[:same] + raw[start : start + size]
        suffixes.append(before)
        start += size
    parts = []
    for size in lefts.tolist():
        parts.append(raw[start : start + size])
        start += size
    return suffixes, shared.tolist(), nearest, parts


def _repeated_windows(prefixes: np.ndarray, nearest: np.ndarray, lefts: list[bytes], length: int) -> np.ndarray:
    """For sorted suffixes: which distances from window start to anchor (columns) belong to repeated windows."""
    farthest = np.fromiter(map(len, lefts), np.int64, len(lefts))
    width = int(farthest.max()) + 1
    left = np.frombuffer(b"".join(x.rjust(width, b"\0") for x in lefts), np.uint8).reshape(-1, width)
    found = np.zeros((len(lefts), width), bool)
    hashes = np.zeros(len(lefts), np.uint64)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    with np.errstate(over="ignore"):
        for distance in range(width):
            if distance:
                hashes += (left[:, width - distance].astype(np.uint64) + np.uint64(1)) * factors[distance]
            some = np.flatnonzero((nearest <= distance) & (distance <= farthest))
            agree = np.cumsum(prefixes < length - distance).astype(np.uint64)[some]
            keys = mix(mix(hashes[some]) + agree)
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            found[some[order[1:][same]], distance] = found[some[order[:-1][same]], distance] = True
    return found


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``begin`` and ``end`` of repeated passages; spans of one document may overlap."""
    id_kind = dict(texts.dtypes)["id"]

    def find_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(_anchors(data, offsets, length)[4].astype(np.int64))], ["key"])

    keys = texts.select("text").mapInArrow(find_keys, "key long").groupBy("key").count().where("count > 1")
    keys = store(keys, "repeated-anchors")
    total = keys.agg(F.count(F.lit(1)).alias("keys"), F.sum("count").alias("suffixes")).first()
    slots = min(max(_BITMAP_BITS, 1 << (16 * total["keys"]).bit_length()), MAX_FILTER_BITS)
    slot = F.pmod(F.col("key"), F.lit(slots)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    table = np.zeros(slots // 8, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    sent = texts.sparkSession.sparkContext.broadcast(table)
    buckets = 1 + (total["suffixes"] or 0) // BUCKET_SUFFIXES

    def sorted_runs(held: list[tuple]) -> pa.RecordBatch:
        """A run of different suffixes for each bucket; copies' spans have a bucket below zero, one for each task."""
        held.sort(key=lambda e: e[:3])
        equal = [False, *(a[:3] == b[:3] for a, b in zip(held, held[1:])), False]
        copies = [e for e, before, after in zip(held, equal, equal[1:]) if before or after]
        held = [e for e, before in zip(held, equal) if not before]
        bounds = [0, *(i for i in range(1, len(held)) if held[i][0] != held[i - 1][0]), len(held)]
        runs = [{"bucket": held[a][0], **_front_coded([e[1:] for e in held[a:b]])} for a, b in zip(bounds, bounds[1:]) if a < b]
        if copies:
            runs.append({
                "bucket": -1 - TaskContext.get().partitionId(), "text_bytes": 0, "text": b"",
                "numbers": np.array([len(left) + len(suffix) for _, suffix, left, *_ in copies], "<u2").tobytes(),
                "ids": [e[4] for e in copies], "places": [e[5] - len(e[2]) for e in copies],
            })
        return pa.RecordBatch.from_pylist(runs, run_schema)

    def find_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for block, data, offsets in text_blocks(batches, "text"):
            rows, places, nearest, farthest, keys = _anchors(data, offsets, length)
            slots_of = (keys & np.uint64(slots - 1)).astype(np.int64)
            kept = np.flatnonzero(sent.value[slots_of // 8] >> (slots_of % 8) & 1)
            raw, ids = data.tobytes(), block.column("id").to_pylist()
            columns = (rows, places, nearest, farthest, mix(keys) % np.uint64(buckets), places - offsets[rows])
            for row, at, near, far, bucket, place in zip(*(c[kept].tolist() for c in columns)):
                held.append((bucket, raw[at : at + length - near], raw[at - far : at], near, ids[row], place))
                if len(held) >= RUN_SUFFIXES:
                    yield sorted_runs(held)
                    held = []
        if held:
            yield sorted_runs(held)

    arrow_id = texts.sparkSession.createDataFrame([], texts.select("id").schema).toArrow().schema.field("id").type
    run_schema = pa.schema([
        ("bucket", pa.int64()), ("numbers", pa.binary()), ("text_bytes", pa.int64()), ("text", pa.binary()),
        ("ids", pa.list_(arrow_id)), ("places", pa.list_(pa.int64())),
    ])
    runs = texts.mapInArrow(find_suffixes, f"bucket long, numbers binary, text_bytes long, text binary, ids array<{id_kind}>, places array<long>")

    def merge(table: pa.Table) -> pa.Table:
        ids = pa.concat_arrays([c.flatten() for c in table["ids"].chunks])
        places = np.concatenate([c.flatten().to_numpy() for c in table["places"].chunks])
        if table["bucket"][0].as_py() < 0:
            sizes = np.frombuffer(b"".join(table["numbers"].to_pylist()), "<u2")
            return pa.table({"id": ids, "begin": places, "end": places + sizes})
        coded = [_decoded(r["numbers"], r["text_bytes"], r["text"]) for r in table.select(["numbers", "text_bytes", "text"]).to_pylist()]
        order, prefixes = merge_runs([(suffixes, shared) for suffixes, shared, _, _ in coded])
        nearest = np.array([coded[r][2][i] for r, i in order])
        found = _repeated_windows(np.array(prefixes), nearest, [coded[r][3][i] for r, i in order], length)
        edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        which, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1] - 1
        firsts = np.concatenate([[0], np.cumsum([len(c[2]) for c in coded])])
        flat = np.array([firsts[r] + i for r, i in order])[which]
        places = places[flat]
        return pa.table({"id": ids.take(pa.array(flat)), "begin": places - high, "end": places - low + length})

    return runs.groupBy("bucket").applyInArrow(merge, f"id {id_kind}, begin long, end long")


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = PASSAGE_BYTES, as_text: bool = False
) -> DataFrame:
    """Per document: id, ``n_bytes``, the removed ``spans`` (begin and end, in bytes) and ``kept``, the bytes that stay.

    With ``as_text``, ``kept`` is text, and characters that a cut left incomplete are dropped.

    A byte goes if any string of ``length`` bytes over it also begins anywhere else, in the same document or
    another; overlapping repeats count, and passages never cross documents. Null texts are empty. Ids must
    be unique: rows that repeat an id lose each other's spans too. Rows without an id are kept whole, but
    count as places where a passage occurs.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    span = F.struct("begin", "end")
    spans = _repeated_spans(texts, length).groupBy("id").agg(F.sort_array(F.collect_list(span)).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches, "text"):
            out = []
            for row, found in enumerate(block.column("spans").to_pylist()):
                text, merged = data[offsets[row] : offsets[row + 1]].tobytes(), []
                for s in found or []:
                    if merged and s["begin"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(dict(s))
                edges = [0, *(x for s in merged for x in (s["begin"], s["end"])), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append({"n_bytes": len(text), "spans": merged, "kept": kept.decode("utf-8", "ignore") if as_text else kept})
            rows = pa.Table.from_pylist(out, cut_schema).combine_chunks()
            yield pa.RecordBatch.from_arrays([block.column("id"), *(c.chunk(0) for c in rows.columns)], ["id", *cut_schema.names])

    cut_schema = pa.schema([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), ("kept", pa.string() if as_text else pa.binary())])
    joined = texts.join(spans, "id", "left")
    kind = dict(texts.dtypes)["id"]
    schema = f"id {kind}, n_bytes long, spans array<struct<begin: long, end: long>>, kept {'string' if as_text else 'binary'}"
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages of 200 bytes leaves of every document."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
