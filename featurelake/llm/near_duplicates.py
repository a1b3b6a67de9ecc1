"""Exact Jaccard self-join of documents on word shingles, with vertical partitioning.

All shingles have one global order, rare ones first by a fixed-size frequency sketch of
the corpus. Two sets that overlap enough share a shingle among the first of each, so only
those are exchanged to find candidates. Shingles are dealt to fragments by hash; candidates'
overlaps are counted fragment by fragment and summed per pair.

Equal sets are one class from the start. Large groups of near copies are not compared
pair by pair: each class is first compared with the most typical member it shares a
shingle with, and after that only pairs that are still in different components are. So
no link that connects two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurelake.llm.byte_words import LOWER, mix, split_words, text_blocks, use_small_batches, window_hashes
from featurelake.llm.components import connected_components
from featurelake.llm.listed_ids import listed_texts
from featurelake.session import cut_lineage, store

SHINGLE_WORDS = 5
PERCENT = 75
FRAGMENTS = 8
_CELL_BITS = 20
_CELL_PARTS = 64
_FREQUENT = 1024  # a shingle is frequent if its cell counts so many more than the average one
_STEPS = 1000  # steps of the counts' logarithmic scale for each doubling


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block, and the text each belongs to. A text of fewer words is one shingle."""
    words = split_words(LOWER[data], offsets)
    rows, hashes = words.rows, words.hashes()
    whole = window_hashes(hashes, size)
    inside = rows[size - 1 :] == rows[: len(whole)]
    found, owners = [whole[inside]], [rows[: len(whole)][inside]]
    for length in range(1, size):
        short = np.flatnonzero(words.counts == length)
        if len(short):
            found.append(window_hashes(hashes, length)[words.first[short]])
            owners.append(short)
    return np.concatenate(found), np.concatenate(owners)


def on_scale(counts: np.ndarray) -> np.ndarray:
    """Counts of any size in 16 bits, on a logarithmic scale."""
    return np.minimum(np.log2(1 + np.asarray(counts, float)) * _STEPS, 65535).astype(np.uint64)


def shingle_frequencies(texts: DataFrame, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, int]:
    """How many shingles of all texts fall into each of 2**20 cells, on a logarithmic scale, and from where on they are frequent.

    The sketch's size never grows. As its cells fill up, only shingles that stand out from chance are frequent.
    """
    cells = 1 << _CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(cells, np.int64)
        for _, data, offsets in text_blocks(batches, "text"):
            hashes, _ = _shingles(data, offsets, size)
            totals += np.bincount((hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64), minlength=cells)
        # Bytes of equal weight side by side: most counts of a task are small, and runs of zeros take no room in the exchange.
        parts = np.minimum(totals, 2**31 - 1).astype("<u4").view(np.uint8).reshape(_CELL_PARTS, -1, 4).transpose(0, 2, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_CELL_PARTS)), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                weights = np.frombuffer(counts, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]
                sums[part] = sums.get(part, 0) + weights.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    kind = "part long, counts binary"
    parts = texts.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).toArrow()
    totals = np.zeros((_CELL_PARTS, cells // _CELL_PARTS), np.int64)
    for part, counts in zip(parts["part"].to_pylist(), parts["counts"].to_pylist()):
        totals[part] = np.frombuffer(counts, np.int64)
    average = totals.mean()
    return on_scale(totals.ravel()), int(on_scale(average + max(_FREQUENT, 8 * average**0.5)))


def _ordered_sets(data, offsets, size: int, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as numbers that sort in the global order, and where each text's begin."""
    hashes, rows = _shingles(data, offsets, size)
    tokens = frequencies[(hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)] << np.uint64(47) | hashes & np.uint64((1 << 47) - 1)
    order = np.lexsort((tokens, rows))
    tokens, rows = tokens[order], rows[order]
    fresh = np.ones(len(tokens), bool)
    fresh[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    tokens, rows = tokens[fresh], rows[fresh]
    return tokens, np.searchsorted(rows, np.arange(len(offsets)))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists of 32-bit forms of the shingles: enough to compare two documents' fragments."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((mix(values) >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def _describe(texts: DataFrame, size: int, sent) -> DataFrame:
    """Per document: set size and a 128-bit digest of the set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches, "text"):
            tokens, first = _ordered_sets(data, offsets, size, sent.value)
            sums = []
            for salt in (0x51ED270B, 0x2545F491):
                totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(salt)))])
                sums.append(pa.array((totals[first[1:]] - totals[first[:-1]]).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(np.diff(first)), *sums], ["id", "n", "low", "high"])

    return texts.select("id", "text").mapInArrow(describe, f"id {dict(texts.dtypes)['id']}, n long, low long, high long")


def _leading_shingles(texts: DataFrame, classes: DataFrame, size: int, percent: int, sent) -> DataFrame:
    """The first shingles of each class's document, of which a similar set must share one, with the set's size and their places in one number."""
    slotted, drop = listed_texts(texts, classes)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(drop(batches), "text"):
            tokens, first = _ordered_sets(data, offsets, size, sent.value)
            counts = np.diff(first)
            leading = np.where(counts > 0, counts - (counts * percent + 99) // 100 + 1, 0)
            rows = np.repeat(np.arange(len(block)), leading)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(leading) - leading, leading)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[first[rows] + places].astype(np.int64)), block.column("id").take(pa.array(rows)), pa.array(counts[rows] << 32 | places)],
                ["shingle", "id", "n_and_place"],
            )

    return slotted.mapInArrow(lead, f"shingle long, id {dict(texts.dtypes)['id']}, n_and_place long").where(F.col("id").isNotNull())


def _fragments(texts: DataFrame, wanted: DataFrame, size: int, sent) -> DataFrame:
    """The shingles of the wanted documents, and of few others, one row per document and fragment."""
    slotted, drop = listed_texts(texts, wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(drop(batches), "text"):
            tokens, first = _ordered_sets(data, offsets, size, sent.value)
            rows = np.repeat(np.arange(len(block)), np.diff(first))
            keys = rows * FRAGMENTS + (mix(tokens) % np.uint64(FRAGMENTS)).astype(np.int64)
            order = np.argsort(keys, kind="stable")
            used, starts = np.unique(keys[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(used // FRAGMENTS)), pa.array(used % FRAGMENTS), _lists(tokens[order], np.append(starts, len(tokens)))],
                ["id", "fragment", "shingles"],
            )

    return slotted.mapInArrow(cut, f"id {dict(texts.dtypes)['id']}, fragment long, shingles array<int>")


def _links(texts: DataFrame, pairs: DataFrame, size: int, percent: int, sent) -> DataFrame:
    """The pairs (``a``, ``n_a``, ``b``, ``n_b``) that are similar enough, by overlaps summed over the fragments."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    parts = store(_fragments(texts, wanted, size, sent), "shingle-fragments")
    ours = parts.select(F.col("id").alias("a"), "fragment", F.col("shingles").alias("ours"))
    theirs = parts.select(F.col("id").alias("b"), "fragment", F.col("shingles").alias("theirs"))
    common = (
        pairs.join(ours, "a").join(theirs, ["b", "fragment"])
        .groupBy("a", "n_a", "b", "n_b")
        .agg(F.sum(F.size(F.array_intersect("ours", "theirs"))).alias("common"))
    )
    return common.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _can_match(n_a: str, n_b: str, place_a: str, place_b: str, percent: int) -> Column:
    """Whether two sets whose first common shingle stands at these places can overlap enough."""
    rest = F.least(F.col(n_a) - F.col(place_a), F.col(n_b) - F.col(place_b))
    return (100 + percent) * rest >= percent * (F.col(n_a) + F.col(n_b))


def _may_reach(common: str, last_a: str, last_b: str, percent: int) -> Column:
    """Whether sets with so many common shingles up to their last common leading ones can overlap enough after them."""
    most = F.col(common) + F.least(F.col("n_a") - F.col(last_a), F.col("n_b") - F.col(last_b)) - 1
    return (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))


def _sizes_match(n_a: str, n_b: str, percent: int) -> Column:
    return 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)


def _shared_shingles(leading: DataFrame, frequent_from: int) -> DataFrame:
    """The leading shingles that several classes have, each with its hub: the class in which it stands earliest.

    Rare shingles are grouped by a window. The rows of frequent ones, known by the count that begins their
    number, are spread over all tasks; their hubs come from a grouped minimum and a join.
    """
    frequent = F.shiftright("shingle", 47) >= frequent_from
    # Exchanged before the window adds its columns.
    leading = leading.withColumn("apart", F.when(frequent, F.col("id"))).repartition("shingle", "apart")
    size, place = F.shiftright("n_and_place", 32), F.col("n_and_place").bitwiseAND(F.lit((1 << 32) - 1))
    leading = leading.select("shingle", "id", "apart", size.cast("int").alias("n"), place.cast("int").alias("place"))
    group = Window.partitionBy("shingle", "apart")
    hub = F.min(F.struct(F.col("place") / F.col("n"), F.col("id"), F.col("n"), F.col("place"))).over(group)
    several = F.col("last") != F.col("least")
    seen = (
        leading.withColumns({"hub": hub, "last": F.max("id").over(group), "least": F.min("id").over(group)})
        .where(frequent | several).select("shingle", "id", "n", "place", "hub")
    )
    seen = store(seen, "leading-shingles")
    spread = seen.where(frequent)
    hubs = spread.groupBy("shingle").agg(F.min("hub").alias("hub"), F.max("id").alias("last"), F.min("id").alias("least")).where(several)
    joined = spread.drop("hub").join(hubs.select("shingle", "hub"), "shingle")
    return seen.where(~frequent).unionByName(joined).select(
        "shingle", "id", "n", "place", F.col("hub.id").alias("hub"), F.col("hub.n").alias("n_hub"), F.col("hub.place").alias("place_hub")
    )


def _open_pairs(shared: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that may match and are in different components.

    Of two components that share a shingle one is not its hub's, so pairing the classes outside the hub's
    component with all others finds every pair, without pairing the hub's component with itself.
    """
    component = found.select(F.col("node").alias("id"), "component")
    placed = shared.select("shingle", "id", "n", "place").join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    hub = F.min(F.struct(F.col("place") / F.col("n"), F.col("id"), F.col("component")))["component"]
    split = placed.groupBy("shingle").agg(hub.alias("hub_component"), F.max("component").alias("last"), F.min("component").alias("least"))
    placed = cut_lineage(placed.join(split.where("last != least").select("shingle", "hub_component"), "shingle"))
    side = lambda rows, x: rows.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "place", "component")))
    left, right = side(placed.where("component != hub_component"), "a"), side(placed, "b")
    apart = (F.col("component_a") != F.col("component_b")) & _can_match("n_a", "n_b", "place_a", "place_b", percent) & _sizes_match("n_a", "n_b", percent)
    pairs = left.join(right, (left["shingle"] == right["shingle"]) & apart)
    part = lambda x: F.struct(F.col(f"id_{x}").alias("id"), F.col(f"n_{x}").alias("n"), F.col(f"place_{x}").alias("place"))
    turned = F.col("id_a") > F.col("id_b")
    ends = pairs.select(left["shingle"], F.when(turned, part("b")).otherwise(part("a")).alias("x"), F.when(turned, part("a")).otherwise(part("b")).alias("y")).distinct()
    return (
        ends.groupBy(F.col("x.id").alias("a"), F.col("x.n").alias("n_a"), F.col("y.id").alias("b"), F.col("y.n").alias("n_b"))
        .agg(F.count(F.lit(1)).alias("common"), F.max("x.place").alias("last_a"), F.max("y.place").alias("last_b"))
        .where(_may_reach("common", "last_a", "last_b", percent))
        .select("a", "n_a", "b", "n_b")
    )


def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """Per document: id, ``n_shingles``, ``n_equal`` (documents with the same set) and ``component_id``.

    Documents are linked when their sets of word shingles (compared without ASCII case) have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id reachable over links. A text of
    fewer words than a shingle is one shingle; texts without words, null ones too, are linked with nothing.
    Rows without an id are left alone, with a null component. Hashes stand for shingles: of 47 bits to find candidates,
    of 35 bits to compare two documents.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    context = documents.sparkSession.sparkContext
    frequencies, frequent_from = shingle_frequencies(texts, shingle_words)
    sent = context.broadcast(frequencies)
    described = cut_lineage(_describe(texts, shingle_words, sent))
    filled = described.where((F.col("n") > 0) & F.col("id").isNotNull())
    digest = ["n", "low", "high"]
    classes = filled.groupBy(*digest).agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("n_equal"))
    leading = _leading_shingles(texts, classes.select(F.col("class").alias("id")), shingle_words, percent, sent)
    shared = _shared_shingles(leading, frequent_from)

    # Each class and the hub that most of its shingles point to, if these promise enough; other pairs stay open.
    near = shared.where((F.col("id") != F.col("hub")) & _sizes_match("n", "n_hub", percent)).select(
        F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("hub").alias("b"), F.col("n_hub").alias("n_b"), "place", "place_hub"
    )
    votes = near.groupBy("a", "n_a", "b", "n_b").agg(F.count(F.lit(1)).alias("common"), F.max("place").alias("last_a"), F.max("place_hub").alias("last_b"))
    best = F.max(F.struct("common", "b", "n_b")).alias("best")
    first_pairs = votes.where(_may_reach("common", "last_a", "last_b", percent)).groupBy("a", "n_a").agg(best).select("a", "n_a", "best.b", "best.n_b")
    first_pairs = cut_lineage(first_pairs)
    found = cut_lineage(connected_components(_links(texts, first_pairs, shingle_words, percent, sent)))
    tested = first_pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    open_pairs = cut_lineage(_open_pairs(shared, found, percent).join(tested, ["a", "b"], "left_anti"))
    more = _links(texts, open_pairs, shingle_words, percent, sent)
    found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    grouped = classes.join(found, F.col("class") == F.col("node"), "left").select(
        *digest, "n_equal", F.coalesce("component", "class").alias("component_id")
    )
    alone = described.where((F.col("n") == 0) | F.col("id").isNull()).select("id", "n", F.lit(1).cast("long").alias("n_equal"), F.col("id").alias("component_id"))
    together = filled.join(grouped, digest).select("id", "n", "n_equal", "component_id")
    return together.unionByName(alone).select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "n_equal", "component_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
