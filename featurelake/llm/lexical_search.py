"""The documents that match each of many queries best, found exactly with sparse ball trees.

A document is a vector with one weight per term, a query one with its terms' weights, and the
score is their inner product, in whole numbers. Only the terms of queries can add to a score, so
that vectors hold nothing else. Each task cuts its documents into trees of a few thousand. A node
has the centroid of its documents and a radius for each term, the most that any of them lies above
the centroid there. None can score more than a query's terms give at centroid plus radius, so the
search takes the most promising node first and ends when no other can beat the worst document kept.
Leaves are scored exactly, and the bounds are rounded up by more than doubles can err.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelake.llm.benchmark_search import WORD_BYTES
from featurelake.llm.byte_words import LOWER, split_words, text_blocks, use_small_batches
from featurelake.session import store

BEST = 50
BLOCK_QUERY_BYTES = 2 << 20
TREE_DOCUMENTS = 4096
TREE_ENTRIES = 1 << 20
LEAF_DOCUMENTS = 32
_ROUNDING = 1 + 1e-9  # doubles err by less than 1e-15 per term


@dataclass
class Queries:
    """Queries as sparse vectors: query ``i`` has the terms ``terms[first[i]:first[i+1]]``; every term has its weight."""

    terms: np.ndarray
    first: np.ndarray
    weights: np.ndarray


def query_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The vocabulary of the queries, and each query's distinct terms by number."""
    _, data, offsets = next(text_blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 62))
    words = split_words(LOWER[data], offsets, WORD_BYTES)
    coded = words.array().dictionary_encode()
    pairs = np.unique(np.stack([words.rows, coded.indices.to_numpy(zero_copy_only=False)], 1), axis=0)
    return coded.dictionary, pairs[:, 1].astype(np.int32), np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it has which terms of the vocabulary."""
    for block, data, offsets in text_blocks(batches, "text"):
        words = split_words(LOWER[data], offsets, WORD_BYTES)
        known = pc.index_in(words.array(), value_set=vocabulary)
        found = known.is_valid().to_numpy(zero_copy_only=False)
        numbers = known.drop_null().to_numpy().astype(np.int64)
        entries, times = np.unique(words.rows[found] * max(len(vocabulary), 1) + numbers, return_counts=True)
        first = np.searchsorted(entries, np.arange(len(block) + 1) * max(len(vocabulary), 1)).astype(np.int32)
        terms = pa.array((entries % max(len(vocabulary), 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(first, terms), pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32)))],
            ["id", "n", "terms", "times"],
        )


class BallTree:
    """A tree over documents given as sparse vectors, with the most that any document of a node can score for each query.

    Document ``i`` has the entries ``first[i]:first[i+1]`` of ``terms`` and ``values``. The tree keeps them in its own
    order, ``rows``, in which the documents of node ``k`` are those from ``spans[k][0]`` to ``spans[k][1]``.
    """

    def __init__(self, terms: np.ndarray, values: np.ndarray, first: np.ndarray, queries: Queries):
        self.queries = queries
        # Distances count each term by its weight, and queries are made of ones in turn: the inner product stays the same.
        scaled = values * queries.weights[terms].astype(float)
        self.bounds: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.spans: list[tuple[int, int]] = []
        leaves: list[np.ndarray] = []
        self._grow(np.arange(len(first) - 1), terms, scaled, first, row_sums(scaled**2, first), 0, leaves)
        self.rows = np.concatenate(leaves)
        places, self.first = entries_of(self.rows, first)
        self.terms, self.values = terms[places], values[places]

    def _grow(self, rows, terms, values, first, squares, begin: int, leaves: list[np.ndarray]) -> int:
        """Add the node of ``rows``, whose vectors are given, and all below it."""
        node = len(self.spans)
        centroid = np.bincount(terms, values, len(self.queries.weights)) / len(rows)
        radius = np.zeros(len(centroid))
        np.maximum.at(radius, terms, values - centroid[terms])
        self.bounds.append(row_sums((centroid + radius)[self.queries.terms], self.queries.first) * _ROUNDING + 1)
        self.spans.append((begin, begin + len(rows)))
        self.children.append(None)
        distances = squares - 2 * row_sums(centroid[terms] * values, first) + (centroid**2).sum()
        if len(rows) <= LEAF_DOCUMENTS or distances.max() <= 1e-9 * squares.max():  # few documents, or all the same
            leaves.append(rows)
            return node
        poles = []
        for _ in range(2):  # the document farthest from the centroid, and the one farthest from that
            far = int(np.argmax(distances))
            pole = np.zeros(len(centroid))
            pole[terms[first[far] : first[far + 1]]] = values[first[far] : first[far + 1]]
            distances = squares - 2 * row_sums(pole[terms] * values, first) + squares[far]
            poles.append(distances)
        nearer = poles[0] - poles[1]
        order = np.argsort(nearer, kind="stable")
        cut = int(np.clip((nearer < 0).sum(), len(rows) // 8, len(rows) - len(rows) // 8))
        children = []
        for part in (order[:cut], order[cut:]):
            places, part_first = entries_of(part, first)
            children.append(self._grow(rows[part], terms[places], values[places], part_first, squares[part], begin, leaves))
            begin += len(part)
        self.children[node] = tuple(children)
        return node

    def scores(self, node: int, weights: np.ndarray) -> np.ndarray:
        """The exact scores of a node's documents for a query given by the weights of all terms (0: not in it)."""
        begin, end = self.spans[node]
        first = self.first[begin : end + 1]
        own = slice(first[0], first[-1])
        return row_sums(weights[self.terms[own]] * self.values[own], first - first[0])


def entries_of(rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the rows' entries, and where each row's begin among them."""
    sizes = first[rows + 1] - first[rows]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    return np.repeat(first[rows] - begins[:-1], sizes) + np.arange(begins[-1]), begins


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i+1]]`` for each row, without the rounding errors of running totals."""
    return np.add.reduceat(np.append(values, values.dtype.type(0)), first[:-1]) * (np.diff(first) > 0)


class BestDocuments:
    """The best documents of each query so far: highest scores first, then smallest ids."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.best = queries, best
        self.worst = np.ones(len(queries.first) - 1, np.int64)  # what a document must score to be kept
        self.kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.worst)
        self.weights = np.zeros(len(queries.weights), np.int64)

    def search(self, tree: BallTree, ids: np.ndarray) -> None:
        """Take in a tree's documents, most promising nodes first."""
        for query in np.flatnonzero(tree.bounds[0] >= self.worst):
            terms = self.queries.terms[self.queries.first[query] : self.queries.first[query + 1]]
            self.weights[terms] = self.queries.weights[terms]
            nodes = [(-tree.bounds[0][query], 0)]
            while nodes and -nodes[0][0] >= self.worst[query]:
                bound, node = heapq.heappop(nodes)
                if tree.children[node] is None:
                    self._keep(query, tree.scores(node, self.weights), ids[tree.rows[slice(*tree.spans[node])]])
                else:
                    for child in tree.children[node]:
                        heapq.heappush(nodes, (max(bound, -tree.bounds[child][query]), child))
            self.weights[terms] = 0

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.worst[query]
        if good.any():
            scores = np.concatenate([self.kept[query][0], scores[good]])
            ids = np.concatenate([self.kept[query][1], ids[good]])
            order = np.lexsort((ids, -scores))[: self.best]
            self.kept[query] = scores[order], ids[order]
            if len(order) == self.best:
                self.worst[query] = scores[order[-1]]


def _ranked(batches: Iterator[pa.RecordBatch], queries: Queries, items: pa.Array, best: int, total: int, length: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each query, from its documents' counts of terms."""
    found = BestDocuments(queries, best)
    for batch in batches:
        begin = 0
        ends = batch.column("terms").offsets.to_numpy()[1:].astype(np.int64)
        while begin < batch.num_rows:
            entries = ends[begin - 1] if begin else int(ends[0]) - len(batch.column("terms")[0])
            end = min(begin + TREE_DOCUMENTS, max(begin + 1, int(np.searchsorted(ends, entries + TREE_ENTRIES, "right"))))
            part = batch.slice(begin, end - begin)
            terms, times = part.column("terms").flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
            first = np.concatenate([[0], ends[begin:end] - entries])
            lengths = 100 - 50 + 50 * part.column("n").to_numpy() * total // length
            values = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(lengths, np.diff(first)))
            found.search(BallTree(terms, values, first, queries), part.column("id").to_numpy())
            begin = end
    sizes = [len(ids) for _, ids in found.kept]
    numbers = np.repeat(np.arange(len(sizes)), sizes)
    scores, ids = (np.concatenate([np.zeros(0, np.int64), *(k[side] for k in found.kept)]) for side in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), items.take(pa.array(numbers)), pa.array(ids), pa.array(scores)], ["query", "item", "id", "score"])


def _best_rows(found: DataFrame, best: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    best: int = BEST,
) -> DataFrame:
    """The ``best`` documents of each query, fewer if fewer share a term with it: item, ``rank`` from 1, document and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, compared without ASCII case. A term counts the more the
    fewer documents have it; within a document it counts less with every repetition, and less in long documents. Equal
    scores are ranked by document id, a whole number; documents without an id come last among them. Every row is a
    document of its own, and every row of ``queries`` a query of its own, also where ids repeat. Null texts have no terms.

    Queries are taken in blocks of bounded size, each sent to all tasks; all documents are searched for every block.
    """
    spark = documents.sparkSession
    use_small_batches(spark)
    items = queries.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text IS NOT NULL")
    kind = items.schema["item"].dataType.simpleString()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_QUERY_BYTES
    last_id = (1 << 63) - 1
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(last_id)).alias("id"), F.col(text_column).alias("text"))
    parts = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, words = (block.column(name).combine_chunks() for name in ("item", "text"))
        vocabulary, terms, first = query_terms(words)
        sent = spark.sparkContext.broadcast(vocabulary)
        counted = store(texts.mapInArrow(lambda rows, sent=sent: _counted(rows, sent.value), "id long, n long, terms array<int>, times array<int>"), "term-counts")
        total, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.count(F.lit(1)) + 1))).cast("long")
        known = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(weight.alias("weight")).toArrow()
        weights = np.zeros(len(vocabulary), np.int64)
        weights[known["term"].to_numpy()] = known["weight"].to_numpy()
        query = spark.sparkContext.broadcast((Queries(terms, first, weights), ids))

        def search(rows: Iterator[pa.RecordBatch], query=query, total=total, length=length) -> Iterator[pa.RecordBatch]:
            yield from _ranked(rows, *query.value, best, total, length)

        found = counted.where(F.size("terms") > 0).mapInArrow(search, f"query int, item {kind}, id long, score long")
        # Ranked in 64 parts first: the tasks' results for one query grow with the documents.
        parts.append(_best_rows(_best_rows(found.withColumn("part", F.pmod("id", F.lit(64))), best, "query", "part"), best, "query"))
    if not parts:
        return spark.createDataFrame([], f"{item_column} {kind}, rank int, {id_column} long, score long")
    ranked = parts[0]
    for part in parts[1:]:
        ranked = ranked.unionByName(part)
    return ranked.select(F.col("item").alias(item_column), "rank", F.when(F.col("id") < last_id, F.col("id")).alias(id_column), "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
