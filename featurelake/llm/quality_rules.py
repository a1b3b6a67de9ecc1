"""Text quality rules whose strictness follows the record of each document's host.

Every document is measured. Each host's share of documents that break a rule is
shrunk towards the corpus-wide share with a beta prior fitted to all hosts, so a
host with three pages is not judged by them alone. Documents of hosts whose
shrunken share is high must meet strict limits; all others meet lenient ones.
A clean document therefore stays even when its host is poor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.byte_words import NOT_SPACE, segment_hashes, split_words, sums_by_row, text_blocks, use_small_batches, window_hashes
from featurelake.session import cut_lineage

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STRICT = {"symbols_per_word": 0.1, "dup_line_share": 0.3}
LENIENT = {"symbols_per_word": 0.25, "dup_line_share": 0.6}
BAD_HOST_SHARE = 0.5


def _seen(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs again in its row, and whether it occurred before."""
    keys = keys ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[:-1]] = same
    return again, before


def _measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = split_words(data, offsets)
    per_byte = lambda flags: sums_by_row(flags, offsets)

    repeated = np.zeros(len(words.places), bool)
    rows = words.rows
    grams = window_hashes(words.hashes(), 3)
    if len(grams):
        whole = np.flatnonzero(rows[2:] == rows[:-2])
        again, before = _seen(grams[whole], rows[whole])
        for place in range(3):
            repeated[whole[again | before] + place] = True

    breaks = data == 10
    line_starts = np.union1d(offsets[:-1], np.flatnonzero(breaks) + 1)
    line_starts = line_starts[line_starts < len(data)]
    bounds = np.append(line_starts, len(data))
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    with_word = np.diff(np.searchsorted(words.places, bounds)) > 0
    # The break that ends a line is no part of it: a last line without one can equal an earlier line.
    text, kept = data[~breaks], np.concatenate([[0], np.cumsum(~breaks)])
    _, before = _seen(segment_hashes(text, kept[bounds])[with_word], line_rows[with_word])
    duplicate = np.zeros(len(line_starts), bool)
    duplicate[with_word] = before

    lines_by_row = np.searchsorted(line_starts, offsets)
    code_points = NOT_SPACE[data] & ((data & 0xC0) != 0x80)
    return [
        words.counts,
        per_byte(code_points),
        per_byte(SYMBOLS[data]),
        sums_by_row(with_word, lines_by_row),
        sums_by_row(duplicate, lines_by_row),
        sums_by_row(repeated, words.first),
    ]


def measure_texts(documents: DataFrame, id_column: str, host_column: str, text_column: str = "text") -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated word triples of every whole text.

    A null text has no words. Hashes of 64 bits stand for lines and triples within one text.
    """
    use_small_batches(documents.sparkSession)
    columns = documents.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in columns.schema}
    schema = f"id {kinds['id']}, host {kinds['host']}, {MEASURES}"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            counts = [pa.array(np.asarray(x, np.int64)) for x in _measures(data, offsets)]
            names = ["id", "host", *(m.split()[0] for m in MEASURES.split(", "))]
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("host"), *counts], names)

    return columns.mapInArrow(measure, schema)


def breaks_limits(limits: dict[str, float]):
    """Condition: the measured text breaks one of the limits on symbols and repeated lines."""
    return (F.col("n_symbols") > limits["symbols_per_word"] * F.col("n_words")) | (
        F.col("n_dup_lines") > limits["dup_line_share"] * F.col("n_lines")
    )


def host_verdicts(measured: DataFrame, bad_share: float = BAD_HOST_SHARE) -> DataFrame:
    """Per host: documents, failures, the shrunken failure share and whether strict limits hold there.

    The beta prior's mean and weight come from the mean and the variance of all hosts' shares
    (method of moments, weighted by documents). Documents without a host form one host.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("base_failed") | breaks_limits(STRICT), 1)).alias("n_failed"),
    )
    share = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("n_docs") * share * share).alias("squares"),
    ).first()
    if not total["docs"]:
        return hosts.withColumns({"failure_share": F.lit(0.0), "strict": F.lit(False)})
    mean = total["failed"] / total["docs"]
    spread = total["squares"] / total["docs"] - mean * mean
    noise = mean * (1 - mean) * total["hosts"] / total["docs"]
    between = max(spread - noise, 1e-6)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4)
    shrunken = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_share", shrunken).withColumn("strict", F.col("failure_share") > bad_share)


def judge_documents(
    documents: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text"
) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words lie in repeated word triples.
    ``kept`` is false for those and for texts beyond the limits that hold for their host.
    Ids may repeat or be null; each row is judged by itself. An empty table gives no rows.
    """
    measured = measure_texts(documents, id_column, host_column, text_column).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    measured = cut_lineage(measured)
    verdicts = host_verdicts(measured).select(F.col("host").alias("verdict_host"), "failure_share", "strict")
    beyond = F.when(F.col("strict"), breaks_limits(STRICT)).otherwise(breaks_limits(LENIENT))
    return measured.join(verdicts, F.col("host").eqNullSafe(F.col("verdict_host")), "left").select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~beyond).alias("kept"), F.col("failure_share").alias("host_failure_share"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
