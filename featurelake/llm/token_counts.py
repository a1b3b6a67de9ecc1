"""Exact token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at each
character. Dynamic programming keeps, per character, the best score of any
segmentation up to there and that segmentation's number of tokens: no lattice and no
back pointers. Of equal scores the piece that begins earliest wins, as in the
tokenizers library. No piece has a space mark after another character, so each word
with the spaces before it is counted on its own, and each distinct one only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.byte_words import TABLE_BLOCK_BYTES, WordTable, binary_array, sums_by_row, text_blocks, use_small_batches

PIECES_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_WORKER: dict[str, WordTable] = {}


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the tokens of a text under a unigram vocabulary; a character of no piece counts one token per byte."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        for piece, _ in vocabulary:
            if SPACE_MARK in piece.lstrip(SPACE_MARK):
                raise ValueError(f"piece {piece!r} joins words")
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, text: str) -> int:
        best, tokens = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        done = 0

        def unknown(end: int) -> None:
            best[end] = best[end - 1] + self.unknown
            tokens[end] = tokens[end - 1] + len(text[end - 1].encode())

        ending: list[tuple[int, float]] = []

        def close(end: int) -> None:
            """Settle the character at ``end`` from the pieces that end there, longest first."""
            ending.sort(reverse=True)
            score = None
            for length, value in ending:
                candidate = best[end - length] + value
                if score is None or candidate > score:
                    score, pieces = candidate, tokens[end - length] + 1
            single = bool(ending) and ending[-1][0] == 1
            if score is None or not single and best[end - 1] + self.unknown > score:
                unknown(end)
            else:
                best[end], tokens[end] = score, pieces
            ending.clear()

        for last, piece in self.automaton.iter(text):
            while done < last:
                done += 1
                close(done)
            ending.append(piece)
        while done < len(text):
            done += 1
            close(done)
        return tokens[-1]


def _marked_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words with the spaces before them, and the first segment of each text. Each text begins with a byte for its first mark."""
    space = data == 32
    begins = np.append(space, False)
    begins[1:-1] &= ~space[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads + 1] = False  # spaces at the beginning of a text continue the mark before it
    begins[heads] = True
    starts = np.flatnonzero(begins[:-1])
    return binary_array(data, np.append(starts, len(data))), np.searchsorted(starts, offsets)


def count_tokens(
    documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id and ``n_tokens`` of every whole text; null and empty texts have 0.

    Spaces are pieces' space marks and one stands before each text. Rows are counted one by one,
    so ids may repeat or be null.
    """
    plain = F.translate(text_column, SPACE_MARK, " ")  # a text's own space mark counts as a space
    use_small_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), plain.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _WORKER:
            counter = PieceCounter(read_vocabulary(model_path))
            # A text's first word lacks the mark that stands before it; it is looked up under a leading zero byte.
            spaced = lambda word: (SPACE_MARK + word[1:].decode() if word[:1] == b"\0" else word.decode()).replace(" ", SPACE_MARK)
            _WORKER[model_path] = WordTable(lambda words: [(counter.count(spaced(w)),) for w in words])
        table = _WORKER[model_path]
        for block, data, offsets in text_blocks(batches, "text", TABLE_BLOCK_BYTES):
            filled = np.diff(offsets) > 0
            marked = np.insert(data, offsets[:-1][filled], 0)
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
            segments, first = _marked_segments(marked, offsets)
            counts = table.gather(table.lookup(segments))[0]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(sums_by_row(counts, first))], ["id", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
