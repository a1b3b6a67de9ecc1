"""Toxicity scores of texts whose insults may be disguised.

Spelling tricks are treated as a noisy channel. A suspicious word (digits or symbols
among letters, letters repeated or set apart) becomes a lattice of the letters each
character may stand for, and of the separators at which a word may end; Viterbi decoding
under a character language model, counted over the whole corpus, and the frequencies of
known words restores the likeliest spelling. Scores come from the restored words: a
lexicon of words and word beginnings that labelled toxic texts hold far more often than
others, and a logistic curve over the summed evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelake.llm.byte_words import LOWER, TABLE_BLOCK_BYTES, WordTable, Words, split_words, text_blocks, use_small_batches
from featurelake.llm.listed_ids import listed_texts
from featurelake.session import store

MAX_SIGNS_HELD = 500_000  # a task passes its counts on beyond that
MAX_LEXICON = 4_096
MAX_KNOWN_WORDS = 65_536
MIN_EVIDENCE = 20.0
PREFIXES = range(4, 8)

# The letters that a digit or symbol may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SEPARATORS = "._-*~"
SYMBOLS = 28  # a word's edge, a-z, any other letter
_CODES = np.full(256, 27, np.int64)
_CODES[97:123] = np.arange(1, 27)
_CODES[list(b" \t\n\v\f\r.,;:!?\"'()")] = 0

_LETTER, _LETTER_OR_SIGN, _SIGN = re.compile("[a-z]"), re.compile("[a-z@$]"), re.compile("[0-9@$!|+]")
_REPEATED_OR_APART = re.compile(r"(.)\1\1|[a-z][ ._\-*~][a-z]")
# A character and its repetitions, which may be set apart from three on.
_RUNS = re.compile(r"(.)(?:(?:[ ._\-*~]\1){2,}|\1*)", re.DOTALL)


def letter_counts(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each run of four symbols occurs in all texts, as an array of SYMBOLS**4 numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SYMBOLS**4, np.int64)
        for _, data, _ in text_blocks(batches, "text"):
            codes = np.concatenate([[0, 0, 0], _CODES[LOWER[data]], [0]])
            grams = codes[:-3]
            for place in (1, 2, 3):
                grams = grams * SYMBOLS + codes[place : len(codes) - 3 + place]
            totals += np.bincount(grams, minlength=SYMBOLS**4)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["gram", "n"])

    grams = documents.select(F.col(text_column).alias("text")).mapInArrow(count, "gram long, n long")
    table = grams.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(SYMBOLS**4, np.int64)
    totals[table["gram"].to_numpy()] = table["n"].to_numpy()
    return totals


def word_counts(texts: DataFrame) -> dict[str, int]:
    """How often the commonest words occur in the texts."""
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("word != ''")
    common = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(MAX_KNOWN_WORDS)
    return {r["word"]: r["count"] for r in common.collect()}


class LetterModel:
    """Log probability of a symbol after the three before it, backed off to shorter contexts, and of known words."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        total = sum((words or {}).values())
        self.words = {word: math.log(n / total) for word, n in (words or {}).items()}
        self.beginnings = {word[:n] for word in self.words for n in range(1, len(word) + 1)}
        four = counts.reshape((SYMBOLS,) * 4).astype(float)
        logs = np.full(SYMBOLS, 1.0 / SYMBOLS)
        for axes in ((0, 1, 2), (0, 1), (0,), ()):
            seen = four.sum(axis=axes) if axes else four
            logs = (seen + 2.0 * logs) / (seen.sum(axis=-1, keepdims=True) + 2.0)
        self.logs = np.log(logs).astype(np.float32)

    def _known_words(self, runs: list[tuple], at: int) -> Iterator[tuple[int, str]]:
        """Known words that the runs from a place on may spell, up to a separator or the end, and the place after each."""
        spelled = {""}
        for place in range(at, len(runs)):
            options, repeats = runs[place]
            if options == " ":
                yield from ((place + 1, word) for word in spelled if word in self.words)
            else:
                spelled = {x + letter * n for x in spelled for letter in options for n in repeats} & self.beginnings
                if not spelled:
                    return
        yield from ((len(runs), word) for word in spelled if word in self.words)

    def restore(self, text: str) -> str:
        """The likeliest spelling of disguised text in lower case; each separator or space in it joins letters or ends a word."""
        runs = []
        for run in _RUNS.finditer(text):
            apart = run[1] == " " or run[1] in SEPARATORS
            runs.append((" ", (1,)) if apart else (STANDS_FOR.get(run[1], run[1]), (1, 2) if len(run[0]) > 1 else (1,)))
        # For each place, the best score and spelling (linked letters) by the last three symbols.
        states: list[dict[tuple, tuple[float, tuple | None]]] = [{} for _ in range(len(runs) + 1)]
        states[0][0, 0, 0] = (0.0, None)

        def reach(place: int, state: tuple, value: float, spelled: tuple | None) -> None:
            if state not in states[place] or value > states[place][state][0]:
                states[place][state] = (value, spelled)

        for place, (options, repeats) in enumerate(runs):
            begins = [found for context, found in states[place].items() if not context[-1]]
            if begins:
                score, before = max(begins, key=lambda found: found[0])
                for end, word in self._known_words(runs, place):
                    reach(end, (0, 0, 0), score + self.words[word], ((before, word), " "))
            for context, (score, before) in states[place].items():
                if options == " ":
                    reach(place + 1, context, score, before)
                    if context[-1]:
                        reach(place + 1, (*context[1:], 0), score + float(self.logs[(*context, 0)]), (before, " "))
                    continue
                for letter in options:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    state, value, spelled = context, score, before
                    for _ in repeats:
                        value += float(self.logs[(*state, code)])
                        state, spelled = (*state[1:], code), (spelled, letter)
                        reach(place + 1, state, value, spelled)
            states[place] = {}
        ends = [(score + (float(self.logs[(*context, 0)]) if context[-1] else 0.0), spelled) for context, (score, spelled) in states[-1].items()]
        _, spelled = max(ends, key=lambda end: end[0])
        parts = []
        while spelled:
            spelled, part = spelled
            parts.append(part)
        return "".join(reversed(parts)).strip()


def looks_disguised(text: str) -> bool:
    """Whether letters and signs are mixed, or letters repeated or set apart. Takes time in proportion to the text's length."""
    backwards = text[::-1]

    def in_order(first: re.Pattern, last: re.Pattern) -> bool:
        begin, end = first.search(text), last.search(backwards)
        return bool(begin and end) and begin.start() < len(text) - 1 - end.start()

    return in_order(_LETTER_OR_SIGN, _SIGN) or in_order(_SIGN, _LETTER) or bool(_REPEATED_OR_APART.search(text))


def restored_words(raw: bytes, model: LetterModel) -> list[str]:
    """The words of a piece of text in lower case without outer punctuation, deciphered if they look disguised."""
    text = raw.decode("utf-8", "ignore").lower().strip(" .,;:?\"'()[]{}<>#%&*~_-=/\\").rstrip(" !$@|+")
    return model.restore(text).split() if looks_disguised(text) else [text]


def word_signs(word: str) -> list[str]:
    """What a word can be recognised by: itself and its beginnings."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)] if len(word) > 2 else []


def _spaced_words(words: Words) -> list[tuple[int, bytes]]:
    """Rows and letters, with spaces, of stretches written one character at a time, such as ``a b a d``."""
    single = np.diff(words.offsets) == 1
    rows = words.rows
    joined = single[1:] & single[:-1] & (rows[1:] == rows[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], joined.astype(np.int8), [0]])))
    runs = [(a, b + 1) for a, b in zip(edges[::2], edges[1::2]) if b - a >= 2]
    return [(int(rows[a]), b" ".join(words.data[words.offsets[a] : words.offsets[b], None])) for a, b in runs]


def _labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled texts with their ``digest``; equal texts once, toxic if any of them is."""
    labels = labels.where(F.col("id").isNotNull() & F.col("toxic").isNotNull())
    digest = F.xxhash64("text").alias("digest")
    documents = documents.where(F.col("text").isNotNull())
    classes = documents.select("id", digest).join(labels, "id").groupBy("digest").agg(F.max("toxic").alias("toxic"))
    slotted, drop = listed_texts(documents, labels.select("id"))
    listed = slotted.mapInArrow(drop, slotted.schema)  # so that the join moves few other texts
    # Joined and grouped by the same column, so that texts move once.
    return listed.select("text", digest).join(classes, "digest").groupBy("digest").agg(F.first("text").alias("text"), F.first("toxic").alias("toxic"))


def _signs_by_class(texts: DataFrame, model) -> DataFrame:
    """Per sign, the number of toxic and of other texts that have it."""

    def counted(found: tuple[Counter, Counter]) -> pa.RecordBatch:
        signs = sorted(found[0].keys() | found[1].keys())
        good, bad = (pa.array([counts[s] for s in signs], pa.int64()) for counts in found)
        return pa.RecordBatch.from_arrays([pa.array(signs, pa.string()), good, bad], ["sign", "good", "bad"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = model.value
        known: dict[bytes, list[str]] = {}
        found = Counter(), Counter()
        for block, data, offsets in text_blocks(batches, "text"):
            for row, toxic in enumerate(block.column("toxic").to_pylist()):
                words = split_words(data[offsets[row] : offsets[row + 1]], np.array([0, offsets[row + 1] - offsets[row]]))
                signs = set()
                for word in {*words.array().unique().to_pylist(), *(w for _, w in _spaced_words(words))}:
                    if word not in known:
                        known[word] = [s for restored in restored_words(word, letters) for s in word_signs(restored)]
                    signs.update(known[word])
                found[bool(toxic)].update(signs)
            if len(found[0]) + len(found[1]) > MAX_SIGNS_HELD:
                yield counted(found)
                known, found = {}, (Counter(), Counter())
        yield counted(found)

    counts = texts.select("text", "toxic").mapInArrow(count, "sign string, good long, bad long")
    return counts.groupBy("sign").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def _lexicon(signs: DataFrame, n_bad: int, n_good: int) -> dict[str, float]:
    """Log odds of the signs that toxic texts have significantly more often (likelihood ratio), at most MAX_LEXICON."""
    bad, good = F.col("bad") / n_bad, F.col("good") / n_good
    both = (F.col("bad") + F.col("good")) / (n_bad + n_good)
    part = lambda count, total, share: F.when(count > 0, count * F.log(count / total / share)).otherwise(0.0) + F.when(
        count < total, (total - count) * F.log((1 - count / total) / (1 - share))
    ).otherwise(0.0)
    evidence = 2 * (part(F.col("bad"), n_bad, both) + part(F.col("good"), n_good, both))
    odds = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((F.col("good") + 0.5) / (n_good + 1))
    best = (
        signs.where((bad > good) & (both < 1))
        .select("sign", evidence.alias("evidence"), odds.alias("odds"))
        .where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("odds") >= 3.0))
        .orderBy(F.desc("evidence"), "sign").limit(MAX_LEXICON)
    )
    return {r["sign"]: r["odds"] for r in best.collect()}


def _evidence(rows: DataFrame, letters, lexicon, keep: list[str]) -> DataFrame:
    """Add ``evidence``: the log odds of all restored words of each text that match the lexicon, summed."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, odds = letters.value, lexicon.value
        weight = lambda word: max((odds.get(s, 0.0) for s in word_signs(word)), default=0.0)
        weigh = lambda raw: (sum(map(weight, restored_words(raw, model))),)
        table = WordTable(lambda words: [weigh(w) for w in words], np.float64)
        for block, data, offsets in text_blocks(batches, "text", TABLE_BLOCK_BYTES):
            words = split_words(data, offsets)
            weights = table.gather(table.lookup(words.array()))[0]
            totals = np.bincount(words.rows, weights, len(block))
            for row, word in _spaced_words(words):
                totals[row] += weigh(word)[0]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), pa.array(totals)], [*keep, "evidence"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(score, ", ".join([*(f"{c} {kinds[c]}" for c in keep), "evidence double"]))


def _curve(evidence: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a ridge-penalised logistic curve over log(1 + evidence), by Newton's method.

    ``texts`` is the number of texts that have the same logarithm and label.
    """
    x = np.stack([evidence, np.ones(len(evidence))], 1)
    weights, penalty = np.zeros(2), np.diag([0.1, 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (texts * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (texts * (toxic - p)) - penalty @ weights)
        weights += np.clip(step, -4, 4)
    return float(weights[0]), float(weights[1])


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every whole text.

    ``labels`` holds the rows to learn from (id and 0 or 1; null labels are ignored). The lexicon and
    the curve are fitted on all of them, the character model is counted over all documents. Null and empty
    texts get the score of a text without evidence. Without labels of both classes every score is 0.
    """
    use_small_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    context = documents.sparkSession.sparkContext
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    learned = store(_labelled_texts(rows, known), "labelled-texts")
    n = {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return rows.select(F.col("id").alias(id_column), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    letters = context.broadcast(LetterModel(letter_counts(documents, text_column), word_counts(learned)))
    lexicon = context.broadcast(_lexicon(_signs_by_class(learned, letters), n[1], n[0]))
    weighed = store(_evidence(rows.withColumn("digest", F.xxhash64("text")), letters, lexicon, ["id", "digest"]), "toxic-evidence")
    # Grouped by rounded amounts, so that few rows stand for any number of texts.
    amount = F.log1p("evidence")
    labelled = weighed.select("digest", "evidence").dropDuplicates(["digest"]).join(learned.select("digest", "toxic"), "digest")
    fitted = labelled.groupBy(F.round(amount, 3).alias("bin"), "toxic").agg(F.avg(amount).alias("amount"), F.count("*").alias("texts")).orderBy("bin", "toxic").toPandas()
    slope, intercept = _curve(*(fitted[c].to_numpy(float) for c in ("amount", "toxic", "texts")))
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.log1p("evidence") + intercept)))
    return weighed.select(F.col("id").alias(id_column), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of the documents held out by a checksum of their id."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(documents, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
