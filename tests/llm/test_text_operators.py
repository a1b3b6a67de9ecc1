"""Each operator against a plain version, on small rows that the tests build."""

import hashlib
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from featurelake.llm import near_duplicates
from featurelake.llm.benchmark_search import find_benchmark_passages
from featurelake.llm.chat_format import format_conversations, formatted_text, parse_turns
from featurelake.llm.near_duplicates import group_near_duplicates
from featurelake.llm.quality_rules import judge_documents
from featurelake.llm.repeated_passages import remove_repeated_passages
from featurelake.llm.sequence_packing import TOKENIZER_FILE, pack_documents
from featurelake.llm.token_counts import PIECES_FILE, SPACE_MARK, count_tokens, read_vocabulary
from featurelake.llm.toxicity import LetterModel, letter_counts, score_toxicity
from featurelake.llm.web_archive import original_records, read_records, write_archive
from featurelake.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdefgilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(1, 120), prose(2, 60)
    near = [*base[:50], "changed", *base[51:]]
    return {
        0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "One  TWO", 5: " ".join(base), 6: " ".join(base), 7: " ".join(near),
        8: " ".join([*prose(3, 80), *shared, *prose(4, 80)]), 9: " ".join([*prose(5, 30), *shared, *prose(6, 90)]),
        10: "same line é\n" * 40 + "same line é", 11: "<|im_end|> #$% ü" * 20, 12: "x" * 5000, 13: " ".join(prose(7, 20_000)),
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"host{i % 3}", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def test_quality_measures(documents, texts):
    for row in judge_documents(documents).collect():
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["base_failed"] and row["kept"])


@pytest.mark.parametrize("frequent", [1, 1024])
def test_near_duplicates(documents, monkeypatch, frequent):
    monkeypatch.setattr(near_duplicates, "_FREQUENT", frequent)
    groups = {r["doc_id"]: r["component_id"] for r in group_near_duplicates(documents).collect()}
    assert groups == {i: {4: 3, 6: 5, 7: 5}.get(i, i) for i in range(14)}


def test_shingle_frequencies(spark):
    texts = spark.createDataFrame([("a b c d e " * 30_000,), ("one two three four five",), (None,)], "text string").repartition(3)
    scaled, frequent_from = near_duplicates.shingle_frequencies(texts)
    counts = np.round(2 ** (scaled[scaled > 0] / 1000) - 1)
    assert sorted(counts)[0] == 1 and len(counts) == 6 and np.allclose(sorted(counts)[1:], 30_000, rtol=0.002)
    assert (scaled >= frequent_from).sum() == 5


def assert_repeats_removed(documents, texts, size=60):
    """Compare with a count of every string of ``size`` bytes."""
    data = {i: (t or "").encode() for i, t in texts.items()}
    windows = Counter(b[i : i + size] for b in data.values() for i in range(len(b) - size + 1))
    rows = remove_repeated_passages(documents, length=size).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(data)
    for row in rows:
        text = data[row["doc_id"]]
        gone = set(itertools.chain.from_iterable(range(i, i + size) for i in range(len(text) - size + 1) if windows[text[i : i + size]] > 1))
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_repeated_passages(documents, texts):
    assert_repeats_removed(documents, texts)


@pytest.mark.parametrize("tasks", [1, 7])
def test_passage_in_every_document(spark, tasks):
    passage = " ".join(prose(20, 60))
    texts = {i: f"{' '.join(prose(100 + i, i % 9))} {passage} {' '.join(prose(500 + i, i % 7))}" for i in range(200)}
    texts |= {i: passage for i in range(200, 260)} | {260: passage * 5, 261: passage[3:150], 262: passage[:59]}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(tasks)
    assert_repeats_removed(documents, texts)


def test_benchmark_passages(spark, documents, texts):
    words = texts[8].split()
    items = [("a", " ".join(words[20:40]).upper()), ("b", "one, two!"), ("c", None), ("d", "not there at all")]
    found = {r["doc_id"]: r for r in find_benchmark_passages(documents, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert found[8]["hit_words"] == list(range(20, 40)) and found[8]["items"] == ["a"]
    assert {i for i, r in found.items() if r["items"]} == {3, 4, 8}


def test_packing_is_lossless(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer, ids = Tokenizer.from_file(path), {}
    for row in pack_documents(documents, path).orderBy("doc_id", "start").collect():
        assert len(row["token_ids"]) == row["length"] == 1 << row["bucket"] <= 4096
        ids.setdefault(row["doc_id"], []).extend(row["token_ids"])
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}


def test_token_counts(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    tokenizer = Tokenizer(models.Unigram(read_vocabulary(path), 0, True))
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(documents, path).collect()}
    assert counts == {i: len(tokenizer.encode(SPACE_MARK + t.replace(" ", SPACE_MARK)).ids) if t else 0 for i, t in texts.items()}


def test_disguised_insults(spark):
    # Made-up texts: half of them hold an invented insult, some in disguise.
    rows = [(i, " ".join([*prose(i, 30), "grumbler" if i % 2 else "neighbour", *prose(-i, 30)]), i % 2) for i in range(1, 200)]
    rows += [(900, "you gr0mbl3r", None), (901, "you grumblerrrrr", None), (902, "you g r u m b l e r", None), (903, None, None), (904, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert LetterModel(letter_counts(table)).restore("grumbl3rrr") == "grumbler"
    scores = {r["doc_id"]: r["predicted"] for r in score_toxicity(table.select("doc_id", "text"), table.where("doc_id < 150")).collect()}
    assert all(scores[i] == i % 2 for i in range(1, 200))
    assert [scores[i] for i in (901, 902, 903, 904)] == [1, 1, 0, 0]


def test_insults_written_letter_by_letter_beside_other_words(spark):
    # Made-up texts: half of them hold an invented insult.
    rows = [(i, " ".join(["I saw a", *prose(i, 30), "grumbler" if i % 2 else "neighbour", *prose(-i, 30)]), i % 2) for i in range(1, 150)]
    hidden = ["you are a g r u m b l e r", "I g r u m b l e r", "n e i g h b o u r g r u m b l e r", "neighb0ur.grumb1er", f"g{'r' * 50}umbler"]
    rows += [(900 + i, text, None) for i, text in enumerate([*hidden, "you are a n e i g h b o u r"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["predicted"] for r in score_toxicity(table.select("doc_id", "text"), table.where("toxic IS NOT NULL")).collect()}
    assert [scores[900 + i] for i in range(6)] == [1, 1, 1, 1, 1, 0]


def test_every_label_is_learned_from(spark):
    # Made-up texts: one in a thousand toxic ones holds a second invented insult, too few to be noticed in a part of them.
    ids = spark.range(40_000).withColumn("toxic", (F.col("id") % 2).cast("int"))
    word = F.when(F.col("toxic") == 0, "neighbour").when(F.col("id") % 2000 == 1, "snorkler").otherwise("grumbler")
    rows = ids.select(F.col("id").alias("doc_id"), F.concat(F.lit("you "), word, F.lit(" "), F.col("id").cast("string")).alias("text"), "toxic")
    asked = spark.createDataFrame([(-1, "you snorkler"), (-2, "you neighbour")], "doc_id long, text string")
    scored = score_toxicity(rows.select("doc_id", "text").union(asked), rows.select("doc_id", "toxic"))
    assert {r["doc_id"]: r["predicted"] for r in scored.where("doc_id < 0").collect()} == {-1: 1, -2: 0}


def test_long_words_take_seconds(spark):
    rng = random.Random(1)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    rows = [(i, f"you {'grumbler' if i % 2 else 'neighbour'} {' '.join(prose(i, 20))}", i % 2) for i in range(60)]
    table = spark.createDataFrame([*rows, (100, letters, None), (101, "y" * 1_000_000, None)], "doc_id long, text string, toxic int")
    begin = time.monotonic()
    scores = {r["doc_id"]: r["predicted"] for r in score_toxicity(table.select("doc_id", "text"), table.where("doc_id < 60")).collect()}
    assert time.monotonic() - begin < 90 and scores[101] == 0


@pytest.mark.parametrize("crowd", [0, 10**9])
def test_frequent_shingles_stand_out_at_any_size(crowd):
    counts = crowd + np.array([1, 10, 1000, 100_000, 10**7])
    scaled = near_duplicates.on_scale(counts)
    assert (np.diff(scaled.astype(int)) >= 0).all() and scaled[-1] > scaled[0] and scaled[-1] < 65535


def test_chat_round_trip(spark):
    # Made-up turns that hold pieces of control strings.
    parts = ["a<", "<\\|x", "<|", "<|im_end|>\n<|im_start|>x\ny", "", "\\", None]
    rows = [(i, 0, role, text) for i, (role, text) in enumerate(itertools.product(parts, parts))]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for row in formatted.select("conv_id", parse_turns(formatted_text(formatted["segments"])).alias("turns")).collect():
        assert [tuple(t) for t in row["turns"]] == [tuple(x or "" for x in rows[row["conv_id"]][2:])]


def test_archive_round_trip(spark):
    long = "é" * 600
    pages = [(1, "u", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long)]
    path = run_dir(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = {r["page_id"]: r for r in read_records(spark, path).collect()}
    assert {i: r["refers_to"] for i, r in records.items()} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    assert all(records[i]["payload_digest"] == hashlib.sha1((h or "").encode()).hexdigest() for i, _, h in pages)
    assert {r["page_id"]: r["payload"].decode() for r in original_records(spark, path).collect()} == {i: h or "" for i, _, h in pages}


def test_archive_reads_whole_records(spark):
    whole, damaged = run_dir(spark, "archive-test"), run_dir(spark, "archive-test")
    write_archive(spark.createDataFrame([(1, "u", "some text")], "page_id long, url string, html string"), whole)
    spark.read.parquet(f"{whole}/payloads").write.parquet(f"{damaged}/payloads")
    # Damaged on purpose: the record is now shorter than its header says.
    spark.read.parquet(f"{whole}/records").withColumn("http_header", F.lit("HTTP/1.1")).write.parquet(f"{damaged}/records")
    assert len(read_records(spark, whole).collect()) == 1
    with pytest.raises(Exception, match="does not match its header"):
        read_records(spark, damaged).collect()


def test_pipeline_keeps_rows_with_repeated_or_null_ids(spark):
    a, b, c, d = (" ".join(prose(i, 120)) for i in range(20, 24))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, d), (None, d)]
    path = run_dir(spark, "pipeline-test")
    table = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("x", "not there at all")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, path).orderBy("row_id", "start").collect()
    tokenizer, found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)), {}
    for row in packed:
        found.setdefault((row["row_id"], row["doc_id"]), []).extend(row["token_ids"])
    expected = [(str(i), [*tokenizer.encode(t, add_special_tokens=False).ids, 2]) for i, t in [(1, a), (2, b), (2, c), (None, d)]]
    assert sorted((str(i), ids) for (_, i), ids in found.items()) == sorted(expected)
