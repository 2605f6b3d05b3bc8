"""Benchmark search against a direct scan, on texts that the tests make up."""

import random

import numpy as np
import pytest

from shipflow.llm import contamination
from shipflow.llm.contamination import contamination_report, find_contamination
from shipflow.llm.fm_index import FmIndex

BREAK = bytes(b for b in range(128) if not chr(b).isalnum())


def words_of(text):
    return (text or "").encode().lower().translate(bytes.maketrans(BREAK, b" " * len(BREAK))).split()


def scan(documents, benchmark, words=13):
    """Every window looked for at every place."""
    windows = {}
    for item, text in benchmark:
        w = words_of(text)
        for i in range(max(1, len(w) - words + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + words]), set()).add("" if item is None else str(item))
    found = {}
    for doc, text in documents:
        w = words_of(text)
        hit, items = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if holders := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    items |= holders
        found[doc] = (len(w), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(w))
    return found


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Été", "x1", "été", "b", "C", "日本"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ".\n"]) for _ in range(n))
    benchmark = [(1, text(30)), (2, text(13)), (3, text(5)), (3, text(40)), (None, text(14)), (5, ""), (6, None), (7, "!?")]
    documents = [None, "", "?!", "the", *(text(rng.randrange(1, 80)) for _ in range(40))]
    for _, t in benchmark:
        documents += [f"{text(20)} {t} {t} {text(rng.randrange(500))}", t]
    return list(enumerate(documents)), benchmark


@pytest.mark.parametrize("pass_words, shard_words", [(2_000_000, 1_000_000), (20, 100)])
def test_hits_equal_a_direct_scan(spark, monkeypatch, pass_words, shard_words):
    monkeypatch.setattr(contamination, "PASS_WORDS", pass_words)
    monkeypatch.setattr(contamination, "SHARD_WORDS", shard_words)
    documents, benchmark = made_up(3)
    frame = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(3)
    found = find_contamination(frame, spark.createDataFrame(benchmark, "item_id bigint, text string"))
    report = {r.doc_id: r for r in contamination_report(found).collect()}
    got = {r.doc_id: (r.n_words, report[r.doc_id].n_hit, r["items"], report[r.doc_id].contaminated) for r in found.collect()}
    assert got == scan(documents, benchmark)


def test_an_empty_benchmark_and_an_empty_table(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination_report(find_contamination(documents, items)).collect()] == [(2, 0, False)]
    assert find_contamination(documents.limit(0), items).count() == 0


def test_index_finds_every_position():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 700):
        text = rng.integers(1, 5, size)
        index = FmIndex(text)
        for length in (1, 2, 4):
            phrases = rng.integers(1, 6, (20, length))
            for phrase, low, high in zip(phrases, *index.search(phrases)):
                expected = [i for i in range(size - length + 1) if (text[i : i + length] == phrase).all()]
                assert sorted(index.locate(np.arange(low, high)).tolist()) == expected
