"""Counts against a plain recount, and verdicts that don't depend on the rules' order; texts are made up for the tests."""

import random

from shipflow.llm.quality_rules import RULES, judge_documents


def recount(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def made_up():
    rng = random.Random(3)
    pool = ["the", "Été", "of", "a|b", "<p>", "x\x85y", "日本", "12", "and", "*"]
    texts = [None, "", " \n ", "one", "a b c a b c", "a\na\n a\n\n\na", "WORD " * 60, "good words here " * 3]
    return list(enumerate(texts + ["".join(rng.choice(pool) + rng.choice("  \n\t") for _ in range(rng.randrange(200))) for _ in range(60)]))


def test_counts_and_base_verdict(spark):
    documents = made_up()
    frame = spark.createDataFrame([(i, t, True) for i, t in documents], "doc_id bigint, text string, kept boolean").repartition(3)
    for row in judge_documents(frame).collect():
        counts = recount(documents[row.doc_id][1])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        words = (row.text or "").encode().split()
        assert row.kept == (not row.base_failed and not any(rule(row.text, words) for rule in RULES.values()))


def test_labelled_quality(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = judge_documents(documents).join(labels, "doc_id").where("n_words >= 50").select("kept", "quality").collect()
    assert len(rows) > 50
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.98 * len(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
