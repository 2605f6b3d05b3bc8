"""Passage dedup against a dictionary of all earlier runs, on texts that the tests make up."""

import random

from shipflow.llm import shared_keys
from shipflow.llm.sentence_dedup import dedup_passages, sentences_of


def brute_force(documents, sentences, min_words, long_sentence):
    """Every run of sentences that is long enough, of whatever length, is looked up among all earlier ones."""
    seen, result = set(), {}
    for doc, text in sorted(documents):
        parts, gone = sentences_of(text or ""), set()
        words = [x.split() for x in parts]
        for i in range(len(parts)):
            for end in range(i + 1, len(parts) + 1):
                run, n = tuple(map(" ".join, words[i:end])), sum(map(len, words[i:end]))
                if n >= min_words and end - i >= sentences or n >= long_sentence and end - i == 1:
                    if run in seen:
                        gone |= set(range(i, end))
                    seen.add(run)
        result[doc] = (text and "".join(x for i, x in enumerate(parts) if i not in gone), len(parts), len(gone))
    return result


def test_removed_sentences_equal_a_direct_search(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "BLOCK", 40)  # so that hashes meet within and between blocks
    rng = random.Random(2)
    pool = [" ".join(rng.choice("a b c of the".split()) for _ in range(rng.randrange(1, 9))) + rng.choice([". ", "!\n", "? ", "...\n\n", ".  "]) for _ in range(25)]
    documents = list(enumerate([None, "", "x", " . . ", "a.b c. d" * 9, *("".join(rng.choice(pool) for _ in range(rng.randrange(12))) for _ in range(80))]))
    frame = spark.createDataFrame([(i, t, 5) for i, t in documents], "doc_id bigint, text string, n_removed int").repartition(4)
    for limits in ((3, 8, 50), (2, 16, 8)):
        found = {r.doc_id: (r.text, r.n_sentences, r.n_removed) for r in dedup_passages(frame, *limits).collect()}
        assert found == brute_force(documents, *limits)


def test_short_lines_and_one_long_sentence_are_passages(spark):
    lines = "".join(f"Line {i} here.\n" for i in range(20))
    sentence = " ".join(f"word{i}" for i in range(60)) + ". "
    rows = [(1, f"One. {lines}Two."), (2, f"Three. {lines}Four."), (3, f"Five. {sentence}Six."), (4, f"Seven. {sentence}Eight.")]
    found = dedup_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [rows[0][1], "Three. Four.", rows[2][1], "Seven. Eight."]


def test_sentences_join_to_the_text():
    for text in ("One. Two!  Three\nfour... 3.5 is v1.2.\n\nEnd", "", "\n", "no end", "日本。語！", "." * 50 + "a"):
        assert "".join(sentences_of(text)) == text
    assert sentences_of("One is 1.5 long. Two!\nThree") == ["One is 1.5 long. ", "Two!\n", "Three"]


def test_an_empty_table_gives_no_rows(spark):
    assert dedup_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
