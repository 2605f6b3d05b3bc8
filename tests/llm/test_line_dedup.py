"""Line dedup against every line compared with all earlier ones, on texts that the tests make up."""

import random

from shipflow.llm.line_dedup import dedup_lines, meeting_pairs

ENTRY = f"line bigint, size int, parity bigint, half_parity bigint, eighths struct<{','.join(f'p{i}:bigint' for i in range(8))}>, led boolean, place int, word int"


def brute_force(documents, percent=80):
    earlier, result = [], {}
    for doc, text in sorted(documents):
        kept, lines = [], [] if text is None else text.split("\n")
        for line in lines:
            words = set(line.lower().encode().split())
            if not any(100 * len(words & e) >= percent * len(words | e) for e in earlier if words):
                kept.append(line)
            if words:
                earlier.append(words)
        result[doc] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def made_up():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["The", "the", "été", "ÉTÉ", "a\x1cb"]
    lines = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 5, 9, 10, 20, 40]))) for _ in range(60)]
    texts = [None, "", "\n\n", "  \n one \n\tONE\n"]
    for _ in range(60):
        some = []
        for _ in range(rng.randrange(1, 7)):
            words = rng.choice(lines).split(" ")
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            some.append("  ".join(words))
        texts.append("\n".join(some))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_kept_lines_equal_all_lines_compared(spark):
    documents = made_up()
    frame = spark.createDataFrame([(i, t, "x", 7) for i, t in documents], "doc_id bigint, text string, line string, n_lines int").repartition(4)
    found = dedup_lines(frame)
    assert found.columns == ["doc_id", "text", "line", "n_lines", "n_removed_lines"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in found.collect()} == brute_force(documents)


def test_long_lines_equal_all_lines_compared(spark):
    rng = random.Random(7)
    lines = [[f"w{rng.randrange(900)}" for _ in range(size)] for size in (95, 105, 190, 210, 260, 420) for _ in range(3)]
    documents = []
    for i in range(60):
        words = list(rng.choice(lines))
        for _ in range(len(words) * rng.choice([0, 4, 8, 10, 12, 16]) // 100):
            words[rng.randrange(len(words))] = f"w{rng.randrange(900)}"
        documents.append((i, " ".join(words[: len(words) - rng.choice([0, 0, 10])])))
    expected = brute_force(documents)
    assert 10 < sum(removed for _, _, removed in expected.values()) < 50
    found = dedup_lines(spark.createDataFrame(documents, "doc_id bigint, text string"))
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in found.collect()} == expected


def test_one_other_word_in_ten_is_a_near_copy(spark):
    rows = [(1, "one two three four five six seven eight nine ten"), (2, "one two three four other six seven eight nine ten\nnew")]
    assert [r.text for r in dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()] == [rows[0][1], "new"]


def test_an_empty_table_gives_no_rows(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_a_row_without_an_id_keeps_its_lines(spark):
    found = dedup_lines(spark.createDataFrame([(None, "one two\none two"), (3, "one two\none two"), (None, None)], "doc_id bigint, text string"))
    assert {tuple(r) for r in found.collect()} == {(None, "one two\none two", 2, 0), (3, "one two", 2, 1), (None, None, 0, 0)}


def test_lines_are_shuffled_once_to_meet_each_other(spark, tmp_path):
    rows = [(1, False, 0, 7), (2, False, 0, 7), (3, True, 0, 7), (4, False, 4, 7), (5, False, 0, 8)]
    frame = spark.createDataFrame([(line, 5, 0, None, None, *rest) for line, *rest in rows], ENTRY)
    frame.write.parquet(f"{tmp_path}/entries")
    entries = spark.read.parquet(f"{tmp_path}/entries").fillna(0, ["line"]).fillna(False, ["led"])
    met = meeting_pairs(entries.hint("merge"), 80)
    assert [tuple(r) for r in met.collect()] == [(1, 2)]
    assert "ReusedExchange" in met._jdf.queryExecution().executedPlan().toString()
