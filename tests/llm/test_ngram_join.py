"""The n-gram join against all pairs compared one by one, on small texts that the tests make up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipflow.llm import ngram_join


def brute_force(rows, words=4, percent=85):
    low = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = {}
    for doc, text in rows:
        w = (text or "").encode().translate(low).split()
        sets[doc] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    label = {d: d for d in sets}
    docs = sorted(sets)
    changed = True
    linked = [(a, b) for a in docs for b in docs if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low_label = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low_label, low_label)
            label[a] = label[b] = low_label
    return {d: (len(sets[d]), label[d]) for d in docs}


def edited(rng, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + rng.choice([0, 1, 1])] = [rng.choice(vocabulary)]
    return words


def made_up_documents(seed):
    """Bases of many lengths, with copies edited more and more, plus odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [None, "", "  \n", "one", "One", "one two", "one two three four", "a\x1cb c d e", "ONE two three four"]
    for size in (3, 5, 8, 9, 11, 14, 20, 33, 60, 150, 400):
        base = [rng.choice(vocabulary) for _ in range(size)]
        rows += [" ".join(edited(rng, base, e, vocabulary)) for e in (0, 0, *range(1, max(2, size // 12)), size // 2)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_all_pairs_compared(spark, seed, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)  # so that groups are verified block against block
    rows = made_up_documents(seed)
    frame = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id bigint, text string, task string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(frame).collect()}
    assert found == brute_force(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("size", [7, 12, 13, 40, 100, 333])
def test_sets_that_just_link_share_a_key(size):
    rng = np.random.default_rng(size)
    for _ in range(300):
        common = rng.integers(0, 2**63, size, dtype=np.uint64)
        most = size * 15 // 85  # elements outside the intersection
        left = int(rng.integers(0, most + 1))
        a = np.unique(np.concatenate([common, rng.integers(0, 2**63, left, dtype=np.uint64)]))
        b = np.unique(np.concatenate([common, rng.integers(0, 2**63, most - left, dtype=np.uint64)]))
        assert set(ngram_join.document_keys(a * np.uint64(2), 85).tolist()) & set(ngram_join.document_keys(b * np.uint64(2), 85).tolist())


def test_groups_of_linked_sets():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4, 5, 6, 7], [8, 9], [1, 2, 3, 4, 5, 6, 7, 10], [1, 2, 3, 4, 5, 6, 7, 10, 11], [8, 9])]
    assert ngram_join.linked_groups(sets, 85).tolist() == [0, 1, 0, 0, 1]
