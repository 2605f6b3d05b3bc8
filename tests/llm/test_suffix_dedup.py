"""Repeated byte strings against a set of all strings of earlier documents, on texts that the tests make up."""

import hashlib
import random

import numpy as np

from shipflow.llm import shared_keys, suffix_dedup
from shipflow.llm.suffix_dedup import equal_suffixes, find_repeats, removal_digests


def brute_force(documents, length):
    seen, result = set(), {}
    for doc, text in sorted(documents):
        data = (text or "").encode()
        strings = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = np.zeros(len(data) + 2, bool)
        for i, s in enumerate(strings):
            if s in seen:
                gone[i + 1 : i + 1 + length] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        result[doc] = (len(data), len(data) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return result


def test_removed_bytes_equal_a_direct_search(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "BLOCK", 300)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 2_000)
    rng = random.Random(5)
    letters = lambda n, of="abé ": "".join(rng.choice(of) for _ in range(n))
    pool = [letters(rng.randrange(40, 300)) for _ in range(8)]
    texts = [None, "", "a", "a" * 49, "a" * 50, "a" * 200, "ab" * 90, "a" * 60, *pool, *pool[:3]]
    texts += [letters(rng.randrange(30)) + rng.choice(pool)[rng.randrange(30) :] + letters(rng.randrange(60), "xyz") + rng.choice(pool)[: rng.randrange(30, 300)] for _ in range(60)]
    rng.shuffle(texts)
    documents = list(enumerate(texts))
    frame = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(4)
    found = {r[0]: tuple(r)[1:] for r in removal_digests(find_repeats(frame, 50)).collect()}
    assert found == brute_force(documents, 50)


def test_suffixes_agree_where_their_bytes_do():
    rng = np.random.default_rng(2)
    for letters in (1, 2, 3):
        data = bytes(rng.integers(97, 97 + letters, 600).tolist()) * 2 + b"b" * 90
        starts = rng.permutation(len(data) - 50)
        group = equal_suffixes(data, starts, 50)
        by_group = {}
        for g, s in zip(group.tolist(), starts.tolist()):
            assert by_group.setdefault(g, data[s : s + 50]) == data[s : s + 50]
        assert len(by_group) == len({data[s : s + 50] for s in starts.tolist()})


def test_an_empty_table_gives_no_rows(spark):
    assert removal_digests(find_repeats(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0


def test_only_stretches_with_a_common_key_are_compared():
    rng = np.random.default_rng(3)
    shared, *others = (bytes(rng.integers(97, 123, n).tolist()) for n in (60, 70, 80, 90))
    parts = [shared, others[0], shared, others[1], others[2]]
    assert suffix_dedup.comparable(b"".join(parts), np.array([len(p) for p in parts])).tolist() == [True, False, True, False, False]
    assert suffix_dedup.comparable(b"", np.array([], np.int64)).tolist() == []
