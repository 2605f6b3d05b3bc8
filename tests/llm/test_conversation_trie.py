"""Nodes against a plain count of every conversation's starts; all chat turns are made up for the tests."""

import collections
import hashlib
import random

from pyspark.sql import functions as F

from shipflow.llm.conversation_trie import conversation_trie

COLUMNS = "conv_id bigint, position bigint, role string, text string"


def nodes_of(rows):
    """Every start of every conversation, counted one by one."""
    sequences = collections.defaultdict(list)
    for conv_id, position, role, text in sorted(rows, key=lambda r: (r[0], r[1] or 0, r[2] or "", r[3] or "")):
        sequences[conv_id] += [(role or "", text or "")] if position is not None else []
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(str(conv_id))
    found = set()
    for start, ids in members.items():
        below = [x for x in members if x[: len(start)] == start]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode().split()) for x in below if x)
        children = sum(len(x) == len(start) + 1 for x in below)
        parent = members[start[:-1]][0] if start else None
        found.add((ids[0], len(start), parent, len(ids), children, len(leaves), saved, hashlib.sha256(",".join(ends[start]).encode()).hexdigest()))
    return found


def made_up(seed, size):
    rng = random.Random(seed)
    turns = [("user", "hi there"), ("assistant", "Été\x85 a\tb"), ("user", None), (None, ""), ("user", " \n "), ("u", "serhi there")]
    rows = [(7, None, None, None), (-3, 1, "user", "hi there"), (1 << 40, 1, "user", "hi there")]
    for conv_id in range(10, 10 + size):
        rows += [(conv_id, place, *rng.choice(turns)) for place in range(rng.choice([0, 1, 2, 2, 5]))]
        rows.append((conv_id, None, None, None))
    return rows


def check(spark, rows, partitions):
    frame = spark.createDataFrame(rows, COLUMNS).repartition(partitions).withColumn("keys", F.lit("clashes")).withColumn("words", F.lit(1))
    found = [tuple(r) for r in conversation_trie(frame).collect()]
    wanted = nodes_of(rows)
    assert set(found) == wanted and len(found) == len(wanted)


def test_nodes_equal_a_plain_count(spark):
    check(spark, made_up(1, 120), 5)


def test_copies_long_and_tied_turns(spark):
    copies = [(i, p, "user", f"turn {p}") for i in range(65_500, 65_600) for p in range(3)]
    long = [(1, p, "user", "x " * (p % 7)) for p in range(300)] + [(2, p, "user", "x " * (p % 7)) for p in range(299)]
    tied = [(3, 1, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a"), (4, 1, "user", "a"), (4, 2, "user", "a"), (4, 3, "user", "b")]
    check(spark, copies + long + tied, 3)


def test_nodes_do_not_depend_on_where_ranges_meet(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for ranges in (1, 40):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            check(spark, made_up(2, 60), 2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_an_empty_table_has_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], COLUMNS)).count() == 0
