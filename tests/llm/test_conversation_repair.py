"""Edits against a search over all ways to mend a conversation; all chat turns are made up for the tests."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from shipflow.llm.conversation_repair import repair_report, repair_turns

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def fault_of(turns, i):
    role, text = turns[i]
    last = (text.encode().split() or [b""])[-1].decode()[-1:]
    return "blank" if not last else "duplicate" if (role, text) in turns[:i] else "truncated" if last not in ".!?" else None


def cheapest(turns):
    """(cost, edits, repaired turns) by trying everything in the order of cost, then of edits."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, state, left = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return cost, edits, left
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        given = [x for x in follow if x in NAMES]
        for new in given:
            heapq.heappush(heap, (cost + 5, edits + "I", i, new, left + ((NAMES[new], ""),)))
        if i == len(turns):
            continue
        (role, text), fault = turns[i], fault_of(turns, i)
        heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state, left))
        if fault in (None, "truncated"):
            cost += 5 if fault else 0
            if role[:1] and role[0] in follow:
                heapq.heappush(heap, (cost, edits + "K", i + 1, role[0], left + ((role, text),)))
            for new in given:
                heapq.heappush(heap, (cost + 1, edits + "R", i + 1, new, left + ((NAMES[new], text),)))


def report_of(conv_id, rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows if (r, x) != (None, None)))
    turns = [row[2:] for row in rows]
    numbers = {row[1] for row in rows if row[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault_of(turns, i) for i in range(len(turns))]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, left = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest()
    return conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest


def made_up():
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "s", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", "日本. ", "x\x85", "", " \n\t", None]
    found = {0: [], 1: [(None, None, None)], 2: [(1, "system", "Be kind.")], 3: [(5, "user", "Hi.")] * 3}
    for conv_id in range(4, 250):
        found[conv_id] = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(9))]
    found[250] = [(i, "user" if i % 3 else "assistant", f"Turn {i}" + "." * (i % 5 > 0)) for i in range(400)]
    return {k: rows for k, rows in found.items() if rows}


def test_edits_are_the_cheapest_and_first(spark):
    conversations = made_up()
    rows = [(conv_id, *row) for conv_id, turns in conversations.items() for row in turns]
    frame = spark.createDataFrame(rows, COLUMNS).repartition(4).withColumn("place", F.lit("clashes")).withColumn("fault", F.lit(0))
    found = {r.conv_id: tuple(r) for r in repair_report(repair_turns(frame)).collect()}
    assert set(found) == set(conversations)
    for conv_id, turns in conversations.items():
        assert found[conv_id] == report_of(conv_id, turns)


def test_turns_come_back_with_their_edits(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Bye")]
    edited = repair_turns(spark.createDataFrame(rows, COLUMNS)).orderBy("place").collect()
    assert [(r.turn, r.text, r.fault, r.edit, r.new_role) for r in edited] == [
        (0, "Hello.", None, "K", "user"),
        (1, "Hi!", None, "R", "assistant"),
        (1, "Hi!", "duplicate", "D", None),
        (4, "Bye", "truncated", "D", None),
    ]


def test_an_empty_table_gives_no_rows(spark):
    assert repair_report(repair_turns(spark.createDataFrame([], COLUMNS))).count() == 0
