"""Personal data against Python's regular expressions. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from shipflow.llm.personal_data import find_personal_data, personal_data_report, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def base(text):
    rows = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                rows.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [x for _, _, x in sorted(rows)]


def made_up():
    rng = random.Random(8)
    pool = ["a@b.c", "a@b.c_d@e.f-g.", "x@y", "@", "é", "日 ", "1.2.3.4", "256.1.1.1", "010.0.0.255.7", "+49 (30) 123-456", "+1", " ", "4111 1111-1111 1111", "4111111111111112", "0" * 13, "Tom", "-", ".", "7", "+"]
    texts = [None, "", "@" * 40, "1 " * 6000, "a" * 20000 + "@", "1." * 3000, "+" + "1 " * 3000 + "x"]
    return texts + ["".join(rng.choice(pool) for _ in range(rng.randrange(25))) for _ in range(300)]


def test_base_spans_equal_plain_patterns(spark):
    texts = made_up()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string").repartition(4)
    for row in personal_data_report(find_personal_data(frame)).collect():
        expected = base(texts[row.doc_id])
        assert [x for x in row.spans.split(",") if x and not x.startswith("term")] == expected
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert row.n_email == sum(x.startswith("email") for x in expected)


def test_terms_that_give_an_entity_away(spark):
    texts = [f"Report {i}: ask Okonkwo at o{i % 2}@x.example about it, said Monday" for i in range(12)] + [f"On Monday, note {i}" for i in range(60)]
    frame = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id bigint, text string")
    rows = find_personal_data(frame, share=0.6).withColumn("clean", redacted(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert rows[0].clean == "[term] 0: [term] [term] [term] [email] [term] [term], [term] Monday"
    assert rows[20].clean == texts[20]
    assert rows[-1].spans == []


def test_a_term_far_from_the_entity_gives_it_away(spark):
    filler = "and so on " * 30
    texts = [f"the beekeeper wrote {i} {filler} call +49 30 1234567" for i in range(5)] + [f"the baker wrote {i} {filler}" for i in range(60)]
    rows = find_personal_data(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [s.found for s in rows[0].spans] == ["beekeeper", "call", "+49 30 1234567"]
    assert rows[9].spans == []
