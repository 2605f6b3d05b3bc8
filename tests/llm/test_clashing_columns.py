"""Columns of the input that are named like what an operator works with come back as they were. Texts are made up."""

import pytest
from pyspark.sql import functions as F

from shipflow.llm.line_dedup import dedup_lines
from shipflow.llm.personal_data import find_personal_data
from shipflow.llm.sentence_dedup import dedup_passages

NAMES = ["repeated", "line_nos", "remaining", "terms", "_terms", "term_spans", "email_spans", "words", "place", "first_doc", "kept", "key"]
TEXT = "One passage of many words that all the documents here share. It goes on for a second sentence of words, or so."


@pytest.mark.parametrize("operator", [dedup_lines, dedup_passages, find_personal_data])
def test_extra_columns_stay(spark, operator):
    rows = [(i, f"{TEXT}\nWrite to a{i}@x.example about number {i}") for i in range(6)] + [(9, None)]
    plain = spark.createDataFrame(rows, "doc_id bigint, text string")
    extra = plain.withColumns({name: F.concat(F.lit(name), "doc_id") for name in NAMES})
    expected = {r.doc_id: r.asDict() for r in operator(plain).collect()}
    found = operator(extra).collect()
    assert len(found) == len(expected)
    for row in found:
        assert row.asDict() == expected[row.doc_id] | {name: f"{name}{row.doc_id}" for name in NAMES}
