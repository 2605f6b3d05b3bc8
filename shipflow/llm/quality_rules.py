"""Quality rules run as a short-circuit cascade, cheapest rejection first.

A document that one rule rejects needs no further rule. Which order costs least depends on the corpus:
the rules' cost and how often each one rejects are measured on a sample, and the rules then run in
descending order of rejections per second. The order changes the cost alone, never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACED, Words, runs, schema_with

#: Documents, about, on which costs and rejections are measured.
SAMPLE = 1_000

_SYMBOLS = b"#*$%&|<>"
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_SPACED = Words(lower=False)

#: True rejects. Each takes the whole text as a string and as its words in UTF-8, of which there is at least one.
Rule = Callable[[str, list[bytes]], bool]


def many_symbols(text: str, words: list[bytes]) -> bool:
    """More than one symbol for every five words: markup, tables or noise instead of prose."""
    data = text.encode()
    return 5 * (len(data) - len(data.translate(None, _SYMBOLS))) > len(words)


def odd_word_length(text: str, words: list[bytes]) -> bool:
    """Words of under 2 or over 20 bytes on average: single letters, or codes and addresses."""
    total = sum(map(len, words))
    return not 2 * len(words) <= total <= 20 * len(words)


def shouting(text: str, words: list[bytes]) -> bool:
    """Most words are in capitals."""
    return 2 * sum(map(str.isupper, text.split())) > len(words)


def few_letters(text: str, words: list[bytes]) -> bool:
    """Under 60% of the words hold a letter; everything beyond ASCII counts as one."""
    return 10 * sum(bool(w.translate(None, _NO_LETTERS)) for w in words) < 6 * len(words)


def repeated_lines(text: str, words: list[bytes]) -> bool:
    """Over half of the lines with words repeat an earlier one."""
    lines = [x for x in text.split("\n") if x.strip()]
    return 2 * (len(lines) - len(set(lines))) > len(lines)


def trailing_dots(text: str, words: list[bytes]) -> bool:
    """Over 30% of the lines break off with an ellipsis, as previews do."""
    lines = [x for x in text.split("\n") if x.strip()]
    return 10 * sum(x.rstrip().endswith(("...", "…")) for x in lines) > 3 * len(lines)


def compressible(text: str, words: list[bytes]) -> bool:
    """Shrinks to under an eighth: one phrase over and over."""
    data = text.encode()
    return 8 * len(zlib.compress(data, 1)) < len(data)


RULES: dict[str, Rule] = {f.__name__: f for f in (many_symbols, odd_word_length, shouting, few_letters, repeated_lines, trailing_dots, compressible)}


def measured_order(documents: DataFrame, rules: dict[str, Rule], sample: int = SAMPLE) -> list[str]:
    """Rule names by rejections per second on a sample, highest first."""
    total = documents.count()
    if not total:
        return list(rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if words := _SPACED.split((text or "").encode()):
                    for name, rule in rules.items():
                        began = time.perf_counter()
                        rejected[name] += rule(text, words)
                        spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(rules), "seconds": list(spent.values()), "rejected": list(map(float, rejected.values()))})

    part = documents.select("text").sample(min(1.0, sample / total), seed=1)
    measured = part.mapInArrow(measure, "rule string, seconds double, rejected double").groupBy("rule").agg(F.sum("rejected").alias("n"), F.sum("seconds").alias("s"))
    worth = {r.rule: (r.n + 0.5) / (r.s + 1e-6) for r in measured.collect()}
    return sorted(rules, key=lambda name: -worth.get(name, 0))


def base_counts(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbols, repeated lines, words in three-word windows that occur twice or more)."""
    data = text.encode()
    spaces = len(data) - len(data.translate(None, SPACED))
    lines = [x for x in data.split(b"\n") if x.strip()]
    n = len(words)
    covered = 0
    if n > 3:
        window = runs(_SPACED.hashes(data), 3)
        order = np.argsort(window)
        same = window[order[1:]] == window[order[:-1]]
        again = np.zeros(n - 2, bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        inside = np.zeros(n, bool)
        for i in range(3):
            inside[i : n - 2 + i] |= again
        covered = int(inside.sum())
    return n, len(text) - spaces, len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), covered


COLUMNS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean"


def judge_documents(documents: DataFrame, rules: dict[str, Rule] | None = None, min_words: int = 50) -> DataFrame:
    """Every row of `documents` with its counts and verdict (COLUMNS) in place of like-named columns.

    base_failed: under `min_words` words, or over half of the words in repeated three-word windows. kept:
    neither base_failed nor rejected by a rule. Words are separated by ASCII white space. A null text
    counts as empty: no words, base_failed.
    """
    rules = RULES if rules is None else rules
    order = [rules[name] for name in measured_order(documents, rules)]
    added = [c.split()[0] for c in COLUMNS.split(", ")]
    documents = documents.drop(*added)
    place = documents.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(place):
                text = text.as_py() or ""
                words = _SPACED.split(text.encode())
                counts = base_counts(text, words)
                failed = counts[0] < min_words or 2 * counts[4] > counts[0]
                rows.append((*counts, failed, not failed and not any(rule(text, words) for rule in order)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5 + [pa.array([], pa.bool_())] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return documents.mapInArrow(judge, schema_with(documents, COLUMNS))
