"""Find benchmark phrases in documents with an FM-index for each shard of the corpus.

Every benchmark item gives its runs of `words` consecutive words, or all its words if it has fewer. A
task indexes a shard of its documents at a time and searches all phrases in it. The index's alphabet
is the benchmark's vocabulary: any other word ends a phrase, and so do stretches of known words
shorter than the shortest phrase, which are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fm_index import FmIndex
from .words import PUNCTUATED, Words

#: Words of one shard, unless a single document has more.
SHARD_WORDS = 1_000_000
#: Benchmark words searched in one pass over the documents; a larger benchmark takes more passes.
PASS_WORDS = 2_000_000

_SPLIT = Words(PUNCTUATED)


@dataclass
class Phrases:
    """Distinct phrases of a part of the benchmark: their words as codes, by length, with the items that hold them."""

    codes: dict[bytes, int]
    by_length: list[tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, items: list[tuple[str, list[bytes]]], words: int) -> Phrases:
        codes: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            symbols = [codes.setdefault(w, len(codes) + 1) for w in text]
            for i in range(max(1, len(symbols) - words + 1)):
                holders.setdefault(tuple(symbols[i : i + words]), set()).add(item)
        lengths = sorted({len(p) for p in holders})
        groups = [[p for p in holders if len(p) == n] for n in lengths]
        return cls(codes, [(np.array(g, np.int64), [sorted(holders[p]) for p in g]) for g in groups])


def _passes(benchmark: DataFrame, words: int) -> Iterator[Phrases]:
    """The benchmark in parts of bounded size."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if text := _SPLIT.split((row[1] or "").encode()):
            held.append(("" if row[0] is None else row[0], text))
            size += len(text)
        if size >= PASS_WORDS:
            yield Phrases.of(held, words)
            held, size = [], 0
    yield Phrases.of(held, words)


def occurrences(documents: list[np.ndarray], phrases: Phrases) -> Iterator[tuple[np.ndarray, int, list[list[str]], np.ndarray]]:
    """(start positions, length, items of all phrases of this length, phrase of each position) over the documents' codes.

    Positions count words through all documents, with one between documents.
    """
    text = np.concatenate([np.append(d, 0) for d in documents])
    known = np.concatenate([[False], text > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= min((p.shape[1] for p, _ in phrases.by_length), default=1)
    starts, ends = starts[long], ends[long]
    if not len(starts) or not phrases.by_length:
        return
    sizes = ends - starts + 1  # with the word after the stretch, which separates it from the next
    first = np.cumsum(sizes) - sizes
    origin = np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)
    kept = text[origin] + 1
    kept[first + sizes - 1] = 1
    index = FmIndex(kept)
    for group, items in phrases.by_length:
        low, high = index.search(group + 1)
        count = high - low
        phrase = np.repeat(np.arange(len(group)), count)
        rows = np.arange(int(count.sum())) + np.repeat(low - (np.cumsum(count) - count), count)
        yield origin[index.locate(rows)], group.shape[1], items, phrase


def find_contamination(documents: DataFrame, benchmark: DataFrame, words: int = 13) -> DataFrame:
    """`documents` with what they share with `benchmark` (item_id, text), in place of like-named columns.

    n_words: words of the text, separated by ASCII characters other than letters and digits, A-Z in lower
    case. spans: array of (start, end), the merged runs of words that lie in a phrase's occurrence,
    end exclusive. items: ids, as strings, of the items with a phrase in the text, sorted; a null id is
    an empty string. A null text has no words.
    """
    documents = documents.drop("n_words", "spans", "items").withColumns(
        {"n_words": F.lit(0).cast("bigint"), "spans": F.expr("CAST(array() AS array<array<bigint>>)"), "items": F.expr("CAST(array() AS array<string>)")}
    )
    place = documents.columns.index("text")
    context = documents.sparkSession.sparkContext

    for part in _passes(benchmark, words):
        sent = context.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            phrases = sent.value

            def shard(rows: pa.RecordBatch, coded: list[np.ndarray]) -> pa.RecordBatch:
                sizes = np.array([len(c) for c in coded])
                first = np.cumsum(sizes + 1) - sizes - 1
                edge = np.zeros(int(sizes.sum()) + len(sizes) + 1, np.int64)
                held = [set(x) for x in rows.column(len(rows.schema) - 1).to_pylist()]
                for doc, earlier in enumerate(rows.column(len(rows.schema) - 2).to_pylist()):
                    for start, end in earlier:
                        edge[first[doc] + start] += 1
                        edge[first[doc] + end] -= 1
                for position, length, items, phrase in occurrences(coded, phrases):
                    np.add.at(edge, position, 1)
                    np.add.at(edge, position + length, -1)
                    doc = np.searchsorted(first, position, side="right") - 1
                    for d, p in np.unique(np.stack([doc, phrase]), axis=1).T.tolist():
                        held[d].update(items[p])
                hit = np.concatenate([[0], edge.cumsum() > 0]).astype(np.int8)
                turns = np.flatnonzero(np.diff(hit))
                doc = np.searchsorted(first, turns[::2], side="right") - 1
                spans: list[list[list[int]]] = [[] for _ in coded]
                for d, start, end in zip(doc.tolist(), turns[::2].tolist(), turns[1::2].tolist()):
                    spans[d].append([start - int(first[d]), end - int(first[d])])
                return pa.RecordBatch.from_arrays(
                    [*rows.columns[:-3], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(map(sorted, held), pa.list_(pa.string()))],
                    rows.schema.names,
                )

            for batch in batches:
                coded, size, start = [], 0, 0
                for i, text in enumerate(batch.column(place).cast(pa.binary())):
                    found = _SPLIT.split(text.as_py() or b"")
                    coded.append(np.fromiter(map(phrases.codes.get, found, repeat(0)), np.int64, len(found)))
                    size += len(found)
                    if size >= SHARD_WORDS or i + 1 == batch.num_rows:
                        yield shard(batch.slice(start, len(coded)), coded)
                        coded, size, start = [], 0, i + 1

        documents = documents.mapInArrow(search, documents.schema)
    return documents


def contamination_report(found: DataFrame, percent: int = 5) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) of searched documents.

    A document is contaminated if at least `percent` of its words, and one at least, lie in benchmark phrases.
    """
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s[1] - s[0])")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)
    )
