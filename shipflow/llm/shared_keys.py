"""Find the keys that several documents share, without gathering a hot key in one task.

Every document files itself under many 64-bit keys (hashes of sentence runs, set segments, byte
strings). Sorting such postings row by row in the JVM costs far more than the data is worth, so
tasks keep them in arrays: each task sorts a bounded number of postings, settles keys repeated
among its own documents on the spot, and sends one posting for each of its keys to the key's
bucket. A key that a third of all documents hold therefore reaches its bucket once per task
block, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import documents_of

#: Postings sorted at once in a task, about 20 bytes each.
BLOCK = 1_000_000
#: Documents whose postings one bucket holds on average; the number of buckets grows with the table.
DOCUMENTS_PER_BUCKET = 2_000

_SENT = "bucket int, keys array<bigint>, docs array<bigint>, places array<int>, met_docs array<bigint>, met_places array<int>, met_firsts array<bigint>, met_first_places array<int>"
FOUND = "doc_id bigint, place int, first_doc bigint, first_place int"

KeysOf = Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def bucket_count(documents: DataFrame) -> int:
    """Buckets for work spread by key; the count of a Parquet table comes from its footers."""
    return max(48, documents.count() // DOCUMENTS_PER_BUCKET)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """The values of a list column, one after another."""
    parts = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _send(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, buckets: int) -> pa.RecordBatch:
    order = np.argsort(keys, kind="stable")  # documents come in ascending order, so each key's first is its smallest
    own = keys, docs, places
    keys, docs, places = keys[order], docs[order], places[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(keys)))
    met = np.repeat(size > 1, size)
    firsts, first_places = np.repeat(docs[first], size), np.repeat(places[first], size)
    # Within a bucket postings go in the order of documents, which packs better than the order of keys.
    mine = np.sort(order[first])
    bucket = (((own[0][mine] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.uint32)
    mine, bucket = mine[np.argsort(bucket, kind="stable")], np.sort(bucket)
    bounds = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint32))
    sent = [own[0][mine].view(np.int64), own[1][mine], own[2][mine]]
    spread = np.linspace(0, int(met.sum()), buckets + 1).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(buckets, dtype=np.int32)), *(lists(x, bounds) for x in sent), lists(docs[met], spread), lists(places[met], spread), lists(firsts[met], spread), lists(first_places[met], spread)],
        ["bucket", "keys", "docs", "places", "met_docs", "met_places", "met_firsts", "met_first_places"],
    )


def shared_keys(documents: DataFrame, keys_of: KeysOf, buckets: int) -> DataFrame:
    """(doc_id, place, first_doc, first_place) for every place of a document whose key another place also has.

    `documents` holds an integer id and a text; `keys_of(text)` returns distinct or repeated keys
    and their places, in ascending order. `first_doc` and `first_place` are the earliest known place of the key:
    equal to doc_id and place for the first one of all, earlier for all others. A place can come
    back more than once.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray, np.ndarray]] = []
        count = 0

        def block() -> pa.RecordBatch:
            held.sort(key=lambda x: x[0])
            docs = np.repeat(np.array([d for d, _, _ in held], np.int64), [len(k) for _, k, _ in held])
            return _send(np.concatenate([k for _, k, _ in held]), docs, np.concatenate([p for _, _, p in held]).astype(np.int32), buckets)

        for batch in batches:
            for doc, text in documents_of(batch):
                keys, places = keys_of(text)
                if len(keys):
                    held.append((doc, keys, places))
                    count += len(keys)
                if count >= BLOCK:
                    yield block()
                    held.clear()
                    count = 0
        if held:
            yield block()

    def meet(table: pa.Table) -> pa.Table:
        keys, docs, places = flat(table["keys"]), flat(table["docs"]), flat(table["places"])
        order = np.lexsort((docs, keys))
        keys, docs, places = keys[order], docs[order], places[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(keys)))
        met = np.repeat(size > 1, size)
        here = docs, places, np.repeat(docs[first], size), np.repeat(places[first], size)
        there = (table[name] for name in ("met_docs", "met_places", "met_firsts", "met_first_places"))
        found = np.stack([np.concatenate([flat(a), b[met]]) for a, b in zip(there, here)])
        found = found[:, np.lexsort(found[::-1])]
        keep = np.ones(found.shape[1], bool)
        keep[1:] = (found[:, 1:] != found[:, :-1]).any(axis=0)
        doc, place, first_doc, first_place = found[:, keep]
        return pa.table({"doc_id": doc.astype(np.int64), "place": place.astype(np.int32), "first_doc": first_doc.astype(np.int64), "first_place": first_place.astype(np.int32)})

    return documents.mapInArrow(send, _SENT).groupBy("bucket").applyInArrow(meet, FOUND)
