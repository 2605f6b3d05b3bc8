"""Remove byte strings that earlier documents hold, by sorting the suffixes that start them.

Sorting every suffix of a corpus together would move each text many times over. A string of `length` bytes
is instead filed under the smallest hash of its short pieces, which equal strings share and which
neighbouring strings mostly share too. Only stretches whose key another place also has are sent on,
and the suffixes that start in them are sorted there: a multikey quicksort, eight bytes to a
digit, down to a shallow depth, then a blind trie for each group that still agrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_keys import bucket_count, flat, lists, shared_keys
from .words import documents_of, mix

#: Bytes of the hashed pieces. Shorter ones recur by chance in unlike texts, which are then sorted for nothing; longer ones change more often along a text.
PIECE = 16
#: The depth of the multikey quicksort.
SHALLOW = 16
#: Bytes of text that a task gathers before it sends them on.
BLOCK = 16_000_000

_SENT = "bucket int, docs array<bigint>, starts array<int>, sizes array<int>, stretches binary, met_docs array<bigint>, met_starts array<int>, met_ends array<int>"


def _digits(data: bytes) -> np.ndarray:
    """At every position the eight bytes that start there, as a number that sorts like them."""
    return np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,)).astype(np.uint64) if len(data) > 7 else np.zeros(0, np.uint64)


def _pieces(data: bytes) -> np.ndarray:
    """A hash of the piece that starts at each position."""
    digits = _digits(data)
    return mix(digits[: 8 - PIECE] * np.uint64(0x9E3779B97F4A7C15) + digits[PIECE - 8 :])


def comparable(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """Which of the stretches that `data` joins, of these sizes, are filed under the key of another one."""
    if len(sizes) < 2:
        return np.zeros(len(sizes), bool)
    starts = np.cumsum(sizes) - sizes
    inside = np.stack([starts, starts + sizes - PIECE + 1], axis=1).ravel()
    least = np.minimum.reduceat(np.append(_pieces(data), np.uint64(0)), inside)[::2]
    _, key, count = np.unique(least, return_inverse=True, return_counts=True)
    return count[key] > 1


def stretches_of(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, start) of each stretch of consecutive strings of `length` bytes that are filed under the same key."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least = _pieces(data)
    span, wanted = 1, length - PIECE + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return mix(least[starts]), starts


def equal_suffixes(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """A number for each suffix of `data` in `starts`, the same for those that agree in their first `depth` bytes."""
    digits = _digits(data + bytes(8))
    group = np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))
    count = 1

    def split(*keys: np.ndarray) -> None:
        """Split the open groups by further keys and close those left with one suffix."""
        nonlocal open_, count
        keys = (group[open_], *keys)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        label = np.cumsum(new)
        group[open_[order]] = label + count
        size = np.bincount(label) if len(label) else label
        count += len(size)
        open_ = open_[order][size[label] > 1]

    for level in range(0, SHALLOW, 8):
        split(digits[starts[open_] + level])
    # Blind tries: the first suffix of a group is a path; the others leave it where they differ first.
    places = [*range(SHALLOW, depth - 7, 8), depth - 8]
    while len(open_):
        leads = np.concatenate([[True], group[open_[1:]] != group[open_[:-1]]])
        leader = open_[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
        branch = np.full(len(open_), depth)
        byte = np.zeros(len(open_), np.uint64)
        for place in reversed(places):
            own = digits[starts[open_] + place]
            differs = own ^ digits[starts[leader] + place]
            found = np.flatnonzero(differs)
            own, differs = own[found], differs[found]
            for i in reversed(range(8)):
                here = (differs >> np.uint64(56 - 8 * i)) & np.uint64(255) > 0
                branch[found[here]] = place + i
                byte[found[here]] = (own[here] >> np.uint64(56 - 8 * i)) & np.uint64(255)
        same = branch == depth
        group[open_[same]] = group[leader[same]] + len(starts) * 4 + count  # a leaf: these agree throughout
        open_, branch, byte = open_[~same], branch[~same], byte[~same]
        if len(open_):
            split(branch, byte)
    return group


class _Stretches:
    """The smallest document that holds each stretch, and where. Equal stretches of later documents are settled at once."""

    def __init__(self):
        self.first: dict[tuple[int, bytes], tuple[int, list[int]]] = {}
        self.met: list[tuple[int, int, int]] = []

    def add(self, stretch: tuple[int, bytes], doc: int, start: int) -> None:
        first, places = self.first.setdefault(stretch, (doc, []))
        if first == doc:
            places.append(start)
            return
        later, removed = (doc, [start]) if first < doc else (first, places)
        self.met += [(later, x, x + len(stretch[1])) for x in removed]
        if first > doc:
            self.first[stretch] = doc, [start]

    def rows(self) -> list[tuple[int, int, tuple[int, bytes]]]:
        return [(doc, start, stretch) for stretch, (doc, starts) in self.first.items() for start in starts]

    def settled(self) -> np.ndarray:
        """Rows of documents, starts and ends."""
        return np.array(self.met, np.int64).reshape(-1, 3).T


def find_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, text, spans): per row of `documents`, the bytes that lie in a repeated string of `length` bytes.

    A string counts as repeated if it also starts in a document with a smaller doc_id. spans are merged
    (start, end) pairs in bytes of the UTF-8 text, end exclusive, null if there are none. A null text
    is empty. doc_id must be a unique integer, `length` at least 24.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    buckets = bucket_count(texts)
    shared = shared_keys(texts, lambda data: stretches_of(data, length), buckets).groupBy("doc_id").agg(F.collect_set("place").alias("wanted"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Stretches()
        size = 0

        def block() -> pa.RecordBatch:
            rows, met = held.rows(), held.settled()
            keys = np.array([key for _, _, (key, _) in rows], np.uint64)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            docs, starts = np.array([r[:2] for r in rows], np.int64)[order].T
            spread = np.linspace(0, met.shape[1], buckets + 1).astype(np.int64)
            parts = [rows[i][2][1] for i in order]
            sizes = np.array([len(x) for x in parts], np.int32)
            codec = pa.Codec("zstd", compression_level=6)
            packed = [codec.compress(b"".join(parts[a:b]), asbytes=True) for a, b in zip(bounds[:-1], bounds[1:])]
            row = [pa.array(np.arange(buckets, dtype=np.int32)), lists(docs, bounds), lists(starts.astype(np.int32), bounds), lists(sizes, bounds), pa.array(packed, pa.binary())]
            row += [lists(met[0], spread), lists(met[1].astype(np.int32), spread), lists(met[2].astype(np.int32), spread)]
            return pa.RecordBatch.from_arrays(row, ["bucket", "docs", "starts", "sizes", "stretches", "met_docs", "met_starts", "met_ends"])

        for batch in batches:
            rows = sorted((x for x in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)) if x[2].is_valid), key=lambda x: x[0])
            for doc, text, wanted in rows:
                data = text.as_py()
                keys, starts = stretches_of(data, length)
                ends = np.append(starts[1:], len(data) - length + 1) + length - 1
                for i in np.searchsorted(starts, np.sort(wanted.values.to_numpy())).tolist():
                    start, end = int(starts[i]), int(ends[i])
                    held.add((int(keys[i]), data[start:end]), doc, start)
                    size += end - start
                if size > BLOCK:
                    yield block()
                    held, size = _Stretches(), 0
        if size:
            yield block()

    def sort(table: pa.Table) -> pa.Table:
        held = _Stretches()
        for docs, starts, sizes, packed in zip(*(table[name] for name in ("docs", "starts", "sizes", "stretches"))):
            ends = np.cumsum(sizes.values.to_numpy(), dtype=np.int64).tolist()
            data = pa.decompress(packed.as_py(), ends[-1], "zstd", asbytes=True) if ends else b""
            for doc, start, begin, end in zip(docs.as_py(), starts.as_py(), [0, *ends], ends):
                held.add((0, data[begin:end]), doc, start)
        rows, met = held.rows(), held.settled()
        docs, starts = np.array([r[:2] for r in rows], np.int64).reshape(-1, 2).T
        parts = [r[2][1] for r in rows]
        sizes = np.array([len(x) for x in parts], np.int64)
        # A stretch left alone under its key holds no string of another one.
        left = np.flatnonzero(comparable(b"".join(parts), sizes))
        docs, starts, sizes, parts = docs[left], starts[left], sizes[left], [parts[i] for i in left]
        count = sizes - length + 1
        within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        group = np.unique(equal_suffixes(b"".join(parts), np.repeat(np.cumsum(sizes) - sizes, count) + within, length), return_inverse=True)[1]
        doc = np.repeat(docs, count)
        smallest = np.full(int(group.max()) + 1 if len(group) else 0, np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, doc)
        later = doc > smallest[group]
        doc, place = doc[later], (np.repeat(starts, count) + within)[later]
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(place) > length)])[: len(doc)])
        last = np.append(new[1:], len(doc))[: len(new)] - 1
        columns = (doc[new], place[new], place[last] + length)
        return pa.table({name: np.concatenate([flat(table[f"met_{kind}"]), settled, column]).astype(np.int64) for name, kind, settled, column in zip(("doc_id", "start", "end"), ("docs", "starts", "ends"), met, columns)})

    found = (
        texts.join(shared, "doc_id", "left")
        .mapInArrow(send, _SENT)
        .groupBy("bucket")
        .applyInArrow(sort, "doc_id bigint, start bigint, end bigint")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    return texts.join(found, "doc_id", "left")


def removal_digests(repeats: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of texts and the spans to remove from them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for (doc, data), spans in zip(documents_of(batch), batch.column(2).to_pylist()):
                merged: list[list[int]] = []
                for span in spans or ():
                    if merged and span["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["end"])
                    else:
                        merged.append([span["start"], span["end"]])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            types = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return repeats.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
