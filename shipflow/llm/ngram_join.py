"""Exact Jaccard join of documents on word n-grams, by partitioning the n-gram universe.

Two sets that overlap enough differ in few elements. Hash the universe of n-grams into segments:
if two sets differ in at most H elements and there are more than H segments, they agree exactly on
one segment at least. Filing every document under the contents of each of its segments finds every
pair that can link, and only those pairs are verified. Where segments would hold too few elements
to tell texts apart, fewer and larger segments are used, and a document is also filed under each
segment with one element deleted: agreement up to one element on either side counts double towards
H. `allocation` picks the cheaper of the two for each size band.

Links are verified on whole sets. Groups are verified in blocks of bounded size, block against
block, so a group of any size is compared in full without meeting in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.operators.graph import connected_components

from .shared_keys import bucket_count, shared_keys
from .spanning import spanning_edges
from .words import SPACED, Words, documents_of, mix, shingle_set

NONE = np.zeros(0, np.uint64)
#: N-grams that a segment should hold on average; smaller ones are shared by unrelated texts.
SEGMENT_SIZE = 5
#: An n-gram is frequent if, among the documents that a task reads together, one in so many has it.
FREQUENT_SHARE = 500
#: The most frequent n-grams that tasks know of, 8 bytes each. They steer costs, not results.
FREQUENT = 100_000
#: Documents of one candidate group compared at once.
BLOCK = 1_024
#: Cells of the document-by-n-gram matrix held at once while verifying.
CELLS = 4_000_000


def allocation(largest: int, percent: int) -> tuple[int, int, int]:
    """(segments, how many of them also match up to one element, spare) for sets of at most `largest` elements.

    Sets that link differ in at most H elements, H = (100 - p) / (100 + p) of both sizes together.
    Exact segments count 1 and one-deletion segments 2 towards the H + 1 needed; `spare` more are had, so
    that a set can do without a few segments that hold next to nothing. An exact segment costs one
    entry, a one-deletion segment one entry more for each of its elements.
    """
    need = (100 - percent) * 2 * largest // (100 + percent) + 1
    spare = need // 6 + (need > 2)
    need += spare
    least = (need + 1) // 2
    choices = [(s + (need - s) * largest / s, s) for s in range(least, need + 1) if s == least or largest >= SEGMENT_SIZE * s]
    segments = min(choices)[1]
    return segments, need - segments, spare


@lru_cache(maxsize=None)
def band(size: int, percent: int) -> tuple[int, int, int]:
    """(number, smallest size, largest size) of the size band; sets that link are in the same or the next band."""
    number, low = 0, 1
    while size > low * 100 // percent:
        number, low = number + 1, low * 100 // percent + 1
    return number, low, low * 100 // percent


def segment_keys(elements: np.ndarray, frequent: np.ndarray, number: int, largest: int, percent: int) -> np.ndarray:
    """The keys under which a set is filed in a size band.

    Segments that hold next to nothing besides `frequent` elements (sorted) are alike in unrelated texts.
    A set isn't filed under its smallest segments, up to a size at which they count no more than the
    spare ones. Segments that two sets have in common are equally small for both, so what the
    pair loses is within the spare count of the set that leaves out more, and one match remains.
    """
    segments, deleting, spare = allocation(largest, percent)
    segment = ((elements >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)  # ascending, as the elements are
    scrambled = mix(elements + np.uint64(number + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled)])
    bounds = np.searchsorted(segment, np.arange(segments + 1, dtype=np.uint64))
    contents = sums[bounds[1:]] - sums[bounds[:-1]]  # a sum, so that deleting one element is a subtraction
    salt = mix(np.arange(segments, dtype=np.uint64) * np.uint64(4096) + np.uint64(number))
    rare = np.ones(len(elements), bool)
    if len(frequent):
        rare = frequent[np.minimum(np.searchsorted(frequent, elements), len(frequent) - 1)] != elements
    size = np.diff(np.concatenate([[0], np.cumsum(rare)])[bounds])
    twice = np.arange(segments) < deleting
    inner = segment < deleting
    owner = segment[inner].astype(np.int64)
    keys = mix(np.concatenate([contents ^ salt, (contents[owner] - scrambled[inner]) ^ salt[owner]]))
    left_out = 0  # segments with fewer elements than this
    while left_out < largest and (1 + twice)[size <= left_out + twice].sum() <= spare:
        left_out += 1
    return keys[np.concatenate([size, size[owner] - rare[inner]]) >= left_out]


def document_keys(elements: np.ndarray, percent: int, frequent: np.ndarray = NONE) -> np.ndarray:
    """Keys in the set's own band, and in the next one where it may link with a larger set."""
    if not len(elements):
        return elements
    number, _, largest = band(len(elements), percent)
    keys = segment_keys(elements, frequent, number, largest, percent)
    if len(elements) * 100 // percent > largest:
        number, _, largest = band(largest + 1, percent)
        keys = np.concatenate([keys, segment_keys(elements, frequent, number, largest, percent)])
    return np.unique(keys)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set that it is linked with, through others or itself."""
    sizes = np.array([len(s) for s in sets])
    column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, CELLS // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        cells = np.zeros((len(sets), width), np.float32)
        cells[row[part], column[part] - low] = 1
        common += cells @ cells.T
    both = common.astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def similar_documents(documents: DataFrame, words: int = 4, percent: int = 85, separators: bytes = SPACED) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `documents` (its columns doc_id and text).

    Two documents link when their sets of `words`-word shingles, A-Z in lower case, have a Jaccard similarity
    of at least `percent` / 100. component_id is the smallest doc_id reachable over links. A text with
    fewer words is one shingle; a null or empty text has none and links with nothing. doc_id must be
    an integer without repeats.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    buckets = bucket_count(documents)

    def shingles_of() -> Callable[[bytes], np.ndarray]:
        split = Words(separators)
        return lambda text: shingle_set(split.hashes(text), words)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingles_of()
        for batch in batches:
            rows, sets = [], []
            for doc, text in documents_of(batch):
                s = shingles(text)
                sets.append(s)
                rows.append((doc, len(s), *(int(mix(s + np.uint64(i)).sum().view(np.int64)) for i in (1, 2))))
            if rows:
                value, count = np.unique(np.concatenate(sets), return_counts=True)
                often = value[count >= max(8, len(rows) // FREQUENT_SHARE)].view(np.int64)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([often.tolist(), *[None] * (len(rows) - 1)], pa.list_(pa.int64()))], ["doc_id", *content, "frequent"])

    content = ["n_shingles", "print_a", "print_b"]
    # Documents with equal sets form a class; its smallest document stands for all of them.
    profiles = documents.mapInArrow(profile, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, frequent array<bigint>").checkpoint()
    often = profiles.select(F.explode("frequent").alias("shingle")).groupBy("shingle").count().orderBy(F.desc("count"), "shingle").limit(FREQUENT)
    frequent = documents.sparkSession.sparkContext.broadcast(np.sort(np.array([r.shingle for r in often.collect()], np.int64).view(np.uint64)))
    classes = profiles.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("class_id"))
    member = profiles.join(classes, content, "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")).checkpoint()

    known: list[Callable[[bytes], np.ndarray]] = []

    def keys_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        if not known:
            known.append(shingles_of())
        keys = document_keys(known[0](text), percent, frequent.value)
        return keys, np.zeros(len(keys), np.int32)

    shared = shared_keys(documents, keys_of, buckets).where("doc_id > first_doc")
    # Near copies share many keys, whose first holders differ; a few edges connect them as well.
    shared = spanning_edges(shared.select(F.col("doc_id").alias("src"), F.col("first_doc").alias("dst")))
    candidates = (
        shared.withColumnsRenamed({"src": "doc_id", "dst": "first_doc"})
        .join(member.select("doc_id", F.col("class_id").alias("dst")), "doc_id")
        .join(member.select(F.col("doc_id").alias("first_doc"), F.col("class_id").alias("src")), "first_doc")
        .where("src <> dst")
        .select("src", "dst")
        .distinct()
        .checkpoint()
    )
    ends = candidates.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    groups = connected_components(ends, candidates).withColumnsRenamed({"vertex": "doc_id", "component": "candidate_group"})
    blocks = groups.groupBy("candidate_group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    def verify(table: pa.Table) -> pa.Table:
        shingles = shingles_of()
        table = table.select(["doc_id", "text", "candidate_group"]).sort_by([("candidate_group", "ascending"), ("doc_id", "ascending")])
        group = table["candidate_group"].to_numpy()
        bounds = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        docs = table["doc_id"].to_numpy()
        label = docs.copy()
        for low, high in zip(bounds[:-1], bounds[1:]):
            sets = [shingles(text) for _, text in documents_of(table.slice(low, high - low))]
            label[low:high] = docs[low:high][linked_groups(sets, percent)]
        return pa.table({"src": docs, "dst": label})

    # A group of several blocks is dealt out as every pair of its blocks, each pair in a task of its own.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        groups.join(blocks, "candidate_group")
        .select("doc_id", "candidate_group", "blocks", own.alias("own"), other.alias("other"))
        .withColumn("pair", F.when(F.col("blocks") > 1, F.xxhash64("candidate_group", F.least("own", "other"), F.greatest("own", "other"))))
        .withColumn("task", F.coalesce("pair", F.pmod(F.xxhash64("candidate_group"), F.lit(buckets))))
    )
    links = (
        documents.join(dealt, "doc_id")
        .select("doc_id", "text", "candidate_group", "task")
        .groupBy("task")
        .applyInArrow(verify, "src bigint, dst bigint")
        .where("src <> dst")
    )
    links = spanning_edges(links)
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct(), links)
    return member.join(linked.withColumnRenamed("vertex", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")
    )
