"""Remove passages that earlier documents already hold, found by runs of consecutive sentences.

From each sentence of a document, and back from each, a window is extended until it holds enough words, and
hashed. Windows with the same hash are joined over the whole corpus; the first place keeps its text, and
sentences that any later window covers are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .shared_keys import bucket_count, shared_keys
from .words import free_name, schema_with, spans

#: A sentence ends at . ! ? or their full-width forms before white space, or at a line feed; the white space belongs to it.
_SENTENCE = re.compile(r"(?:[^.!?。！？\n]+|[.!?]+(?![.!?\s]))*(?:[.!?。！？\n]+\s*|$)")


def sentences_of(text: str) -> list[str]:
    """The sentences of a text with the white space after them: joined, they are the text."""
    return [x for x in _SENTENCE.findall(text) if x]


def passages(words: np.ndarray, sentences: int, min_words: int, long_sentence: int) -> tuple[np.ndarray, np.ndarray]:
    """(first sentence, end) of the shortest passages that start and that end at each sentence, given the words in each.

    Together they cover every passage that two texts share: what is too short to start a passage within it lies
    in the one at its end.
    """
    n = len(words)
    total = np.concatenate([[0], np.cumsum(words)]).astype(np.int64)
    place = np.arange(n + 1)
    ends = np.maximum(place + sentences, np.searchsorted(total, total + min_words))
    starts = np.minimum(place - sentences, np.searchsorted(total, total - min_words, "right") - 1)
    alone = np.flatnonzero(np.asarray(words) >= long_sentence)
    first, end = np.concatenate([place, starts, alone]), np.concatenate([ends, place, alone + 1])
    fits = (first >= 0) & (end <= n)
    return np.divmod(np.unique(first[fits] * (n + 1) + end[fits]), n + 1)


def passage_keys(text: str, sentences: int, min_words: int, long_sentence: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the number of each of a text's passages."""
    words = [x.split() for x in sentences_of(text)]
    hashes = np.fromiter((xxh3_64_intdigest(" ".join(w)) for w in words), np.uint64, len(words))
    first, end = passages(np.fromiter(map(len, words), np.int64, len(words)), sentences, min_words, long_sentence)
    return spans(hashes, first, end), np.arange(len(first))


def dedup_passages(documents: DataFrame, sentences: int = 2, min_words: int = 16, long_sentence: int = 50) -> DataFrame:
    """`documents` without repeated passages; adds n_sentences and n_removed (in place of like-named columns).

    A passage is a run of at least `sentences` consecutive sentences with at least `min_words` words in all, or
    one sentence of at least `long_sentence` words, alike but for white space. First is the place in the document
    with the smallest doc_id, and the first one there. A null text stays null, with 0 sentences. doc_id must be a
    unique integer.
    """
    documents = documents.drop("n_sentences", "n_removed")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def keys_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        return passage_keys(text.decode(), sentences, min_words, long_sentence)

    later = shared_keys(texts, keys_of, bucket_count(texts)).where("first_doc < doc_id OR first_place < place")
    found = free_name(documents, "repeated")
    repeated = later.groupBy("doc_id").agg(F.collect_set("place").alias(found))
    joined = documents.join(repeated, "doc_id", "left").select(*documents.columns, found)
    place = documents.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, numbers in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                parts = sentences_of(text or "")
                gone: set[int] = set()
                if numbers:
                    first, end = passages(np.array([len(x.split()) for x in parts]), sentences, min_words, long_sentence)
                    gone.update(*map(range, first[numbers].tolist(), end[numbers].tolist()))
                texts.append("".join([x for i, x in enumerate(parts) if i not in gone]) if gone else text)
                counts.append(len(parts))
                removed.append(len(gone))
            columns = [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_sentences", "n_removed"])

    return joined.mapInArrow(cut, schema_with(documents, "n_sentences bigint, n_removed bigint"))
