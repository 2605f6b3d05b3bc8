"""Words, shingles and their 64-bit hashes, computed on a document's UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return is part of a word.
SPACED = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII letters, digits and all other scripts are part of a word; ASCII punctuation and controls are not.
PUNCTUATED = bytes(b for b in range(128) if not chr(b).isalnum())


class Words:
    """Splits UTF-8 bytes into words at `separators` (ASCII bytes) and hashes them; with `lower`, A-Z count as a-z."""

    def __init__(self, separators: bytes = SPACED, lower: bool = True):
        table = bytearray(range(256))
        if lower:
            table[65:91] = table[97:123]
        for b in separators:
            table[b] = 0x20
        self.table = bytes(table)

    def split(self, data: bytes) -> list[bytes]:
        return data.translate(self.table).split()

    def hashes(self, data: bytes) -> np.ndarray:
        words = self.split(data)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers, so that any bits of a hash can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of `length` consecutive hashes; order matters."""
    n = len(hashes) - length + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        total = total * _ODD + hashes[i : i + n]
    return mix(total)


def spans(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run of hashes from `first` up to `end`, of any lengths; order matters."""
    powers = np.cumprod(np.full(len(hashes) + 1, _ODD))
    inverse = np.cumprod(np.full(len(hashes) + 1, np.uint64(pow(int(_ODD), -1, 1 << 64))))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    return mix((total[end] - total[first]) * inverse[first])


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct runs of `length` words; a shorter text is one run, an empty text none."""
    if not len(hashes):
        return hashes
    return np.unique(runs(hashes, min(length, len(hashes))))


def documents_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, bytes]]:
    """(id, UTF-8 text) of a batch whose first two columns are these; a null text is empty."""
    texts = batch.column(1).cast(pa.binary())
    for key, text in zip(batch.column(0).to_pylist(), texts):
        yield key, text.as_py() or b""


def schema_with(documents: DataFrame, columns: str) -> StructType:
    """The schema of `documents` with more columns, given as DDL."""
    return StructType(documents.schema.fields + StructType.fromDDL(columns).fields)


def free_name(documents: DataFrame, name: str) -> str:
    """`name`, or `name` behind as many underscores as it takes for `documents` not to have such a column."""
    taken = {column.lower() for column in documents.columns}
    while name in taken:
        name = f"_{name}"
    return name
