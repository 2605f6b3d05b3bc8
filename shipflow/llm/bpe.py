"""Byte-pair encoding with word ends, and back, with a segment tree over the pairs of a word.

A word's leaves are its adjacent pairs, each with its merge rank; an inner node holds the lowest rank
below it, leftmost first. The root is thus the next merge, and a merge changes three leaves and
their ancestors, so a word of n symbols takes n log n steps however long it is.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from .words import schema_with

#: Distinct words that a task remembers the ids of; about 400 bytes each.
REMEMBERED = 200_000
#: Bytes of the longest words that are encoded many at a time, and how many.
SHORT = 32
TOGETHER = 10_000
#: Characters of the texts that are encoded together, unless one text is longer.
PORTION = 2_000_000

_NO_MERGE = 1 << 62
#: Latin text with common punctuation, without raised digits and fractions. Lower case is all the
#: normalisation that it needs, and in it \\w means letters, digits and the underscore.
_PLAIN = re.compile("[\t\n\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]*")


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """`symbols` after all merges, lowest rank first and leftmost among equals. merges: pair -> (rank, merged symbol)."""
    n = len(symbols)
    if n < 2:
        return symbols
    width = 1 << (n - 2).bit_length()
    found = merges.get
    leaves = [pair[0] * width + i if pair else _NO_MERGE for i, pair in enumerate(map(found, zip(symbols, symbols[1:])))]
    levels = [leaves + [_NO_MERGE] * (width - len(leaves))]
    while len(levels[-1]) > 1:
        levels.append(list(map(min, levels[-1][::2], levels[-1][1::2])))
    tree = [_NO_MERGE]
    for level in reversed(levels):
        tree += level
    symbols, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    while (lowest := tree[1]) != _NO_MERGE:
        left = lowest % width
        right = after[left]
        symbols[left] = found((symbols[left], symbols[right]))[1]
        symbols[right] = -1
        following = after[left] = after[right]
        if following < n:
            before[following] = left
        changed = [(right, n), (left, following)] if right < width else [(left, following)]
        if before[left] >= 0:
            changed.append((before[left], left))
        for i, other in changed:
            pair = found((symbols[i], symbols[other])) if other < n else None
            value = pair[0] * width + i if pair else _NO_MERGE
            i += width
            while tree[i] != value:
                tree[i] = value
                if i == 1:
                    break
                value = min(value, tree[i ^ 1])
                i >>= 1
    return [s for s in symbols if s >= 0]


def merge_pairs_of_many(symbols: np.ndarray, table: Merges) -> np.ndarray:
    """merge_pairs for many short words at once: one column of `symbols` for each, filled up with -1.

    The words' trees lie side by side, and each step makes the next merge of every word that has one.
    """
    length, many = symbols.shape
    width = 1 << max(length - 2, 0).bit_length()
    symbols = np.concatenate([symbols, np.full((width + 1 - length, many), -1)]) if width >= length else symbols.copy()
    end = len(symbols)  # the row after the last one stands for no symbol
    symbols = np.concatenate([symbols, np.full((1, many), -1)])
    place = np.arange(width)[:, None]
    ranks = table.ranks(symbols[:width], symbols[1 : width + 1])
    tree = np.full((2 * width, many), _NO_MERGE)
    tree[width:] = np.where(ranks < _NO_MERGE, ranks * width + place, _NO_MERGE)
    for i in range(width - 1, 0, -1):
        np.minimum(tree[2 * i], tree[2 * i + 1], out=tree[i])
    after = np.repeat(np.arange(1, end + 2)[:, None], many, axis=1)
    before = after - 2
    word = np.flatnonzero(tree[1] < _NO_MERGE)
    while len(word):
        rank, left = np.divmod(tree[1, word], width)
        right = after[left, word]
        following = np.minimum(after[right, word], end)
        symbols[left, word] = table.merged[rank]
        symbols[right, word] = -1
        after[left, word] = following
        before[following, word] = left
        previous = before[left, word]
        has_previous = previous >= 0
        gone = right < width
        for leaf, of, first, second in (
            (right[gone], word[gone], None, None),
            (left, word, left, following),
            (previous[has_previous], word[has_previous], previous[has_previous], left[has_previous]),
        ):
            value = np.full(len(of), _NO_MERGE)
            if first is not None:
                ranks = table.ranks(symbols[first, of], symbols[second, of])
                value = np.where(ranks < _NO_MERGE, ranks * width + leaf, _NO_MERGE)
            node = leaf + width
            tree[node, of] = value
            for _ in range(width.bit_length() - 1):
                value = np.minimum(value, tree[node ^ 1, of])
                node = node >> 1
                tree[node, of] = value
        word = word[tree[1, word] < _NO_MERGE]
    return symbols


class Merges:
    """The merges as sorted arrays, to look many pairs up at once."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array([(a << 32) | b for a, b in merges], np.int64)
        ranks, merged = np.array(list(merges.values()), np.int64).reshape(-1, 2).T
        self.merged = np.zeros(len(ranks), np.int64)
        self.merged[ranks] = merged
        order = np.argsort(pairs)
        self.pairs, self.rank = np.append(pairs[order], _NO_MERGE), np.append(ranks[order], _NO_MERGE)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of symbols, _NO_MERGE for those that don't merge or have a symbol of -1."""
        pair = np.where((left < 0) | (right < 0), -1, (left << 32) | right)
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.rank[found], _NO_MERGE)


class WordCodec:
    """Encodes and decodes text by a tokenizer definition (the JSON text of a `tokenizers` file).

    The definition must be a BPE model with an end-of-word suffix that normalises by NFC, white space and
    lower case, splits words by one pattern and merges over bytes.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = self.vocabulary
        self.merges = {(ids[a], ids[b]): (rank, ids[a.removesuffix(self.suffix) + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = np.full(1 + max([*self.vocabulary.values(), *self.special.values()]), "", object)
        for token, i in (self.vocabulary | self.special).items():
            self.tokens[i] = token
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else re.compile("(?!)")
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        plain = pattern.replace(r"[\p{L}]", r"[^\W\d_]").replace(r"[\p{N}]", r"\d").replace(r"[^\s\p{L}\p{N}]", r"(?:[^\w\s]|_)")
        self.plain_words = re.compile(plain).findall
        self.normalizer = Tokenizer.from_str(definition).normalizer
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.table = Merges(self.merges)
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves, the others for 256, 257, ...
        others = iter(range(256, 512))
        characters = [chr(b if b in kept else next(others)) for b in range(256)]
        self.inner = np.array([ids[c] for c in characters])
        self.last = np.array([ids[c + self.suffix] for c in characters])
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        if _PLAIN.fullmatch(text):
            return self.plain_words(text.lower())
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def encode_word(self, word: bytes) -> bytes:
        symbols = np.append(self.inner[np.frombuffer(word[:-1], np.uint8)], self.last[word[-1]]).tolist()
        return np.array(merge_pairs(symbols, self.merges), "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Add words to the known ones. When these are too many they begin anew, as frequent words soon come up again."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        data = {w: w.encode() for w in new}
        by_width: dict[int, list[str]] = {}
        for w, b in data.items():
            if len(b) > SHORT:
                self.known[w] = self.encode_word(b)
            else:
                by_width.setdefault(max(4, 1 << (len(b) - 1).bit_length()), []).append(w)
        for width, group in by_width.items():
            for start in range(0, len(group), TOGETHER):
                part = group[start : start + TOGETHER]
                sizes = np.array([len(data[w]) for w in part])
                raw = np.frombuffer(b"".join([data[w].ljust(width, b"\0") for w in part]), np.uint8).reshape(-1, width).T
                place = np.arange(width)[:, None]
                symbols = np.where(place < sizes - 1, self.inner[raw], np.where(place == sizes - 1, self.last[raw], -1))
                merged = merge_pairs_of_many(symbols, self.table).T
                kept = merged >= 0
                ids = merged[kept].astype("<u4").tobytes()
                ends = np.cumsum(kept.sum(axis=1)) * 4
                self.known.update(zip(part, map(ids.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        stretches = [self.marks.split(text) for text in texts]
        words = [[x if x in self.special else self.words(x) for x in parts] for parts in stretches]
        self.learn({w for parts in words for x in parts if isinstance(x, list) for w in x})
        ids = self.known.__getitem__
        return [b"".join([struct.pack("<I", self.special[x]) if isinstance(x, str) else b"".join(map(ids, x)) for x in parts]) for parts in words]

    def decode(self, ids: bytes) -> str:
        """The tokens of such ids, word ends included, with a space between them."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


def encode_documents(documents: DataFrame, definition_path: str) -> DataFrame:
    """`documents` with token_ids (binary, little-endian unsigned 32-bit) and decoded (string) in place of like-named columns.

    A null text counts as empty: no ids, an empty string. The tokenizer file at `definition_path` is read
    where this is called and sent to the tasks.
    """
    with open(definition_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    documents = documents.drop("token_ids", "decoded")
    place = documents.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec(definition.value)

        for batch in batches:
            sizes = np.cumsum([len(x.as_py() or "") + 1 for x in batch.column(place)])
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + PORTION)))
                part = batch.slice(start, end - start)
                ids = codec.encode([x or "" for x in part.column(place).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], [*batch.schema.names, "token_ids", "decoded"])
                start = end

    return documents.mapInArrow(encode, schema_with(documents, "token_ids binary, decoded string"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded documents."""
    return encoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def word_tokenizer_path() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
