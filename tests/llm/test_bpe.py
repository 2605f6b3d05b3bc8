"""The codec against the tokenizers library, on sample documents and odd texts made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shipflow.llm.bpe import WordCodec, encode_documents, merge_pairs, token_digests, word_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_tokenizer_path())


def odd_texts():
    rng = random.Random(1)
    anything = lambda: chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(1, 0xD800), rng.randrange(0x10000, 0x1FFFF), 32]))
    latin = lambda: chr(rng.choice([rng.randrange(32, 0x250), 32]))
    texts = ["", "  ", "a<|endoftext|>b <|startoftext|>", " x\n\ty z\x1cq\x85r", "ΑΣ İI ǅ ß ﬁ", "é ́a", "it's I'LL 123 4½ ²_a_", "a" * 5000 + "'s" * 50, "日本語 한국어 \x00"]
    return texts + ["".join(latin() for _ in range(200)) for _ in range(100)] + ["".join(anything() for _ in range(60)) for _ in range(300)]


def test_ids_and_decoded_text_equal_the_library(spark, small_dir, library):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    texts = [r.text for r in documents.collect()] + odd_texts()
    frame = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id bigint, text string").repartition(3)
    rows = {r.doc_id: r for r in token_digests(encode_documents(frame, word_tokenizer_path())).collect()}
    for i, text in [*enumerate(texts), (-1, "")]:
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected = len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == expected


def test_words_merge_alike_alone_and_together():
    with open(word_tokenizer_path(), encoding="utf-8") as file:
        codec = WordCodec(file.read())
    rng = random.Random(7)
    words = {"".join(rng.choice("aeinrst'é") for _ in range(rng.randrange(1, 17))) for _ in range(3000)}
    codec.learn(words)
    assert all(codec.known[w] == codec.encode_word(w.encode()) for w in words)


def test_the_lowest_rank_merges_first_and_the_leftmost_among_equals():
    merges = {(1, 1): (1, 2), (2, 1): (0, 3)}
    assert merge_pairs([1, 1, 1, 1], merges) == [3, 1]
    assert merge_pairs([1], merges) == [1]


def test_an_empty_table_gives_no_rows(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id bigint, text string"), word_tokenizer_path()).count() == 0
