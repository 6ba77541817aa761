"""Encoding word by word against the library's encoding of whole texts. All texts are made up."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from encore.llm import sentence_pieces

SIGNS = ["a", "the", "Word", " ", "  ", "   ", "\n", "\t", "▁", "é", "中", "😀", "<s>", "<0x0A>", "\0", ".", "12", " ", "　"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(spark, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_CACHED_WORDS", 50)
    rng = random.Random(5)
    texts = [None, "", " ", "  ", "a ", " a", "long word " * 20000, "x" * 3000,
             *("".join(rng.choices(SIGNS, k=rng.randint(1, 12))) for _ in range(3000))]
    docs = spark.createDataFrame([(i % 2900, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    found = sentence_pieces.encoded(docs)
    got = found.withColumn("decoded", sentence_pieces.decoded(spark, F.col("ids"))).collect()
    assert len(got) == len(texts)
    for r in got:
        want = library.encode(r.text or "")
        assert r.ids == want and r.decoded == library.decode(want), repr(r.text)
    assert sentence_pieces.encoded(docs.limit(0)).count() == 0


def test_frequent_words(spark):
    docs = spark.createDataFrame([("b a b",), ("a  c b",), (None,), ("",)], "text string")
    assert sentence_pieces.frequent_words(docs, 10) == ["b", "a"] and sentence_pieces.frequent_words(docs, 1) == ["b"]


def test_digests_of_the_table(spark, tiny, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    got = sentence_pieces.run_sentence_pieces(spark, tiny).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
