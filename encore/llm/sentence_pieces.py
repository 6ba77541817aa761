"""Encoding texts with a SentencePiece model, and decoding them.

Such a model marks where words begin, and pieces of the models meant here hold marks only at their
start. So the ids of a text are those of its marked words, one after the other, and each distinct word
needs to be cut into pieces once only. Words that recur in the corpus are counted by Spark, encoded once
and given to all executors, as a table of limited size; nearly all others stand in one place, where the
task that meets them encodes them. Every text is then put together from the table by position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import documents

MARK = "▁"
#: Words in the table that all executors get.
FREQUENT_WORDS = 100_000
#: Further words that a worker process remembers.
_CACHED_WORDS = 600_000
_COUNTED_WORDS = 1_000_000
#: Texts that are encoded together, in characters.
_GROUP_CHARS = 2_000_000
_WORD_START = re.compile("(?<=[^ ]) ")


def marked_words(text: str) -> list[str]:
    """The words of a text that isn't empty, each without the mark before it; more marks before a word belong to it."""
    text = text.replace(MARK, " ")
    return _WORD_START.split(text) if "  " in text or text[0] == " " else text.split(" ")


def load(model: bytes):
    """The library's processor for a model whose pieces don't reach across the start of a word."""
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if processor.normalize(" a  b ") != MARK + " a  b ".replace(" ", MARK) or any(MARK in p.lstrip(MARK) for p in pieces):
        raise ValueError("words can't be encoded on their own with this model")
    return processor


class WordTable(dict):
    """The ids of marked words, as bytes. As the value of a broadcast variable it lives as long as the worker
    process and serves all its tasks; what these add is forgotten when it grows too large."""

    def __init__(self, model: bytes, frequent: list[str] = ()):
        super().__init__()
        self.model, self.processor = model, None
        self.learn(frequent)
        self.frequent, self.processor = dict(self), None  # the processor can't be sent

    def __reduce__(self):
        return _received, (self.model, self.frequent)

    def learn(self, words) -> None:
        if self.processor is None:
            self.processor = load(self.model)
            self[""] = array("i", [self.processor.piece_to_id(MARK)]).tobytes()  # a mark with nothing behind it
        words = [word for word in words if word]
        for word, ids in zip(words, self.processor.encode(words, num_threads=1)):
            self[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; words that are new to the table are encoded together."""
        words = [marked_words(text) if text else [] for text in texts]
        if len(self) > len(self.frequent) + _CACHED_WORDS:
            self.clear()
            self.update(self.frequent)
        self.learn({word for of_text in words for word in of_text if word not in self})
        return [b"".join(map(self.__getitem__, of_text)) for of_text in words]


def _received(model: bytes, frequent: dict[str, bytes]) -> WordTable:
    table = WordTable(model)
    table.frequent = frequent
    table.update(frequent)
    return table


def frequent_words(texts: DataFrame, limit: int = FREQUENT_WORDS) -> list[str]:
    """The words that occur most often in the column `text`, of those that occur more than once."""
    def count(batches):
        words = Counter()

        def rows():
            return pd.DataFrame({"word": pd.Series(list(words.keys()), dtype=object), "n": list(words.values())})

        for batch in batches:
            for text in batch["text"]:
                words.update(marked_words(text))
                if len(words) > _COUNTED_WORDS:
                    yield rows()
                    words.clear()
        yield rows()

    counts = texts.select("text").filter("text != ''").mapInPandas(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    return counts.orderBy(F.desc("n"), "word").limit(limit).toArrow()["word"].to_pylist()


def _groups(texts: pa.Array):
    """Lists of texts, of about _GROUP_CHARS characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > _GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def _model(path: str | None) -> bytes:
    return Path(path or Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def encoded(docs: DataFrame, model: str | None = None, name: str = "ids") -> DataFrame:
    """The documents with a column of token ids, which takes the place of one of that name.

    `model` is a SentencePiece file, by default piece_bpe_32k.model in the folder TOKENIZER_DIR names. There
    are no ids for the begin or end of a text. Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordTable(_model(model), frequent_words(docs)))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [of_text for group in _groups(texts) for of_text in shared.value.encode(group)]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))

    return docs.withColumn(name, encode(docs["text"]))


def decoded(spark: SparkSession, ids: Column, model: str | None = None) -> Column:
    """The text of token ids, as the library decodes them; null for null."""
    shared = spark.sparkContext.broadcast(_Decoder(_model(model)))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        texts = [shared.value(ids[start:end].tolist()) for start, end in zip(ends, ends[1:])]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)


class _Decoder:
    """Loads the model once for each worker process."""

    def __init__(self, model: bytes):
        self.model, self.processor = model, None

    def __call__(self, ids: list[int]) -> str:
        if self.processor is None:
            self.processor = load(self.model)
        return self.processor.decode(ids)


def run_sentence_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    ids = encoded(documents(spark, location).select("doc_id", "text")).select("doc_id", "ids")
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, F.col("ids")), 256).alias("decoded_sha256"))
