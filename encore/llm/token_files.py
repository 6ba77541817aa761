"""Token ids in compressed files.

Ids are stored in blocks by patched frame of reference: each id is reduced by the block's minimum
and packed into as many bits as most of the block needs. The few ids that need more keep their low
bits in place, and a list of exceptions holds their places and high bits. A document's blocks are
one binary value beside an index of where each begins, so any stretch of it can be read alone.

A file set is a folder of Parquet files: `tokens` holds the encoded documents in ascending order of
doc_id, cut into numbered parts, and `parts` says how many ids come before each part. Spark writes
and commits both, so a lost task leaves nothing behind and any storage that Spark reaches will do.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.text import documents
from encore.sources.tables import work_dir

BLOCK = 1024
#: Share of a block's ids that fit into the packed width; the others are exceptions.
PACKED_SHARE = 0.97
END_ID = 2
_HEAD = np.dtype([("count", "<u2"), ("exceptions", "<u2"), ("minimum", "<u4"), ("width", "u1")])
#: Words a worker process meets before it forgets those it has not met since as many words earlier.
_CACHED_WORDS = 600_000
#: No token of a byte-level vocabulary with the usual split pattern reaches across such a place.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
#: The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the others
#: for those from 256 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE_SIGN = chr(_BYTE_SIGNS[ord(" ")])
#: Nor between a letter and a run of these signs at the end of a word.
_SIGNS = string.punctuation


def pack_block(ids: np.ndarray) -> bytes:
    """One block; ids are unsigned 32-bit and at most 65,535 of them."""
    low = ids.min()
    rest = ids - low
    usual = int(PACKED_SHARE * (len(rest) - 1))
    width = int(np.partition(rest, usual)[usual]).bit_length()
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    large = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.array([], dtype=int)
    head = np.array([(len(ids), len(large), low, width)], dtype=_HEAD)
    return b"".join([head.tobytes(), np.packbits(bits).tobytes(),
                     large.astype("<u2").tobytes(), (rest[large] >> np.uint32(width)).astype("<u4").tobytes()])


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at `start`."""
    head = np.frombuffer(data, _HEAD, 1, start)[0]
    count, n_large, width = int(head["count"]), int(head["exceptions"]), int(head["width"])
    at = start + _HEAD.itemsize
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=count * width).reshape(count, width)
    ids = bits.astype(np.uint32) @ (np.uint32(1) << np.arange(width, dtype=np.uint32)) if width else np.zeros(count, np.uint32)
    places = np.frombuffer(data, "<u2", n_large, at + size)
    ids[places] |= np.frombuffer(data, "<u4", n_large, at + size + 2 * n_large) << np.uint32(width)
    return ids + head["minimum"]


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of a document and the offsets at which they begin."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return b"".join(blocks), [0, *np.cumsum([len(b) for b in blocks[:-1]]).tolist()]


def unpack(data: bytes, starts: list[int]) -> np.ndarray:
    return np.concatenate([unpack_block(data, start) for start in starts])


class WordTokenizer(dict):
    """Encodes whole texts with a byte-level tokenizer, and maps each word it has met to its ids.

    Text is cut before single spaces between words, where such a tokenizer never joins anything, so
    the ids are those of the whole text. `_key` says how the table names its words. A word met for the first time is cut further,
    at a line break and before the signs that end it, as its parts are more likely known. A text that names
    a special token is encoded in one piece, and the name becomes that token's id, as the tokenizer has it. As
    the value of a broadcast variable the table lives as long as the worker process and serves all its tasks.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition, self.tokenizer, self.earlier = definition, None, {}

    def __missing__(self, word: str) -> bytes:
        if word in self.earlier:
            ids = self.earlier[word]
        elif word in ("", "\0") or word[0].isspace():
            raise KeyError("a space before white space")
        elif word.isalpha():  # one unit for the tokenizer's model, which takes half the time alone
            written = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids = array("I", [unit.id for unit in self.tokenizer.model.tokenize(_SPACE_SIGN + written)]).tobytes()
        else:
            text = word[1:] if word[0] == "\0" else " " + word
            before, line_break, after = text.partition("\n")
            stem = text.rstrip(_SIGNS)
            if line_break and before and after and not (before[-1].isspace() or after[0].isspace()):
                return self[_key(before)] + self[_key(line_break)] + self[_key(after)]  # such pairs seldom come back
            if len(stem) < len(text) and stem[-1:].isalpha():
                ids = self[_key(stem)] + self[_key(text[len(stem):])]
            else:
                ids = self._encoded(text)
        self[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if self.tokenizer is None:
            from tokenizers import Tokenizer
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.whole = ["\0", *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]
        if not text or any(name in text for name in self.whole):
            return np.frombuffer(self._encoded(text), dtype=np.uint32)
        if len(self) > _CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        first, *words = text.split(" ")
        try:
            ids = b"".join(map(self.__getitem__, [_key(first), *words]))
        except KeyError:  # white space side by side is joined with each other
            ids = b"".join([self["\0" + part] for part in _WORD_START.split(text)])
        return np.frombuffer(ids, dtype=np.uint32)


def _key(text: str) -> str:
    """A word's name in the table: without the single space before it, or with a zero where there is none."""
    return text[1:] if text[:1] == " " and text[1:2].strip() else "\0" + text


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode the documents, each followed by `end_id`, into a new file set.

    `tokenizer` is the definition file of a byte-level tokenizer, by default byte_bpe_50k.json in the
    folder TOKENIZER_DIR names. A null text counts as empty. Null ids come first; rows with the same id
    stand side by side in the order of their texts. Only doc_id and text are stored.
    """
    definition = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(definition))

    def encode(batches):
        words, sent = shared.value, 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at:at + 256]
                ids = [np.append(x, np.uint32(end_id)) for x in (words.encode(text or "") for text in rows["text"])]
                blocks, starts = zip(*map(pack, ids))
                sizes = np.array([len(x) for x in ids])
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "offset": sent + sizes.cumsum() - sizes,
                                    "n_tokens": sizes, "block_starts": starts, "blocks": blocks})
                sent += sizes.sum()

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInPandas(encode, "doc_id long, offset long, n_tokens long, block_starts array<long>, blocks binary") \
        .withColumn("part", F.spark_partition_id()).write.option("compression", "none").parquet(f"{folder}/tokens")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    docs.sparkSession.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")) \
        .select("part", F.coalesce(before, F.lit(0)).alias("start")).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, block_starts, blocks) of a file set; start counts the ids of all documents before."""
    parts = spark.read.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/tokens").join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "block_starts", "blocks")


def ids_crc32() -> Column:
    """CRC-32 of a document's ids as little-endian unsigned 32-bit integers, from its blocks."""
    @F.pandas_udf("long")
    def crc32(blocks: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(unpack(b, s).astype("<u4").tobytes()) for b, s in zip(blocks, starts)], dtype="int64")

    return crc32("blocks", "block_starts")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents to a new file set and describe each one from what the files hold."""
    folder = work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer)
    return read_tokens(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", ids_crc32().alias("ids_crc32"))


def run_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Place, length and checksum of every document's token ids in the files written for the table."""
    return token_digests(documents(spark, location))
