"""Scoring texts with a language model trained on the corpus itself.

The model predicts a text byte by byte from the bytes before, so words it has never seen get a
probability too. Counting is a grouping over all training documents. Tasks build the model in parts, so
it has the same order for a corpus of any size. The parts form one file, which Spark hands to each
executor once and whose tasks map the parts they need into memory.

A simpler model, word frequencies with a constant added, is scored beside it as a baseline. Frequent
words are looked up in a broadcast table of fixed size, the others by a join with all counts.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.ngram_trie import Trie, build_levels, packed
from encore.llm.text import documents, spaced_words
from encore.sources.tables import ensure_checkpoint_dir

ORDER = 6
#: The model has so many parts, and more where they would hold over PART_GRAMS n-grams each. An odd number spreads them evenly.
MIN_PARTS = 31
PART_GRAMS = 1_000_000
#: Words in the broadcast table of counts.
FREQUENT_WORDS = 200_000
END = b"\n"
_CHUNK_BYTES = 1 << 21
_FLUSH = 1 << 20


def byte_grams(texts: list[list[bytes]], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the texts, and how many there are of each text.

    A text is its words with single spaces and an end sign; before it stand order - 1 end signs.
    """
    lines = [b" ".join(words) + END for words in texts]
    sizes = np.array([len(line) for line in lines])
    data = np.frombuffer(b"".join(END * (order - 1) + line for line in lines), np.uint8)
    grams = np.zeros(len(data) - order + 1, dtype=np.uint64)
    for i in range(order):
        grams = (grams << np.uint64(8)) | data[i:i + len(grams)]
    own = np.ones(len(grams), dtype=bool)
    for end in np.cumsum(sizes + order - 1)[:-1]:
        own[end - order + 1:end] = False  # these end in the signs before the next text
    return grams[own], sizes


def _chunks(texts: pd.Series):
    """Lists of the texts' words, in pieces of about _CHUNK_BYTES."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(spaced_words(text))
        size += len(text or b"")
        if size > _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def corpus_counts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(word, gram, n): how often each word and each n-gram occurs in `text`; one of the two is null.
    The end of a text counts as a word, END."""
    def count(batches):
        words, grams = Counter(), []

        def rows():
            yield pd.DataFrame({"word": list(words.keys()), "gram": pd.NA, "n": list(words.values())})
            if grams:
                keys, place = np.unique(np.concatenate([g for g, _ in grams]), return_inverse=True)
                total = np.bincount(place, np.concatenate([n for _, n in grams])).astype(np.int64)
                yield pd.DataFrame({"word": None, "gram": keys.astype(np.int64), "n": total})
            words.clear()
            grams.clear()

        for batch in batches:
            for texts in _chunks(batch["text"]):
                for text in texts:
                    words.update(text)
                words[END] += len(texts)
                grams.append(np.unique(byte_grams(texts, order)[0], return_counts=True))
                if len(words) > _FLUSH // 4 or sum(len(g) for g, _ in grams) > 4 * _FLUSH:
                    yield from rows()
        yield from rows()

    return docs.select(F.col("text").cast("binary").alias("text")) \
        .mapInPandas(count, "word binary, gram long, n long").groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that an n-gram belongs to, by the two bytes before its last."""
    return (grams >> np.uint64(8)) % np.uint64(65536) % np.uint64(parts)


def train(counts: DataFrame, order: int = ORDER, part_grams: int = PART_GRAMS) -> CachedScores:
    """Build the model from the n-grams in `counts` and give it to all executors.

    Tasks build a trie for each part of the n-grams. Only the counts of byte pairs, 65536 at most, and one
    finished trie at a time are in the driver's memory, which appends them to a file.
    """
    spark, grams = counts.sparkSession, counts.filter("gram IS NOT NULL").select("gram", "n")
    table = grams.groupBy(F.col("gram").bitwiseAND(F.lit(65535)).alias("pair")).agg(F.sum("n").alias("n"), F.count("n").alias("grams")) \
        .orderBy("pair").toArrow()
    pairs = table["pair"].to_numpy().astype(np.uint64), table["n"].to_numpy().astype(float)
    parts = MIN_PARTS + 2 * (int(table["grams"].to_numpy().sum()) // (2 * part_grams))
    if not len(pairs[0]):
        pairs = np.array([int.from_bytes(END * 2)], dtype=np.uint64), np.ones(1)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        levels = build_levels(rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy().astype(float), order, pairs)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "trie": [packed(levels)]})

    gram = F.col("gram")
    part = F.shiftright(gram, 8).bitwiseAND(F.lit(65535)) % parts
    tries = grams.select(part.alias("part"), gram, "n").groupBy("part").applyInPandas(build, "part long, trie binary").checkpoint()
    path = Path(tempfile.mkdtemp(prefix="trie-"))
    path = path / f"{path.name}.bin"
    begins = {}
    with open(path, "wb") as file:
        file.write(packed(build_levels(*pairs, 2)))  # for n-grams of parts that have none
        for row in tries.toLocalIterator():
            begins[row.part] = file.tell()
            file.write(row.trie)
    spark.sparkContext.addFile(str(path))
    return CachedScores(path.name, order, parts, begins)


class CachedScores:
    """Scores of n-grams from tries that Spark has handed to the executors as a file.

    A table remembers the n-grams met last, one for each hash. As the value of a broadcast variable the
    object lives as long as the worker process, which opens each trie once for all its tasks.
    """

    _BITS = 21

    def __init__(self, file: str, order: int, parts: int, begins: dict[int, int]):
        self.file, self.order, self.parts, self.begins, self.tries = file, order, parts, begins, {}

    def _trie(self, part: int) -> Trie:
        if part not in self.tries:
            begin = self.begins.get(part)
            self.tries[part] = Trie(SparkFiles.get(self.file), 2 if begin is None else self.order, begin or 0)
        return self.tries[part]

    def _look_up(self, grams: np.ndarray) -> np.ndarray:
        scores, part = np.empty(len(grams)), _part(grams, self.parts).astype(np.int64)
        by_part = np.argsort(part, kind="stable")
        for places in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
            scores[places] = self._trie(int(part[places[0]])).log10(grams[places])
        return scores

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if not self.tries:
            self.grams, self.scores = np.full(1 << self._BITS, np.uint64(2 ** 64 - 1)), np.zeros(1 << self._BITS)
        slots = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._BITS)
        scores, new = self.scores[slots], self.grams[slots] != grams
        if new.any():
            missing, place = np.unique(grams[new], return_inverse=True)
            scores[new] = self._look_up(missing)[place]
            self.grams[slots[new]], self.scores[slots[new]] = grams[new], scores[new]
        return scores


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each row.

    `is_training` selects the documents to learn from. Scores are log10 probabilities of the whole text
    with its end. A null text is an empty one, of the end alone. Each row is scored for itself, so
    repeated rows and ids do no harm. Without training documents all words are unknown.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = corpus_counts(docs.filter(is_training)).checkpoint()
    model = spark.sparkContext.broadcast(train(counts))
    words = counts.filter("word IS NOT NULL").select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    shared = spark.sparkContext.broadcast(frequent)

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, others array<binary>")
    def score(batches: pd.Series) -> pd.DataFrame:
        scores, known, rows = model.value, shared.value, []
        for texts in _chunks(batches):
            grams, sizes = byte_grams(texts, scores.order)
            of_text = np.add.reduceat(scores(grams), np.cumsum(sizes) - sizes)
            for text, value in zip(texts, of_text):
                tokens = [*text, END]
                found = np.array([n for n in map(known.get, tokens) if n])
                others = [t for t in tokens if t not in known] if len(found) < len(tokens) else []
                rows.append((len(tokens), len(found), np.log10(found + 0.1).sum(), value, others))
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "others"])

    scored = docs.select("doc_id", score(F.col("text").cast("binary")).alias("s")) \
        .select("doc_id", "s.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    others = scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("word").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rest = others.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(n + 0.1)).alias("rest"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more"))
    each = float(np.log10(total + 0.1 * (distinct + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"), "score")


def run_language_model_scoring(spark: SparkSession, location: str) -> DataFrame:
    """Every document's probability under a model trained on nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = score_texts(documents(spark, location), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
