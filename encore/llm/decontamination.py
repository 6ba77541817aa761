"""Finding and removing benchmark passages in training documents.

Every benchmark item is cut into windows of ten consecutive words (an item with fewer words is
one window). The windows are a broadcast set of 64-bit hashes. Each document's words pass over
it once, and a hash that is found is verified word by word against the benchmark, so that no
document is blamed for a collision.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import as_rows, documents, plain_words, text_hash, word_spans
from encore.sources.tables import load_table

WINDOW = 10
#: Benchmark words in one broadcast (about 30 bytes each); a larger benchmark is scanned in parts.
PART_WORDS = 5_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WindowIndex:
    """The windows of some benchmark items as sorted hashes that point into the items' words."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int = WINDOW):
        self.word_ids: dict[bytes, int] = {}
        flat: list[int] = []
        starts: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(items):
            length, first = min(window, len(words)), len(flat)
            flat += [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words]
            if length:
                starts.setdefault(length, []).extend((first + i, number) for i in range(len(words) - length + 1))
        self.item_ids = [item_id for item_id, _ in items]
        self.words = np.array(flat, dtype=np.uint64)
        self.tables = {}
        for length, pairs in starts.items():
            at, number = np.array(pairs).T
            hashes = self._hashes(self.words, length)[at]
            order = np.argsort(hashes, kind="stable")
            self.tables[length] = hashes[order], at[order], number[order]

    @staticmethod
    def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
        """One hash for each run of `length` ids."""
        count = max(0, len(ids) - length + 1)
        total = np.zeros(count, dtype=np.uint64)
        for i in range(length):
            total = total * _FACTOR + ids[i:i + count]
        return total

    def find(self, words: list[bytes]) -> tuple[list[int], list[int]]:
        """Positions of words inside any window, and the ids of the items they come from."""
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        hit, items = np.zeros(len(words), dtype=bool), set()
        for length, (hashes, at, number) in self.tables.items():
            found = self._hashes(ids, length)
            low = np.searchsorted(hashes, found)
            for i in np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == found):
                j = low[i]
                while j < len(hashes) and hashes[j] == found[i]:
                    if np.array_equal(self.words[at[j]:at[j] + length], ids[i:i + length]):
                        hit[i:i + length] = True
                        items.add(self.item_ids[number[j]])
                    j += 1
        return np.flatnonzero(hit).tolist(), sorted(x for x in items if x is not None)


def _scanner(spark: SparkSession, index: WindowIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("n_words long, hits array<int>, items array<long>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = plain_words(text)
            rows.append((len(words), *shared.value.find(words)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan


def _parts(benchmark: DataFrame, part_words: int):
    """Indexes over the benchmark items, each of about `part_words` words at most."""
    items, size = [], 0
    for item_id, text in benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        words = plain_words(text)
        if items and size + len(words) > part_words:
            yield WindowIndex(items)
            items, size = [], 0
        items.append((item_id, words))
        size += len(words)
    yield WindowIndex(items)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, hits (positions of words inside a benchmark
    window, ascending) and items (ids of the items they come from).

    A null or empty text has no words and no hits. Items without words are in no document. Words of
    an item without an id are hits, but name no item. Repeated items count once. Only doc_id and text
    are read, so other columns may have any name. Documents that are equal in both give equal rows.
    """
    spark, text = docs.sparkSession, docs["text"].cast("binary")
    scans = [docs.select("doc_id", text_hash(docs).alias("text_hash"), _scanner(spark, index)(text).alias("found"))
             .select("doc_id", "text_hash", "found.*") for index in _parts(benchmark, part_words)]
    if len(scans) == 1:
        return scans[0]
    # each scan saw every copy of a document, so copies are counted in one scan's share
    merged = reduce(DataFrame.unionAll, scans).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count(F.lit(1)) / len(scans)).cast("int").alias("copies"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """The documents without those that hold a benchmark window; columns and other rows stay as they are."""
    kept = as_rows(docs)
    for index in _parts(benchmark, part_words):
        found = _scanner(docs.sparkSession, index)(F.col("row.text").cast("binary"))
        kept = kept.filter(F.size(found["hits"]) == 0)
    return kept.select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """All documents, with the benchmark passages cut out of their texts; clean texts stay as they are."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([cut_words(text, found) for text, found in zip(texts, hits)], dtype=object)

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.array().cast("array<int>").alias("hits"))
    text = F.col("row.text").cast("binary")
    for index in _parts(benchmark, part_words):  # passages of different parts may overlap, so all are found before any is cut
        rows = rows.withColumn("hits", F.array_union("hits", _scanner(docs.sparkSession, index)(text)["hits"]))
    return rows.select(F.col("row").withField("text", cut(text, F.array_sort("hits"))).alias("row")).select("row.*")


def cut_words(text: bytes | None, hits: list[int]) -> str | None:
    """The text without the words at the given positions and what stands between two of them."""
    if text is None:
        return None
    spans = [m.span() for m in word_spans(text)] if len(hits) else []
    kept, at, last = [], 0, -2
    for number in hits:
        start, end = spans[number]
        if number != last + 1:
            kept.append(text[at:start])
        at, last = end, number
    return b"".join([*kept, text[at:]]).decode()


def run_benchmark_decontamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of which items."""
    found = benchmark_hits(documents(spark, location), load_table(spark, location, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
