"""Operators on tables where half of all rows are equal, and passages that overlap. All texts are made up."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm import decontamination, mixing, sharding, text


@pytest.fixture(scope="module")
def half_equal(spark):
    own = spark.range(10_000).select("id", F.concat(F.lit("own words of "), F.col("id")).alias("text"), F.lit("a").alias("source"))
    same = spark.range(10_000).select(F.lit(7).cast("long").alias("id"), F.lit("the same words again").alias("text"), F.lit("b").alias("source"))
    return own.unionByName(same).withColumnRenamed("id", "doc_id")


def test_copies_are_numbered(spark, monkeypatch):
    monkeypatch.setattr(text, "_RUN", 4)
    rows = spark.createDataFrame([(1, "a")] * 11 + [(1, None)] * 4 + [(None, "a")] * 5 + [(2, "b")], "x long, y string")
    got = Counter((r.x, r.y, r.copy) for r in text.numbered_copies(rows).collect())
    assert got == Counter((x, y, i) for x, y, n in ((1, "a", 11), (1, None, 4), (None, "a", 5), (2, "b", 1)) for i in range(1, n + 1))


def test_shards_of_equal_rows(spark, half_equal):
    rows = sharding.records(half_equal)
    balanced = sharding.rebalance(sharding.even_map(spark), sharding.slot_sizes(rows))
    loads = sharding.place(rows, balanced).groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("size").alias("rows")).collect()
    assert sum(r.rows for r in loads) == 20_000 and len(loads) == 8
    assert max(r.bytes for r in loads) <= 1.01 * min(r.bytes for r in loads)


def test_mix_of_equal_rows(half_equal):
    mixed = mixing.schedule(half_equal).groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(mixed) == 2 and all(abs(r.taken - r.target) <= 0.01 * r.target for r in mixed)
    taken = mixing.schedule(half_equal).agg(F.sum("copies")).first()[0]
    assert mixing.mix(half_equal).count() == taken


def plain_hits(document, items, window=10):
    """Positions of words inside any window of an item, by comparing every window with every place."""
    words, hits = re.findall("[a-z0-9]+", document.lower()), set()
    for item in items:
        item = re.findall("[a-z0-9]+", item.lower())
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hits.update(range(j, j + size))
    return words, sorted(hits)


def test_hits_and_cuts_whatever_the_parts(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(15)]
    items = [" ".join(words[:10]), " ".join(words[5:]), "w1 w2", *(" ".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(20))]
    texts = [" ".join(words), "x " + " ".join(words[3:]) + " y"] + [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = [plain_hits(t, items) for t in texts]
    for part_words in (10 ** 6, 12):
        found = {r.doc_id: r.hits for r in decontamination.benchmark_hits(docs, benchmark, part_words).collect()}
        assert found == {i: hits for i, (_, hits) in enumerate(want)}
        cut = decontamination.remove_passages(docs, benchmark, part_words).collect()
        assert {r.doc_id: r.text.split() for r in cut} == {
            i: [w for j, w in enumerate(ws) if j not in set(hits)] for i, (ws, hits) in enumerate(want)}
        assert {r.hits for r in cut} == {"kept"}
