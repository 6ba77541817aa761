"""The manifest against plain trees built level by level. All records are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from encore.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the siblings of its path and the digests along it."""
    siblings, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            run = range(place - place % 3, min(place - place % 3 + 3, len(level)))
            siblings[i] += [level[j] for j in run if j != place]
            at[i] = place // 3
        level = [digest("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    return level[0], siblings


@pytest.mark.parametrize("height", [1, 2, 8])
@pytest.mark.parametrize("sizes", [{"b": 29, None: 10, "é": 1, "a": 3, "": 2, "c": 28, "d": 4}, {"only": 12}, {"only": 1}, {"a": 1, "b": 1}])
def test_manifest_equals_plain_trees(spark, monkeypatch, height, sizes):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    rows = [(i if i else None, source, digest(f"{source}{i // 2 if source == 'b' else i}"), "x") for source, n in sizes.items() for i in range(n)]
    records = spark.createDataFrame(rows, "doc_id long, source string, leaf string, root string")
    received = F.when(F.col("row.doc_id") % 3 == 0, F.lit(digest("other"))).when(F.col("row.doc_id") % 3 == 1, F.col("leaf"))
    got = merkle.verify(merkle.manifest(records), received).withColumn("siblings", merkle.proof_digest(F.col("proof"))).collect()

    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in groups}
    plain = {s: plain_tree([r[2] for r in tree]) for s, tree in trees.items()}
    root, upper = plain_tree([plain[s][0] for s in groups])
    want = {(r[1], r[0]): (r[2], plain[s][0], root, digest("".join(plain[s][1][i] + upper[g])))
            for g, s in enumerate(groups) for i, r in enumerate(trees[s])}
    assert {(r.row.source, r.row.doc_id): (r.leaf, r.subroot, r.root, r.siblings) for r in got} == want
    assert len(got) == len(rows)
    assert all(r.verified == (r.folded_root == root) == ((r.row.doc_id or 2) % 3 == 1) for r in got)


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0


def test_record_digest(spark):
    docs = spark.createDataFrame([(12, "é", None)], "n long, text string, more string")
    assert docs.select(merkle.record_digest(*docs)).first()[0] == digest("2:122:é-")
