"""Fill-in-the-middle examples against a plain version of their rule. All texts are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from encore.llm import fill_middle

TEXTS = [None, "", "\n", "\n\n\n", "one line", "one\n", "a\nb\nc\nd", "é\n\n中 😀\r\nlast", "has <S> inside\nx", "<P\nS>\n<", "long line\n" * 5000]


def plain_example(doc_id, text, rate, suffix_first_rate):
    """form, lines, prefix, middle and output by the rule, for one text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return "plain", len(lines), None, None, text
    if h[3] % 100 < suffix_first_rate:
        return "spm", len(lines), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(lines), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate,suffix_first_rate", [(100, 50), (60, 0), (0, 50)])
def test_examples_follow_the_rule(spark, rate, suffix_first_rate):
    rows = [(i if i % 17 else None, TEXTS[i % len(TEXTS)], "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = docs.select("doc_id", "text", fill_middle.example(F.col("doc_id"), F.col("text"), rate, suffix_first_rate).alias("e")) \
        .select("doc_id", "text", "e.*")
    got = made.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.form, r.n, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, r.text, rate, suffix_first_rate)
        assert r.restored == (r.text or "")


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb", "kept")], "doc_id long, text string, form string")
    assert fill_middle.fill_in_middle(docs, rate=0).collect() == docs.collect()
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("markers", [("<P>", "<S>", "<P>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c"), ("abc", "b", "x")])
def test_markers_that_cannot_be_told_apart(markers):
    with pytest.raises(ValueError):
        fill_middle.restored(F.lit("x"), F.lit("psm"), markers)


def test_digests_of_the_table(spark, tiny):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    got = fill_middle.run_fill_in_middle(spark, tiny).collect()
    assert len(got) == len(texts)
    for r in got:
        output = plain_example(r.doc_id, texts[r.doc_id], 100, 50)[-1]
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
