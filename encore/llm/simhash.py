"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

The 64 bits of a fingerprint fall into 22 segments, and the number of set bits in each makes it a
point in a grid. Changing a bit moves the point by one step, so the Manhattan distance of two points
is never more than the number of differing bits. Fingerprints within two bits are therefore at most
two steps apart, and meet if each also visits the points one step away. Those that meet nobody are
done. For the others the same idea is applied to the bits themselves, which is exact: two
fingerprints differ in at most two bits if and only if both are within one bit of a third. At most
65 fingerprints share such a third one, so no group grows with the data and no pairs are listed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.components import connected_components
from encore.llm.text import as_rows, documents, spaced_words, text_hash
from encore.sources.tables import ensure_checkpoint_dir

SHINGLE_WORDS = 3
_SEED = 42
_SEGMENT_BITS = 3
_CHUNK = 1 << 16


def fingerprint_of(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash as a signed 64-bit number: a bit is set if more than half of the shingles' hashes
    have it. Fewer words than a shingle make one shingle; no words give 0."""
    words = spaced_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], dtype=">u8")
    set_bits = sum(np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8)).reshape(-1, 64).sum(axis=0)
                   for i in range(0, len(hashes), _CHUNK))
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of each row, whatever other columns there are."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle) for text in texts], dtype="int64")

    return docs.select("doc_id", text_hash(docs).alias("text_hash"),
                       fingerprint(docs["text"].cast("binary")).alias("fingerprint"))


#: Where a segment begins in the fingerprint, and its count in the number that names a grid point.
_SEGMENTS = [(start, 2 * i) for i, start in enumerate(range(0, 64, _SEGMENT_BITS))]


def _grid_point(fingerprint: Column) -> Column:
    """The set bits of each segment (0 to 3), side by side in one number."""
    point = F.lit(0).cast("long")
    for start, place in _SEGMENTS:
        segment = F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit(2 ** _SEGMENT_BITS - 1))
        point = point.bitwiseOR(F.shiftleft(F.bit_count(segment).cast("long"), place))
    return point


def _points_around(point: Column) -> Column:
    """The point and all that are one step away."""
    steps = [point]
    for _, place in _SEGMENTS:
        count = F.shiftrightunsigned(point, place).bitwiseAND(F.lit(3))
        steps += [F.when(count < _SEGMENT_BITS, point + F.lit(1 << place)), F.when(count > 0, point - F.lit(1 << place))]
    return F.array_compact(F.array(*steps))


def _fingerprints_around(fingerprint: Column) -> Column:
    """The fingerprint and all that differ from it in one bit."""
    bits = [1 << i for i in range(63)] + [-(1 << 63)]
    return F.array(fingerprint, *[fingerprint.bitwiseXOR(F.lit(bit).cast("long")) for bit in bits])


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints (fingerprint, point) that differ in at most two bits."""
    visits = distinct.select("fingerprint", F.explode(_points_around(F.col("point"))).alias("point"))
    met = visits.groupBy("point").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    near = visits.join(met, "point", "left_semi").select("fingerprint").distinct()
    shared = near.select("fingerprint", F.explode(_fingerprints_around(F.col("fingerprint"))).alias("third"))
    smallest = F.min("fingerprint").over(Window.partitionBy("third"))
    return shared.select(F.col("fingerprint").alias("a"), smallest.alias("b")).filter("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, first_hash) for each row.

    Documents are linked if their fingerprints differ in at most two bits, and component_id is the
    smallest doc_id that can be reached over links; first_hash is the text_hash of that row. Null and
    empty texts have the fingerprint 0 and are linked like others. Null ids count as the largest: they
    name a component only if it has no other. Of rows with the same id the smallest text_hash is first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    distinct = marked.groupBy("fingerprint").agg(first.alias("first")) \
        .withColumn("point", _grid_point(F.col("fingerprint"))).checkpoint()
    groups = connected_components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    heads = grouped.groupBy("component").agg(F.min("first").alias("head"))
    named = grouped.join(heads, "component").select(
        "fingerprint", F.col("head.doc_id").alias("component_id"), F.col("head.text_hash").alias("first_hash"))
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "first_hash")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with all its columns."""
    first = near_duplicates(docs, shingle) \
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))) \
        .select(F.col("text_hash").alias("hash"), F.col("doc_id").alias("id")).distinct()
    rows = as_rows(docs)
    return rows.join(first, (rows["text_hash"] == first["hash"]) & rows["doc_id"].eqNullSafe(first["id"]), "left_semi") \
        .dropDuplicates(["text_hash", "doc_id"]).select("row.*")


def run_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(documents(spark, location)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
