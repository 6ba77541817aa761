"""Removing boilerplate: lines that stand on many sites.

For each distinct line a HyperLogLog sketch counts the sites that have it. Sketches are small and
merge, so a line on every page costs no more than others. Where the estimate is too close to the
threshold to be sure, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import as_rows, documents

#: A line on this many sites or more is boilerplate.
MIN_SITES = 10
#: The same where sites are the sources of an export, of which there are only about twenty. Documents are not spread evenly
#: over them: of twenty that share a passage, a third or more may come from one large source and the others meet in some of
#: the rest, but fewer than five sources in all are very unlikely. Fewer still would take the text of documents that were
#: merely copied to two or three sources.
MIN_SOURCES = 5
#: Estimates this far from the threshold, as a share of it, are trusted; a sketch errs by about 2%.
MARGIN = 0.2
#: The documents that have a line are looked up in so many shares, as a line may stand in a third of them.
SHARES = 16


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(rows: DataFrame) -> DataFrame:
    """doc_id, text_hash, site and line (a hash) of each line that is not blank."""
    return rows.select("doc_id", "text_hash", F.col("row.site").alias("site"),
                       F.explode(F.split("row.text", "\n")).alias("line")) \
        .filter(F.trim("line") != "").withColumn("line", _line_hash(F.col("line")))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The `line`s of (line, site) that are on at least `min_sites` different sites. Null sites do not count."""
    sites = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"))
    sure = sites.filter(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    unsure = sites.filter(F.col("sites").between(min_sites * (1 - MARGIN), min_sites * (1 + MARGIN)))
    pairs = lines.filter("site IS NOT NULL").select("line", "site").distinct()  # of a frequent line, one row for each site is left
    counted = pairs.join(unsure, "line", "left_semi").groupBy("line").agg(F.count("site").alias("sites"))
    return sure.unionAll(counted.filter(F.col("sites") >= min_sites).select("line"))


def remove_boilerplate(docs: DataFrame, site: str, min_sites: int = MIN_SITES) -> DataFrame:
    """All documents without their boilerplate lines, with n_lines and n_removed in place of the site.

    Returns doc_id, text, n_lines, n_removed. Lines are compared without surrounding spaces; blank lines
    stay. A document of nothing but boilerplate becomes empty; a null text stays null and has no lines.
    Repeated rows are cleaned alike. Other columns of the input are not used.
    """
    rows = as_rows(docs.select("doc_id", "text", F.col(site).alias("site")))
    lines = _lines(rows)
    boilerplate = widespread_lines(lines, min_sites).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    found = lines.withColumn("share", F.pmod("text_hash", F.lit(SHARES))).join(boilerplate, ["line", "share"], "left_semi") \
        .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("boilerplate")) \
        .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    text = F.split("row.text", "\n")
    kept = F.filter(text, lambda line: ~F.array_contains("boilerplate", _line_hash(line)))
    kept = F.when(F.col("boilerplate").isNull(), text).otherwise(kept)
    return rows.join(found, (rows["text_hash"] == found["hash"]) & rows["doc_id"].eqNullSafe(found["id"]), "left") \
        .select("doc_id", F.array_join(kept, "\n").alias("text"),
                F.coalesce(F.size(text), F.lit(0)).alias("n_lines"),
                F.coalesce(F.size(text) - F.size(kept), F.lit(0)).alias("n_removed"))


def run_line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that stand in `MIN_SOURCES` or more sources.

    The threshold is low because one large source can hold most documents of a shared passage, which then
    stands in few others. Documents whose every line stands in so many sources lose their whole text; on
    invented prose with many copies these are about one in a hundred.
    """
    return remove_boilerplate(documents(spark, location), "source", MIN_SOURCES)
