"""Reading the text tables, splitting text into words and naming rows.

Words are split on bytes, which for UTF-8 is exact and much faster than a regular expression:
`bytes.lower` changes A-Z alone, `bytes.split` cuts at ASCII white space, and every byte of a
character outside ASCII is 0x80 or more.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import load_table

# For each byte: A-Z become a-z, digits, a-z and 0x80 upwards stay, the rest becomes a space.
_ALPHANUMERIC = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256)).lower()


def documents(spark: SparkSession, location: str) -> DataFrame:
    return load_table(spark, location, "documents")


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between white space; none for null."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for null."""
    return text.translate(_ALPHANUMERIC).split() if text else []


def word_spans(text: bytes):
    """Matches whose spans are the places of `plain_words` in the text."""
    return re.finditer(rb"[^ ]+", text.translate(_ALPHANUMERIC))


def text_hash(docs: DataFrame) -> Column:
    """With the doc_id, names a row: rows equal in both are copies and treated alike."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def as_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, row): the documents with all their columns folded into `row`, so
    that columns an operator adds cannot clash with theirs."""
    return docs.select(docs["doc_id"], text_hash(docs).alias("text_hash"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))


#: Equal rows that one task numbers.
_RUN = 100_000


def numbered_copies(rows: DataFrame) -> DataFrame:
    """The rows with `copy` = 1, 2, ... for those that are equal, so that copies can be told apart.

    Copies are counted before the shuffle and then numbered in runs of limited length, so that a row
    repeated very often takes many tasks.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copy"))
    runs = counted.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("copy") - 1) / _RUN))).alias("run"))
    last = F.least(F.col("copy"), (F.col("run") + 1) * _RUN)
    return runs.repartition(*rows.columns, "run").select(*rows.columns, F.explode(F.sequence(F.col("run") * _RUN + 1, last)).alias("copy"))
