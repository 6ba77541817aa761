"""From raw documents to token files: five stages, each written to storage before the next begins.

    run(spark, "s3://bucket/exports")

reads the tables `documents`, `labels` and `benchmark` of that folder. STAGES can also be run one at a
time; a stage takes the documents its predecessor kept and returns those it keeps, the last one a
description of the token files it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import decontamination, mixing, quality, simhash, token_files
from encore.llm.text import documents
from encore.sources.tables import load_table, work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the line model finds good."""
    return quality.drop_bad_documents(docs, load_table(spark, location, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group whose fingerprints are within two bits."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.remove_contaminated(docs, load_table(spark, location, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in proportion to their sources' weights; some are repeated."""
    return mixing.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Place, length and checksum of each document's ids in the token files."""
    return token_files.token_digests(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs, folder = documents(spark, location), work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
