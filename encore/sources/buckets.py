"""A table in buckets by key, of which a job replaces only those that it changes.

Each version holds the buckets written with it, and a manifest that names for every bucket the version
that has its rows. Older versions stay as they are: a job that repeats version n reads what was there
before n and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.sources.commits import subfolders

BUCKETS = 64


class BucketedTable:
    """A table in `folder`, spread by the hash of its column `key`.

    Choose `buckets` so that one holds about as much as a file should; it can't change later.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: StructType, buckets: int = BUCKETS):
        self.spark, self.folder, self.key, self.schema, self.buckets = spark, folder, key, schema, buckets

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, keys: Column, rows: DataFrame) -> list[int]:
        """The buckets in which the given keys of some rows lie."""
        return [r[0] for r in rows.select(self.bucket_of(keys)).distinct().collect()]

    def manifest(self, before: int | None = None) -> dict[int, int]:
        """The version that holds each bucket, according to the newest manifest, or the newest before a version."""
        versions = [int(name.removeprefix("version=")) for name in subfolders(self.spark, f"{self.folder}/manifest")]
        versions = [v for v in versions if before is None or v < before]
        if not versions:
            return {}
        rows = self.spark.read.schema("bucket int, held_by long").parquet(f"{self.folder}/manifest/version={max(versions)}")
        return {r.bucket: r.held_by for r in rows.collect()}

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or only some of its buckets, now or before a version."""
        paths = [f"{self.folder}/rows/version={version}/bucket={bucket}" for bucket, version in self.manifest(before).items()
                 if buckets is None or bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write a version in which the buckets of these rows hold them and nothing else."""
        folder = f"{self.folder}/rows/version={version}"
        rows.select(*self.schema.names, self.bucket_of(F.col(self.key)).alias("bucket")).repartition("bucket") \
            .write.mode("overwrite").partitionBy("bucket").parquet(folder)
        written = [int(name.removeprefix("bucket=")) for name in subfolders(self.spark, folder) if name.startswith("bucket=")]
        held_by = self.manifest(before=version) | dict.fromkeys(written, version)
        self.spark.createDataFrame(list(held_by.items()), "bucket int, held_by long").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.folder}/manifest/version={version}")
