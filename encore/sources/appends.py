"""Tables that grow by runs, each of which adds its rows once.

A run turns source rows, such as requests, into rows of several tables. It writes them into a folder of its
own, with a log of what it added, and counts from the moment that folder is committed. Repeating a
committed run does nothing, and one that was cut short starts again. Source rows that an earlier run has
added are left out, so runs may also overlap.

Existing rows stay where they are: a table is what was there before and the rows of all committed runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from encore.functions.columns import col
from encore.sources.commits import commit, is_committed, subfolders

#: Names the source row behind each added row.
SOURCE_KEY = "seq"
_LOG = "table_name string, added long, first_seq long, last_seq long, highest_id long"


@dataclass
class GrowingTable:
    """A table with numbers as ids. `defaults` fill columns that the added rows lack or have as null."""

    name: str
    schema: StructType
    existing: DataFrame | None = None
    defaults: dict[str, Column] = field(default_factory=dict)

    def complete(self, rows: DataFrame) -> DataFrame:
        """The rows with all columns of the table but their ids."""
        def value(column: StructField) -> Column:
            given = [col(column.name)] if column.name in rows.columns else []
            return F.coalesce(*given, self.defaults.get(column.name, F.lit(None))).cast(column.dataType).alias(column.name)

        return rows.select(SOURCE_KEY, *[value(column) for column in self.schema if column.name != "id"])


class AppendLog:
    """The runs that have added rows to tables, in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def runs(self) -> list[str]:
        """Folders of the committed runs."""
        folders = [f"{self.folder}/{name}" for name in subfolders(self.spark, self.folder) if name.startswith("run=")]
        return [folder for folder in folders if is_committed(self.spark, folder)]

    def entries(self) -> DataFrame:
        """What each committed run added to each table."""
        paths = [f"{folder}/log" for folder in self.runs()]
        return self.spark.read.schema(_LOG).parquet(*paths) if paths else self.spark.createDataFrame([], _LOG)

    def added(self, table: GrowingTable) -> DataFrame:
        """All rows added to a table, with the keys of their source rows."""
        schema = StructType([StructField(SOURCE_KEY, LongType()), *table.schema])
        paths = [f"{folder}/{table.name}" for folder in self.runs()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, table: GrowingTable) -> DataFrame:
        """The whole table: what was there before and what runs have added."""
        added = self.added(table).drop(SOURCE_KEY)
        return added if table.existing is None else table.existing.select(*added.columns).unionByName(added)

    def append(self, run: str, rows: list[tuple[GrowingTable, DataFrame]]) -> bool:
        """Add rows, each with the key of its source row, to their tables; False if the run did so before.

        New ids follow the highest one of the table, in the order of the keys.
        """
        folder = f"{self.folder}/run={run}"
        if is_committed(self.spark, folder):
            return False
        log = []
        for table, new in rows:
            new = table.complete(new).join(self.added(table).select(SOURCE_KEY), SOURCE_KEY, "left_anti")
            first = new.agg(F.min(SOURCE_KEY)).first()[0] or 0
            new.withColumn("id", F.col(SOURCE_KEY) - first + self._highest_id(table) + 1) \
                .select(SOURCE_KEY, *table.schema.names).write.mode("overwrite").parquet(f"{folder}/{table.name}")
            log.append(self.spark.read.parquet(f"{folder}/{table.name}").agg(
                F.lit(table.name).alias("table_name"), F.count("id").alias("added"), F.min(SOURCE_KEY).alias("first_seq"),
                F.max(SOURCE_KEY).alias("last_seq"), F.max("id").alias("highest_id")).first())
        self.spark.createDataFrame(log, _LOG).coalesce(1).write.mode("overwrite").parquet(f"{folder}/log")
        commit(self.spark, folder)
        return True

    def _highest_id(self, table: GrowingTable) -> int:
        logged = self.entries().filter(F.col("table_name") == table.name).agg(F.max("highest_id")).first()[0]
        if logged is None and table.existing is not None:
            logged = table.existing.agg(F.max("id")).first()[0]
        return logged or 0
