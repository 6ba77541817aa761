"""Loading domain tables and writing results.

`load_table` scans one table with its declared schema; `TableSet` gives lazy, cached access
to every table under one location so a job names only what it reads and Catalyst prunes
columns and pushes filters into the scan.

All timestamps of the domain are UTC instants and every report buckets them by UTC date,
so loading pins the session time zone to UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.sources.schemas import SCHEMAS

_EXTENSIONS = {"parquet": "parquet", "json": "json", "csv": "csv", "orc": "orc"}


def use_utc(spark: SparkSession) -> None:
    """Bucket timestamps by UTC calendar date, as every report of the domain does."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{_EXTENSIONS.get(fmt, fmt)}"


def load_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one domain table with its declared schema.

    Parquet, ORC, JSON and CSV exports are read with the same schema; a JDBC source is read
    with `spark.read.jdbc` by the caller and passed to the operators directly.
    """
    use_utc(spark)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(table_path(location, name, fmt))


class TableSet:
    """Lazy access to the tables under one location: `TableSet(spark, loc)["crm_events"]`."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet", overrides=None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.location, name, self.fmt)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "TableSet":
        """A copy of this set in which `name` is replaced by `df` (an updated snapshot)."""
        frames = dict(self._frames)
        frames[name] = df
        return TableSet(self.spark, self.location, self.fmt, frames)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the cluster's shared checkpoint folder.

    The folder comes from `spark.checkpoint.dir`. Only a local-mode session without that
    setting gets a private temporary folder, which is then also made its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running " + job)
        base = tempfile.mkdtemp(prefix="encore-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable, resolving the folder as `work_dir` does."""
    if not spark.sparkContext.getCheckpointDir():
        work_dir(spark, "checkpoints")


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write records as JSON lines, keeping null fields as JSON null instead of dropping them."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
