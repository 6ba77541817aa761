"""Numbering rows in a sort order without funnelling them through one task.

A window with `orderBy` and no `partitionBy` moves every row into a single partition. For
whole-table listings we instead sort with range partitioning, tag each row with its
partition and its index inside it, and add the row counts of earlier partitions. The
tagged rows are checkpointed to the cluster's checkpoint folder so that both the counts
and the rows see the same partitioning, and the offsets table holds one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.tables import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
ROWS_PER_PART = 1_000_000


def parts_for(spark: SparkSession, rows: int) -> int:
    """Into how many parts to deal `rows` rows, so that one part fits in a task's memory however many rows there are."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_PART + 1)


def spread(df: DataFrame, *keys: str, parts: int | None = None) -> DataFrame:
    """Deal rows by `keys` into `parts` parts, by default `spark.sql.shuffle.partitions`, and keep them apart.

    Spark merges the small parts of a shuffle, judging by the bytes that it moved. Where a join then makes many
    rows of each, the merged parts fill a task's memory.
    """
    return df.repartition(parts or parts_for(df.sparkSession, 0), *keys)


def with_position(df: DataFrame, order: list, limit: int | None = None, name: str = "position",
                  parts: int | None = None) -> DataFrame:
    """Add `name` = 1.. in the given order; keep only positions up to `limit` when given.

    With a limit, Spark's top-k (`TakeOrderedAndProject`) keeps at most `limit` rows per
    task, so numbering the survivors in one window is bounded by the limit. Without one, the
    rows are sorted in `parts` parts if given, else in as many as Spark chooses.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))

    ensure_checkpoint_dir(df.sparkSession)
    in_order = df.sort(*order) if parts is None else df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = (
        in_order
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .select("_part", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("long"))
        .drop("_part", "_row", "_offset")
    )


def with_group_position(df: DataFrame, keys: list, order: list, limit: int | None = None,
                        name: str = "position") -> DataFrame:
    """Add `name` = 1.. within each group of `keys`; keep positions up to `limit` when given.

    With a limit, Spark inserts a partial per-group top-k before the shuffle
    (`WindowGroupLimit`), so a hot group sends at most `limit` rows per task.

    Without a limit a plain window would sort a hot group in one task. Instead the rows are
    range-sorted by (keys, order), which cuts a hot group across several partitions, and
    checkpointed; each row is numbered inside its (partition, group) run, and the rows of
    the group in earlier partitions are added from a table of one row per partition.
    """
    if limit is not None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("long")).filter(F.col(name) <= limit)

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    key = F.struct(*[F.col(k) for k in keys])
    tagged = (
        df.sort(*[F.asc_nulls_first(k) for k in keys], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS))
        .withColumn("_key", key)
        .checkpoint(eager=True)
    )
    # per partition: first and last group, rows of the last group, all rows (one row per partition)
    edges = tagged.groupBy("_part").agg(
        F.min_by("_key", "_row").alias("_first"), F.max_by("_key", "_row").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    last_counts = tagged.join(edges.select("_part", F.col("_last").alias("_key")), ["_part", "_key"], "left_semi") \
        .groupBy("_part").agg(F.count(F.lit(1)).alias("_n_last"))
    stats = sorted(edges.join(last_counts, "_part").collect(), key=lambda r: r["_part"])
    offsets = []
    for i, r in enumerate(stats):
        carried, j = 0, i - 1
        while j >= 0 and stats[j]["_last"] == r["_first"]:
            carried += stats[j]["_n_last"]
            if stats[j]["_first"] != stats[j]["_last"]:
                break
            j -= 1
        offsets.append((r["_part"], carried))
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _carried long").join(
        edges.select("_part", "_first"), "_part")
    within = Window.partitionBy("_part", *keys).orderBy("_row")
    return (
        tagged.withColumn("_i", F.row_number().over(within))
        .join(F.broadcast(offset_df), "_part", "left")
        .withColumn(name, (F.col("_i") + F.when(F.col("_key") == F.col("_first"), F.col("_carried"))
                           .otherwise(F.lit(0))).cast("long"))
        .drop("_part", "_row", "_key", "_i", "_carried", "_first")
    )
