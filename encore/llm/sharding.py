"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are shards. A small table says
which shard holds each slot; it is stored under a version number, and rebalancing writes a new
version in which only the slots that have to move have moved. Records never change their slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.text import documents, numbered_copies, text_hash
from encore.sources.tables import work_dir

SLOTS = 4096
SHARDS = 8


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, text_hash, size (UTF-8 bytes of the text and one more), text_crc32 and virtual_slot of each row.

    A null text counts as an empty one. The slot depends on doc_id, text and the number among equal rows, so
    neither null ids nor copies crowd into one slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", text_hash(docs).alias("text_hash"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return numbered_copies(rows).withColumn("virtual_slot", F.pmod(F.xxhash64("text_hash", "copy"), F.lit(slots)))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def even_map(spark: SparkSession, slots: int = SLOTS, shards: int = SHARDS) -> DataFrame:
    """The first map (virtual_slot, shard), which deals the slots out in turn."""
    return spark.range(slots).select(F.col("id").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A map for `shards` shards that levels their bytes and leaves most slots where they are.

    Each shard keeps its largest slots as long as they fit into an equal share of all bytes. The other
    slots, and those of shards that are given up, go one by one, largest first, to the shard with the
    fewest bytes. Shards may be more or fewer than before.
    """
    loads = slot_map.join(sizes, "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    loads = loads.withColumn("stays", (held <= share) & (F.col("shard") < shards))

    largest_first = F.array_sort(F.collect_list(F.when(~F.col("stays"), F.struct((-F.col("bytes")).alias("less"), "virtual_slot"))))
    kept = [F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == i), F.col("bytes"))), F.lit(0)) for i in range(shards)]
    moves = loads.agg(largest_first.alias("moving"), F.array(*kept).alias("load"))

    def place(state, slot):
        to = F.array_position(state["load"], F.array_min(state["load"])).cast("int") - 1
        load = F.transform(state["load"], lambda x, i: F.when(i == to, x - slot["less"]).otherwise(x))
        return F.struct(load.alias("load"), F.concat(state["to"], F.array(to)).alias("to"))

    start = F.struct("load", F.array().cast("array<int>").alias("to"))
    moved = moves.select(F.explode(F.arrays_zip(
        "moving", F.aggregate("moving", start, place, lambda state: state["to"]).alias("to"))).alias("move")) \
        .select("move.moving.virtual_slot", F.col("move.to").alias("shard"))
    return loads.filter("stays").select("virtual_slot", "shard").unionByName(moved)


def save_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store a version of the map; one that exists already is an error."""
    slot_map.coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The given version of the map, by default the newest."""
    maps = spark.read.parquet(folder)
    wanted = maps.agg(F.max("version")).first()[0] if version is None else version
    return maps.filter(F.col("version") == wanted).select("virtual_slot", "shard")


def place(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add to each of the `records` its shard and its place `slot` = 0, 1, ... there.

    A shard holds its virtual slots one after the other. Rows are numbered inside a virtual slot, and
    the rows of the slots before it are added, so a shard is never sorted as a whole.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_sizes(rows).join(slot_map, "virtual_slot") \
        .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("text_hash", "doc_id", "copy")
    return rows.withColumn("inside", F.row_number().over(inside) - 1).join(starts, "virtual_slot") \
        .withColumn("slot", F.col("start") + F.col("inside")).drop("start", "inside", "copy")


def run_sharding(spark: SparkSession, location: str, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every document after the first map was rebalanced by bytes."""
    folder, rows = work_dir(spark, "slot_maps"), records(documents(spark, location))
    save_map(even_map(spark, shards=shards), folder, 1)
    save_map(rebalance(load_map(spark, folder, 1), slot_sizes(rows), shards), folder, 2)
    return place(rows, load_map(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
