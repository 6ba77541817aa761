"""Choosing rows that keep a distance in time: the first of each key, then each next one that comes at
least a given time after the last chosen.

Contact cooldowns and quota windows both work this way. Whether a row is chosen depends on earlier
choices, but the row that would follow it does not: it is the first one late enough. So every row is
linked to that follower, and the links are followed from the first row by pointer doubling: self-joins
whose links span 1, 2, 4, 8 ... choices. Where a key pauses long enough, its next row is chosen whatever
came before, and links end there. So the joins go on only as long as the longest stretch without such a
pause, and each takes only the rows that are still far enough from its end.

No task holds a whole key. Time is cut into slots as long as the distance, each of which has one chosen row
at most, and rows are sorted only among those of one key and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.tables import ensure_checkpoint_dir


def in_slots(rows: DataFrame, key: Column, row_id: str, time: str, apart: Column) -> DataFrame:
    """(key, id, at, apart, slot) of the rows that have a time; `at` and the distance `apart` are in microseconds."""
    return rows.filter(F.col(time).isNotNull()).select(
        key.alias("key"), F.col(row_id).alias("id"), F.unix_micros(time).alias("at"), apart.cast("long").alias("apart")
    ).withColumn("slot", F.floor(F.col("at") / F.col("apart")))


def spaced(rows: DataFrame) -> DataFrame:
    """The chosen ones of rows from `in_slots`, whose ids are unique. The lowest id goes first among equal times."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.groupBy("key", "slot", "at", "apart").agg(F.min("id").alias("id")).checkpoint()
    starts, links = _links(rows)
    chosen, links = starts.checkpoint(), links.checkpoint()
    while not links.isEmpty():
        chosen = chosen.unionByName(chosen.join(links, "id").select(F.col("next").alias("id"))).checkpoint()
        further = links.select(F.col("id").alias("next"), F.col("next").alias("after"))
        links = links.join(further, "next").select("id", F.col("after").alias("next")).checkpoint()
    return rows.join(chosen, "id", "left_semi")


def _links(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id) of the rows that come first or after a pause, and (id, next) of the others' followers: the row that would
    be chosen after `id`, unless a pause comes before it."""
    by_slot = Window.partitionBy("key").orderBy("slot")  # over one row for each slot
    slots = rows.groupBy("key", "slot", "apart").agg(F.min(F.struct("at", "id")).alias("first"), F.max("at").alias("last")) \
        .withColumns({"earlier": F.lag("last").over(by_slot), "later": F.lead("first").over(by_slot)})
    after_pause = F.col("earlier").isNull() | (F.col("first.at") - F.col("earlier") >= F.col("apart"))
    starts = slots.filter(after_pause).select("first.id")

    # A follower is due in the next slot: there each row asks for the first one from that time on. If none is left
    # in that slot, it is the first of the slot after it; if the slot is empty, there is a pause.
    nobody = F.lit(None).cast(rows.schema["id"].dataType)
    found = rows.select("key", "slot", "at", "id", nobody.alias("asks"))
    beyond = slots.filter("later IS NOT NULL").select("key", "slot", "later.at", "later.id", nobody.alias("asks"))
    asking = rows.select("key", (F.col("slot") + 1).alias("slot"), (F.col("at") + F.col("apart")).alias("at"),
                         nobody.alias("id"), F.col("id").alias("asks"))
    latest_first = Window.partitionBy("key", "slot").orderBy(F.desc("at"), F.col("asks").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    links = found.unionByName(beyond).unionByName(asking) \
        .withColumn("next", F.last("id", ignorenulls=True).over(latest_first)) \
        .filter("asks IS NOT NULL AND next IS NOT NULL").select(F.col("asks").alias("id"), "next")
    return starts, links.join(starts.select(F.col("id").alias("next")), "next", "left_anti").select("id", "next")


def with_opener(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows from `in_slots` with `opener`, the (at, id) of the last chosen row up to them.

    That row stands in the same slot or the one before.
    """
    point = F.struct("at", "id")
    here = chosen.select("key", "slot", point.alias("own"), F.lit(None).cast("struct<at:bigint,id:bigint>").alias("before"))
    then = chosen.select("key", (F.col("slot") + 1).alias("slot"), F.lit(None).cast("struct<at:bigint,id:bigint>").alias("own"), point.alias("before"))
    openers = here.unionByName(then).groupBy("key", "slot").agg(F.max("own").alias("own"), F.max("before").alias("before"))
    return rows.join(openers, ["key", "slot"]).withColumn(
        "opener", F.when(F.col("own") <= point, F.col("own")).otherwise(F.col("before"))).drop("own", "before")
