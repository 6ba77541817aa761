"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, gone through up to three times. A
document's virtual finish time is the number of words its source has sent by then, divided by the
source's target. Sorted by finish time, the sources interleave in proportion to their targets, and
cutting the order at the total budget gives each source what it is due.

Sums along a queue are taken in two steps: rows fall into slices of the shuffled order, slices are
added up, and a window then runs inside one slice. No task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from encore.llm.text import documents, numbered_copies
from encore.sources.tables import ensure_checkpoint_dir

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: A document is taken this often at most.
EPOCHS = 3
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """(source, source_size, target) for rows of (source, size).

    The targets share the sum of all sizes by weight. None exceeds `epochs` times its source; the
    excess goes to the others by weight. That makes each target the smaller of its limit and
    weight x level. With the sources sorted by limit / weight, the level is the largest of what is
    left for the rest if the first 0, 1, 2, ... sources are at their limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = per_source.withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(epochs)
    by_limit = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighted.withColumn("level", (F.sum("source_size").over(everything) - before) / after)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size",
                         F.least(limit.cast("double"), F.col("weight") * level).alias("target"))


def schedule(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, row_hash, size (words), source_size, target, finish (virtual time
    of the document's first turn), lap (time between its turns) and copies (how often the mix takes it).

    A null text has no words; a document without words is never taken. Null is a source of its own.
    Equal rows have places of their own in the order. It depends only on the rows and the seed, so a
    rerun gives the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = numbered_copies(docs.select("doc_id", "source", size.alias("size"), _row_hash(docs).alias("row_hash"))) \
        .withColumn("turn", F.xxhash64(F.lit(seed), "row_hash", "copy")) \
        .withColumn("slice", F.shiftrightunsigned("turn", 64 - SLICES.bit_length() + 1)).checkpoint()

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("sent"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("sent", F.coalesce(F.sum("sent").over(earlier), F.lit(0)))
    queues = slices.join(source_targets(rows, weights, epochs).withColumnRenamed("source", "s"),
                         F.col("source").eqNullSafe(F.col("s"))).drop("s")
    queues = queues.withColumnsRenamed({"source": "s", "slice": "i"})
    in_slice = Window.partitionBy("source", "slice").orderBy("turn")
    queued = rows.withColumn("within", F.sum("size").over(in_slice)) \
        .join(queues, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("i"))) \
        .withColumn("finish", F.try_divide(F.col("sent") + F.col("within"), F.col("target"))) \
        .withColumn("lap", F.try_divide("source_size", "target")) \
        .select("doc_id", "row_hash", "size", "source_size", "target", "finish", "lap").checkpoint()

    end = _closing_time(queued, epochs)
    turns = F.filter(_finish_times(epochs), lambda time: time <= end)
    return queued.withColumn("copies", F.when((F.col("size") > 0) & F.col("finish").isNotNull(), F.size(turns)).otherwise(0))


def _finish_times(epochs: int) -> Column:
    """When a document's turns end, in virtual time."""
    return F.transform(F.sequence(F.lit(0), F.lit(epochs - 1)), lambda turn: F.col("finish") + turn * F.col("lap"))


def _closing_time(queued: DataFrame, epochs: int) -> float:
    """The last finish time by which the mix has sent no more words than its budget, the sum of all sizes."""
    budget = queued.agg(F.sum("size")).first()[0] or 0
    turns = queued.filter("size > 0").select("size", F.explode(_finish_times(epochs)).alias("finish")) \
        .withColumn("slice", F.floor(F.col("finish") / (F.col("finish") + 1) * SLICES))  # late ones spread too
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = turns.groupBy("slice").agg(F.sum("size").alias("sent")) \
        .select("slice", F.coalesce(F.sum("sent").over(earlier), F.lit(0)).alias("sent"))
    within = F.sum("size").over(Window.partitionBy("slice").orderBy("finish"))
    return turns.withColumn("within", within).join(slices, "slice") \
        .filter(F.col("sent") + F.col("within") <= budget).agg(F.max("finish")).first()[0] or 0.0


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = EPOCHS, seed: int = 1) -> DataFrame:
    """The documents the mix takes, repeated as often as it takes them and sorted by finish time."""
    turns = schedule(docs, weights, epochs, seed).filter("copies > 0") \
        .select("doc_id", "row_hash", "finish", "lap", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("turn")) \
        .select(F.col("doc_id").alias("id"), F.col("row_hash").alias("hash"), (F.col("finish") + F.col("turn") * F.col("lap")).alias("time"))
    rows = docs.select(docs["doc_id"], _row_hash(docs).alias("row_hash"), F.struct(*[docs[c] for c in docs.columns]).alias("row")) \
        .groupBy("doc_id", "row_hash").agg(F.first("row").alias("row"))  # equal rows, each with turns of its own
    return rows.join(turns, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("hash"))) \
        .sort("time", "row_hash").select("row.*")


def _row_hash(docs: DataFrame) -> Column:
    """Names a document, with its doc_id; maps can't be hashed and don't count."""
    return F.xxhash64(*[docs[column.name] for column in docs.schema if not isinstance(column.dataType, MapType)])


def run_source_mixing(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return schedule(documents(spark, location)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
