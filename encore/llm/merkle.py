"""A Merkle manifest of a dataset: one digest for the whole, and for each record a proof that it belongs to it.

The records of a group are the leaves of a tree in which every three neighbours have a parent; the roots
of the groups are the leaves of one more tree. Digests are worked out by time-forward processing: nodes
are numbered in the order in which they can be worked out, and a queue ordered by these numbers hands each
node what its children sent. A second pass takes the numbers backwards and hands each node the proof of
its parent, to which it adds its siblings.

Spark's sorted shuffle is the outer part of that queue: it brings the leaves of one subtree of limited
height together, however large their group is. The subtrees' roots are the leaves of the next round.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.functions.positions import with_group_position, with_position
from encore.sources.tables import ensure_checkpoint_dir

FAN_OUT = 3
#: Height of the subtrees that one call works on; they have FAN_OUT ** HEIGHT leaves at most.
HEIGHT = 8
#: Stands for a node's own digest among those of its siblings.
OWN = "*"


def record_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value, or `-` for null."""
    def coded(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(coded, fields)), 256)


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree, as far as one round takes it."""
    height = 0
    while leaves > 1 and height < HEIGHT:
        leaves, height = -(-leaves // FAN_OUT), height + 1
    return height


def sweep_up(leaves: list[str], height: int) -> dict[tuple[int, int], str]:
    """The digest of each node (level, number) of a subtree; the leaves are level 0."""
    digests = {(0, i): digest for i, digest in enumerate(leaves)}
    queue = []  # (node that receives, digest's place among its children, digest)

    def send(node, digest):
        if node[0] < height:
            heappush(queue, ((node[0] + 1, node[1] // FAN_OUT), node[1], digest))

    for node, digest in list(digests.items()):
        send(node, digest)
    while queue:
        node, received = queue[0][0], []
        while queue and queue[0][0] == node:
            received.append(heappop(queue)[2])
        digests[node] = sha256("".join(received).encode()).hexdigest()
        send(node, digests[node])
    return digests


def sweep_down(digests: dict[tuple[int, int], str], height: int, above: list[str]) -> list[list[str]]:
    """The proof of each leaf. `above` is that of the subtree's root, with which all of them end."""
    queue, proofs = [((-height, 0), above)], []
    while queue:
        (level, number), proof = heappop(queue)
        if level == 0:
            proofs.append(proof)
            continue
        children = [(-level - 1, i) for i in range(FAN_OUT * number, FAN_OUT * number + FAN_OUT) if (-level - 1, i) in digests]
        for child in children:
            step = "".join(OWN if other == child else digests[other] for other in children)
            heappush(queue, ((level + 1, child[1]), [step, *proof]))
    return proofs


def _subtree(table: pa.Table) -> tuple[pa.Table, dict[tuple[int, int], str], int]:
    """A subtree's rows in the order of its leaves, its digests and its height."""
    table = table.sort_by("place")
    height = _height(table["leaves"][0].as_py())
    return table, sweep_up(table["digest"].to_pylist(), height), height


def _subtrees(leaves: DataFrame) -> DataFrame:
    return leaves.withColumn("subtree", F.floor(F.col("place") / FAN_OUT ** HEIGHT))


def _roots(leaves: DataFrame) -> DataFrame:
    """The roots of one round's subtrees, as the leaves of the next."""
    def root(table: pa.Table) -> pa.Table:
        table, digests, height = _subtree(table)
        left = -(-table["leaves"][0].as_py() // FAN_OUT ** HEIGHT)
        return pa.table({"tree": table["tree"][:1], "place": table["subtree"][:1], "leaves": [left], "digest": [digests[height, 0]]})

    return _subtrees(leaves.select("tree", "place", "leaves", "digest")).groupBy("tree", "subtree") \
        .applyInArrow(root, "tree long, place long, leaves long, digest string").checkpoint()


def _proved(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """One round's leaves with their proofs, which end in those of their subtrees' roots."""
    names = leaves.columns

    def prove(rows: pa.Table, root: pa.Table) -> pa.Table:
        rows, digests, height = _subtree(rows)
        proofs = sweep_down(digests, height, root["proof"][0].as_py())
        subroot = pa.repeat(root["subroot"][0], len(rows))
        return rows.select(names).append_column("subroot", subroot).append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    schema = StructType([*leaves.schema.fields, *above.select("subroot", "proof").schema.fields])
    return _subtrees(leaves).groupBy("tree", "subtree").cogroup(above.groupBy("tree", "place")).applyInArrow(prove, schema)


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the roots of their subtrees, and so on until one node is left of each tree."""
    rounds, most = [leaves], leaves.agg(F.max("leaves")).first()[0] or 0
    while most > 1:
        rounds.append(_roots(rounds[-1]))
        most = -(-most // FAN_OUT ** HEIGHT)
    return rounds


def manifest(records: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """(row, leaf, subroot, root, proof) for each record: its columns, its digest, the root of its group's tree, that
    of the tree over all groups, and its proof.

    `records` has its digests in a column `leaf`. The leaves of a group stand in ascending `order`, then by
    digest; the groups in ascending order too; null comes first in both. The last parent of a level may have fewer
    than three children, even one. A proof holds for each level from the record to the root the digests of the
    node's parent's children in one text, with OWN in place of the node's own. A single record is its own root.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    rows = records.select(records[group].alias("group"), records[order].alias("order"), records["leaf"].alias("digest"),
                          F.struct(*[records[c] for c in records.columns]).alias("row"))
    placed = with_group_position(rows, ["group"], [F.asc_nulls_first("order"), "digest"])
    sizes = placed.groupBy("group").agg(F.count("row").alias("leaves"))
    trees = with_position(sizes, [F.asc_nulls_first("group")], name="tree").withColumnRenamed("group", "name")
    leaves = placed.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("position") - 1).alias("place"), "leaves", "digest", "row").checkpoint()

    groups = _rounds(leaves)
    subroots = groups[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                                 F.lit(trees.count()).cast("long").alias("leaves"), "digest")
    whole = _rounds(subroots)
    top = whole[-1].first()
    root = F.lit(top.digest if top else None).cast("string")

    above = whole[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<string>").alias("proof"))
    proved = whole[-1].select("place", "digest").withColumn("proof", F.array().cast("array<string>"))
    for leaves_of_round in reversed(whole[:-1]):
        proved = _proved(leaves_of_round, above)
        above = proved.select("tree", "place", "subroot", "proof")
    above = proved.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    for leaves_of_round in reversed(groups[:-1]):
        proved = _proved(leaves_of_round, above)
        above = proved.select("tree", "place", "subroot", "proof")
    if len(groups) == 1:
        proved = groups[0].join(above, ["tree", "place"])
    return proved.select("row", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a record's digest and its proof; another than the manifest's if the record has changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the record's to those below the root."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)


def verify(proved: DataFrame, received: Column) -> DataFrame:
    """The rows of a `manifest` with folded_root, the root that follows from the digest of a record as it was
    `received`, and verified, whether it is the manifest's. A null digest, of a record that is missing, is not."""
    root = folded(received, F.col("proof"))
    return proved.withColumn("folded_root", root).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
