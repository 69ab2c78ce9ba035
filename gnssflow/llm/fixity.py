"""Fixity audit of archive replicas with Merkle trees over record offsets.

Records are hashed once per replica.  Leaves cover fixed ranges of byte offsets in a
file, and each node above covers ``FANOUT`` ranges, so two replicas build the same
shape even where records are missing.  The audit compares the roots and then only the
children of nodes that differ, down to the damaged records.  Built-in functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from gnssflow.llm.common import stored

LEAF_BYTES = 1 << 18
FANOUT = 16
NODE = ["file", "node"]


def hash_records(records: DataFrame) -> DataFrame:
    """Digests of ``records`` (file, offset, content), stored for reuse.

    Nulls in ``file`` or ``offset`` become '' and 0, null content has its own digest, and
    repeated offsets hold all their digests, in order.
    """
    digest = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("null"))
    rows = records.select(F.coalesce(F.col("file").cast("string"), F.lit("")).alias("file"),
                          F.coalesce(F.col("offset").cast("long"), F.lit(0)).alias("offset"),
                          F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("length"),
                          digest.alias("digest"))
    return stored(rows, "record-digests")


def tree_levels(records: DataFrame, height: int) -> list[DataFrame]:
    """Nodes (file, node, hash) of each level, from the leaves to the roots.

    A node's hash covers its children in order.  Each holds at most ``FANOUT`` children or the
    records that start in one leaf's range, so no group grows with a file.
    """
    children = records.select("file", F.floor(F.col("offset") / LEAF_BYTES).alias("node"),
                              F.struct("offset", "length", "digest").alias("child"))
    levels = []
    for _ in range(height):
        joined = F.to_json(F.array_sort(F.collect_list("child")))
        level = stored(children.groupBy(NODE).agg(F.sha2(joined, 256).alias("hash")), "tree")
        levels.append(level)
        children = level.select("file", F.floor(F.col("node") / FANOUT).alias("node"),
                                F.struct("node", "hash").alias("child"))
    return levels


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, each (file, offset, content).

    Returns file, offset, the length and digest on either side, and what is wrong: ``changed``,
    ``missing`` (from the replica) or ``extra``.  Equal replicas, and empty ones, give no rows.
    """
    sides = [hash_records(primary), hash_records(replica)]
    last = reduce(max, (side.agg(F.max("offset")).first()[0] or 0 for side in sides))
    height, leaves = 1, last // LEAF_BYTES
    while leaves:
        leaves, height = leaves // FANOUT, height + 1
    ours, theirs = (tree_levels(side, height) for side in sides)

    suspects = None
    for mine, other in zip(reversed(ours), reversed(theirs)):
        if suspects is not None:  # only below nodes that differ
            parent = F.floor(F.col("node") / FANOUT)
            mine, other = (x.withColumn("parent", parent).join(
                suspects.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi")
                .drop("parent") for x in (mine, other))
        suspects = stored(mine.join(other.withColumnRenamed("hash", "theirs"), NODE, "full")
                          .where(~F.col("hash").eqNullSafe(F.col("theirs"))).select(NODE), "suspects")
    in_leaf = F.floor(F.col("offset") / LEAF_BYTES)

    def suspected(side: DataFrame, name: str) -> DataFrame:
        return side.withColumn("node", in_leaf).join(suspects, NODE, "left_semi") \
            .groupBy("file", "offset").agg(
                F.array_sort(F.collect_list(F.struct("digest", "length"))).alias(name))

    either = suspected(sides[0], "ours").join(suspected(sides[1], "theirs"), ["file", "offset"], "full")
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra") \
        .otherwise("changed")
    return either.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select(
        "file", "offset", problem.alias("problem"),
        F.col("ours")[0]["length"].alias("length"), F.col("ours")[0]["digest"].alias("digest"),
        F.col("theirs")[0]["length"].alias("replica_length"),
        F.col("theirs")[0]["digest"].alias("replica_digest"))
