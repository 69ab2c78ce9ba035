"""Rendezvous hashing of record keys over weighted shards.

Every shard scores every key with its own hash, and the key goes to the shard
with the highest score.  A new shard can only win keys for itself, so growing
the set of shards moves the fewest rows possible.  Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gnssflow.llm.common import read_table, stored

DOCUMENT_SHARDS = 24
RECORD_OVERHEAD = 8


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a key: the largest ``weight / -ln(u)``, with ``u`` hashed from key and shard.

    A shard receives keys in proportion to its weight.  Null keys all hash alike
    and share one shard.  Equal scores go to the higher shard number.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and weights must be positive")
    scores = []
    for shard, weight in sorted(weights.items()):
        bits = F.xxhash64(key, F.lit(shard)).bitwiseAND(F.lit((1 << 53) - 1))
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        scores.append(F.struct((-float(weight) / F.ln(uniform)).alias("score"),
                               F.lit(shard).cast("int").alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard without gaps from 0.

    Rows are stored once with the number of the task that wrote them.  Each
    task's rows are numbered on their own and shifted by the counts of the
    tasks before it, so no task ever holds a whole shard.
    """
    rows = stored(df.withColumns({"_task": F.spark_partition_id(),
                                  "_row": F.monotonically_increasing_id()}), "shards")
    per_task = rows.groupBy(shard, "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_task.select(shard, "_task",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(shard, "_task").orderBy("_row")
    return rows.join(shifts, [shard, "_task"]) \
        .withColumn(slot, F.row_number().over(within) - 1 + F.col("_shift")) \
        .drop("_task", "_row", "_shift")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 equal shards, with its size and its place there.

    ``grown_shard`` is the shard it would have among 25.  Repeated rows are
    placed one by one in the same shard; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    now = {shard: 1.0 for shard in range(DOCUMENT_SHARDS)}
    placed = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), now).alias("shard"),
        rendezvous_shard(F.col("doc_id"), now | {DOCUMENT_SHARDS: 1.0}).alias("grown_shard"))
    return number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard",
                                       F.col("slot").cast("long").alias("slot"), "grown_shard")
