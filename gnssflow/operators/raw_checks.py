"""Checks over incoming raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_raw_files(raw: DataFrame) -> DataFrame:
    """Files delivered more than once under different paths with identical bytes.

    Files are grouped by length and SHA-256 of their bytes, computed where the
    bytes are read, so only digests and paths are shuffled.
    """
    keyed = raw.select("path", "length", F.sha2(F.col("content"), 256).alias("digest"))
    return (keyed.groupBy("length", "digest")
            .agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("first_path"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("n") >= 2)
            .select("first_path", "paths", "length"))


def epoch_intervals(epochs: DataFrame) -> DataFrame:
    """Per observation file: epoch count, dominant sampling step and backward steps.

    ``step`` is the most frequent positive difference between consecutive
    epochs in file order (ties to the smaller difference); ``backwards``
    counts consecutive pairs whose later epoch is earlier.
    """
    w = Window.partitionBy("path").orderBy("line_no")
    diffs = epochs.withColumn("diff", F.col("epoch") - F.lag("epoch").over(w))
    totals = (diffs.groupBy("path")
              .agg(F.first("name").alias("name"), F.count(F.lit(1)).alias("epochs"),
                   F.count(F.when(F.col("diff") < 0, 1)).alias("backwards")))
    steps = (diffs.where(F.col("diff") > 0).groupBy("path", "diff")
             .agg(F.count(F.lit(1)).alias("times"))
             .groupBy("path")
             .agg(F.max_by("diff", F.struct(F.col("times"), -F.col("diff"))).alias("step")))
    return (totals.join(steps, "path", "left")
            .select("path", "name", "epochs", F.col("step").cast("long").alias("step"),
                    F.col("backwards").cast("long").alias("backwards")))
