"""Profiles and solver output read straight from files.

A run's profiles can be given as files: only names ending in '.conf' are
read, each whole and byte for byte, with repeated names collapsing to one.
Solver output files ('.pos') are read whole as well and split into numbered
lines, since a split text scan would lose line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gnssflow.functions import basename, drop_suffix


def read_profile_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``profile, config`` of every '.conf' file among ``paths`` (one row per name)."""
    texts = (spark.read.format("binaryFile").option("pathGlobFilter", "*.conf").load(paths)
             .select("path", F.decode("content", "UTF-8").alias("config")))
    return (texts.where(basename("path").endswith(".conf"))
            .groupBy(basename("path").alias("profile")).agg(F.min("config").alias("config")))


def read_solution_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of solver output files, numbered from 1, ready for ``solutions.parse_positions``.

    ``paths`` are '.pos' files, or folders that hold some at any depth.  Files are named
    '<stem>_<profile>.pos', as the runner names them.  Returns ``path``, ``run_id`` (a hash of the path),
    ``name`` and ``profile``, which give the solution its label, ``line_no`` and ``line``.  Bytes that aren't
    UTF-8 spoil their own line only.
    """
    texts = (spark.read.format("binaryFile").option("pathGlobFilter", "*.pos").option("recursiveFileLookup", True)
             .load(paths).select("path", F.col("content").cast("string").alias("text")))
    label = drop_suffix(basename("path"), 4)
    return (texts.select("path", F.split(F.regexp_replace("text", r"\n\z", ""), "\n").alias("lines"))
            .select("path", F.posexplode("lines").alias("pos", "line"))
            .select("path", F.xxhash64("path").alias("run_id"),
                    F.concat(F.regexp_replace(label, "_[^_]*$", ""), F.lit(".pos")).alias("name"),
                    F.concat(F.regexp_extract(label, "_([^_]*)$", 1), F.lit(".conf")).alias("profile"),
                    (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
