"""Raw landing files: listing, base names and bulk decompression.

Raw files arrive as rows ``path, modified, length, content`` - the layout of
Spark's ``binaryFile`` source, so a landing folder can be read directly with
``scan_landing`` or a stored listing with ``read_table``.  Files whose name
ends in '.Z' are expanded in Arrow batches on the executors; everything else
stays in the JVM.
"""

from __future__ import annotations

import gzip
import subprocess
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gnssflow.functions import basename
from gnssflow.schemas import RAW_FILES
from gnssflow.session import ship_by_value

ship_by_value(__name__)


def scan_landing(spark: SparkSession, landing_dir: str, glob: str | None = None,
                 recursive: bool = True) -> DataFrame:
    """Read every file under a landing folder as one row with its bytes."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(landing_dir)
    return df.select("path", F.col("modificationTime").alias("modified"), "length", "content")


def with_raw_schema(df: DataFrame) -> DataFrame:
    """Project a raw-file listing onto its declared columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_FILES.fields])


def list_raw_files(raw: DataFrame) -> DataFrame:
    """Base name, size and a compressed flag for every incoming file."""
    name = basename("path")
    return raw.select("path", name.alias("name"), "length",
                      F.coalesce(name.endswith(".Z"), F.lit(False)).alias("compressed"))


def _expand(data: bytes) -> bytes:
    """Expand gzip data; LZW ('compress') data goes to the system gzip tool."""
    if data[:2] == b"\x1f\x9d":
        done = subprocess.run(["gzip", "-dc"], input=data, capture_output=True)
        if done.returncode != 0:
            raise ValueError("not a compressed file")
        return done.stdout
    return gzip.decompress(data)


@F.pandas_udf(BinaryType())
def _expand_column(data: pd.Series) -> pd.Series:
    """Expanded bytes per row; null for a null input or one that fails to expand."""
    out = []
    for value in data:
        if value is None:
            out.append(None)
            continue
        try:
            out.append(_expand(bytes(value)))
        except (gzip.BadGzipFile, EOFError, zlib.error, ValueError):
            out.append(None)
    return pd.Series(out, dtype=object)


def decompress_files(raw: DataFrame) -> DataFrame:
    """Expand '.Z' files and drop that suffix from their names.

    Other files keep their name and bytes.  A file that fails to expand keeps a
    row with ``ok`` false and null content, so the batch goes on.  The listing
    is scanned once: only the bytes of compressed files are sent to Python (the
    UDF sees null for every other row), plain bytes stay in the JVM.
    """
    named = raw.select("path", basename("path").alias("name"), "content")
    compressed = F.coalesce(F.col("name").endswith(".Z"), F.lit(False))
    step = named.select(
        "path", "name", "content", compressed.alias("compressed"),
        _expand_column(F.when(compressed, F.col("content"))).alias("expanded"))
    is_z = F.col("compressed")
    content = F.when(is_z, F.col("expanded")).otherwise(F.col("content"))
    return step.select(
        "path",
        F.when(is_z, F.expr("substring(name, 1, length(name) - 2)"))
        .otherwise(F.col("name")).alias("name"),
        content.alias("content"),
        F.length(content).cast("long").alias("length"),
        (~is_z | F.col("expanded").isNotNull()).alias("ok"))
