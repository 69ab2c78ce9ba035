"""Helpers shared by the corpus operators: stored intermediates and text functions."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gnssflow.session import new_run_dir

#: Most bytes of texts that are handed to a Python process at once.
TEXT_BATCH_BYTES = 1 << 23
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bound_text_batches(spark: SparkSession) -> None:
    """Let this session hand texts to Python in batches of about ``TEXT_BATCH_BYTES``; a lower limit stays.

    An executor holds each batch several times: in its JVM, in the Python process, and there again as strings.
    """
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", spark.conf.get(BATCH_BYTES_CONF).strip().lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") > TEXT_BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONF, str(TEXT_BATCH_BYTES))


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared work folder and read it back.

    Cuts the lineage like a checkpoint, survives lost executors, and keeps the
    columns compressed and prunable.  The files stay until the work folder is
    cleaned, since results are computed lazily from them.  ``options`` go to the writer.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, max_rows: int = 300_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if its row count allows it.

    A larger table is returned unmarked, and the join shuffles.  Counting a
    stored table reads only file footers.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does exactly that for pure ASCII text."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
