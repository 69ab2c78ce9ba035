"""Streaming forms of the feed monitor, the ingest and the result load.

All three read their input as a file stream (a landing folder of raw files or
of Parquet listings) and keep their progress in a checkpoint folder, so a
stopped job resumes where it left off without losing or repeating input.

* ``arrival_counts``: files and bytes per hour of arrival.  A stateful
  aggregation without a watermark: late files still count, however late.
* ``ingest_stream``: each micro-batch runs the batch ingest against the
  catalog as it stands, so files catalogued by earlier batches are skipped.
  A replayed batch appends nothing new (its entries are already in the
  catalog) and rewrites its own rejects partition.
* ``load_results_stream``: solver output lines are deduplicated on
  (run_id, line_no) across micro-batches in the state store, kept when their
  attempt succeeded, parsed, and appended to the ORC results folder through
  the exactly-once file sink; invalid lines go to a second sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gnssflow.operators import solutions
from gnssflow.operators.joins import broadcast_if_small
from gnssflow.plans.ingest import ingest
from gnssflow.schemas import RESULTS
from gnssflow.sources.archive import ArchiveTable
from gnssflow.sources.catalog import CatalogTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# The fixed columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def landing_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Raw files landing in ``folder`` as a stream of ``path, modified, length, content``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder).select("path", F.col("modificationTime").alias("modified"),
                                      "length", "content")


def read_parquet_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A stored table as a stream, whether it is one Parquet file or a folder of part files."""
    # Only a path with a wildcard may match either.
    return spark.readStream.schema(schema).parquet(f"{tables_dir}/[{name[0]}]{name[1:]}.parquet")


def arrival_counts(raw_stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Files and bytes per UTC hour of arrival; returns the final table after the stream.

    The whole hourly table is rewritten each micro-batch (complete mode), so
    the output folder always holds the counts over everything seen so far.
    """
    spark = raw_stream.sparkSession
    hour_us = 3_600_000_000
    # The UTC hour, whatever the session time zone.
    window_start = F.timestamp_micros(
        F.floor(F.unix_micros("modified") / F.lit(hour_us)).cast("long") * F.lit(hour_us))
    counts = (raw_stream
              .groupBy(window_start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(output)


def ingest_stream(raw_stream: DataFrame, catalog: CatalogTable, archive: ArchiveTable,
                  rejects_root: str, staging_root: str, checkpoint: str,
                  available_now: bool = True):
    """Catalogue raw files as they land.  Returns the streaming query (finished when
    ``available_now``)."""
    spark = raw_stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        ingest(spark, batch, catalog, archive, f"{rejects_root}/batch={batch_id}",
               f"{staging_root}/batch-{batch_id}-{uuid.uuid4().hex[:8]}",
               rejects_mode="overwrite")

    writer = raw_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def load_results_stream(line_stream: DataFrame, runs: DataFrame, results_dir: str,
                        invalid_dir: str, checkpoint_root: str, available_now: bool = True):
    """Append positions of successful attempts as output lines arrive.

    Returns the two streaming queries (positions, invalid lines).
    """
    spark = line_stream.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    ok = broadcast_if_small(runs.where(F.col("exit_code") == 0).select("run_id").distinct())
    lines = (line_stream.dropDuplicates(["run_id", "line_no"]).join(ok, "run_id"))
    classified = solutions.classify_lines(lines)
    positions = solutions.parsed_positions(classified).select(
        *[F.col(f.name).cast(f.dataType) for f in RESULTS.fields])
    invalid = solutions.invalid_of_classified(classified)
    queries = []
    for df, path, tag, fmt in ((positions, results_dir, "positions", "orc"),
                               (invalid, invalid_dir, "invalid", "parquet")):
        w = (df.writeStream.format(fmt).option("path", path)
             .option("checkpointLocation", f"{checkpoint_root}/{tag}").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w
        queries.append(w.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries

