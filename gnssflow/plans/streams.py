"""Streaming jobs over a folder of tables: the stored listing is read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gnssflow.schemas import RAW_FILES, RESULTS, SOLUTION_LINES
from gnssflow.session import new_run_dir
from gnssflow.sources.archive import ArchiveTable
from gnssflow.sources.catalog import CatalogTable
from gnssflow.sources.tables import read_table
from gnssflow.streaming import jobs


def stream_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files and bytes per hour of arrival, counted as a stream."""
    run = new_run_dir(spark, "stream_arrival_counts")
    stream = jobs.table_stream(spark, tables_dir, "raw_files", RAW_FILES)
    return jobs.arrival_counts(stream, f"{run}/counts", f"{run}/checkpoint")


def stream_ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries a continuous ingest appends to a working copy of the catalog."""
    run = new_run_dir(spark, "stream_ingest_catalog")
    original = read_table(spark, tables_dir, "gnss_files")
    catalog = CatalogTable.create_from(spark, original, f"{run}/catalog")
    stream = jobs.table_stream(spark, tables_dir, "raw_files", RAW_FILES)
    jobs.ingest_stream(stream, catalog, ArchiveTable(spark, f"{run}/archive"), f"{run}/rejects",
                       f"{run}/staging", f"{run}/checkpoint")
    return catalog.read().exceptAll(original)


def stream_load_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table after loading solver output lines as a stream."""
    run = new_run_dir(spark, "stream_load_results")
    stream = jobs.table_stream(spark, tables_dir, "solution_lines", SOLUTION_LINES)
    jobs.load_results_stream(stream, read_table(spark, tables_dir, "solver_runs"),
                             f"{run}/results", f"{run}/invalid", f"{run}/checkpoint")
    return spark.read.schema(RESULTS).orc(f"{run}/results")


STREAM_ARRIVAL_COUNTS_SQL = """
SELECT date_trunc('hour', modified AT TIME ZONE 'UTC') AS window_start, count(*) AS files,
       CAST(sum(length) AS BIGINT) AS bytes
FROM raw_files GROUP BY 1
"""
