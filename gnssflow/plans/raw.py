"""Jobs over incoming raw files: listing, decompression, epochs, types and spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gnssflow.operators import classify, daily_files, raw_checks
from gnssflow.session import new_run_dir
from gnssflow.sources import formats
from gnssflow.sources.raw_files import decompress_files, list_raw_files as _list
from gnssflow.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_files")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return formats.as_text(decompress_files(_raw(spark, tables_dir)))


def list_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming files with base name, size and compressed flag."""
    return _list(_raw(spark, tables_dir))


def decompress_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming files with '.Z' files expanded and their suffix dropped."""
    return decompress_files(_raw(spark, tables_dir))


def obs_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation epochs of RINEX observation files."""
    return formats.obs_epochs(_texts(spark, tables_dir))


def nav_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ephemeris reference times of navigation files."""
    return formats.nav_epochs(_texts(spark, tables_dir))


def clock_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satellite clock epochs of precise clock files."""
    return formats.clock_epochs(_texts(spark, tables_dir))


def orbit_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch header times of SP3 files."""
    return formats.orbit_epochs(_texts(spark, tables_dir))


def ionex_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map epochs of IONEX files."""
    return formats.ionex_epochs(_texts(spark, tables_dir))


def daily_observation_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each station's observation files by UTC day, and store them as raw files for the next ingest."""
    run = new_run_dir(spark, "daily-files")
    decompress_files(_raw(spark, tables_dir)).write.parquet(f"{run}/files")
    joined = daily_files.daily_observation_files(formats.as_text(spark.read.parquet(f"{run}/files")))
    joined.write.parquet(f"{run}/joined")
    joined = spark.read.parquet(f"{run}/joined")
    daily_files.as_raw_files(joined, f"{run}/landing").write.parquet(f"{run}/raw_files.parquet")
    return joined.drop("layout")


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.classify_and_span(decompress_files(_raw(spark, tables_dir)))


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog type of every raw file (null when it cannot be read)."""
    return _classified(spark, tables_dir).select("path", "name", "type")


def file_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and first/last record time of every classified file."""
    return (_classified(spark, tables_dir).where(F.col("type").isNotNull())
            .select("path", "name", "type", "time_start", "time_end"))


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that cannot be catalogued, with the reason."""
    return classify.split_rejects(_classified(spark, tables_dir))[1]


def archive_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive path of every file with a span and an extension."""
    spans = file_spans(spark, tables_dir).where(F.col("name").contains("."))
    return spans.select("path", "name", classify.archive_path(
        F.col("name"), F.col("time_start"), F.col("time_end")).alias("archive_path"))


def lookup_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For files already catalogued, the path they were registered under."""
    return classify.lookup_paths(file_spans(spark, tables_dir),
                                 read_table(spark, tables_dir, "gnss_files"))


def late_arrivals(spark: SparkSession, tables_dir: str, late_s: int = 172800) -> DataFrame:
    """Files that landed more than ``late_s`` seconds after the end of their data."""
    spans = file_spans(spark, tables_dir)
    modified = _raw(spark, tables_dir).select("path", "modified")
    late = F.unix_micros("modified") > (F.col("time_end") + F.lit(late_s)) * F.lit(1_000_000)
    return (spans.join(modified, "path").where(late)
            .select("path", "name", "type", "time_end", "modified",
                    (F.unix_seconds("modified") - F.col("time_end")).alias("delay_s")))


def epoch_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch count, dominant sampling step and backward steps of observation files."""
    return raw_checks.epoch_intervals(obs_epochs(spark, tables_dir))


def duplicate_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files delivered more than once with identical bytes."""
    return raw_checks.duplicate_raw_files(_raw(spark, tables_dir))


LIST_RAW_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS name, length,
       coalesce(suffix(regexp_extract(path, '[^/]*$'), '.Z'), false) AS compressed
FROM raw_files
"""

DUPLICATE_RAW_FILES_SQL = """
SELECT min(path) AS first_path, list_sort(list(path)) AS paths, min(length) AS length
FROM raw_files GROUP BY content HAVING count(*) >= 2
"""
