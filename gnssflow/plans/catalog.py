"""Catalog report and maintenance jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gnssflow.operators import catalog_checks
from gnssflow.session import new_run_dir
from gnssflow.sources import catalog as catalog_store
from gnssflow.sources.tables import read_table, table_path


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gnss_files")


def open_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with its declared schema (an empty one is created when absent)."""
    return catalog_store.open_catalog(spark, table_path(tables_dir, "gnss_files"))


def list_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with readable UTC times, as printed before an ingest."""
    return catalog_checks.list_catalog(_catalog(spark, tables_dir))


def catalog_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries registered more than once."""
    return catalog_checks.catalog_duplicates(_catalog(spark, tables_dir))


def catalog_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names registered with more than one span."""
    return catalog_checks.catalog_name_conflicts(_catalog(spark, tables_dir))


def malformed_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the matching joins cannot use correctly, with the reason."""
    return catalog_checks.malformed_catalog_rows(_catalog(spark, tables_dir))


def catalog_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and names per UTC day and type."""
    return catalog_checks.catalog_daily_coverage(_catalog(spark, tables_dir))


def station_day_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation and navigation files per station and UTC day."""
    return catalog_checks.station_day_inventory(_catalog(spark, tables_dir))


def approx_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct stations per UTC day."""
    return catalog_checks.approx_stations_per_day(_catalog(spark, tables_dir))


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-plus periods no observation file of a station covers."""
    return catalog_checks.observation_gaps(_catalog(spark, tables_dir))


def observation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds of each UTC day covered by a station's observation files."""
    return catalog_checks.observation_coverage(_catalog(spark, tables_dir))


def orphaned_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored archive files no catalog entry points to."""
    return catalog_checks.orphaned_archive_files(read_table(spark, tables_dir, "archive"),
                                                 _catalog(spark, tables_dir))


def unarchived_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries whose archive path holds no stored bytes."""
    return catalog_checks.unarchived_catalog_entries(_catalog(spark, tables_dir),
                                                     read_table(spark, tables_dir, "archive"))


def dedupe_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a working copy of the catalog without exact repeats, swapping it in one step."""
    run = new_run_dir(spark, "dedupe_catalog")
    table = catalog_store.CatalogTable.create_from(spark, _catalog(spark, tables_dir), run)
    table.replace(catalog_checks.dedupe(table.read()))
    return table.read()


_DAY = "(DATE '1970-01-01' + CAST(floor({c} / 86400) AS INTEGER))"


def _fmt(c: str) -> str:
    return f"strftime(to_timestamp({c}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"


LIST_CATALOG_SQL = f"""
SELECT name, type, path, {_fmt('time_start')} AS time_start, {_fmt('time_end')} AS time_end
FROM gnss_files
"""

CATALOG_DUPLICATES_SQL = """
SELECT name, type, time_start, time_end, count(*) AS copies, count(DISTINCT path) AS paths
FROM gnss_files GROUP BY name, type, time_start, time_end HAVING count(*) >= 2
"""

CATALOG_NAME_CONFLICTS_SQL = """
SELECT name, type, count(DISTINCT (time_start, time_end)) AS spans,
       min(time_start) AS first_start, max(time_end) AS last_end
FROM gnss_files WHERE time_start IS NOT NULL AND time_end IS NOT NULL
GROUP BY name, type HAVING count(DISTINCT (time_start, time_end)) >= 2
"""

MALFORMED_CATALOG_ROWS_SQL = """
SELECT * FROM (
  SELECT name, type, path, time_start, time_end,
    CASE WHEN time_start IS NULL OR time_end IS NULL THEN 'null_time'
         WHEN type IS NULL OR type NOT IN ('obs', 'rinex', 'clk', 'sp3', 'ionex') THEN 'bad_type'
         WHEN path IS NULL THEN 'null_path'
         WHEN time_start > time_end THEN 'inverted' END AS reason
  FROM gnss_files) WHERE reason IS NOT NULL
"""

CATALOG_DAILY_COVERAGE_SQL = f"""
SELECT {_DAY.format(c='time_start')} AS day, type, count(*) AS files,
       count(DISTINCT name) AS names
FROM gnss_files WHERE time_start IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2
"""

STATION_DAY_INVENTORY_SQL = f"""
SELECT lower(substring(name, 1, 4)) AS station, {_DAY.format(c='time_start')} AS day,
       count(*) FILTER (WHERE type = 'obs') AS obs_files,
       count(*) FILTER (WHERE type = 'rinex') AS nav_files
FROM gnss_files WHERE type IN ('obs', 'rinex') AND time_start IS NOT NULL GROUP BY 1, 2
"""

DEDUPE_CATALOG_SQL = "SELECT DISTINCT name, type, path, time_start, time_end FROM gnss_files"

OPEN_CATALOG_SQL = "SELECT name, type, path, time_start, time_end FROM gnss_files"

OBSERVATION_GAPS_SQL = """
WITH r AS (
  SELECT lower(substring(name, 1, 4)) AS station, time_start AS lo, time_end AS hi
  FROM gnss_files WHERE type = 'obs' AND time_start IS NOT NULL AND time_end IS NOT NULL
    AND time_start <= time_end),
m AS (
  SELECT station, lo, hi,
         max(hi) OVER (PARTITION BY station ORDER BY lo, hi
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM r)
SELECT station, reach AS gap_start, lo AS gap_end, lo - reach AS gap_s
FROM m WHERE reach IS NOT NULL AND lo - reach > 3600
"""

ORPHANED_ARCHIVE_FILES_SQL = """
SELECT path, CAST(octet_length(content) AS BIGINT) AS length FROM archive
WHERE path NOT IN (SELECT path FROM gnss_files WHERE path IS NOT NULL)
"""

UNARCHIVED_CATALOG_ENTRIES_SQL = """
SELECT name, type, path, time_start, time_end FROM gnss_files
WHERE path IS NOT NULL AND path NOT IN (SELECT path FROM archive)
"""
