"""Matching jobs over a folder of tables: bundles, pairs, work items and their reports.

Each job takes ``(spark, tables_dir)`` and reads the file catalog
``gnss_files`` from that folder.  The SQL constants state the same results
for DuckDB over the tables registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gnssflow.operators import catalog_checks, matching
from gnssflow.sources.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gnss_files")


def files_of_type(spark: SparkSession, tables_dir: str, kind: str = "obs") -> DataFrame:
    """Catalog entries of one kind (default observation files)."""
    return matching.files_of_type(_catalog(spark, tables_dir), kind)


def product_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock, orbit and ionosphere files grouped by identical start second."""
    return matching.product_bundles(_catalog(spark, tables_dir))


def rover_pairs(spark: SparkSession, tables_dir: str,
                tolerance_s: int = matching.DEFAULT_TOLERANCE_S) -> DataFrame:
    """Observation files with every navigation file that fits them within the tolerance."""
    return matching.rover_pairs(_catalog(spark, tables_dir), tolerance_s)


def work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processable observation files: rover pairs inside a product bundle's window."""
    catalog = _catalog(spark, tables_dir)
    return matching.work_items(matching.rover_pairs(catalog), matching.product_bundles(catalog))


def station_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station pairing of observation and navigation files by name."""
    return matching.station_pairs(_catalog(spark, tables_dir))


def inverted_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items whose processing window is inverted."""
    return matching.inverted_windows(work_items(spark, tables_dir))


def unmatched_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation files that can never be processed, and why."""
    return matching.unmatched_observations(_catalog(spark, tables_dir))


def products_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supporting files to obtain, by day, so that waiting observation files can be processed."""
    return matching.products_to_fetch(_catalog(spark, tables_dir))


def product_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: precise products present and bundles formed."""
    catalog = _catalog(spark, tables_dir)
    return catalog_checks.product_days(catalog, matching.product_bundles(catalog))


# Reference SQL (DuckDB) for the jobs above.

PRODUCT_BUNDLES_SQL = """
SELECT c.path AS clk_path, s.path AS sp3_path, i.path AS ionex_path,
       i.time_start AS sat_time_start, i.time_end AS sat_time_end
FROM gnss_files c JOIN gnss_files s ON s.time_start = c.time_start
JOIN gnss_files i ON i.time_start = c.time_start
WHERE c.type = 'clk' AND s.type = 'sp3' AND i.type = 'ionex'
"""

ROVER_PAIRS_SQL = """
SELECT o.name AS name, n.path AS nav_path, o.path AS obs_path,
       greatest(o.time_start, n.time_start) AS rover_time_start,
       least(o.time_end, n.time_end) AS rover_time_end
FROM gnss_files o JOIN gnss_files n
  ON o.time_start >= n.time_start AND abs(o.time_end - n.time_end) < 3600
WHERE o.type = 'obs' AND n.type = 'rinex'
"""

WORK_ITEMS_SQL = f"""
WITH p AS ({ROVER_PAIRS_SQL}), b AS ({PRODUCT_BUNDLES_SQL})
SELECT p.name, p.nav_path, p.obs_path, b.clk_path, b.sp3_path, b.ionex_path,
       p.rover_time_start, p.rover_time_end
FROM p JOIN b ON p.rover_time_start >= b.sat_time_start AND p.rover_time_end <= b.sat_time_end
"""

STATION_PAIRS_SQL = """
SELECT o.name AS name, n.path AS nav_path, o.path AS obs_path,
       greatest(o.time_start, n.time_start) AS rover_time_start,
       least(o.time_end, n.time_end) AS rover_time_end
FROM gnss_files o JOIN gnss_files n
  ON substring(o.name, 1, greatest(length(o.name) - 4, 0))
     = substring(n.name, 1, greatest(length(n.name) - 4, 0))
 AND o.time_start <= n.time_start AND o.time_end <= n.time_end
WHERE o.type = 'obs' AND n.type = 'rinex'
"""

INVERTED_WINDOWS_SQL = f"""
SELECT *, rover_time_start - rover_time_end AS overrun_s
FROM ({WORK_ITEMS_SQL}) w WHERE rover_time_start > rover_time_end
"""

FILES_OF_TYPE_SQL = "SELECT * FROM gnss_files WHERE type = 'obs'"

UNMATCHED_OBSERVATIONS_SQL = f"""
WITH o AS (SELECT DISTINCT name, path, time_start, time_end FROM gnss_files
           WHERE type = 'obs' AND path IS NOT NULL AND time_start IS NOT NULL
             AND time_end IS NOT NULL),
     w AS ({WORK_ITEMS_SQL}), p AS ({ROVER_PAIRS_SQL})
SELECT name, path, time_start, time_end,
       CASE WHEN path IN (SELECT obs_path FROM p WHERE obs_path IS NOT NULL)
            THEN 'no_bundle' ELSE 'no_nav' END AS reason
FROM o WHERE path NOT IN (SELECT obs_path FROM w WHERE obs_path IS NOT NULL)
"""

PRODUCT_DAYS_SQL = f"""
WITH d AS (
  SELECT (DATE '1970-01-01' + CAST(floor(time_start / 86400) AS INTEGER)) AS day,
         bool_or(type = 'clk') AS has_clk, bool_or(type = 'sp3') AS has_sp3,
         bool_or(type = 'ionex') AS has_ionex
  FROM gnss_files WHERE type IN ('clk', 'sp3', 'ionex') AND time_start IS NOT NULL
  GROUP BY 1),
b AS (SELECT (DATE '1970-01-01' + CAST(floor(sat_time_start / 86400) AS INTEGER)) AS day,
             count(*) AS bundles FROM ({PRODUCT_BUNDLES_SQL}) x GROUP BY 1)
SELECT d.day, has_clk, has_sp3, has_ionex, CAST(coalesce(b.bundles, 0) AS BIGINT) AS bundles
FROM d LEFT JOIN b ON d.day = b.day
"""

PRODUCTS_TO_FETCH_SQL = f"""
WITH waiting AS (
  SELECT CAST(make_timestamp(time_start * 1000000) AS DATE) AS day, count(*) AS waiting
  FROM ({UNMATCHED_OBSERVATIONS_SQL}) u GROUP BY 1)
SELECT day, kind, waiting
FROM waiting, (SELECT unnest(['rinex', 'clk', 'sp3', 'ionex']) AS kind) k
WHERE NOT EXISTS (
  SELECT 1 FROM gnss_files g
  WHERE g.type = kind AND g.time_start = epoch(day)
    AND (kind <> 'ionex' OR g.time_end >= g.time_start + 86400)
    AND (kind <> 'rinex' OR abs(g.time_end - g.time_start - 86400) < 3600))
"""
