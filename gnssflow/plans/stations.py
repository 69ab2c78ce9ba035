"""Jobs on station series: movements, rates, common motion, outliers and one clean position per epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gnssflow.operators import movements
from gnssflow.plans.results import LOAD_RESULTS_SQL, results, robust_daily_coordinates
from gnssflow.session import new_run_dir


def station_displacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement of each station since its first day, stored for the jobs that build on it."""
    path = new_run_dir(spark, "displacements")
    movements.station_displacements(robust_daily_coordinates(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def station_velocities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Millimetres a year that each station moves east, north and up."""
    return movements.station_velocities(station_displacements(spark, tables_dir))


def common_mode_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displacements without the daily motion that all stations share."""
    return movements.without_common_motion(station_displacements(spark, tables_dir))


def station_coordinate_outliers(spark: SparkSession, tables_dir: str, threshold_m: float = 0.2) -> DataFrame:
    """Days on which a station's height is far from its usual one."""
    return movements.coordinate_outliers(robust_daily_coordinates(spark, tables_dir), threshold_m)


def best_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most precise position of each station, profile and epoch."""
    return movements.best_positions(results(spark, tables_dir))


BEST_POSITIONS_SQL = f"""
SELECT lower(substring(name, 1, 4)) AS station, regexp_extract(name, '[^_]*$') AS profile, "Timestamp",
       b.latitude, b.longitude, b.height, b.sdn AS sdn_m, b.sde AS sde_m, b.sdu AS sdu_m, solutions
FROM (SELECT any_value(name) AS name, "Timestamp", count(*) AS solutions,
             min({{'sdu': sdu_m, 'sde': sde_m, 'sdn': sdn_m, 'height': height, 'latitude': latitude, 'longitude': longitude}}) AS b
      FROM ({LOAD_RESULTS_SQL}) r GROUP BY lower(substring(name, 1, 4)), regexp_extract(name, '[^_]*$'), "Timestamp") x
"""
