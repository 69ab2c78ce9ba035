"""Station movements from daily coordinates: displacements, rates and the motion all stations share.

A station's first day is its reference.  Displacements are measured on the ground
along east, north and up there, in millimetres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gnssflow.functions import station_of, text_after_last

# The WGS84 ellipsoid: equatorial radius in metres and flattening.
RADIUS_M, FLATTENING = 6378137.0, 1 / 298.257223563
SQUARED_ECCENTRICITY = FLATTENING * (2 - FLATTENING)
DAYS_PER_YEAR = 365.25
AXES = ("east", "north", "up")
# With fewer stations on a day, their motion is not taken for a common one.
LEAST_STATIONS = 3


def station_and_profile(name: str = "name") -> tuple[Column, Column]:
    """The two groups that a solution label belongs to."""
    return station_of(name).alias("station"), text_after_last(name, "_").alias("profile")


def _earth_centred(latitude: Column, longitude: Column, height: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in metres of a point given in radians and metres above the ellipsoid."""
    normal = RADIUS_M / F.sqrt(1 - SQUARED_ECCENTRICITY * F.sin(latitude) ** 2)
    return ((normal + height) * F.cos(latitude) * F.cos(longitude),
            (normal + height) * F.cos(latitude) * F.sin(longitude),
            (normal * (1 - SQUARED_ECCENTRICITY) + height) * F.sin(latitude))


def station_displacements(daily: DataFrame) -> DataFrame:
    """Movement of each station and profile since its earliest day, in whole millimetres.

    ``daily`` has name, day, latitude, longitude (degrees) and height (metres); rows of one station,
    profile and day are averaged.
    """
    points = daily.groupBy(*station_and_profile(), "day").agg(
        F.radians(F.avg("latitude")).alias("latitude"), F.radians(F.avg("longitude")).alias("longitude"),
        F.avg("height").alias("height"))
    here = F.struct("latitude", "longitude", "height")
    points = points.withColumn("first", F.min_by(here, "day").over(Window.partitionBy("station", "profile")))
    latitude, longitude = F.col("first.latitude"), F.col("first.longitude")
    x, y, z = (now - then for now, then in zip(
        _earth_centred(F.col("latitude"), F.col("longitude"), F.col("height")),
        _earth_centred(latitude, longitude, F.col("first.height"))))
    outward = F.cos(longitude) * x + F.sin(longitude) * y  # away from the earth's axis
    moved = {"east": F.cos(longitude) * y - F.sin(longitude) * x,
             "north": F.cos(latitude) * z - F.sin(latitude) * outward,
             "up": F.cos(latitude) * outward + F.sin(latitude) * z}
    return points.select("station", "profile", "day", *(
        F.round(moved[axis] * 1000).cast("long").alias(f"{axis}_mm") for axis in AXES))


def station_velocities(displacements: DataFrame) -> DataFrame:
    """Straight-line rates in millimetres a year, and how far the heights scatter about their line."""
    group, day = ["station", "profile"], F.unix_date("day").cast("double")
    rows = displacements.withColumn("t", day)
    lines = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("days"), F.avg("t").alias("mid"), F.avg("up_mm").alias("mean"),
        *(F.regr_slope(f"{axis}_mm", "t").alias(axis) for axis in AXES))
    off = F.col("up_mm") - F.col("mean") - F.col("up") * (F.col("t") - F.col("mid"))
    scatter = rows.join(lines, group).groupBy(*group).agg(F.sqrt(F.avg(off * off)).alias("scatter"))
    return lines.join(scatter, group).select(
        *group, "days", *(F.round(F.col(axis) * DAYS_PER_YEAR, 6).alias(f"{axis}_rate") for axis in AXES),
        F.when(F.col("days") >= 3, F.round("scatter", 6)).alias("up_scatter"))


def without_common_motion(displacements: DataFrame) -> DataFrame:
    """Displacements less the motion that a profile's stations share on a day.

    That is the median, over the stations of the day, of how far each is from its own median.  On days
    with fewer than ``LEAST_STATIONS`` stations it counts as none.
    """
    columns = [f"{axis}_mm" for axis in AXES]
    usual = displacements.groupBy("station", "profile").agg(*(F.median(c).alias(f"{c}_usual") for c in columns))
    shared = displacements.join(usual, ["station", "profile"]).groupBy("profile", "day").agg(
        F.count(F.lit(1)).alias("stations"),
        *(F.median(F.col(c) - F.col(f"{c}_usual")).alias(f"{c}_shared") for c in columns))
    return displacements.join(shared, ["profile", "day"]).select("station", "profile", "day", "stations", *(
        (F.col(c) - F.when(F.col("stations") >= LEAST_STATIONS, F.col(f"{c}_shared")).otherwise(0.0)).alias(c)
        for c in columns))


def coordinate_outliers(daily: DataFrame, threshold_m: float = 0.2) -> DataFrame:
    """Days whose height is more than ``threshold_m`` away from the median of its station and profile."""
    rows = daily.select("name", "day", *station_and_profile(), "height")
    medians = rows.groupBy("station", "profile").agg(F.median("height").alias("station_median"))
    return rows.join(medians, ["station", "profile"]) \
        .withColumn("departure", F.col("height") - F.col("station_median")) \
        .where(F.abs("departure") > threshold_m) \
        .select("name", "day", "station", "profile", "height", "station_median", "departure")


def best_positions(results: DataFrame) -> DataFrame:
    """The most precise of the positions of each station, profile and epoch, and how many there were."""
    order = ["sdu_m", "sde_m", "sdn_m", "height", "latitude", "longitude"]
    chosen = ["latitude", "longitude", "height", "sdn_m", "sde_m", "sdu_m"]
    return results.groupBy(*station_and_profile(), "Timestamp") \
        .agg(F.min(F.struct(*order)).alias("best"), F.count(F.lit(1)).alias("solutions")) \
        .select("station", "profile", "Timestamp", *(F.col(f"best.{c}").alias(c) for c in chosen), "solutions")
