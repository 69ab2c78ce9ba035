"""Reports and checks over the file catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gnssflow.functions import format_epoch, station_of, utc_day
from gnssflow.schemas import FILE_TYPES

ENTRY_KEY = ["name", "type", "time_start", "time_end"]
CATALOG_COLUMNS = ["name", "type", "path", "time_start", "time_end"]


def list_catalog(catalog: DataFrame) -> DataFrame:
    """Every entry with both times as 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return catalog.select("name", "type", "path",
                          format_epoch("time_start").alias("time_start"),
                          format_epoch("time_end").alias("time_end"))


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Entries registered more than once (nulls group together)."""
    return (catalog.groupBy(*ENTRY_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("path").alias("paths"))
            .where(F.col("copies") >= 2))


def catalog_name_conflicts(catalog: DataFrame) -> DataFrame:
    """(name, type) registered with two or more distinct spans."""
    spans = catalog.where(F.col("time_start").isNotNull() & F.col("time_end").isNotNull())
    return (spans.groupBy("name", "type")
            .agg(F.countDistinct("time_start", "time_end").alias("spans"),
                 F.min("time_start").alias("first_start"),
                 F.max("time_end").alias("last_end"))
            .where(F.col("spans") >= 2))


def malformed_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Rows no matching join can use correctly, with the first failing check."""
    reason = (F.when(F.col("time_start").isNull() | F.col("time_end").isNull(),
                     F.lit("null_time"))
              .when(F.col("type").isNull() | ~F.col("type").isin(*FILE_TYPES), F.lit("bad_type"))
              .when(F.col("path").isNull(), F.lit("null_path"))
              .when(F.col("time_start") > F.col("time_end"), F.lit("inverted")))
    return (catalog.select(*CATALOG_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def catalog_daily_coverage(catalog: DataFrame) -> DataFrame:
    """Files and distinct names per UTC day of start and type."""
    return (catalog.where(F.col("time_start").isNotNull() & F.col("type").isNotNull())
            .groupBy(utc_day("time_start").alias("day"), "type")
            .agg(F.count(F.lit(1)).alias("files"), F.countDistinct("name").alias("names")))


def dedupe(catalog: DataFrame) -> DataFrame:
    """One row per distinct entry; nulls compare equal."""
    return catalog.select(*CATALOG_COLUMNS).dropDuplicates(CATALOG_COLUMNS)


def station_day_inventory(catalog: DataFrame) -> DataFrame:
    """Observation and navigation files per station and UTC day."""
    rows = catalog.where(F.col("type").isin("obs", "rinex") & F.col("time_start").isNotNull())
    return (rows.groupBy(station_of("name").alias("station"), utc_day("time_start").alias("day"))
            .agg(F.count(F.when(F.col("type") == "obs", 1)).alias("obs_files"),
                 F.count(F.when(F.col("type") == "rinex", 1)).alias("nav_files")))


def approx_stations_per_day(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations delivering observation files, per UTC day.

    A HyperLogLog++ sketch per day keeps the cost flat however many files a
    station delivers; ``rsd`` is the sketch's relative standard deviation.
    """
    rows = catalog.where((F.col("type") == "obs") & F.col("time_start").isNotNull())
    return (rows.groupBy(utc_day("time_start").alias("day"))
            .agg(F.greatest(F.approx_count_distinct(station_of("name"), rsd), F.lit(1))
                 .cast("long").alias("stations")))


def observation_gaps(catalog: DataFrame, min_gap_s: int = 3600,
                     bucket_s: int = 86400) -> DataFrame:
    """Periods longer than ``min_gap_s`` no observation file of a station covers.

    Gaps lie between consecutive pieces of the union of the station's
    intervals (see ``union_of_intervals``).
    """
    rows = (catalog.where((F.col("type") == "obs") & F.col("time_start").isNotNull()
                          & F.col("time_end").isNotNull()
                          & (F.col("time_start") <= F.col("time_end")))
            .select(station_of("name").alias("station"), F.col("time_start").alias("lo"),
                    F.col("time_end").alias("hi")))
    merged = union_of_intervals(rows, ["station"], bucket_s)
    w = Window.partitionBy("station").orderBy("lo")
    return (merged.withColumn("prev_hi", F.lag("hi").over(w))
            .where(F.col("prev_hi").isNotNull() & (F.col("lo") - F.col("prev_hi") > min_gap_s))
            .select("station", F.col("prev_hi").alias("gap_start"), F.col("lo").alias("gap_end"),
                    (F.col("lo") - F.col("prev_hi")).alias("gap_s")))


def observation_coverage(catalog: DataFrame) -> DataFrame:
    """Seconds of each UTC day a station's observation files cover, overlaps counted once.

    Files spanning midnight count towards each day they touch, clipped to
    [midnight, next midnight].  ``files`` counts the files touching the day;
    ``covered_s`` sums the merged pieces' lengths (end minus start).
    """
    rows = (catalog.where((F.col("type") == "obs") & F.col("time_start").isNotNull()
                          & F.col("time_end").isNotNull()
                          & (F.col("time_start") <= F.col("time_end")))
            .select(station_of("name").alias("station"), "time_start", "time_end"))
    first = F.floor(F.col("time_start") / 86400).cast("long")
    last = F.floor(F.col("time_end") / 86400).cast("long")
    per_day = (rows.withColumn("d", F.explode(F.sequence(first, last)))
               .select("station", "d",
                       F.greatest(F.col("time_start"), F.col("d") * 86400).alias("lo"),
                       F.least(F.col("time_end"), (F.col("d") + 1) * 86400).alias("hi")))
    files = per_day.groupBy("station", "d").agg(F.count(F.lit(1)).alias("files"))
    covered = (union_of_intervals(per_day, ["station", "d"], 3600)
               .groupBy("station", "d").agg(F.sum(F.col("hi") - F.col("lo")).alias("covered_s")))
    return (files.join(covered, ["station", "d"])
            .select("station", F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
                    "files", F.col("covered_s").cast("long").alias("covered_s")))


def union_of_intervals(rows: DataFrame, keys: list[str], bucket_s: int) -> DataFrame:
    """Union of closed intervals ``[lo, hi]`` per key, as one row per merged piece.

    Built in two levels so a key with very many intervals never sorts in one
    task: intervals are merged within (key, start bucket of ``bucket_s``
    seconds) first, then the far fewer pieces are merged per key.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col("lo") / F.lit(bucket_s)))
    pieces = _merge(bucketed, [*keys, "_bucket"])
    return _merge(pieces.select(*keys, "lo", "hi"), keys)


def _merge(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Union of closed intervals ``[lo, hi]`` per key: one row per merged piece."""
    w = Window.partitionBy(*keys).orderBy("lo", "hi")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.withColumn("reach", F.max("hi").over(before))
              .withColumn("new_piece", F.when(F.col("reach").isNull() | (F.col("lo") > F.col("reach")), 1)
                          .otherwise(0))
              .withColumn("piece", F.sum("new_piece").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (starts.groupBy(*keys, "piece")
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
            .drop("piece"))


def product_days(catalog: DataFrame, bundles: DataFrame) -> DataFrame:
    """Per UTC day: which precise products start that day and how many bundles form."""
    products = catalog.where(F.col("type").isin("clk", "sp3", "ionex")
                             & F.col("time_start").isNotNull())
    days = (products.groupBy(utc_day("time_start").alias("day"))
            .agg(*[F.max(F.col("type") == t).alias(f"has_{t}") for t in ("clk", "sp3", "ionex")]))
    per_day = (bundles.groupBy(utc_day("sat_time_start").alias("day"))
               .agg(F.count(F.lit(1)).alias("bundles")))
    return (days.join(per_day, "day", "left")
            .select("day", "has_clk", "has_sp3", "has_ionex",
                    F.coalesce("bundles", F.lit(0)).cast("long").alias("bundles")))


def orphaned_archive_files(archive: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored files that no catalog entry points to: ``path, length``.

    Only paths are compared; the stored bytes are never shuffled.
    """
    registered = catalog.where(F.col("path").isNotNull()).select("path").distinct()
    return (archive.select("path", F.length("content").cast("long").alias("length"))
            .join(registered, "path", "left_anti"))


def unarchived_catalog_entries(catalog: DataFrame, archive: DataFrame) -> DataFrame:
    """Catalog rows (repeats kept) whose archive path holds no stored bytes."""
    stored = archive.select("path")
    return (catalog.where(F.col("path").isNotNull())
            .join(stored, "path", "left_anti").select(*CATALOG_COLUMNS))
