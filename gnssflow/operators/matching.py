"""Match station recordings to the files they need.

* ``product_bundles``: clock, orbit and ionosphere files that start at the same
  second, with the ionosphere file's window.
* ``rover_pairs``: every observation file with every navigation file that
  starts no later and ends within a tolerance of it (any station), with the
  overlap window.  The window may be inverted; such pairs are kept.
* ``work_items``: rover pairs whose window lies inside a bundle's window.
* ``station_pairs``: the per-station form of pairing, by file name.

Every join keeps all matches, so repeated catalog rows multiply results; no
nearest- or best-file choice is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gnssflow.functions import drop_suffix, utc_day
from gnssflow.operators.joins import BROADCAST_BYTES, band_join, overlap_join
from gnssflow.schemas import WORK_ITEM_COLUMNS

DEFAULT_TOLERANCE_S = 3600
DAY_S = 86400
# The file kind that each input path of a match refers to.
INPUT_KINDS = {"obs_path": "obs", "nav_path": "rinex", "clk_path": "clk", "sp3_path": "sp3", "ionex_path": "ionex"}


def files_of_type(catalog: DataFrame, kind: str) -> DataFrame:
    """Catalog entries of one file kind (exact, case-sensitive)."""
    return catalog.where(F.col("type") == F.lit(kind))


def product_bundles(catalog: DataFrame) -> DataFrame:
    """Clock, orbit and ionosphere files with an identical start time."""
    clk = files_of_type(catalog, "clk").where(F.col("time_start").isNotNull()) \
        .select(F.col("path").alias("clk_path"), F.col("time_start").alias("t"))
    sp3 = files_of_type(catalog, "sp3").where(F.col("time_start").isNotNull()) \
        .select(F.col("path").alias("sp3_path"), F.col("time_start").alias("t"))
    ion = files_of_type(catalog, "ionex").where(F.col("time_start").isNotNull()) \
        .select(F.col("path").alias("ionex_path"), F.col("time_start").alias("t"),
                F.col("time_start").alias("sat_time_start"),
                F.col("time_end").alias("sat_time_end"))
    return (clk.join(sp3, "t").join(ion, "t")
            .select("clk_path", "sp3_path", "ionex_path", "sat_time_start", "sat_time_end"))


def with_overlap(pairs: DataFrame) -> DataFrame:
    """Window of a pair: the later start and the earlier end."""
    return pairs.select(
        "name", "nav_path", "obs_path",
        F.greatest("o_start", "n_start").alias("rover_time_start"),
        F.least("o_end", "n_end").alias("rover_time_end"))


def _sides(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    obs = files_of_type(catalog, "obs").where(
        F.col("time_start").isNotNull() & F.col("time_end").isNotNull()).select(
        "name", F.col("path").alias("obs_path"), F.col("time_start").alias("o_start"),
        F.col("time_end").alias("o_end"))
    nav = files_of_type(catalog, "rinex").where(
        F.col("time_start").isNotNull() & F.col("time_end").isNotNull()).select(
        F.col("name").alias("nav_name"), F.col("path").alias("nav_path"),
        F.col("time_start").alias("n_start"), F.col("time_end").alias("n_end"))
    return obs, nav


def rover_pairs(catalog: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_S,
                drop_inverted: bool = False, salt: int = 8) -> DataFrame:
    """Observation files paired with navigation files of any station.

    Condition: obs starts at or after the navigation file, and their end times
    differ by strictly less than ``tolerance_s``.  Evaluated as a band join on
    end-time bins; the navigation side is broadcast when its row count is
    small, else both sides are salted so a hot bin spreads over tasks.
    """
    obs, nav = _sides(catalog)
    cond = (F.col("o_start") >= F.col("n_start")) & \
        (F.abs(F.col("o_end") - F.col("n_end")) < F.lit(tolerance_s))
    pairs = with_overlap(band_join(obs, nav, "o_end", "n_end", tolerance_s, cond, salt=salt))
    if drop_inverted:
        pairs = pairs.where(F.col("rover_time_start") <= F.col("rover_time_end"))
    return pairs


def work_items(pairs: DataFrame, bundles: DataFrame,
               broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Rover pairs whose window lies inside a bundle window (both ends inclusive).

    The containment test implies that the two windows overlap, so pairs and bundles
    meet in the time ranges that both touch, and a pair never meets all bundles.
    Bundles are about one per product day; up to ``broadcast_limit`` bytes they are
    broadcast, and beyond it shuffled with the pairs.
    """
    cond = (F.col("rover_time_start") >= F.col("sat_time_start")) & \
        (F.col("rover_time_end") <= F.col("sat_time_end"))
    return overlap_join(pairs, bundles, (F.col("rover_time_start"), F.col("rover_time_end")),
                        (F.col("sat_time_start"), F.col("sat_time_end")), cond, broadcast_limit) \
        .select(*WORK_ITEM_COLUMNS)


def station_pairs(catalog: DataFrame) -> DataFrame:
    """Observation and navigation files of one station and session, by name.

    Names must agree apart from their last four characters; the observation
    file must start and end no later than the navigation file.
    """
    obs, nav = _sides(catalog)
    obs = obs.where(F.col("name").isNotNull()).withColumn("stem", drop_suffix("name", 4))
    nav = nav.where(F.col("nav_name").isNotNull()).withColumn("stem", drop_suffix("nav_name", 4))
    cond = (F.col("o_start") <= F.col("n_start")) & (F.col("o_end") <= F.col("n_end"))
    return with_overlap(obs.join(nav, "stem").where(cond))


def inverted_windows(work: DataFrame) -> DataFrame:
    """Work items whose window starts after it ends, with the overrun in seconds."""
    return (work.where(F.col("rover_time_start") > F.col("rover_time_end"))
            .withColumn("overrun_s", F.col("rover_time_start") - F.col("rover_time_end")))


def _span() -> F.Column:
    return F.concat_ws(" ", *(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("time_start", "time_end")))


def distinct_spans(catalog: DataFrame) -> DataFrame:
    """A catalog with one row per file kind and time span, and the number of ``files`` it stands for.

    Matching depends on kinds and times alone, so it can run on these few rows where only counts or
    existence are asked for.  ``path`` names the span.
    """
    return catalog.groupBy("type", "time_start", "time_end").agg(F.count(F.lit(1)).alias("files")) \
        .select(_span().alias("name"), "type", _span().alias("path"), "time_start", "time_end", "files")


def count_matches(matches: DataFrame, spans: DataFrame) -> DataFrame:
    """How many matches of files the ``matches`` of ``spans`` stand for, as one row with ``rows``."""
    total = F.lit(1).cast("long")
    for column, kind in INPUT_KINDS.items():
        if column in matches.columns:
            files = files_of_type(spans, kind).select(F.col("path").alias(column), F.col("files").alias(f"{column}_files"))
            matches, total = matches.join(files, column), total * F.col(f"{column}_files")
    return matches.agg(F.coalesce(F.sum(total), F.lit(0)).alias("rows"))


def unmatched_observations(catalog: DataFrame) -> DataFrame:
    """Observation files that no work item uses, with the reason.

    'no_nav' when no rover pair holds the file, else 'no_bundle'.  Files are
    matched by their distinct time spans, so no pairs of files are built.
    """
    spans = distinct_spans(catalog)
    pairs = rover_pairs(spans)
    work = work_items(pairs, product_bundles(spans))
    obs = (files_of_type(catalog, "obs")
           .where(F.col("path").isNotNull() & F.col("time_start").isNotNull()
                  & F.col("time_end").isNotNull())
           .select("name", "path", "time_start", "time_end").dropDuplicates())

    def paths_in(matches: DataFrame) -> DataFrame:
        found = matches.select(F.col("obs_path").alias("span")).distinct()
        return obs.select("path", _span().alias("span")).join(found, "span", "left_semi").select("path").distinct()

    return (obs.join(paths_in(work), "path", "left_anti")
            .join(paths_in(pairs).withColumn("paired", F.lit(True)), "path", "left")
            .select("name", "path", "time_start", "time_end",
                    F.when(F.col("paired"), F.lit("no_bundle")).otherwise(F.lit("no_nav"))
                    .alias("reason")))


def products_to_fetch(catalog: DataFrame) -> DataFrame:
    """Per day with unmatched observation files, the kinds of supporting files that the catalog lacks.

    A file serves a day if it starts at midnight; a navigation file must also end within an hour of
    the next midnight, and an ionosphere file not before it.  ``waiting`` counts the day's unmatched files.
    """
    kinds, start, end = [k for k in INPUT_KINDS.values() if k != "obs"], F.col("time_start"), F.col("time_end")
    whole_day = F.when(F.col("type") == "ionex", end >= start + DAY_S) \
        .when(F.col("type") == "rinex", F.abs(end - start - DAY_S) < DEFAULT_TOLERANCE_S).otherwise(True)
    there = catalog.where(F.col("type").isin(kinds) & (F.pmod(start, F.lit(DAY_S)) == 0) & whole_day) \
        .select(utc_day("time_start").alias("day"), F.col("type").alias("kind")).distinct()
    return unmatched_observations(catalog).groupBy(utc_day("time_start").alias("day")) \
        .agg(F.count(F.lit(1)).alias("waiting")) \
        .select("day", F.explode(F.array(*map(F.lit, kinds))).alias("kind"), "waiting") \
        .join(there, ["day", "kind"], "left_anti")
