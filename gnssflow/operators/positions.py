"""Analytics over the position time series (the results table).

Rows are labelled ``<file stem>_<profile>``; repeats from several attempts,
navigation files or product bundles all count.  Every aggregate here is a
partial (map-side) aggregation, so a label holding a large share of all rows
is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gnssflow.functions import station_of, text_after_last, utc_day

# Relative accuracy parameter of approximate percentiles: ranks fall within
# n / accuracy of the exact ones.
QUANTILE_ACCURACY = 10_000


def daily_positions(results: DataFrame) -> DataFrame:
    """Daily mean coordinates per label."""
    return (results.groupBy("name", utc_day("Timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("epochs"), F.avg("latitude").alias("latitude"),
                 F.avg("longitude").alias("longitude"), F.avg("height").alias("height"),
                 F.avg("sdu_m").alias("sdu_mean")))


def approx_height_quantiles(results: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile heights per label, with exact counts."""
    q = F.percentile_approx("height", [0.05, 0.5, 0.95], accuracy)
    return (results.groupBy("name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("name", "n", F.col("q")[0].alias("h05"), F.col("q")[1].alias("h50"),
                    F.col("q")[2].alias("h95")))


def profile_comparison(results: DataFrame) -> DataFrame:
    """Height difference between single-point and precise-point solutions at each epoch."""
    name = F.col("name")
    kind = F.when(name.endswith("_PPP.conf"), F.lit("ppp")).when(name.endswith("_SPP.conf"),
                                                                  F.lit("spp"))
    rows = (results.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .withColumn("stem", F.expr("substring(name, 1, length(name) - 9)")))
    per = (rows.groupBy("stem", "Timestamp")
           .agg(F.avg(F.when(F.col("kind") == "ppp", F.col("height"))).alias("ppp_height"),
                F.avg(F.when(F.col("kind") == "spp", F.col("height"))).alias("spp_height"),
                F.count(F.when(F.col("kind") == "ppp", 1)).alias("n_ppp"),
                F.count(F.when(F.col("kind") == "spp", 1)).alias("n_spp")))
    return (per.where((F.col("n_ppp") > 0) & (F.col("n_spp") > 0))
            .select("stem", "Timestamp", "ppp_height", "spp_height",
                    (F.col("spp_height") - F.col("ppp_height")).alias("dh")))


def position_repeatability(daily: DataFrame) -> DataFrame:
    """Day-to-day height repeatability (sample standard deviation) per station and profile."""
    return (daily.groupBy(station_of("name").alias("station"),
                          text_after_last("name", "_").alias("profile"))
            .agg(F.count(F.lit(1)).alias("days"), F.stddev_samp("height").alias("height_sd")))


def profile_quality(results: DataFrame) -> DataFrame:
    """Positions per profile and quality flag, their share and mean vertical sigma."""
    per = (results.groupBy(text_after_last("name", "_").alias("profile"), "Q")
           .agg(F.count(F.lit(1)).alias("positions"), F.avg("sdu_m").alias("sdu_mean")))
    totals = per.groupBy("profile").agg(F.sum("positions").alias("_total"))
    return (per.join(totals, "profile")
            .select("profile", "Q", "positions",
                    (F.col("positions") / F.col("_total")).alias("share"), "sdu_mean"))


def duplicate_positions(results: DataFrame) -> DataFrame:
    """Epochs that appear more than once for one label, and how far their heights disagree."""
    return (results.groupBy("name", "Timestamp")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("height").alias("heights"),
                 (F.max("height") - F.min("height")).alias("height_spread"))
            .where(F.col("copies") >= 2))


def robust_daily_coordinates(results: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Daily coordinates per label after iterative removal of height outliers.

    Each round computes the mean and population standard deviation of height
    over the kept rows of every still-active (name, day) group and drops kept
    rows with |height - mean| > sigmas * sd.  A group stops after the first
    round that drops nothing; ``rounds`` counts that round too.  Every round
    either finishes a group or drops at least one of its rows, so the loop
    ends.

    The rounds run as distributed aggregations and joins; only whether any
    group is still active reaches Spark's driver.  Each round's flagged rows are
    checkpointed, so lineage stays one round deep.
    """
    spark: SparkSession = results.sparkSession
    _ensure_checkpoint_dir(spark)
    key = ["name", "day"]
    rows = (results.select("name", utc_day("Timestamp").alias("day"), "latitude", "longitude",
                           "height")
            .withColumn("kept", F.lit(True)))
    rows = rows.checkpoint()
    done = None
    rnd = 0
    while True:
        rnd += 1
        stats = (rows.where("kept").groupBy(*key)
                 .agg(F.avg("height").alias("_mean"), F.stddev_pop("height").alias("_sd")))
        flagged = rows.join(stats, key, "left").withColumn(
            "_drop", F.col("kept") & (F.col("_sd") > 0) & (F.abs(F.col("height") - F.col("_mean"))
                                      > F.lit(sigmas) * F.col("_sd")))
        flagged = flagged.withColumn("_drop", F.coalesce("_drop", F.lit(False)))
        per_group = flagged.groupBy(*key).agg(F.max("_drop").alias("_any"))
        flagged = flagged.join(per_group, key).checkpoint()
        finished = (flagged.where(~F.col("_any"))
                    .groupBy(*key)
                    .agg(F.count(F.when(F.col("kept"), 1)).alias("kept"),
                         F.count(F.when(~F.col("kept"), 1)).alias("dropped"),
                         F.avg(F.when(F.col("kept"), F.col("latitude"))).alias("latitude"),
                         F.avg(F.when(F.col("kept"), F.col("longitude"))).alias("longitude"),
                         F.avg(F.when(F.col("kept"), F.col("height"))).alias("height"))
                    .withColumn("rounds", F.lit(rnd)))
        done = finished if done is None else done.unionByName(finished)
        # The next round reads the checkpointed rows, so lineage stays one round deep.
        rows = (flagged.where(F.col("_any"))
                .select("name", "day", "latitude", "longitude", "height",
                        (F.col("kept") & ~F.col("_drop")).alias("kept")))
        if rows.isEmpty():
            break
    return done.select("name", "day", "kept", "dropped", F.col("rounds").cast("int"),
                       "latitude", "longitude", "height")


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; name one under the work folder only when unset."""
    from gnssflow.session import new_run_dir

    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is not None:
        if not context.getCheckpointDir():
            context.setCheckpointDir(new_run_dir(spark, "checkpoints"))
    elif not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", new_run_dir(spark, "checkpoints"))
