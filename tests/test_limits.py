"""Cases at the edge: far-off times, many profiles, tables in folders, constant groups, repeated loads."""

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import tables
from gnssflow.operators import joins, matching, positions, profiles
from gnssflow.plans import results, streams
from gnssflow.schemas import JOB_COLUMNS


def test_far_off_window_keeps_its_pairs(spark):
    pairs = spark.createDataFrame(
        [("a", 1000, 2000), ("b", 1000, 1_772_000_000_000_000), ("c", 1_772_000_000_000_000, 3000)],
        "name string, rover_time_start long, rover_time_end long")
    bundles = spark.createDataFrame([(0, 86400, "s"), (0, 1_773_000_000_000_000, "w")],
                                    "sat_time_start long, sat_time_end long, clk_path string")
    for column in matching.WORK_ITEM_COLUMNS:
        if column not in pairs.columns + bundles.columns:
            pairs = pairs.withColumn(column, F.lit(None).cast("string"))
    found = matching.work_items(pairs, bundles).select("name", "clk_path").collect()
    assert sorted(map(tuple, found)) == [("a", "s"), ("a", "w"), ("b", "w"), ("c", "s"), ("c", "w")]


@pytest.mark.parametrize("broadcast_limit", [0, joins.BROADCAST_BYTES])
def test_windows_of_all_lengths_meet_once(spark, broadcast_limit):
    rng = random.Random(6)

    def windows(count):
        ends = [(rng.randint(-10 ** 9, 2 * 10 ** 9), rng.choice([0, 3600, 86400, 10 ** 7, 10 ** 9, 2 ** 61])) for _ in range(count)]
        return [(i, low, low + rng.randint(-length, length)) for i, (low, length) in enumerate(ends)] + [(count, None, 5)]

    left, right = windows(150), windows(60)
    found = joins.overlap_join(
        spark.createDataFrame(left, "i long, a long, b long"), spark.createDataFrame(right, "j long, c long, d long"),
        (F.col("a"), F.col("b")), (F.col("c"), F.col("d")),
        (F.greatest("a", "b") >= F.least("c", "d")) & (F.least("a", "b") <= F.greatest("c", "d")),
        broadcast_limit)
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert sorted((r.i, r.j) for r in found.collect()) == sorted(
        (i, j) for i, a, b in left if a is not None for j, c, d in right if c is not None
        if max(a, b) >= min(c, d) and min(a, b) <= max(c, d))


def test_many_profiles(spark):
    names = profiles.profile_names(spark.range(1001).select(F.concat("id", F.lit(".conf")).alias("profile")))
    work = spark.range(2).select(*[F.col("id").cast("string").alias(c) for c in profiles.WORK_ITEM_COLUMNS])
    assert profiles.expand_profiles(work, names).count() == 2002


def test_streams_read_tables_in_folders(spark, scratch_dir):
    for name in ("raw_files", "solution_lines", "solver_runs", "gnss_files"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").repartition(3) \
            .write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.stream_arrival_counts, streams.stream_load_results, streams.stream_ingest_catalog):
        one, parts = job(spark, tables("sf0.001")), job(spark, scratch_dir)
        assert parts.count() == one.count() > 0
        assert parts.exceptAll(one).count() == 0


def test_two_loads_leave_one_results_table(spark):
    before = {t.name for t in spark.catalog.listTables()}
    first = results.load_results(spark, tables("sf0.001")).count()
    assert results.load_results(spark, tables("sf0.001")).count() == first
    assert {t.name for t in spark.catalog.listTables()} - before <= {"results"}


def test_job_without_map_keeps_its_profile(spark):
    job = {c: "x" for c in JOB_COLUMNS} | {"profile": "SPP.conf", "ionex_path": None}
    jobs = spark.createDataFrame([job], ", ".join(f"{c} string" for c in JOB_COLUMNS))
    texts = spark.createDataFrame([("SPP.conf", "pos1-posmode =single")], "profile string, config string")
    assert profiles.bind_profiles(jobs, texts).first()["config"] == "pos1-posmode =single"


def test_constant_heights_are_no_outliers(spark):
    rows = spark.createDataFrame([("a", 1772409600 + i, 1.0, 2.0, 0.1) for i in range(3)],
                                 "name string, Timestamp long, latitude double, longitude double, height double")
    found = positions.robust_daily_coordinates(rows).first()
    assert (found["kept"], found["dropped"]) == (3, 0) and abs(found["height"] - 0.1) < 1e-12
