"""Streaming jobs end with the same rows as their batch forms, across batches and restarts."""

from __future__ import annotations

import os

from conftest import tables

from gnssflow.operators import solutions
from gnssflow.schemas import RAW_FILES, RESULTS, SOLUTION_LINES
from gnssflow.sources.tables import read_table
from gnssflow.streaming import jobs


def _land(df, folder, parts, order_by):
    """Write ``df`` as ``parts`` Parquet files, in ``order_by`` order, one file per landing."""
    rows = df.orderBy(order_by).collect()
    size = -(-len(rows) // parts)
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{k:03d}"))
    return os.path.join(folder, "*")


def test_arrival_counts_over_batches_and_restart(spark, scratch_dir):
    raw = read_table(spark, tables("sf0.1"), "raw_files")
    landing = f"{scratch_dir}/landing"
    # Land in reverse arrival order, so later batches carry earlier hours.
    _land(raw, landing, 6, raw.modified.desc())
    out, ckpt = f"{scratch_dir}/counts", f"{scratch_dir}/ckpt"
    first = jobs.read_parquet_stream(spark, f"{landing}/*", RAW_FILES, max_files=2)
    jobs.arrival_counts(first, out, ckpt)
    again = jobs.read_parquet_stream(spark, f"{landing}/*", RAW_FILES, max_files=2)
    got = jobs.arrival_counts(again, out, ckpt)
    from pyspark.sql import functions as F
    want = (raw.groupBy(F.date_trunc("hour", "modified").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_load_equals_batch_load(spark, scratch_dir):
    folder = tables("sf0.01")
    lines = read_table(spark, folder, "solution_lines")
    runs = read_table(spark, folder, "solver_runs")
    landing = f"{scratch_dir}/landing"
    # Every line lands twice, in different files, so copies span micro-batches.
    _land(lines.unionByName(lines), landing, 5, "line_no")
    results, invalid, ckpt = (f"{scratch_dir}/results", f"{scratch_dir}/invalid",
                              f"{scratch_dir}/ckpt")
    for _ in range(2):
        stream = jobs.read_parquet_stream(spark, f"{landing}/*", SOLUTION_LINES, max_files=2)
        jobs.load_results_stream(stream, runs, results, invalid, ckpt)
    got = sorted(map(tuple, spark.read.schema(RESULTS).orc(results).collect()))
    want = sorted(map(tuple, solutions.positions(lines, runs).collect()))
    assert got == want
    bad = spark.read.parquet(invalid)
    assert bad.count() == solutions.invalid_lines(lines, runs).count()
