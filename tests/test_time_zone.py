"""Results do not depend on the session time zone: all times are UTC seconds."""

from __future__ import annotations

import pytest

from conftest import tables

from gnssflow.plans import catalog, matching, processing, raw, results, streams

JOBS = [catalog.list_catalog, catalog.catalog_daily_coverage, catalog.station_day_inventory,
        matching.product_days, processing.job_specs, raw.late_arrivals, raw.file_spans,
        results.parse_positions, results.daily_positions, results.solver_stats,
        streams.stream_arrival_counts]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_zone(spark, job):
    folder = tables("sf0.001")
    want = _rows(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = _rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
