"""Catalog jobs against their reference SQL on stored tables, including odd rows."""

import pytest

from conftest import tables
from oracle import assert_same

from gnssflow.plans import catalog as C

CASES = [
    ("list_catalog", C.list_catalog, C.LIST_CATALOG_SQL),
    ("catalog_duplicates", C.catalog_duplicates, C.CATALOG_DUPLICATES_SQL),
    ("catalog_name_conflicts", C.catalog_name_conflicts, C.CATALOG_NAME_CONFLICTS_SQL),
    ("malformed_catalog_rows", C.malformed_catalog_rows, C.MALFORMED_CATALOG_ROWS_SQL),
    ("catalog_daily_coverage", C.catalog_daily_coverage, C.CATALOG_DAILY_COVERAGE_SQL),
    ("station_day_inventory", C.station_day_inventory, C.STATION_DAY_INVENTORY_SQL),
    ("dedupe_catalog", C.dedupe_catalog, C.DEDUPE_CATALOG_SQL),
    ("open_catalog", C.open_catalog, C.OPEN_CATALOG_SQL),
    ("observation_gaps", C.observation_gaps, C.OBSERVATION_GAPS_SQL),
    ("orphaned_archive_files", C.orphaned_archive_files, C.ORPHANED_ARCHIVE_FILES_SQL),
    ("unarchived_catalog_entries", C.unarchived_catalog_entries,
     C.UNARCHIVED_CATALOG_ENTRIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    folder = tables(scale)
    assert_same(job(spark, folder), sql, folder)


def test_approx_stations_within_five_percent(spark):
    folder = tables("sf0.1")
    from oracle import duck

    exact = dict(duck(folder).execute(
        "SELECT (DATE '1970-01-01' + CAST(floor(time_start / 86400) AS INTEGER))::VARCHAR, "
        "count(DISTINCT lower(substring(name, 1, 4))) FROM gnss_files "
        "WHERE type = 'obs' AND time_start IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day.isoformat(): r.stations for r in C.approx_stations_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] >= 1 and abs(got[day] - n) <= 0.05 * n + 0.5
