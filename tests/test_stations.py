"""Station series against plain Python, and result reports against SQL over the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from conftest import tables
from oracle import assert_same

from gnssflow.operators import movements
from gnssflow.plans import matching, results, stations

DAY = dt.date(2026, 3, 2)


@pytest.fixture(scope="module")
def daily():
    """Made-up daily coordinates; days are missing, and some stations have two files a day."""
    rng, rows = random.Random(8), []
    for station in ("aaaa", "bbbb", "cccc", "dddd"):
        place = rng.uniform(-80, 80), rng.uniform(-180, 180), rng.uniform(0, 900)
        for day in sorted(rng.sample(range(30), 12)):
            for session in range(rng.choice([1, 1, 2])):
                rows.append((f"{station.upper() if session else station}0{day:02}{session}_PPP.conf", DAY + dt.timedelta(day),
                             *(x + rng.gauss(0, 1e-6) for x in place[:2]), place[2] + rng.gauss(0, 0.3)))
    return rows + [("eeee0010_SPP.conf", DAY, 1.0, 2.0, 3.0)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "name string, day date, latitude double, longitude double, height double")


def plain_displacements(rows):
    points = defaultdict(list)
    for name, day, *place in rows:
        points[name[:4].lower(), name.rsplit("_", 1)[1], day].append(place)
    points = {key: [sum(values) / len(values) for values in zip(*places)] for key, places in points.items()}

    def cartesian(latitude, longitude, height):
        f = 1 / 298.257223563
        normal = 6378137 / math.sqrt(1 - f * (2 - f) * math.sin(latitude) ** 2)
        return np.array([(normal + height) * math.cos(latitude) * math.cos(longitude),
                         (normal + height) * math.cos(latitude) * math.sin(longitude),
                         (normal * (1 - f) ** 2 + height) * math.sin(latitude)])

    out = {}
    for (station, profile, day), (lat, lon, height) in points.items():
        first = min(d for s, p, d in points if (s, p) == (station, profile))
        lat0, lon0, height0 = points[station, profile, first]
        a, b = math.radians(lat0), math.radians(lon0)
        moved = cartesian(math.radians(lat), math.radians(lon), height) - cartesian(a, b, height0)
        axes = [[-math.sin(b), math.cos(b), 0], [-math.sin(a) * math.cos(b), -math.sin(a) * math.sin(b), math.cos(a)],
                [math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)]]
        out[station, profile, day] = tuple(round(1000 * float(np.dot(axis, moved))) for axis in axes)
    return out


def test_displacements_and_what_builds_on_them(spark, daily):
    moved = movements.station_displacements(frame(spark, daily)).cache()
    expected = plain_displacements(daily)
    assert {tuple(r[:3]): tuple(r[3:]) for r in moved.collect()} == expected
    turned = movements.station_displacements(frame(spark, [(n, d, a, o + 360, h) for n, d, a, o, h in daily]))
    assert moved.exceptAll(turned).count() == 0

    series = defaultdict(dict)
    for (station, profile, day), values in expected.items():
        series[station, profile][day] = values
    for row in movements.station_velocities(moved).collect():
        days = series[row.station, row.profile]
        assert row.days == len(days)
        if row.days == 1:
            assert row[3:] == (None,) * 4
            continue
        t = np.array([(d - DAY).days for d in days])
        fits = [np.polyfit(t, [v[i] for v in days.values()], 1) for i in range(3)]
        off = np.array([v[2] for v in days.values()]) - np.polyval(fits[2], t)
        assert np.allclose(row[3:], [*(f[0] * 365.25 for f in fits), math.sqrt((off ** 2).mean())], atol=2e-6, rtol=1e-9)

    filtered = {tuple(r[:3]): tuple(r[3:]) for r in movements.without_common_motion(moved).collect()}
    usual = {group: [median(v[i] for v in days.values()) for i in range(3)] for group, days in series.items()}
    for (station, profile, day), values in expected.items():
        there = [g for g in series if g[1] == profile and day in series[g]]
        common = [median(series[g][day][i] - usual[g][i] for g in there) if len(there) >= 3 else 0 for i in range(3)]
        assert filtered[station, profile, day] == (len(there), *(v - c for v, c in zip(values, common)))


def test_coordinate_outliers(spark, daily):
    heights = defaultdict(list)
    for name, _, _, _, height in daily:
        heights[name[:4].lower(), name[-8:]].append(height)
    found = {(r.name, r.day): (r.station_median, r.departure) for r in movements.coordinate_outliers(frame(spark, daily)).collect()}
    expected = {(n, d): (m, h - m) for n, d, _, _, h in daily for m in [median(heights[n[:4].lower(), n[-8:]])] if abs(h - m) > 0.2}
    assert found == expected and found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_equal_sql(spark, scale):
    folder = tables(scale)
    assert assert_same(stations.best_positions(spark, folder), stations.BEST_POSITIONS_SQL, folder)
    assert_same(results.reconcile_results(spark, folder), results.RECONCILE_RESULTS_SQL, folder)
    assert_same(matching.products_to_fetch(spark, folder).select("day", "kind", "waiting"), matching.PRODUCTS_TO_FETCH_SQL, folder)
