"""Properties of the binned joins and interval merges on random catalogs, against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import tables

from gnssflow.operators import catalog_checks, matching
from gnssflow.schemas import CATALOG

T0 = 1_700_000_000
times = st.one_of(st.none(), st.integers(T0 - 200_000, T0 + 400_000))
rows = st.tuples(
    st.sampled_from(["abcd0010.17o", "abcd0010.17n", "efgh0010.17o", "ABCD0020.17o", "x.clk"]),
    st.sampled_from(["obs", "rinex", "clk", "sp3", "ionex", "OBS", None]),
    st.sampled_from(["/a", "/b", "/c", None]),
    times, times)
catalogs = st.lists(rows, min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _pairs(cat, tol=3600):
    out = []
    for o in cat:
        for n in cat:
            if o[1] == "obs" and n[1] == "rinex" and None not in (o[3], o[4], n[3], n[4]) \
                    and o[3] >= n[3] and abs(o[4] - n[4]) < tol:
                out.append((o[0], n[2], o[2], max(o[3], n[3]), min(o[4], n[4])))
    return out


def _bundles(cat):
    out = []
    for c in cat:
        for s in cat:
            for i in cat:
                if (c[1], s[1], i[1]) == ("clk", "sp3", "ionex") and c[3] is not None \
                        and c[3] == s[3] == i[3]:
                    out.append((c[2], s[2], i[2], i[3], i[4]))
    return out


def _key(r):
    return repr(r)


@SETTINGS
@given(cat=catalogs)
def test_pairs_and_work_items_equal_brute_force(spark, cat):
    df = spark.createDataFrame(cat, CATALOG)
    pairs = matching.rover_pairs(df)
    assert sorted(map(tuple, pairs.collect()), key=_key) == sorted(_pairs(cat), key=_key)
    work = matching.work_items(pairs, matching.product_bundles(df), broadcast_limit=0)
    want = [(p[0], p[1], p[2], b[0], b[1], b[2], p[3], p[4]) for p in _pairs(cat)
            for b in _bundles(cat) if b[3] is not None and b[4] is not None
            and p[3] >= b[3] and p[4] <= b[4]]
    assert sorted(map(tuple, work.collect()), key=_key) == sorted(want, key=_key)


@SETTINGS
@given(cat=catalogs)
def test_observation_gaps_equal_brute_force(spark, cat):
    df = spark.createDataFrame(cat, CATALOG)
    by_station = {}
    for name, typ, _, s, e in cat:
        if typ == "obs" and s is not None and e is not None and s <= e:
            by_station.setdefault(name[:4].lower(), []).append((s, e))
    want = []
    for station, spans in by_station.items():
        spans.sort()
        reach = None
        for s, e in spans:
            if reach is not None and s - reach > 3600:
                want.append((station, reach, s, s - reach))
            reach = e if reach is None else max(reach, e)
    got = catalog_checks.observation_gaps(df, bucket_s=50_000).collect()
    assert sorted(map(tuple, got)) == sorted(want)


@SETTINGS
@given(cat=catalogs)
def test_observation_coverage_equals_brute_force(spark, cat):
    df = spark.createDataFrame(cat, CATALOG)
    seconds, files = {}, {}
    for name, typ, _, s, e in cat:
        if typ != "obs" or s is None or e is None or s > e:
            continue
        for d in range(s // 86400, e // 86400 + 1):
            key = (name[:4].lower(), d)
            files[key] = files.get(key, 0) + 1
            lo, hi = max(s, d * 86400), min(e, (d + 1) * 86400)
            seconds.setdefault(key, []).append((lo, hi))
    want = {}
    for key, spans in seconds.items():
        spans.sort()
        total, cur = 0, None
        for lo, hi in spans:
            if cur is None or lo > cur[1]:
                if cur:
                    total += cur[1] - cur[0]
                cur = [lo, hi]
            else:
                cur[1] = max(cur[1], hi)
        total += cur[1] - cur[0]
        want[key] = (files[key], total)
    got = {(r.station, (r.day - dt.date(1970, 1, 1)).days): (r.files, r.covered_s)
           for r in catalog_checks.observation_coverage(df).collect()}
    assert got == want


def test_results_independent_of_partition_count(spark):
    from gnssflow.plans import matching as jobs
    from gnssflow.plans import results

    folder = tables("odd")
    runs = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        runs.append((sorted(map(tuple, jobs.work_items(spark, folder).collect()), key=_key),
                     sorted(map(tuple, results.daily_positions(spark, folder).collect()),
                            key=_key)))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert runs[0][0] == runs[1][0]
    assert [r[:3] for r in runs[0][1]] == [r[:3] for r in runs[1][1]]
