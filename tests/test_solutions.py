"""Solution-line rules on made-up solver output, and position analytics checks."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from conftest import tables

from gnssflow.operators import positions as pos
from gnssflow.operators import solutions as sol
from gnssflow.schemas import SOLUTION_LINES

BASE = ("2017/01/01 00:00:30.900  45.125000000  25.500000000  100.2500  6  8  0.5000  0.2500"
        "  1.0000  0.1250 -0.1250  0.2500  0.00  0.0")


def _lines(spark, texts):
    return spark.createDataFrame(
        [(1, "aaaa0010.17o", "PPP.conf", i + 1, t) for i, t in enumerate(texts)], SOLUTION_LINES)


def test_line_rules(spark):
    texts = [BASE, BASE.replace("  ", "\t") + "\r", "% header", "", "x",
             BASE + " 1", " ".join(BASE.split()[:-1]), "  % indented note",
             BASE.replace("100.2500", "abc"), BASE.replace("00:00:30.900", "00:00:30"),
             BASE.replace("100.2500", "nan"), BASE.replace("00:00:30.900", "00:00:30.9999999"),
             BASE.replace("2017/01/01", "2017/02/30"), BASE.replace("00:00:30.900", "00:00:60.0")]
    df = _lines(spark, texts)
    status = {r.line_no: (r.status, r.tokens) for r in sol.split_solution_lines(df).collect()}
    assert status[1] == ("valid", 15) and status[2] == ("valid", 15)
    assert [status[k][0] for k in (3, 4, 5)] == ["ignored"] * 3
    assert status[6] == ("invalid", 16) and status[7] == ("invalid", 14)
    assert status[8][0] == "invalid"
    got = {r.line_no: r for r in sol.parse_positions(df).collect()}
    assert set(got) == {1, 2}
    assert got[1].name == "aaaa0010_PPP.conf" and got[1].Timestamp == 1483228830
    assert (got[1].Q, got[1].ns, got[1].height) == (6.0, 8.0, 100.25)


def test_approx_quantiles_within_rank_bounds(spark):
    results = sol.positions(spark.read.parquet(f"{tables('sf0.01')}/solution_lines.parquet"),
                            spark.read.parquet(f"{tables('sf0.01')}/solver_runs.parquet"))
    heights = {}
    for r in results.select("name", "height").collect():
        heights.setdefault(r.name, []).append(r.height)
    for r in pos.approx_height_quantiles(results).collect():
        hs = sorted(heights[r.name])
        n = len(hs)
        assert r.n == n
        for q, v in ((0.05, r.h05), (0.5, r.h50), (0.95, r.h95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, h in enumerate(hs) if h == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def _robust_plain(rows):
    kept, dropped, rounds = list(rows), 0, 0
    while True:
        rounds += 1
        hs = [h for _, _, h in kept]
        mean, sd = statistics.fmean(hs), statistics.pstdev(hs)
        keep = [r for r in kept if not abs(r[2] - mean) > 3 * sd]
        if len(keep) == len(kept):
            return len(kept), dropped, rounds, statistics.fmean(h for _, _, h in kept)
        dropped += len(kept) - len(keep)
        kept = keep


def test_robust_daily_coordinates_brute_force(spark):
    # Made-up heights: a tight cluster with outliers that fall out in successive rounds.
    rows = []
    for k in range(200):
        rows.append(("stn1_PPP.conf", 1483228800 + k, 45.0, 25.0, 100.0 + (k % 7) * 0.01))
    rows += [("stn1_PPP.conf", 1483230000, 45.0, 25.0, 130.0),
             ("stn1_PPP.conf", 1483230001, 45.0, 25.0, 104.0),
             ("stn1_PPP.conf", 1483230002, 45.0, 25.0, 100.9),
             ("stn2_SPP.conf", 1483228800, 1.0, 2.0, 5.0)]
    schema = ("name string, Timestamp long, latitude double, longitude double, height double")
    df = spark.createDataFrame(rows, schema)
    got = {r.name: r for r in pos.robust_daily_coordinates(df).collect()}
    for name in ("stn1_PPP.conf", "stn2_SPP.conf"):
        kept, dropped, rounds, height = _robust_plain(
            [(r[2], r[3], r[4]) for r in rows if r[0] == name])
        g = got[name]
        assert (g.kept, g.dropped, g.rounds) == (kept, dropped, rounds)
        assert math.isclose(g.height, height, rel_tol=1e-12)
    assert got["stn1_PPP.conf"].rounds >= 3


def test_robust_daily_coordinates_on_stored_results(spark):
    results = sol.positions(spark.read.parquet(f"{tables('sf0.01')}/solution_lines.parquet"),
                            spark.read.parquet(f"{tables('sf0.01')}/solver_runs.parquet"))
    groups = {}
    for r in results.collect():
        groups.setdefault((r.name, r.Timestamp // 86400), []).append(
            (r.latitude, r.longitude, r.height))
    got = {(r.name, (r.day - dt.date(1970, 1, 1)).days): r
           for r in pos.robust_daily_coordinates(results).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        kept, dropped, rounds, height = _robust_plain(rows)
        g = got[key]
        assert (g.kept, g.dropped, g.rounds) == (kept, dropped, rounds), key
        assert math.isclose(g.height, height, rel_tol=1e-9)
