"""Daily observation files against a plain reader of the raw files."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from fractions import Fraction

import plain_readers as plain
import pytest
from conftest import tables

from gnssflow.operators import daily_files
from gnssflow.plans import raw
from gnssflow.sources.formats import as_text
from gnssflow.sources.tables import read_table

START = re.compile(r"( (?=..? ?\d).. .. .. .. .....\.\d{7}  \d|> ?\d{4} )")


def blocks(content):
    """Records of an observation file: (line number, epoch, fraction) to lines, by the plain reader's epochs."""
    lines = plain.lines_of(content)
    if lines and not lines[-1]:
        lines.pop()
    epochs, end, out = dict(plain.obs(lines)), plain.header_end(lines) or len(lines), {}
    starts = [i for i in range(end + 1, len(lines) + 1) if START.match(lines[i - 1])] + [len(lines) + 1]
    for at, after in zip(starts, starts[1:]):
        if at in epochs:
            second = re.findall(r"\d+(?:\.\d+)?", lines[at - 1])[5]
            out[at, epochs[at], Fraction(second) % 1] = lines[at - 1:after - 1]
    return out


def plain_days(rows):
    days = defaultdict(dict)
    for path, content in rows:
        name, content = plain.decompress(path.rsplit("/", 1)[1], content)
        if content is None or re.search(r"\.(sp3|SP3|clk|CLK)", name):
            continue
        lines = plain.lines_of(content)
        if lines[0][60:80] != "RINEX VERSION / TYPE" or lines[0][20] != "O":
            continue
        types = tuple(x for x in lines[:plain.header_end(lines)] if x[60:].rstrip() in daily_files.TYPE_LABELS)
        for (line_no, epoch, fraction), block in blocks(content).items():
            day = dt.date(1970, 1, 1) + dt.timedelta(epoch // 86400)
            days[name[:4].lower(), day, lines[0][:9], types].setdefault((epoch, fraction), []).append((path, line_no, block))
    out = {}
    for (station, day, _, _), records in days.items():
        paths = {path for copies in records.values() for path, _, _ in copies}
        times = sorted(records)
        out[station, day, min(paths)] = (len(paths), len(times), times[0][0], times[-1][0],
                                         [(e, f, min(records[e, f])[2]) for e, f in times])
    return out


def compare(found, expected):
    assert len(found) == len(expected)
    for r in found:
        read = [(epoch, fraction, lines) for (_, epoch, fraction), lines in blocks(bytes(r.content)).items()]
        assert (r.files, r.epochs, r.time_start, r.time_end, read) == expected[r.station, r.day, r.first_path]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_files_hold_exactly_the_records(spark, scale):
    rows = [(r.path, bytes(r.content)) for r in read_table(spark, tables(scale), "raw_files").select("path", "content").collect()]
    expected = plain_days(rows)
    assert expected
    compare(raw.daily_observation_files(spark, tables(scale)).collect(), expected)
