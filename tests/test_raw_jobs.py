"""Raw-file jobs against plain-Python computations over the stored tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

import plain_readers as plain
from conftest import tables
from gnssflow.plans import raw as R
from gnssflow.sources.tables import read_table


def _files(spark, folder):
    out = {}
    for r in read_table(spark, folder, "raw_files").collect():
        name, content = plain.decompress(r.path.rsplit("/", 1)[-1], bytes(r.content))
        t, s, e = plain.classify_and_span(name, content)
        out[r.path] = dict(name=name, content=content, type=t, start=s, end=e,
                           modified=r.modified, ok=content is not None)
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_decompress_and_rejects(spark, scale):
    folder = tables(scale)
    files = _files(spark, folder)
    got = {r.path: r for r in R.decompress_raw_files(spark, folder).collect()}
    for path, f in files.items():
        g = got[path]
        assert (g.name, g.ok) == (f["name"], f["ok"])
        assert (bytes(g.content) if g.content is not None else None) == f["content"]
        assert g.length == (len(f["content"]) if f["content"] is not None else None)
    want = {}
    for path, f in files.items():
        if not f["ok"]:
            want[path] = "decompress"
        elif f["type"] is None:
            want[path] = "no_span"
        elif "." not in f["name"]:
            want[path] = "no_extension"
    assert {r.path: r.reason for r in R.split_rejects(spark, folder).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_paths_lookup_and_late(spark, scale):
    folder = tables(scale)
    files = _files(spark, folder)
    spans = {p: f for p, f in files.items() if f["type"] is not None}
    want_paths = {p: f"/tmp/gnss/{f['name'].rsplit('.', 1)[0]}_{f['start']}_{f['end']}."
                     f"{f['name'].rsplit('.', 1)[1]}"
                  for p, f in spans.items() if "." in f["name"]}
    assert {r.path: r.archive_path for r in R.archive_paths(spark, folder).collect()} == want_paths
    catalog = collections.defaultdict(list)
    for r in read_table(spark, folder, "gnss_files").collect():
        catalog[(r.name, r.type, r.time_start, r.time_end)].append(r.path)
    want_lookup = {}
    for p, f in spans.items():
        key = (f["name"], f["type"], f["start"], f["end"])
        if key in catalog:
            paths = [x for x in catalog[key] if x is not None]
            want_lookup[p] = min(paths) if paths else None
    assert {r.path: r.catalog_path for r in R.lookup_paths(spark, folder).collect()} == want_lookup
    want_late = {}
    for p, f in spans.items():
        micros = int(f["modified"].timestamp() * 1_000_000) if f["modified"].tzinfo else None
        if micros is None:
            micros = int(f["modified"].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        if micros > (f["end"] + 172800) * 1_000_000:
            want_late[p] = micros // 1_000_000 - f["end"]
    assert {r.path: r.delay_s for r in R.late_arrivals(spark, folder).collect()} == want_late


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_epoch_intervals(spark, scale):
    folder = tables(scale)
    want = {}
    for path, f in _files(spark, folder).items():
        if f["content"] is None:
            continue
        reader, recs = plain.records(f["content"])
        if reader != "obs" or not recs:
            continue
        epochs = [e for _, _, e in sorted(recs)]
        diffs = [b - a for a, b in zip(epochs, epochs[1:])]
        counts = collections.Counter(d for d in diffs if d > 0)
        step = min(counts, key=lambda d: (-counts[d], d)) if counts else None
        want[path] = (len(epochs), step, sum(1 for d in diffs if d < 0))
    got = {r.path: (r.epochs, r.step, r.backwards) for r in R.epoch_intervals(spark, folder).collect()}
    assert got == want
