"""Profiles and solver output read from files written by the test."""

from __future__ import annotations

import glob
import os

from gnssflow.operators.solutions import parse_positions
from gnssflow.plans import results
from gnssflow.session import work_root
from gnssflow.sources.files import read_profile_files, read_solution_files


def test_read_profile_and_solution_files(spark, scratch_dir):
    # Made-up profile and output files.
    for name, text in (("PPP.conf", "file-ionofile =\r\n"), ("SPP.conf", "a=1\n"),
                       ("notes.txt", "x\n")):
        with open(os.path.join(scratch_dir, name), "w", newline="") as fh:
            fh.write(text)
    profiles = {r.profile: r.config for r in read_profile_files(spark, [scratch_dir]).collect()}
    assert profiles == {"PPP.conf": "file-ionofile =\r\n", "SPP.conf": "a=1\n"}
    out = os.path.join(scratch_dir, "pos")
    os.makedirs(out)
    with open(os.path.join(out, "aaaa0010_PPP.pos"), "w") as fh:
        fh.write("% header\nline two\n\nline four\n")
    lines = sorted((r.line_no, r.line) for r in read_solution_files(spark, [out]).collect())
    assert lines == [(1, "% header"), (2, "line two"), (3, ""), (4, "line four")]


def test_solution_files_become_positions(spark, scratch_dir):
    # A made-up solution of one epoch.
    with open(os.path.join(scratch_dir, "aaaa0010_PPP.pos"), "w") as fh:
        fh.write("% header\n2026/03/02 00:00:01.500 1 2 3.25 1 5 0 0 0 0 0 0 0 9\n")
    got = parse_positions(read_solution_files(spark, [scratch_dir])).collect()
    assert [(r.name, r.Timestamp, r.height, r.ratio) for r in got] == \
        [("aaaa0010_PPP.conf", 1772409601, 3.25, 9.0)]


def test_loading_a_folder_of_solution_files(spark, scratch_dir):
    # Made-up solver output: two runs with a file of one name, a line cut short, bad bytes and a file without lines.
    values = " 1.5 2 3 1 5 0 0 0 0 0 0 0 9"
    files = {"7/aaaa0010_PPP.pos": f"% header\n\n2026/03/02 00:00:01.5{values}\r\n2026/03/02 00:00\n".encode(),
             "8/aaaa0010_PPP.pos": f"\xff\n2026/03/02 00:00:02.9{values}\n2026/13/02 00:00:02.9{values}".encode("latin-1"),
             "8/bbbb0010_SPP.pos": b"", "8/notes.txt": f"2026/03/02 00:00:02.9{values}".encode()}
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/in/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/in/{name}", "wb") as fh:
            fh.write(content)
    before = set(glob.glob(f"{work_root(spark)}/gnssflow/load_solution_files/*"))
    got = results.load_solution_files(spark, f"{scratch_dir}/in").orderBy("file").collect()
    assert [tuple(r)[:5] for r in got] == [("7/aaaa0010_PPP.pos", 3, "aaaa0010_PPP.conf", 1772409601, 1.5),
                                           ("8/aaaa0010_PPP.pos", 2, "aaaa0010_PPP.conf", 1772409602, 1.5)]
    run, = set(glob.glob(f"{work_root(spark)}/gnssflow/load_solution_files/*")) - before
    assert {(r.file, r.line_no, r.reason) for r in spark.read.parquet(f"{run}/invalid_lines").collect()} == \
        {("7/aaaa0010_PPP.pos", 4, "token_count"), ("8/aaaa0010_PPP.pos", 3, "bad_value")}
