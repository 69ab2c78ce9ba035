"""The solver runner with a made-up command-line solver: staging, arguments, failures, output."""

from __future__ import annotations

import os
import stat
from dataclasses import replace

from conftest import tables
from pyspark.sql import functions as F
from gnssflow.plans import processing


def _script(folder: str, refused: str = "SPP.conf") -> str:
    # A made-up solver: checks its inputs are staged, fails for one profile, else writes output.
    path = os.path.join(folder, f"fake_solver_{refused}.sh")
    with open(path, "w") as fh:
        fh.write("""#!/bin/sh
profile="$2"; out="$8"
for f in "$9" "${10}" "${11}" "${12}" "${13}" "$profile" ant_2026a.atx; do
  [ -f "$f" ] || { echo "missing $f"; exit 7; }
done
case "$profile" in REFUSED) echo "refusing $profile" >&2; exit 5;; esac
printf '%% made up\\n2026/03/02 00:00:00.500 1 2 3 1 5 0 0 0 0 0 0 0 0\\n' > "$out"
""".replace("REFUSED", refused))
    os.chmod(path, os.stat(path).st_mode | stat.S_IEXEC)
    return path


def _with_aux_files(inputs: processing.RunInputs, folder: str) -> processing.RunInputs:
    # Made-up antenna and bias files, since those that the profiles name exist on no test machine.
    os.makedirs(f"{folder}/aux", exist_ok=True)
    for row in inputs.aux_files.collect():
        with open(f"{folder}/aux/{os.path.basename(row.path)}", "w") as fh:
            fh.write("made up")
    return replace(inputs, **{name: getattr(inputs, name).withColumn(
        column, F.replace(column, F.lit("/opt/gnss/aux"), F.lit(f"{folder}/aux")))
        for name, column in (("aux_files", "path"), ("profiles", "config"))})


def test_tasks_are_equally_loaded(spark):
    folder = tables("sf0.01")
    loads = processing.balanced_solver_plan(spark, folder).groupBy("task").agg(
        F.sum("predicted_seconds").alias("seconds"), F.max("predicted_seconds").alias("longest"), F.count("*").alias("jobs")).collect()
    tasks = processing.solver_partition_plan(spark, folder).first().partitions
    assert {r.task for r in loads} <= set(range(tasks))
    assert sum(r.jobs for r in loads) == processing.plan(spark, folder).count()
    most = sum(r.seconds for r in loads) / tasks + max(r.longest for r in loads)
    assert all(r.seconds <= most + 1e-3 for r in loads)
