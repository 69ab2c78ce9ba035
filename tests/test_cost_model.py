"""The solver cost model beats the mean on held-out attempts with a known cost structure."""

from __future__ import annotations

import random

from conftest import tables

from gnssflow.operators.cost_model import solver_cost_model
from gnssflow.sources.tables import read_table


def test_held_out_accuracy(spark):
    rng = random.Random(7)
    rows = []
    for k in range(600):
        profile = ["PPP.conf", "SPP.conf", "eSPP.conf"][k % 3]
        window = rng.randrange(600, 86400)
        # Made-up solver times: linear in the window, plus a profile cost and noise.
        seconds = 5 + window / 1000 + {"PPP.conf": 60, "SPP.conf": 5, "eSPP.conf": 15}[profile]
        rows.append((k, f"st{k % 7:02d}0610.26o", profile, 1_700_000_000,
                     1_700_000_000 + window, 0, seconds + rng.gauss(0, 2)))
    runs = spark.createDataFrame(
        rows, "run_id long, name string, profile string, rover_time_start long, "
              "rover_time_end long, exit_code int, seconds double")
    scored = solver_cost_model(runs).collect()
    train = [r.seconds for r in scored if r.split == "train"]
    test = [r for r in scored if r.split == "test"]
    assert test and len(scored) == 600
    mean = sum(train) / len(train)
    model_err = sum(abs(r.predicted_seconds - r.seconds) for r in test) / len(test)
    base_err = sum(abs(mean - r.seconds) for r in test) / len(test)
    assert model_err < 0.25 * base_err


def test_runs_on_stored_attempts(spark):
    runs = read_table(spark, tables("sf0.1"), "solver_runs")
    scored = solver_cost_model(runs)
    assert scored.count() == runs.where("exit_code = 0 AND seconds IS NOT NULL").count()
