"""Jobs over solver output and attempts: positions, the results table and run reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gnssflow.operators import positions as pos, runs as run_reports, solutions
from gnssflow.plans.processing import PLAN_JOBS_SQL, stored_inputs
from gnssflow.session import new_run_dir
from gnssflow.sources.files import read_solution_files
from gnssflow.sources.results import replace_results
from gnssflow.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "solution_lines")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "solver_runs")


def results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position rows of successful attempts (not stored)."""
    return solutions.positions(_lines(spark, tables_dir), _runs(spark, tables_dir))


def split_solution_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and token count of every distinct solver output line."""
    return solutions.split_solution_lines(_lines(spark, tables_dir))


def parse_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed positions of every valid output line of every attempt."""
    return solutions.parse_positions(_lines(spark, tables_dir))


def load_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the results table with the positions of successful attempts.

    Invalid lines are written beside it for operators.
    """
    run = new_run_dir(spark, "load_results")
    lines, runs = _lines(spark, tables_dir), _runs(spark, tables_dir)
    solutions.invalid_lines(lines, runs).write.parquet(f"{run}/invalid_lines")
    return replace_results(spark, solutions.positions(lines, runs), f"{run}/results")


def load_solution_files(spark: SparkSession, folder: str) -> DataFrame:
    """Positions in the solver output files under a folder, whatever became of the attempts that wrote them.

    Each carries its file, as '<folder>/<file name>', and line number.  Lines that should hold a position but
    don't are listed in the same way, with the reason, in the run's ``invalid_lines`` table.
    """
    run = new_run_dir(spark, "load_solution_files")
    lines = read_solution_files(spark, [folder])
    file = F.array_join(F.slice(F.split("path", "/"), -2, 2), "/")
    lines = solutions.classify_lines(lines.withColumn("run_id", file).drop("path"))
    solutions.invalid_of_classified(lines).select(F.col("run_id").alias("file"), "line_no", "line", "reason") \
        .write.parquet(f"{run}/invalid_lines")
    return solutions.parsed_positions(lines).withColumnRenamed("run_id", "file") \
        .withColumn("name", F.regexp_replace(F.element_at(F.split("file", "/"), -1), r"\.pos\z", ".conf"))


def reconcile_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the results table with each planned job's latest successful output.

    The successful attempts that are left out are listed beside it.  Returns the positions with
    the attempt and line they come from.
    """
    run, runs = new_run_dir(spark, "reconcile_results"), _runs(spark, tables_dir)
    run_reports.latest_successes(stored_inputs(spark, tables_dir).jobs(), runs).write.parquet(f"{run}/counting")
    counting = spark.read.parquet(f"{run}/counting")
    runs.where(F.col("exit_code") == 0).join(counting, "run_id", "left_anti").write.parquet(f"{run}/left_out")
    solutions.parse_positions(_lines(spark, tables_dir).join(counting, "run_id", "left_semi")) \
        .write.parquet(f"{run}/positions")
    positions = spark.read.parquet(f"{run}/positions")
    replace_results(spark, positions, f"{run}/results")
    return positions


def failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Causes of failed and stopped attempts, and how many jobs they still hold up."""
    return run_reports.failure_causes(_runs(spark, tables_dir))


def invalid_solution_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output lines of successful attempts that could not become positions."""
    return solutions.invalid_lines(_lines(spark, tables_dir), _runs(spark, tables_dir))


def daily_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean coordinates per solution label."""
    return pos.daily_positions(results(spark, tables_dir))


def approx_height_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5/50/95th percentile heights per label."""
    return pos.approx_height_quantiles(results(spark, tables_dir))


def robust_daily_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily coordinates after iterative three-sigma height outlier removal."""
    return pos.robust_daily_coordinates(results(spark, tables_dir))


def profile_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SPP minus PPP height per file stem and epoch."""
    return pos.profile_comparison(results(spark, tables_dir))


def position_repeatability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-to-day height repeatability per station and profile."""
    return pos.position_repeatability(pos.daily_positions(results(spark, tables_dir)))


def profile_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions per profile and quality flag."""
    return pos.profile_quality(results(spark, tables_dir))


def duplicate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated epochs per label and their height disagreement."""
    return pos.duplicate_positions(results(spark, tables_dir))


def failed_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solver attempts that failed or were stopped."""
    return run_reports.failed_jobs(_runs(spark, tables_dir))


def solver_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts by outcome, solver time, wall time and speedup."""
    return run_reports.solver_stats(_runs(spark, tables_dir))


def solver_time_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and solver time per worker host."""
    return run_reports.solver_time_by_host(_runs(spark, tables_dir))


def slowest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten slowest successful attempts per profile."""
    return run_reports.slowest_runs(_runs(spark, tables_dir))


def latest_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt history per job."""
    return run_reports.latest_attempts(_runs(spark, tables_dir))


def solver_cost_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted solver seconds of successful attempts, with a held-out split."""
    from gnssflow.operators.cost_model import solver_cost_model as model

    return model(_runs(spark, tables_dir))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of bundles, rover pairs, work items, jobs and positions.

    Matches are counted from distinct time spans, without building them.
    """
    from gnssflow.operators import matching, profiles

    spans = matching.distinct_spans(read_table(spark, tables_dir, "gnss_files"))
    bundles, pairs = matching.product_bundles(spans), matching.rover_pairs(spans)
    work = matching.count_matches(matching.work_items(pairs, bundles), spans)
    names = profiles.profile_names(profiles.scan_profiles(read_table(spark, tables_dir, "profiles")))
    counts = {"bundles": matching.count_matches(bundles, spans),
              "rover_pairs": matching.count_matches(pairs, spans),
              "work_items": work,
              "jobs": work.select((F.col("rows") * len(names)).alias("rows")),
              "positions": results(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))}
    return reduce(DataFrame.unionByName, (rows.select(F.lit(stage).alias("stage"), "rows")
                                          for stage, rows in counts.items()))


# Reference SQL (DuckDB) for the jobs above.  Whitespace is spelled out
# (blank, tab, CR, LF, form feed, vertical tab) because patterns differ in
# what '\s' covers.

_TOKEN = r"[^ \t\r\n\f\v]+"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_STAMP = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.[0-9]{1,6}$"

_DISTINCT_LINES = "(SELECT DISTINCT ON (run_id, line_no) * FROM solution_lines)"

SPLIT_SOLUTION_LINES_SQL = f"""
SELECT run_id, line_no, CAST(len(regexp_extract_all(line, '{_TOKEN}')) AS INTEGER) AS tokens,
       CASE WHEN length(line) <= 1 OR starts_with(line, '%') THEN 'ignored'
            WHEN len(regexp_extract_all(line, '{_TOKEN}')) = 15 THEN 'valid'
            ELSE 'invalid' END AS status
FROM {_DISTINCT_LINES}
"""


def _parsed_sql(lines: str) -> str:
    return f"""
WITH v AS (
  SELECT run_id, line_no, name, profile, line, regexp_extract_all(line, '{_TOKEN}') AS t
  FROM {lines} WHERE NOT (length(line) <= 1 OR starts_with(line, '%'))),
s AS (
  SELECT *, t[1] || ' ' || t[2] AS stamp FROM v WHERE len(t) = 15),
f AS (
  SELECT *,
    CAST(regexp_extract(stamp, '{_STAMP}', 1) AS INTEGER) AS y,
    CAST(regexp_extract(stamp, '{_STAMP}', 2) AS INTEGER) AS mo,
    CAST(regexp_extract(stamp, '{_STAMP}', 3) AS INTEGER) AS d,
    CAST(regexp_extract(stamp, '{_STAMP}', 4) AS INTEGER) AS h,
    CAST(regexp_extract(stamp, '{_STAMP}', 5) AS INTEGER) AS mi,
    CAST(regexp_extract(stamp, '{_STAMP}', 6) AS INTEGER) AS sec,
    list_bool_and(list_transform(t[3:15], lambda x: regexp_full_match(x, '{_NUMBER}'))) AS nums_ok
  FROM s WHERE regexp_full_match(stamp, '{_STAMP}')),
p AS (
  SELECT *, CASE WHEN h < 24 AND mi < 60 AND sec < 60 AND nums_ok
                  AND try(make_date(y, mo, d)) IS NOT NULL
             THEN CAST(date_diff('day', DATE '1970-01-01', make_date(y, mo, d)) AS BIGINT) * 86400
                  + h * 3600 + mi * 60 + sec END AS ts
  FROM f)
"""


_POSITION_COLUMNS = ", ".join(
    f"CAST(t[{i + 3}] AS DOUBLE) AS {c}" for i, c in enumerate(
        ["latitude", "longitude", "height", "Q", "ns", "sdn_m", "sde_m", "sdu_m", "sdne_m",
         "sdeu_m", "sdun_m", "age_s", "ratio"]))
_LABEL = "substring(name, 1, greatest(length(name) - 4, 0)) || '_' || profile"

PARSE_POSITIONS_SQL = _parsed_sql(_DISTINCT_LINES) + f"""
SELECT run_id, line_no, {_LABEL} AS name, ts AS Timestamp, {_POSITION_COLUMNS}
FROM p WHERE ts IS NOT NULL
"""

_OK_LINES = (f"(SELECT * FROM {_DISTINCT_LINES} l WHERE run_id IN "
             "(SELECT run_id FROM solver_runs WHERE exit_code = 0))")

LOAD_RESULTS_SQL = _parsed_sql(_OK_LINES) + f"""
SELECT {_LABEL} AS name, ts AS Timestamp, {_POSITION_COLUMNS} FROM p WHERE ts IS NOT NULL
"""

INVALID_SOLUTION_LINES_SQL = _parsed_sql(_OK_LINES) + """
SELECT run_id, line_no, name, profile, line, 'token_count' AS reason FROM v WHERE len(t) <> 15
UNION ALL
SELECT s.run_id, s.line_no, s.name, s.profile, s.line, 'bad_value' AS reason
FROM s LEFT JOIN p ON s.run_id = p.run_id AND s.line_no = p.line_no WHERE p.ts IS NULL
"""

_RESULTS = f"({LOAD_RESULTS_SQL})"
_DAY = "(DATE '1970-01-01' + CAST(floor(Timestamp / 86400) AS INTEGER))"

DAILY_POSITIONS_SQL = f"""
SELECT name, {_DAY} AS day, count(*) AS epochs, avg(latitude) AS latitude,
       avg(longitude) AS longitude, avg(height) AS height, avg(sdu_m) AS sdu_mean
FROM {_RESULTS} r GROUP BY 1, 2
"""

PROFILE_QUALITY_SQL = f"""
WITH r AS (SELECT regexp_extract(name, '[^_]*$') AS profile, Q, sdu_m FROM {_RESULTS} x)
SELECT profile, Q, count(*) AS positions,
       count(*) / sum(count(*)) OVER (PARTITION BY profile) AS share, avg(sdu_m) AS sdu_mean
FROM r GROUP BY profile, Q
"""

DUPLICATE_POSITIONS_SQL = f"""
SELECT name, Timestamp, count(*) AS copies, count(DISTINCT height) AS heights,
       max(height) - min(height) AS height_spread
FROM {_RESULTS} r GROUP BY name, Timestamp HAVING count(*) >= 2
"""

PROFILE_COMPARISON_SQL = f"""
WITH r AS (
  SELECT CASE WHEN suffix(name, '_PPP.conf') THEN 'ppp'
              WHEN suffix(name, '_SPP.conf') THEN 'spp' END AS kind,
         substring(name, 1, length(name) - 9) AS stem, Timestamp, height FROM {_RESULTS} x)
SELECT stem, Timestamp, avg(height) FILTER (WHERE kind = 'ppp') AS ppp_height,
       avg(height) FILTER (WHERE kind = 'spp') AS spp_height,
       avg(height) FILTER (WHERE kind = 'spp') - avg(height) FILTER (WHERE kind = 'ppp') AS dh
FROM r WHERE kind IS NOT NULL GROUP BY stem, Timestamp
HAVING count(*) FILTER (WHERE kind = 'ppp') > 0 AND count(*) FILTER (WHERE kind = 'spp') > 0
"""

POSITION_REPEATABILITY_SQL = f"""
SELECT lower(substring(name, 1, 4)) AS station, regexp_extract(name, '[^_]*$') AS profile,
       count(*) AS days, stddev_samp(height) AS height_sd
FROM ({DAILY_POSITIONS_SQL}) d GROUP BY 1, 2
"""

FAILED_JOBS_SQL = """
SELECT run_id, name, profile, obs_path, host, exit_code,
       CASE WHEN exit_code IS NULL THEN 'stopped' ELSE 'failed' END AS status, log
FROM solver_runs WHERE exit_code IS NULL OR exit_code <> 0
"""

SOLVER_STATS_SQL = """
WITH a AS (
  SELECT count(*) AS attempts, count(*) FILTER (WHERE exit_code = 0) AS successful,
         count(*) FILTER (WHERE exit_code <> 0) AS failed,
         count(*) FILTER (WHERE exit_code IS NULL) AS stopped,
         coalesce(sum(seconds) FILTER (WHERE exit_code = 0), 0.0) AS solver_seconds,
         (max(epoch_us(started) + seconds * 1e6) FILTER (WHERE seconds IS NOT NULL)
          - min(epoch_us(started))) / 1e6 AS wall_seconds
  FROM solver_runs)
SELECT attempts, successful, failed, stopped, CAST(solver_seconds AS DOUBLE) AS solver_seconds,
       CAST(wall_seconds AS DOUBLE) AS wall_seconds,
       CASE WHEN wall_seconds > 0 THEN solver_seconds / wall_seconds END AS speedup
FROM a
"""

SOLVER_TIME_BY_HOST_SQL = """
SELECT host, count(*) AS attempts,
       count(*) FILTER (WHERE exit_code IS NULL OR exit_code <> 0) AS unsuccessful,
       sum(seconds) AS seconds_sum, max(seconds) AS seconds_max
FROM solver_runs GROUP BY host
"""

SLOWEST_RUNS_SQL = """
SELECT profile, CAST(rank AS INTEGER) AS rank, run_id, name, seconds FROM (
  SELECT profile, row_number() OVER (PARTITION BY profile ORDER BY seconds DESC, run_id) AS rank,
         run_id, name, seconds
  FROM solver_runs WHERE exit_code = 0 AND seconds IS NOT NULL) WHERE rank <= 10
"""

LATEST_ATTEMPTS_SQL = """
SELECT name, profile, obs_path, nav_path, clk_path, sp3_path, ionex_path, rover_time_start,
       rover_time_end, count(*) AS attempts, arg_max(run_id, (started, run_id)) AS last_run_id,
       arg_max(exit_code, (started, run_id)) AS last_exit_code,
       coalesce(bool_or(exit_code = 0), false) AS done
FROM solver_runs
GROUP BY name, profile, obs_path, nav_path, clk_path, sp3_path, ionex_path, rover_time_start,
         rover_time_end
"""


def _stage_counts_sql() -> str:
    from gnssflow.plans.matching import PRODUCT_BUNDLES_SQL, ROVER_PAIRS_SQL, WORK_ITEMS_SQL
    from gnssflow.plans.processing import PLAN_JOBS_SQL

    parts = [("bundles", PRODUCT_BUNDLES_SQL), ("rover_pairs", ROVER_PAIRS_SQL),
             ("work_items", WORK_ITEMS_SQL), ("jobs", PLAN_JOBS_SQL),
             ("positions", LOAD_RESULTS_SQL)]
    return "\nUNION ALL\n".join(
        f"SELECT '{stage}' AS stage, count(*) AS rows FROM ({sql}) x" for stage, sql in parts)


STAGE_COUNTS_SQL = _stage_counts_sql()

RECONCILE_RESULTS_SQL = f"""
WITH jobs AS (SELECT DISTINCT * FROM ({PLAN_JOBS_SQL}) j),
counting AS (
  SELECT run_id FROM (
    SELECT r.run_id, row_number() OVER (
             PARTITION BY {", ".join("r." + c for c in run_reports.JOB_KEY)} ORDER BY r.started DESC, r.run_id DESC) AS place
    FROM solver_runs r JOIN jobs j ON {" AND ".join(f"r.{c} = j.{c}" for c in run_reports.JOB_KEY)}
    WHERE r.exit_code = 0) x WHERE place = 1)
SELECT p.* FROM ({PARSE_POSITIONS_SQL}) p JOIN counting USING (run_id)
"""
