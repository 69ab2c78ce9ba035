"""Planning and processing jobs: profiles, the job table, solver inputs and runs.

``plan`` turns the catalog and the profiles into the job table: every work
item times every profile.  ``process`` runs a solver for every job and saves
runs, failures, output lines, positions and run statistics.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gnssflow.operators import balance, matching, profiles as prof, runner, runs as run_reports, \
    solutions
from gnssflow.plans.matching import WORK_ITEMS_SQL as _WORK
from gnssflow.schemas import JOB_COLUMNS
from gnssflow.session import new_run_dir
from gnssflow.sources.results import replace_results
from gnssflow.sources.tables import read_table


@dataclass(frozen=True)
class RunInputs:
    """What a processing run reads: the file catalog, the profiles, the auxiliary files at hand and the
    archived bytes.  ``CatalogTable.read()`` and ``ArchiveTable.read()`` give those of an ingest."""

    catalog: DataFrame
    profiles: DataFrame
    aux_files: DataFrame
    archive: DataFrame

    def localized(self) -> DataFrame:
        return prof.localize_profiles(prof.scan_profiles(self.profiles), self.aux_files)

    def work(self) -> DataFrame:
        # Each catalog row can match very many, so even a catalog of one small file is spread over all cores.
        catalog = self.catalog.repartition(4 * self.catalog.sparkSession.sparkContext.defaultParallelism)
        return matching.work_items(matching.rover_pairs(catalog), matching.product_bundles(catalog))

    def jobs(self) -> DataFrame:
        """Work items crossed with every '.conf' profile name, repeats kept."""
        return prof.expand_profiles(self.work(), prof.profile_names(prof.scan_profiles(self.profiles)))


def stored_inputs(spark: SparkSession, tables_dir: str) -> RunInputs:
    return RunInputs(*(read_table(spark, tables_dir, name)
                       for name in ("gnss_files", "profiles", "aux_files", "archive")))


def _localized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_inputs(spark, tables_dir).localized()


def _work(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_inputs(spark, tables_dir).work()


def plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs: work items crossed with every '.conf' profile name, repeats kept."""
    return stored_inputs(spark, tables_dir).jobs()


def scan_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's '.conf' profiles, one per name."""
    return prof.scan_profiles(read_table(spark, tables_dir, "profiles"))


def localize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles with existing auxiliary files rewritten to base names, plus resources."""
    return _localized(spark, tables_dir)


def distinct_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auxiliary files all profiles need shipped to the workers."""
    return prof.distinct_resources(_localized(spark, tables_dir))


def plan_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the job table with its localized profiles and resource list; return the jobs."""
    run = new_run_dir(spark, "plan_jobs")
    localized = _localized(spark, tables_dir)
    localized.write.parquet(f"{run}/profiles")
    prof.distinct_resources(spark.read.parquet(f"{run}/profiles")).write.parquet(f"{run}/resources")
    plan(spark, tables_dir).write.parquet(f"{run}/jobs")
    return spark.read.parquet(f"{run}/jobs")


def bind_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job with its own profile text pointing at its ionosphere file."""
    return prof.bind_profiles(plan(spark, tables_dir), _localized(spark, tables_dir))


def job_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output name and solver arguments of every job."""
    return prof.job_specs(plan(spark, tables_dir))


def attach_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job with the archived bytes of its five inputs."""
    path = new_run_dir(spark, "attach_inputs")
    plan(spark, tables_dir).write.parquet(path)
    return prof.attach_inputs(spark.read.parquet(path), read_table(spark, tables_dir, "archive"))


def missing_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items whose input files the archive never stored."""
    return prof.missing_inputs(_work(spark, tables_dir),
                               read_table(spark, tables_dir, "archive").select("path"))


def jobs_per_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many jobs, navigation files and bundles each observation file fans out to."""
    return prof.jobs_per_observation(plan(spark, tables_dir))


def solver_partition_plan(spark: SparkSession, tables_dir: str, executors: int = 16) -> DataFrame:
    """Job count and the number of solver tasks for ``executors`` executors."""
    inputs = stored_inputs(spark, tables_dir)
    spans = matching.distinct_spans(inputs.catalog)
    work = matching.work_items(matching.rover_pairs(spans), matching.product_bundles(spans))
    names = prof.profile_names(prof.scan_profiles(inputs.profiles))
    counted = matching.count_matches(work, spans).select((F.col("rows") * len(names)).alias("jobs"))
    return counted.select("jobs", F.lit(executors).cast("int").alias("executors"),
                          prof.partition_plan(F.col("jobs"), executors).alias("partitions"))


def balanced_solver_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job with the solver task that runs it, longest jobs first and all tasks about equally loaded."""
    tasks = solver_partition_plan(spark, tables_dir).first()["partitions"]
    jobs = balance.with_predicted_seconds(plan(spark, tables_dir), read_table(spark, tables_dir, "solver_runs"))
    order = [F.desc("predicted_seconds"), *(F.col(c) for c in JOB_COLUMNS)]
    return balance.share_out(jobs, "predicted_seconds", tasks, order)


def resume_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned jobs that have no successful attempt yet."""
    return run_reports.pending_jobs(plan(spark, tables_dir),
                                    read_table(spark, tables_dir, "solver_runs"))


def run_plan(inputs: RunInputs, solver: runner.Solver, earlier_runs: DataFrame | None = None) -> DataFrame:
    """Run ``solver`` for every planned job (not stored; see ``ProcessRun``).

    Jobs that succeeded in ``earlier_runs`` are left out.  The times of those runs tell how long the
    others will take.
    """
    jobs = inputs.jobs()
    if earlier_runs is not None:
        jobs = balance.with_predicted_seconds(run_reports.pending_jobs(jobs, earlier_runs), earlier_runs)
    return run_bound_jobs(inputs, jobs, solver)


def run_bound_jobs(inputs: RunInputs, jobs: DataFrame, solver: runner.Solver) -> DataFrame:
    """Run ``solver`` for ``jobs``, which may have ``predicted_seconds``."""
    localized = inputs.localized()
    items = runner.jobs_by_work_item(prof.bind_profiles(jobs, localized))
    resources = {r["profile"]: r["resources"] for r in localized.select("profile", "resources").collect()}
    return runner.run_jobs(items, inputs.archive, solver, resources)


class ProcessRun:
    """One processing run: solver attempts, output lines, positions, failures and statistics.

    The attempts are written once to the run folder and every later table is
    derived from that stored copy, so the solver runs once per job however
    many tables are read afterwards.

    ``resume`` takes the ``run_dir`` of an earlier run and continues it: jobs that
    succeeded there aren't run again, new attempts are stored beside the earlier ones,
    and all tables cover both.
    """

    def __init__(self, inputs: RunInputs, solver: runner.Solver, results_table: str | None = None, resume: str | None = None):
        spark = inputs.catalog.sparkSession
        self.run_dir = resume or new_run_dir(spark, "process")
        stored = spark.read.schema(f"{runner.RUN_SCHEMA}, run_id bigint, session string")
        earlier, next_id = None, 0
        if resume:
            earlier = stored.parquet(f"{resume}/runs")
            last_id = earlier.agg(F.max("run_id")).first()[0]
            next_id = 0 if last_id is None else last_id + 1
        run_plan(inputs, solver, earlier) \
            .withColumn("run_id", F.monotonically_increasing_id() + F.lit(next_id)) \
            .write.parquet(f"{self.run_dir}/runs/session={uuid.uuid4().hex}")
        self.runs = stored.parquet(f"{self.run_dir}/runs").drop("session")
        self.lines = runner.output_lines(self.runs)
        table = results_table or f"results_{self.run_dir.rsplit('-', 1)[-1]}"
        self.results = replace_results(spark, solutions.output_positions(self.lines),
                                       f"{self.run_dir}/results", table)
        self.invalid_lines = solutions.invalid_lines(self.lines, self.runs)
        # Every attempt that did not succeed, with the runner's own status
        # ('failed', 'stopped' or 'missing_input').
        self.failures = self.runs.where(F.col("status") != "ok").select(
            "run_id", "name", "profile", "obs_path", "host", "exit_code", "status", "log")
        self.stats = run_reports.solver_stats(self.runs)


# Reference SQL (DuckDB) for the planning jobs.


SCAN_PROFILES_SQL = """
SELECT profile, min(config) AS config FROM profiles WHERE suffix(profile, '.conf') GROUP BY profile
"""

PLAN_JOBS_SQL = f"""
SELECT w.*, p.profile
FROM ({_WORK}) w, (SELECT DISTINCT profile FROM profiles WHERE suffix(profile, '.conf')) p
"""

JOBS_PER_OBSERVATION_SQL = f"""
SELECT obs_path, min(name) AS name, count(*) AS jobs, count(DISTINCT [nav_path]) AS navs,
       count(DISTINCT (clk_path, sp3_path, ionex_path)) AS bundles
FROM ({PLAN_JOBS_SQL}) j GROUP BY obs_path
"""

SOLVER_PARTITION_PLAN_SQL = f"""
SELECT count(*) AS jobs, CAST(16 AS INTEGER) AS executors,
       CAST(CASE WHEN count(*) > 0 THEN least(16, count(*) // 20 + 1) ELSE 16 END AS INTEGER)
         AS partitions
FROM ({PLAN_JOBS_SQL}) j
"""

RESUME_PROCESSING_SQL = f"""
SELECT j.* FROM ({PLAN_JOBS_SQL}) j
WHERE NOT EXISTS (
  SELECT 1 FROM solver_runs r
  WHERE r.exit_code = 0 AND r.name = j.name AND r.profile = j.profile
    AND r.obs_path = j.obs_path AND r.nav_path = j.nav_path AND r.clk_path = j.clk_path
    AND r.sp3_path = j.sp3_path AND r.ionex_path = j.ionex_path
    AND r.rover_time_start = j.rover_time_start AND r.rover_time_end = j.rover_time_end)
"""

_BASE = "regexp_extract({c}, '[^/]*$')"


def _fmt(c: str) -> str:
    return f"strftime(to_timestamp({c}) AT TIME ZONE 'UTC', '%Y/%m/%d %H:%M:%S')"


JOB_SPECS_SQL = f"""
WITH j AS (
  SELECT *, substring(name, 1, greatest(length(name) - 4, 0)) || '_'
            || substring(profile, 1, greatest(length(profile) - 5, 0)) || '.pos' AS output
  FROM ({PLAN_JOBS_SQL}) x)
SELECT name, obs_path, nav_path, profile, rover_time_start, rover_time_end, output,
       ['-k', profile, '-ts', {_fmt('rover_time_start')}, '-te', {_fmt('rover_time_end')},
        '-o', output, {_BASE.format(c='obs_path')}, {_BASE.format(c='nav_path')},
        {_BASE.format(c='clk_path')}, {_BASE.format(c='sp3_path')},
        {_BASE.format(c='ionex_path')}] AS args
FROM j
"""

MISSING_INPUTS_SQL = f"""
WITH t AS (SELECT DISTINCT obs_path, nav_path, clk_path, sp3_path, ionex_path FROM ({_WORK}) w),
e AS (
  SELECT t.*, u.pos, u.path FROM t,
    (SELECT 1 AS pos, t.obs_path AS path UNION ALL SELECT 2, t.nav_path
     UNION ALL SELECT 3, t.clk_path UNION ALL SELECT 4, t.sp3_path
     UNION ALL SELECT 5, t.ionex_path) u),
m AS (SELECT *, row_number() OVER (PARTITION BY obs_path, nav_path, clk_path, sp3_path,
                                         ionex_path, path ORDER BY pos) AS k
      FROM e WHERE path IS NULL OR path NOT IN (SELECT path FROM archive))
SELECT obs_path, nav_path, clk_path, sp3_path, ionex_path,
       list(path ORDER BY pos) AS missing
FROM m WHERE k = 1 GROUP BY obs_path, nav_path, clk_path, sp3_path, ionex_path
"""

ATTACH_INPUTS_SQL = f"""
SELECT j.*, a1.content AS obs_content, a2.content AS nav_content, a3.content AS clk_content,
       a4.content AS sp3_content, a5.content AS ionex_content,
       CAST((a1.path IS NULL)::INT + (a2.path IS NULL)::INT + (a3.path IS NULL)::INT
            + (a4.path IS NULL)::INT + (a5.path IS NULL)::INT AS INTEGER) AS missing
FROM ({PLAN_JOBS_SQL}) j
LEFT JOIN archive a1 ON a1.path = j.obs_path LEFT JOIN archive a2 ON a2.path = j.nav_path
LEFT JOIN archive a3 ON a3.path = j.clk_path LEFT JOIN archive a4 ON a4.path = j.sp3_path
LEFT JOIN archive a5 ON a5.path = j.ionex_path
"""


def _localize_step(src: str, key: str) -> str:
    value = f"trim(regexp_extract(config, '{key} *=([^\\n]*)', 1), ' ' || chr(9) || chr(13))"
    return f"""
SELECT profile,
  CASE WHEN hit THEN regexp_replace(config, '{key}[^\\n]*',
                       '{key}=' || regexp_extract(v, '[^/]*$'), 'g') ELSE config END AS config,
  CASE WHEN hit THEN list_append(resources, v) ELSE resources END AS resources
FROM (SELECT *, {value} AS v,
             regexp_matches(config, '{key} *=')
             AND {value} IN (SELECT path FROM aux_files) AS hit
      FROM ({src}) s) x
"""


LOCALIZE_PROFILES_SQL = _localize_step(_localize_step(_localize_step(
    "SELECT profile, config, []::VARCHAR[] AS resources FROM (" + SCAN_PROFILES_SQL + ") p",
    "file-satantfile"), "file-rcvantfile"), "file-dcbfile")

DISTINCT_RESOURCES_SQL = f"""
SELECT DISTINCT unnest(resources) AS path FROM ({LOCALIZE_PROFILES_SQL}) l
"""

BIND_PROFILES_SQL = f"""
SELECT j.*, CASE WHEN j.ionex_path IS NULL THEN l.config
         ELSE regexp_replace(l.config, 'file-ionofile[^\\n]*',
                             'file-ionofile=' || regexp_extract(j.ionex_path, '[^/]*$'), 'g')
         END AS config
FROM ({PLAN_JOBS_SQL}) j LEFT JOIN ({LOCALIZE_PROFILES_SQL}) l ON j.profile = l.profile
"""
