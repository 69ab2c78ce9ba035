"""Processing profiles and the solver job table.

A profile is a solver configuration file of ``key = value`` lines.  Before a
run, references to auxiliary files (antenna models, code biases) are
rewritten to base names when the file exists, so the solver finds the copy
shipped to its working directory, and the files are listed as resources.
Each job then gets its profile with the ionosphere file pointed at the job's
own map file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gnssflow.functions import basename, drop_suffix, first_option_value, format_epoch, \
    replace_option
from gnssflow.operators.joins import broadcast_if_small
from gnssflow.schemas import WORK_ITEM_COLUMNS

# Profile keys naming auxiliary files, in the order they are resolved.
AUX_KEYS = ("file-satantfile", "file-rcvantfile", "file-dcbfile")
IONO_KEY = "file-ionofile"

# The five input files of a job, in solver argument order.
INPUT_COLUMNS = ("obs_path", "nav_path", "clk_path", "sp3_path", "ionex_path")


def scan_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles whose name ends in '.conf' (case-sensitive), one per name."""
    return (profiles.where(F.col("profile").endswith(".conf"))
            .groupBy("profile").agg(F.min("config").alias("config")))


def localize_profiles(profiles: DataFrame, aux_files: DataFrame) -> DataFrame:
    """Rewrite existing auxiliary file references to base names; list them as resources.

    For each key in order, the first '<key> *=' anywhere in the text (even in
    a comment) gives the value.  When that value is an available file, every
    occurrence of the key through the end of its line becomes
    '<key>=<base name>' and the file joins ``resources``.
    """
    available = broadcast_if_small(aux_files.select(F.col("path").alias("_aux")).distinct())
    out = profiles.select("profile", "config", F.array().cast("array<string>").alias("resources"))
    for key in AUX_KEYS:
        value = first_option_value("config", key)
        out = (out.withColumn("_value", value)
               .join(available, F.col("_value") == F.col("_aux"), "left"))
        hit = F.col("_aux").isNotNull()
        out = out.select(
            "profile",
            F.when(hit, replace_option("config", key, basename("_value")))
             .otherwise(F.col("config")).alias("config"),
            F.when(hit, F.array_append("resources", F.col("_value")))
             .otherwise(F.col("resources")).alias("resources"))
    return out


def distinct_resources(localized: DataFrame) -> DataFrame:
    """Distinct auxiliary files all profiles need shipped."""
    return localized.select(F.explode("resources").alias("path")).distinct()


def profile_names(profiles: DataFrame) -> list[str]:
    """Names of a run's profiles, which are files written by hand."""
    return sorted(r["profile"] for r in profiles.select("profile").distinct().collect())


def expand_profiles(work: DataFrame, names: list[str]) -> DataFrame:
    """One job per work item and profile name; no names gives no jobs.

    The names are a short list, so each work item row is expanded in
    place with no join and no shuffle.
    """
    if not names:
        return work.select(*WORK_ITEM_COLUMNS, F.lit(None).cast("string").alias("profile")) \
            .where(F.lit(False))
    return work.select(*WORK_ITEM_COLUMNS,
                       F.explode(F.array(*[F.lit(n) for n in names])).alias("profile"))


def bind_profiles(jobs: DataFrame, localized: DataFrame) -> DataFrame:
    """Each job's own profile text with the ionosphere file set to the job's map file.

    A job without a map file keeps the text as it is.
    """
    texts = localized.select("profile", F.col("config").alias("_config"))
    bound = F.when(F.col("ionex_path").isNull(), F.col("_config")) \
        .otherwise(replace_option("_config", IONO_KEY, basename("ionex_path")))
    return (jobs.join(broadcast_if_small(texts), "profile", "left")
            .select(*jobs.columns, bound.alias("config")))


def with_job_spec(jobs: DataFrame) -> DataFrame:
    """Add each job's solver output file name (``output``) and argument list (``args``).

    Output is '<name minus 4 characters>_<profile minus 5 characters>.pos';
    arguments are '-k' profile, '-ts' start, '-te' end (UTC
    'yyyy/MM/dd HH:mm:ss', one element each), '-o' output, then the base
    names of the observation, navigation, clock, orbit and ionosphere files.
    """
    output = F.concat(drop_suffix("name", 4), F.lit("_"), drop_suffix("profile", 5), F.lit(".pos"))
    fmt = "yyyy/MM/dd"
    args = F.array(F.lit("-k"), F.col("profile"),
                   F.lit("-ts"), format_epoch("rover_time_start", fmt),
                   F.lit("-te"), format_epoch("rover_time_end", fmt),
                   F.lit("-o"), output,
                   *[basename(c) for c in INPUT_COLUMNS])
    return jobs.withColumn("output", output).withColumn("args", args)


def job_specs(jobs: DataFrame) -> DataFrame:
    """Output file name and solver argument list of every job."""
    return with_job_spec(jobs).select("name", "obs_path", "nav_path", "profile",
                                      "rover_time_start", "rover_time_end", "output", "args")


def jobs_per_observation(jobs: DataFrame) -> DataFrame:
    """Jobs, navigation files and product bundles each observation file fans out to."""
    return (jobs.groupBy("obs_path")
            .agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("jobs"),
                 F.countDistinct(F.struct("nav_path")).alias("navs"),
                 F.countDistinct(F.struct("clk_path", "sp3_path", "ionex_path")).alias("bundles")))


def partition_plan(job_count: F.Column, executors: int) -> F.Column:
    """Solver tasks for a job count: min(executors, jobs div 20 + 1), or executors for none."""
    return F.when(job_count > 0, F.least(F.lit(executors),
                                         (job_count / 20).cast("long") + 1)) \
            .otherwise(F.lit(executors)).cast("int")


def attach_inputs(jobs: DataFrame, archive: DataFrame) -> DataFrame:
    """Each row (job or work item) with the archived bytes of its five inputs and a missing count.

    Only the archive rows the jobs need enter the joins: the distinct needed
    paths are broadcast (after a row count check) into a semi join, so the
    archive is filtered where it is read instead of being shuffled.
    """
    needed = jobs.select(F.explode(F.array(*INPUT_COLUMNS)).alias("path")).distinct()
    needed = broadcast_if_small(needed)
    stored = archive.select("path", "content").join(needed, "path", "left_semi")
    out = jobs
    for c in INPUT_COLUMNS:
        side = stored.select(F.col("path").alias(c), F.col("content").alias(c.replace("_path", "_content")))
        out = out.join(side, c, "left")
    missing = sum(F.col(c.replace("_path", "_content")).isNull().cast("int") for c in INPUT_COLUMNS)
    return out.select(*jobs.columns, *[c.replace("_path", "_content") for c in INPUT_COLUMNS],
                      missing.cast("int").alias("missing"))


def missing_inputs(work: DataFrame, archive_paths: DataFrame) -> DataFrame:
    """Distinct input tuples with at least one path the archive does not hold."""
    tuples = work.select(*INPUT_COLUMNS).dropDuplicates()
    exploded = tuples.select(*INPUT_COLUMNS, F.posexplode(F.array(*INPUT_COLUMNS)).alias("pos", "path"))
    absent = exploded.join(archive_paths.select("path").distinct(), "path", "left_anti")
    return (absent.groupBy(*INPUT_COLUMNS)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "path"))).alias("_m"))
            .select(*INPUT_COLUMNS,
                    F.array_distinct(F.transform("_m", lambda x: x["path"])).alias("missing")))
