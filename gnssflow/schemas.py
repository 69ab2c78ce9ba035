"""Declared schemas of every stored table and intermediate result."""

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw files as a binary-file listing gives them.
RAW_FILES = _struct(("path", S), ("modified", T.TimestampType()), ("length", L),
                    ("content", T.BinaryType()))

# The file catalog: one entry per registered file and span.
CATALOG = _struct(("name", S), ("type", S), ("path", S), ("time_start", L), ("time_end", L))

# Stored file bytes by archive path.
ARCHIVE = _struct(("path", S), ("content", T.BinaryType()), ("length", L))

PROFILES = _struct(("profile", S), ("config", S))
AUX_FILES = _struct(("path", S), ("length", L))

SOLVER_RUNS = _struct(
    ("run_id", L), ("name", S), ("profile", S), ("obs_path", S), ("nav_path", S),
    ("clk_path", S), ("sp3_path", S), ("ionex_path", S), ("rover_time_start", L),
    ("rover_time_end", L), ("host", S), ("started", T.TimestampType()), ("seconds", D),
    ("exit_code", I), ("log", S))

SOLUTION_LINES = _struct(("run_id", L), ("name", S), ("profile", S), ("line_no", I),
                         ("line", S))

# Work item and job columns, in their published order.
WORK_ITEM_COLUMNS = ["name", "nav_path", "obs_path", "clk_path", "sp3_path", "ionex_path",
                     "rover_time_start", "rover_time_end"]
JOB_COLUMNS = WORK_ITEM_COLUMNS + ["profile"]

# The 13 numeric columns of a solution line, after its date and time tokens.
POSITION_VALUES = ["latitude", "longitude", "height", "Q", "ns", "sdn_m", "sde_m", "sdu_m",
                   "sdne_m", "sdeu_m", "sdun_m", "age_s", "ratio"]

RESULTS = _struct(("name", S), ("Timestamp", L), *[(c, D) for c in POSITION_VALUES])

TABLE_SCHEMAS = {
    "raw_files": RAW_FILES,
    "gnss_files": CATALOG,
    "archive": ARCHIVE,
    "profiles": PROFILES,
    "aux_files": AUX_FILES,
    "solver_runs": SOLVER_RUNS,
    "solution_lines": SOLUTION_LINES,
}

# The five catalog type labels.
FILE_TYPES = ("obs", "rinex", "clk", "sp3", "ionex")
