"""Solver output lines to typed positions.

A line is ignored when it has at most one character or starts with '%';
otherwise it is valid with exactly 15 whitespace-separated tokens and invalid
with any other count.  A valid line becomes a position when its date and
time read as 'yyyy/MM/dd HH:mm:ss.f' (1 to 6 fraction digits, cut off, never
rounded) and its other 13 tokens are decimal numbers; the label is the
observation file name minus its last four characters, '_', and the profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gnssflow.functions import drop_suffix, epoch_of_fields, evaluate_once, time_fields, tokens
from gnssflow.schemas import POSITION_VALUES, RESULTS

TOKENS_PER_LINE = 15
_DATE_TIME = (r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.[0-9]{1,6}$")

def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (run_id, line_no): exact repeats of a line count once.

    Applied to what was read from the lines, so that the shuffle carries no text that is dropped anyway.
    """
    return lines.dropDuplicates(["run_id", "line_no"])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``tokens`` (the token array), ``token_count`` and ``status``."""
    line = F.col("line")
    ignored = (F.length(line) <= 1) | line.startswith("%")
    status = F.when(ignored, F.lit("ignored")) \
              .when(F.col("token_count") == TOKENS_PER_LINE, F.lit("valid")) \
              .otherwise(F.lit("invalid"))
    with_tokens = evaluate_once(lines, lines.columns, [tokens(line).alias("tokens")])
    return with_tokens.withColumn("token_count", F.size("tokens").cast("int")) \
        .withColumn("status", status)


def split_solution_lines(lines: DataFrame) -> DataFrame:
    """Token count and status of every distinct output line."""
    return distinct_lines(classify_lines(lines)
                          .select("run_id", "line_no", F.col("token_count").alias("tokens"), "status"))


# One decimal number: sign, digits, point and exponent allowed; no words.
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_THIRTEEN_NUMBERS = rf"^(?:{_NUMBER} ){{{len(POSITION_VALUES) - 1}}}{_NUMBER}$"


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add the time fields and the numbers check of lines holding ``tokens``.

    The 13 numbers are checked with one pattern over their joined text and
    later cast as one array, which keeps the generated code small.
    """
    t = F.col("tokens")
    stamp = F.concat_ws(" ", F.get(t, 0), F.get(t, 1))
    numbers = F.array_join(F.slice(t, 3, len(POSITION_VALUES)), " ")
    fields = evaluate_once(lines, lines.columns,
                           [stamp.alias("_stamp"), numbers.alias("_numbers")])
    # Once the stamp matches its pattern, its fields sit at fixed positions.
    fields = evaluate_once(fields, lines.columns,
                           [F.col("_stamp").rlike(_DATE_TIME).alias("_stamp_ok"),
                            *time_fields(*[F.substring("_stamp", pos, n) for pos, n in
                                           ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]),
                            F.col("_numbers").rlike(_THIRTEEN_NUMBERS).alias("_numbers_ok")])
    timestamp = F.when(F.col("_stamp_ok"), epoch_of_fields())
    return evaluate_once(fields, lines.columns + ["_numbers_ok"],
                         [timestamp.alias("Timestamp")])


def _parses() -> F.Column:
    return F.col("Timestamp").isNotNull() & F.col("_numbers_ok")


def _parsed(valid: DataFrame) -> DataFrame:
    """Valid lines that parse, as ``run_id, line_no, name, Timestamp`` and the 13 values."""
    label = F.concat(drop_suffix("name", 4), F.lit("_"), F.col("profile"))
    values = F.slice("tokens", 3, len(POSITION_VALUES)).try_cast("array<double>")
    typed = (_with_fields(valid).where(_parses())
             .select("run_id", "line_no", label.alias("name"), "Timestamp", values.alias("_v")))
    return typed.select("run_id", "line_no", "name", "Timestamp",
                        *[F.get("_v", i).alias(c) for i, c in enumerate(POSITION_VALUES)])


def parsed_positions(classified: DataFrame) -> DataFrame:
    """Typed positions of classified lines that are valid and parse."""
    return _parsed(classified.where(F.col("status") == "valid"))


def parse_positions(lines: DataFrame) -> DataFrame:
    """Typed positions of all valid, parseable lines, keyed by (run_id, line_no)."""
    return distinct_lines(parsed_positions(classify_lines(lines)))


def successful_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Output lines of attempts that exited with code 0."""
    ok = runs.where(F.col("exit_code") == 0).select("run_id").distinct()
    return lines.join(ok, "run_id", "left_semi")


def _results(parsed: DataFrame) -> DataFrame:
    return parsed.select(*[F.col(f.name).cast(f.dataType) for f in RESULTS.fields])


def positions(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The results table rows: positions of successful attempts."""
    return _results(parse_positions(successful_lines(lines, runs)))


def output_positions(lines: DataFrame) -> DataFrame:
    """The results table rows of lines taken straight from the output of attempts.

    Only successful attempts have output and none of its lines repeats, so the lines stay in their tasks.
    """
    return _results(parsed_positions(classify_lines(lines)))


def invalid_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines of successful attempts that are neither ignored nor positions, with a reason."""
    return distinct_lines(invalid_of_classified(classify_lines(successful_lines(lines, runs))))


def invalid_of_classified(classified: DataFrame) -> DataFrame:
    """Classified lines that are invalid or valid but unparseable, with the reason."""
    reason = F.when(F.col("status") == "invalid", F.lit("token_count")) \
              .when((F.col("status") == "valid") & ~F.coalesce(_parses(), F.lit(False)),
                    F.lit("bad_value"))
    return (_with_fields(classified).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("run_id", "line_no", "name", "profile", "line", "reason"))
