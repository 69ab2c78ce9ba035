"""Join the observation files of a station into one file per UTC day.

Hourly sessions are too short to match a day's navigation file.  Files are joined if they
come from one station and have the same format version and observation types, since their
records then read alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gnssflow.functions import station_of, utc_day
from gnssflow.operators.classify import name_hint
from gnssflow.sources.formats import obs_headers, obs_records

TYPE_LABELS = ("# / TYPES OF OBSERV", "SYS / # / OBS TYPES")
# Width of the date and time in a header's lines on the first and last observation.
TIME_CHARS = 43


def _label(line: Column) -> Column:
    return F.rtrim(F.substring(line, 61, 20))


def _header(lines: Column, first: Column, last: Column) -> Column:
    """Header lines with the times of the first and last record, given as (epoch, fraction)."""
    def stamp(time: Column) -> Column:
        moment = F.timestamp_seconds(time["epoch"])
        parts = [part(moment).cast("int") for part in (F.year, F.month, F.day, F.hour, F.minute)]
        return F.format_string("%6d%6d%6d%6d%6d%13.7f", *parts, F.second(moment) + time["fraction"].cast("double"))

    def renewed(line: Column) -> Column:
        rest = F.substring(line, TIME_CHARS + 1, 80)
        return F.when(_label(line) == "TIME OF FIRST OBS", F.concat(stamp(first), rest)) \
            .when(_label(line) == "TIME OF LAST OBS", F.concat(stamp(last), rest)).otherwise(line)

    return F.transform(lines, renewed)


def daily_observation_files(texts: DataFrame) -> DataFrame:
    """One observation file per station, layout and UTC day, from files as ``formats.as_text`` gives them.

    Records of equal time count once: that of the least path, then line.  The header is that of ``first_path``,
    the least path with records on the day.  ``layout`` is a digest of version and observation types.
    """
    texts = texts.where(name_hint().isNull())
    headers = obs_headers(texts)
    types = F.filter("header", lambda line: _label(line).isin(*TYPE_LABELS))
    layout = F.sha2(F.concat_ws("\n", F.substring(F.get("header", F.lit(0)), 1, 9), types), 256)
    records = obs_records(texts).join(headers.select("path", layout.alias("layout")), "path").select(
        station_of("name").alias("station"), "layout", utc_day("epoch").alias("day"), "epoch", "fraction",
        F.struct("path", "line_no", "lines").alias("record"))

    day = ["station", "layout", "day"]
    sources = records.groupBy(*day, "record.path").agg(F.lit(1)).groupBy(*day) \
        .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("files"))
    # A day's records make up one file, so they can meet in one task.
    days = records.groupBy(*day, "epoch", "fraction").agg(F.min("record").alias("record")).groupBy(*day) \
        .agg(F.array_sort(F.collect_list(F.struct("epoch", "fraction", "record.lines"))).alias("records"))
    first, last = F.get("records", F.lit(0)), F.element_at("records", -1)
    lines = F.concat(_header(F.col("header"), first, last), F.flatten(F.transform("records", lambda r: r["lines"])))
    return days.join(sources, day).join(headers.select(F.col("path").alias("first_path"), "header"), "first_path").select(
        "station", "day", "first_path", "files", F.size("records").cast("long").alias("epochs"),
        first["epoch"].alias("time_start"), last["epoch"].alias("time_end"),
        F.encode(F.concat(F.array_join(lines, "\n"), F.lit("\n")), "ISO-8859-1").alias("content"), "layout")


def as_raw_files(joined: DataFrame, folder: str) -> DataFrame:
    """The joined files as a listing that an ingest takes, named '<station><day of year>0.<yy>o'.

    Files of one station and day with different layouts lie in different folders.
    """
    path = F.concat(F.lit(f"{folder}/"), F.left("layout", F.lit(12)), F.lit("/"), "station", F.date_format("day", "DDD"),
                    F.lit("0."), F.date_format("day", "yy"), F.lit("o"))
    return joined.select(path.alias("path"), F.current_timestamp().alias("modified"),
                         F.length("content").cast("long").alias("length"), "content")
