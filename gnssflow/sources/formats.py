"""Epoch readers for GNSS file formats.

Each reader takes decompressed files (``path, name, content``) and returns one
row per record it recognises with the record's 1-based line number and its
time in whole UTC seconds since 1970 (fractions cut off, no leap-second
shift).  Only the times are extracted; these are not full format parsers.

* RINEX observation (versions 2 and 3): epoch records, minus event records.
* RINEX navigation: the reference time of each broadcast ephemeris, classed
  ``glonass``, ``sbas`` or ``other``.
* RINEX clock: satellite clock (``AS``) records.
* SP3 precise orbits: epoch header lines.
* IONEX: map epochs of TEC maps.

Which reader applies is decided by the file's first line, so a file is split
into lines only once.  Readers whose records stand on one line (observation,
clock, orbit) explode the lines and match them with generated code; readers
that look across lines (navigation, IONEX) work on the file's line array
without leaving its row, so no reader shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gnssflow.functions import epoch_of_fields, evaluate_once, time_fields

# Line breaks: LF or CRLF.
_LINE_BREAK = "\r?\n"

# Header labels occupy columns 61-80 of RINEX and IONEX header lines.
_END_OF_HEADER = r"(?m)^[^\n]{60}END OF HEADER"

# Epoch lines.  Version-2 observation: ' yy mm dd hh mm ss.sssssss  f  n'.
_OBS_V2 = (r"^ ([ 0-9][0-9]) ([ 0-9][0-9]) ([ 0-9][0-9]) ([ 0-9][0-9]) ([ 0-9][0-9])"
           r"([ 0-9]{2}[0-9]\.[0-9]{7})  ([0-9])")
# Version-3 observation: '> yyyy mm dd hh mm ss.sssssss  f  n'.
_OBS_V3 = (r"^> ?([0-9]{4}) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2})"
           r" +([0-9]{1,2}\.[0-9]+) +([0-9])")
# Clock data record of a satellite: 'AS Gnn  yyyy mm dd hh mm ss.ssssss'.
_CLOCK = (r"^AS +\S+ +([0-9]{4}) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2})"
          r" +([0-9]{1,2}(\.[0-9]*)?)")
# SP3 epoch header: '*  yyyy mm dd hh mm ss.ssssssss'.
_ORBIT = (r"^\*  ([0-9]{4}) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2})"
          r" +([0-9]{1,2}(\.[0-9]*)?)")
# First line of a navigation record.  Version 2: 'PRN yy mm dd hh mm ss.s'.
_NAV_V2 = (r"^([ 0-9][0-9]) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2})"
           r" +([0-9]{1,2}) +([0-9]{1,2}\.[0-9]*)")
# Version 3: 'Snn yyyy mm dd hh mm ss'.
_NAV_V3 = (r"^([A-Z])([ 0-9][0-9]) +([0-9]{4}) +([0-9]{1,2}) +([0-9]{1,2}) +([0-9]{1,2})"
           r" +([0-9]{1,2}) +([0-9]{1,2})")

# GPS time origin (1980-01-06) in seconds since 1970, and seconds per week.
GPS_EPOCH_S = 315964800
WEEK_S = 604800


def _full_year(yy: Column) -> Column:
    """Two-digit years: 80-99 are 19yy, 00-79 are 20yy."""
    y = yy.try_cast("int")
    return F.when(y >= 80, y + 1900).otherwise(y + 2000)


def as_text(files: DataFrame) -> DataFrame:
    """Add ``text`` (bytes read one-to-one as Latin-1) and ``first_line``."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    return (files.where(F.col("content").isNotNull())
            .select("path", "name", text.alias("text"))
            .withColumn("first_line",
                        F.regexp_replace(F.substring_index("text", "\n", 1), "\r$", "")))


# Which reader applies to a file, from its first line (RINEX and IONEX
# labels in columns 61-80, the RINEX file type in column 21).
_FORMAT_OF_SQL = """
CASE WHEN startswith(substring(first_line, 61, 20), 'RINEX VERSION / TYPE') THEN
       CASE substring(first_line, 21, 1) WHEN 'O' THEN 'obs' WHEN 'N' THEN 'nav'
            WHEN 'G' THEN 'nav' WHEN 'H' THEN 'nav' WHEN 'C' THEN 'clk' END
     WHEN startswith(substring(first_line, 61, 20), 'IONEX VERSION / TYPE') THEN 'ionex'
     WHEN first_line RLIKE '^#[A-Za-z][PV]' THEN 'sp3' END
"""


def format_of() -> Column:
    """Which reader applies, from the ``first_line`` column; null when none does."""
    return F.expr(_FORMAT_OF_SQL)


def _header_end_line(text: Column) -> Column:
    """1-based number of the 'END OF HEADER' line; null when there is none."""
    pos = F.regexp_instr(text, F.lit(_END_OF_HEADER))
    return F.when(pos > 0, F.size(F.split(F.substring(text, F.lit(1), pos), "\n")))


def _lines(texts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per line: ``path, name, header_end, line_no, line`` (plus ``extra``)."""
    keep = ["path", "name", *(extra or [])]
    # The header line is found before exploding, so the file text is not
    # carried into every line row.
    return (texts
            .select(*keep, _header_end_line(F.col("text")).alias("header_end"),
                    F.split("text", _LINE_BREAK).alias("lines"))
            .select(*keep, "header_end", F.posexplode("lines").alias("pos", "line"))
            .select(*keep, "header_end", (F.col("pos") + 1).alias("line_no"), "line"))


def _fields(line: Column, pattern: str, groups: range) -> list[Column]:
    return [F.regexp_extract(line, pattern, g) for g in groups]


def _numbers(line: Column) -> Column:
    """Unsigned integers and decimals of a line, in order."""
    return F.regexp_extract_all(line, F.lit(r"[0-9]+(?:\.[0-9]+)?"), F.lit(0))


def _obs_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    line = F.col("line")
    v3 = F.substring(line, 1, 1) == ">"
    records = (lines.where((F.col("line_no") > F.col("header_end"))
                           & (line.rlike(_OBS_V2) | line.rlike(_OBS_V3)))
               .select("path", "name", *keep, "line_no", v3.alias("v3"), _numbers(line).alias("n")))
    n = F.col("n")
    year = F.when(F.col("v3"), F.get(n, 0)).otherwise(_full_year(F.get(n, 0)))
    return _with_epoch(records.where(~F.get(n, 6).isin("2", "3", "4", "5")),
                       year, F.get(n, 1), F.get(n, 2), F.get(n, 3), F.get(n, 4), F.get(n, 5), keep=keep)


def obs_epochs(texts: DataFrame) -> DataFrame:
    """Observation epochs of RINEX observation files, in file order.

    Records with event flags 2 to 5 are not epochs; satellite and data lines
    never match the fixed epoch-line layouts.
    """
    return _obs_records(_lines(texts.where(format_of() == "obs")))


def obs_headers(texts: DataFrame) -> DataFrame:
    """Header lines of RINEX observation files, through 'END OF HEADER': path, name, header."""
    files = texts.where(format_of() == "obs").select(
        "path", "name", _header_end_line(F.col("text")).alias("end"), F.split("text", _LINE_BREAK).alias("lines"))
    return files.where("end > 0").select("path", "name", F.slice("lines", F.lit(1), F.col("end")).alias("header"))


def obs_records(texts: DataFrame) -> DataFrame:
    """Epoch records of RINEX observation files with all their lines.

    Returns path, name, line_no and epoch as ``obs_epochs`` does, ``fraction`` (of the second) and
    ``lines``: the epoch line and those up to the next record.
    """
    text = F.regexp_replace("text", r"\r?\n\z", "")
    files = texts.where(format_of() == "obs").select(
        "path", "name", _header_end_line(F.col("text")).alias("header_end"), F.split(text, _LINE_BREAK).alias("all"))
    # Records of events start here too, so that their lines don't go to the epoch before.
    starts = F.filter(F.sequence(F.lit(1), F.size("all")), lambda i: (i > F.col("header_end")) & (
        F.get("all", i - 1).rlike(_OBS_V2) | F.get("all", i - 1).rlike(_OBS_V3)))
    files = evaluate_once(files, ["path", "name", "header_end", "all"], [starts.alias("starts")])
    following = F.coalesce(F.get("starts", F.col("at") + 1), F.size("all") + 1)
    records = files.select("*", F.posexplode("starts").alias("at", "line_no")) \
        .select("path", "name", "header_end", "line_no", F.slice("all", F.col("line_no"), following - F.col("line_no")).alias("lines")) \
        .withColumn("line", F.get("lines", F.lit(0)))
    second = F.get(_numbers(F.get("lines", F.lit(0))), 5)
    return _obs_records(records, keep=("lines",)).select(
        "path", "name", "line_no", "epoch", (second.try_cast("decimal(30,20)") % 1).alias("fraction"), "lines")


def line_epochs(texts: DataFrame) -> DataFrame:
    """Records of the one-line formats (observation, clock, orbit) in one pass.

    Lines of every such file are exploded once; each line is matched by its
    file's reader.  Output ``path, reader, line_no, epoch``.
    """
    reader = format_of()
    lines = _lines(texts.withColumn("reader", reader).where(F.col("reader").isin("obs", "clk", "sp3")),
                   extra=["reader"])
    parts = []
    for name, fn in (("obs", _obs_records), ("clk", _clock_records), ("sp3", _orbit_records)):
        parts.append(fn(lines.where(F.col("reader") == name))
                     .select("path", F.lit(name).alias("reader"), "line_no", "epoch"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _with_epoch(records: DataFrame, *fields: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """``path, name, line_no, epoch`` (and ``keep``) from calendar field expressions over ``records``."""
    with_fields = evaluate_once(records.withColumn("line_no", F.col("line_no").cast("int")),
                                ["path", "name", *keep, "line_no"], time_fields(*fields))
    return (evaluate_once(with_fields, ["path", "name", *keep, "line_no"],
                          [epoch_of_fields().alias("epoch")])
            .where(F.col("epoch").isNotNull()))


def _clock_records(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return _with_epoch(lines.where((F.col("line_no") > F.col("header_end")) & line.rlike(_CLOCK)),
                       *_fields(line, _CLOCK, range(1, 7)))


def clock_epochs(texts: DataFrame) -> DataFrame:
    """Satellite clock record epochs of RINEX clock files."""
    return _clock_records(_lines(texts.where(format_of() == "clk")))


def _orbit_records(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return _with_epoch(lines.where(line.rlike(_ORBIT)), *_fields(line, _ORBIT, range(1, 7)))


def orbit_epochs(texts: DataFrame) -> DataFrame:
    """Epoch header times of SP3 precise orbit files."""
    return _orbit_records(_lines(texts.where(format_of() == "sp3")))


def _nav_value(line: Column, v3: Column, field: int) -> Column:
    """Field ``field`` (1-based, 19 characters, 'D' exponents) of a broadcast-orbit line."""
    start = F.when(v3, F.lit(5)).otherwise(F.lit(4)) + F.lit(19 * (field - 1))
    raw = F.trim(F.translate(F.substring(line, start, F.lit(19)), "Dd", "EE"))
    return F.when(raw.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  raw.try_cast("double"))


def nav_epochs(texts: DataFrame) -> DataFrame:
    """Reference time of every broadcast ephemeris in RINEX navigation files.

    GLONASS and SBAS records (four lines) give the time on their first line.
    Other records (eight lines) give GPS week and time of ephemeris, from field
    1 of line 4 and field 3 of line 6: epoch = GPS origin + week * 604800 + toe.
    """
    nav = texts.where(format_of() == "nav")
    first = F.col("first_line")
    version = F.trim(F.substring(first, 1, 9)).try_cast("double")
    kind = F.substring(first, 21, 1)
    nav = nav.select(
        "path", "name",
        F.split("text", _LINE_BREAK).alias("lines"),
        (F.coalesce(version, F.lit(2.0)) >= 3).alias("v3"),
        kind.alias("kind"),
        _header_end_line(F.col("text")).alias("header_end"))

    lines, v3, kind = F.col("lines"), F.col("v3"), F.col("kind")

    def at(i: Column) -> Column:
        return F.try_element_at(lines, i)

    def is_start(i: Column) -> Column:
        line = at(i)
        return F.when(v3, line.rlike(_NAV_V3)).otherwise(line.rlike(_NAV_V2))

    starts = F.filter(F.sequence(F.col("header_end") + 1, F.greatest(F.size(lines),
                                                                     F.col("header_end") + 1)),
                      lambda i: F.coalesce(is_start(i), F.lit(False)))

    def record(i: Column) -> Column:
        line = at(i)
        system = F.substring(line, 1, 1)
        klass = (F.when(~v3 & (kind == "G"), F.lit("glonass"))
                 .when(~v3 & (kind == "H"), F.lit("sbas"))
                 .when(v3 & (system == "R"), F.lit("glonass"))
                 .when(v3 & (system == "S"), F.lit("sbas"))
                 .otherwise(F.lit("other")))
        v2_fields = _fields(line, _NAV_V2, range(2, 8))
        v3_fields = _fields(line, _NAV_V3, range(3, 9))
        fields = [F.when(v3, b).otherwise(a) for a, b in zip(v2_fields, v3_fields)]
        fields[0] = F.when(v3, fields[0]).otherwise(_full_year(fields[0]).cast("string"))
        toe = _nav_value(at(i + 3), v3, 1)
        week = _nav_value(at(i + 5), v3, 3)
        broadcast = F.floor(F.lit(GPS_EPOCH_S) + week * F.lit(WEEK_S) + toe).cast("long")
        return F.struct(i.cast("int").alias("line_no"), klass.alias("record_class"),
                        F.array(*fields).alias("f"), broadcast.alias("broadcast"))

    recs = (nav.where(F.col("header_end").isNotNull())
            .select("path", "name", F.inline(F.transform(starts, record))))
    recs = evaluate_once(recs, ["path", "name", "record_class", "line_no", "broadcast"],
                         time_fields(*[F.col("f")[k] for k in range(6)]))
    epoch = F.when(F.col("record_class") == "other", F.col("broadcast")) \
             .otherwise(epoch_of_fields())
    return (evaluate_once(recs, ["path", "name", "record_class", "line_no"],
                          [epoch.alias("epoch")])
            .where(F.col("epoch").isNotNull()))


def ionex_epochs(texts: DataFrame) -> DataFrame:
    """Map epochs of IONEX files: 'EPOCH OF CURRENT MAP' lines inside TEC maps."""
    ion = texts.where(format_of() == "ionex").select(
        "path", "name", F.split("text", _LINE_BREAK).alias("lines"))
    lines = F.col("lines")
    idx = F.sequence(F.lit(1), F.greatest(F.size(lines), F.lit(1)))

    def label(i: Column) -> Column:
        return F.substring(F.try_element_at(lines, i), 61, 20)

    ion = ion.select(
        "path", "name", "lines",
        F.filter(idx, lambda i: label(i).startswith("START OF TEC MAP")).alias("starts"),
        F.filter(idx, lambda i: label(i).startswith("END OF TEC MAP")).alias("ends"),
        F.filter(idx, lambda i: label(i).startswith("EPOCH OF CURRENT MAP")).alias("cands"))

    def inside(i: Column) -> Column:
        last_start = F.array_max(F.filter("starts", lambda s: s < i))
        last_end = F.coalesce(F.array_max(F.filter("ends", lambda e: e < i)), F.lit(0))
        return F.coalesce(last_start > last_end, F.lit(False))

    def record(i: Column) -> Column:
        nums = F.regexp_extract_all(F.substring(F.try_element_at(lines, i), 1, 36),
                                    F.lit(r"-?[0-9]+"), F.lit(0))
        return F.struct(i.cast("int").alias("line_no"), nums.alias("n"))

    recs = (ion.select("path", "name", F.inline(F.transform(F.filter("cands", inside), record)))
            .where(F.size("n") == 6))
    return _with_epoch(recs, *[F.col("n")[k] for k in range(6)])
