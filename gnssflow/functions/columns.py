"""Scalar column expressions.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation.  Times are whole seconds since 1970
in UTC; nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(path: ColumnOrName) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def text_after_last(c: ColumnOrName, sep: str) -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(_c(c), sep, -1)


def drop_suffix(c: ColumnOrName, n: int) -> Column:
    """Drop a fixed number of trailing characters (empty when too short)."""
    c = _c(c)
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - F.lit(n), F.lit(0)))


def has_extension(name: ColumnOrName) -> Column:
    """True when the name contains a '.'."""
    return F.instr(_c(name), ".") > 0


def split_stem(name: ColumnOrName) -> Column:
    """Part of the name before its last '.'."""
    return F.regexp_extract(_c(name), r"^(.*)\.[^.]*$", 1)


def split_ext(name: ColumnOrName) -> Column:
    """Part of the name after its last '.'."""
    return F.regexp_extract(_c(name), r"^.*\.([^.]*)$", 1)


def tokens(line: ColumnOrName) -> Column:
    """Pieces of the line between runs of whitespace, with no empty pieces."""
    return F.regexp_extract_all(_c(line), F.lit(r"\S+"), F.lit(0))


def utc_day(epoch_s: ColumnOrName) -> Column:
    """UTC calendar date of whole seconds since 1970."""
    return F.date_from_unix_date(F.floor(_c(epoch_s) / F.lit(86400)).cast("int"))


def format_epoch(epoch_s: ColumnOrName, date_pattern: str = "yyyy-MM-dd") -> Column:
    """Seconds since 1970 as '<date> HH:mm:ss' in UTC; null stays null."""
    s = _c(epoch_s)
    tod = F.pmod(s, F.lit(86400))
    hms = F.format_string("%02d:%02d:%02d", (tod / 3600).cast("long"),
                          ((tod % 3600) / 60).cast("long"), (tod % 60).cast("long"))
    return F.when(s.isNotNull(),
                  F.concat_ws(" ", F.date_format(utc_day(s), date_pattern), hms))


def _div(a: Column, b: int) -> Column:
    """Floor division of whole numbers."""
    return F.floor(a / F.lit(b)).cast("long")


def evaluate_once(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Select ``keep`` plus the named ``fields``, each evaluated once per row.

    The fields come out of a one-row ``inline``; filters over them then stay
    above it instead of being pushed down with every field expression
    inlined (and a costly parse repeated) at each use.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


TIME_FIELDS = ("_y", "_mo", "_d", "_h", "_mi", "_s")


def time_fields(year: Column, month: Column, day: Column, hour: Column, minute: Column,
                second: Column) -> list[Column]:
    """Calendar fields as whole-number columns named for ``epoch_of_fields``.

    Select these first and compute the epoch in a later projection: each field
    is then parsed once per row, however often the epoch formula uses it.
    """
    ss = F.floor(second.try_cast("double")).cast("long")
    vals = [year.try_cast("long"), month.try_cast("long"), day.try_cast("long"),
            hour.try_cast("long"), minute.try_cast("long"), ss]
    return [v.alias(n) for v, n in zip(vals, TIME_FIELDS)]


def _epoch_sql(y: str, mo: str, d: str, h: str, mi: str, s: str) -> str:
    """SQL text of ``epoch_from_fields`` over whole-number columns."""
    yy = f"({y} - CASE WHEN {mo} <= 2 THEN 1 ELSE 0 END)"
    era = f"floor({yy} / 400)"
    yoe = f"({yy} - {era} * 400)"
    doy = f"(floor((153 * ({mo} + CASE WHEN {mo} > 2 THEN -3 ELSE 9 END) + 2) / 5) + {d} - 1)"
    doe = f"({yoe} * 365 + floor({yoe} / 4) - floor({yoe} / 100) + {doy})"
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    month_days = (f"CASE WHEN {mo} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END "
                  f"WHEN {mo} IN (4, 6, 9, 11) THEN 30 ELSE 31 END")
    valid = (f"{y} BETWEEN 1 AND 9999 AND {mo} BETWEEN 1 AND 12 AND {d} >= 1 "
             f"AND {d} <= {month_days} "
             f"AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 AND {s} BETWEEN 0 AND 59")
    days = f"({era} * 146097 + {doe} - 719468)"
    return (f"CASE WHEN {valid} THEN CAST({days} * 86400 + {h} * 3600 + {mi} * 60 + {s} "
            f"AS BIGINT) END")


_EPOCH_OF_FIELDS_SQL = _epoch_sql(*TIME_FIELDS)


def epoch_of_fields() -> Column:
    """Epoch from the columns made by ``time_fields``; see ``epoch_from_fields``.

    Built from one SQL expression, so the plan costs a single call to make.
    """
    return F.expr(_EPOCH_OF_FIELDS_SQL)


def epoch_from_fields(year: Column, month: Column, day: Column, hour: Column,
                      minute: Column, second: Column) -> Column:
    """Whole UTC seconds since 1970 from calendar fields; null when not a valid time.

    ``second`` may carry a fraction, which is cut off.  Plain integer
    arithmetic on the proleptic Gregorian calendar, so it stays in generated
    code and ignores the session time zone.  Pass column references (see
    ``time_fields``): the formula uses each field many times.
    """
    y, m, d = year.try_cast("long"), month.try_cast("long"), day.try_cast("long")
    hh, mi = hour.try_cast("long"), minute.try_cast("long")
    ss = F.floor(second.try_cast("double")).cast("long")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
                  .when(m.isin(4, 6, 9, 11), F.lit(30)).otherwise(F.lit(31)))
    valid = ((y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= month_days)
             & (hh >= 0) & (hh < 24)
             & (mi >= 0) & (mi < 60) & (ss >= 0) & (ss < 60))
    # Days from 1970-01-01 of a civil date (era-based, valid for all years).
    yy = y - F.when(m <= 2, F.lit(1)).otherwise(F.lit(0))
    era = _div(yy, 400)
    yoe = yy - era * 400
    doy = _div(F.lit(153) * (m + F.when(m > 2, F.lit(-3)).otherwise(F.lit(9))) + 2, 5) + d - 1
    doe = yoe * 365 + _div(yoe, 4) - _div(yoe, 100) + doy
    days = era * 146097 + doe - 719468
    return F.when(valid, days * 86400 + hh * 3600 + mi * 60 + ss)


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal(token: ColumnOrName) -> Column:
    """True for a plain decimal number: sign, digits, point and exponent allowed."""
    return _c(token).rlike(_DECIMAL)


def to_double(token: ColumnOrName) -> Column:
    """The token as a double, or null when it is not a plain decimal number."""
    t = _c(token)
    return F.when(is_decimal(t), t.try_cast("double"))


def station_of(name: ColumnOrName) -> Column:
    """Station code: the first four characters of a file name, lower-cased."""
    return F.lower(F.substring(_c(name), 1, 4))


def literal_replacement(text: ColumnOrName) -> Column:
    """Escape '\\' and '$' so a value is inserted literally by regexp_replace."""
    t = _c(text)
    return F.replace(F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("$"), F.lit("\\$"))


def first_option_value(config: ColumnOrName, key: str) -> Column:
    """Value after the first '<key> *=' anywhere in the text, through the end of
    its line, trimmed of blanks, tabs and CR; null when the key is absent."""
    pattern = "(?s)^.*?" + _quote(key) + r" *=([^\n]*)"
    raw = F.regexp_extract(_c(config), pattern, 1)
    found = _c(config).rlike(_quote(key) + " *=")
    return F.when(found, F.regexp_replace(raw, r"^[ \t\r]+|[ \t\r]+$", ""))


def replace_option(config: ColumnOrName, key: str, value: Column) -> Column:
    """Replace every '<key>' through the end of its line with '<key>=<value>'."""
    return F.regexp_replace(_c(config), F.lit(_quote(key) + r"[^\n]*"),
                            F.concat(F.lit(key + "="), literal_replacement(value)))


def _quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in text)
