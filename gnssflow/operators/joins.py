"""Range joins that Spark has no native strategy for, expressed as equi-joins on bins.

A plain non-equi join makes Spark fall back to a nested-loop or Cartesian
plan.  Both helpers here turn the condition into an equality on a bin number
plus the exact condition as a residual, so the join shuffles (or broadcasts)
on the bin and every matching row pair is produced exactly once, with no
``distinct`` afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes up to which the smaller join side is broadcast after they were counted.
BROADCAST_BYTES = 128 * 1024 * 1024

# Windows are stored under time ranges of these powers of two seconds: 36 hours, 24 days, about a year, ...
RANGE_BITS = tuple(range(17, 64, 4))


def small_enough(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when the values of ``df`` take at most ``max_bytes``, with 16 bytes for each besides its text."""
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(16 * len(df.columns)).cast("long"))
    return (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its size was counted and is small; else unchanged."""
    return F.broadcast(df) if small_enough(df, max_bytes) else df


def band_join(left: DataFrame, right: DataFrame, left_value: str, right_value: str,
              width: int, condition: Column, salt: int = 1,
              broadcast_right: bool | None = None) -> DataFrame:
    """Join rows whose values differ by less than ``width``, plus ``condition``.

    ``|left_value - right_value| < width`` implies the left bin
    ``floor(left_value / width)`` is the right bin minus one, itself, or plus
    one, so each right row is repeated over those three bins and joined on
    equality.  A left row has one bin, so a pair appears once.

    Both sides carry the reserved columns ``_bin`` and ``_salt`` during the
    join.  When the right side is too large to broadcast, ``salt`` > 1 spreads
    a hot bin over that many tasks: left rows take a salt from a hash of the
    row, and right rows are repeated once per salt.
    """
    lb = F.floor(F.col(left_value) / F.lit(width)).cast("long")
    rb = F.floor(F.col(right_value) / F.lit(width)).cast("long")
    l = left.where(F.col(left_value).isNotNull()).withColumn("_bin", lb)
    r = (right.where(F.col(right_value).isNotNull())
         .withColumn("_bin", F.explode(F.array(rb - 1, rb, rb + 1))))
    if broadcast_right is None:
        broadcast_right = small_enough(r)
    if broadcast_right:
        joined = l.join(F.broadcast(r), "_bin")
    else:
        l = l.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(salt)))
        r = r.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        joined = l.join(r, ["_bin", "_salt"]).drop("_salt")
    return joined.where(condition).drop("_bin")


def range_bits(low: Column, high: Column) -> Column:
    """The smallest of ``RANGE_BITS`` whose ranges are as long as the window, so that it touches two at most."""
    length, bits = high.cast("double") - low.cast("double"), F.lit(RANGE_BITS[-1])
    for smaller in reversed(RANGE_BITS[:-1]):
        bits = F.when(length <= float(1 << smaller), smaller).otherwise(bits)
    return bits


def overlap_join(left: DataFrame, right: DataFrame, left_window: tuple[Column, Column],
                 right_window: tuple[Column, Column], condition: Column,
                 broadcast_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join rows whose windows overlap, plus ``condition``, whatever their lengths.

    A window is stored under the ranges it touches of its own size and of each larger size that windows
    of the other side have.  Two windows meet in a range of the longer one's size, and of
    two such ranges only the first counts, so each pair appears once.  A window may end before it starts;
    one that lacks a time matches nothing.  ``condition`` must imply the overlap.  ``right`` is the
    side with fewer rows; its sizes are looked up first, and it is broadcast if it has at most
    ``broadcast_limit`` bytes.
    """
    def placed(df: DataFrame, window: tuple[Column, Column], tag: str) -> DataFrame:
        low, high = F.least(*window), F.greatest(*window)
        return df.where(window[0].isNotNull() & window[1].isNotNull()) \
            .withColumns({f"_low_{tag}": low, f"_high_{tag}": high, f"_bits_{tag}": range_bits(low, high)})

    def under_ranges(df: DataFrame, tag: str, sizes: list[int]) -> DataFrame:
        own = F.col(f"_bits_{tag}")
        larger = F.filter(F.array(*map(F.lit, sizes)).cast("array<int>"), lambda bits: bits > own)
        df = df.withColumn("_bits", F.explode(F.concat(F.array(own), larger)))
        first, last = (F.call_function("shiftright", F.col(f"_{end}_{tag}"), F.col("_bits")) for end in ("low", "high"))
        return df.withColumn(f"_first_{tag}", first).withColumn("_range", F.explode(F.sequence(first, last))) \
            .drop(f"_low_{tag}", f"_high_{tag}")

    l, r = placed(left, left_window, "l"), placed(right, right_window, "r")
    sizes = sorted(row[0] for row in r.select("_bits_r").distinct().collect())
    r = under_ranges(r, "r", list(RANGE_BITS))
    if small_enough(r, broadcast_limit):
        r = F.broadcast(r)
    return under_ranges(l, "l", sizes).join(r, ["_bits", "_range"]) \
        .where((F.col("_bits") == F.greatest("_bits_l", "_bits_r"))
               & (F.col("_range") == F.greatest("_first_l", "_first_r")) & condition) \
        .drop("_bits", "_range", "_bits_l", "_bits_r", "_first_l", "_first_r")
