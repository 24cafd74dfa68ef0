"""Trading calendar rules as column expressions.

The booking volume model distinguishes five dayparts (weekday and hour
bands), two seasons (by month) and one promotion period.  All rules read a
timestamp in UTC; Monday is weekday 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dayparts: label, weekend?, inclusive hour ranges, base volume min and max.
DAYPARTS = (
    ("weekday_day", False, ((9, 18),), 1000, 2999),
    ("weekday_off", False, ((0, 8), (19, 23)), 2000, 5999),
    ("weekend_morning", True, ((9, 12),), 1000, 1999),
    ("weekend_peak", True, ((13, 20),), 1500, 6999),
    ("weekend_night", True, ((0, 8), (21, 23)), 0, 999),
)

# Peak-season months (June, July, August) and the two season factors.
PEAK_MONTHS = (6, 7, 8)
PEAK_FACTOR = 1.5
OFF_PEAK_FACTOR = 0.7

# Promotion period, both ends inclusive, in UTC; and its volume factor.
PROMOTION_START = "2023-11-15T00:00:00Z"
PROMOTION_END = "2023-11-30T00:00:00Z"
PROMOTION_FACTOR = 1.2


def utc_instant(iso: str) -> Column:
    """A timestamp literal from ISO text with an explicit offset (zone-independent)."""
    return F.lit(iso).cast("timestamp")


def utc_weekday(ts: Column) -> Column:
    """0 for Monday to 6 for Sunday (session zone must be UTC)."""
    return F.weekday(ts)


def daypart_fields(ts: Column) -> tuple[Column, Column, Column]:
    """(daypart label, base_min, base_max) of a timestamp; null for null."""
    weekend = utc_weekday(ts) >= 5
    hour = F.hour(ts)
    label = base_min = base_max = None
    for name, is_weekend, ranges, lo, hi in DAYPARTS:
        in_hours = None
        for first, last in ranges:
            cond = hour.between(first, last)
            in_hours = cond if in_hours is None else (in_hours | cond)
        cond = (weekend if is_weekend else ~weekend) & in_hours
        if label is None:
            label, base_min, base_max = (F.when(cond, F.lit(name)), F.when(cond, F.lit(lo)),
                                         F.when(cond, F.lit(hi)))
        else:
            label = label.when(cond, F.lit(name))
            base_min = base_min.when(cond, F.lit(lo))
            base_max = base_max.when(cond, F.lit(hi))
    return label, base_min, base_max


def daypart(ts: Column) -> Column:
    return daypart_fields(ts)[0]


def tag_daypart(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``daypart``, ``base_min`` and ``base_max`` for the timestamp column."""
    label, lo, hi = daypart_fields(F.col(ts))
    return df.withColumns({"daypart": label, "base_min": lo.cast("int"), "base_max": hi.cast("int")})


def season(ts: Column, peak_months=PEAK_MONTHS) -> Column:
    month = F.month(ts)
    return F.when(month.isin(*peak_months), F.lit("peak")).when(month.isNotNull(), F.lit("off_peak"))


def season_factor(ts: Column, peak_months=PEAK_MONTHS) -> Column:
    month = F.month(ts)
    return (F.when(month.isin(*peak_months), F.lit(PEAK_FACTOR))
            .when(month.isNotNull(), F.lit(OFF_PEAK_FACTOR)))


def tag_season(df: DataFrame, ts: str = "timestamp", peak_months=PEAK_MONTHS) -> DataFrame:
    """Add ``season`` ('peak' or 'off_peak') and ``season_factor``."""
    return df.withColumns({"season": season(F.col(ts), peak_months),
                           "season_factor": season_factor(F.col(ts), peak_months)})


def in_promotion(ts: Column, start: str = PROMOTION_START,
                 end: str = PROMOTION_END) -> Column:
    """True inside the promotion period, both ends inclusive; null for null."""
    return ts.between(utc_instant(start), utc_instant(end))


def tag_promotion(df: DataFrame, ts: str = "timestamp", start: str = PROMOTION_START,
                  end: str = PROMOTION_END) -> DataFrame:
    return df.withColumn("in_promotion", in_promotion(F.col(ts), start, end))


def promotion_factor(ts: Column) -> Column:
    return F.when(in_promotion(ts), F.lit(PROMOTION_FACTOR)).otherwise(F.lit(1.0))


def adjusted_volume(volume: Column, ts: Column) -> Column:
    """volume x season factor x promotion factor in doubles, rounded half to even."""
    raw = volume.cast("double") * season_factor(ts) * promotion_factor(ts)
    return F.bround(raw, 0).try_cast("bigint")


def adjust_volume(df: DataFrame, ts: str = "slot_ts", volume: str = "n",
                  out: str = "adjusted") -> DataFrame:
    """Scale a planned volume by the calendar and round half to even."""
    return df.withColumn(out, adjusted_volume(F.col(volume), F.col(ts)))
