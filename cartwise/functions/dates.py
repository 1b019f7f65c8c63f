"""Date parsing, expiry urgency bands and seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwise.functions.cleaning import strip_ws

# Accepted expiry formats: ISO date, ISO date-time and month-first US dates.
EXPIRY_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")

# Urgency by days of shelf life left: (upper bound inclusive, score); more days gives 0.2.
URGENCY_BANDS = ((0, 0.0), (3, 1.0), (7, 0.8), (30, 0.5))
URGENCY_LONG_LIFE = 0.2
URGENCY_UNKNOWN = 0.5

# Months of each season (northern hemisphere); other months are autumn.
SEASON_MONTHS = {"winter": (12, 1, 2), "spring": (3, 4, 5), "summer": (6, 7, 8)}


def parse_expiry(text: Column) -> Column:
    """Expiry date from free text; unknown formats and junk give null."""
    t = strip_ws(text)
    parsed = [F.try_to_timestamp(t, F.lit(fmt)) for fmt in EXPIRY_FORMATS]
    return F.to_date(F.coalesce(*parsed))


def urgency(days_left: Column) -> Column:
    """Expiry urgency d_i from days left; null (unknown expiry) gives 0.5."""
    expr = F.when(days_left.isNull(), F.lit(URGENCY_UNKNOWN))
    for bound, score in URGENCY_BANDS:
        expr = expr.when(days_left <= bound, F.lit(score))
    return expr.otherwise(F.lit(URGENCY_LONG_LIFE))


def utc_date(ts: Column) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day of a timestamp, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3_600), F.lit(24)).cast("int")


def season_of(ts: Column) -> Column:
    """Season name from the UTC month of a timestamp; null without one."""
    m = F.month(utc_date(ts))
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(m.isNotNull(), F.lit("autumn"))
