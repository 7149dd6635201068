"""Column expressions shared by the warehouse, the reports and the models.

Every function here returns a ``pyspark.sql.Column`` built from Spark built-in
functions only, so that the expressions stay inside whole-stage code
generation and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per statute mile, used by the flight complexity score.
KM_PER_MILE = 1.60934

# A flight is "delayed" in the warehouse when it arrives more than this many
# minutes late (and is not cancelled).
DELAYED_ARRIVAL_MINUTES = 30

# Day periods of the time dimension: morning [5, 12), afternoon [12, 17),
# evening [17, 21), night otherwise.  The duration report ends the evening at
# 22 instead, so the end is a parameter.
MORNING_START = 5
AFTERNOON_START = 12
EVENING_START = 17
DIMENSION_EVENING_END = 21
REPORT_EVENING_END = 22

# Months counted as summer and winter by the season breakdown.
SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (12, 1, 2)

_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flight_date(text: str | Column) -> Column:
    """Read a date strictly as ``YYYY-MM-DD``; any other text gives null.

    The pattern check rejects other layouts (``MM/DD/YYYY``, ``YYYYMMDD``) and
    ``try_to_date`` rejects impossible days such as 2019-02-30.
    """
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def _valid_clock(v: Column) -> Column:
    whole = v == F.floor(v)
    regular = (v >= 0) & (v < 2400) & (v % 100 < 60)
    return v.isNotNull() & whole & (regular | (v == 2400))


def clock_hour(value: str | Column) -> Column:
    """Hour of an HHMM clock number; 2400 is hour 24; invalid values give null."""
    v = _col(value)
    return F.when(_valid_clock(v), F.floor(v / 100).cast("int"))


def clock_minute(value: str | Column) -> Column:
    """Minute of an HHMM clock number; invalid values give null."""
    v = _col(value)
    return F.when(_valid_clock(v), (v % 100).cast("int"))


def flight_status(cancelled: str | Column, arr_delay: str | Column,
                  threshold: float = DELAYED_ARRIVAL_MINUTES) -> Column:
    """``cancelled`` if flagged, else ``delayed`` past the arrival threshold, else ``on_time``.

    A null flag is not a cancellation and a null arrival delay is on time.
    """
    c, a = _col(cancelled), _col(arr_delay)
    return (F.when(c, F.lit("cancelled"))
            .when(a > threshold, F.lit("delayed"))
            .otherwise(F.lit("on_time")))


def complexity_score(distance: str | Column, dep_delay: str | Column) -> Column:
    """Kilometres flown in thousands plus half-hours of departure delay.

    Null when either input is null.  The operation order is fixed so that the
    double result is the same in every engine.
    """
    d, dl = _col(distance), _col(dep_delay)
    return d * F.lit(KM_PER_MILE) / F.lit(1000.0) + dl / F.lit(30.0)


def period_of_day(hour: str | Column, evening_end: int = DIMENSION_EVENING_END) -> Column:
    """Morning, afternoon, evening or night for an hour; a null hour is night."""
    h = _col(hour)
    return (F.when((h >= MORNING_START) & (h < AFTERNOON_START), F.lit("morning"))
            .when((h >= AFTERNOON_START) & (h < EVENING_START), F.lit("afternoon"))
            .when((h >= EVENING_START) & (h < evening_end), F.lit("evening"))
            .otherwise(F.lit("night")))


def season(month: str | Column) -> Column:
    """Summer, winter or other for a month number; a null month is other."""
    m = _col(month)
    return (F.when(m.isin(*SUMMER_MONTHS), F.lit("summer"))
            .when(m.isin(*WINTER_MONTHS), F.lit("winter"))
            .otherwise(F.lit("other")))


def ratio_half_up(numerator: str | Column, denominator: str | Column, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` places.

    Rounds the exact ratio rather than its binary approximation, so 201/200
    gives 1.01.  Null when the denominator is zero or null.
    """
    n, d = _col(numerator).cast("double"), _col(denominator).cast("double")
    scale = float(10 ** digits)
    magnitude = F.floor((F.lit(2.0 * scale) * F.abs(n) + d) / (F.lit(2.0) * d)) / F.lit(scale)
    return F.when(d > 0, F.signum(n) * magnitude)


def percent_half_up(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``digits`` places."""
    return ratio_half_up(_col(part) * F.lit(100), whole, digits)


def hashed_key(role: str, *natural_key: str | Column) -> Column:
    """Repeatable surrogate key: MD5 of a role name and the natural key.

    The same natural key always gives the same id, on every run and input
    size, so dimensions and facts can derive keys independently and an
    incremental load never renumbers existing members.  Null when any part of
    the natural key is null.
    """
    parts = [_col(c).cast("string") for c in natural_key]
    present = None
    for p in parts:
        present = p.isNotNull() if present is None else present & p.isNotNull()
    return F.when(present, F.md5(F.concat_ws("|", F.lit(role), *parts)))


def date_key(date: str | Column) -> Column:
    """Date key ``yyyyMMdd``: sortable, so year and month filters become key ranges."""
    return F.date_format(_col(date), "yyyyMMdd")


def time_key(hour: str | Column, minute: str | Column) -> Column:
    """Time-of-day key ``HHMM`` (``2400`` for midnight at the end of the day)."""
    h, m = _col(hour), _col(minute)
    return F.lpad((h * 100 + m).cast("string"), 4, "0")


def year_key_range(year: int) -> tuple[str, str]:
    """First and last date key of a year, for range filters on ``date_id``."""
    return f"{year:04d}0101", f"{year:04d}1231"


def seeded_uniform(seed: int, *identity: str | Column) -> Column:
    """A number in [0, 1) fixed by the seed and the row identity.

    Used for samples and splits that must not depend on partitioning or task
    order, which ``rand(seed)`` does.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in identity])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
