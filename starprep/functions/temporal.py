"""Time-zone shifts and integer date keys.

Two Spark timestamp types reach these functions:

* ``timestamp`` (an instant).  Spark renders and formats it in the session time
  zone, so every function here first takes its wall-clock reading in an explicit
  zone.
* ``timestamp_ntz`` (a wall-clock value).  ``from_utc_timestamp`` would turn it
  into an instant through the session zone; ``convert_timezone`` keeps the type
  and ignores the session, so it is used instead.

Date keys for patterns made only of numeric fields (``yyyyMMdd``, ``yyyyMM``,
``yyyyMMddHH``, ``HHmm`` ...) are computed arithmetically from the wall-clock
fields, because ``date_format`` on ``timestamp_ntz`` passes through the session
zone and moves values inside that zone's spring gap by an hour.  Other patterns
fall back to ``date_format``.  A NULL input gives -1; a key that does not fit an
``int`` or is not numeric gives NULL, never -1 and never an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starprep.functions.columns import resolve_names

OSLO = "Europe/Oslo"
UTC = "UTC"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

# Pattern letters computed arithmetically: the widest value each can take, and the longest run
# that prints digits (``MMM`` is the month's name).
_NUMERIC_FIELDS = {"y": 4, "M": 2, "d": 2, "H": 2, "m": 2, "s": 2, "D": 3}
_LONGEST_RUN = {"y": 18, "M": 2, "d": 2, "H": 2, "m": 2, "s": 2, "D": 3}


def instant_wall_clock(instant: Column, zone: str = UTC) -> Column:
    """Wall-clock reading (``timestamp_ntz``) of a ``timestamp`` instant in ``zone``.

    Independent of the session time zone: the instant's epoch microseconds are
    laid on the UTC wall clock and then converted to ``zone``.
    """
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_NTZ_EPOCH))
    if zone == UTC:
        return utc
    return F.convert_timezone(F.lit(UTC), F.lit(zone), utc)


def wall_clock(column: Column, data_type: T.DataType, zone: str = UTC) -> Column:
    """The wall-clock ``timestamp_ntz`` of a column of any date/time type.

    ``timestamp`` is read in ``zone``; ``timestamp_ntz`` is taken as stored;
    ``date`` becomes its midnight; text is parsed as a wall-clock value.
    """
    if isinstance(data_type, T.TimestampType):
        return instant_wall_clock(column, zone)
    if isinstance(data_type, T.TimestampNTZType):
        return column
    if isinstance(data_type, T.DateType):
        return column.cast(T.TimestampNTZType())
    if isinstance(data_type, T.StringType):
        return column.try_cast(T.TimestampNTZType())
    raise TypeError(f"not a date/time column: {data_type.simpleString()}")


def utc_ntz_to_zone(column: Column, zone: str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` to the wall clock of ``zone`` (still ``timestamp_ntz``)."""
    return F.convert_timezone(F.lit(UTC), F.lit(zone), column)


def _tokens(pattern: str) -> list[tuple[str, int]] | None:
    """Split a pattern into (letter, count) runs if every run is a numeric field."""
    out = []
    for match in re.finditer(r"(.)\1*", pattern):
        run = match.group(0)
        letter = run[0]
        if letter not in _NUMERIC_FIELDS or len(run) > _LONGEST_RUN[letter]:
            return None
        out.append((letter, len(run)))
    return out or None


def _field(ntz: Column, letter: str, count: int) -> Column:
    if letter == "y":
        year = F.year(ntz)
        return year % 100 if count == 2 else year
    return {
        "M": F.month,
        "d": F.dayofmonth,
        "H": F.hour,
        "m": F.minute,
        "s": F.second,
        "D": F.dayofyear,
    }[letter](ntz)


def key_from_wall_clock(ntz: Column, pattern: str = "yyyyMMdd") -> Column:
    """Integer key of a wall-clock value under a date pattern; NULL if it does not fit an int."""
    tokens = _tokens(pattern)
    widest = sum(max(n, _NUMERIC_FIELDS[c]) for c, n in tokens) if tokens else 0
    if not tokens or widest > 18:
        return F.date_format(ntz, pattern).try_cast(T.IntegerType())
    acc = None
    for letter, count in tokens:
        value = _field(ntz, letter, count).cast(T.LongType())
        if count == 1 or letter == "D" or (letter == "y" and count != 2):  # may print more digits than letters
            width = F.greatest(F.lit(count), F.length(value.cast(T.StringType())))
            scale = F.pow(F.lit(10), width).cast(T.LongType())
        else:
            scale = F.lit(10**count).cast(T.LongType())
        acc = value if acc is None else acc * scale + value
    return F.when((acc >= _INT_MIN) & (acc <= _INT_MAX), acc.cast(T.IntegerType()))


def date_key_column(column: Column, data_type: T.DataType, pattern: str = "yyyyMMdd", zone: str = UTC) -> Column:
    """Integer key of one column: -1 for NULL input, NULL when the text is not an int."""
    ntz = wall_clock(column, data_type, zone)
    return F.when(column.isNull(), F.lit(-1)).otherwise(key_from_wall_clock(ntz, pattern))


def date_key(df: DataFrame, cols: Iterable[str], pattern: str = "yyyyMMdd", zone: str = UTC) -> DataFrame:
    """Replace each listed date/time column in place by an integer key such as 20200102.

    ``timestamp`` columns are read on the wall clock of ``zone`` (UTC by default);
    ``timestamp_ntz`` columns as stored.  Shift with :func:`utc_to_zone` first to key
    by a local calendar.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = resolve_names(df, cols)
    return df.withColumns({n: date_key_column(F.col(n), types[n], pattern, zone) for n in names})


def utc_to_zone_column(column: Column, data_type: T.DataType, zone: str) -> Column:
    """Shift one UTC column to the wall clock of ``zone``, keeping its type where possible."""
    if isinstance(data_type, T.TimestampNTZType):
        return utc_ntz_to_zone(column, zone)
    return F.from_utc_timestamp(column, zone)


def utc_to_zone(df: DataFrame, zone: str, cols: Iterable[str]) -> DataFrame:
    """Shift UTC timestamp columns in place to the wall-clock time of ``zone``.

    A ``timestamp`` becomes the instant whose UTC reading equals the zone's
    reading of the original (``from_utc_timestamp``); a ``timestamp_ntz`` holding
    UTC stays ``timestamp_ntz`` and holds the zone's wall clock.  Daylight saving
    is followed, NULL stays NULL and an unknown zone is an error.  Each distinct
    column is shifted once.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = resolve_names(df, cols)
    return df.withColumns({n: utc_to_zone_column(F.col(n), types[n], zone) for n in names})


def utc_to_oslo(df: DataFrame, *cols: str) -> DataFrame:
    """:func:`utc_to_zone` with the zone fixed to Europe/Oslo."""
    return utc_to_zone(df, OSLO, cols)


def local_time(instant: Column, zone: str = OSLO) -> Column:
    """Local wall-clock ``timestamp_ntz`` of a ``timestamp`` instant."""
    return instant_wall_clock(instant, zone)


def local_ntz(utc_ntz: Column, zone: str = OSLO) -> Column:
    """Local wall-clock ``timestamp_ntz`` of a ``timestamp_ntz`` holding UTC."""
    return utc_ntz_to_zone(utc_ntz, zone)


def day_key(ntz: Column) -> Column:
    """yyyyMMdd of a wall-clock value as int, NULL for NULL."""
    return F.year(ntz) * 10000 + F.month(ntz) * 100 + F.dayofmonth(ntz)


def month_key(ntz: Column) -> Column:
    """yyyyMM of a wall-clock value as int, NULL for NULL."""
    return F.year(ntz) * 100 + F.month(ntz)


def hour_key(ntz: Column) -> Column:
    """yyyyMMddHH of a wall-clock value as int, NULL for NULL."""
    return day_key(ntz) * 100 + F.hour(ntz)


def time_key(ntz: Column) -> Column:
    """HHmm of a wall-clock value as int (03:04 gives 304), NULL for NULL."""
    return F.hour(ntz) * 100 + F.minute(ntz)


def or_missing(key: Column, source: Column | None = None) -> Column:
    """``key``, or -1 where ``source`` (default: the key itself) is NULL."""
    test = key if source is None else source
    return F.when(test.isNull(), F.lit(-1)).otherwise(key)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds (truncated toward zero) between two ``timestamp_ntz`` wall-clock values.

    For ``timestamp`` instants use :func:`seconds_between_instants`:
    ``timestamp_diff`` on instants counts in the session's wall-clock time and is
    an hour off across a daylight-saving change.
    """
    return F.timestamp_diff("SECOND", earlier, later)


def seconds_between_instants(later: Column, earlier: Column) -> Column:
    """Whole seconds (truncated toward zero) between two ``timestamp`` instants, session-independent."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast(T.LongType())
