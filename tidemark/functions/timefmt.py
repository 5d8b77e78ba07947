"""Time parsing, formatting and interval arithmetic as Column expressions.

All functions are independent of ``spark.sql.session.timeZone``: texts are
read with an explicit zone and instants are written in an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of 1 to 9 digits.
WALL_CLOCK_FRACTION = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
# 'yyyy-MM-dd H:mm:ss': hour of one or two digits, no fraction.
WALL_CLOCK_SHORT_HOUR = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str, pattern: str = WALL_CLOCK_FRACTION, zone: str = "+00:00") -> Column:
    """Read a wall-clock text as an instant in ``zone``; null when it does not match.

    The regular expression fixes the accepted layout; the cast then rejects
    impossible dates such as February 30th.
    """
    t = _col(text)
    return F.when(t.rlike(pattern), F.concat(t, F.lit(zone)).try_cast("timestamp"))


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall clock of an instant as a timestamp without time zone.

    Built by arithmetic from the epoch microseconds, so no cast through the
    session time zone takes part (such a cast is ambiguous inside that zone's
    daylight-saving gaps).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


SECONDS = "yyyy-MM-dd HH:mm:ss"
MILLIS = "yyyy-MM-dd HH:mm:ss.SSS"


def wall_clock_text(ntz: Column, fmt: str = SECONDS) -> Column:
    """Text of a timestamp without time zone, built from its fields.

    ``date_format`` would pass the value through the session time zone, which
    moves wall times that fall into that zone's daylight-saving gap.
    """
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    text = F.concat(ntz.cast("date").cast("string"), F.lit(" "), two(F.hour(ntz)), F.lit(":"),
                    two(F.minute(ntz)), F.lit(":"), two(F.second(ntz)))
    if fmt == SECONDS:
        return text
    if fmt == MILLIS:
        millis = F.floor(F.date_part(F.lit("SECOND"), ntz) * 1000).cast("long") % 1000
        return F.concat(text, F.lit("."), F.lpad(millis.cast("string"), 3, "0"))
    raise ValueError(f"unsupported layout: {fmt}")


def utc_text(ts: Column | str, fmt: str = SECONDS) -> Column:
    """Write an instant as text in UTC."""
    return wall_clock_text(utc_wall_clock(ts), fmt)


def zone_text(ts: Column | str, zone: str, fmt: str = SECONDS) -> Column:
    """Write an instant as wall-clock text in ``zone`` (a region name or a fixed offset)."""
    return wall_clock_text(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts)), fmt)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def epoch_ms_to_instant(ms: Column | str) -> Column:
    """Instant of an epoch-millisecond value, milliseconds kept."""
    return F.timestamp_millis(_col(ms))


def epoch_ms_to_whole_second(ms: Column | str) -> Column:
    """Instant of floor(ms / 1000) seconds: the milliseconds are dropped, not rounded."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def instant_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant (floored)."""
    return F.unix_millis(_col(ts))


def add_days(ts: Column | str, days: int) -> Column:
    """Exact day arithmetic: days of 86,400 seconds."""
    return _col(ts) + F.make_dt_interval(F.lit(days))


def add_seconds(ts: Column | str, seconds: float) -> Column:
    """Exact second arithmetic (negative to subtract)."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def add_months(ts: Column | str, years: int, months: int) -> Column:
    """Calendar arithmetic: same time of day, day clamped to the end of the target month."""
    return _col(ts) + F.make_ym_interval(F.lit(years), F.lit(months))


def day_time_interval(days: Column, hours: Column, minutes: Column, seconds: Column, scale: int = 2) -> Column:
    """Day-time interval from parts; fractional seconds are rounded half up to ``scale`` digits."""
    secs = F.round(seconds.cast("decimal(18,6)"), scale).cast("decimal(18,6)")
    return F.make_dt_interval(days.cast("int"), hours.cast("int"), minutes.cast("int"), secs)


def interval_micros(interval: Column) -> Column:
    """Length of a day-time interval in microseconds."""
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + interval)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (negative when end is earlier)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def processing_time() -> Column:
    """Wall-clock processing time, fixed for one query or one micro-batch."""
    return F.current_timestamp()
