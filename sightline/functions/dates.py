"""Datetime helpers: pattern translation and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# strftime directives and the Spark datetime pattern letters they mean.
STRFTIME_TO_SPARK = {
    "%Y": "yyyy", "%y": "yy", "%m": "MM", "%d": "dd", "%H": "HH", "%I": "hh", "%M": "mm", "%S": "ss",
    "%f": "SSSSSS", "%p": "a", "%b": "MMM", "%B": "MMMM", "%a": "E", "%A": "EEEE", "%j": "DDD", "%z": "Z",
    "%Z": "z", "%%": "%",
}


def strftime_to_spark(fmt: str) -> str:
    """Translate a strftime pattern to a Spark datetime pattern; literal text is quoted."""
    out, lit, i = [], [], 0
    while i < len(fmt):
        tok = fmt[i:i + 2]
        if tok in STRFTIME_TO_SPARK:
            if lit:
                out.append("'" + "".join(lit).replace("'", "''") + "'")
                lit = []
            out.append(STRFTIME_TO_SPARK[tok])
            i += 2
        else:
            ch = fmt[i]
            if ch.isalpha():
                lit.append(ch)
            else:
                if lit:
                    out.append("'" + "".join(lit).replace("'", "''") + "'")
                    lit = []
                out.append(ch)
            i += 1
    if lit:
        out.append("'" + "".join(lit).replace("'", "''") + "'")
    return "".join(out)


def parse_with_strftime(c: Column, fmt: str) -> Column:
    """Timestamp parsed with a strftime pattern; NULL when the text does not match."""
    return F.try_to_timestamp(c, F.lit(strftime_to_spark(fmt)))


# Text that looks like a calendar date, optionally followed by a time.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def parse_datetime_text(c: Column) -> Column:
    """Timestamp of a 'YYYY-MM-DD[ HH:MM:SS]' text in UTC, NULL when not a valid calendar time."""
    whole = F.when(F.length(c) == 10, F.concat(c, F.lit(" 00:00:00"))).otherwise(c)
    return F.when(c.rlike(DATETIME_TEXT), F.try_to_timestamp(F.concat(whole, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")))


def to_local(ts: Column, hours: int) -> Column:
    """Wall-clock time at a fixed UTC offset (e.g. 7 for UTC+7), for hour / weekday extraction."""
    return ts + F.expr(f"INTERVAL {int(hours)} HOURS")


def calendar_part(ts: Column, part: str) -> Column:
    """hour, weekday (Monday = 0), date, day, month or year of a timestamp."""
    parts = {"hour": F.hour, "weekday": F.weekday, "date": F.to_date, "day": F.dayofmonth,
             "month": F.month, "year": F.year}
    return parts[part](ts)


# Calendar fields at a fixed UTC offset, independent of the session time zone:
# the instant is turned into seconds since the epoch, shifted, and split into
# a calendar date (DateType, zone-free) and the seconds of that day.

def _shifted_seconds(ts: Column, offset_hours: int = 0) -> Column:
    return F.unix_seconds(ts.cast("timestamp")) + int(offset_hours) * 3600


def date_at(ts: Column, offset_hours: int = 0) -> Column:
    """Calendar date of an instant at UTC + offset_hours."""
    return F.date_from_unix_date(F.floor(_shifted_seconds(ts, offset_hours) / 86400).cast("int"))


def hour_at(ts: Column, offset_hours: int = 0) -> Column:
    """Hour of day (0–23) of an instant at UTC + offset_hours."""
    return F.floor(F.pmod(_shifted_seconds(ts, offset_hours), F.lit(86400)) / 3600).cast("int")


def week_start(day: Column) -> Column:
    """Monday of the week holding a date."""
    return F.date_sub(day, F.weekday(day))


def utc_instant(text: str) -> Column:
    """Literal instant for a UTC wall-clock text 'YYYY-MM-DD[ HH:MM:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    import datetime as _dt
    seconds = int(_dt.datetime.strptime(text, fmt).replace(tzinfo=_dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of an instant in UTC, whatever the session time zone."""
    secs = F.pmod(F.unix_seconds(ts.cast("timestamp")), F.lit(86400))
    return F.format_string("%s %02d:%02d:%02d", date_at(ts).cast("string"),
                           F.floor(secs / 3600).cast("int"), F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
                           F.pmod(secs, F.lit(60)).cast("int"))
