"""Epoch seconds, UTC instants and Pacific wall-clock readings.

Wall-clock values are ``timestamp_ntz``.  Conversions go through
``convert_timezone`` on zone-free values and the text forms are assembled from
extracted fields, so no result depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkflow.session import PACIFIC



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_calendar(c: Column | str) -> Column:
    """Epochs that name a time from the second day of year 1 to the day before the last of year 9999."""
    epoch = _col(c)
    return F.when(epoch.between(-62135510400, 253402214400), epoch)


def epoch_to_utc(c: Column | str) -> Column:
    """Epoch seconds as an instant (``timestamp``); null outside the years 1 to 9999."""
    return F.timestamp_seconds(_in_calendar(c))


def epoch_to_wall_clock(c: Column | str, tz: str = PACIFIC) -> Column:
    """Epoch seconds as the wall-clock reading in ``tz``, following daylight saving; null outside the years 1 to 9999."""
    utc_reading = F.timestamp_add("SECOND", _in_calendar(c), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_reading)


def wall_clock_to_epoch(c: Column | str, tz: str = PACIFIC) -> Column:
    """Epoch of the earliest instant showing a wall-clock reading in ``tz``.

    A reading inside the spring-forward gap shows at no instant and gives null;
    one in the repeated autumn hour gives the first (daylight-time) instant.
    """
    local = _col(c)
    utc_reading = F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    shown = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_reading)
    return F.when(shown == local, F.timestamp_diff("SECOND", _epoch_ntz(), utc_reading))


def _rearranged(c: Column | str, form: str) -> Column:
    """A reading's own text with year ($1), month ($2), day ($3), hour ($4), minute ($5) and second ($6) put into ``form``.

    The reading stands once in the expression: one field function per part would
    compute it, with its time zone conversion, anew for each.
    """
    parts = r"^\+?(-?\d+)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d).*$"
    return F.regexp_replace(_col(c).cast("timestamp_ntz").cast("string"), parts, form)


def wall_clock_text(c: Column | str) -> Column:
    """A wall-clock reading as ``MM-dd-yyyy HH:mm:ss``; null stays null."""
    return _rearranged(c, "$2-$3-$1 $4:$5:$6")


def key_text(c: Column | str) -> Column:
    """A wall-clock reading as ``MM-dd-yyyy'T'HH-mm-ss``, the form used in object keys."""
    return _rearranged(c, "$2-$3-$1T$4-$5-$6")


def day_key(c: Column | str) -> Column:
    """The date of a reading as zero-padded ``yyyyMMdd`` text."""
    return _rearranged(c, "$1$2$3")


def parse_wall_clock(c: Column | str) -> Column:
    """``MM-dd-yyyy HH:mm:ss`` text naming a real date and time as a wall-clock reading.

    Anything else (a missing leading zero, ISO order, an impossible date) is null.
    """
    t = _col(c)
    iso = F.concat(
        F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"),
        F.substring(t, 4, 2), F.lit(" "), F.substring(t, 12, 8),
    )
    fits = t.rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z")
    return F.when(fits, iso.try_cast("timestamp_ntz"))


def midnight_epoch(date_text: Column | str, tz: str = PACIFIC) -> Column:
    """Epoch of local midnight starting a ``yyyyMMdd`` date in ``tz``."""
    t = _col(date_text)
    iso = F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"),
                   F.substring(t, 7, 2), F.lit(" 00:00:00"))
    local = F.when(t.rlike("^[0-9]{8}\\z"), iso.try_cast("timestamp_ntz"))
    utc_reading = F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    return F.timestamp_diff("SECOND", _epoch_ntz(), utc_reading)


def local_midnight_epoch(date_text: str, tz: str = PACIFIC) -> int:
    """Driver-side form of :func:`midnight_epoch` for a run-date parameter."""
    day = datetime.strptime(date_text, "%Y%m%d")
    return int(day.replace(tzinfo=ZoneInfo(tz)).timestamp())
