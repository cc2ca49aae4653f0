"""Time formats used on the wire.

Clicks carry ``dd-MM-yyyy hh:mm:ss:SSS``: a 12-hour clock with no AM/PM
marker, hours written 01 to 12. Reading maps hour 12 to 00, so every time of
day reads back as before noon. Spend transactions carry ``yyyy-MM-dd HH:mm:ss``
on a 24-hour clock. All times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK_TIME_PATTERN = "dd-MM-yyyy hh:mm:ss:SSS"
SPEND_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

_CLICK_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}\z"
_SPEND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_click_time(text: Column) -> Column:
    """Event time of a click stamp, or null when the stamp is not a real time.

    The stamp must have the exact shape; hours must be 01 to 12 and are read
    modulo 12; the strict parser then rejects impossible dates, minutes and
    seconds."""
    hour = F.substring(text, 12, 2)
    iso = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"),
                   F.substring(text, 1, 2), F.lit(" "), F.when(hour == "12", F.lit("00")).otherwise(hour),
                   F.lit(":"), F.substring(text, 15, 2), F.lit(":"), F.substring(text, 18, 2), F.lit("."),
                   F.substring(text, 21, 3), F.lit("Z"))
    ok = text.rlike(_CLICK_SHAPE) & (hour >= F.lit("01")) & (hour <= F.lit("12"))
    return F.when(ok, F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss.SSSX")))


def click_time_text(ts: Column) -> Column:
    """Write a time in the click stamp format (hours 00 and 12 both as 12)."""
    return F.date_format(ts, CLICK_TIME_PATTERN)


def parse_spend_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC time, null unless it names a real moment."""
    return F.when(text.rlike(_SPEND_SHAPE),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def spend_time_text(ts: Column) -> Column:
    return F.date_format(ts, SPEND_TIME_PATTERN)
