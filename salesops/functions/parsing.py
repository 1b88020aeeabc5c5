"""Validating and converting the text fields of the tables.

Every conversion first checks the text with a pattern and only then casts, so a malformed value
gives NULL (and can be counted and set aside) whatever the session's ANSI setting. Patterns end
with the end-of-input anchor rather than $, which in Java regular expressions also matches
before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HH:MM:SS with hours 00-23, minutes and seconds 00-59: exactly eight characters.
WRAP_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A whole decimal number, optionally signed, once surrounding spaces are removed.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# YYYY-MM-DD HH:MM:SS, or the ISO form with T and an optional trailing Z (UTC).
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def valid_wrap_time(text: Column) -> Column:
    """True for a valid HH:MM:SS wrap time, false otherwise (null text gives false)."""
    return F.coalesce(text.rlike(WRAP_TIME_PATTERN), F.lit(False))


def wrap_time_seconds(text: Column) -> Column:
    """Seconds of a valid HH:MM:SS value; NULL for anything else."""
    h = F.substring(text, 1, 2).cast("long")
    m = F.substring(text, 4, 2).cast("long")
    s = F.substring(text, 7, 2).cast("long")
    return F.when(valid_wrap_time(text), h * 3600 + m * 60 + s)


def wrap_time_minutes(text: Column) -> Column:
    """Minutes, as a fraction, of a valid HH:MM:SS value; NULL otherwise."""
    return wrap_time_seconds(text) / F.lit(60.0)


def rejected_wrap_time(text: Column) -> Column:
    """A non-empty wrap value that is not a valid HH:MM:SS."""
    return text.isNotNull() & (text != "") & ~valid_wrap_time(text)


def whole_number(text: Column) -> Column:
    """A whole decimal number, surrounding spaces ignored, as a long; NULL otherwise and beyond a long's range."""
    t = F.trim(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("long"))


def rejected_whole_number(text: Column) -> Column:
    """Text that is present but not a whole number (empty text included)."""
    return text.isNotNull() & ~F.trim(text).rlike(WHOLE_NUMBER_PATTERN)


def parse_date(text: Column) -> Column:
    """YYYY-MM-DD or MM/DD/YYYY as a date; NULL for other text or impossible dates."""
    us = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"),
                  F.substring(text, 4, 2))
    return (F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
             .when(text.rlike(US_DATE_PATTERN), us.try_cast("date")))


def parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with T and Z) as a zone-less UTC timestamp; NULL otherwise."""
    plain = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(text.rlike(TIMESTAMP_PATTERN), plain.try_cast("timestamp_ntz"))
