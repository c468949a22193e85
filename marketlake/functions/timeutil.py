"""Time helpers: the two day counts, month labels and lenient date-text parsing.

Two day counts are in use and must not be mixed up:

* calendar days (``calendar_days``): midnights crossed between two wall-clock times, so
  23:00 to 01:00 the next day is 1;
* elapsed days (``elapsed_days``): whole 24-hour periods, truncated toward zero, so the same
  span is 0 and minus 30 hours is -1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date-text layouts accepted from review rows: date and time, date only (midnight),
# and date and time joined by 'T'.
REVIEW_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar dates from ``start``'s date to ``end``'s date (int)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` on the wall clock."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (long)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def year_month(ts: Column | str) -> Column:
    """Purchase month label ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def parse_date_text(text: Column | str, formats: tuple[str, ...] = REVIEW_DATE_FORMATS) -> Column:
    """Parse wall-clock text by the first matching layout; unreadable text becomes NULL.

    Impossible dates (February 30), day-first text, words and empty text give NULL rather
    than an error, whatever the session's ANSI setting.
    """
    c = _col(text)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])
