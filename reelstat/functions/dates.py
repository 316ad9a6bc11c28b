"""Repair of knowledge-base time strings into calendar dates.

Times look like ``+1994-07-05T00:00:00Z``. Partial dates use ``00`` for an
unknown month or day, and some values are impossible (February 30, month 13).
The repair tries the text as given, then with the day set to 01, then with the
month and the day set to 01. Years before year 1 (a leading ``-``) and texts
that still fail give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = "'+'yyyy-MM-dd'T'HH:mm:ss'Z'"


def _parse(text: Column) -> Column:
    d = F.try_to_date(text, TIME_PATTERN)
    return F.when(F.year(d) >= 1, d)


def repair_date(text: Column) -> Column:
    """The first of: the date as given, with day 01, with month and day 01; else NULL."""
    day_fixed = F.concat(F.substring(text, 1, 9), F.lit("01"), F.substring(text, 12, 1 << 20))
    month_fixed = F.concat(F.substring(text, 1, 6), F.lit("01-01"), F.substring(text, 12, 1 << 20))
    return F.coalesce(_parse(text), _parse(day_fixed), _parse(month_fixed))


def earliest_date(texts: Column) -> Column:
    """Earliest repaired date of a list; unrepairable values are ignored; NULL if none remain."""
    return F.array_min(F.transform(texts, repair_date))
