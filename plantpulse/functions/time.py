"""Event-time text to UTC instants.

Devices send ISO-8601 text with exactly three fraction digits and either ``Z``
or a ``+HH:MM``/``-HH:MM`` offset. The pattern guards the shape (Spark's
parser alone also accepts lower-case ``t``/``z``) and ``try_to_timestamp``
checks that the date and time are real, returning null instead of raising
under ANSI mode. The offset is honoured, so the result does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of event-time text: date, 'T', time with milliseconds, then Z or an offset.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Spark datetime pattern for the same text; XXX reads both Z and +HH:MM.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# The same with no fraction or one to six digits.
ANY_FRACTION_PATTERN = EVENT_TIME_PATTERN.replace(r"\.[0-9]{3}", r"(\.[0-9]{1,6})?")
ANY_FRACTION_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str, pattern: str = EVENT_TIME_PATTERN, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """The UTC instant named by ``text``, or null when it is not valid event-time text."""
    text = _col(text)
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def valid_event_time(text: Column | str) -> Column:
    """True when ``text`` parses as event time; never null."""
    return parse_event_time(text).isNotNull()


def minus_duration(ts: Column | str, duration: str) -> Column:
    """``ts`` moved back by a duration such as ``'5 minutes'``."""
    return _col(ts) - F.expr(f"INTERVAL {duration}")
