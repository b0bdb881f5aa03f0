"""Zone-free time arithmetic and the log's timestamp text form.

Timestamps in the logs carry no zone.  Subtracting two of them yields a
day-time interval that no session time zone or daylight-saving rule can
shift; casting it to a decimal number of seconds keeps every microsecond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text form of a log timestamp: six fraction digits and a literal Z.
LOG_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start, end) -> Column:
    """Exact elapsed seconds from ``start`` to ``end`` as decimal(18,6)."""
    return (_col(end) - _col(start)).cast("decimal(18,6)")


def elapsed_ms(start, end) -> Column:
    """Elapsed whole milliseconds from ``start`` to ``end``, rounded down."""
    return F.floor(elapsed_seconds(start, end) * 1000).cast("bigint")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return (elapsed_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             _col(ts).cast("timestamp_ntz")) * 1000000).cast("bigint")


def format_log_ts(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` text of a zone-less timestamp.

    The text is assembled from the calendar fields, so the session time
    zone plays no part.
    """
    t = _col(ts).cast("timestamp_ntz")
    micros = F.pmod(epoch_micros(t), F.lit(1000000))
    return F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"),
        F.lpad(F.month(t).cast("string"), 2, "0"), F.lit("-"),
        F.lpad(F.dayofmonth(t).cast("string"), 2, "0"), F.lit("T"),
        F.lpad(F.hour(t).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.minute(t).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.floor(F.second(t)).cast("string"), 2, "0"), F.lit("."),
        F.lpad(micros.cast("string"), 6, "0"), F.lit("Z"),
    )


#: A log timestamp: date, time, one to six fraction digits, a literal Z.
LOG_TS_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)\.(\d{1,6})Z\z"


def parse_log_ts(text) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.f{1,6}Z`` into a zone-less timestamp.

    Text that does not match (no fraction, a zone offset, an impossible
    date such as February 30) gives NULL, so callers can route it to a
    quarantine.  The fields are assembled directly, so no session time
    zone or daylight-saving gap can move the value.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, LOG_TS_PATTERN, i)

    seconds = F.concat(part(6), F.lit("."), F.rpad(part(7), 6, "0")).cast("decimal(8,6)")
    parsed = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds)
    return F.when(t.rlike(LOG_TS_PATTERN), parsed)
