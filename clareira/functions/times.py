"""``TIMESTAMP_NTZ`` arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    make_dt_interval,
    pmod,
    trunc,
)

from clareira.functions.cells import ColumnOrName, to_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_MICROSECOND = "INTERVAL '0.000001' SECOND"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval_seconds(seconds: int) -> Column:
    """Return a day-time interval of the given number of seconds."""
    return make_dt_interval(secs=lit(seconds))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function("div", to_column(end) - to_column(start), expr(_MICROSECOND))


def floor_time(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window of ``window_seconds``."""
    offset_micros = pmod(
        micros_between(expr(_EPOCH), timestamp), lit(window_seconds * MICROS_PER_SECOND)
    )
    return to_column(timestamp) - expr(_MICROSECOND) * offset_micros


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    return trunc(truncate_to_day(timestamp), "month")
