"""Column expressions that parse web-server access-log lines.

Every expression is a native Spark expression (regular expressions, string
functions, casts), so parsing stays inside whole-stage
code generation with no Python worker involved.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# A status is three digits with white space directly on both sides.
STATUS_PATTERN = r"\s(\d{3})\s"
# A size is digits at the very end of the line after one blank.
SIZE_PATTERN = r" (\d+)\z"
# A line "has a size" when it ends in one white-space character and digits.
HAS_SIZE_PATTERN = r"\s\d+\z"
# The first double-quoted part holds "method path protocol".
REQUEST_PATTERN = r'"([^"]*)"'
# Bracketed time: dd/Mon/yyyy:HH:mm:ss, then a zone that is ignored.
TIME_PATTERN = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2})[^\]]*\]"
# What stands behind that time inside the brackets.
ZONE_PATTERN = r"\[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}([^\]]*)\]"

# English month abbreviations as they appear in the log, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def has_status(value: Column) -> Column:
    return value.rlike(STATUS_PATTERN)


def has_size(value: Column) -> Column:
    return value.rlike(HAS_SIZE_PATTERN)


def status(value: Column) -> Column:
    return F.when(has_status(value), F.regexp_extract(value, STATUS_PATTERN, 1).cast("int"))


def host(value: Column) -> Column:
    return F.substring_index(value, " ", 1)


def _request_tokens(value: Column) -> Column:
    request = F.regexp_extract(value, REQUEST_PATTERN, 1)
    return F.when(value.rlike(REQUEST_PATTERN), F.split(request, " "))


def request_parts(value: Column) -> tuple[Column, Column, Column]:
    """method, endpoint and protocol: tokens 1 to 3 of the quoted request, null when absent."""
    tokens = _request_tokens(value)
    return tuple(F.try_element_at(tokens, F.lit(i)) for i in (1, 2, 3))


def content_size(value: Column) -> Column:
    """Trailing byte count; 0 when the line does not end in a blank and digits."""
    digits = F.regexp_extract(value, SIZE_PATTERN, 1)
    return F.coalesce(F.when(digits != "", digits).try_cast("bigint"), F.lit(0).cast("bigint"))


def log_time(value: Column) -> Column:
    """Wall-clock request time (zone ignored); null when absent or not a real instant.

    The stamp has a fixed width, so one match finds it and its parts are substrings.
    """
    stamp = F.regexp_extract(value, TIME_PATTERN, 1)
    months = F.create_map(*[F.lit(x) for i, m in enumerate(MONTHS, 1) for x in (m, f"-{i:02d}-")])
    month = F.try_element_at(months, F.substring(stamp, 4, 3))
    return F.concat(F.substring(stamp, 8, 4), month, F.substring(stamp, 1, 2), F.lit(" "),
                    F.substring(stamp, 13, 8)).try_cast("timestamp_ntz")


def zone_offset(value: Column) -> Column:
    """Minutes by which the written time is ahead of UTC; null without a zone like +0200 of at most 14 hours."""
    zone = F.regexp_extract(value, ZONE_PATTERN, 1)
    hours, minutes = F.substring(zone, 3, 2).try_cast("int"), F.substring(zone, 5, 2).try_cast("int")
    total = hours * 60 + minutes
    valid = log_time(value).isNotNull() & zone.rlike(r"\A [+-][0-9]{4}\z") & (minutes < 60) & (total <= 14 * 60)
    return F.when(valid, F.when(F.substring(zone, 2, 1) == "-", -total).otherwise(total))


def utc_time(time: Column, offset: Column) -> Column:
    """A wall-clock time moved to UTC by its offset in minutes."""
    return time - F.make_dt_interval(F.lit(0), F.lit(0), offset)


@F.arrow_udf(TimestampNTZType())
def arrow_log_time(value: pa.Array) -> pa.Array:
    """The same as ``log_time``, over Arrow arrays, for jobs that parse lines in Python; ship this package to the workers first."""
    stamp = pc.extract_regex(value, TIME_PATTERN.replace("(", "(?P<stamp>", 1)).field("stamp")
    time = pc.strptime(stamp, format="%d/%b/%Y:%H:%M:%S", unit="us", error_is_null=True)
    # Days like 31 February come out as another day.
    real = pc.equal(pc.strftime(pc.cast(time, pa.timestamp("s")), format="%d/%b/%Y:%H:%M:%S"), stamp)
    return pc.if_else(real, time, None)


PARSED_COLUMNS = [
    "log_file", "line_no", "host", "method", "endpoint", "protocol", "status", "content_size", "time",
]

PARSED_SCHEMA = (
    "log_file string, line_no bigint, host string, method string, endpoint string, "
    "protocol string, status int, content_size bigint, time timestamp_ntz"
)


def parse_columns(value: Column) -> list[Column]:
    method, endpoint, protocol = request_parts(value)
    return [
        host(value).alias("host"),
        method.alias("method"),
        endpoint.alias("endpoint"),
        protocol.alias("protocol"),
        status(value).alias("status"),
        content_size(value).alias("content_size"),
        log_time(value).alias("time"),
    ]


def reject_reason(value: Column) -> Column:
    """'no_status' for lines without a status, 'no_size' for lines without a size, else null."""
    return (F.when(~has_status(value), F.lit("no_status"))
            .when(~has_size(value), F.lit("no_size")))
