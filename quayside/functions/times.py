"""Receive-time parsing and local wall-clock rendering."""

from pyspark.sql import Column, functions as F

from quayside.schema import LOCAL_TIME_ZONE, RECEIVE_TIME_FORMAT


def parse_utc(c: Column, fmt: str = RECEIVE_TIME_FORMAT) -> Column:
    """Read text written as UTC wall-clock time into a TIMESTAMP instant.

    The UTC offset is appended before parsing, so the result does not depend
    on the session time zone. Text in any other pattern gives NULL.
    """
    return F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(fmt + "XXX"))


def utc_text_to_local_text(c: Column, zone: str = LOCAL_TIME_ZONE,
                           fmt: str = RECEIVE_TIME_FORMAT) -> Column:
    """Rewrite UTC wall-clock text as wall-clock text in ``zone``.

    Works on zone-free timestamps, so neither the session time zone nor the
    JVM zone plays a part. Invalid or NULL text gives NULL.
    """
    valid = parse_utc(c, fmt).isNotNull()
    wall = F.to_timestamp_ntz(c, F.lit(fmt))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall)
    return F.when(valid, F.date_format(local, fmt))


def local_date(ts: Column, zone: str = LOCAL_TIME_ZONE) -> Column:
    """The calendar date of an instant in ``zone``."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall(ts)))


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as a zone-free timestamp."""
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(ts))
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + seconds


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (whole days since the epoch)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
