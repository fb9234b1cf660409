"""Reports with real numbers and times, and repair of lines that carry the
separator inside their destination."""

from pyspark.sql import Column, DataFrame, functions as F

from quayside.functions.text import clean_line, strip_first_marker
from quayside.functions.times import parse_utc, utc_date
from quayside.schema import STATIC_FIELDS
from quayside.sources.delimited import field_columns, is_malformed, pieces, scan_static_records

WHOLE_FIELDS = ["shipLength", "shipBreadth", "toBow", "toStern", "toPort", "toStarboard", "dwt", "gt"]


def whole_number(c: Column) -> Column:
    """1 to 18 digits as a number, anything else as NULL."""
    return F.when(c.rlike(r"\A[0-9]{1,18}\z"), c.try_cast("bigint"))


def decimal_number(c: Column) -> Column:
    """Up to 18 digits with or without a fraction as a number, anything else as NULL."""
    return F.when(c.rlike(r"\A[0-9]{1,18}(\.[0-9]+)?\z"), c.try_cast("double"))


def any_time(c: Column) -> Column:
    """A UTC time written with dashes, with slashes, in ISO form or as epoch milliseconds."""
    text = (F.when(c.rlike(r"\A\d{4}(-\d\d-|/\d\d/)\d\d \d\d:\d\d:\d\d\z"), F.translate(c, "/", "-"))
             .when(c.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), F.translate(c, "TZ", " ")))
    return (F.when(c.rlike(r"\A\d{13}\z"), F.timestamp_millis(c.try_cast("bigint")))
             .otherwise(parse_utc(text)))


CONVERSIONS = {**dict.fromkeys(WHOLE_FIELDS, whole_number), "draft": decimal_number, "receiveTime": any_time}


def typed_reports(lines: DataFrame) -> DataFrame:
    """Every well-formed line with its fields converted.

    A value that cannot be converted becomes NULL and its field is named in
    ``bad_fields``; an empty one is only NULL. No row is lost to a bad value.
    """
    rows = scan_static_records(lines).withColumn("mmsi", strip_first_marker(F.col("mmsi")))
    # Texts and their values come from one-element explodes, which compute each once, however often it is used.
    texts = [F.nullif(F.trim(F.col(f)), F.lit("")).alias(f) for f in CONVERSIONS]
    rows = rows.withColumn("_text", F.explode(F.array(F.struct(*texts))))
    values = [convert(F.col("_text").getField(f)).alias(f) for f, convert in CONVERSIONS.items()]
    rows = rows.withColumn("_value", F.explode(F.array(F.struct(*values))))
    text, value = ({f: F.col(c).getField(f) for f in CONVERSIONS} for c in ("_text", "_value"))
    fields = [value.get(f, F.col(f)).alias(f) for f in STATIC_FIELDS]
    none = F.array().cast("array<string>")
    bad = F.concat(*[F.when(text[f].isNotNull() & value[f].isNull(), F.array(F.lit(f))).otherwise(none)
                     for f in STATIC_FIELDS if f in text])
    return rows.select("file_name", "line_no", utc_date(value["receiveTime"]).alias("receive_day"),
                       *fields, bad.alias("bad_fields"))


def recovered_lines(lines: DataFrame) -> DataFrame:
    """Lines whose destination holds separators, with all fields back in place.

    Such a line has its receive time some places late. The pieces that moved it
    are joined to the destination again. Lines that are in order, that have no
    later time, or that stay malformed are left out.
    """
    destination, time = (STATIC_FIELDS.index(f) + 1 for f in ("destination", "receiveTime"))

    def is_time(c: Column) -> Column:
        return F.coalesce(c.rlike(r"\A\d{4}-") & parse_utc(c).isNotNull(), F.lit(False))

    parts, late = F.col("parts"), F.col("late")
    split = lines.select("file_name", "line_no", F.explode(F.array(pieces(clean_line(F.col("value"))))).alias("parts"))
    after = F.slice(parts, time + 1, F.greatest(F.size(parts) - time, F.lit(0)))
    shifted = (split.where((F.size(parts) > time) & ~is_time(F.get(parts, time - 1)))
               .withColumn("late", F.array_position(F.transform(after, is_time), True).cast("int")).where("late > 0"))
    joined = F.array_join(F.slice(parts, destination, late + 1), "~")
    rest = F.slice(parts, late + destination + 1, F.size(parts))
    repaired = shifted.select("file_name", "line_no", F.explode(F.array(
        F.concat(F.slice(parts, 1, destination - 1), F.array(joined), rest))).alias("parts"))
    return (repaired.where(~is_malformed(parts)).select("file_name", "line_no", *field_columns(parts))
            .withColumn("mmsi", strip_first_marker(F.col("mmsi"))))
