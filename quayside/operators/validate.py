"""Validation of parsed report rows: required columns, column widths,
quarantine reasons and per-file reconciliation."""

from pyspark.sql import Column, DataFrame, functions as F

from quayside.schema import FIELD_WIDTHS, STATIC_FIELDS


def drop_null_required(df: DataFrame, required) -> DataFrame:
    """Drop rows with NULL in any required column ('' and spaces are present)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def over_width_fields(widths=None, measure: str = "bytes",
                      fields=STATIC_FIELDS) -> Column:
    """Names of the fields longer than their width, in field order.

    ``measure`` is 'bytes' (UTF-8 octets) or 'chars' (code points). NULL
    fields pass.
    """
    widths = widths or FIELD_WIDTHS
    length = F.octet_length if measure == "bytes" else F.char_length
    empty = F.array().cast("array<string>")
    # A concat of zero- or one-element arrays keeps whole-stage codegen
    # (a lambda filter would fall back to interpreted evaluation).
    return F.concat(*[F.when(length(F.col(f)) > widths[f], F.array(F.lit(f))).otherwise(empty)
                      for f in fields])


def any_over_width(widths=None, measure: str = "bytes", fields=STATIC_FIELDS) -> Column:
    """True when some field is longer than its width (NULL fields pass)."""
    widths = widths or FIELD_WIDTHS
    length = F.octet_length if measure == "bytes" else F.char_length
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.coalesce(length(F.col(f)) > widths[f], F.lit(False))
    return cond


def width_check(df: DataFrame, measure: str = "bytes", widths=None,
                keep=("file_name", "line_no")) -> DataFrame:
    """Per row: accepted flag and the list of fields over width."""
    checked = df.select(*keep, over_width_fields(widths, measure).alias("too_wide"))
    return checked.select(*keep, (F.size("too_wide") == 0).alias("accepted"), "too_wide")


def split_by_width(df: DataFrame, measure: str = "bytes", widths=None):
    """(accepted, rejected) frames; rejected rows carry ``too_wide``."""
    tagged = df.withColumn("too_wide", over_width_fields(widths, measure))
    accepted = tagged.where(F.size("too_wide") == 0).drop("too_wide")
    rejected = tagged.where(F.size("too_wide") > 0)
    return accepted, rejected


def reject_reason(malformed: Column, mmsi: Column, widths=None, measure: str = "bytes") -> Column:
    """The first reason a parsed line cannot be loaded, else NULL."""
    too_wide = any_over_width(widths, measure)
    return (F.when(malformed, "too_many_fields")
             .when(mmsi.isNull(), "missing_mmsi")
             .when(too_wide, "too_wide"))
