"""Column functions for cleaning raw lines and report fields."""

from pyspark.sql import Column, functions as F

from quayside.schema import MARKER

_BOM = "﻿"


def strip_line_end(c: Column) -> Column:
    """Drop one trailing CR: what is left of a Windows line end."""
    return F.regexp_replace(c, r"\r\z", "")


def clean_line(c: Column) -> Column:
    """Drop one trailing CR and one leading byte-order mark."""
    return F.regexp_replace(strip_line_end(c), r"\A" + _BOM, "")


def strip_first_marker(c: Column, marker: str = MARKER) -> Column:
    """Remove the first occurrence of ``marker`` anywhere in the value.

    Case-sensitive; later occurrences stay, NULL stays NULL. Plain string
    functions keep this inside whole-stage code generation.
    """
    pos = F.instr(c, marker)
    return F.when(pos == 0, c).otherwise(
        F.concat(F.substr(c, F.lit(1), pos - 1),
                 F.substr(c, pos + len(marker))))


def trim_spaces(c: Column) -> Column:
    """Trim the space character only (tabs and other whitespace stay)."""
    return F.trim(c)


def trim_whitespace(c: Column) -> Column:
    """Trim space, tab, CR, LF, vertical tab and form feed at both ends."""
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def present(c: Column) -> Column:
    """True when the value is not NULL and not empty after trimming spaces."""
    return c.isNotNull() & (F.trim(c) != "")


def utf8_bytes(c: Column) -> Column:
    return F.octet_length(c)
