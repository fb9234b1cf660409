"""Positional parsing of headerless, unquoted, '~'-separated report lines.

Lines arrive as a string column (from landed-line tables, ``spark.read.text``
or a file stream). Parsing is one ``split`` plus positional ``get`` calls, so
it stays in whole-stage code generation and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame, functions as F

from quayside.functions.text import clean_line, strip_first_marker
from quayside.schema import FIELD_SEPARATOR, MAX_PIECES, STATIC_FIELDS


def pieces(line: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """All pieces of a line split on every separator (no quoting, no trim)."""
    return F.split(line, _regex_quote(sep), -1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


def is_malformed(parts: Column) -> Column:
    """More than 28 pieces, unless exactly 29 with an empty 29th."""
    n = F.size(parts)
    return (n > MAX_PIECES) | ((n == MAX_PIECES) & (F.get(parts, MAX_PIECES - 1) != ""))


def field_columns(parts: Column, keep_empty: bool = False,
                  fields=STATIC_FIELDS) -> list:
    """Pieces 1..27 as named columns; missing pieces are NULL.

    Empty pieces become NULL unless ``keep_empty``.
    """
    cols = []
    for i, name in enumerate(fields):
        v = F.get(parts, i)
        if not keep_empty:
            v = F.nullif(v, F.lit(""))
        cols.append(v.alias(name))
    return cols


def parse_static_lines(lines: DataFrame, value_col: str = "value",
                       keep_empty: bool = False, keep=("file_name", "line_no"),
                       sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Parse every line into the 27 string fields plus a ``malformed`` flag.

    ``keep`` names input columns carried through. Malformed rows keep their
    fields too, so callers can split accepted rows from rejects in one pass.
    """
    # The split is produced by a one-element explode: filters on parsed
    # fields cannot be pushed below a generator, so the split is computed
    # once per line instead of being inlined into every later predicate.
    staged = lines.select(*keep, F.col(value_col).alias("_raw"),
                          F.explode(F.array(pieces(clean_line(F.col(value_col)), sep)))
                          .alias("_parts"))
    return staged.select(*keep, "_raw", is_malformed(F.col("_parts")).alias("malformed"),
                         *field_columns(F.col("_parts"), keep_empty))


def scan_static_records(lines: DataFrame, keep_empty: bool = False,
                        keep=("file_name", "line_no")) -> DataFrame:
    """Well-formed lines as rows of the 27 fields (malformed ones left out)."""
    parsed = parse_static_lines(lines, keep_empty=keep_empty, keep=keep)
    return parsed.where(~F.col("malformed")).select(*keep, *STATIC_FIELDS)


def malformed_lines(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """The lines that ``scan_static_records`` leaves out, as read."""
    parsed = parse_static_lines(lines, keep=keep)
    return parsed.where(F.col("malformed")).select(*keep, F.col("_raw").alias("value"))


def with_marker_removed(df: DataFrame, column: str = "mmsi") -> DataFrame:
    return df.withColumn(column, strip_first_marker(F.col(column)))


def line_shape(value: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """Classify a raw line: blank, short, ok, extra_28, extra_29, malformed."""
    line = clean_line(value)
    parts = pieces(line, sep)
    n = F.size(parts)
    width = len(STATIC_FIELDS)
    return (F.when(line.rlike(r"\A\s*\z"), "blank")
             .when(n < width, "short")
             .when(n == width, "ok")
             .when(n == width + 1, "extra_28")
             .when((n == MAX_PIECES) & (F.get(parts, MAX_PIECES - 1) == ""), "extra_29")
             .otherwise("malformed"))


# Reference SQL (DuckDB dialect) for the positional parse, used by tests to
# check the Spark jobs over the same tables. ``parsed`` has file_name,
# line_no, file_time, raw, line, malformed, the 27 fields (empty as NULL)
# and ``mmsi_clean`` (first marker removed).
def _field_sql(i: int, name: str, keep_empty: bool = False) -> str:
    v = f"parts[{i + 1}]"
    return f"{v} AS \"{name}\"" if keep_empty else f"nullif({v}, '') AS \"{name}\""


def parsed_lines_sql(keep_empty: bool = False) -> str:
    fields = ",\n       ".join(_field_sql(i, f, keep_empty) for i, f in enumerate(STATIC_FIELDS))
    return f"""
cleaned AS (
  SELECT file_name, line_no, file_time, value AS raw,
         regexp_replace(regexp_replace(value, '\\r$', ''), '^\\x{{FEFF}}', '') AS line
  FROM static_lines),
split_lines AS (SELECT *, string_split(line, '~') AS parts FROM cleaned),
parsed AS (
  SELECT file_name, line_no, file_time, raw, line, len(parts) AS n_pieces,
         (len(parts) > 29 OR (len(parts) = 29 AND parts[29] <> '')) AS malformed,
       {fields},
         regexp_replace({'parts[1]' if keep_empty else "nullif(parts[1], '')"}, 'y ', '') AS mmsi_clean
  FROM split_lines)"""
