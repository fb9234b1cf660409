"""Jobs over the indicator metadata text lines (``text_lines``).

A line is the landed value without one trailing CR; lines compare exactly.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.operators import dedup, indicators
from quayside.sinks.text import prefixed_lines, write_lines
from quayside.sources.tables import read_table
from quayside.sources.text import scan_text_lines as _scan
from quayside.workspace import new_folder, store


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(read_table(spark, folder, "text_lines"))


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row as file_name, line_no and the line."""
    return _lines(spark, folder)


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct line over all files."""
    return dedup.distinct_lines(_lines(spark, folder))


def distinct_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows and distinct lines."""
    return dedup.lines_per_file(_lines(spark, folder))


def text_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct line: rows holding it and files holding it."""
    return dedup.line_frequency(_lines(spark, folder))


def first_occurrence_of_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct line: its first (file_name, line_no) position."""
    return dedup.first_occurrence(_lines(spark, folder))


def dedup_text_lines_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of lines equal up to case, width, Unicode form and spacing."""
    return dedup.group_normalized_lines(_lines(spark, folder))


def approx_distinct_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: exact rows and an approximate distinct-line count."""
    return dedup.approx_lines_per_file(_lines(spark, folder))


def sink_prefixed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line after the print label, repeats included, written as a
    folder of text files and read back."""
    path = new_folder(spark, "prefixed_lines") + "/lines"
    write_lines(prefixed_lines(_lines(spark, folder).select("value")), path)
    return spark.read.option("lineSep", "\n").text(path)


def build_indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per indicator code; rejected lines go to a table of their own."""
    work = new_folder(spark, "indicators")
    lines = store(indicators.indicator_lines(_lines(spark, folder)), work + "/lines")
    lines.where("not accepted").select("file_name", "line_no").write.parquet(work + "/rejects")
    return indicators.indicator_catalog(lines.where("accepted"))


# Reference SQL (DuckDB dialect over the landed tables) stating what the
# jobs above return; tests compare the Spark results with it.
_LINES = "lines AS (SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS value FROM text_lines)"

SCAN_TEXT_LINES_SQL = f"WITH {_LINES} SELECT file_name, line_no, value FROM lines"
DISTINCT_LINES_SQL = f"WITH {_LINES} SELECT DISTINCT value FROM lines"
DISTINCT_LINES_PER_FILE_SQL = f"""WITH {_LINES}
SELECT file_name, count(*) AS n_lines, count(DISTINCT value) AS n_distinct FROM lines GROUP BY file_name"""
TEXT_LINE_FREQUENCY_SQL = f"""WITH {_LINES}
SELECT value, count(*) AS n, count(DISTINCT file_name) AS n_files FROM lines GROUP BY value"""
FIRST_OCCURRENCE_OF_LINES_SQL = f"""WITH {_LINES}
SELECT value, file_name, line_no FROM lines
QUALIFY row_number() OVER (PARTITION BY value ORDER BY file_name, line_no) = 1"""
SINK_PREFIXED_LINES_SQL = f"WITH {_LINES} SELECT '>>>>>> ' || value AS value FROM lines"
DEDUP_TEXT_FILE_SQL = f"WITH {_LINES} SELECT DISTINCT '>>>>>> ' || value AS value FROM lines"
