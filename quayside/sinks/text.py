"""Line-oriented text sinks."""

from pyspark.sql import DataFrame, functions as F

PRINT_LABEL = ">>>>>"


def prefixed_lines(df: DataFrame, label: str = PRINT_LABEL, column: str = "value") -> DataFrame:
    """Each row as ``label + '> ' + value``, the layout of a labelled print sink."""
    return df.select(F.concat(F.lit(label + "> "), F.col(column)).alias("value"))


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row into a folder of part files."""
    df.select(column).write.mode("overwrite").option("lineSep", "\n").text(path)
