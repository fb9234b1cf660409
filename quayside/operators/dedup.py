"""Deduplication and line-frequency operators.

Every operator here is a hash aggregate with a map-side partial step, so a
line or key that repeats millions of times is collapsed in each task before
the shuffle and never lands whole in one task.
"""

import unicodedata
import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T


def distinct_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per distinct line, compared exactly."""
    return lines.select(column).distinct()


def keep_last_by_key(df: DataFrame, keys, seq: str) -> DataFrame:
    """For each key keep the whole row with the highest ``seq``.

    The winner is taken whole, NULLs included. ``max_by`` over a struct is a
    declarative aggregate, so hot keys are reduced map-side before shuffling.
    Rows equal in keys and ``seq`` must be copies of each other.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(seq)).alias("_w")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_w." + c).alias(c) for c in rest])


def line_frequency(lines: DataFrame, column: str = "value",
                   file_col: str = "file_name") -> DataFrame:
    """Per distinct line: how many rows hold it and in how many files."""
    per_file = (lines.groupBy(column, file_col).agg(F.count(F.lit(1)).alias("_n")))
    return per_file.groupBy(column).agg(F.sum("_n").alias("n"),
                                        F.count(F.lit(1)).alias("n_files"))


def lines_per_file(lines: DataFrame, column: str = "value",
                   file_col: str = "file_name") -> DataFrame:
    """Per file: rows and distinct lines."""
    per_line = lines.groupBy(file_col, column).agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy(file_col).agg(F.sum("_n").alias("n_lines"),
                                          F.count(F.lit(1)).alias("n_distinct"))


def approx_lines_per_file(lines: DataFrame, column: str = "value",
                          file_col: str = "file_name", lg_k: int = 14) -> DataFrame:
    """Per file: exact row count and a HyperLogLog distinct-line estimate.

    Memory per file is bounded by 2^lg_k registers no matter how many lines
    it holds; small files stay exact in the sketch's list mode.
    """
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(F.col(column)), lg_k))
        .cast("double").alias("approx_distinct"))


def sketch_input(c):
    """A 64-bit hash of the value for distinct-count sketches, which would
    otherwise skip the empty string; NULL stays NULL (not counted)."""
    return F.when(c.isNotNull(), F.xxhash64(c))


def first_occurrence(lines: DataFrame, column: str = "value",
                     order=("file_name", "line_no")) -> DataFrame:
    """Per distinct line, the smallest position holding it."""
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_p")
    return (lines.groupBy(column).agg(first)
            .select(column, *[F.col("_p." + c).alias(c) for c in order]))


_WS_RUN = re.compile(r"\s+")


def normalize_text(s):
    """NFKC, lower case, whitespace runs as one space, trimmed."""
    if s is None:
        return None
    s = unicodedata.normalize("NFKC", s).lower()
    return _WS_RUN.sub(" ", s).strip(" ")


@F.pandas_udf(T.StringType())
def normalized_line(values: pd.Series) -> pd.Series:
    # Unicode compatibility normalisation has no JVM built-in; this runs once
    # per distinct line (after the exact-line aggregate), Arrow-batched.
    return values.map(normalize_text)


def group_normalized_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Group lines equal up to case, width, Unicode form and spacing.

    Lines are first reduced to distinct exact lines with counts, so the
    Python normalisation touches each distinct line once.
    """
    exact = lines.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    normed = exact.withColumn("norm", normalized_line(F.col(column)))
    return normed.groupBy("norm").agg(
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min(column).alias("example"))
