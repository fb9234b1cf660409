"""A catalogue of indicators from repeated, untidy '|'-separated metadata lines."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

ATTRIBUTES = ["name_local", "name_en", "unit", "frequency"]
_SPACES = re.compile(r"\s+")


@F.pandas_udf(T.StringType())
def composed(values: pd.Series) -> pd.Series:
    """Unicode compatibility composition, with white space runs as one space."""
    return values.map(lambda v: _SPACES.sub(" ", unicodedata.normalize("NFKC", v)), na_action="ignore")


def indicator_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, code, the attributes and ``accepted``, without blank lines and comments.

    Accepted lines have a code and all attributes, which may be empty.
    """
    parts = F.transform(F.split(composed(F.col("value")), r"\|", -1), lambda part: F.trim(part))
    split = lines.select("file_name", "line_no", parts.alias("parts"))
    code = F.upper(F.get("parts", F.lit(0)))
    return (split.where((F.array_join("parts", "|") != "") & ~F.get("parts", F.lit(0)).startswith("#"))
            .select("file_name", "line_no", code.alias("code"),
                    *[F.nullif(F.get("parts", F.lit(i)), F.lit("")).alias(a) for i, a in enumerate(ATTRIBUTES, 1)],
                    ((F.size("parts") > len(ATTRIBUTES)) & (code != "")).alias("accepted")))


def indicator_catalog(accepted: DataFrame) -> DataFrame:
    """One row per code: each attribute's most frequent spelling (the smallest on
    a tie), the number of lines, and that of attributes whose values contradict
    each other in more than case."""
    # Equal lines are counted first, so a common one is a single row from here on.
    counted = accepted.groupBy("code", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    values = counted.select("code", "n", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])).alias("v"))
    spellings = values.groupBy("code", "v.attribute", "v.value").agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("rarity"), "value")))
    per_attribute = spellings.groupBy("code", "attribute").agg(
        best["value"].alias("value"), F.sum("n").alias("n"),
        (F.count_distinct(F.upper("value")) > 1).cast("int").alias("conflict"))
    return per_attribute.groupBy("code").agg(
        *[F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(a) for a in ATTRIBUTES],
        F.max("n").alias("n_lines"), F.sum("conflict").cast("int").alias("n_conflicts"))
