"""Data profiling and enrichment of parsed report rows."""

from pyspark.sql import DataFrame, functions as F

from quayside.schema import FIELD_WIDTHS, STATIC_FIELDS
from quayside.operators.sizing import broadcast_if_small


def field_profile(parsed: DataFrame, fields=STATIC_FIELDS, widths=None) -> DataFrame:
    """One row per field: rows, NULLs, distinct values, max bytes, over width.

    The wide rows are unpivoted to (field, value) once; the distinct count
    is a two-level aggregate on (field, value), so every step pre-aggregates
    map-side.
    """
    widths = widths or FIELD_WIDTHS
    long = parsed.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(i + 1).alias("position"),
                 F.col(f).alias("v")) for i, f in enumerate(fields)])).alias("c")
    ).select("c.field", "c.position", "c.v")
    width = F.element_at(F.create_map(*[x for f in fields for x in (F.lit(f), F.lit(widths[f]))]),
                         F.col("field"))
    per_value = long.groupBy("field", "position", "v").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("field", "position").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("_n")).otherwise(0)).alias("n_null"),
        F.count("v").alias("n_distinct"),
        F.max(F.octet_length("v")).cast("int").alias("max_bytes"),
        F.sum(F.when(F.octet_length("v") > width, F.col("_n")).otherwise(0)).alias("n_over_width"))


def fill_type_labels(parsed: DataFrame, types: DataFrame) -> DataFrame:
    """Keep a report's own labels when present, else take the code table's.

    The code table is joined on the exact trimmed type code; it is broadcast
    only after its row count is checked.
    """
    codes = types.select(F.col("type_code").alias("_code"), "label_local", "label_en")
    codes = broadcast_if_small(codes, max_rows=100_000)
    joined = parsed.join(codes, F.trim(F.col("shipType")) == F.col("_code"), "left")

    def own_or_table(own, table):
        return F.when(F.col(own).isNotNull() & (F.trim(F.col(own)) != ""), F.col(own)).otherwise(F.col(table))

    return joined.select("file_name", "line_no", "shipType",
                         own_or_table("shipTypeLabel", "label_local").alias("label_local"),
                         own_or_table("shipTypeEnLabel", "label_en").alias("label_en"))


def length_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of positive decimal ship lengths per type.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), so a huge type group costs fixed memory.
    """
    text = F.trim(F.col("shipLength"))
    length = F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.cast("double"))
    valid = parsed.select("shipType", length.alias("len")).where(F.col("len") > 0)
    q = F.percentile_approx("len", [0.5, 0.9], accuracy)
    return (valid.groupBy("shipType").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("shipType", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
