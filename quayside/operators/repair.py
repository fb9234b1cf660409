"""Repairs of stored report rows: copies that a repeated load left, and gaps that
other reports of the vessel can fill."""

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from quayside.functions.keys import content_key
from quayside.functions.times import parse_utc
from quayside.operators.sequence import previous_present, time_bucket
from quayside.schema import STATIC_FIELDS, TARGET_COLUMNS
from quayside.workspace import store

REPORT = ["mmsi", "receiveTime"]


def merge_copies(rows: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """(merged, replaced): the rows with copies as one, which has the smallest id and
    every value found in them, and each id that went with the one that took its place.

    Rows with equal fields are copies. So are all rows of one vessel and receive
    time, if no two of them have different values in a field.
    """
    keyed = rows.withColumn("content", content_key(*STATIC_FIELDS))
    # Equal fields have one value each, so any aggregate keeps it.
    equal = store(keyed.groupBy("content").agg(F.min("id").alias("id"), *[F.max(f).alias(f) for f in STATIC_FIELDS],
                                               F.count(F.lit(1)).alias("n_rows")), work + "/equal")
    reports = equal.where("mmsi is not null and receiveTime is not null")
    differ = reduce(lambda a, b: a | b, [F.coalesce(F.min(f) != F.max(f), F.lit(False)) for f in STATIC_FIELDS])
    whole = store(reports.groupBy(*REPORT).agg(
        F.min("id").alias("id"), *[F.max(f).alias(f) for f in STATIC_FIELDS if f not in REPORT],
        F.sum("n_rows").alias("n_rows"), differ.alias("differ")).where("not differ"), work + "/whole")
    columns = [*TARGET_COLUMNS, "n_rows"]
    alone = equal.join(whole.select(*REPORT), REPORT, "left_anti")
    merged = whole.select(*columns).unionByName(alone.select(*columns))
    places = equal.join(whole.select(*REPORT, F.col("id").alias("whole")), REPORT, "left").select(
        "content", F.coalesce("whole", "id").alias("replaced_by"))
    replaced = keyed.select("id", "content").join(places, "content").where("id != replaced_by").select("id", "replaced_by")
    return merged, replaced


DETAILS = ["imo", "callSign", "shipName", "shipType", "shipLength", "shipBreadth", "dwt", "gt"]


def fill_details(rows: DataFrame, span: int = 600) -> DataFrame:
    """``rows`` with missing vessel details filled, and ``filled``, the names of these fields.

    A value comes from the vessel's latest row that has one and is not later, else
    from its earliest later one; of rows of one time the greatest value counts.
    Rows without vessel or readable time stay as they are. Values are carried from one
    ``span`` of seconds to the next, so no task holds a whole vessel.
    """
    def present(f):
        return F.when(F.trim(f) != "", F.col(f))

    keyed = rows.withColumn("_vessel", F.nullif(F.trim("mmsi"), F.lit(""))).withColumn("_time", parse_utc(F.col("receiveTime")))
    known = (keyed.where("_vessel is not null and _time is not null").groupBy("_vessel", "_time")
             .agg(*[F.max(present(f)).alias(f) for f in DETAILS]).withColumn("_span", time_bucket("_time", span)))
    known = previous_present(known, ["_vessel"], ["_time"], DETAILS, "_span", prefix="_before_")
    # The same backwards in time.
    known = known.withColumn("_back", -F.unix_seconds("_time")).withColumn("_span", -F.col("_span"))
    known = previous_present(known, ["_vessel"], ["_back"], DETAILS, "_span", prefix="_after_")
    found = known.select("_vessel", "_time", *[
        F.coalesce(f, "_before_" + f, "_after_" + f).alias("_found_" + f) for f in DETAILS])
    joined = keyed.join(found, ["_vessel", "_time"], "left")
    fills = {f: present(f).isNull() & F.col("_found_" + f).isNotNull() for f in DETAILS}
    none = F.array().cast("array<string>")
    names = F.concat(*[F.when(fills[f], F.array(F.lit(f))).otherwise(none) for f in rows.columns if f in DETAILS])
    return joined.select(*[F.when(fills[c], F.col("_found_" + c)).otherwise(F.col(c)).alias(c) if c in DETAILS else c
                           for c in rows.columns], names.alias("filled"))
