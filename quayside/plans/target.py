"""Jobs over the keyed target table (``ship_static``) and the re-send feed
(``static_resends``)."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.keys import random_key
from quayside.functions.times import utc_text_to_local_text
from quayside.operators.dedup import keep_last_by_key as _keep_last
from quayside.operators.repair import fill_details, merge_copies
from quayside.operators.upsert import preview_upsert, upsert
from quayside.operators.validate import drop_null_required as _drop_null
from quayside.schema import STATIC_FIELDS, TARGET_COLUMNS
from quayside.sinks.versioned import VersionedTable
from quayside.sources.tables import read_table
from quayside.workspace import new_folder


def keep_last_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-seq re-sent row of each id, taken whole."""
    resends = read_table(spark, folder, "static_resends")
    return _keep_last(resends.select("id", "seq", *STATIC_FIELDS), "id", "seq")


def project_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent rows laid out as target rows: id, then the 27 fields."""
    return read_table(spark, folder, "static_resends").select(*TARGET_COLUMNS)


def add_uuid_key(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh random 32-hex key for every stored row."""
    stored = read_table(spark, folder, "ship_static")
    return stored.select(random_key().alias("id"), F.col("id").alias("old_id"))


def drop_null_required(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with both mmsi and receiveTime present."""
    stored = read_table(spark, folder, "ship_static").select(*TARGET_COLUMNS)
    return _drop_null(stored, ["mmsi", "receiveTime"])


def to_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored row's UTC receive time as Asia/Shanghai wall-clock text."""
    stored = read_table(spark, folder, "ship_static")
    return stored.select("id", utc_text_to_local_text(F.col("receiveTime")).alias("local_time"))


def upsert_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the re-send feed into the target and publish a new version.

    The merged table is written as a complete new version and only then
    published, so readers never see a half-written target. Versions have as many
    buckets on id as a shuffle has partitions, so the merge shuffles the load alone.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = VersionedTable(spark, new_folder(spark, "ship_static_versions"), bucket_by=(buckets, "id"))
    table.publish(read_table(spark, folder, "ship_static").select(*TARGET_COLUMNS).repartition("id"))
    resends = read_table(spark, folder, "static_resends").select("id", "seq", *STATIC_FIELDS)
    table.publish(upsert(table.read(), resends, "id", seq="seq"))
    return table.read()


def preview_resend_merge(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the re-send feed would add, change and erase in the target."""
    stored = read_table(spark, folder, "ship_static").select(*TARGET_COLUMNS)
    return preview_upsert(stored, read_table(spark, folder, "static_resends"), "id", "seq")


def repair_double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the copies of a load that ran twice and publish the result as a new version.

    The ids that went are kept in a table with those that took their place, since
    re-sent rows still use them.
    """
    work = new_folder(spark, "repaired")
    merged, replaced = merge_copies(read_table(spark, folder, "ship_static").select(*TARGET_COLUMNS), work)
    replaced.write.parquet(work + "/replaced")
    table = VersionedTable(spark, work + "/versions")
    table.publish(merged)
    return table.read()


def fill_missing_vessel_data(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows with vessel details filled from other reports of the vessel."""
    return fill_details(read_table(spark, folder, "ship_static").select(*TARGET_COLUMNS))


# Reference SQL (DuckDB dialect over the landed tables) stating what the
# jobs above return; tests compare the Spark results with it.
_FIELDS = ", ".join(f'"{f}"' for f in STATIC_FIELDS)
_TARGET = '"id", ' + _FIELDS

KEEP_LAST_BY_KEY_SQL = f"""SELECT DISTINCT "id", seq, {_FIELDS} FROM static_resends
QUALIFY seq = max(seq) OVER (PARTITION BY "id")"""
PROJECT_TO_TARGET_SQL = f"SELECT {_TARGET} FROM static_resends"
DROP_NULL_REQUIRED_SQL = f"""SELECT {_TARGET} FROM ship_static
WHERE mmsi IS NOT NULL AND "receiveTime" IS NOT NULL"""
TO_LOCAL_TIME_SQL = """SELECT "id", strftime(try_strptime("receiveTime", '%Y-%m-%d %H:%M:%S')
       + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS local_time FROM ship_static"""
UPSERT_UNIQUE_KEY_SQL = f"""WITH load AS ({KEEP_LAST_BY_KEY_SQL})
SELECT {_TARGET} FROM load
UNION ALL
SELECT {_TARGET} FROM ship_static WHERE "id" NOT IN (SELECT "id" FROM load)"""
STORED_ROWS_SQL = f"SELECT {_TARGET} FROM ship_static"
_CHANGED, _LOST = (
    "list_filter([" + ", ".join(f"CASE WHEN {test.format(f=f)} THEN '{f}' END" for f in STATIC_FIELDS) + "], lambda x: x IS NOT NULL)"
    for test in ('s."{f}" IS DISTINCT FROM l."{f}"', 's."{f}" IS NOT NULL AND l."{f}" IS NULL'))
PREVIEW_RESEND_MERGE_SQL = f"""WITH load AS ({KEEP_LAST_BY_KEY_SQL}), c AS (
  SELECT l."id", s."id" IS NULL AS fresh, {_CHANGED} AS changed, {_LOST} AS lost
  FROM load l LEFT JOIN ship_static s ON s."id" = l."id")
SELECT "id", CASE WHEN fresh THEN 'insert' WHEN len(changed) = 0 THEN 'unchanged' ELSE 'update' END AS action,
       CASE WHEN fresh THEN [] ELSE changed END AS changed_fields, CASE WHEN fresh THEN [] ELSE lost END AS lost_fields
FROM c"""
