"""Jobs over the raw vessel static report lines (``static_lines``).

Each function takes the session and the folder holding the landed tables and
returns a DataFrame; nothing is collected to the driver.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions import text as textfn
from quayside.operators import dedup, files, profile, typed, vessels, voyages
from quayside.operators.validate import over_width_fields, reject_reason
from quayside.schema import FIELD_WIDTHS as _W
from quayside.schema import STATIC_FIELDS
from quayside.sinks.mysql_script import write_mysql_scripts
from quayside.sources import delimited
from quayside.sources.delimited import parsed_lines_sql as _parsed_sql
from quayside.sources.tables import read_table
from quayside.workspace import new_folder, store


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "static_lines")


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return vessels.keyed_reports(_lines(spark, folder))


def _parsed(spark: SparkSession, folder: str, keep=("file_name", "line_no")) -> DataFrame:
    """Every line parsed, with the marker removed from mmsi."""
    parsed = delimited.parse_static_lines(_lines(spark, folder), keep=keep)
    return parsed.withColumn("mmsi", textfn.strip_first_marker(F.col("mmsi")))


def scan_static_records(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines as the 27 fields, empty fields NULL."""
    return delimited.scan_static_records(_lines(spark, folder))


def scan_static_records_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines as the 27 fields, empty fields kept as ''."""
    return delimited.scan_static_records(_lines(spark, folder), keep_empty=True)


def malformed_static_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines the scans leave out, reported rather than dropped silently."""
    return delimited.malformed_lines(_lines(spark, folder))


def strip_first_marker(spark: SparkSession, folder: str) -> DataFrame:
    """The raw and cleaned mmsi of every line, malformed lines included."""
    line = textfn.clean_line(F.col("value"))
    raw = F.nullif(F.split(line, "~", 2).getItem(0), F.lit(""))
    return (_lines(spark, folder).select("file_name", "line_no", raw.alias("raw_mmsi"))
            .withColumn("mmsi", textfn.strip_first_marker(F.col("raw_mmsi"))))


def _width_job(spark: SparkSession, folder: str, measure: str) -> DataFrame:
    """Write accepted rows to the target table and over-width rows, with the
    offending fields, to the rejects table; return the check of every row."""
    parsed = _parsed(spark, folder).where(~F.col("malformed"))
    checked = parsed.withColumn("too_wide", over_width_fields(measure=measure))
    work = new_folder(spark, "widths_" + measure)
    columns = ["file_name", "line_no", *STATIC_FIELDS]
    checked.where(F.size("too_wide") == 0).select(*columns).write.parquet(work + "/target")
    checked.where(F.size("too_wide") > 0).select(*columns, "too_wide").write.parquet(work + "/rejects")
    accepted = spark.read.parquet(work + "/target").select(
        "file_name", "line_no", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("too_wide"))
    return accepted.unionByName(spark.read.parquet(work + "/rejects").select(
        "file_name", "line_no", F.lit(False).alias("accepted"), "too_wide"))


def enforce_widths_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Width check of every well-formed line, widths counted in UTF-8 bytes."""
    return _width_job(spark, folder, "bytes")


def enforce_widths_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Width check of every well-formed line, widths counted in characters."""
    return _width_job(spark, folder, "chars")


def quarantine_static_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line a load cannot accept, with the first reason it fails,
    written to its own rejects table and read back."""
    parsed = _parsed(spark, folder)
    reason = reject_reason(F.col("malformed"), F.col("mmsi"))
    rejects = (parsed.select("file_name", "line_no", F.col("_raw").alias("value"),
                             reason.alias("reason"))
               .where(F.col("reason").isNotNull()))
    path = new_folder(spark, "quarantine") + "/rejects"
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def write_mysql_load_script(spark: SparkSession, folder: str) -> DataFrame:
    """SQL scripts that load every acceptable line into MySQL, and the text of each row there.

    Widths count in characters, as that database counts them. The other lines go
    to a rejects table with their reason.
    """
    parsed = _parsed(spark, folder).withColumn(
        "reason", reject_reason(F.col("malformed"), F.col("mmsi"), measure="chars"))
    work = new_folder(spark, "mysql_script")
    parsed.where("reason is not null").select(
        "file_name", "line_no", F.col("_raw").alias("value"), "reason").write.parquet(work + "/rejects")
    accepted = parsed.where("reason is null").select("file_name", "line_no", *STATIC_FIELDS)
    return write_mysql_scripts(accepted, "ship_static", work)


def load_reconciliation_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines read, loaded and rejected."""
    parsed = _parsed(spark, folder)
    rejected = reject_reason(F.col("malformed"), F.col("mmsi")).isNotNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~rejected).alias("n_loaded"),
        F.count_if(rejected).alias("n_rejected"))


def classify_line_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and line shape, the number of lines."""
    lines = _lines(spark, folder)
    return (lines.groupBy("file_name", delimited.line_shape(F.col("value")).alias("shape"))
            .agg(F.count(F.lit(1)).alias("n")))


def static_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct cleaned line: occurrences and files holding it."""
    lines = _lines(spark, folder).select(
        "file_name", textfn.clean_line(F.col("value")).alias("value"))
    return dedup.line_frequency(lines)


def static_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values, longest value and over-width counts per field."""
    parsed = _parsed(spark, folder).where(~F.col("malformed"))
    return profile.field_profile(parsed)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose content repeats a file that landed earlier."""
    return files.redelivered_files(_lines(spark, folder))


def fill_ship_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Ship type labels of well-formed lines, gaps filled from the code table."""
    parsed = delimited.scan_static_records(_lines(spark, folder))
    types = read_table(spark, folder, "ship_types")
    return profile.fill_type_labels(parsed, types)


def approx_ship_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of ship length per type code."""
    parsed = delimited.scan_static_records(_lines(spark, folder))
    return profile.length_quantiles(parsed)


def latest_static_per_vessel(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's latest report by receive time, arrival breaking ties."""
    return vessels.latest_per_vessel(_reports(spark, folder))


def vessel_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of name, call sign, IMO or destination per vessel."""
    return vessels.attribute_changes(_reports(spark, folder))


def vessel_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each vessel's name, call sign and IMO."""
    return vessels.identity_history(_reports(spark, folder))


def daily_vessel_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, every vessel's latest report received by the end of the day."""
    return vessels.daily_snapshot(spark, _reports(spark, folder))


def resolve_vessel_identity(spark: SparkSession, folder: str) -> DataFrame:
    """One identity per group of vessel keys that share an IMO number."""
    return vessels.resolve_identity(spark, _reports(spark, folder))


def build_vessel_register(spark: SparkSession, folder: str) -> DataFrame:
    """One row per physical vessel, from stored and newly landed reports together."""
    columns = ["mmsi", "receive_time", *vessels.OTHER_FIELDS]
    stored = vessels.keyed_rows(read_table(spark, folder, "ship_static"))
    return vessels.vessel_register(spark, stored.select(*columns).unionByName(_reports(spark, folder).select(*columns)))


def build_voyage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's voyages: from where, to where, when and how deep in the water."""
    return voyages.voyages(spark, _reports(spark, folder))


def approx_distinct_vessels_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vessels per UTC day."""
    return vessels.approx_vessels_per_day(_reports(spark, folder))


def reports_per_day_station(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines and distinct vessels per local day and base station."""
    return vessels.reports_per_day_station(_reports(spark, folder))


def top_reporting_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most active vessels, ties at the cut kept."""
    return vessels.top_reporting(_reports(spark, folder))


def late_reports_per_file(spark: SparkSession, folder: str, late_hours: int = 6) -> DataFrame:
    """Per landed file: timed reports, how many landed more than
    ``late_hours`` after they were received, and the largest delay in hours;
    sizes the watermark delay of the streaming jobs."""
    reports = _reports(spark, folder).where(F.col("receive_time").isNotNull())
    delay = (F.unix_seconds(F.col("file_time")) - F.unix_seconds(F.col("receive_time"))) / 3600.0
    return reports.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum((delay > late_hours).cast("long")).alias("n_late"),
        F.max(delay).alias("max_delay_hours"))


def predict_missing_ship_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted English ship type label for reports without one.

    The model's accuracy on vessels held out from training, and that of always
    taking the most common label, are stored beside the predictions.
    """
    from quayside.operators.predict import predict_missing
    predicted, quality = predict_missing(delimited.scan_static_records(_lines(spark, folder)))
    path = new_folder(spark, "ship_type_labels")
    quality.write.parquet(path + "/quality")
    return store(predicted, path + "/predicted")


def ship_type_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the ship type model against its baseline."""
    from quayside.operators.predict import predict_missing
    return predict_missing(delimited.scan_static_records(_lines(spark, folder)))[1]


def recover_split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines with separators in their destination, repaired."""
    return typed.recovered_lines(_lines(spark, folder))


def expected_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels heading for each destination by day of arrival."""
    return vessels.expected_arrivals(_reports(spark, folder))


def build_typed_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reports, stored by receive day."""
    path = new_folder(spark, "typed_reports")
    rows = typed.typed_reports(_lines(spark, folder))
    # Days are gathered into few files each, and a day too large for one task is split.
    rows.hint("rebalance", "receive_day").write.partitionBy("receive_day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# Reference SQL (DuckDB dialect over the landed tables) stating what the
# jobs above return; tests compare the Spark results with it.
_F = [f'"{f}"' for f in STATIC_FIELDS]
_OTHER = [f'"{f}"' for f in STATIC_FIELDS if f != "mmsi"]


def _fields_with_clean_mmsi() -> str:
    return ", ".join(["mmsi_clean AS mmsi"] + _OTHER)


def _too_wide_sql(length_fn: str) -> str:
    items = ", ".join(
        f"CASE WHEN {length_fn}({'mmsi_clean' if f == 'mmsi' else chr(34) + f + chr(34)}) > {_W[f]} "
        f"THEN '{f}' END" for f in STATIC_FIELDS)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SCAN_STATIC_RECORDS_SQL = f"""WITH {_parsed_sql()}
SELECT file_name, line_no, {", ".join(_F)} FROM parsed WHERE NOT malformed"""
SCAN_STATIC_RECORDS_KEEP_EMPTY_SQL = f"""WITH {_parsed_sql(keep_empty=True)}
SELECT file_name, line_no, {", ".join(_F)} FROM parsed WHERE NOT malformed"""
STRIP_FIRST_MARKER_SQL = f"""WITH {_parsed_sql()}
SELECT file_name, line_no, mmsi AS raw_mmsi, mmsi_clean AS mmsi FROM parsed"""
ENFORCE_WIDTHS_BYTES_SQL = f"""WITH {_parsed_sql()}, w AS (
  SELECT file_name, line_no, {_too_wide_sql("strlen")} AS too_wide FROM parsed WHERE NOT malformed)
SELECT file_name, line_no, len(too_wide) = 0 AS accepted, too_wide FROM w"""
ENFORCE_WIDTHS_CHARS_SQL = f"""WITH {_parsed_sql()}, w AS (
  SELECT file_name, line_no, {_too_wide_sql("length")} AS too_wide FROM parsed WHERE NOT malformed)
SELECT file_name, line_no, len(too_wide) = 0 AS accepted, too_wide FROM w"""
QUARANTINE_STATIC_LINES_SQL = f"""WITH {_parsed_sql()}, r AS (
  SELECT file_name, line_no, raw AS value,
         CASE WHEN malformed THEN 'too_many_fields'
              WHEN mmsi_clean IS NULL THEN 'missing_mmsi'
              WHEN len({_too_wide_sql("strlen")}) > 0 THEN 'too_wide' END AS reason
  FROM parsed)
SELECT * FROM r WHERE reason IS NOT NULL"""
LOAD_RECONCILIATION_BY_FILE_SQL = f"""WITH {_parsed_sql()}, r AS (
  SELECT file_name, (malformed OR mmsi_clean IS NULL OR len({_too_wide_sql("strlen")}) > 0) AS rejected
  FROM parsed)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE NOT rejected) AS n_loaded,
       count(*) FILTER (WHERE rejected) AS n_rejected FROM r GROUP BY file_name"""
CLASSIFY_LINE_SHAPES_SQL = f"""WITH {_parsed_sql()}, s AS (
  SELECT file_name, CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
                         WHEN n_pieces < 27 THEN 'short' WHEN n_pieces = 27 THEN 'ok'
                         WHEN n_pieces = 28 THEN 'extra_28'
                         WHEN n_pieces = 29 AND NOT malformed THEN 'extra_29'
                         ELSE 'malformed' END AS shape FROM parsed)
SELECT file_name, shape, count(*) AS n FROM s GROUP BY file_name, shape"""
STATIC_LINE_FREQUENCY_SQL = f"""WITH {_parsed_sql()}
SELECT line AS value, count(*) AS n, count(DISTINCT file_name) AS n_files FROM parsed GROUP BY line"""
DISTINCT_STATIC_LINES_SQL = f"""WITH {_parsed_sql()}
SELECT DISTINCT line AS value FROM parsed"""
STATIC_FIELD_PROFILE_SQL = f"""WITH {_parsed_sql()}, ok AS (
  SELECT {_fields_with_clean_mmsi()} FROM parsed WHERE NOT malformed),
long AS (
{" UNION ALL ".join(f"SELECT '{f}' AS field, {i + 1} AS position, {chr(34) + f + chr(34)} AS v, {_W[f]} AS w FROM ok" for i, f in enumerate(STATIC_FIELDS))})
SELECT field, position, count(*) AS n_rows, count(*) - count(v) AS n_null,
       count(DISTINCT v) AS n_distinct, CAST(max(strlen(v)) AS INTEGER) AS max_bytes,
       count(*) FILTER (WHERE strlen(v) > w) AS n_over_width
FROM long GROUP BY field, position"""
FILL_SHIP_TYPE_LABELS_SQL = f"""WITH {_parsed_sql()}
SELECT p.file_name, p.line_no, p."shipType",
       CASE WHEN trim(p."shipTypeLabel") <> '' THEN p."shipTypeLabel" ELSE t.label_local END AS label_local,
       CASE WHEN trim(p."shipTypeEnLabel") <> '' THEN p."shipTypeEnLabel" ELSE t.label_en END AS label_en
FROM parsed p LEFT JOIN ship_types t ON trim(p."shipType", ' ') = t.type_code
WHERE NOT p.malformed"""
_REPORTS = f"""{_parsed_sql()}, reports AS (
  SELECT file_name, line_no, file_time, trim(mmsi_clean, ' ') AS mmsi,
         try_strptime("receiveTime", '%Y-%m-%d %H:%M:%S') AS receive_time, {", ".join(_OTHER)}
  FROM parsed WHERE NOT malformed AND trim(mmsi_clean, ' ') <> '')"""
LATEST_STATIC_PER_VESSEL_SQL = f"""WITH {_REPORTS}
SELECT mmsi, receive_time, {", ".join(_OTHER)} FROM reports
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY receive_time DESC NULLS LAST,
                           file_time DESC, file_name DESC, line_no DESC) = 1"""
REPORTS_PER_DAY_STATION_SQL = f"""WITH {_REPORTS}
SELECT CAST(receive_time + INTERVAL 8 HOUR AS DATE) AS local_day, "baseStationId",
       count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels
FROM reports WHERE receive_time IS NOT NULL GROUP BY ALL"""
TOP_REPORTING_VESSELS_SQL = f"""WITH {_REPORTS}, c AS (SELECT mmsi, count(*) AS n FROM reports GROUP BY mmsi),
r AS (SELECT mmsi, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 20"""
_ATTR = """upper(trim(regexp_replace(trim({c}, ' '), '@+$', ''), ' '))"""


def _norm(c: str) -> str:
    return f"nullif({_ATTR.format(c=chr(34) + c + chr(34))}, '')"


_ORDER = "receive_time, file_time, file_name, line_no"
VESSEL_ATTRIBUTE_CHANGES_SQL = f"""WITH {_REPORTS}, timed AS (
  SELECT mmsi, receive_time, file_time, file_name, line_no,
         {", ".join(f"{_norm(a)} AS {a}" for a in ["shipName", "callSign", "imo", "destination"])}
  FROM reports WHERE receive_time IS NOT NULL),
long AS (
{" UNION ALL ".join(f"SELECT mmsi, '{a}' AS attribute, receive_time, file_time, file_name, line_no, {a} AS v FROM timed" for a in ["shipName", "callSign", "imo", "destination"])}),
present AS (SELECT *, lag(v) OVER (PARTITION BY mmsi, attribute ORDER BY {_ORDER}) AS prev
            FROM long WHERE v IS NOT NULL)
SELECT mmsi, attribute, receive_time, prev AS old_value, v AS new_value
FROM present WHERE prev IS NOT NULL AND prev <> v"""
VESSEL_HISTORY_INTERVALS_SQL = f"""WITH {_REPORTS}, timed AS (
  SELECT mmsi, receive_time, file_time, file_name, line_no,
         {", ".join(f"{_norm(a)} AS {a}" for a in ["shipName", "callSign", "imo"])}
  FROM reports WHERE receive_time IS NOT NULL),
filled AS (
  SELECT mmsi, receive_time, file_time, file_name, line_no,
         {", ".join(f"last_value({a} IGNORE NULLS) OVER (PARTITION BY mmsi ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {a}" for a in ["shipName", "callSign", "imo"])}
  FROM timed),
marked AS (
  SELECT *, lag(struct_pack(shipName, callSign, imo)) OVER (PARTITION BY mmsi ORDER BY {_ORDER}) AS prev,
         row_number() OVER (PARTITION BY mmsi ORDER BY {_ORDER}) AS rn
  FROM filled),
bounds AS (SELECT * FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(shipName, callSign, imo))
SELECT mmsi, CAST(row_number() OVER (PARTITION BY mmsi ORDER BY {_ORDER}) AS INTEGER) AS version,
       shipName AS "shipName", callSign AS "callSign", imo, receive_time AS valid_from,
       lead(receive_time) OVER (PARTITION BY mmsi ORDER BY {_ORDER}) AS valid_to
FROM bounds"""
DAILY_VESSEL_SNAPSHOT_SQL = f"""WITH {_REPORTS}, timed AS (SELECT * FROM reports WHERE receive_time IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(
  (SELECT CAST(min(receive_time) AS DATE) FROM timed), (SELECT CAST(max(receive_time) AS DATE) FROM timed),
  INTERVAL 1 DAY) g(d))
SELECT day, mmsi, receive_time, "shipName", "callSign", destination, draft
FROM days JOIN timed ON CAST(timed.receive_time AS DATE) <= days.day
QUALIFY row_number() OVER (PARTITION BY day, mmsi ORDER BY receive_time DESC, file_time DESC,
                           file_name DESC, line_no DESC) = 1"""
REDELIVERED_FILES_SQL = """WITH pairs AS (SELECT DISTINCT file_name, line_no, value FROM static_lines),
content AS (SELECT file_name, string_agg(CAST(line_no AS VARCHAR) || chr(1) || value, chr(2)
                   ORDER BY line_no, value) AS c FROM pairs GROUP BY file_name),
landed AS (SELECT file_name, max(file_time) AS t FROM static_lines GROUP BY file_name),
f AS (SELECT content.file_name, c, t FROM content JOIN landed USING (file_name)),
o AS (SELECT file_name, c, first_value(file_name) OVER (PARTITION BY c ORDER BY t, file_name) AS original FROM f)
SELECT file_name, original FROM o WHERE file_name <> original"""
RESOLVE_VESSEL_IDENTITY_SQL = f"""WITH RECURSIVE {_REPORTS},
keys AS (SELECT DISTINCT mmsi FROM reports),
edges AS (SELECT DISTINCT mmsi, trim(imo, ' ') AS imo FROM reports WHERE regexp_matches(trim(imo, ' '), '^[0-9]{{7}}$')),
links AS (SELECT a.mmsi AS a, b.mmsi AS b FROM edges a JOIN edges b USING (imo)),
reach(a, b) AS (SELECT mmsi, mmsi FROM keys UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
grp AS (SELECT a AS mmsi, min(b) AS identity FROM reach GROUP BY a)
SELECT mmsi, identity, count(*) OVER (PARTITION BY identity) AS n_keys FROM grp"""
LATE_REPORTS_PER_FILE_SQL = f"""WITH {_REPORTS}, d AS (
  SELECT file_name, (epoch(file_time) - epoch(receive_time)) / 3600.0 AS delay
  FROM reports WHERE receive_time IS NOT NULL)
SELECT file_name, count(*) AS n_reports, count(*) FILTER (WHERE delay > 6) AS n_late,
       max(delay) AS max_delay_hours FROM d GROUP BY file_name"""
