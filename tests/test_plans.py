"""Physical plan properties the jobs rely on at scale."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from quayside.operators import typed
from quayside.operators.upsert import upsert
from quayside.plans import reports, text_lines
from quayside.sinks.versioned import VersionedTable
from quayside.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_needs_no_shuffle_and_no_python(spark, data_root):
    p = plan(reports.scan_static_records(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in p and "Python" not in p and "BatchEval" not in p


def test_scan_prunes_columns(spark, data_root):
    df = reports.strip_first_marker(spark, f"{data_root}/sf0.001")
    p = plan(df)
    assert "file_time" not in p.split("ReadSchema:")[-1].split("\n")[0]


def test_latest_per_vessel_aggregates_before_shuffle(spark, data_root):
    df = reports.latest_static_per_vessel(spark, f"{data_root}/sf0.001")
    p = plan(df)
    assert "Window" not in p
    assert p.count("Aggregate") >= 2


def test_attribute_changes_never_window_over_whole_vessel(spark, data_root):
    df = reports.vessel_attribute_changes(spark, f"{data_root}/sf0.001")
    p = df._jdf.queryExecution().optimizedPlan().toString()
    for line in p.splitlines():
        if "Window" in line and "windowspecdefinition" in line:
            # Every row-level window is partitioned by vessel and time bucket.
            assert "_bucket" in line or "mmsi" not in line.split("windowspecdefinition(")[1].split(",")[0]


def test_normalized_dedup_runs_python_once_per_distinct_line(spark, data_root):
    df = text_lines.dedup_text_lines_normalized(spark, f"{data_root}/sf0.001")
    p = plan(df)
    assert "ArrowEvalPython" in p
    before_python = p.split("ArrowEvalPython")[1]
    assert "HashAggregate" in before_python or "Aggregate" in before_python


def test_merge_shuffles_only_the_load(spark, scratch, monkeypatch):
    """With the default number of shuffle partitions and nothing small enough to broadcast."""
    changed = {"spark.sql.shuffle.partitions": "200", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        table = VersionedTable(spark, scratch + "/versions", bucket_by=(200, "id"))
        table.publish(spark.range(500).withColumn("stored", F.lit(1)).repartition("id"))
        load = spark.range(490, 510).select("id", F.lit(2).alias("stored"), F.lit(1).alias("seq"))
        merged = upsert(table.read(), load, "id", seq="seq")
        # The stored side is the scan of the versioned table.
        stored = plan(merged).split("SortMergeJoin")[1].split("Exchange")[0]
        assert "Bucketed: true" in stored and sorted(merged.groupBy("stored").count().collect()) == [(1, 490), (2, 20)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def explained(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain(mode)
    return out.getvalue()


def test_typed_reports_convert_each_value_once(spark, data_root):
    rows = typed.typed_reports(read_table(spark, f"{data_root}/sf0.001", "static_lines"))
    assert explained(rows.select("receive_day", "receiveTime", "bad_fields"), "simple").count("gettimestamp(") == 1
