"""Parsing, validation, keys and merges on small frames built here."""

import re

from pyspark.sql import functions as F

from quayside.operators.dedup import keep_last_by_key
from quayside.operators.upsert import upsert
from quayside.operators.validate import drop_null_required, width_check
from quayside.schema import STATIC_FIELDS
from quayside.sources.delimited import line_shape, parse_static_lines, scan_static_records

# A made-up report line with 27 fields.
BASE = ["y 412000001", "9000001", "BX1", '"STAR" 1', "70", "190", "32", "1", "05-03 12:00",
        "9.5", "PORT", "A", "412", "2026-03-01 00:00:00", "1", "160", "30", "16", "16", "5", "",
        "70", "57000", "33000", "70", "货船", "Cargo"]


def lines_frame(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def line(fields):
    return "~".join(fields)


def test_scan_cases(spark):
    imo_empty = list(BASE); imo_empty[1] = ""
    last_empty = list(BASE); last_empty[26] = ""
    quoted = list(BASE); quoted[3] = 'A "B" \\C'
    values = [line(imo_empty), line(last_empty), line(quoted), line(BASE[:5]),
              line(BASE + ["x"]), line(BASE + ["x", ""]), line(BASE + ["x", "y"]), "",
              line(BASE) + "\r", "﻿" + line(BASE)]
    df = lines_frame(spark, values)
    strict = {r.line_no: r for r in scan_static_records(df).collect()}
    kept = {r.line_no: r for r in scan_static_records(df, keep_empty=True).collect()}
    assert strict[1].imo is None and kept[1].imo == ""
    assert strict[2].shipTypeEnLabel is None and kept[2].shipTypeEnLabel == ""
    assert strict[3].shipName == 'A "B" \\C'
    assert strict[4].shipType == "70" and strict[4].shipLength is None
    assert strict[5].shipTypeEnLabel == "Cargo" and 6 in strict
    assert 7 not in strict and 7 not in kept
    assert all(strict[8][f] is None for f in STATIC_FIELDS)
    assert kept[8].mmsi == "" and kept[8].imo is None
    assert strict[9].shipTypeEnLabel == "Cargo" and strict[10].mmsi == "y 412000001"


def test_tilde_between_quotes_still_splits(spark):
    fields = list(BASE); fields[10] = '"A~B"'
    parsed = parse_static_lines(lines_frame(spark, [line(fields)])).first()
    assert parsed.destination == '"A' and parsed.deviceType == 'B"'


def test_line_shapes(spark):
    values = ["", "  \t", line(BASE[:3]), line(BASE), line(BASE + ["x"]), line(BASE + ["x", ""]),
              line(BASE + ["x", "y"])]
    df = lines_frame(spark, values).select("line_no", line_shape(F.col("value")).alias("s"))
    got = [r.s for r in df.orderBy("line_no").collect()]
    assert got == ["blank", "blank", "short", "ok", "extra_28", "extra_29", "malformed"]


def test_widths_bytes_and_chars(spark):
    ok16 = list(BASE); ok16[2] = "C" * 16
    long17 = list(BASE); long17[2] = "C" * 17
    wide = list(BASE); wide[11] = "货船货"
    df = parse_static_lines(lines_frame(spark, [line(ok16), line(long17), line(wide)]))
    by_bytes = {r.line_no: r for r in width_check(df, "bytes").collect()}
    by_chars = {r.line_no: r for r in width_check(df, "chars").collect()}
    assert by_bytes[1].accepted and not by_bytes[2].accepted
    assert by_bytes[2].too_wide == ["callSign"]
    assert not by_bytes[3].accepted and by_bytes[3].too_wide == ["deviceType"]
    assert by_chars[3].accepted


def test_drop_null_required(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "mmsi string")
    assert sorted(r.mmsi for r in drop_null_required(df, ["mmsi"]).collect()) == ["", "a"]


def test_keep_last_takes_whole_row(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (1, 2, None), (2, 5, "x")],
                               "id int, seq int, v string")
    got = sorted(tuple(r) for r in keep_last_by_key(df, "id", "seq").collect())
    assert got == [(1, 2, None), (2, 5, "x")]
    assert sorted(tuple(r) for r in keep_last_by_key(df.repartition(3), "id", "seq").collect()) == got


def test_upsert_replay_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    load = spark.createDataFrame([(2, "c"), (3, "d")], "id int, v string")
    once = upsert(target, load, "id")
    twice = upsert(once, load, "id")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
