"""Typed reports, repaired lines, arrivals, the indicator catalogue and loads from files."""

import datetime as dt
import itertools
import random
import re
from pathlib import Path

from quayside.operators import indicators, typed
from quayside.plans import reports
from quayside.schema import FIELD_WIDTHS, STATIC_FIELDS


def line(**fields) -> str:
    return "~".join(fields.get(f, "") for f in STATIC_FIELDS)


def landed(spark, *values):
    rows = [("a/b.txt", i, dt.datetime(2026, 1, 1), v) for i, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, file_time timestamp, value string")


def test_values_become_numbers_and_times_or_are_named(spark):
    times = ["2026-03-01 10:00:00", "2026/03/01 10:00:00", "2026-03-01T10:00:00Z", "1772359200000",
             "2026-02-30 10:00:00", "2026-03/01 10:00:00", " ", ""]
    lines = landed(spark, *[line(mmsi="y 1", receiveTime=t, draft=" 7.5 ", dwt="12x", gt="1" * 19) for t in times],
                   "~" * 40)
    rows = typed.typed_reports(lines).selectExpr(
        "*", "unix_seconds(receiveTime) as at").orderBy("line_no").collect()
    assert [r["at"] for r in rows] == [1772359200] * 4 + [None] * 4
    assert [r["receive_day"] for r in rows] == [dt.date(2026, 3, 1)] * 4 + [None] * 4
    assert [r["bad_fields"] for r in rows] == ([["dwt", "gt"]] * 4 + [["receiveTime", "dwt", "gt"]] * 2 + [["dwt", "gt"]] * 2)
    assert {(r["mmsi"], r["draft"], r["dwt"]) for r in rows} == {("1", 7.5, None)}


def test_separators_in_a_destination_are_put_back(spark):
    time = "2026-03-02 10:00:00"
    good = dict(mmsi="y 5", deviceType="A", countryCode="413", receiveTime=time, shipTypeEnLabel="Cargo")
    lines = landed(spark, line(destination="NANWAN~ALT", **good), line(destination="A~~B~", **good) + "\r",
                   line(destination="A", **good), line(destination="A~B", **{**good, "receiveTime": ""}), "", "x~y",
                   line(destination="A~B", **good) + "~more~and more")
    rows = typed.recovered_lines(lines).orderBy("line_no").collect()
    assert [(r["line_no"], r["destination"]) for r in rows] == [(1, "NANWAN~ALT"), (2, "A~~B~")]
    for r in rows:
        assert (r["mmsi"], r["deviceType"], r["receiveTime"], r["shipTypeEnLabel"], r["imo"]) == ("5", "A", time, "Cargo", None)


def test_indicator_spellings_meet_in_one_row(spark):
    lines = landed(spark, "ind1| 吞吐量 |Port  Calls|t|daily", "ＩＮＤ1|吞吐量|port calls|t|weekly|remark", "IND1|||T|daily\r",
                   "", "  ", "# note|a|b|c|d", "short|a|b|c", " |a|b|c|d", "IND2||||")
    rows = indicators.indicator_lines(lines)
    assert [r["line_no"] for r in rows.where("not accepted").orderBy("line_no").collect()] == [7, 8]
    assert {tuple(r) for r in indicators.indicator_catalog(rows.where("accepted")).collect()} == {
        ("IND1", "吞吐量", "Port Calls", "t", "daily", 3, 1), ("IND2", None, None, None, None, 1, 0)}


def expected_register(rows):
    """Vessels from (key, time, imo, name) rows, by merging sets of keys until none share an IMO number."""
    groups = [{key} for key in {r[0] for r in rows}]
    for imo in {r[2] for r in rows if r[2] and re.fullmatch(r"\d{7}", r[2])}:
        keys = {r[0] for r in rows if r[2] == imo}
        joined = [g for g in groups if g & keys]
        groups = [g for g in groups if not g & keys] + [set().union(*joined)]
    result = []
    for group in groups:
        own = [r for r in rows if r[0] in group]
        times = [r[1] for r in own if r[1]]
        last = lambda i: max(((r[1] or "", r[i]) for r in own if r[i]), default=("", None))[1]
        result.append((min(group), len(group), last(0), len(own), min(times, default=None), max(times, default=None),
                       last(2), last(3)))
    return sorted(result)


def mysql_values(text):
    """The values of a row as MySQL reads them: quoted text with backslash escapes, NULL or a number."""
    meaning = {"0": "\0", "n": "\n", "r": "\r"}
    for quoted, plain in re.findall(r"'((?:[^'\\]|\\.)*)'|([^,()]+)", text, re.S):
        yield None if plain == "NULL" else plain or re.sub(r"\\(.)", lambda m: meaning.get(m[1], m[1]), quoted, flags=re.S)


def test_mysql_scripts_hold_every_acceptable_row(spark, scratch, monkeypatch):
    monkeypatch.setattr(reports, "new_folder", lambda spark, label: scratch + "/scripts")
    names = ["O'B", "a\\", "\0x\r\ny", "''", "é" * FIELD_WIDTHS["shipName"], "(1,'2')", "日本;", "-- x"]
    lines = landed(spark, *[line(mmsi="y 7", shipName=n) for n in names], line(shipName="no key"), "~" * 40,
                   line(mmsi="1", shipName="é" * (FIELD_WIDTHS["shipName"] + 1)))
    lines.write.parquet(scratch + "/in/static_lines.parquet")
    rows = reports.write_mysql_load_script(spark, scratch + "/in").orderBy("line_no").collect()
    values = [list(mysql_values(r["row_sql"])) for r in rows]
    assert rows[0]["row_sql"].startswith("(0,'7',NULL,NULL,'O\\'B',NULL") and {len(v) for v in values} == {28}
    assert [v[4] for v in values] == names and {v[0] for v in values} == {"0"}
    read = lambda part: "".join(f.read_text() for f in Path(scratch, "scripts", part).glob("part-*"))
    statements = re.findall(r"INSERT INTO `ship_static` VALUES\n(.*?\));\n", read("rows"), re.S)
    assert sorted(itertools.chain.from_iterable(s.split(",\n") for s in statements)) == sorted(r["row_sql"] for r in rows)
    assert read("create").count("VARCHAR") == 27 and read("create").endswith("utf8mb4;\n")
    rejects = spark.read.parquet(scratch + "/scripts/rejects").collect()
    assert sorted(r["reason"] for r in rejects) == ["missing_mmsi", "too_many_fields", "too_wide"]
