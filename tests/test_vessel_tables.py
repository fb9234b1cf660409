"""Voyages, repaired and compared tables and database copies, against plain-Python versions on made-up rows."""

import itertools
import random
from collections import defaultdict

import pytest

from quayside.operators import repair
from quayside.schema import TARGET_COLUMNS


def stored(spark, rows):
    """Rows given as dicts of the fields that are not NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in TARGET_COLUMNS) for r in rows],
                                 ", ".join(f"`{c}` string" for c in TARGET_COLUMNS))


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def times(draw, n):
    return draw.choice([None, "soon", *[f"2026-03-0{1 + i % 3} 0{i}:00:00" for i in range(n)]])


@pytest.fixture
def draw():
    return random.Random(8)


def test_copies_merge_unless_they_contradict(spark, draw, scratch):
    rows = [{"id": f"{i:03d}", "mmsi": draw.choice([None, "1", "2", "3"]), "receiveTime": draw.choice([None, "a", "b", "c", "d"]),
             "imo": draw.choice([None, None, "7"]), "shipName": draw.choice([None, "X", "X", "X", "Y"])} for i in range(70)]
    groups = defaultdict(list)
    for r in rows:
        groups[r["mmsi"], r["receiveTime"]].append(r)
    want, replaced = [], []
    for (mmsi, time), group in groups.items():
        whole = mmsi and time and all(len({r[f] for r in group} - {None}) < 2 for f in ("imo", "shipName"))
        parts = defaultdict(list)
        for r in group:
            parts[None if whole else (r["imo"], r["shipName"])].append(r)
        for part in parts.values():
            value = lambda f: max((r[f] for r in part if r[f]), default=None)
            first = min(r["id"] for r in part)
            want.append((first, mmsi, value("imo"), value("shipName"), time, len(part)))
            replaced += [(r["id"], first) for r in part if r["id"] != first]
    merged, gone = repair.merge_copies(stored(spark, rows), scratch)
    columns = ["id", "mmsi", "imo", "shipName", "receiveTime", "n_rows"]
    assert found(merged.select(*columns)) == sorted(want, key=str) and found(gone) == sorted(replaced)
    again, none = repair.merge_copies(merged.drop("n_rows"), scratch + "/again")
    assert again.where("n_rows > 1").count() == none.count() == 0


def test_gaps_take_the_last_value_before_or_the_first_after(spark, draw):
    rows = [{"id": f"{i:03d}", "mmsi": draw.choice([None, " ", "1", "1 ", "2"]), "receiveTime": times(draw, 8),
             "imo": draw.choice([None, " ", "7", "8", "9"]), "callSign": draw.choice([None, None, None, "C", "D"])} for i in range(80)]

    def fill(row, field):
        if (row[field] or "").strip() or not (row["mmsi"] or "").strip() or row["receiveTime"] in (None, "soon"):
            return row[field]
        known = [(r["receiveTime"], r[field]) for r in rows if (r["mmsi"] or "").strip() == row["mmsi"].strip()
                 and r["receiveTime"] not in (None, "soon") and (r[field] or "").strip()]
        before = [k for k in known if k[0] <= row["receiveTime"]]
        first = min((k[0] for k in known), default=None)
        return max(before)[1] if before else max((v for t, v in known if t == first), default=row[field])

    want = []
    for r in rows:
        imo, sign = fill(r, "imo"), fill(r, "callSign")
        want.append((r["id"], imo, sign, [f for f, v in (("imo", imo), ("callSign", sign)) if v != r[f]]))
    filled = repair.fill_details(stored(spark, rows), span=3 * 3600)
    assert filled.columns == [*TARGET_COLUMNS, "filled"]
    assert found(filled.select("id", "imo", "callSign", "filled")) == want and any(r[3] for r in want)
