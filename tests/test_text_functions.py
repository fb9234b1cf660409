"""Edge cases of the scalar text functions, evaluated by Spark."""

import pytest
from pyspark.sql import functions as F
from quayside.functions.text import clean_line, strip_first_marker
from quayside.functions.times import utc_text_to_local_text


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("y 412", "412"), ("y y 412", "y 412"), ("41y 2", "412"), ("Y 412", "Y 412"),
    ("y412", "y412"), ("y ", ""), ("", ""), (None, None),
])
def test_strip_first_marker(spark, raw, expected):
    assert one(spark, strip_first_marker(F.col("v")), raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("a\r", "a"), ("a\r\r", "a\r"), ("﻿a", "a"), ("﻿﻿a\r", "﻿a"), ("a\rb", "a\rb"),
])
def test_clean_line(spark, raw, expected):
    assert one(spark, clean_line(F.col("v")), raw) == expected


PARAMS = {"db": "d1", "t.name": "t1"}


@pytest.mark.parametrize("utc,local", [
    ("2024-01-01 16:30:00", "2024-01-02 00:30:00"),
    ("2024-12-31 20:00:00", "2025-01-01 04:00:00"),
    ("2024-02-28 23:59:59", "2024-02-29 07:59:59"),
    ("2024/01/01 16:30:00", None), ("2024-01-01T16:30:00Z", None), ("1709251200000", None),
    ("", None), (None, None),
])
def test_to_local_time(spark, utc, local):
    assert one(spark, utc_text_to_local_text(F.col("v")), utc) == local
