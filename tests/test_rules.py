"""Value rules of the type checks and the lenient date parser, on hand-made cells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedgate.functions import checks, temporal

UTC = dt.timezone.utc


def verdicts(spark, values, col_type, fmt=None):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", checks.accepts(F.col("v"), col_type, fmt).alias("ok")).collect()
    return {r["v"]: r["ok"] for r in rows}


@pytest.mark.parametrize("col_type,fmt,accept,reject", [
    ("int", None, ["1", "+1", "007", "-2147483648", "2147483647"],
     [" 1", "1 ", "1.0", "1e3", "2147483648", "1,000", ""]),
    ("long", None, ["9223372036854775807", "-5"], ["9223372036854775808", " 5"]),
    ("double", None, [" 1", ".5", "5.", "1e3", "1d", "1.5f", "0x1p3", "NaN", "Infinity", "1e400", "-0.0"],
     ["nan", "inf", "1,000", "n/a", "0x10"]),
    ("decimal", "13,0", ["1e3", "2.5", " 7 "], ["1,000", "99999999999999", "NaN", "1d", "0x1p3"]),
    ("boolean", None, ["true", "FALSE", "True"], ["yes", "1", " true", "Y"]),
    ("date", "yyyy-MM-dd", ["2020-08-24", "2020-8-4", "2020-13-45", "2021-02-30", "2020-08-24 junk",
                            " 2020-08-24", "2020- 8-24"], ["24/08/2020", "TBD", "2020-08"]),
    ("timestamp", "yyyy-MM-dd HH:mm:ss", ["2020-8-4 1:2:3", "2020-13-45 25:61:61"], ["2020-08-24"]),
    ("timestamp", "yyyy-MM-dd HH:mm:ss zzz", ["2020-08-24 10:00:00 EDT", "2020-08-24 10:00:00 -0400",
                                            "2020-08-24 10:00:00 UTC"], ["2020-08-24 10:00:00"]),
    ("timestamp", "HH:mm:ss", ["10:11:12"], ["10:11"]),
    ("timestamp", "mm:ss", ["05:30", "75:30"], ["5"]),
])
def test_accept_and_reject(spark, col_type, fmt, accept, reject):
    got = verdicts(spark, accept + reject, col_type, fmt)
    assert [v for v in accept if not got[v]] == []
    assert [v for v in reject if got[v]] == []


def test_decimal_rounds_half_up(spark):
    df = spark.createDataFrame([("2.5",), ("1e3",), ("-2.5",)], "v string")
    out = df.select(checks.cast_value(F.col("v"), "decimal", "13,0").alias("d")).collect()
    assert [int(r["d"]) for r in out] == [3, 1000, -3]


@pytest.mark.parametrize("fmt,value,expected", [
    ("yyyy-MM-dd", "2023-13-45", dt.datetime(2024, 2, 14, tzinfo=UTC)),
    ("yyyy-MM-dd", "2020-8-4 junk", dt.datetime(2020, 8, 4, tzinfo=UTC)),
    ("yyyy-MM-dd HH:mm:ss zzz", "2020-08-24 10:00:00 EST", dt.datetime(2020, 8, 24, 15, tzinfo=UTC)),
    ("yyyy-MM-dd HH:mm:ss ZZZ", "2020-08-24 10:00:00 -0400", dt.datetime(2020, 8, 24, 14, tzinfo=UTC)),
    ("yyyy-MM-dd HH:mm:ss.SSS", "2020-08-24 10:00:00.5",
     dt.datetime(2020, 8, 24, 10, 0, 0, 5000, tzinfo=UTC)),
    ("yyyy-MM-dd HH:mm:ss.SSS", "2020-08-24 10:00:00.123456",
     dt.datetime(2020, 8, 24, 10, 2, 3, 456000, tzinfo=UTC)),
    ("mm:ss", "75:30", dt.datetime(1970, 1, 1, 1, 15, 30, tzinfo=UTC)),
    ("yyyy-MM-dd", "24/08/2020", None),
])
def test_lenient_parse(spark, fmt, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    got = df.select(temporal.parse_lenient("v", fmt).alias("t")).first()["t"]
    if expected is None:
        assert got is None
    else:
        # Collected timestamps come back as naive local times of the session zone (UTC).
        assert got.replace(tzinfo=UTC) == expected


def test_key_text_equates_typed_values(spark):
    df = spark.createDataFrame([("007", "int"), ("7", "int"), ("1.50", "double"), ("1.5", "double"),
                                ("-0.0", "double"), ("0.0", "double")], "v string, t string")
    out = df.select(checks.value_text(F.col("v"), F.col("t"), F.lit(None), [], for_key=True)
                    .alias("k")).collect()
    keys = [r["k"] for r in out]
    assert keys[0] == keys[1] and keys[2] == keys[3] and keys[4] == keys[5]
