"""Set-based outcomes equal a brute-force batch-by-batch load, on hand-made records."""

import random

from pyspark.sql import functions as F

from feedgate.operators.classify import classify


def sequential(records, upsert):
    """Load batches one by one in order, the way a loader run per batch would."""
    stored, out = set(), {}
    for batch in sorted({r[1] for r in records}):
        rows = sorted((r for r in records if r[1] == batch), key=lambda r: (r[2], r[3]))
        seen = set()
        for feed, _, file_name, line, key, valid in rows:
            rid = (file_name, line)
            if not valid:
                out[rid] = "invalid"
            elif key in seen:
                out[rid] = "dup_in_batch"
            else:
                seen.add(key)
                out[rid] = ("updated" if upsert else "key_exists") if key in stored else "inserted"
                stored.add(key)
    return out


def test_outcomes_match_sequential_load(spark):
    rng = random.Random(7)
    for upsert in (False, True):
        # Made-up records: few keys so that repeats within and across batches are common.
        recs = [("f", rng.randint(1, 4), f"file{rng.randint(0, 2)}.CSV", i, str(rng.randint(0, 9)),
                 rng.random() > 0.15) for i in range(300)]
        df = spark.createDataFrame(
            [(f, b, fn, ln, [k], None if v else "bad", upsert, ln) for f, b, fn, ln, k, v in recs],
            "feed string, read_order int, file_name string, line_no int, key array<string>, "
            "reason string, upsert boolean, file_uid int")
        got = {(r["file_name"], r["line_no"]): r["outcome"]
               for r in classify(df, "read_order").collect()}
        assert got == sequential(recs, upsert)


def test_prior_keys_count_as_stored(spark):
    df = spark.createDataFrame(
        [("f", 1, "a.CSV", 1, ["1"], None, False, 1), ("f", 1, "a.CSV", 2, ["2"], None, False, 1)],
        "feed string, read_order int, file_name string, line_no int, key array<string>, "
        "reason string, upsert boolean, file_uid int")
    prior = df.sparkSession.createDataFrame([("f", ["1"])], "feed string, key array<string>")
    out = {r["line_no"]: r["outcome"] for r in classify(df, "read_order", prior).collect()}
    assert out == {1: "key_exists", 2: "inserted"}


def test_stored_rows_first_or_last(spark):
    rows = [("f", b, "a.CSV", b, ["k"], None, up, b) for b in (1, 2, 3) for up in (False,)]
    df = spark.createDataFrame(rows, "feed string, read_order int, file_name string, line_no int, "
                                     "key array<string>, reason string, upsert boolean, file_uid int")
    ins = classify(df, "read_order").filter("stored").select("read_order").collect()
    ups = classify(df.withColumn("upsert", F.lit(True)), "read_order").filter("stored") \
        .select("read_order").collect()
    assert [r[0] for r in ins] == [1] and [r[0] for r in ups] == [3]
