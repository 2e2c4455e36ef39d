"""The loader on small hand-made feeds: restarts, late arrivals, resets and upserts."""

import pytest
from pyspark.sql import functions as F

from feedgate.functions import temporal
from feedgate.plans.loader import (Loader, LoadInterrupted, LoadTarget, latest_states, read_ledger, read_stored,
                                   reset_failed)
from feedgate.plans.loads import read_quarantine
from feedgate.sources.tables import FeedTables

CATALOG = ("entry int, feed string, upsert boolean, position int, header string, col_type string, is_pk boolean,"
           " out_name string, fmt string")


def feed_tables(spark, batches, upsert=False, broken_first=False):
    """batches: {batch_id: [(key, value), ...]} of one feed with an int key and a text."""
    columns = [(2, "wear", upsert, 1, "Id", "int", True, "id", None), (2, "wear", upsert, 2, "Note", "string", False, "note", None)]
    if broken_first:
        columns.insert(0, (1, "bad", False, 1, "Id", "float", True, "id", None))
    names = sorted(batches)
    day = F.to_timestamp(F.lit("2024-01-01"))
    deliveries = spark.createDataFrame(
        [(k, "wear", f"process_date={b}", b, "_SUCCESS") for k, b in enumerate(names)],
        "batch_uid long, feed string, dir_name string, batch_id string, marker string").withColumn("delivered_at", day)
    files = spark.createDataFrame([(k, k, "a.CSV", ["Id", "Note"]) for k in range(len(names))],
                                  "file_uid long, batch_uid long, file_name string, header array<string>")
    records = spark.createDataFrame([(k, n, list(row)) for k, b in enumerate(names) for n, row in enumerate(batches[b], 1)],
                                    "file_uid long, line_no int, fields array<string>")
    return FeedTables(spark.createDataFrame(columns, CATALOG), deliveries, files, records, "/feeds")


def outputs(spark, loader, tables):
    from feedgate.plans.scope import FeedScope
    stored = read_stored(spark, loader.target, FeedScope(tables).catalog.contracts["wear"])
    counts = ["raw_rows", "invalid", "dup_in_batch", "key_exists", "inserted", "updated"]
    return (sorted((r.id, r.note, r.process_month) for r in stored.collect()),
            sorted((r.ingestionheader.failedReason, sorted(r.payload.items())) for r in read_quarantine(spark, loader.target).collect()),
            sorted((r.batch_id, r.state, *(r[c] for c in counts)) for r in latest_states(read_ledger(spark, loader.target)).collect()))


FIRST = {"2024010100": [("1", "a"), ("2", "b"), ("x", "c"), ("1", "again")]}
LATER = {"2024020100": [("2", "new"), ("3", "d")]}


@pytest.mark.parametrize("upsert, step", [(False, "quarantine"), (True, "table")])
def test_stop_then_new_arrival(spark, tmp_path, upsert, step):
    loader = Loader(spark, feed_tables(spark, FIRST, upsert), LoadTarget(str(tmp_path / "stopped")))
    loader.halt_after = step
    with pytest.raises(LoadInterrupted):
        loader.run()
    both = feed_tables(spark, FIRST | LATER, upsert)
    resumed = Loader(spark, both, loader.target)
    resumed.run()
    whole = Loader(spark, both, LoadTarget(str(tmp_path / "whole")))
    whole.run()
    assert outputs(spark, resumed, both) == outputs(spark, whole, both)
    stored = outputs(spark, whole, both)[0]
    assert [row[:2] for row in stored] == [(1, "a"), (2, "new" if upsert else "b"), (3, "d")]


@pytest.mark.parametrize("restamp", [False, True])
def test_upsert_into_an_existing_table(spark, tmp_path, restamp):
    months = {"2024010100": [("1", "a")], "2024020100": [("2", "b")]}
    target = LoadTarget(str(tmp_path / "out"))
    Loader(spark, feed_tables(spark, months, True), target, restamp=restamp).run()
    both = feed_tables(spark, months | {"2024030100": [("1", "moved")]}, True)
    loader = Loader(spark, both, target, restamp=restamp)
    loader.run()
    assert outputs(spark, loader, both)[0] == [(1, "moved", "202403"), (2, "b", "202403" if restamp else "202402")]
    folders = sorted(p.name for p in (tmp_path / "out/tables/wear").glob("process_month=*"))
    assert folders == ["process_month=202403"] if restamp else ["process_month=202402", "process_month=202403"]


def test_broken_batch_fails_alone_and_loads_after_a_reset(spark, tmp_path, monkeypatch):
    tables = feed_tables(spark, FIRST | LATER | {"2024030100": [("9", "z")]})
    loader = Loader(spark, tables, LoadTarget(str(tmp_path / "out")))
    stage = Loader.stage

    def breaking(self, base, feeds, batches, load_time):
        if batches.where("batch_id = '2024020100'").count():
            raise OSError("made-up fault")
        return stage(self, base, feeds, batches, load_time)

    states = lambda: {r.batch_id: r.state for r in latest_states(read_ledger(spark, loader.target)).collect()}
    with monkeypatch.context() as patch:
        patch.setattr(Loader, "stage", breaking)
        with pytest.warns(UserWarning, match="made-up fault"):
            loader.run()
        assert states() == {"2024010100": "processed", "2024020100": "failed"}
        loader.run()
        assert states()["2024030100"] == "processed"
    reset_failed(spark, loader.target, tables.deliveries.where("batch_id = '2024020100'"))
    loader.run()
    assert set(states().values()) == {"processed"}
    assert [row[0] for row in outputs(spark, loader, tables)[0]] == [1, 2, 3, 9]


def test_instants_outside_the_range_are_null(spark):
    rows = spark.createDataFrame([("300000-01-01",), ("2023-08-99999999999",), ("2023-13-45",), ("9" * 30 + "-01-01",)], "v string")
    found = [r.t for r in rows.select(temporal.parse_lenient("v", "yyyy-MM-dd").cast("string").alias("t")).collect()]
    assert found == [None, None, "2024-02-14 00:00:00", None]
