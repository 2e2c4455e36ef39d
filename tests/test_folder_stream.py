"""CSV folders loaded as a stream, and faults in their headers, on small hand-made files."""

import os

from pyspark.sql import functions as F

from feedgate.operators.headers import header_faults
from feedgate.sources.tables import read_feed_tables

CATALOG = ("entry int, feed string, upsert boolean, position int, header string, col_type string, is_pk boolean,"
           " out_name string, fmt string")
COLUMNS = [(1, "wear", False, 1, "Id", "int", True, "id", None), (1, "wear", False, 2, "Note", "string", False, "note", None)]


def deliver(root, batch_id, ready_at, *lines):
    folder = root / "wear" / f"process_date={batch_id}"
    folder.mkdir(parents=True)
    (folder / "a.CSV").write_text("\n".join(("Id,Note", *lines)) + "\n")
    (folder / "_SUCCESS").write_text("")
    os.utime(folder / "_SUCCESS", (ready_at, ready_at))


def test_records_of_few_batches_are_filtered_in_the_scan(spark, small_feeds, capsys):
    tables = read_feed_tables(spark, small_feeds)
    few = tables.of_batches(tables.deliveries.where("batch_uid in (2, 3)"))
    assert {r.file_uid for r in few.records.collect()} == {r.file_uid for r in few.files.collect()} == {20, 30}
    few.records.explain()
    assert "PushedFilters: [In(file_uid, [20,30])]" in capsys.readouterr().out


def test_header_faults(spark):
    headers = spark.createDataFrame(
        [(1, "wear", "b", ["Note", "Id"]), (2, "wear", "b", ["Id", "note", ""]), (3, "wear", "b", ["Id"])],
        "file_uid long, feed string, batch_id string, names array<string>")
    found = header_faults(headers, spark.createDataFrame(COLUMNS, CATALOG)).orderBy("file_uid")
    assert [tuple(r) for r in found.select("file_uid", "unnamed", "unknown", F.col("missing")).collect()] == [
        (2, 1, ["note"], ["Note"]), (3, 0, [], ["Note"])]
