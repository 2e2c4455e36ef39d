"""What a load reads of the feed tables."""

from dataclasses import replace

from pyspark.sql import functions as F

from feedgate.plans.scope import FeedScope
from feedgate.sources.tables import read_feed_tables, ready_batches


def test_settled_scope_reads_only_its_own_batches(spark, small_feeds, tmp_path):
    whole = FeedScope.from_dir(spark, small_feeds)
    batches = ready_batches(whole.tables.deliveries, ["fixes"]).where("read_order = 2")
    scope = FeedScope(whole.tables, batches_override=batches)
    expected = {(r.file_uid, r.line_no): (r.key, r.reason) for r in scope.records.collect()}
    settled = FeedScope(whole.tables, batches_override=batches)
    settled.settle(str(tmp_path / "headers"))
    assert {r.file_uid for r in settled.tables.records.collect()} == {40}
    assert {(r.file_uid, r.line_no): (r.key, r.reason) for r in settled.records.collect()} == expected
    assert expected[40, 1] == (["a"], None) and len(expected) == 2


def test_settled_records_are_read_and_checked_once(spark, small_feeds, tmp_path):
    tables, made = read_feed_tables(spark, small_feeds), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    columns = ["file_uid", "line_no", "outcome", "batch_id", "dir_name"]
    expected = FeedScope(tables).classified(with_spec=True).select(*columns).collect()
    scope = FeedScope(replace(tables, records=tables.records.mapInArrow(count, tables.records.schema)))
    scope.settle(str(tmp_path / "checked"), {"first_cell": F.get("fields", F.get("perm", F.lit(0)))})
    found = scope.classified(with_spec=True)
    assert sorted(found.select(*columns).collect()) == sorted(expected)
    assert made.value == tables.records.count()
    assert "fields" not in found.columns
    assert {r.first_cell for r in found.where("file_uid = 20").collect()} == {"+7", "9", "10"}
