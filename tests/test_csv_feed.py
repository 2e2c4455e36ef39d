"""The CSV folder source, on small files written by the test."""

import pytest
from pyspark.sql import functions as F

from feedgate.plans.scope import FeedScope
from feedgate.sources import fs


@pytest.fixture
def deliver(tmp_path):
    def write(name, content, feed="gauge", folder="process_date=2024010100"):
        path = tmp_path / feed / folder
        path.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(content.encode())
        (path / "_SUCCESS").touch()
        return str(tmp_path)
    return write


def test_a_file_call_looks_up_no_class(spark, tmp_path, monkeypatch):
    fs.exists(spark, str(tmp_path))
    client, sent = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda command, *a, **k: sent.append(command) or send(command, *a, **k))
    assert fs.exists(spark, str(tmp_path))
    assert not [command for command in sent if command.startswith("r\nu\n")]  # the gateway's lookup by package


def test_many_tasks_check_the_records_of_one_file(spark, small_feeds):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    scope = FeedScope.from_dir(spark, small_feeds)
    scope.catalog
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = scope.records.where("file_uid = 10").select(F.spark_partition_id().alias("task"), "line_no", "reason").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({row.task for row in found}) > 1
    assert {row.line_no for row in found if row.reason is None} == {1, 2}
