"""Writing months of stored tables."""

from pyspark.sql import functions as F

from feedgate.plans import months


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(months, "ROWS_A_TASK", 100)
    rows = spark.range(1000).select("id", F.create_map(F.lit("note"), F.lit("same")).alias("payload"),
                                    F.when(F.col("id") < 950, "202401").otherwise("202402").alias("process_month"))
    months.write_sized(rows, str(tmp_path / "out"), 1000, months.month_sizes(rows))
    files = spark.read.orc(str(tmp_path / "out")).groupBy("process_month", F.col("_metadata.file_path")).count().collect()
    large = [r["count"] for r in files if r.process_month == 202401]
    assert len(large) > 3 and sum(large) == 950 and max(large) < 500
    assert [r["count"] for r in files if r.process_month == 202402] == [50]
    assert spark.read.orc(str(tmp_path / "out")).select("id").distinct().count() == 1000


def test_no_task_gets_the_rows_of_several_shares(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(months, "ROWS_A_TASK", 100)
    rows = spark.range(4060).select("id", F.when(F.col("id") < 4000, F.concat(F.lit("20240"), F.col("id") % 2 + 1)).otherwise(
        F.concat(F.lit("20230"), F.col("id") % 3 + 1)).alias("process_month"))
    months.write_sized(rows, str(tmp_path / "out"), 1000, months.month_sizes(rows))
    task = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1)
    found = [r["count"] for r in spark.read.orc(str(tmp_path / "out")).groupBy(task).count().collect()]
    assert sum(found) == 4060 and len(found) == 41 and max(found) < 150
