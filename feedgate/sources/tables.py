"""Delivered feeds held as tables: the catalog, batch folders, files and split records.

``deliveries`` has one row per batch folder, ``delivery_files`` one row per file with its
header line split into names, and ``delivery_records`` one row per CSV record with its
fields in the file's header order.  This is exactly what a CSV scan of the batch folders
yields (see :mod:`feedgate.sources.csv_feed`), so every operator works on either source.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedTables:
    catalog: DataFrame
    deliveries: DataFrame
    files: DataFrame
    records: DataFrame
    root: str  # where the batch folders live; used for lineage paths
    spread: bool = False  # whether reading the records already deals them evenly to tasks

    def of_batches(self, batches: DataFrame) -> "FeedTables":
        """The same feeds with the files and records of a few batches only.

        The file ids become a filter of the scan, which skips the parts of the table without them.
        """
        files = self.files.join(batches.select("batch_uid"), "batch_uid", "left_semi")
        uids = [row["file_uid"] for row in files.select("file_uid").distinct().collect()]
        return replace(self, files=files, records=self.records.where(F.col("file_uid").isin(uids)))


def read_feed_tables(spark: SparkSession, tables_dir: str) -> FeedTables:
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return FeedTables(read("catalog_columns"), read("deliveries"), read("delivery_files"),
                      read("delivery_records"), tables_dir.rstrip("/"))


def ready_batches(deliveries: DataFrame, feeds: list[str] | None = None,
                  cutoff: str | None = None) -> DataFrame:
    """Batches ready to load: marker ``_SUCCESS``, a batch id, and id <= cutoff as text.

    ``read_order`` ranks a feed's ready batches by ascending batch id, the order in which
    they load.
    """
    ready = deliveries.filter((F.col("marker") == "_SUCCESS") & F.col("batch_id").isNotNull())
    if feeds is not None:
        ready = ready.filter(F.col("feed").isin(*feeds))
    if cutoff is not None:
        ready = ready.filter(F.col("batch_id") <= F.lit(cutoff))
    order = Window.partitionBy("feed").orderBy("batch_id", "batch_uid")
    return ready.select("batch_uid", "feed", "dir_name", "batch_id", "delivered_at",
                        F.row_number().over(order).cast("int").alias("read_order"))


def daily_run_order(batches: DataFrame) -> DataFrame:
    """Add ``load_order``: batches load by the UTC day of their delivery, then by batch id."""
    day = F.floor(F.unix_seconds("delivered_at") / 86_400)
    order = Window.partitionBy("feed").orderBy(day, "batch_id", "batch_uid")
    return batches.withColumn("load_order", F.row_number().over(order))


def process_month(batch_id):
    """The month partition of a batch: the first six characters of its id (yyyyMM)."""
    return F.substring(batch_id, 1, 6)
