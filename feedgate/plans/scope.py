"""The loaded-records frame: every record of a read file in a ready batch of a usable feed.

``FeedScope`` wires the sources and operators together once: contract resolution and
checks, ready batches, per-file headers and specs, then records joined to their file's
spec with their validation reason and typed key.  Everything stays a lazy DataFrame;
only the fixed-size catalog is collected.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.operators import classify as classify_ops
from feedgate.operators import headers as header_ops
from feedgate.operators import validate as validate_ops
from feedgate.sources import catalog as catalog_src
from feedgate.sources.tables import FeedTables, process_month, read_feed_tables, ready_batches

# What a header says about each of its file's cells.
SPEC_COLUMNS = ("cells", "key_cells", "payload_cells", "perm")
# What all records of a file share and classifying them does not need.
FILE_COLUMNS = ("batch_uid", "batch_id", "dir_name", "delivered_at", "width", "contract_width", "layout")


@dataclass
class FeedScope:
    tables: FeedTables
    feeds: list[str] | None = None
    cutoff: str | None = None
    batches_override: DataFrame | None = None
    load_time: int | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, **kw) -> "FeedScope":
        return cls(read_feed_tables(spark, tables_dir), **kw)

    # -- contracts -------------------------------------------------------------------
    @cached_property
    def contract(self) -> DataFrame:
        """The resolved contract, collected once: it is fixed-size configuration, so later
        plans see it as a small local relation of known size instead of re-deriving it."""
        df = catalog_src.contract_table(self.tables.catalog.coalesce(1))
        return df.sparkSession.createDataFrame(df.toArrow(), df.schema)

    @cached_property
    def findings(self) -> DataFrame:
        return catalog_src.check_contract(self.contract.coalesce(1), self.tables.deliveries)

    @cached_property
    def catalog(self) -> catalog_src.Catalog:
        return catalog_src.load_catalog(self.contract, self.findings)

    @property
    def typed_formats(self):
        return self.catalog.typed_formats()

    @cached_property
    def usable_contract(self) -> DataFrame:
        return self.contract.filter(F.col("feed").isin(*self.catalog.usable))

    # -- batches and files -------------------------------------------------------------
    @cached_property
    def ready(self) -> DataFrame:
        """Ready batches of every feed (read_order per feed)."""
        ready = (self.batches_override if self.batches_override is not None
                 else ready_batches(self.tables.deliveries, self.feeds, self.cutoff))
        if "load_order" not in ready.columns:
            ready = ready.withColumn("load_order", F.col("read_order"))
        return ready

    @cached_property
    def usable_ready(self) -> DataFrame:
        upsert = self.usable_contract.select("feed", "upsert").distinct()
        return self.ready.join(upsert, "feed")

    @cached_property
    def headers(self) -> DataFrame:
        """Read files of ready batches of feeds that have a contract."""
        return header_ops.file_headers(self.tables.files, self.ready, self.contract)

    @cached_property
    def usable_headers(self) -> DataFrame:
        return self.headers.filter(F.col("feed").isin(*self.catalog.usable))

    @cached_property
    def read_files(self) -> DataFrame:
        """Read files of usable feeds; ``layout`` is the first of the feed's files with the same header."""
        upsert = self.usable_contract.select("feed", "upsert").distinct()
        return self.usable_headers.withColumn(
            "layout", F.min("file_uid").over(Window.partitionBy("feed", "names"))).join(upsert, "feed")

    @cached_property
    def layouts(self) -> DataFrame:
        """What each distinct header says about its cells."""
        firsts = self.read_files.where("file_uid = layout").drop("layout", "upsert")
        return header_ops.file_specs(firsts, self.usable_contract).select(
            F.col("file_uid").alias("layout"), *SPEC_COLUMNS)

    def settle(self, folder: str, values: dict[str, Column] | None = None) -> None:
        """Write what the headers say and the checked records of the files to be read into ``folder``.

        Each pass over the records then reads these tables: no record is checked twice, and no other batch's
        records are shuffled.  ``values`` are kept of each record in place of its fields, where a few will do.
        """
        for name in ("read_files", "layouts"):
            found: DataFrame = getattr(self, name)
            found.write.parquet(f"{folder}/{name}")
            self.__dict__[name] = found.sparkSession.read.schema(found.schema).parquet(f"{folder}/{name}")
        own = F.broadcast(self.read_files.select("file_uid"))
        self.tables = replace(self.tables, records=self.tables.records.join(own, "file_uid", "left_semi"))
        checked = self.records if values is None else self.records.withColumns(values).drop("fields")
        checked = checked.drop(*SPEC_COLUMNS, *FILE_COLUMNS)
        checked.write.option("compression", "zstd").parquet(f"{folder}/records")
        self.__dict__["records"] = checked.sparkSession.read.schema(checked.schema).parquet(f"{folder}/records")

    # -- records -------------------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """Records with their file's spec, validation reason and typed key.

        Files are few next to their records and share few headers, so both are broadcast, and the
        records are spread evenly unless they are read so: a large file is checked by many tasks.
        """
        file_cols = ["file_uid", "feed", "upsert", "batch_uid", "batch_id", "dir_name",
                     "read_order", "load_order", "delivered_at", "file_name", "width", "contract_width", "layout"]
        recs = self.tables.records.select("file_uid", "line_no", "fields")
        if not self.tables.spread:
            recs = recs.repartition("file_uid", "line_no")
        joined = recs.join(F.broadcast(self.read_files.select(*file_cols)), "file_uid").join(
            F.broadcast(self.layouts), "layout")
        tf = self.typed_formats
        checked = joined.select("*", validate_ops.record_failure(tf).alias("failure"),
                                validate_ops.record_key(tf).alias("key"))
        return checked.select("*", F.col("failure.message").alias("reason"),
                              F.col("failure.kind").alias("reason_kind"),
                              F.col("failure.name").alias("failed_name")).drop("failure")

    def classified(self, order: str = "load_order", with_spec: bool = False,
                   prior_keys: DataFrame | None = None) -> DataFrame:
        """Records with outcomes, batches loading in ``order`` (read order by default).

        A file's spec can be wider than its records, so it stays out of the shuffles of the
        classification; ``with_spec`` joins it back by the file's header.
        """
        out = classify_ops.classify(self.records.drop(*SPEC_COLUMNS), order, prior_keys)
        if "layout" not in out.columns:  # settled records are kept without it
            out = out.join(F.broadcast(self.read_files.select("file_uid", *FILE_COLUMNS)), "file_uid")
        return (out.join(F.broadcast(self.layouts), "layout") if with_spec else out).drop("layout")

    # -- lineage -----------------------------------------------------------------------------
    @property
    def ingestion_time(self) -> int:
        if self.load_time is None:
            self.load_time = int(time.time())
        return self.load_time

    def source_path(self) -> "F.Column":
        return F.concat_ws("/", F.lit(self.tables.root), F.col("feed"), F.col("dir_name"),
                           F.col("file_name"))

    def lineage(self, load_time: "F.Column | None" = None) -> "F.Column":
        loaded = F.lit(self.ingestion_time) if load_time is None else load_time
        return F.struct(self.source_path().alias("sourceFileLocation"), loaded.cast("bigint").alias("ingestionTime"))


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("process_month", process_month(F.col("batch_id")))
