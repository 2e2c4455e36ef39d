"""Load jobs over the feed tables, each a function of (spark, tables_dir).

Each job runs the loader for real: it writes month-partitioned ORC stored tables, the
shared quarantine, the staging area and the ledger under a fresh folder of the session's
checkpoint root (``spark.checkpoint.dir``), then reports what was loaded.  Reports about
individual records come from the staged classified frames, which are exactly what was
published.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.plans.corrections import read_quarantine
from feedgate.plans.loader import (COUNT_COLUMNS, STAGED_SCHEMA, LoadInterrupted, Loader, LoadTarget,
                                   latest_states, read_ledger, read_staged, read_stored, reset_failed)
from feedgate.plans.scope import FeedScope
from feedgate.session import new_work_dir
from feedgate.sources import fs
from feedgate.sources.tables import FeedTables, read_feed_tables, ready_batches


def _target(spark: SparkSession, purpose: str) -> LoadTarget:
    return LoadTarget(new_work_dir(spark, purpose))


def staged_rows(spark: SparkSession, target: LoadTarget) -> DataFrame:
    """Every staged classified record of every load into ``target``."""
    done = fs.glob(spark, f"{target.staging}/*/classified/_SUCCESS")
    return reduce(DataFrame.unionByName, [read_staged(spark, entry.path.rsplit("/", 2)[0]) for entry in done],
                  spark.createDataFrame([], STAGED_SCHEMA))


def final_stored(spark: SparkSession, target: LoadTarget) -> DataFrame:
    """The record behind each stored row: the latest staged writer of every key."""
    rows = staged_rows(spark, target).filter("stored")
    latest = rows.groupBy("feed", "key").agg(F.max_by(
        F.struct("batch_id", "file_uid", "line_no", "process_month"),
        F.struct("staged_seq", "load_order")).alias("r"))
    return latest.select("feed", "r.batch_id", "r.file_uid", "r.line_no", "r.process_month")


def _ledger_report(ledger: DataFrame) -> DataFrame:
    return ledger.select("feed", "batch_id", F.col("state").alias("status"), *COUNT_COLUMNS)


def _run(spark: SparkSession, tables: FeedTables, purpose: str,
         feeds: list[str] | None = None) -> tuple[Loader, DataFrame]:
    loader = Loader(spark, tables, _target(spark, purpose))
    return loader, loader.run(feeds)


def ingest_tables(spark: SparkSession, tables_dir: str, feeds: list[str] | None = None,
                  cutoff: str | None = None) -> DataFrame:
    """Load every ready batch of the listed feeds; one row per batch the run touched."""
    loader = Loader(spark, read_feed_tables(spark, tables_dir), _target(spark, "ingest"))
    loader.run(feeds, cutoff)
    return _ledger_report(read_ledger(spark, loader.target))


def batch_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered batch's state after one default load run."""
    tables = read_feed_tables(spark, tables_dir)
    loader, _ = _run(spark, tables, "ledger")
    latest = latest_states(read_ledger(spark, loader.target)).select(
        "batch_uid", F.col("state").alias("ledger_state"))
    d = tables.deliveries.join(latest, "batch_uid", "left")
    ready = (F.col("marker") == "_SUCCESS") & F.col("batch_id").isNotNull()
    state = (F.when(F.col("ledger_state").isNotNull(), F.col("ledger_state"))
             .when(F.col("batch_id").isNull(), F.lit("not_ready"))
             .when(F.col("marker") == "_ERROR", F.lit("failed"))
             .when(ready, F.lit("ready"))
             .otherwise(F.lit("not_ready")))
    return d.select("batch_uid", "feed", "dir_name", state.alias("state"))


def _first_batches(tables: FeedTables) -> FeedTables:
    first = ready_batches(tables.deliveries).filter(F.col("read_order") == 1).select("batch_uid")
    return dataclasses.replace(tables, deliveries=tables.deliveries.join(first, "batch_uid"))


def first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable feed's first ready batch loaded into an empty stored table."""
    tables = _first_batches(read_feed_tables(spark, tables_dir))
    loader, _ = _run(spark, tables, "first-load", FeedScope(tables).catalog.usable)
    return final_stored(spark, loader.target)


def _full_load(spark: SparkSession, tables_dir: str, purpose: str,
               feeds: list[str] | None = None) -> tuple[Loader, FeedScope]:
    tables = read_feed_tables(spark, tables_dir)
    scope = FeedScope(tables)
    loader, _ = _run(spark, tables, purpose, feeds or scope.catalog.usable)
    return loader, scope


def _feeds_by_mode(scope: FeedScope, upsert: bool) -> list[str]:
    return [f for f in scope.catalog.usable if scope.catalog.contracts[f].upsert == upsert]


def merge_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of insert-only feeds after all their ready batches."""
    loader, scope = _full_load(spark, tables_dir, "insert-only")
    return final_stored(spark, loader.target).filter(
        F.col("feed").isin(*_feeds_by_mode(scope, False)))


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of upsert feeds: each key's row from the last batch that had it."""
    loader, scope = _full_load(spark, tables_dir, "upsert")
    return final_stored(spark, loader.target).filter(
        F.col("feed").isin(*_feeds_by_mode(scope, True)))


def _month_counts(spark: SparkSession, loader: Loader, scope: FeedScope, upsert: bool) -> DataFrame:
    frames = []
    for feed in _feeds_by_mode(scope, upsert):
        stored = read_stored(spark, loader.target, scope.catalog.contracts[feed])
        if stored is not None:
            frames.append(stored.groupBy("process_month").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(feed).alias("feed"), "process_month", "rows"))
    if not frames:
        return spark.createDataFrame([], "feed string, process_month string, rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def standardized_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per month of each insert-only stored table, read back from the written table."""
    loader, scope = _full_load(spark, tables_dir, "append")
    return _month_counts(spark, loader, scope, False)


def standardized_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per month of each upsert stored table, read back from the written table."""
    loader, scope = _full_load(spark, tables_dir, "overwrite")
    return _month_counts(spark, loader, scope, True)


def standardized_scan(spark: SparkSession, tables_dir: str, feed: str = "gauge_readings") -> DataFrame:
    """A feed's stored table read back, typed by its contract; no table reads as no rows."""
    loader, scope = _full_load(spark, tables_dir, "scan", [feed])
    contract = scope.catalog.contracts[feed]
    stored = read_stored(spark, loader.target, contract)
    if stored is None:
        return spark.createDataFrame([], contract.stored_schema())
    return stored


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected record of every feed with its reason, month and payload."""
    loader, _ = _full_load(spark, tables_dir, "quarantine")
    rejects = staged_rows(spark, loader.target).filter(
        F.col("outcome").isin("invalid", "dup_in_batch", "key_exists"))
    return rejects.select("file_uid", "line_no", F.col("feed").alias("tableName"),
                          F.col("outcome_reason").alias("failedReason"), "process_month", "payload")


def output_file_sizing(spark: SparkSession, tables_dir: str, max_records: int = 1_000_000) -> DataFrame:
    """Rows and files per (table, month) after all loads, files bounded by ``max_records``."""
    tables = read_feed_tables(spark, tables_dir)
    loader = Loader(spark, tables, LoadTarget(new_work_dir(spark, "sizing"), max_records))
    loader.run()
    scope = FeedScope(tables)
    frames = [read_quarantine(spark, loader.target).select(
        F.lit("quarantine").alias("table"), "process_month", F.col("_metadata.file_path").alias("f"))]
    for feed in scope.catalog.usable:
        stored = read_stored(spark, loader.target, scope.catalog.contracts[feed])
        if stored is not None:
            frames.append(stored.select(F.lit(feed).alias("table"), "process_month",
                                        F.col("_metadata.file_path").alias("f")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("table", "process_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("f").cast("bigint").alias("files"))


def retry_failed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows after a normal run, a reset of failed batches, and a second run."""
    tables = read_feed_tables(spark, tables_dir)
    scope = FeedScope(tables)
    loader, _ = _run(spark, tables, "retry", scope.catalog.usable)
    failed = tables.deliveries.filter(
        (F.col("marker") == "_ERROR") & F.col("batch_id").isNotNull()
        & F.col("feed").isin(*scope.catalog.usable))
    reset_failed(spark, loader.target, failed)
    loader.run(scope.catalog.usable)
    return final_stored(spark, loader.target)


def rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger after runs stopped at every step of a batch load, then one run to the end."""
    tables = read_feed_tables(spark, tables_dir)
    feeds = FeedScope(tables).catalog.usable
    loader = Loader(spark, tables, _target(spark, "rerun"))
    for step in ("staged", "quarantine", "table", "ledger"):
        loader.halt_after = step
        try:
            loader.run(feeds)
        except LoadInterrupted:
            pass
    loader.halt_after = None
    loader.run(feeds)
    latest = latest_states(read_ledger(spark, loader.target))
    return _ledger_report(latest)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows after streaming every ready batch in delivery order."""
    from feedgate.streaming.incremental import stream_load
    tables = read_feed_tables(spark, tables_dir)
    target = _target(spark, "stream")
    stream_load(spark, tables, target, feeds=FeedScope(tables).catalog.usable)
    return final_stored(spark, target)


def sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urgent flag and notice time of valid repair orders, computed through SQL functions."""
    from feedgate.functions.sql import register_feed_views, register_functions
    scope = FeedScope.from_dir(spark, tables_dir)
    register_functions(spark, scope.catalog)
    register_feed_views(spark, scope)
    return spark.sql(
        "SELECT file_uid, line_no, to_boolean(`Urgent`) AS urgent, "
        "parse_timestamps(`Notice Time`, 'yyyy-MM-dd HH:mm:ss.SSS') AS notice_time "
        "FROM feed_repair_orders WHERE reason IS NULL")


__all__ = ["ingest_tables", "batch_ledger", "first_load", "merge_insert_only", "merge_upsert",
           "standardized_append", "standardized_overwrite", "standardized_scan",
           "quarantine_sink", "output_file_sizing", "retry_failed_batch", "rerun_after_stop",
           "incremental_load", "sql_functions", "final_stored", "staged_rows"]
