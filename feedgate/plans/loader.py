"""The loader: load every pending batch of the listed feeds into stored tables.

All pending batches of the listed feeds load in one set-based pass:

1. contracts are checked before any data is read; a feed with a finding fails its first
   pending batch and stops the run, leaving later batches and feeds untouched;
2. the records are read once, validated and classified against the keys already stored;
3. the classified frame is **staged**, one partition per feed, with its set of batches in a
   folder of its own, which cuts lineage; a restart first finishes this load as it was
   staged, and only then takes up batches that have become ready since;
4. rejects are published to the shared quarantine and accepted rows to each feed's
   month-partitioned ORC table: insert-only feeds append files, upsert feeds rewrite only
   the months that gain or lose rows, from staged contents;
5. the ledger is written last, so a batch counts as loaded only once all its outputs are.

Publishing moves staged files into place under names derived from the staging folder,
skipping names already present, so a rerun after a stop at any point publishes every
row exactly once.

If classifying breaks, half of the batches are tried, then half of what is left, until one batch
breaks alone.  It has published nothing; it is recorded as failed, and the run stops.  Batches
before it are loaded.

The staged frames stay as the log of all loaded records, from which batches can be taken back and
earlier states of a table read (see :mod:`feedgate.plans.corrections`).
"""

from __future__ import annotations

import time
import uuid
import warnings
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.operators import conform
from feedgate.operators import validate as validate_ops
from feedgate.plans.months import MONTH, month_sizes, months_staged, replace_months, stage_months, write_sized
from feedgate.plans.scope import FeedScope
from feedgate.sources import fs
from feedgate.sources.catalog import QUARANTINE_SCHEMA, FeedContract
from feedgate.sources.tables import FeedTables, process_month, ready_batches

LEDGER_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("batch_uid", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("dir_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("run_seq", T.LongType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("invalid", T.LongType()),
    T.StructField("dup_in_batch", T.LongType()),
    T.StructField("key_exists", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()),
])
COUNT_COLUMNS = ["raw_rows", "invalid", "dup_in_batch", "key_exists", "inserted", "updated"]
FEEDS_AT_ONCE = 4
FILED_WITH = "filed_with"  # numbers the batches whose new rows share files
REJECTS = ("invalid", "dup_in_batch", "key_exists")

# Classified records of a load.  ``row`` holds the cells in contract order of each record that won its
# batch's key, whether it was stored or not.
STAGED_SCHEMA = (
    "batch_uid bigint, batch_id string, file_uid bigint, line_no int, file_name string, key array<string>,"
    " outcome string, outcome_reason string, stored boolean, load_order int, failed_name string,"
    " staged_seq bigint, process_month string,"
    " ingestionheader struct<sourceFileLocation:string,ingestionTime:bigint>,"
    " payload map<string,string>, row array<string>, feed string")


class LoadInterrupted(RuntimeError):
    """Raised when a run is asked to stop after a step."""


@dataclass(frozen=True)
class LoadTarget:
    """Where a loader writes: stored tables, quarantine, ledger and staging."""
    root: str
    max_records_per_file: int = 1_000_000

    def table(self, feed: str) -> str:
        return f"{self.root}/tables/{feed}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"

    @property
    def corrections(self) -> str:
        return f"{self.root}/_corrections"


def read_ledger(spark: SparkSession, target: LoadTarget) -> DataFrame:
    if not fs.list_dir(spark, target.ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(target.ledger)


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """The classified records of one load."""
    return spark.read.schema(STAGED_SCHEMA).parquet(f"{folder}/classified")


def latest_states(ledger: DataFrame) -> DataFrame:
    """The latest ledger row of every batch."""
    return ledger.groupBy("batch_uid").agg(F.max_by(F.struct(*ledger.columns), "run_seq").alias("l")) \
        .select("l.*")


def reset_failed(spark: SparkSession, target: LoadTarget, batches: DataFrame) -> None:
    """Move failed batches back to ready: the next run loads them again."""
    ledger = read_ledger(spark, target)
    seq = (ledger.agg(F.max("run_seq")).first()[0] or 0) + 1
    rows = batches.select("feed", F.col("batch_uid").cast("bigint"), "batch_id", "dir_name",
                          F.lit("reset").alias("state"), F.lit(seq).cast("bigint").alias("run_seq"),
                          *[F.lit(0).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    rows.coalesce(1).write.mode("append").parquet(target.ledger)


def read_stored(spark: SparkSession, target: LoadTarget, contract: FeedContract) -> DataFrame | None:
    """The feed's stored table typed by its contract, or None when absent or empty.

    Corrupt-file skipping is never applied here: a stored table must read whole.
    """
    path = target.table(contract.feed)
    if not fs.glob(spark, f"{path}/process_month=*/*.orc"):
        return None
    return (spark.read.schema(contract.stored_schema()).option("ignoreCorruptFiles", "false")
            .orc(path))


def stored_key(contract: FeedContract) -> F.Column:
    """Key text array of stored typed rows, equal to the key of the records they came from."""
    parts = []
    for c in contract.keys:
        col = F.col(c.out_name)
        if c.col_type == "double":
            col = F.when(col == 0.0, F.lit(0.0)).otherwise(col)
        parts.append(col.cast("string"))
    return F.array(*parts)


def typed_rows(contract: FeedContract, records: DataFrame, places: tuple[str, ...] = MONTH) -> DataFrame:
    """Logged records as rows of the feed's stored table."""
    return records.select(
        "ingestionheader", *conform.typed_columns(contract, lambda position: F.get("row", F.lit(position - 1))),
        *places)


def stage_rows(spark: SparkSession, target: LoadTarget, contract: FeedContract, keys: DataFrame, new_rows: DataFrame,
               folder: str, restamped: str | None = None) -> None:
    """Stage the months of a stored table that change when ``new_rows`` replace all rows with ``keys``.

    ``restamped`` moves every row of the table into that month.
    """
    prior, contents = read_stored(spark, target, contract), new_rows
    sizes = month_sizes(new_rows)
    months = set(sizes)
    if prior is not None:
        keyed = prior.withColumn("key", stored_key(contract))
        lost = keyed if restamped else keyed.join(keys, "key", "left_semi")
        months |= {r[0] for r in lost.select("process_month").distinct().collect()}
        kept = keyed.filter(F.col("process_month").isin(*months)).join(keys, "key", "left_anti")
        contents = kept.select(*new_rows.columns).unionByName(new_rows)
        sizes += month_sizes(prior.filter(F.col("process_month").isin(*months)))
    if restamped:
        contents, sizes = contents.withColumn("process_month", F.lit(restamped)), Counter({restamped: sizes.total()})
    stage_months(contents, months, folder, target.max_records_per_file, sizes)


def each_feed(feeds: list[str], work: Callable[[str], None]) -> None:
    """Do the work of several feeds side by side: their tables are apart, and most of their jobs are small."""
    with ThreadPoolExecutor(FEEDS_AT_ONCE) as pool:
        list(pool.map(work, sorted(feeds)))


def reject_rows(records: DataFrame, places: tuple[str, ...] = MONTH) -> DataFrame:
    """Logged rejects as rows of the quarantine table."""
    return records.select(
        F.struct(F.col("ingestionheader.sourceFileLocation").alias("sourceFileLocation"),
                 F.col("ingestionheader.ingestionTime").alias("ingestionTime"),
                 F.col("outcome_reason").alias("failedReason"),
                 F.col("feed").alias("tableName")).alias("ingestionheader"),
        "payload", *places)


def finish_corrections(spark: SparkSession, target: LoadTarget) -> None:
    """Apply corrections that were staged whole but not finished, oldest first."""
    for folder in sorted(entry.path for entry in fs.list_dir(spark, target.corrections)):
        if fs.exists(spark, f"{folder}/_READY") and not fs.exists(spark, f"{folder}/_FINISHED"):
            apply_correction(spark, target, folder)


def apply_correction(spark: SparkSession, target: LoadTarget, folder: str) -> None:
    """Replace the staged months of tables and quarantine, then record the batches concerned."""
    for table in fs.list_dir(spark, f"{folder}/tables"):
        replace_months(spark, target.table(table.name), table.path)
    if months_staged(spark, f"{folder}/quarantine"):
        replace_months(spark, target.quarantine, f"{folder}/quarantine")
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger")
    if rows.join(read_ledger(spark, target), ["batch_uid", "run_seq"], "left_semi").isEmpty():
        rows.coalesce(1).write.mode("append").parquet(target.ledger)
    fs.write_text(spark, f"{folder}/_FINISHED", "", overwrite=True)


def _publish_files(spark: SparkSession, staged_out: str, dest: str, prefix: str) -> None:
    """Move written partition files into the months of ``dest`` under deterministic names; skip existing."""
    for part in fs.glob(spark, f"{staged_out}/process_month=*"):
        fs.mkdirs(spark, f"{dest}/{part.name}")

    def publish(f: fs.Entry) -> None:
        month, _, name = f.path.rsplit("/process_month=", 1)[1].partition("/")
        target = f"{dest}/process_month={month}/{prefix}-{name.replace('/', '-')}"
        if not fs.exists(spark, target) and not fs.rename(spark, f.path, target):
            raise OSError(f"could not publish {f.path} to {target}")

    fs.for_each(publish, [f for depth in ("", f"{FILED_WITH}=*/")
                          for f in fs.glob(spark, f"{staged_out}/process_month=*/{depth}*")
                          if not f.is_dir and not f.name.startswith((".", "_"))])


class Loader:
    """Loads pending batches of feed tables into a :class:`LoadTarget`."""

    def __init__(self, spark: SparkSession, tables: FeedTables, target: LoadTarget,
                 restamp: bool = False, marker_root: str | None = None, batches_a_load: int | None = None,
                 read_due_only: bool = False, batches_a_file: int | None = None):
        self.spark = spark
        self.tables = tables
        self.target = target
        self.restamp = restamp
        # Batch folders whose markers are renamed; feeds held as tables get marks beside the stored tables.
        self.marker_root = marker_root or f"{target.root}/_marks"
        # Batches that are published together; 1 writes the tables' state after every single batch.
        self.batches_a_load = batches_a_load
        # Read only the files of the batches that load, for runs that take up few of many batches.
        self.read_due_only = read_due_only
        # Batches whose appended rows may share a file, as if only these had been loaded together.
        self.batches_a_file = batches_a_file
        self.contracts: FeedScope | None = None  # resolved by the first run and kept for later ones
        self.run_seq = 0
        self.halt_after: str | None = None  # stop a run after a step, to exercise restarts

    @property
    def places(self) -> tuple[str, ...]:
        """The partitions into which appended rows are written."""
        return (*MONTH, FILED_WITH) if self.batches_a_file else MONTH

    def scope(self) -> FeedScope:
        self.contracts = self.contracts or FeedScope(self.tables)
        return self.contracts

    # -- pending batches ---------------------------------------------------------------
    def pending(self, feeds: list[str] | None, cutoff: str | None, ledger: DataFrame,
                batches: DataFrame | None = None,
                order_by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
        if batches is not None:
            ready = batches.select("batch_uid", "feed", "dir_name", "batch_id", "delivered_at")
        else:
            ready = ready_batches(self.tables.deliveries, feeds, cutoff).drop("read_order")
        latest = latest_states(ledger)
        done = latest.filter(F.col("state") != "reset").select("batch_uid")
        reset = latest.filter(F.col("state") == "reset").select("batch_uid")
        resets = self.tables.deliveries.join(reset, "batch_uid").filter(
            F.col("batch_id").isNotNull())
        if feeds is not None:
            resets = resets.filter(F.col("feed").isin(*feeds))
        resets = resets.select("batch_uid", "feed", "dir_name", "batch_id", "delivered_at")
        cand = ready.join(done, "batch_uid", "left_anti").unionByName(resets).dropDuplicates(["batch_uid"])
        order = Window.partitionBy("feed").orderBy(*order_by, "batch_uid")
        return cand.select("*", F.row_number().over(order).cast("int").alias("read_order"))

    # -- one run -----------------------------------------------------------------------
    def run(self, feeds: list[str] | None = None, cutoff: str | None = None,
            batches: DataFrame | None = None, order_by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
        """Load pending batches; return this run's ledger rows.

        ``batches`` (batch_uid, feed, dir_name, batch_id, delivered_at) replaces the ready
        batches of the deliveries; ``order_by`` sets the load order within each feed.
        """
        scope = self.scope()
        catalog = scope.catalog  # contract checks happen here, before any data is read
        listed = feeds if feeds is not None else catalog.feed_order
        finish_corrections(self.spark, self.target)
        ledger = read_ledger(self.spark, self.target)
        self.run_seq = (ledger.agg(F.max("run_seq")).first()[0] or 0) + 1
        pending = self.pending(listed, cutoff, ledger, batches, order_by)
        summary = {r["feed"]: r["first"] for r in pending.groupBy("feed").agg(
            F.min_by(F.struct("batch_uid", "batch_id", "dir_name"), "read_order").alias("first")
        ).collect()}
        written = [self._publish(scope, folder) for folder in self._open_loads()]
        for rows in written:
            pending = pending.join(rows.select("batch_uid"), "batch_uid", "left_anti")
        self.run_seq += len(written)  # new batches load after the finished ones
        due = [feed for feed in listed if feed in summary]
        faulty = next((feed for feed in due if feed not in catalog.usable), None)
        loading = due[:due.index(faulty)] if faulty else due
        rows, broken = self._load(scope, loading, pending.filter(F.col("feed").isin(*loading)), int(time.time()))
        written.extend(rows)
        if broken is None and faulty is not None:
            broken = (faulty, *summary[faulty])
        if broken is not None:
            written.append(self._record_failure(broken))
        return reduce(DataFrame.unionByName, written, self.spark.createDataFrame([], LEDGER_SCHEMA))

    def _record_failure(self, batch: tuple[str, int, str, str]) -> DataFrame:
        """Ledger row and folder marker of a failed batch: (feed, batch_uid, batch_id, dir_name)."""
        failed = self.spark.createDataFrame([(*batch, "failed", self.run_seq, 0, 0, 0, 0, 0, 0)], LEDGER_SCHEMA)
        failed.coalesce(1).write.mode("append").parquet(self.target.ledger)
        self._mark(failed, "_ERROR")
        return failed

    # -- one load ----------------------------------------------------------------------
    def _load(self, base: FeedScope, feeds: list[str], batches: DataFrame,
              load_time: int) -> tuple[list[DataFrame], tuple[str, int, str, str] | None]:
        """The ledger rows of the loaded batches, and the batch at which loading broke, if any.

        The feeds load in the order given.  After a break half of the range that broke is tried, so the
        batch at fault is found in few attempts; if the fault was gone by then, loading goes on.
        """
        place = F.array_position(F.array(*map(F.lit, feeds)), F.col("feed"))
        count, first, broken_to = batches.count(), 1, None
        rows: list[DataFrame] = []
        while first <= count:
            last = min(count, first + (self.batches_a_load or count) - 1)
            if broken_to is not None:
                last = first + max(1, (broken_to - first + 1) // 2) - 1
            part = batches
            if last - first + 1 < count:
                turn = F.row_number().over(Window.orderBy(place, "read_order"))
                part = batches.withColumn("turn", turn).where(F.col("turn").between(first, last)).drop("turn")
            try:
                folder = self.stage(base, feeds, part, load_time)
            except Exception as cause:
                if first < last:
                    broken_to = last
                    continue
                batch = part.select("feed", "batch_uid", "batch_id", "dir_name").first()
                warnings.warn(f"{batch['feed']}/{batch['dir_name']} failed to load: {cause}", stacklevel=2)
                return rows, tuple(batch)
            rows.append(self._publish(base, folder))
            first = last + 1
            broken_to = None if broken_to is None or first > broken_to else broken_to
        return rows, None

    def _open_loads(self) -> list[str]:
        """Staging folders of loads that were staged whole but not recorded as finished."""
        folders = [entry.path for entry in fs.list_dir(self.spark, self.target.staging)]
        return [path for path in sorted(folders) if fs.exists(self.spark, f"{path}/classified/_SUCCESS")
                and not fs.exists(self.spark, f"{path}/_FINISHED")]

    def _publish(self, base: FeedScope, staged_dir: str) -> DataFrame:
        """Publish a staged load to the quarantine, the tables and, last, the ledger."""
        spark, target = self.spark, self.target
        name = staged_dir.rsplit("/", 1)[1]
        batches = spark.read.parquet(f"{staged_dir}/batches")
        staged = read_staged(spark, staged_dir)
        if self.batches_a_file:
            feeds = F.array(*map(F.lit, base.catalog.feed_order))
            turn = F.row_number().over(Window.orderBy(F.array_position(feeds, F.col("feed")), "read_order"))
            staged = staged.join(F.broadcast(batches.select(
                "batch_uid", F.floor((turn - 1) / self.batches_a_file).alias(FILED_WITH))), "batch_uid")
        self.halt("staged")
        self._publish_quarantine(staged, staged_dir, name)
        self.halt("quarantine")
        each_feed([row["feed"] for row in batches.select("feed").distinct().collect()], lambda feed: self._publish_table(
            base.catalog.contracts[feed], staged.filter(F.col("feed") == feed), f"{staged_dir}/tables/{feed}", name))
        self.halt("table")
        counts = staged.groupBy("batch_uid").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            *[F.count_if(F.col("outcome") == o).alias(o)
              for o in ("invalid", "dup_in_batch", "key_exists", "inserted", "updated")])
        rows = batches.join(counts, "batch_uid", "left").select(
            "feed", F.col("batch_uid").cast("bigint"), "batch_id", "dir_name",
            F.lit("processed").alias("state"), F.lit(self.run_seq).cast("bigint").alias("run_seq"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS])
        # A load that stopped after its ledger rows only lacks the marks that follow.
        recorded = read_ledger(spark, target).where(F.col("run_seq") >= int(name.split("-")[0]))
        if recorded.join(batches.select("batch_uid"), "batch_uid", "left_semi").isEmpty():
            rows.coalesce(1).write.mode("append").parquet(target.ledger)
        self.halt("ledger")
        self._mark(rows, "_PROCESSED")
        fs.write_text(spark, f"{staged_dir}/_FINISHED", "", overwrite=True)
        return rows

    def stage(self, base: FeedScope, feeds: list[str], batches: DataFrame, load_time: int,
               root: str | None = None) -> str:
        """Classify the batches of ``feeds`` into a new staging folder, and return its path."""
        staged_dir = f"{root or self.target.staging}/{self.run_seq:08d}-{uuid.uuid4().hex[:8]}"
        # The load's number and time are data: as constants they would have every load compile its tasks anew.
        batches.withColumns({"staged_seq": F.lit(self.run_seq).cast("bigint"), "load_time": F.lit(load_time).cast("bigint")}) \
            .write.parquet(f"{staged_dir}/batches")
        stamped = self.spark.read.parquet(f"{staged_dir}/batches")
        stamps, batches = stamped.select("batch_uid", "staged_seq", "load_time"), stamped.drop("staged_seq", "load_time")
        tables = self.tables.of_batches(batches) if self.read_due_only else self.tables
        scope = FeedScope(tables, batches_override=batches)
        # The contract was resolved once for the run; reuse it instead of re-deriving it.
        scope.__dict__["contract"] = base.contract
        scope.__dict__["catalog"] = base.catalog
        scope.settle(f"{staged_dir}/checked")
        stored_keys = []
        for contract in (base.catalog.contracts[feed] for feed in feeds):
            if (prior := read_stored(self.spark, self.target, contract)) is not None:
                stored_keys.append(prior.select(F.lit(contract.feed).alias("feed"), stored_key(contract).alias("key")))
        prior_keys = reduce(DataFrame.unionByName, stored_keys).distinct() if stored_keys else None
        rejected = F.col("outcome").isin(*REJECTS)
        classified = scope.classified(with_spec=True, prior_keys=prior_keys).join(F.broadcast(stamps), "batch_uid").withColumns({
            "process_month": process_month(F.col("batch_id")),
            "ingestionheader": scope.lineage(F.col("load_time")),
            "payload": F.when(rejected, validate_ops.payload(scope.typed_formats, F.col("valid"))),
            "row": F.when(F.col("survivor"), conform.cells_in_contract_order())})
        out = classified.select(*[F.col(f.name).cast(f.dataType) for f in T.StructType.fromDDL(STAGED_SCHEMA)])
        out.write.option("compression", "zstd").partitionBy("feed").parquet(f"{staged_dir}/classified")
        return staged_dir

    def _publish_quarantine(self, staged: DataFrame, staged_dir: str, prefix: str) -> None:
        out_dir = f"{staged_dir}/quarantine_out"
        if not fs.exists(self.spark, f"{out_dir}/_SUCCESS"):
            rejects = reject_rows(staged.filter(F.col("outcome").isin(*REJECTS)), self.places)
            write_sized(rejects, out_dir, self.target.max_records_per_file, month_sizes(rejects, self.places), self.places)
        _publish_files(self.spark, out_dir, self.target.quarantine, prefix)

    def _publish_table(self, contract: FeedContract, staged: DataFrame, staged_dir: str,
                       tag: str) -> None:
        """Publish one feed's stored records; ``staged_dir`` is the feed's part of the staging folder."""
        spark, target = self.spark, self.target
        table = target.table(contract.feed)
        if not contract.upsert:
            new_rows = typed_rows(contract, staged.filter("stored"), self.places)
            out_dir = f"{staged_dir}/table_out"
            if not fs.exists(spark, f"{out_dir}/_SUCCESS"):
                write_sized(new_rows, out_dir, target.max_records_per_file, month_sizes(new_rows, self.places), self.places)
            _publish_files(spark, out_dir, table, f"{contract.feed}-{tag}")
            return
        self._publish_upsert(contract, staged, typed_rows(contract, staged.filter("stored")), staged_dir)

    def _publish_upsert(self, contract: FeedContract, staged: DataFrame, new_rows: DataFrame,
                        staged_dir: str) -> None:
        """Rewrite only the months that gain or lose rows, from staged contents."""
        if not months_staged(self.spark, staged_dir):
            keys, restamped = staged.filter("stored").select("key").distinct(), None
            if self.restamp:
                restamped = staged.filter("stored").agg(F.max_by("process_month", "load_order")).first()[0]
            stage_rows(self.spark, self.target, contract, keys, new_rows, staged_dir, restamped)
        replace_months(self.spark, self.target.table(contract.feed), staged_dir)

    def halt(self, step: str) -> None:
        if self.halt_after == step:
            raise LoadInterrupted(step)

    # -- markers -------------------------------------------------------------------------
    def _mark(self, ledger_rows: DataFrame, marker: str) -> None:
        """Show each batch's state in its folder: only the name of its marker file changes."""
        def mark(r: Row) -> None:
            folder = f"{self.marker_root}/{r['feed']}/{r['dir_name']}"
            found = [name for name in ("_SUCCESS", "_ERROR") if name != marker and fs.exists(self.spark, f"{folder}/{name}")]
            if found:
                if not fs.rename(self.spark, f"{folder}/{found[0]}", f"{folder}/{marker}"):
                    raise OSError(f"could not rename {folder}/{found[0]} to {marker}")
            elif not fs.exists(self.spark, f"{folder}/{marker}"):
                fs.write_text(self.spark, f"{folder}/{marker}", "")

        fs.for_each(mark, ledger_rows.select("feed", "dir_name").collect())


def quarantine_schema() -> T.StructType:
    return QUARANTINE_SCHEMA


__all__ = ["Loader", "LoadTarget", "read_ledger", "latest_states", "reset_failed", "read_stored"]
