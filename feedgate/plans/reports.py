"""Read-only reports over delivered feeds, each a function of (spark, tables_dir).

Every report reads the feed tables in ``tables_dir`` (catalog_columns, deliveries,
delivery_files, delivery_records) and returns a lazy DataFrame.  They share one scope:
records of read files in ready batches of usable feeds, validated and classified as a
loader run over all ready batches in read order would classify them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.functions import checks, messages
from feedgate.operators import conform
from feedgate.operators import headers as header_ops
from feedgate.operators import validate as validate_ops
from feedgate.operators.classify import OUTCOMES, batch_counts
from feedgate.plans.scope import FeedScope, with_month
from feedgate.sources.catalog import read_catalog_json
from feedgate.sources.tables import daily_run_order, process_month, read_feed_tables, ready_batches


def _scope(spark: SparkSession, tables_dir: str, **kw) -> FeedScope:
    return FeedScope.from_dir(spark, tables_dir, **kw)


# -- contracts and batches ----------------------------------------------------------------

def contract_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's authoritative contract, one row per column."""
    return _scope(spark, tables_dir).contract.drop("entry")


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract faults: unknown types, missing or bad formats, keyless and unknown feeds."""
    return _scope(spark, tables_dir).findings


def catalog_json_rows(spark: SparkSession, catalog_path: str) -> DataFrame:
    """Per-column contract rows of a catalog JSON file."""
    return read_catalog_json(spark, catalog_path)


def ready_batch_scan(spark: SparkSession, tables_dir: str, feeds: list[str] | None = None,
                     cutoff: str | None = None) -> DataFrame:
    """Batches ready to load, with their read order."""
    t = read_feed_tables(spark, tables_dir)
    return ready_batches(t.deliveries, feeds, cutoff).drop("dir_name")


def process_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month partition every row of a ready batch lands in."""
    t = read_feed_tables(spark, tables_dir)
    return ready_batches(t.deliveries).select(
        "batch_uid", "feed", "batch_id", process_month(F.col("batch_id")).alias("process_month"))


# -- headers --------------------------------------------------------------------------------

def file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each read file's normalized header, its width and unknown names."""
    return _scope(spark, tables_dir).headers.select(
        "feed", "batch_id", "file_uid", "names", "width", "contract_width", "unknown_names")


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalized name of every header position of every read file."""
    t = read_feed_tables(spark, tables_dir)
    files = header_ops.read_files(t.files, ready_batches(t.deliveries))
    files = files.withColumn("names", F.transform("header", header_ops.normalize_name))
    return header_ops.header_positions(files).select("file_uid", "position", "raw", "name")


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output column name of every header position of files of usable feeds."""
    sc = _scope(spark, tables_dir)
    named = header_ops.rename_map(sc.usable_headers, sc.usable_contract)
    return named.select("file_uid", "position", "name", F.col("out").alias("out_name"))


def check_column_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose header width differs from the contract reject all their records."""
    sc = _scope(spark, tables_dir)
    return sc.usable_headers.select(
        "file_uid", "width", "contract_width",
        F.when(F.col("width") != F.col("contract_width"), F.lit(messages.WIDTH_MISMATCH))
         .alias("message"))


def check_unknown_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names the feed's contract does not know."""
    sc = _scope(spark, tables_dir)
    named = header_ops.rename_map(sc.usable_headers, sc.usable_contract)
    return named.filter(~F.col("known")).select(
        "file_uid", "position", "name", messages.unknown_column(F.col("name")).alias("message"))


def mixed_header_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose read files carry different headers, each file judged by its own."""
    sc = _scope(spark, tables_dir)
    per_batch = sc.usable_headers.groupBy("feed", "batch_id").agg(
        F.size(F.collect_set("names")).cast("int").alias("header_variants"),
        F.count(F.lit(1)).cast("int").alias("files"))
    per_batch = per_batch.filter(F.col("header_variants") >= 2)
    valid = sc.records.join(per_batch.select("feed", "batch_id"), ["feed", "batch_id"], "left_semi").groupBy(
        "feed", "batch_id").agg(F.count_if(F.col("reason").isNull()).cast("bigint").alias("valid_records"))
    return per_batch.join(
        valid, ["feed", "batch_id"], "left").select(
        "feed", "batch_id", "header_variants", "files",
        F.coalesce("valid_records", F.lit(0)).cast("bigint").alias("valid_records"))


# -- validation -----------------------------------------------------------------------------

def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded record with its first validation failure, or null."""
    return _scope(spark, tables_dir).records.select(
        "feed", "batch_id", "file_uid", "line_no", "reason")


def wide_feed_validation(spark: SparkSession, tables_dir: str,
                         feed: str = "track_defects") -> DataFrame:
    """Validation of one wide feed at full volume."""
    sc = _scope(spark, tables_dir, feeds=[feed])
    return sc.records.filter(F.col("feed") == feed).select(
        "file_uid", "line_no", "batch_id", "reason")


def split_valid_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each loaded record goes on to casting (valid) or to quarantine."""
    return _scope(spark, tables_dir).records.select(
        "file_uid", "line_no", F.col("reason").isNull().alias("valid"))


def check_key_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a null key cell, naming the first such column in file order."""
    recs = _scope(spark, tables_dir).records
    nulls = F.filter("cells", lambda c: c["pk"] & validate_ops.cell_value(c).isNull())
    first = F.get(nulls, 0)["name"]
    return recs.select("file_uid", "line_no", first.alias("name")).filter(
        F.col("name").isNotNull()).select(
        "file_uid", "line_no", "name", messages.null_key(F.col("name")).alias("message"))


def _type_check(col_type: str):
    def report(spark: SparkSession, tables_dir: str) -> DataFrame:
        sc = _scope(spark, tables_dir)
        return validate_ops.typed_cells(sc.records, col_type, sc.typed_formats).drop("fmt")
    report.__name__ = f"check_{col_type}"
    report.__doc__ = f"Every non-null {col_type} cell with the loader's verdict and message."
    return report


check_int = _type_check("int")
check_long = _type_check("long")
check_double = _type_check("double")
check_decimal = _type_check("decimal")
check_boolean = _type_check("boolean")
check_timestamp = _type_check("timestamp")
check_date = _type_check("date")


# -- typed views ------------------------------------------------------------------------------

def cast_to_contract(spark: SparkSession, tables_dir: str,
                     feed: str = "repair_orders") -> DataFrame:
    """Valid records of one feed cast to the contract's types under output names."""
    sc = _scope(spark, tables_dir)
    return conform.cast_to_contract(sc.records, sc.catalog.contracts[feed], "file_uid", "line_no")


def to_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boolean cells that are null or accepted, converted; null stays null."""
    return conform.boolean_cells(_scope(spark, tables_dir).records)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted timestamp and date cells read as instants by the lenient parser."""
    sc = _scope(spark, tables_dir)
    tf = sc.typed_formats
    cells = validate_ops.typed_cells(sc.records, "timestamp", tf).unionByName(
        validate_ops.typed_cells(sc.records, "date", tf))
    fmts = [f for t, f in tf if t in checks.TEMPORAL_TYPES and f]
    return cells.filter("accepted").select(
        "file_uid", "line_no", "name",
        conform.parse_any("value", "fmt", fmts).alias("value"))


def output_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column order and types of each stored table and of the quarantine table."""
    sc = _scope(spark, tables_dir)
    c = sc.usable_contract
    first_out = c.groupBy("feed", "out_name").agg(F.min("position").alias("position"))
    cols = c.join(first_out, ["feed", "out_name", "position"])
    dtype = (F.when(F.col("col_type").isin("string", "timestamp", "date"), F.lit("string"))
             .when(F.col("col_type") == "long", F.lit("bigint"))
             .when(F.col("col_type") == "decimal", F.concat(F.lit("decimal("), F.col("fmt"), F.lit(")")))
             .otherwise(F.col("col_type")))
    order = Window.partitionBy("feed").orderBy("position")
    body = cols.select(F.col("feed").alias("table"),
                       (F.row_number().over(order) + 1).cast("int").alias("position"),
                       F.col("out_name").alias("column"), dtype.alias("data_type"))
    n = body.groupBy("table").agg(F.max("position").alias("n"))
    lineage = n.select("table", F.lit(1).alias("position"), F.lit("ingestionheader").alias("column"),
                       F.lit("struct<sourceFileLocation:string,ingestionTime:bigint>").alias("data_type"))
    month = n.select("table", (F.col("n") + 1).cast("int").alias("position"),
                     F.lit("process_month").alias("column"), F.lit("string").alias("data_type"))
    quarantine = spark.createDataFrame(
        [("quarantine", 1, "ingestionheader",
          "struct<sourceFileLocation:string,ingestionTime:bigint,failedReason:string,tableName:string>"),
         ("quarantine", 2, "payload", "map<string,string>"),
         ("quarantine", 3, "process_month", "string")],
        "table string, position int, column string, data_type string")
    return body.unionByName(lineage).unionByName(month).unionByName(quarantine)


# -- classification -------------------------------------------------------------------------

def classify_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one outcome per loaded record."""
    c = _scope(spark, tables_dir).classified()
    return c.select("feed", "batch_id", "file_uid", "line_no", "outcome",
                    F.col("outcome_reason").alias("reason"))


def dedup_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving record of each key within each batch: first by (file_name, line_no)."""
    c = _scope(spark, tables_dir).classified()
    return c.filter("survivor").select("feed", "batch_id", "file_uid", "line_no")


def reject_batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records that lose in-batch deduplication, naming their survivor."""
    c = _scope(spark, tables_dir).classified()
    return c.filter(F.col("outcome") == "dup_in_batch").select(
        "feed", "batch_id", "file_uid", "line_no",
        F.col("first.file_uid").alias("survivor_file_uid"),
        F.col("first.line_no").alias("survivor_line_no"),
        F.col("outcome_reason").alias("reason"))


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row identity of each valid record, its display text, and the key's first record."""
    sc = _scope(spark, tables_dir)
    c = sc.classified(with_spec=True)
    return c.filter("valid").select(
        "feed", "file_uid", "line_no", validate_ops.key_text(sc.typed_formats).alias("key_text"),
        F.col("key_first.file_uid").alias("first_file_uid"),
        F.col("key_first.line_no").alias("first_line_no"))


def flag_existing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch survivors whose key is already stored from an earlier batch."""
    c = _scope(spark, tables_dir).classified()
    return c.filter("survivor").select(
        "feed", "batch_id", "file_uid", "line_no",
        F.col("outcome").isin("key_exists", "updated").alias("exists"))


def reject_existing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only: survivors whose key is already stored, quarantined."""
    c = _scope(spark, tables_dir).classified()
    return c.filter(F.col("outcome") == "key_exists").select(
        "feed", "batch_id", "file_uid", "line_no", F.col("outcome_reason").alias("reason"))


def new_keys_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only: survivors whose key was never stored, with their month partition."""
    c = _scope(spark, tables_dir).classified()
    return with_month(c.filter((F.col("outcome") == "inserted") & ~F.col("upsert"))).select(
        "feed", "batch_id", "file_uid", "line_no", "process_month")


def _upsert_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = batch_counts(_scope(spark, tables_dir).classified())
    return counts.filter(F.col("upsert") & (F.col("valid_rows") > 0))


def retain_unreplaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert: stored rows a batch keeps because the batch does not replace their key."""
    b = _upsert_batches(spark, tables_dir)
    return b.select("feed", "batch_id", "stored_before",
                    (F.col("stored_before") - F.col("updated")).alias("retained"),
                    F.col("updated").alias("replaced"))


def union_retained_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert: retained stored rows plus the batch's survivors, matched by column name."""
    b = _upsert_batches(spark, tables_dir)
    incoming = F.col("inserted") + F.col("updated")
    return b.select("feed", "batch_id", incoming.alias("incoming"),
                    (F.col("stored_before") - F.col("updated") + incoming).alias("rows_after"))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and stage: raw, valid, each outcome and stored rows after the batch."""
    sc = _scope(spark, tables_dir)
    counts = batch_counts(sc.classified())
    batches = sc.usable_ready.select("feed", "batch_id", "read_order")
    full = batches.join(counts.drop("upsert"), ["feed", "batch_id", "read_order"], "left")
    running = Window.partitionBy("feed").orderBy("read_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    full = full.withColumn("stored_after",
                           F.sum(F.coalesce("inserted", F.lit(0))).over(running).cast("bigint"))
    stages = [("raw", "raw"), ("valid", "valid_rows")] + [(o, o) for o in OUTCOMES] + \
        [("stored_after", "stored_after")]
    melted = full.select("feed", "batch_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("outcome"),
                 F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias("rows"))
        for name, col in stages])).alias("s"))
    return melted.select("feed", "batch_id", "s.outcome", "s.rows").filter(F.col("rows") > 0)


def reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why records fail, per feed and kind of reason (the failing value cut off)."""
    c = _scope(spark, tables_dir).classified().filter(F.col("outcome_reason").isNotNull())
    kind = F.when(F.col("valid"), F.col("outcome_reason")).otherwise(F.col("reason_kind"))
    return c.groupBy("feed", kind.alias("reason_kind")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def stage_samples(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The first n records of each batch before casting, after casting and before writing.

    A ``row_number() <= n`` filter lets Spark keep only n rows per batch in each task
    before the shuffle, so a huge batch never reaches one task whole.
    """
    c = _scope(spark, tables_dir).classified()
    order = Window.partitionBy("feed", "batch_id").orderBy("file_name", "line_no")

    def first_n(df: DataFrame) -> DataFrame:
        return df.select("feed", "batch_id", "file_uid", "line_no",
                         F.row_number().over(order).cast("int").alias("rank")).filter(
            F.col("rank") <= n)
    valid = first_n(c.filter("valid"))
    written = first_n(c.filter(F.col("outcome").isin("inserted", "updated")))
    stages = [valid.withColumn("stage", F.lit("before_cast")),
              valid.withColumn("stage", F.lit("after_cast")),
              written.withColumn("stage", F.lit("before_write"))]
    out = stages[0].unionByName(stages[1]).unionByName(stages[2])
    return out.select("feed", "batch_id", "stage", "rank", "file_uid", "line_no")


def payload_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected record's data as a map from output name to text, nulls kept."""
    sc = _scope(spark, tables_dir)
    c = sc.classified(with_spec=True).filter(F.col("outcome").isin("invalid", "dup_in_batch", "key_exists"))
    return c.select("file_uid", "line_no",
                    validate_ops.payload(sc.typed_formats, F.col("valid")).alias("payload"))


def lineage_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source file location and load time of every loaded or rejected record."""
    sc = _scope(spark, tables_dir)
    return sc.classified().select("file_uid", "line_no", sc.lineage().alias("ingestionheader"))


def reject_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure reason and table name of every rejected record."""
    c = _scope(spark, tables_dir).classified()
    return c.filter(F.col("outcome").isin("invalid", "dup_in_batch", "key_exists")).select(
        "file_uid", "line_no", F.col("outcome_reason").alias("failedReason"),
        F.col("feed").alias("tableName"))


# -- stored rows under other load orders ---------------------------------------------------

def _stored_rows(classified: DataFrame) -> DataFrame:
    return with_month(classified.filter("stored")).select(
        "feed", "batch_id", "file_uid", "line_no", "process_month")


def upsert_restamp_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert rows when every upsert moves all stored rows into the current batch's month."""
    sc = _scope(spark, tables_dir)
    c = sc.classified()
    counts = batch_counts(c).filter(F.col("upsert") & (F.col("valid_rows") > 0))
    last = counts.groupBy("feed").agg(F.max_by("batch_id", "read_order").alias("last_batch"))
    rows = c.filter(F.col("upsert") & F.col("stored")).join(last, "feed")
    return rows.select("feed", "batch_id", "file_uid", "line_no",
                       process_month(F.col("last_batch")).alias("process_month"))


def scheduled_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows after one loader run per UTC day over the batches delivered that day.

    A batch loads in the run of the day it was delivered, after the batches delivered on
    earlier days; within a run batches load by ascending id.  So a late batch loads after
    batches with higher ids.  The load order is ranked on the (small) batch table.
    """
    t = read_feed_tables(spark, tables_dir)
    sc = FeedScope(t, batches_override=daily_run_order(ready_batches(t.deliveries)))
    return _stored_rows(sc.classified())
