"""Outcomes of valid records: duplicate in batch, key already stored, inserted or updated.

Loading batches one after another in a load order is equivalent to one set-based pass:

* among a batch's valid records with one key, the first by (file_name, line_no) survives
  and the others are ``dup_in_batch``;
* a survivor whose key had a survivor in an earlier batch is ``key_exists`` (insert-only)
  or ``updated`` (upsert); the first survivor of a key is ``inserted``;
* the stored row of a key is its first survivor (insert-only) or its last (upsert).

The pass pre-aggregates the first record per (feed, key, batch) with a map-side partial
aggregate, so a hot key collapses to one row per task before the shuffle, ranks the
batches of each key on that small frame, and joins it back once.  The join is a plain
equi-join that AQE's skew handling can split; invalid records take part with keys that
spread them evenly instead of piling up on a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions import messages

OUTCOMES = ("invalid", "dup_in_batch", "key_exists", "inserted", "updated")


def _record_order() -> Column:
    return F.struct("file_name", "line_no", "file_uid")


def classify(records: DataFrame, order: str = "read_order",
             prior_keys: DataFrame | None = None) -> DataFrame:
    """Add ``outcome``, ``outcome_reason``, survivor and stored-row columns.

    ``records`` needs feed, upsert, file_uid, file_name, line_no, reason, key and the load
    order column ``order`` (one value per batch of a feed, starting at 1).  ``prior_keys``
    (feed, key) are keys already stored before the first batch.
    """
    df = records.withColumn("valid", F.col("reason").isNull())
    firsts = (df.filter("valid").groupBy("feed", "key", order)
              .agg(F.min(_record_order()).alias("first")))
    if prior_keys is not None:
        first_type = firsts.schema["first"].dataType
        order_type = firsts.schema[order].dataType
        firsts = firsts.unionByName(prior_keys.select(
            "feed", "key", F.lit(0).cast(order_type).alias(order),
            F.lit(None).cast(first_type).alias("first")))
    by_key = Window.partitionBy("feed", "key")
    firsts = firsts.select(
        "feed", F.col("key").alias("jkey"), order, "first",
        F.min(order).over(by_key).alias("first_order"),
        F.max(order).over(by_key).alias("last_order"),
        F.min_by("first", order).over(by_key).alias("key_first"),
        F.lit(True).alias("valid"))
    spread = F.array(F.col("file_uid").cast("string"), F.col("line_no").cast("string"))
    df = df.withColumn("jkey", F.when(F.col("valid"), F.col("key")).otherwise(spread))
    joined = df.join(firsts, ["feed", "valid", "jkey", order], "left").drop("jkey")
    survivor = F.col("valid") & (_record_order() == F.col("first"))
    outcome = (F.when(~F.col("valid"), F.lit("invalid"))
               .when(~survivor, F.lit("dup_in_batch"))
               .when(F.col(order) == F.col("first_order"), F.lit("inserted"))
               .when(F.col("upsert"), F.lit("updated"))
               .otherwise(F.lit("key_exists")))
    reason = (F.when(~F.col("valid"), F.col("reason"))
              .when(~survivor, F.lit(messages.DUPLICATE_IN_BATCH))
              .when((F.col(order) != F.col("first_order")) & ~F.col("upsert"),
                    F.lit(messages.KEY_ALREADY_STORED)))
    stored = survivor & F.when(F.col("upsert"), F.col(order) == F.col("last_order")) \
        .otherwise(F.col(order) == F.col("first_order"))
    return joined.select(
        "*", outcome.alias("outcome"), reason.alias("outcome_reason"),
        survivor.alias("survivor"), F.coalesce(stored, F.lit(False)).alias("stored"))


def batch_counts(classified: DataFrame, order: str = "read_order") -> DataFrame:
    """Per batch: raw, valid and per-outcome counts, and stored rows before and after."""
    def n(cond):
        return F.count_if(cond).cast("bigint")
    per_batch = classified.groupBy("feed", "upsert", "batch_id", order).agg(
        F.count(F.lit(1)).cast("bigint").alias("raw"),
        n(F.col("valid")).alias("valid_rows"),
        *[n(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    running = Window.partitionBy("feed").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_batch = per_batch.withColumn("stored_after", F.sum("inserted").over(running).cast("bigint"))
    return per_batch.withColumn("stored_before", (F.col("stored_after") - F.col("inserted")).cast("bigint"))
