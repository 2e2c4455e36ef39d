"""Per-file headers: normalization, matching against the contract, and the per-file spec.

Every file is judged by its own header.  A file's spec lists, for each of its positions,
the contract column that name maps to (or that it maps to none), so records can be
validated and cast without knowing the file's column order in advance.  All of this is
file-level data, far smaller than the records it describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.checks import jvm_trim


def normalize_name(name: Column) -> Column:
    """Trim characters at or below U+0020 from both ends, then turn '.' into '_'."""
    return F.regexp_replace(jvm_trim(name), r"\.", "_")


def read_files(files: DataFrame, batches: DataFrame) -> DataFrame:
    """Files a CSV scan reads: a header line and a name ending in upper-case ``.CSV``."""
    readable = files.filter(F.col("header").isNotNull() & F.col("file_name").endswith(".CSV"))
    return readable.join(batches, "batch_uid")


def file_headers(files: DataFrame, batches: DataFrame, contract: DataFrame) -> DataFrame:
    """One row per read file of the given batches whose feed has a contract."""
    per_feed = contract.groupBy("feed").agg(
        F.collect_set("header").alias("contract_headers"),
        F.first("width").alias("contract_width"))
    fh = read_files(files, batches).join(per_feed, "feed")
    names = F.transform("header", normalize_name)
    fh = fh.withColumn("names", names)
    return fh.select(
        "*",
        F.size("names").cast("int").alias("width"),
        F.size(F.filter("names", lambda n: ~F.array_contains("contract_headers", n)))
         .cast("int").alias("unknown_names"))


def header_faults(headers: DataFrame, contract: DataFrame) -> DataFrame:
    """Files whose header breaks the contract, with their unnamed, unknown and missing columns.

    Columns in another order are no fault.
    """
    agreed = contract.groupBy("feed").agg(F.array_distinct(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "header"))), lambda c: c["header"])).alias("agreed"))
    faults = headers.join(agreed, "feed").select(
        "file_uid", "feed", "batch_id",
        F.size(F.filter("names", lambda n: n == "")).cast("int").alias("unnamed"),
        F.filter("names", lambda n: (n != "") & ~F.array_contains("agreed", n)).alias("unknown"),
        F.array_except("agreed", "names").alias("missing"))
    return faults.where((F.col("unnamed") > 0) | (F.size("unknown") > 0) | (F.size("missing") > 0))


def header_positions(headers: DataFrame) -> DataFrame:
    """One row per (file, position) with the raw and normalized name."""
    return headers.select(
        "feed", "batch_id", "file_uid",
        F.posexplode(F.arrays_zip(F.col("header").alias("raw"), F.col("names").alias("name")))
         .alias("pos0", "h")).select(
        "feed", "batch_id", "file_uid", (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("h.raw").alias("raw"), F.col("h.name").alias("name"), "pos0")


def first_by_header(contract: DataFrame) -> DataFrame:
    """The contract column each header maps to: the first by position when repeated."""
    first = contract.groupBy("feed", "header").agg(F.min("position").alias("position"))
    return contract.join(first, ["feed", "header", "position"])


def rename_map(headers: DataFrame, contract: DataFrame) -> DataFrame:
    """Output name of every header position: the contract's, else spaces turned into '_'."""
    pos = header_positions(headers)
    cols = first_by_header(contract).select(
        "feed", F.col("header").alias("name"), "out_name", "col_type", "is_pk", "fmt",
        F.col("position").alias("cpos"), "key_position")
    j = pos.join(cols, ["feed", "name"], "left")
    return j.select(
        "*",
        F.col("cpos").isNotNull().alias("known"),
        F.coalesce(F.col("out_name"), F.regexp_replace("name", " ", "_")).alias("out"))


def file_specs(headers: DataFrame, contract: DataFrame) -> DataFrame:
    """One row per read file with the arrays that drive validation and casting.

    * ``cells``: per file position (0-based ``pos0``) the name, whether the contract knows
      it, key flag, type, format and output name;
    * ``key_cells``: the file positions of the key columns, in contract key order;
    * ``payload_cells``: positions whose output name appears first at that position.
    """
    named = rename_map(headers, contract)
    cell = F.struct(
        F.col("pos0").cast("int").alias("pos0"), F.col("name"), F.col("known"),
        F.coalesce(F.col("is_pk"), F.lit(False)).alias("pk"),
        F.col("col_type").alias("typ"), F.col("fmt"), F.col("out"),
        F.col("cpos").cast("int").alias("cpos"), F.col("key_position").cast("int").alias("kpos"))
    cells = named.groupBy("file_uid").agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    nkeys = contract.groupBy("feed").agg(
        F.coalesce(F.max("key_position"), F.lit(0)).cast("int").alias("nkeys"),
        F.max("position").cast("int").alias("ncols"))
    spec = headers.join(cells, "file_uid").join(nkeys, "feed")

    def key_cell(k):
        matching = F.filter("cells", lambda c: c["kpos"] == k)
        return F.when(F.size(matching) > 0, F.array_min(matching))

    # Keyless contracts never load (they are contract faults), so nkeys >= 1 in practice.
    key_cells = F.transform(F.sequence(F.lit(1), F.greatest(F.col("nkeys"), F.lit(1))), key_cell)
    payload_cells = F.filter("cells", lambda c: ~F.exists(
        "cells", lambda d: (d["out"] == c["out"]) & (d["pos0"] < c["pos0"])))
    # perm[k-1]: the first file position holding contract column k, or null if absent.
    perm = F.transform(F.sequence(F.lit(1), F.col("ncols")), lambda k: F.array_min(
        F.transform(F.filter("cells", lambda c: c["cpos"] == k), lambda c: c["pos0"])))
    return spec.select("*", key_cells.alias("key_cells"), payload_cells.alias("payload_cells"),
                       perm.alias("perm"))
