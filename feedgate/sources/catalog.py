"""The contract catalog: which columns a feed has, their types, keys, output names and merge mode.

The catalog is configuration of fixed size (one row per contract column), so after the
table-level resolution below it is collected once to the driver and turned into column
expressions; record data never travels that way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.functions import checks, messages

CATALOG_COLUMNS = ["entry", "feed", "upsert", "position", "header", "col_type", "is_pk",
                   "out_name", "fmt"]

# The JSON layout of a catalog file: {"tables": [{name, isOwerwrite, cols: [...]}]}.
CATALOG_JSON_SCHEMA = T.StructType([
    T.StructField("tables", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("isOwerwrite", T.BooleanType()),
        T.StructField("cols", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("colType", T.StringType()),
            T.StructField("isPK", T.BooleanType()),
            T.StructField("hiveName", T.StringType()),
            T.StructField("format", T.StringType()),
        ]))),
    ]))),
])


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per column of each table object of a catalog JSON file (which may span lines)."""
    raw = spark.read.schema(CATALOG_JSON_SCHEMA).option("multiLine", True).json(path)
    tables = raw.select(F.posexplode("tables").alias("t_idx", "t"))
    cols = tables.select(
        (F.col("t_idx") + 1).cast("int").alias("entry"),
        F.col("t.name").alias("feed"),
        F.col("t.isOwerwrite").alias("upsert"),
        F.posexplode("t.cols").alias("c_idx", "c"))
    return cols.select(
        "entry", "feed", "upsert",
        (F.col("c_idx") + 1).cast("int").alias("position"),
        F.col("c.name").alias("header"),
        F.col("c.colType").alias("col_type"),
        F.col("c.isPK").alias("is_pk"),
        F.col("c.hiveName").alias("out_name"),
        F.col("c.format").alias("fmt"))


def contract_table(catalog: DataFrame) -> DataFrame:
    """Each feed's authoritative contract: the entry with the lowest number naming it.

    Later entries for the same feed are ignored entirely.  ``key_position`` ranks the key
    columns in position order; ``width`` counts the distinct headers.
    """
    cat = catalog.select(*CATALOG_COLUMNS).dropDuplicates(["entry", "position"])
    first = cat.groupBy("feed").agg(F.min("entry").alias("entry"))
    contract = cat.join(first, ["feed", "entry"])
    by_feed = Window.partitionBy("feed")
    keys_so_far = Window.partitionBy("feed").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return contract.select(
        "feed", "upsert", "position", "header", "col_type", "is_pk", "out_name", "fmt",
        F.when(F.col("is_pk"), F.sum(F.col("is_pk").cast("int")).over(keys_so_far))
         .cast("int").alias("key_position"),
        F.size(F.collect_set("header").over(by_feed)).cast("int").alias("width"),
        "entry")


def check_contract(contract: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Contract faults found before any data is read.  One row per finding."""
    typ, fmt, header = F.col("col_type"), F.col("fmt"), F.col("header")
    unknown_type = contract.filter(~typ.isin(*checks.KNOWN_TYPES)).select(
        "feed", "header", F.lit("unknown_type").alias("finding"),
        messages.unknown_type(typ, header).alias("message"))
    missing_format = contract.filter(
        typ.isin(*checks.FORMATTED_TYPES) & (fmt.isNull() | (fmt == ""))).select(
        "feed", "header", F.lit("missing_format").alias("finding"),
        messages.missing_format(header).alias("message"))
    p = F.regexp_extract(fmt, checks.DECIMAL_FORMAT_PATTERN, 1)
    s = F.regexp_extract(fmt, checks.DECIMAL_FORMAT_PATTERN, 2)
    good_decimal = (p != "") & (s.try_cast("int") <= p.try_cast("int")) & (p.try_cast("int") <= 38)
    bad_format = contract.filter(
        (typ == "decimal") & fmt.isNotNull() & (fmt != "") & ~F.coalesce(good_decimal, F.lit(False))
    ).select("feed", "header", F.lit("bad_format").alias("finding"),
             F.concat(F.lit("decimal format "), fmt, F.lit(" is not p,s for "), header).alias("message"))
    no_key = contract.groupBy("feed").agg(F.max(F.col("is_pk").cast("int")).alias("k")) \
        .filter(F.col("k") == 0).select(
            "feed", F.lit(None).cast("string").alias("header"), F.lit("no_key").alias("finding"),
            F.concat(F.lit("no primary key column is set in the schema for "), F.col("feed"))
             .alias("message"))
    out = unknown_type.unionByName(missing_format).unionByName(bad_format).unionByName(no_key)
    if deliveries is not None:
        known = contract.select("feed").distinct()
        unknown_feed = deliveries.select("feed").distinct().join(known, "feed", "left_anti").select(
            "feed", F.lit(None).cast("string").alias("header"), F.lit("unknown_feed").alias("finding"),
            messages.unknown_feed(F.col("feed")).alias("message"))
        out = out.unionByName(unknown_feed)
    return out


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    header: str
    col_type: str
    is_pk: bool
    out_name: str
    fmt: str | None
    key_position: int | None

    @property
    def spark_type(self) -> T.DataType:
        if self.col_type == "int":
            return T.IntegerType()
        if self.col_type == "long":
            return T.LongType()
        if self.col_type == "double":
            return T.DoubleType()
        if self.col_type == "boolean":
            return T.BooleanType()
        if self.col_type == "decimal":
            return checks.decimal_type(self.fmt)
        return T.StringType()


@dataclass(frozen=True)
class FeedContract:
    feed: str
    upsert: bool
    columns: tuple[ColumnSpec, ...]
    width: int

    @property
    def keys(self) -> list[ColumnSpec]:
        return sorted((c for c in self.columns if c.is_pk), key=lambda c: c.key_position)

    @property
    def output_columns(self) -> list[ColumnSpec]:
        """Contract columns in position order, first column of each output name only."""
        seen, out = set(), []
        for c in self.columns:
            if c.out_name not in seen:
                seen.add(c.out_name)
                out.append(c)
        return out

    def stored_schema(self) -> T.StructType:
        fields = [T.StructField("ingestionheader", LINEAGE_TYPE)]
        fields += [T.StructField(c.out_name, c.spark_type) for c in self.output_columns]
        fields.append(T.StructField("process_month", T.StringType()))
        return T.StructType(fields)


LINEAGE_TYPE = T.StructType([
    T.StructField("sourceFileLocation", T.StringType()),
    T.StructField("ingestionTime", T.LongType()),
])

QUARANTINE_HEADER_TYPE = T.StructType([
    T.StructField("sourceFileLocation", T.StringType()),
    T.StructField("ingestionTime", T.LongType()),
    T.StructField("failedReason", T.StringType()),
    T.StructField("tableName", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("ingestionheader", QUARANTINE_HEADER_TYPE),
    T.StructField("payload", T.MapType(T.StringType(), T.StringType())),
    T.StructField("process_month", T.StringType()),
])


@dataclass
class Catalog:
    """Driver-side view of the resolved contracts and their findings."""
    contracts: dict[str, FeedContract]
    findings: dict[str, list[str]] = field(default_factory=dict)
    feed_order: list[str] = field(default_factory=list)

    @property
    def usable(self) -> list[str]:
        return [f for f in self.feed_order if f in self.contracts and f not in self.findings]

    def typed_formats(self) -> set[tuple[str, str | None]]:
        return {(c.col_type, c.fmt) for fc in self.contracts.values() for c in fc.columns}


def load_catalog(contract: DataFrame, findings: DataFrame | None = None) -> Catalog:
    """Collect the (fixed-size) resolved contract into a driver-side model."""
    rows = contract.orderBy("entry", "position").collect()
    by_feed: dict[str, list] = {}
    entries: dict[str, int] = {}
    for r in rows:
        by_feed.setdefault(r["feed"], []).append(r)
        entries[r["feed"]] = r["entry"]
    contracts = {}
    for feed, rs in by_feed.items():
        cols = tuple(ColumnSpec(r["position"], r["header"], r["col_type"], bool(r["is_pk"]),
                                r["out_name"], r["fmt"], r["key_position"]) for r in rs)
        contracts[feed] = FeedContract(feed, bool(rs[0]["upsert"]), cols, rs[0]["width"])
    found: dict[str, list[str]] = {}
    if findings is not None:
        for r in findings.select("feed", "finding").collect():
            found.setdefault(r["feed"], []).append(r["finding"])
    order = sorted(contracts, key=lambda f: entries[f])
    return Catalog(contracts, found, order)
