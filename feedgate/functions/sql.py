"""SQL access: the boolean conversion, the lenient timestamp parser and row validation.

The functions are SQL-bodied temporary functions (no Python runs per row): Spark inlines
their bodies into the calling query, so a literal format argument folds into literal
patterns.  Each usable feed also gets a view ``feed_<name>`` with one column per header
name of its contract, the record identity and its validation reason.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedgate.functions import temporal
from feedgate.functions.checks import TEMPORAL_TYPES
from feedgate.sources.catalog import Catalog

TO_BOOLEAN_SQL = ("CREATE OR REPLACE TEMPORARY FUNCTION to_boolean(value STRING) RETURNS BOOLEAN "
                  "RETURN CASE lower(value) WHEN 'true' THEN true WHEN 'false' THEN false END")


def register_functions(spark: SparkSession, catalog: Catalog) -> None:
    """Register ``to_boolean(text)`` and ``parse_timestamps(text, format)``.

    ``parse_timestamps`` knows every temporal format the catalog uses; other formats give null.
    """
    spark.sql(TO_BOOLEAN_SQL)
    formats = sorted({f for t, f in catalog.typed_formats() if t in TEMPORAL_TYPES and f})
    body = temporal.parse_any_sql("value", "fmt", formats)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION parse_timestamps(value STRING, fmt STRING) "
              f"RETURNS TIMESTAMP RETURN {body}")


def register_feed_views(spark: SparkSession, scope) -> None:
    """One temporary view per usable feed: header-named cells, identity and reason."""
    from feedgate.operators.conform import contract_cell
    for feed in scope.catalog.usable:
        contract = scope.catalog.contracts[feed]
        seen, cells = set(), []
        for c in contract.columns:
            if c.header not in seen:
                seen.add(c.header)
                cells.append(contract_cell(c.position).alias(c.header))
        view = scope.records.filter(F.col("feed") == feed).select(
            "file_uid", "line_no", "batch_id", "reason", *cells)
        view.createOrReplaceTempView(f"feed_{feed}")
