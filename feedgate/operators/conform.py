"""Typed projections: cast valid records to a feed's contract, and typed cell views.

Casting is one flat ``select`` per feed with literal types (a wide contract stays one
projection, never a ``withColumn`` loop).  Cells are taken by header name through the
file's ``perm`` array, so a file with its columns in another order yields the same row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions import checks, temporal
from feedgate.operators.validate import cell_value
from feedgate.sources.catalog import FeedContract


def contract_cell(position: int) -> Column:
    """The record's text under contract column ``position`` (1-based), null if absent."""
    return F.get(F.col("fields"), F.get(F.col("perm"), F.lit(position - 1)))


def cells_in_contract_order() -> Column:
    """The record's texts as an array with one entry per contract column."""
    return F.transform("perm", lambda position: F.get(F.col("fields"), position))


def typed_columns(contract: FeedContract, cell: Callable[[int], Column] = contract_cell) -> list[Column]:
    """Every contract column under its output name, cast as the contract says.

    ``cell`` gives the text of the contract column at a position.
    """
    return [checks.cast_value(cell(c.position), c.col_type, c.fmt).alias(c.out_name)
            for c in contract.output_columns]


def cast_to_contract(records: DataFrame, contract: FeedContract, *keep: str) -> DataFrame:
    """Valid records of one feed as typed rows; temporal columns stay text."""
    rows = records.filter((F.col("feed") == contract.feed) & F.col("reason").isNull())
    return rows.select(*keep, *typed_columns(contract))


def boolean_cells(records: DataFrame) -> DataFrame:
    """Cells under boolean columns that are null or accepted, with their boolean value."""
    picked = F.filter(
        F.transform("cells", lambda c: F.struct(c["name"].alias("name"),
                                                cell_value(c).alias("value"),
                                                c["typ"].alias("typ"))),
        lambda x: (x["typ"] == "boolean")
        & (x["value"].isNull() | x["value"].rlike(checks.BOOLEAN_PATTERN)))
    cells = records.select("file_uid", "line_no", F.explode(picked).alias("c"))
    return cells.select("file_uid", "line_no", F.col("c.name").alias("name"),
                        checks.to_boolean(F.col("c.value")).alias("value"))


def parse_any(value_column: str, fmt_column: str, formats: Iterable[str]) -> Column:
    """Lenient parse of a named column when the format varies per row."""
    return F.expr(temporal.parse_any_sql(f"`{value_column}`", f"`{fmt_column}`", formats))
