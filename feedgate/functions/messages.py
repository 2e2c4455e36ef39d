"""Rejection reasons.  Quarantine readers match on these texts, so they stay exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason texts, as quarantine consumers expect them.
WIDTH_MISMATCH = "Mismatch in the count of cols"
UNKNOWN_COLUMN_PREFIX = "CSV template failure:Col not in schema : "
NULL_KEY_PREFIX = "PK is null : "
TYPE_MISMATCH_PREFIX = "CSV template failure:Data type mismatch for "
DUPLICATE_IN_BATCH = "Duplicate record failure in raw"
KEY_ALREADY_STORED = "Duplicate record failure"
MISSING_FORMAT_PREFIX = "format is not set in the schema for "


def unknown_column(name: Column) -> Column:
    return F.concat(F.lit(UNKNOWN_COLUMN_PREFIX), name)


def null_key(name: Column) -> Column:
    return F.concat(F.lit(NULL_KEY_PREFIX), name)


def type_expected(name: Column, col_type: Column, fmt: Column) -> Column:
    """'... for <name> expected <type>'; temporal types also name their format."""
    expected = F.when(col_type.isin("timestamp", "date"),
                      F.concat(col_type, F.lit(" "), F.coalesce(fmt, F.lit("")))).otherwise(col_type)
    return F.concat(F.lit(TYPE_MISMATCH_PREFIX), name, F.lit(" expected "), expected)


def type_mismatch(name: Column, col_type: Column, fmt: Column, value: Column) -> Column:
    """'... for <name> expected <type> got <value>'."""
    return F.concat(type_expected(name, col_type, fmt), F.lit(" got "), value)


def unknown_type(col_type: Column, header: Column) -> Column:
    return F.concat(F.lit("CSV template failure:datatype Some(("), col_type,
                    F.lit(",)) not found for : "), header, F.lit(" in the schema provided"))


def missing_format(header: Column) -> Column:
    return F.concat(F.lit(MISSING_FORMAT_PREFIX), header)


def unknown_feed(feed: Column) -> Column:
    return F.concat(feed, F.lit(" not found in the schema"))
