"""Type rules for delivered text cells, as native column expressions.

The loader accepts values the way the JVM's own number parsers do, which differs from a
plain Spark cast (Spark trims blanks off ints and accepts ``inf``; the loader does not).
Acceptance is therefore a literal regular expression plus a range test through
``try_cast``; the value itself comes from the cast, which agrees with the JVM parser on
every text the expression accepts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from feedgate.functions import temporal

KNOWN_TYPES = ("string", "int", "long", "double", "decimal", "boolean", "timestamp", "date")
TEMPORAL_TYPES = ("timestamp", "date")
FORMATTED_TYPES = ("decimal", "timestamp", "date")

# An optional sign and ASCII digits, nothing else.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# The JVM floating-point literal grammar: NaN, Infinity, decimal or hexadecimal numbers
# with an optional f/F/d/D suffix.
DOUBLE_PATTERN = (r"\A[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                  r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z")
# A plain decimal number: no suffix, no hexadecimal, no NaN or Infinity.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
DECIMAL_FORMAT_PATTERN = r"\A([0-9]+),([0-9]+)\z"


def jvm_trim(value: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020, as the JVM's trim does."""
    return F.regexp_replace(value, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def decimal_type(fmt: str) -> DecimalType:
    p, s = (int(x) for x in fmt.split(","))
    return DecimalType(p, s)


def valid_decimal_format(fmt: str | None) -> bool:
    if fmt is None or "," not in fmt:
        return False
    p, _, s = fmt.partition(",")
    if not (p.isdigit() and s.isdigit()):
        return False
    return 0 <= int(s) <= int(p) <= 38


def int_ok(value: Column) -> Column:
    return value.rlike(INT_PATTERN) & value.try_cast("int").isNotNull()


def long_ok(value: Column) -> Column:
    return value.rlike(INT_PATTERN) & value.try_cast("bigint").isNotNull()


def double_ok(value: Column) -> Column:
    return jvm_trim(value).rlike(DOUBLE_PATTERN)


def decimal_ok(value: Column, fmt: str) -> Column:
    trimmed = jvm_trim(value)
    return trimmed.rlike(DECIMAL_PATTERN) & trimmed.try_cast(decimal_type(fmt)).isNotNull()


def boolean_ok(value: Column) -> Column:
    return value.rlike(BOOLEAN_PATTERN)


def accepts(value: Column, col_type: str, fmt: str | None) -> Column:
    """Acceptance of a non-null cell for a column whose type and format are known here."""
    if col_type == "string":
        return F.lit(True)
    if col_type == "int":
        return int_ok(value)
    if col_type == "long":
        return long_ok(value)
    if col_type == "double":
        return double_ok(value)
    if col_type == "decimal":
        return decimal_ok(value, fmt)
    if col_type == "boolean":
        return boolean_ok(value)
    if col_type in TEMPORAL_TYPES:
        return temporal.matches(value, fmt)
    raise ValueError(f"unknown column type {col_type!r}")


def accepts_any(value: Column, col_type: Column, fmt: Column,
                typed_formats: Iterable[tuple[str, str | None]]) -> Column:
    """Acceptance when type and format vary per cell.

    ``typed_formats`` lists the (type, format) pairs the contracts use; each becomes one
    branch with literal patterns, so no pattern is compiled per row.
    """
    expr = F.when(col_type == "string", F.lit(True))
    for typ in ("int", "long", "double", "boolean"):
        expr = expr.when(col_type == typ, accepts(value, typ, None))
    for typ, f in _formatted(typed_formats):
        expr = expr.when((col_type == typ) & (fmt == f), accepts(value, typ, f))
    return expr.otherwise(F.lit(False))


def _formatted(typed_formats: Iterable[tuple[str, str | None]]) -> list[tuple[str, str]]:
    out = set()
    for typ, f in typed_formats:
        if typ == "decimal" and valid_decimal_format(f):
            out.add((typ, f))
        elif typ in TEMPORAL_TYPES and f:
            out.add((typ, f))
    return sorted(out)


def cast_value(value: Column, col_type: str, fmt: str | None) -> Column:
    """The typed value of an accepted cell; temporal columns stay text."""
    if col_type == "int":
        return value.try_cast("int")
    if col_type == "long":
        return value.try_cast("bigint")
    if col_type == "double":
        return jvm_trim(value).try_cast("double")
    if col_type == "decimal":
        return jvm_trim(value).try_cast(decimal_type(fmt))
    if col_type == "boolean":
        return to_boolean(value)
    return value


def to_boolean(value: Column) -> Column:
    """'true'/'false' in any letter case; anything else, including null, is null."""
    low = F.lower(value)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def value_text(value: Column, col_type: Column, fmt: Column,
               typed_formats: Iterable[tuple[str, str | None]], for_key: bool = False) -> Column:
    """The cast value of an accepted cell written back as text.

    Ints without padding, doubles in the JVM's shortest form (``1.0E7``), decimals with
    exactly their scale, booleans in lower case; text and temporal values unchanged.
    With ``for_key`` a negative zero is written as zero, so text equality matches typed
    equality of key values.
    """
    dbl = jvm_trim(value).try_cast("double")
    if for_key:
        dbl = F.when(dbl == 0.0, F.lit(0.0)).otherwise(dbl)
    expr = F.when(col_type == "int", value.try_cast("int").cast("string"))
    expr = expr.when(col_type == "long", value.try_cast("bigint").cast("string"))
    expr = expr.when(col_type == "double", dbl.cast("string"))
    expr = expr.when(col_type == "boolean", to_boolean(value).cast("string"))
    for typ, f in _formatted(typed_formats):
        if typ == "decimal":
            expr = expr.when((col_type == typ) & (fmt == f),
                             jvm_trim(value).try_cast(decimal_type(f)).cast("string"))
    return expr.otherwise(value)
