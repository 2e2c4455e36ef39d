"""Record validation: each record's first failure in file column order, or none.

The checks run inside one projection of native expressions: a higher-order ``transform``
walks the file's spec (one entry per header position) next to the record's fields, so a
record of any width and any column order is judged by its own file's header, with
literal regular expressions only and no Python in the data path.

Order of decisions: a file whose header width differs from the contract rejects every
record.  Otherwise, scanning names in file order, the first name with a failure decides:
an unknown name, a null key cell, or a non-null cell that fails its type.  String cells
and null non-key cells always pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions import checks, messages


def cell_value(cell: Column) -> Column:
    """The record's field under a spec entry; fields beyond a short record are null."""
    return F.get(F.col("fields"), cell["pos0"])


def _failure(kind: Column, message: Column, name: Column | None = None) -> Column:
    if name is None:
        name = F.lit(None).cast("string")
    return F.struct(kind.alias("kind"), message.alias("message"), name.alias("name"))


def cell_failure(cell: Column, typed_formats: Iterable[tuple[str, str | None]]) -> Column:
    """(kind, message) of a cell's failure, or null.  ``kind`` is the message without the
    trailing ' got <value>' of a type mismatch."""
    value = cell_value(cell)
    unknown = messages.unknown_column(cell["name"])
    null_key = messages.null_key(cell["name"])
    expected = messages.type_expected(cell["name"], cell["typ"], cell["fmt"])
    name = cell["name"]
    return (F.when(~cell["known"], _failure(unknown, unknown, name))
            .when(value.isNull(), F.when(cell["pk"], _failure(null_key, null_key, name)))
            .when(~checks.accepts_any(value, cell["typ"], cell["fmt"], typed_formats),
                  _failure(expected, F.concat(expected, F.lit(" got "), value), name)))


def record_failure(typed_formats: Iterable[tuple[str, str | None]]) -> Column:
    """First failure (kind, message) of a record, or null.

    Needs columns ``fields``, ``cells``, ``width`` and ``contract_width``.
    """
    formats = list(typed_formats)
    failures = F.filter(F.transform("cells", lambda c: cell_failure(c, formats)),
                        lambda m: m.isNotNull())
    width = F.lit(messages.WIDTH_MISMATCH)
    return (F.when(F.col("width") != F.col("contract_width"), _failure(width, width))
            .otherwise(F.get(failures, 0)))


def record_reason(typed_formats: Iterable[tuple[str, str | None]]) -> Column:
    """First failure message of a record, or null."""
    return record_failure(typed_formats)["message"]


def record_key(typed_formats: Iterable[tuple[str, str | None]], for_key: bool = True) -> Column:
    """The record's key values, cast and written back as text, in contract key order.

    Text equality of these arrays is equality of the typed values: ints lose padding and
    signs, doubles and decimals are normalized, and temporal keys stay exact text.
    """
    formats = list(typed_formats)
    return F.transform("key_cells", lambda k: checks.value_text(
        cell_value(k), k["typ"], k["fmt"], formats, for_key=for_key))


def key_text(typed_formats: Iterable[tuple[str, str | None]]) -> Column:
    """Display form of the key: the cast values as text joined with '@'."""
    return F.array_join(record_key(typed_formats, for_key=False), "@")


def payload(typed_formats: Iterable[tuple[str, str | None]], as_cast: Column) -> Column:
    """Map of output name to text for a rejected record, nulls kept.

    Invalid records carry their original text; records rejected after casting carry the
    cast value written as text.
    """
    formats = list(typed_formats)
    keys = F.transform("payload_cells", lambda c: c["out"])
    values = F.transform("payload_cells", lambda c: F.when(
        as_cast, checks.value_text(cell_value(c), c["typ"], c["fmt"], formats))
        .otherwise(cell_value(c)))
    return F.map_from_arrays(keys, values)


def typed_cells(records: DataFrame, col_type: str,
                typed_formats: Iterable[tuple[str, str | None]]) -> DataFrame:
    """One row per non-null cell under a contract column of ``col_type``, with its verdict."""
    formats = list(typed_formats)
    picked = F.filter(
        F.transform("cells", lambda c: F.struct(
            c["name"].alias("name"), cell_value(c).alias("value"),
            c["typ"].alias("typ"), c["fmt"].alias("fmt"))),
        lambda x: (x["typ"] == col_type) & x["value"].isNotNull())
    cells = records.select("file_uid", "line_no", F.explode(picked).alias("c"))
    v, typ, fmt = F.col("c.value"), F.col("c.typ"), F.col("c.fmt")
    ok = checks.accepts_any(v, typ, fmt, formats)
    return cells.select(
        "file_uid", "line_no", F.col("c.name").alias("name"), v.alias("value"),
        ok.alias("accepted"),
        F.when(~ok, messages.type_mismatch(F.col("c.name"), typ, fmt, v)).alias("message"),
        fmt.alias("fmt"))
