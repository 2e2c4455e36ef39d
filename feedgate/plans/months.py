"""Replacing whole months of stored tables, safely across a stop.

New contents are staged first, with a plan of the months that change.  Each month then takes two
renames, the old folder out and the new one in, and every step can tell whether it was done.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedgate.sources import fs

ROWS_A_TASK = 500_000  # of one month, which a task holds in memory while it sorts them for writing


MONTH = ("process_month",)


def month_sizes(rows: DataFrame, by: tuple[str, ...] = MONTH) -> Counter[str]:
    """The number of rows of each month, or of each of the partitions ``by``."""
    return Counter(dict(rows.groupBy(F.concat_ws("/", *by)).agg(F.count(F.lit(1))).collect()))


def write_sized(df: DataFrame, path: str, max_records: int, sizes: Counter[str], by: tuple[str, ...] = MONTH) -> None:
    """Write month partitions, or the partitions ``by``, with at most ``max_records`` rows per file.

    ``sizes`` has the number of rows of each month, or more.  A large month is dealt to as many tasks as its
    rows need.  Compressed bytes, by which ``rebalance`` splits, say little about rows whose texts repeat.
    """
    if max(sizes.values(), default=0) > ROWS_A_TASK:
        # Each place gets tasks of its own, and small ones share a task as long as their rows fit.
        first, tasks, place, number, held = {}, {}, F.concat_ws("/", *by), 0, 0
        for name, rows in sorted(sizes.items(), key=lambda item: item[1]):
            if held and held + rows > ROWS_A_TASK:
                number, held = number + 1, 0
            first[name], tasks[name], held = number, max(1, -(-rows // ROWS_A_TASK)), held + rows
            number += tasks[name] - 1
        of_place = lambda found: F.element_at(F.create_map(*(F.lit(x) for pair in found.items() for x in pair)), place)
        # Maps have no hash; their entries do.
        values = [F.map_entries(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name) for f in df.schema]
        task = (of_place(first) + F.pmod(F.xxhash64(*values), of_place(tasks))).cast("int")
        dealt = df.repartitionById(number + 1, task)
    else:
        dealt = df.hint("rebalance", *by)
    dealt.write.mode("overwrite").option("maxRecordsPerFile", max_records).partitionBy(*by).orc(path)


def stage_months(contents: DataFrame, months: set[str], folder: str, max_records: int, sizes: Counter[str]) -> None:
    """Write the whole new contents of ``months`` to a staging folder; months without rows will vanish."""
    write_sized(contents, f"{folder}/new", max_records, sizes)
    plan_months(contents.sparkSession, months, folder)


def plan_months(spark: SparkSession, months: set[str], folder: str) -> None:
    """Note which of ``months`` were staged under ``new`` with rows; the others will vanish."""
    filled = [entry.name for entry in fs.glob(spark, f"{folder}/new/process_month=*")]
    emptied = {f"process_month={month}" for month in months} - set(filled)
    # The plan comes last: where it exists, the contents are complete.
    fs.write_text(spark, f"{folder}/plan.json", json.dumps({"filled": filled, "emptied": sorted(emptied)}), overwrite=True)


def months_staged(spark: SparkSession, folder: str) -> bool:
    return fs.exists(spark, f"{folder}/plan.json")


def replace_months(spark: SparkSession, table: str, folder: str) -> None:
    """Put staged months in place of a table's; the old ones go to the staging folder."""
    plan = json.loads(fs.read_text(spark, f"{folder}/plan.json"))
    fs.mkdirs(spark, f"{folder}/old")
    fs.mkdirs(spark, table)
    for month in plan["filled"] + plan["emptied"]:
        new, old, current = f"{folder}/new/{month}", f"{folder}/old/{month}", f"{table}/{month}"
        filled = month in plan["filled"]
        if filled and not fs.exists(spark, new):
            continue  # an earlier attempt got past this month
        if fs.exists(spark, current):
            _move(spark, current, old)
        if filled:
            _move(spark, new, current)


def _move(spark: SparkSession, source: str, target: str) -> None:
    if not fs.rename(spark, source, target):
        raise OSError(f"could not move {source} to {target}")
