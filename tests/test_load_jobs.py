"""Load jobs over two small made-up feeds, with the expected rows written out."""

from datetime import datetime

import pytest

from feedgate.plans import loads

ORDERS, FIXES = "repair_orders", "fixes"
JAN, FEB, MARCH = "2024010100", "2024020100", "2024030100"
INSERTED, UPSERTED = [(10, 1, "202401"), (20, 3, "202402")], [(30, 2, "202401"), (40, 1, "202402")]
LEDGER = [(ORDERS, JAN, "processed", 6, 4, 1, 0, 1, 0), (ORDERS, FEB, "processed", 3, 1, 0, 1, 1, 0),
          (FIXES, JAN, "processed", 2, 0, 0, 0, 2, 0), (FIXES, FEB, "processed", 2, 1, 0, 0, 0, 1)]
ROWS = "file_uid, line_no, process_month"

EXPECTED = {
    "ingest_tables": ("*", LEDGER),
    "rerun_after_stop": ("*", LEDGER),
    "batch_ledger": ("batch_uid, state", [(1, "processed"), (2, "processed"), (3, "processed"), (4, "processed"), (5, "failed")]),
    "first_load": (ROWS, [(10, 1, "202401"), (30, 1, "202401"), (30, 2, "202401")]),
    "merge_insert_only": (ROWS, INSERTED),
    "merge_upsert": (ROWS, UPSERTED),
    "retry_failed_batch": (ROWS, [*INSERTED, (40, 1, "202402"), (50, 1, "202403")]),
    # The late first batch of repair_orders finds its key stored.
    "incremental_load": (ROWS, [(20, 1, "202402"), (20, 3, "202402"), *UPSERTED]),
    "standardized_append": ("*", [(ORDERS, "202401", 1), (ORDERS, "202402", 1)]),
    "standardized_overwrite": ("*", [(FIXES, "202401", 1), (FIXES, "202402", 1)]),
    "output_file_sizing": ("*", [("quarantine", "202401", 5, 1), ("quarantine", "202402", 3, 1), (ORDERS, "202401", 1, 1),
                                 (ORDERS, "202402", 1, 1), (FIXES, "202401", 1, 1), (FIXES, "202402", 1, 1)]),
    "quarantine_sink": ("file_uid, line_no, tableName, process_month, payload['order_no']", [
        (10, 2, ORDERS, "202401", "7"), (10, 3, ORDERS, "202401", None), (10, 4, ORDERS, "202401", "8"),
        (11, 1, ORDERS, "202401", "9"), (12, 1, ORDERS, "202401", "9"), (20, 1, ORDERS, "202402", "7"),
        (20, 2, ORDERS, "202402", "9"), (40, 2, FIXES, "202402", None)]),
    "sql_functions": ("*", [(10, 1, True, datetime(2024, 1, 2, 3, 4, 5, 6000)), (10, 2, False, None), (20, 1, None, None),
                            (20, 3, None, None)]),
}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, small_feeds, name):
    columns, expected = EXPECTED[name]
    assert rows_of(getattr(loads, name)(spark, small_feeds).selectExpr(*columns.split(", "))) == sorted(expected, key=str)


def test_stored_table_is_typed(spark, small_feeds):
    stored = loads.standardized_scan(spark, small_feeds, "repair_orders")
    assert dict(stored.dtypes)["size"] == "decimal(6,2)"
    assert rows_of(stored.selectExpr("order_no", "urgent", "noticed", "cast(size as string)", "process_month")) == [
        (10, None, None, "5.00", "202402"), (7, True, "2024-01-02 03:04:05.006", "1.50", "202401")]
