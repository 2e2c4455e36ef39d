import os
import tempfile
from datetime import datetime

import pytest

from feedgate.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="feedgate-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 of the feed tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_feeds(spark, tmp_path_factory):
    """Folder of made-up feed tables: insert-only repair_orders and upserted fixes.

    The first batch of repair_orders arrives after its second one, and the last batch of
    fixes failed earlier.
    """
    time_format = "yyyy-MM-dd HH:mm:ss.SSS"
    catalog = [(1, "repair_orders", False, 1, "Order No", "int", True, "order_no", None),
               (1, "repair_orders", False, 2, "Urgent", "boolean", False, "urgent", None),
               (1, "repair_orders", False, 3, "Notice Time", "timestamp", False, "noticed", time_format),
               (1, "repair_orders", False, 4, "Size_m", "decimal", False, "size", "6,2"),
               (2, "fixes", True, 1, "Code", "string", True, "code", None),
               (2, "fixes", True, 2, "Cost", "double", False, "cost", None)]
    batches = [(1, "repair_orders", "2024010100", "_SUCCESS", 9), (2, "repair_orders", "2024020100", "_SUCCESS", 1),
               (3, "fixes", "2024010100", "_SUCCESS", 1), (4, "fixes", "2024020100", "_SUCCESS", 2),
               (5, "fixes", "2024030100", "_ERROR", 3)]
    files = [(10, 1, "a.CSV", [" Order No ", "Urgent", "Notice Time", "Size.m"]),
             (11, 1, "b.CSV", ["Order No", "Urgent", "Notice Time", "Length X"]),
             (12, 1, "c.CSV", ["Order No", "Urgent"]), (13, 1, "d.csv", ["Order No", "Urgent"]),
             (20, 2, "a.CSV", ["Size_m", "Order No", "Urgent", "Notice Time"]),
             (30, 3, "a.CSV", ["Code", "Cost"]), (40, 4, "a.CSV", ["Code", "Cost"]), (50, 5, "a.CSV", ["Code", "Cost"])]
    records = {10: [["007", "TRUE", "2024-01-02 03:04:05.006", "1.5"], ["7", "false", None, "2"],
                    [None, "true", None, None], ["8", "yes", None, None]],
               11: [["9", "true", None, "5"]], 12: [["9", "true"]],
               20: [["3", "+7", None, None], ["4", "9", None, "soon"], ["5", "10"]],
               30: [["a", "1"], ["b", "2"]], 40: [["a", "10"], ["c", "x"]], 50: [["b", "20"]]}
    folder = str(tmp_path_factory.mktemp("small-feeds"))
    for name, rows, schema in [
            ("catalog_columns", catalog, "entry int, feed string, upsert boolean, position int, header string,"
                                         " col_type string, is_pk boolean, out_name string, fmt string"),
            ("deliveries", [(uid, feed, f"process_date={batch}", batch, marker, datetime(2024, 3, day))
                            for uid, feed, batch, marker, day in batches],
             "batch_uid long, feed string, dir_name string, batch_id string, marker string, delivered_at timestamp"),
            ("delivery_files", files, "file_uid long, batch_uid long, file_name string, header array<string>"),
            ("delivery_records", [(uid, line, row) for uid, rows in records.items() for line, row in enumerate(rows, 1)],
             "file_uid long, line_no int, fields array<string>")]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
