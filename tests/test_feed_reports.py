"""Every report over two small made-up feeds, with the expected rows written out."""

from datetime import datetime
from decimal import Decimal

import pytest

from feedgate.plans import reports

JAN, FEB = "2024010100", "2024020100"
WIDTH = "Mismatch in the count of cols"
UNKNOWN = "CSV template failure:Col not in schema : Length X"
MISMATCH = "CSV template failure:Data type mismatch for "
TIME = "Notice Time expected timestamp yyyy-MM-dd HH:mm:ss.SSS"
REPEATED, STORED = "Duplicate record failure in raw", "Duplicate record failure"
NOTICED = "2024-01-02 03:04:05.006"

# file_uid, line_no, outcome and reason of every record that is loaded or rejected.
OUTCOMES = [(10, 1, "inserted", None), (10, 2, "dup_in_batch", REPEATED), (10, 3, "invalid", "PK is null : Order No"),
            (10, 4, "invalid", MISMATCH + "Urgent expected boolean got yes"), (11, 1, "invalid", UNKNOWN),
            (12, 1, "invalid", WIDTH), (20, 1, "key_exists", STORED),
            (20, 2, "invalid", MISMATCH + TIME + " got soon"), (20, 3, "inserted", None),
            (30, 1, "inserted", None), (30, 2, "inserted", None), (40, 1, "updated", None),
            (40, 2, "invalid", MISMATCH + "Cost expected double got x")]
REJECTS = [row for row in OUTCOMES if row[3]]
COLUMNS = {10: ["Order No", "Urgent", "Notice Time", "Size_m"], 11: ["Order No", "Urgent", "Notice Time", "Length X"],
           12: ["Order No", "Urgent"], 20: ["Size_m", "Order No", "Urgent", "Notice Time"],
           30: ["Code", "Cost"], 40: ["Code", "Cost"]}
OUT_NAMES = {"Order No": "order_no", "Urgent": "urgent", "Notice Time": "noticed", "Size_m": "size",
             "Length X": "Length_X", "Code": "code", "Cost": "cost"}


def feed_of(file_uid):
    return "repair_orders" if file_uid < 30 else "fixes"


def batch_of(file_uid):
    return FEB if file_uid in (20, 40) else JAN


def place(file_uid, line_no):
    return feed_of(file_uid), batch_of(file_uid), file_uid, line_no


def positions(value):
    return [(uid, k, value(name)) for uid, names in COLUMNS.items() for k, name in enumerate(names, 1)]


EXPECTED = {
    "ready_batch_scan": ("batch_uid, read_order", [(1, 1), (2, 2), (3, 1), (4, 2)]),
    "process_months": ("batch_uid, process_month", [(1, "202401"), (2, "202402"), (3, "202401"), (4, "202402")]),
    "contract_table": ("feed, position, out_name, key_position, width", [
        ("repair_orders", 1, "order_no", 1, 4), ("repair_orders", 2, "urgent", None, 4),
        ("repair_orders", 3, "noticed", None, 4), ("repair_orders", 4, "size", None, 4),
        ("fixes", 1, "code", 1, 2), ("fixes", 2, "cost", None, 2)]),
    "file_headers": ("file_uid, names, width, contract_width, unknown_names", [
        (uid, names, len(names), 4 if uid < 30 else 2, int(uid == 11)) for uid, names in COLUMNS.items()]),
    "normalize_headers": ("file_uid, position, name", positions(str)),
    "rename_columns": ("file_uid, position, out_name", positions(OUT_NAMES.get)),
    "check_column_count": ("file_uid, message", [(uid, WIDTH if uid == 12 else None) for uid in COLUMNS]),
    "check_unknown_column": ("*", [(11, 4, "Length X", UNKNOWN)]),
    "check_key_not_null": ("*", [(10, 3, "Order No", "PK is null : Order No")]),
    "mixed_header_batch": ("*", [("repair_orders", JAN, 3, 3, 2)]),
    "validate_rows": ("*", [(*place(f, n), r if o == "invalid" else None) for f, n, o, r in OUTCOMES]),
    "split_valid_invalid": ("*", [(f, n, o != "invalid") for f, n, o, _ in OUTCOMES]),
    "cast_to_contract": ("*", [(10, 1, 7, True, NOTICED, Decimal("1.50")), (10, 2, 7, False, None, Decimal("2.00")),
                               (20, 1, 7, None, None, Decimal("3.00")), (20, 3, 10, None, None, Decimal("5.00"))]),
    "to_boolean": ("file_uid, line_no, value", [(10, 1, True), (10, 2, False), (10, 3, True), (11, 1, True), (12, 1, True),
                                                (20, 1, None), (20, 2, None), (20, 3, None)]),
    "parse_timestamps": ("*", [(10, 1, "Notice Time", datetime(2024, 1, 2, 3, 4, 5, 6000))]),
    "classify_rows": ("*", [(*place(f, n), o, r) for f, n, o, r in OUTCOMES]),
    "dedup_in_batch": ("file_uid, line_no", [(10, 1), (20, 1), (20, 3), (30, 1), (30, 2), (40, 1)]),
    "reject_batch_duplicates": ("*", [(*place(10, 2), 10, 1, REPEATED)]),
    "composite_key": ("file_uid, line_no, key_text, first_file_uid, first_line_no", [
        (10, 1, "7", 10, 1), (10, 2, "7", 10, 1), (20, 1, "7", 10, 1), (20, 3, "10", 20, 3),
        (30, 1, "a", 30, 1), (30, 2, "b", 30, 2), (40, 1, "a", 30, 1)]),
    "flag_existing_keys": ("file_uid, line_no, exists", [(10, 1, False), (20, 1, True), (20, 3, False),
                                                         (30, 1, False), (30, 2, False), (40, 1, True)]),
    "reject_existing_keys": ("*", [(*place(20, 1), STORED)]),
    "new_keys_only": ("*", [(*place(10, 1), "202401"), (*place(20, 3), "202402")]),
    "retain_unreplaced": ("*", [("fixes", JAN, 0, 0, 0), ("fixes", FEB, 2, 1, 1)]),
    "union_retained_incoming": ("*", [("fixes", JAN, 2, 2), ("fixes", FEB, 1, 2)]),
    "load_counts": ("*", [(feed, batch, stage, n) for feed, batch, counts in [
        ("repair_orders", JAN, dict(raw=6, valid=2, invalid=4, dup_in_batch=1, inserted=1, stored_after=1)),
        ("repair_orders", FEB, dict(raw=3, valid=2, invalid=1, key_exists=1, inserted=1, stored_after=2)),
        ("fixes", JAN, dict(raw=2, valid=2, inserted=2, stored_after=2)),
        ("fixes", FEB, dict(raw=2, valid=1, invalid=1, updated=1, stored_after=2))] for stage, n in counts.items()]),
    "reason_counts": ("*", [(feed_of(f), r.split(" got ")[0], 1) for f, _, _, r in REJECTS]),
    "stage_samples": ("batch_id, stage, rank, file_uid, line_no", [
        (batch_of(f), stage, 1, f, 1) for f in (10, 20, 30, 40) for stage in ("before_cast", "after_cast")] + [
        (JAN, "before_write", 1, 10, 1), (FEB, "before_write", 1, 20, 3), (JAN, "before_write", 1, 30, 1),
        (FEB, "before_write", 1, 40, 1)]),
    "payload_map": ("*", [
        (10, 2, dict(order_no="7", urgent="false", noticed=None, size="2.00")),
        (10, 3, dict(order_no=None, urgent="true", noticed=None, size=None)),
        (10, 4, dict(order_no="8", urgent="yes", noticed=None, size=None)),
        (11, 1, dict(order_no="9", urgent="true", noticed=None, Length_X="5")), (12, 1, dict(order_no="9", urgent="true")),
        (20, 1, dict(size="3.00", order_no="7", urgent=None, noticed=None)),
        (20, 2, dict(size="4", order_no="9", urgent=None, noticed="soon")), (40, 2, dict(code="c", cost="x"))]),
    "reject_header": ("*", [(f, n, r, feed_of(f)) for f, n, _, r in REJECTS]),
    "upsert_restamp_months": ("file_uid, line_no, process_month", [(30, 2, "202402"), (40, 1, "202402")]),
    # The late first batch of repair_orders finds its key stored.
    "scheduled_daily_runs": ("file_uid, line_no, process_month", [(20, 1, "202402"), (20, 3, "202402"),
                                                                  (30, 2, "202401"), (40, 1, "202402")]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, small_feeds, name):
    columns, expected = EXPECTED[name]
    found = getattr(reports, name)(spark, small_feeds).selectExpr(*columns.split(", ")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_lineage_names_the_source_file(spark, small_feeds):
    found = {(r.file_uid, r.line_no): r.ingestionheader for r in reports.lineage_header(spark, small_feeds).collect()}
    assert sorted(found) == [row[:2] for row in OUTCOMES]
    assert found[40, 1].sourceFileLocation.endswith("/fixes/process_date=2024020100/a.CSV")
    assert len({header.ingestionTime for header in found.values()}) == 1


def test_layout_of_the_tables(spark, small_feeds):
    layout = reports.output_layout(spark, small_feeds).orderBy("table", "position").collect()
    types = {t: [(r.column, r.data_type) for r in layout if r.table == t] for t in ("fixes", "repair_orders", "quarantine")}
    header = ("ingestionheader", "struct<sourceFileLocation:string,ingestionTime:bigint>")
    assert types["fixes"] == [header, ("code", "string"), ("cost", "double"), ("process_month", "string")]
    assert types["repair_orders"] == [header, ("order_no", "int"), ("urgent", "boolean"), ("noticed", "string"),
                                      ("size", "decimal(6,2)"), ("process_month", "string")]
    assert [name for name, _ in types["quarantine"]] == ["ingestionheader", "payload", "process_month"]
