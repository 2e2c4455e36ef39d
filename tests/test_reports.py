"""Reports over the smallest feed tables: invariants and DuckDB cross-checks."""

import duckdb
from pyspark.sql import functions as F

from feedgate.plans import reports


def test_every_record_has_one_outcome(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    v = reports.validate_rows(spark, d)
    c = reports.classify_rows(spark, d)
    assert v.count() == c.count() == c.select("file_uid", "line_no").distinct().count()
    valid = v.filter(F.col("reason").isNull()).count()
    assert c.filter(F.col("outcome") != "invalid").count() == valid


def test_ready_batches_match_sql(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    got = sorted((r["batch_uid"], r["read_order"]) for r in reports.ready_batch_scan(spark, d).collect())
    con = duckdb.connect()
    want = sorted(con.execute(
        f"SELECT batch_uid, row_number() OVER (PARTITION BY feed ORDER BY batch_id) "
        f"FROM '{d}/deliveries.parquet' WHERE marker = '_SUCCESS' AND batch_id IS NOT NULL").fetchall())
    assert got == want


def test_contract_faults_found(spark, data_dir):
    findings = {(r["feed"], r["finding"]) for r in
                reports.check_contract(spark, f"{data_dir}/sf0.001").collect()}
    kinds = {k for _, k in findings}
    assert {"unknown_type", "missing_format", "no_key"} <= kinds
