"""Reading the corpus tables, and staging intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedgate.session import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame under ``spark.checkpoint.dir`` and read it back.

    The written table cuts the lineage and survives the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, schema: str,
                convert: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Turn each Arrow batch into the columns that ``convert`` returns, by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(convert(batch))
    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The texts of a batch one by one, null as the empty text."""
    for value in batch.column(column):
        yield value.as_py() or ""
