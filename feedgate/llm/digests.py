"""Fuzzy document fingerprints: quartile digests of hashed byte triplets.

Triplets from a sliding window of four bytes are counted in hashed buckets.  The digest holds
the text's length on a logarithmic scale and, for each bucket, the quartile of its count.  Two
digests are compared by a difference score with a fixed upper bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedgate.llm.storage import read_table, stage

BUCKETS = 256
# A step of one quartile costs 1, two cost 2 and three cost 6: opposite ends weigh most.
_COST = np.array([0, 1, 2, 6])
_LENGTH_COST = 64


def digest(text: bytes, piece: int = 1 << 20) -> bytes:
    """One byte of length, then two bits for each bucket; equal texts have equal digests."""
    counts = np.zeros(BUCKETS, np.int64)
    padded = text + bytes(3)  # so that short texts and the last bytes count
    for start in range(0, len(text), piece):
        data = np.frombuffer(padded[start:start + piece + 3], np.uint8).astype(np.uint32)
        first, others = data[:-3] * np.uint32(2654435761), data * np.uint32(2246822519)
        for a, b in ((1, 2), (1, 3), (2, 3)):
            last = data[b:len(data) - 3 + b] * np.uint32(3266489917 + 2 * (3 * a + b))
            mixed = first + others[a:len(data) - 3 + a] + last
            counts += np.bincount((mixed ^ mixed >> 15) * np.uint32(668265263) >> 24, minlength=BUCKETS)
    low, middle, high = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = (counts > low).astype(np.uint8) + (counts > middle) + (counts > high)
    packed = quartile[0::4] | quartile[1::4] << 2 | quartile[2::4] << 4 | quartile[3::4] << 6
    return bytes([min(255, round(8 * np.log2(1 + len(text))))]) + packed.astype(np.uint8).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """1 for equal digests, down to 0 at the largest possible difference."""
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    shifts = np.array([[0], [2], [4], [6]], np.uint8)
    steps = np.abs((a[1:] >> shifts & 3).astype(np.int8) - (b[1:] >> shifts & 3).astype(np.int8))
    lengths = min(_LENGTH_COST, abs(int(a[0]) - int(b[0])))
    return 1 - (int(_COST[steps].sum()) + lengths) / (BUCKETS * int(_COST[-1]) + _LENGTH_COST)


def spliced(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = ("key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
           " near_edited double, near_next double")


def _compared(key: object, text: str, own: bytes, following: str, next_digest: bytes) -> tuple:
    edited = spliced(text, following).encode("utf-8", "replace")
    changed = digest(edited)
    return (key, len(text), hashlib.sha256(edited).hexdigest(), own.hex(), changed.hex(),
            likeness(own, changed), likeness(own, next_digest))


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digest each text and its splice with the next text, by descending key.

    The last text is followed by the first.  Null texts count as empty; null keys come last,
    and rows of one key are ordered by text.  Each range of keys is read once in order.  Only
    the first and last text of a range wait for their neighbours in other ranges.
    """
    slim = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    fields = _RESULT.format(kind=slim.schema["key"].dataType.simpleString())
    names = [field.split()[0] for field in fields.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
        for batch in batches:
            for k, t in zip(batch.column(0), batch.column(1)):
                yield k.as_py(), t.as_py()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        done: list[tuple] = []
        edge_names = ["place", "is_head", "edge_text"]

        def batch_of(results: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*results), kinds)], names + edge_names)

        before = None
        for k, t in rows(batches):
            own = digest(t.encode("utf-8", "replace"))
            if before is None:
                done.append((k, *[None] * 6, place, True, t))
            else:
                done.append((*_compared(*before, t, own), None, None, None))
            before = k, t, own
            if len(done) >= 2000:
                yield batch_of(done)
                done = []
        if before is not None:
            done.append((before[0], *[None] * 6, place, False, before[1]))
            yield batch_of(done)

    kinds = [to_arrow_type(slim.schema["key"].dataType), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(),
             pa.int32(), pa.bool_(), pa.string()]
    order = [F.col("key").desc_nulls_last(), F.col("text").desc()]
    found = stage(slim.repartitionByRange(order[0]).sortWithinPartitions(*order)
                  .mapInArrow(run, f"{fields}, place int, is_head boolean, edge_text string"), "digests")

    # One head and one tail for each range: the tail's next text is the head of the next range that has
    # rows.  Only the ranges' numbers are put in order together; texts meet in a join.
    heads, tails = found.where("is_head"), found.where("not is_head")
    following = F.coalesce(F.lead("place").over(Window.orderBy("place")), F.min("place").over(Window.partitionBy()))
    places = heads.select("place", following.alias("next_place"))
    tails = tails.select("place", "key", "edge_text").join(places, "place").join(
        heads.select(F.col("place").alias("next_place"), F.col("edge_text").alias("following")), "next_place").select(
        "key", "edge_text", "following")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_compared(k, t, digest(t.encode("utf-8", "replace")), n, digest(n.encode("utf-8", "replace")))
                       for k, t, n in zip(*(column.to_pylist() for column in batch.columns))]
            if results:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*results), kinds)], names)

    return (found.where("place is null").select(*names)
            .union(tails.mapInArrow(finish, fields)).withColumnRenamed("key", key))


def documents_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest every document, and compare it with its splice and with the next document."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
