"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are cut into blocks.  Two fingerprints that differ in few bits agree in
enough whole blocks, so they meet under at least one choice of agreeing blocks, where their
Hamming distance is verified.  Within such a meeting only a spanning set of links is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.components import connected_components
from feedgate.llm.storage import map_batches, read_table, stage, texts_of

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCKS = 7
# Up to so many fingerprints that meet are compared with each other in one task.
CROWD = 2000


def simhash(text: str, words: int = SHINGLE_WORDS, piece: int = 1 << 16) -> int:
    """The 64-bit fingerprint of a text, as a signed integer; 0 for a text without words."""
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(parts) - words + 1)
    bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, last, piece):
        spans = zip(starts[k:min(k + piece, last)].tolist(), ends[words - 1:][k:k + piece].tolist() or [len(joined)])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``key``, ``text_hash`` and ``print`` of every row; null texts count as empty."""
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        return {"key": batch.column("key"), "text_hash": batch.column("text_hash"),
                "print": [simhash(t, words) for t in texts_of(batch)]}

    return map_batches(slim, f"key {slim.schema['key'].dataType.simpleString()}, text_hash long, print long",
                       convert)


def _masks(distance: int, blocks: int) -> list[int]:
    """One mask for each choice of blocks that may agree; ``distance`` blocks may differ."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    whole = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(sum(chosen)) for chosen in combinations(whole, blocks - distance)]


def _spanning(members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the members wherever chains of close pairs do."""
    left = members.view(np.uint64)  # a signed difference would lose its top bit
    while left.size > 1:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            at = queue.pop()
            close = np.bitwise_count(left ^ at) <= distance
            for other in (near := left[close]):
                yield int(at.view(np.int64)), int(other.view(np.int64))
            queue.extend(near)
            left = left[~close]


def close_links(prints: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS,
                crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints exactly as all close pairs would.

    Fingerprints that meet under a choice of blocks arrive sorted, and are compared in place.
    Where more than ``crowd`` meet, they go the way of ``_crowded_links``, whose cost grows
    with their number only.
    """
    if not distance < blocks <= 64:
        raise ValueError("blocks must exceed the distance")
    masks = _masks(distance, blocks)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        spilled = False  # the group at the end of the rest has already proved a crowd

        def report(a: list[int], b: list[int], mask: list[int | None]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(mask, pa.int64())], ["a", "b", "mask"])

        def settle(columns: list[np.ndarray], open_end: bool) -> Iterator[pa.RecordBatch]:
            nonlocal rest, spilled
            which, shared, prints_ = columns
            new = np.flatnonzero((np.diff(which) != 0) | (np.diff(shared) != 0)) + 1
            starts, ends = np.concatenate(([0], new)), np.concatenate((new, [len(which)]))
            links, crowded = [], []
            for k in np.flatnonzero((ends - starts > 1) | (np.arange(len(starts)) == len(starts) - 1)
                                    | ((np.arange(len(starts)) == 0) & spilled)):
                a, b = starts[k], ends[k]
                is_last = open_end and k == len(starts) - 1
                if b - a > crowd or (k == 0 and spilled):
                    crowded.append((prints_[a:b], which[a:b]))
                    if is_last:  # what follows of this group is a part of the same crowd
                        rest, spilled = [c[b - 1:b] for c in columns], True
                        break
                elif is_last:
                    rest, spilled = [c[a:b] for c in columns], False
                    break
                else:
                    links.extend(_spanning(prints_[a:b], distance))
            if links:
                yield report([a for a, _ in links], [b for _, b in links], [None] * len(links))
            for members, which_ in crowded:
                yield report(members.tolist(), members.tolist(), which_.tolist())

        for batch in batches:
            if batch.num_rows:
                yield from settle([np.concatenate((old, batch.column(k).to_numpy().astype(np.int64)))
                                   for k, old in enumerate(rest)], True)
        if rest[0].size:
            yield from settle(rest, False)

    met = (prints.select(F.col("print"), F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in masks))))
           .select(F.col("pos").alias("which"), F.col("col").alias("shared"), "print")
           .repartition("which", "shared").sortWithinPartitions("which", "shared")
           .mapInArrow(compare, "a long, b long, mask long"))
    met = stage(met, "links")
    links = met.where("mask is null").select("a", "b").distinct()
    crowd_members = met.where("mask is not null").select(F.col("a").alias("print"), F.col("mask").alias("which"))
    return links if crowd_members.isEmpty() else links.union(_crowded_links(crowd_members, masks, distance))


def _crowded_links(members: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Exact links within crowds, without comparing pairs.

    Two fingerprints within ``distance`` bits have a midpoint within half of that (rounded
    up) of the one and half (rounded down) of the other.  Every member names its
    neighbourhood; where a near and a far side meet, both hang on the least near-side member.
    """
    near, far = distance // 2, distance - distance // 2

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for print_, which in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                free = [k for k in range(64) if not masks[which] >> k & 1]
                for flips in range(far + 1):
                    changes = [sum(1 << k for k in chosen) for chosen in combinations(free, flips)]
                    points = (np.array(changes, np.uint64) ^ np.uint64(print_ & (1 << 64) - 1)).view(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "point": points, "print": np.full(len(points), print_),
                        "near": np.full(len(points), flips <= near)})

    around = members.distinct().mapInArrow(spread, "point long, print long, near boolean").distinct()
    hubs = around.where("near").groupBy("point").agg(F.min("print").alias("hub"))
    return (around.join(hubs, "point").where("print != hub")
            .select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                          blocks: int = BLOCKS, crowd: int = CROWD) -> DataFrame:
    """One row per document: ``key``, ``text_hash``, ``print`` and ``component``, its least key.

    Texts without words share fingerprint 0 and are linked like any other.  A group whose
    keys are all null has a null component.  Repeated rows each stay in the result.
    """
    prints = stage(fingerprints(docs, key, text, words), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("key").alias("least_key"))
    classes = connected_components(close_links(distinct.select("print"), distance, blocks, crowd))
    grouped = distinct.join(classes, distinct["print"] == classes["node"], "left").select(
        "print", "least_key", F.coalesce("component", "print").alias("class"))
    least = grouped.groupBy("class").agg(F.min("least_key").alias("component"))
    named = grouped.join(least, "class").select("print", "component")
    return prints.join(named, "print").select("key", "text_hash", "print", "component")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns unchanged, that have the least key of their group.

    Rows are told apart by key and text, so a repeated row stays as often as it came.  Rows
    without a key go if their group has a keyed document, and stay otherwise.
    """
    groups = near_duplicate_groups(docs, key, text)
    gone = (groups.where("component is not null and not (key <=> component)")
            .select(F.col("key").alias("gone_key"), F.col("text_hash").alias("gone_hash")))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
    return rows.join(gone, F.col("key").eqNullSafe(F.col("gone_key"))
                     & (F.col("text_hash") == F.col("gone_hash")), "left_anti").select("row.*")


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("key").alias("doc_id"),
                         F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
