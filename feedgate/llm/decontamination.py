"""Finds benchmark passages in documents by a prefix-filtered set join.

Benchmark items are cut into windows of consecutive words, and windows into shingles of two
words.  All shingles are ordered by how rarely they occur in the documents.  A document can
only contain a window if it contains the window's rarest shingle (for full containment the
necessary prefix is one shingle long), so places in documents are joined with windows on that
shingle alone.  The window must then fit into the document at that place, and all its words agree.

Windows, shingle counts and places are tables, so a benchmark may be of any size.  The only thing
that every task holds is a bit map of fixed size, which keeps most shingles that no window has out
of the shuffles; what it lets through by chance finds no partner in the join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.storage import map_batches, read_table, stage, texts_of

WINDOW_WORDS = 10
MAP_BITS = 24  # the bit map takes 2 MB
# Words are runs of ASCII letters, in lower case, digits and bytes of non-ASCII characters.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio, an odd number that spreads bits
_PLACES = "array<struct<shingle:long,at:long,first:long,words:string>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_LETTERS).split()


def item_windows(text: str, size: int = WINDOW_WORDS) -> set[tuple[bytes, ...]]:
    """All windows of an item; a shorter item is one window, one without words has none."""
    words = words_of(text)
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def shingle_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbouring words, and of all single words."""
    single = (np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)) * _SPREAD
    pairs = (single[:-1] ^ (single[:-1] >> np.uint64(29))) * _SPREAD + single[1:]
    return pairs.view(np.int64), single.view(np.int64)


def _bit_of(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes.view(np.uint64)
    return ((mixed ^ (mixed >> np.uint64(32))) * _SPREAD) >> np.uint64(64 - MAP_BITS)


def _in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes whose bit is set."""
    at = _bit_of(hashes)
    return np.flatnonzero((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1)


def bit_map(shingles: DataFrame) -> np.ndarray:
    """A bit map of the column ``shingle``; its size does not depend on the number of rows."""
    def places(batch: pa.RecordBatch) -> dict[str, object]:
        at = np.unique(_bit_of(batch.column("shingle").to_numpy(zero_copy_only=False)))
        return {"byte": (at >> np.uint64(3)).astype(np.int32), "bit": (1 << (at & np.uint64(7))).astype(np.int32)}

    set_bytes = map_batches(shingles.select("shingle"), "byte int, bit int", places).groupBy("byte").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    bits[set_bytes.column("byte").to_numpy()] = set_bytes.column("bits").to_numpy()
    return bits


def benchmark_windows(items: DataFrame, item: str, item_text: str, size: int) -> DataFrame:
    """One row per distinct window: ``window`` (its words), ``n`` (their number), ``items`` and ``shingles``."""
    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [(name or "", window) for name, text in zip(batch.column("item").to_pylist(), texts_of(batch))
                for window in item_windows(text, size)]
        hashes = [shingle_hashes(list(window)) for _, window in rows]
        return {"item": pa.array([name for name, _ in rows], pa.string()),
                "window": pa.array([b" ".join(window).decode() for _, window in rows], pa.string()),
                "n": pa.array([len(window) for _, window in rows], pa.int64()),
                "shingles": pa.array([pairs if len(pairs) else single for pairs, single in hashes], pa.list_(pa.int64()))}

    texts = items.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    cuts = map_batches(texts, "item string, window string, n long, shingles array<long>", cut)
    return cuts.groupBy("window", "n", "shingles").agg(F.collect_set("item").alias("items"))


def shingle_counts(docs: DataFrame, text: str, bits: np.ndarray) -> DataFrame:
    """How often the shingles that the bit map lets through occur in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        found = [pairs[_in_map(known.value, pairs)] for pairs, _ in (shingle_hashes(words_of(t)) for t in texts_of(batch))]
        shingles, n = np.unique(np.concatenate(found), return_counts=True)
        return {"shingle": shingles, "n": n}

    return map_batches(docs.select(F.col(text).alias("text")), "shingle long, n long", count).groupBy("shingle").agg(
        F.sum("n").alias("n"))


def rarest_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The windows with the hash of their rarest shingle and its ``offset``; ties go to the smaller hash."""
    each = windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    rarest = each.join(counts, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset")).alias("r"))
    return windows.join(rarest, "window").select("window", "n", "items", "r.shingle", "r.offset")


def _candidate_places(docs: DataFrame, key: F.Column, text: str, bits: np.ndarray, size: int) -> DataFrame:
    """Per document its number of words, and the places that may hold a window's rarest shingle.

    A place carries the words around it, as many as a window can reach, so texts stay out of the join.
    """
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def look(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, places = [], []
        for value in texts_of(batch):
            words = words_of(value)
            sizes.append(len(words))
            places.append([
                {"shingle": int(hashes[at]), "at": int(at), "first": max(0, int(at) - size + 1),
                 "words": b" ".join(words[max(0, at - size + 1):at + size]).decode()}
                for hashes in shingle_hashes(words) for at in _in_map(known.value, hashes)])
        kind = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("first", pa.int64()), ("words", pa.string())])
        return {"key": batch.column("key"), "digest": batch.column("digest"), "n_words": pa.array(sizes, pa.int64()),
                "places": pa.array(places, pa.list_(kind))}

    slim = docs.select(key.alias("key"), F.col(text).alias("text"), text_digest(text).alias("digest"))
    return map_batches(
        slim, f"key {slim.schema['key'].dataType.simpleString()}, digest string, n_words long, places {_PLACES}", look)


def text_digest(text: str) -> F.Column:
    """Names a text: rows with equal texts share what is found in them."""
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _search(docs: DataFrame, items: DataFrame, key: F.Column, text: str, item: str, item_text: str,
            size: int) -> tuple[DataFrame, DataFrame]:
    """Documents (key, digest, n_words), and per text with hits: digest, ``spans`` and ``items``."""
    windows = stage(benchmark_windows(items, item, item_text, size), "benchmark-windows")
    counts = shingle_counts(docs, text, bit_map(windows.select(F.explode("shingles").alias("shingle"))))
    windows = stage(rarest_shingles(windows, counts), "benchmark-prefixes")
    searched = stage(_candidate_places(docs, key, text, bit_map(windows), size), "benchmark-places")

    # Copies of a text have the same places, which are looked up once.
    places = searched.select("digest", F.explode("places").alias("p")).select("digest", "p.*").distinct()
    start = F.col("at") - F.col("offset")
    place = F.greatest(start - F.col("first") + 1, F.lit(1)).cast("int")
    around = F.slice(F.split("words", " "), place, F.col("n").cast("int"))
    fits = places.join(windows, "shingle").where(start >= F.col("first"))
    hits = fits.where(F.array_join(around, " ") == F.col("window")).groupBy("digest").agg(
        F.collect_set(F.struct(start.alias("start"), (start + F.col("n")).alias("end"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))

    def merge(batch: pa.RecordBatch) -> dict[str, object]:
        spans = [_runs(row) for row in batch.column("hits").to_pylist()]
        return {"digest": batch.column("digest"), "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                "items": batch.column("items")}

    merged = map_batches(hits, "digest string, spans array<array<long>>, items array<string>", merge)
    return searched.select("key", "digest", "n_words"), stage(merged, "benchmark-hits")


def _runs(hits: list[dict[str, int]]) -> list[list[int]]:
    """Hits that overlap or touch, merged."""
    runs: list[list[int]] = []
    for start, end in sorted((hit["start"], hit["end"]) for hit in hits):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    return runs


def find_benchmark_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                            item: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: key, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the merged runs of hit words as [first, behind last]; ``items`` the sorted
    ids of the items found, a missing id as the empty text.  Null and empty texts have no
    words.  Repeated rows each get their own result, and repeated items count once.
    """
    searched, hits = _search(docs, items, F.col(key), text, item, item_text, size)
    return searched.join(hits, "digest", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("spans", F.array().cast("array<array<long>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """The documents, all columns unchanged, that contain no benchmark window."""
    _, hits = _search(docs, items, F.lit(0), text, item, item_text, size)
    hit = hits.select(F.col("digest").alias("_digest_of_hit"))
    return docs.join(hit, text_digest(text) == F.col("_digest_of_hit"), "left_anti")


def documents_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
