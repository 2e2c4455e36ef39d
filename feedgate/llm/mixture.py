"""Mixes overlapping sources to target weights by min-cost flow.

Documents are grouped by the set of sources they belong to.  The words of each group flow to
the quotas of its sources.  Taking a document once is free, and each repetition costs more
than the one before, so repetitions are spread as evenly as the quotas allow.  The flow runs
on the groups only; documents are then selected in a seeded order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.llm.storage import read_table, stage

MAX_TIMES = 3
WEIGHTS = (5, 2, 1)
# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def source_targets(total_size: int, sizes: dict[str | None, int], weights: dict[str | None, float],
                   times: int = MAX_TIMES) -> dict[str | None, float]:
    """Share so many words among the sources by weight, none above ``times`` its own size.

    What a full source cannot take is shared again by weight among the others.
    """
    targets: dict[str | None, float] = {}
    left, open_sources = float(total_size), set(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] > times * sizes[s] * total}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_sources}
        targets |= {s: float(times * sizes[s]) for s in full}
        left -= sum(times * sizes[s] for s in full)
        open_sources -= full
    return targets


def route(groups: dict[int, tuple[int, list[int]]], quotas: list[int],
          times: int = MAX_TIMES) -> dict[int, int]:
    """Words to take from each group at the least cost of repetition.

    ``groups`` maps a group to its size and its sources' numbers.  Each augmenting path fills
    an edge of the cheapest way that is left, from a group's next repetition to a quota.
    """
    start, end = "start", "end"
    edges: list[list] = []  # to, capacity left, cost; each edge is followed by its reverse
    out: dict[object, list[int]] = {}

    def link(a: object, b: object, capacity: int, cost: int) -> None:
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(edges))
            edges.append([y, room, price])

    for group, (size, sources) in groups.items():
        for repetition in range(times):
            link(start, ("group", group), size, repetition)
        for source in sources:
            link(("group", group), source, times * size, 0)
    for source, quota in enumerate(quotas):
        link(source, end, quota, 0)

    while True:
        cost, came_by, queue = {start: 0}, {}, deque([start])
        while queue:
            at = queue.popleft()
            for k in out.get(at, ()):
                to, room, price = edges[k]
                if room > 0 and cost[at] + price < cost.get(to, 1 << 60):
                    cost[to], came_by[to] = cost[at] + price, k
                    queue.append(to)
        if end not in cost:
            break
        path, at = [], end
        while at != start:
            path.append(came_by[at])
            at = edges[came_by[at] ^ 1][0]
        flow = min(edges[k][1] for k in path)
        for k in path:
            edges[k][1] -= flow
            edges[k ^ 1][1] += flow
    return {group: sum(edges[k ^ 1][1] for k in out[start] if edges[k][0] == ("group", group))
            for group in groups}


def count_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, sources: Column, key: str = "doc_id", text: str = "text",
                weights: tuple[float, ...] = WEIGHTS, times: int = MAX_TIMES, seed: int = 7,
                slices: int = SLICES) -> DataFrame:
    """One row per document: ``key``, ``text_hash``, ``sources``, ``size`` and ``taken``; and
    the targets of its sources as ``targets`` beside their sizes, ``source_sizes``.

    ``sources`` is an array of the sources a document belongs to; null is a source like any
    other and comes last.  Sources in code point order take the ``weights`` in turn.  Every
    document is taken a whole number of times, but for the one at which its group's quota is
    reached, so the quotas are met to the word.  Null and empty texts have no words.  The
    selection depends on keys, texts and ``seed`` only; rows that repeat both are taken alike
    as far as the quota goes.
    """
    sizes = stage(docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.array_sort(F.array_distinct(sources)).alias("sources"),
        count_words(text).alias("size")).withColumn(
        "luck", F.xxhash64(F.lit(seed), "key", "text_hash")), "sizes")
    slice_of = F.pmod(F.shiftrightunsigned("luck", 20), F.lit(slices)).alias("slice")

    groups = sizes.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    groups.sort(key=lambda row: [(s is None, (s or "").encode()) for s in row.sources])
    names = sorted({s for row in groups for s in row.sources}, key=lambda s: (s is None, (s or "").encode()))
    own = {name: sum(row["size"] for row in groups if name in row.sources) for name in names}
    wanted = source_targets(
        sum(row["size"] for row in groups), own, {name: weights[k % len(weights)] for k, name in enumerate(names)}, times)
    taken = route({k: (row["size"], [names.index(s) for s in row.sources]) for k, row in enumerate(groups)},
                  [round(wanted[name]) for name in names], times)
    quotas = docs.sparkSession.createDataFrame(
        [(row.sources, taken[k] // max(1, row["size"]), taken[k] % max(1, row["size"]),
          [float(wanted[s]) for s in row.sources], [own[s] for s in row.sources]) for k, row in enumerate(groups)],
        "of array<string>, rounds long, rest long, targets array<double>, source_sizes array<long>")

    # The rest of a group's quota goes to whole slices in turn, and ends within one of them.
    before = F.coalesce(F.sum("size").over(
        Window.partitionBy("sources").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = (sizes.groupBy("sources", slice_of).agg(F.sum("size").alias("size"))
            .select("sources", "slice", "size", before.alias("before"))
            .join(F.broadcast(quotas), F.col("sources").eqNullSafe(F.col("of")))
            .where("before < rest and rest <= before + size")
            .select(F.col("of").alias("ends_of"), F.col("slice").alias("last_slice"), "before"))
    # One row a group, as many as were collected above.
    plan = quotas.join(ends, F.col("of").eqNullSafe(F.col("ends_of")), "left")
    rows = (sizes.withColumn("slice", slice_of)
            .join(F.broadcast(plan), F.col("sources").eqNullSafe(F.col("of")))
            .fillna(-1, ["last_slice"]))
    columns = ["key", "text_hash", "sources", "size", "targets", "source_sizes"]
    whole = rows.where("slice != last_slice").select(*columns, (F.col("size") * (
        F.col("rounds") + (F.col("slice") < F.col("last_slice")).cast("long"))).alias("taken"))
    reached = F.col("before") + F.coalesce(F.sum("size").over(
        Window.partitionBy("sources").orderBy("luck", "key", "text_hash")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = (rows.where("slice = last_slice")
            .withColumn("part", F.least("size", F.greatest(F.lit(0), F.col("rest") - reached))))
    return whole.union(part.select(*columns, (F.col("size") * F.col("rounds") + F.col("part")).alias("taken")))


def documents_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), F.array("source"))
    return mixed.select(F.col("key").alias("doc_id"), "size", F.col("source_sizes")[0].alias("source_size"),
                        F.col("targets")[0].alias("target"), "taken")


def take_mixture(docs: DataFrame, sources: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the mix takes, with all columns and ``taken_words``, repeats counted.

    A column of that name from an earlier mix is replaced.
    """
    docs = docs.drop("taken_words")
    mixed = (mix_sources(docs, sources, key, text).where("taken > 0")
             .groupBy(F.col("key").alias("mixed_key"), F.col("text_hash").alias("mixed_hash"))
             .agg(F.max("taken").alias("taken_words")))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
    return rows.join(mixed, F.col("key").eqNullSafe(F.col("mixed_key")) & (
        F.col("text_hash") == F.col("mixed_hash"))).select("row.*", "taken_words")
