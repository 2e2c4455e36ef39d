"""Grouping of spelling variants: rare words are traced to a far more frequent word one letter away.

The vocabulary is sorted and cut into blocks.  A word scans a block's sorted words with an edit
matrix of which only the three cells around the diagonal matter.  Neighbours in the list share a
prefix, so its rows are reused, and once a prefix is more than one edit away, all words that
start with it are skipped.

A word goes only to the blocks that can hold near words.  Where an edit lies in the second half
of a word, the first half is the same in both; where it lies in the first half, the second half is.
So the words are sorted once as they are and once backwards, and each half looks up its own range.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.storage import stage, texts_of

LETTERS = "A-Za-zÀ-ÿ"
COUNTED_WORDS = 300_000
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_PAD = "\0\0\0"  # in no word


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6) -> DataFrame:
    """``word`` and ``n``: how often each run of letters stands in all texts, with A-Z in lower case.

    Shorter runs are left out.  Null and empty texts have no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in texts_of(batch):
                found.update(runs.findall(value))
                if len(found) > COUNTED_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array([run.translate(_LOWER) for run in found], pa.string()),
                                       "n": pa.array(found.values(), pa.int64())})


def _next_row(row: tuple[int, int, int], letter: str, word: str, depth: int) -> tuple[int, int, int]:
    """The edit matrix one letter on: distances of a prefix of ``depth`` + 1 letters to those of ``word``.

    A row holds the distances to the word's prefixes that are one shorter, as long and one longer.
    ``word`` must be padded.
    """
    short, same, long = row
    short = min(short + (letter != word[depth - 1]) if depth else 9, same + 1)
    same = min(same + (letter != word[depth]), long + 1, short + 1)
    return short, same, min(long + (letter != word[depth + 1]), same + 1)


class SortedWords:
    """A sorted list of words that finds those exactly one edit away from another word."""

    def __init__(self, words: list[str]):
        self.words = words
        self.shared = [0, *(_shared(a, b) for a, b in zip(words, words[1:]))]

    def near(self, word: str, fixed: int) -> Iterator[int]:
        """Places of the words one edit away from ``word`` that start with its first ``fixed`` letters."""
        words, shared, padded, size = self.words, self.shared, word + _PAD, len(word)
        start = word[:fixed]
        at = bisect_left(words, start)
        end = bisect_left(words, _after(start), at) if start else len(words)
        rows = [(1, 0, 1)] * (size + 4)
        depth = fixed
        while at < end:
            other = words[at]
            row = rows[depth]
            for depth in range(depth, len(other)):
                row = _next_row(row, other[depth], padded, depth)
                if min(row) > 1:
                    at = bisect_left(words, _after(other[:depth + 1]), at + 1, end)
                    break
                rows[depth + 1] = row
            else:
                longer = len(other) - size
                if -1 <= longer <= 1 and row[1 - longer] == 1:
                    yield at
                at += 1
            if at < end:
                depth = shared[at]


def _shared(a: str, b: str) -> int:
    """The length of the longest common prefix."""
    size = min(len(a), len(b))
    return next((k for k in range(size) if a[k] != b[k]), size)


def _after(prefix: str) -> str:
    """The least text that comes after all texts with this prefix."""
    return prefix[:-1] + chr(ord(prefix[-1]) + 1)


def _may_hold(first: str, last: str, word: str) -> bool:
    """Whether the prefix that all words from first to last share is within one edit of one of ``word``."""
    row, padded = (1, 0, 1), word + _PAD
    for depth in range(min(_shared(first, last), len(word) + 1)):
        row = _next_row(row, first[depth], padded, depth)
        if min(row) > 1:
            return False
    return True


def near_words(words: DataFrame, block_words: int = 100_000) -> DataFrame:
    """For each word with near words: ``word``, ``n_near``, and the most frequent one as ``near`` and ``near_n``.

    ``words`` has distinct ``word`` and ``n`` and must be a stored table.  Near words differ by exactly one
    inserted, deleted or replaced letter; of equally frequent ones the first in code-point order counts.
    A block holds about ``block_words`` words at most.  Only the blocks' first and last words are collected.
    """
    session = words.sparkSession
    count = 2 * max(int(session.conf.get("spark.sql.shuffle.partitions")) // 2, words.count() // block_words + 1)
    both = words.select("n", F.explode(F.array(
        F.struct(F.lit(False).alias("back"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("back"), F.reverse("word").alias("text")))).alias("way")).select("way.*", "n")
    blocks = stage(both.repartitionByRange(count, "back", "text").withColumn("block", F.spark_partition_id()), "blocks")
    ranges = sorted(tuple(r) for r in blocks.groupBy("back", "block").agg(F.min("text"), F.max("text")).collect())
    limits = {back: [(first, last, block) for way, block, first, last in ranges if way == back] for back in (False, True)}
    lasts = {back: [last for _, last, _ in found] for back, found in limits.items()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for back, word in zip(batch.column("back").to_pylist(), batch.column("text").to_pylist()):
                start = word[:_fixed(word, back)]
                for first, last, block in limits[back][bisect_left(lasts[back], start):]:
                    if first[:len(start)] > start:
                        break
                    if _may_hold(first, last, word):
                        found.append((back, block, word))
            back, block, text = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "back": pa.array(back, pa.bool_()), "block": pa.array(block, pa.int32()), "text": pa.array(text, pa.string())})

    asked = blocks.select("back", "text").mapInArrow(send, "back boolean, block int, text string")
    rows = (blocks.withColumn("asks", F.lit(False)).unionByName(
        asked.select("*", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asks")))
        .repartition(count, "back", "block").sortWithinPartitions("back", "block", "asks", "text"))
    found = rows.mapInArrow(_scan_blocks, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def _fixed(word: str, back: bool) -> int:
    """How many first letters near words must share: half of them, and backwards the other half."""
    return len(word) - len(word) // 2 if back else len(word) // 2


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each block's sorted words, then answer the words that ask."""
    current, words, counts, block = None, [], [], None
    for batch in batches:
        found = []
        for back, number, text, n, asks in zip(*(batch.column(c).to_pylist() for c in ("back", "block", "text", "n", "asks"))):
            if (back, number) != current:
                current, words, counts, block = (back, number), [], [], None
            if not asks:
                words.append(text)
                counts.append(n)
                continue
            block = block or SortedWords(words)
            places = block.near(text, _fixed(text, back))
            if back:
                # Words that share the first half as well were found in the other order.
                half = text[_fixed(text, True):]
                places = (at for at in places if not words[at].endswith(half))
            turn = -1 if back else 1
            near = [(-counts[at], words[at][::turn]) for at in places]
            if near:
                order, best = min(near)
                found.append((text[::turn], len(near), best, -order))
        if found:
            word, n_near, near, near_n = zip(*found)
            yield pa.RecordBatch.from_pydict({"word": word, "n_near": n_near, "near": near, "near_n": near_n})


def group_variants(words: DataFrame, times: int = 5, block_words: int = 100_000) -> DataFrame:
    """Each word with its usual form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has distinct ``word`` and ``n`` and must be a stored table.  The form is the most frequent
    near word if it is at least ``times`` (2 or more) as frequent as the word, else null.  ``root`` is where following
    the forms ends, the word itself if it has none.
    """
    near = near_words(words, block_words).withColumnRenamed("word", "of")
    is_form = F.col("near_n") >= times * F.col("n")
    found = stage(words.join(near, words["word"] == near["of"], "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Every pass doubles how far a root lies from its word; forms grow in frequency, so the way ends.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        followed = stage(roots.join(onward, "root", "left"), "roots")
        roots = followed.select("word", F.coalesce("onward", "root").alias("root"))
        if followed.where("onward IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Group the words of all texts that have enough letters and occurrences; see :func:`group_variants`."""
    return group_variants(stage(count_words(docs, text, least_letters).where(F.col("n") >= least_count), "words"))
