"""Packing of tokenized documents into training sequences of a fixed length.

Only the counts of each length are planned, not the documents: best fit places the longest
lengths first, always into the fullest sequences that still have room, and handles all
sequences of one fill together.  The plan is a short list of slots, each for a range of ranks
within one length.  Every piece of text then finds its place from its rank among the pieces of
its length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgate.llm.storage import map_batches, read_table, stage, texts_of

SEQUENCE_TOKENS = 2048
CACHED_WORDS = 700_000
_ID_BYTES = 4
# str.split() also cuts at these four separators, which tokenizers do not count as white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORDS = re.compile(r"(?:\S|[\x1c-\x1f])+")
# How the supported tokenizers cut lower-case text, and the same for words of plain Latin letters.
_TOKENIZER_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN = re.compile("[!-~À-ž]+")
_PLAIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^a-zß-öø-ž0-9]+")


class WordTokenizer:
    """Token ids of whole texts, for lower-casing tokenizers that encode each word by itself.

    A text's ids are then those of its words in a row, so each worker encodes a word on first
    sight and remembers it.  Of the remembered words, those in use outlast the others.  Ids are
    kept as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        if json.dumps(_TOKENIZER_PARTS) not in json.dumps(settings["pre_tokenizer"]):
            raise ValueError("this tokenizer cuts texts into other words")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Special strings are found before words are, and stand for one token each.
        self.specials = {token.content: _packed([number]) for number, token
                         in self.tokenizer.get_added_tokens_decoder().items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        suffix, vocabulary = settings["model"]["end_of_word_suffix"], settings["model"]["vocab"]
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[number for entry, number in vocabulary.items() if entry.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def __getstate__(self) -> dict[str, object]:
        return self.__dict__ | {"_known": {}, "_older": {}}

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self.specials):
            return b"".join(self.specials.get(part) or self._encode(part) for part in self._special.split(text))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        words = _WORDS.findall(text) if any(sign in text for sign in _SEPARATORS) else text.split()
        ids = list(map(self._known.get, words))
        if None in ids:
            if len(self._known) > CACHED_WORDS:
                self._known, self._older = {word: found for word, found in zip(words, ids) if found is not None}, self._known
            self._learn({word for word, found in zip(words, ids) if found is None})
            ids = map(self._known.__getitem__, words)
        return b"".join(ids)

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words: of plain ones by their parts, which many words share."""
        known, older = self._known, self._older
        parts = {}
        for word in words:
            if word in older:
                known[word] = older[word]
            elif word.isascii() and word.isalpha():
                parts[word] = [word.lower()]
            elif _PLAIN.fullmatch(word):
                parts[word] = _PLAIN_PARTS.findall(word.lower())
            else:
                known[word] = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        new = list({part for found in parts.values() for part in found if part not in known})
        if new:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            for part, end in zip(new, ((np.flatnonzero(self._ends_word[ids]) + 1) * _ID_BYTES).tolist()):
                known[part] = data[start:end]
                start = end
        for word, found in parts.items():
            known[word] = known[found[0]] if len(found) == 1 else b"".join([known[part] for part in found])


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def tokenize_in_pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                       capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: key, ``piece``, ``start``, ``length`` and ``ids``.

    A document is its token ids, then ``end_id``.  Documents longer than ``capacity`` are cut into
    pieces of that length, the last one possibly shorter; ``start`` counts the document's ids before
    a piece.  ``ids`` are little-endian unsigned 32-bit numbers.  Null, empty and blank texts are
    ``end_id`` alone, repeated rows are documents of their own, and other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer_file))
    end, step = _packed([end_id]), capacity * _ID_BYTES

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        owners, starts, ids = [], [], []
        for row, value in enumerate(texts_of(batch)):
            encoded = shared.value.encode(value) + end
            for start in range(0, len(encoded), step):
                owners.append(row)
                starts.append(start // _ID_BYTES)
                ids.append(encoded[start:start + step])
        return {"key": batch.column("key").take(pa.array(owners, pa.int64())),
                "piece": pa.array([start // capacity for start in starts], pa.int32()), "start": starts,
                "length": [len(part) // _ID_BYTES for part in ids], "ids": ids}

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return map_batches(slim, f"key {kind}, piece int, start long, length long, ids binary", convert) \
        .withColumnRenamed("key", key)


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best fit over a histogram of lengths: (length, first rank, sequence, pieces a sequence, offset).

    A slot takes the pieces of its length from its first rank up to the next slot's.  The plan grows
    with the number of different lengths, not with the number of pieces.
    """
    slots = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, number)
    sequences = 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, left = 0, counts[length]
        filled = []

        def fill(first: int, number: int, free: int) -> int:
            """Put pieces into a run of equally full sequences; return how many sequences it used."""
            nonlocal rank, left
            each = min(free // length, left)
            used = min(number, left // each)
            slots.append((length, rank, first, each, capacity - free))
            rank, left = rank + used * each, left - used * each
            filled.append((free - each * length, first, used))
            return used

        for free in sorted(free for free in room if free >= length):
            runs = room.pop(free)
            while runs and left:
                first, number = runs.pop()
                if (used := fill(first, number, free)) < number:
                    runs.append((first + used, number - used))
            if runs:
                room[free] = runs
            if not left:
                break
        while left:
            sequences += fill(sequences, left, capacity)
        for free, first, number in filled:
            if free:
                room.setdefault(free, []).append((first, number))
    return slots


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies, without gaps or overlaps.

    ``pieces`` is read several times and must be a stored table.  Its rows need lengths from 1 to
    ``capacity``.  Ranks within a length come from groups that a hash of the whole row makes, so a
    length that very many pieces share is ranked by many tasks.  Equal rows may swap places.
    """
    columns = [F.col(f"`{c}`") for c in pieces.columns]
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.select(F.struct(*columns).alias("row"), F.col(length).cast("long").alias("length"),
                         F.pmod(F.xxhash64(*columns), F.lit(groups)).alias("group"))
    sizes = stage(rows.groupBy("length", "group").count(), "lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens, not {min(counts)} to {max(counts)}")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    ranked = rows.join(starts.hint("merge"), ["length", "group"]).select(
        "row", "length", (F.col("ahead") + F.row_number().over(
            Window.partitionBy("length", "group").orderBy("row")) - 1).alias("rank"))
    slots = np.array(sorted(plan_slots(counts, capacity)), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(slots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, each, offsets = shared.value.T
        order = np.rec.fromarrays([lengths, ranks])
        for batch in batches:
            own, rank = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "rank"))
            slot = np.searchsorted(order, np.rec.fromarrays([own, rank], dtype=order.dtype), "right") - 1
            sequence, place_in = np.divmod(rank - ranks[slot], each[slot])
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "sequence_id": sequences[slot] + sequence,
                "offset": offsets[slot] + place_in * own})

    kind = ranked.schema["row"].dataType.simpleString()
    placed = ranked.mapInArrow(place, f"row {kind}, sequence_id long, offset long")
    return placed.select(*(F.col(f"row.`{c}`").alias(c) for c in pieces.columns), "sequence_id", "offset")


def join_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``length`` and ``ids`` of all their pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part.ids))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def documents_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize_in_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return place_pieces(stage(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), "pieces"))
