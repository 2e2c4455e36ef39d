"""Token counts of whole texts, from a broadcast table of frequent words and worker caches.

The tokenizer splits a text into words before it merges letters, and a word's tokens do not
depend on its neighbours.  So a text's count is the sum of its words' lengths.  The words that
byte-pair encoding found most frequent are its own vocabulary: their lengths are worked out
once and sent to all workers.  Each worker encodes other words on first sight and remembers
them.  No word is ever shuffled.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgate.llm.storage import map_batches, read_table, texts_of

# The words of byte-level byte-pair encoding: contractions, then letters, digits or other
# signs with one leading space, then white space.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
CACHED_WORDS = 500_000


def _letters() -> dict[str, int]:
    """The byte that each vocabulary letter stands for: printable bytes as they are, others from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordLengths:
    """Counts tokens by word: frequent words from a table, others encoded once by each worker."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        splitter = settings["pre_tokenizer"]
        if splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or settings["normalizer"]:
            raise ValueError("only byte-level tokenizers without a normalizer or added space count by word")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.frequent = frequent_lengths(self.tokenizer, settings["model"]["vocab"])
        # Special strings are found before words are, and count as one token each.
        self.specials = [token["content"] for token in settings["added_tokens"]]
        self.known: dict[str, int] = {}

    def __getstate__(self) -> dict[str, object]:
        return self.__dict__ | {"known": {}}

    def count(self, text: str) -> int:
        for special in self.specials:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count, parts))
        words = WORDS.findall(text)
        known = self.known
        if len(known) > len(self.frequent) + CACHED_WORDS or not known:
            known = self.known = dict(self.frequent)
        if unknown := [word for word in set(words) if word not in known]:
            known.update(zip(unknown, encoded_lengths(self.tokenizer, unknown)))
        return sum(map(known.__getitem__, words))


def encoded_lengths(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    """Token counts of single words, encoded together."""
    if not words:
        return []
    owners = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False).word_ids
    return np.bincount(np.array(owners, np.int64), minlength=len(words)).tolist()


def frequent_lengths(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> dict[str, int]:
    """The lengths of the words in the vocabulary; its size bounds what is broadcast."""
    letters = _letters()
    words = []
    for entry in vocabulary:
        if all(c in letters for c in entry):
            word = bytes(letters[c] for c in entry).decode("utf-8", "replace")
            if "\ufffd" not in word and WORDS.findall(word) == [word]:
                words.append(word)
    return dict(zip(words, encoded_lengths(tokenizer, words)))


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: key, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Null and empty texts have neither bytes nor tokens.  Special strings in a text count as
    the tokenizer takes them by default; none are added.  Repeated rows each get their count.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordLengths(file.read()))

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        return {"key": batch.column("key"), "n_bytes": batch.column("n_bytes"),
                "n_tokens": [shared.value.count(t) for t in texts_of(batch)]}

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = slim.schema["key"].dataType.simpleString()
    return map_batches(slim, f"key {kind}, n_bytes long, n_tokens long", convert).withColumnRenamed("key", key)


def documents_token_counts(spark: SparkSession, tables_dir: str, context_tokens: int = 1024) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of 1024 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file)
            .withColumn("over_limit", F.col("n_tokens") > context_tokens))
