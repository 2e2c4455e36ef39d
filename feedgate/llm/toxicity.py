"""Toxicity scores from the compressed lengths that two zstandard dictionaries give.

One dictionary is trained on what sets toxic texts apart, one on ordinary text.  Each window
(a word) is compressed with both.  How much likelier both lengths are in toxic texts, for a window
of that size, is calibrated on labelled texts; a text scores as its most telling window.

Words are short beside the framing of a compressed block, so each byte is spread over three
before compression.  A word that the dictionary holds then costs one match, while an unknown
word costs several bytes a letter.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.storage import map_batches, read_table, texts_of

WORD = re.compile(r"[^\W\d_]+")
WINDOW_CHARS = 40
CACHED_WINDOWS = 400_000
_SPREAD = [bytes((b, (b * 7 + 3) & 255, (b * 13 + 5) & 255)) for b in range(256)]


def _windows(text: str) -> set[str]:
    """The distinct words of a text; an endless word is cut into windows of its own."""
    found = set(WORD.findall(text.lower()))
    for word in [w for w in found if len(w) > WINDOW_CHARS]:
        found.remove(word)
        found.update(word[k:k + WINDOW_CHARS] for k in range(0, len(word), WINDOW_CHARS))
    return found


def _encoded(window: str) -> bytes:
    return b"".join([_SPREAD[b] for b in f" {window} ".encode("utf-8", "replace")])


class ToxicityModel:
    """Two dictionaries, the evidence of each combination of lengths, and the score's calibration."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.dictionaries = toxic, ordinary
        self.evidence: dict[int, float] = {}
        self.threshold = 0.0
        self._measured: dict[str, int] = {}
        self._compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self) -> dict[str, object]:
        return self.__dict__ | {"_measured": {}, "_compressors": []}

    def lengths(self, window: str) -> int:
        """A window's compressed lengths with both dictionaries and its own length, as one number."""
        known = self._measured.get(window)
        if known is None:
            if not self._compressors:
                self._compressors = [_compressor(content) for content in self.dictionaries]
            if len(self._measured) >= CACHED_WINDOWS:
                self._measured.clear()
            data = _encoded(window)
            toxic, ordinary = self._compressors
            known = self._measured[window] = (
                len(toxic.compress(data)) << 20 | len(ordinary.compress(data)) << 10 | len(data) // len(_SPREAD[0]))
        return known

    def strongest(self, text: str) -> float:
        weigh, lengths = self.evidence.get, self.lengths
        return max((weigh(lengths(window), 0.0) for window in _windows(text)), default=-9.0)

    def score(self, text: str) -> float:
        """0 to 1; the calibrated threshold lies at 0.3."""
        return 1 / (1 + 7 / 3 * math.exp(min(50.0, 2 * (self.threshold - self.strongest(text)))))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _usage(texts: Iterable[str]) -> Counter[str]:
    """In how many texts each word stands."""
    return Counter(word for text in texts for word in set(WORD.findall(text.lower())) if len(word) <= WINDOW_CHARS)


def _contexts(texts: Iterable[str]) -> Counter[str]:
    """After how many different words each word stands; copies of a text add none."""
    pairs: set[tuple[str, str]] = set()
    for text in texts:
        words = WORD.findall(text.lower())
        pairs.update(zip(["", *words], words))
    return Counter(word for _, word in pairs)


def _dictionary(words: list[str], size: int) -> bytes:
    """Raw dictionary content, the most frequent words last, where matches are cheapest."""
    return b"".join(_encoded(word) for word in reversed(words))[-size:]


def fit(texts: list[str], labels: list[int], toxic_bytes: int = 16384, ordinary_bytes: int = 16384,
        least_odds: float = 3.0, least_evidence: float = 20.0) -> ToxicityModel:
    """Train both dictionaries, then calibrate combinations of lengths and the threshold.

    A dictionary holds at most the given number of bytes, its most frequent words first of all.
    """
    toxic = [text for text, label in zip(texts, labels) if label]
    ordinary = [text for text, label in zip(texts, labels) if not label]
    of_toxic, of_ordinary = _usage(toxic) & _contexts(toxic), _usage(ordinary)

    def odds(word: str) -> float:
        return math.log((of_toxic[word] + .5) / (len(toxic) + 1)
                        / ((of_ordinary[word] + .5) / (len(ordinary) + 1)))

    # Few labelled texts hold less evidence for a word than many do.
    needed = min(least_evidence, 2.0 + len(toxic) / 8)
    telling = {word: n for word, n in of_toxic.items()
               if n >= 2 and (o := odds(word)) > min(least_odds, needed) and n * o > needed}
    by_count = lambda counts: sorted(counts, key=lambda word: (-counts[word], word))
    model = ToxicityModel(_dictionary(by_count(telling), toxic_bytes),
                          _dictionary(by_count(of_ordinary)[:20_000], ordinary_bytes))

    found = [array("i", {model.lengths(window) for window in _windows(text)}) for text in texts]
    seen = Counter(pair for pairs, label in zip(found, labels) if label for pair in pairs)
    usual = Counter(pair for pairs, label in zip(found, labels) if not label for pair in pairs)
    model.evidence = {pair: math.log((seen[pair] + .1) / (len(toxic) + 1)
                                     / ((usual[pair] + 1) / (len(ordinary) + 1)))
                      for pair in seen | usual}
    model.threshold = _best_threshold(
        [max((model.evidence[pair] for pair in pairs), default=-9.0) for pairs in found], labels)
    return model


def _best_threshold(values: list[float], labels: list[int]) -> float:
    """The cut with the best F1, halfway to the next value below."""
    ranked = sorted(zip(values, labels), reverse=True)
    best, cut, hits, total = 0.0, 99.0, 0, sum(labels)
    for n, (value, label) in enumerate(ranked, 1):
        hits += label
        below = ranked[n][0] if n < len(ranked) else value - 1
        if below < value and (f1 := 2 * hits / (n + total)) > best:
            best, cut = f1, (value + below) / 2
    return cut


def train_toxicity_model(examples: DataFrame, text: str = "text", label: str = "toxic",
                         key: str = "doc_id", max_rows: int = 8_000) -> ToxicityModel:
    """Fit a model on at most about ``max_rows`` labelled texts, chosen by a hash of their key.

    Rows without text or label are left out.  With no toxic example every text scores low.
    """
    labelled = examples.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, max_rows / max(1, labelled.count()))
    rows = (labelled.where(F.pmod(F.xxhash64(F.lit("toxicity"), key), F.lit(1_000_000)) < share * 1_000_000)
            .select(text, F.col(label).cast("int")).collect())
    return fit([row[0] for row in rows], [row[1] for row in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per document: key and ``score`` (0 to 1, higher: likelier toxic).

    Null, empty and wordless texts score near 0.  Repeated rows each get their own result;
    other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its cache then outlives a task

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        return {"key": batch.column("key"), "score": [shared.value.score(t) for t in texts_of(batch)]}

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return map_batches(slim, f"key {kind}, score double", convert).withColumnRenamed("key", key)


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from the labels of three of four folds."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    labels = read_table(spark, tables_dir, "labels").where(fold != 2).select("doc_id", "toxic")
    model = train_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
