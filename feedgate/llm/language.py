"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean embedding of its hashed byte 3- and 4-grams, taken inside words, and a
softmax layer turns the mean into one probability per language.  Both layers are trained by
stochastic gradient descent in numpy on a bounded sample of labelled rows, then folded into
one small table, so that applying the model is one lookup per subword.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.storage import map_batches, read_table, texts_of

UNDETERMINED = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
SPACE = 32

# Lower-case ASCII letters and all bytes of non-ASCII characters count; the rest separates.
_LETTERS = np.full(256, SPACE, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _subwords(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 3-gram and of the 4-gram that start at each byte; BUCKETS where none does."""
    letters = _LETTERS[np.frombuffer(data + b"    ", np.uint8)]
    three = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16
    inside = letters[1:-2] != SPACE
    four = three | letters[3:] << 24
    buckets = [np.where(valid, gram * np.uint32(2654435761) >> 16, BUCKETS)[:len(data)]
               for gram, valid in ((three, inside), (four, inside & (letters[2:-1] != SPACE)))]
    return buckets[0], buckets[1]


def _pieces(texts: Iterable[str], piece_chars: int) -> Iterable[tuple[int, bytes]]:
    for row, text in enumerate(texts):
        for start in range(0, len(text), piece_chars):
            yield row, b" " + text[start:start + piece_chars].lower().encode("utf-8", "replace")


class LanguageModel:
    """A trained model: one row of class weights per subword bucket, and the calibration."""

    def __init__(self, languages: list[str], table: np.ndarray, bias: np.ndarray):
        self.languages = languages
        self.table = np.vstack([table, np.zeros((1, len(languages)), np.float32)])
        self.bias = bias
        self.sharpness = 1.0
        self.least_score = 0.0

    def logits(self, texts: list[str], chunk_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
        """Class logits and the number of subwords of each text; memory is bounded by a chunk."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        rows: list[int] = []
        chunk: list[bytes] = []

        def flush() -> None:
            three, four = _subwords(b"".join(chunk))
            starts = np.cumsum([0] + [len(piece) for piece in chunk[:-1]])
            weights = self.table[three]
            weights += self.table[four]
            np.add.at(sums, rows, np.add.reduceat(weights, starts, axis=0))
            found = (three != BUCKETS).astype(np.int64) + (four != BUCKETS)
            np.add.at(counts, rows, np.add.reduceat(found, starts))

        size = 0
        for row, piece in _pieces(texts, chunk_bytes):
            rows.append(row)
            chunk.append(piece)
            size += len(piece)
            if size >= chunk_bytes:
                flush()
                rows, chunk, size = [], [], 0
        if chunk:
            flush()
        return sums / np.maximum(counts, 1)[:, None] + self.bias, counts

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its calibrated probability."""
        logits, _ = self.logits(texts)
        scores = _softmax(logits * self.sharpness)
        names = [self.languages[k] if _has_letter(text) else UNDETERMINED
                 for k, text in zip(scores.argmax(1), texts)]
        best = np.where([name == UNDETERMINED for name in names], 0.0, scores.max(1))
        return names, best


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def _passages(texts: list[str], labels: np.ndarray, rng: np.random.Generator,
              per_text: int, length: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Random passages of the training texts, so that short texts are learned as well."""
    found, owners = [], []
    for text, label in zip(texts, labels):
        for start in rng.integers(0, max(1, len(text) - length), per_text if len(text) > length else 1):
            size = int(length / 2 ** rng.integers(0, 4))
            data = b" " + text[start:start + size].lower().encode("utf-8", "replace")
            grams = np.concatenate(_subwords(data))
            if (grams := grams[grams != BUCKETS]).size:
                found.append(grams)
                owners.append(label)
    return found, np.array(owners, np.int64)


def fit(texts: list[str], names: list[str], seed: int = 7, epochs: int = 6, batch: int = 64,
        rate: float = 4.0, per_text: int = 4, length: int = 400) -> LanguageModel:
    """Train on labelled texts; every fifth text calibrates the scores and the rejection.

    The rejection threshold lies halfway between chance and the least score of a rightly
    recognised calibration text.
    """
    languages = sorted(set(names))
    labels = np.searchsorted(languages, names)
    rng = np.random.default_rng(seed)
    held = np.arange(len(texts)) % 5 == 4
    passages, owners = _passages([t for t, h in zip(texts, held) if not h], labels[~held], rng,
                                 per_text, length)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps = max(1, epochs * -(-len(passages) // batch))
    for step in range(steps if passages else 0):
        chosen = rng.integers(0, len(passages), batch)
        grams = [passages[k] for k in chosen]
        sizes = np.array([len(g) for g in grams])
        flat = np.concatenate(grams)
        starts = np.cumsum(sizes) - sizes
        means = np.add.reduceat(embeddings[flat], starts, axis=0) / sizes[:, None]
        errors = _softmax(means @ weights + bias)
        errors[np.arange(batch), owners[chosen]] -= 1
        pace = rate * (1 - step / steps)
        slopes = (errors @ weights.T / sizes[:, None]).astype(np.float32)
        weights -= (pace / batch * means.T @ errors).astype(np.float32)
        bias -= (pace / batch * errors.sum(0)).astype(np.float32)
        np.add.at(embeddings, flat, -pace * np.repeat(slopes, sizes, axis=0))
    model = LanguageModel(languages, embeddings @ weights, bias)
    _calibrate(model, [t for t, h in zip(texts, held) if h], labels[held])
    return model


def _calibrate(model: LanguageModel, texts: list[str], labels: np.ndarray) -> None:
    if not texts:
        return
    logits, counts = model.logits(texts)
    logits, labels = logits[counts > 0], labels[counts > 0]
    if not len(labels):
        return
    losses = {sharp: -np.log(_softmax(logits * sharp)[np.arange(len(labels)), labels] + 1e-9).mean()
              for sharp in (0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0)}
    model.sharpness = min(losses, key=losses.get)
    scores = _softmax(logits * model.sharpness)
    right = scores.max(1)[scores.argmax(1) == labels]
    if right.size:
        model.least_score = float(right.min() + 1 / len(model.languages)) / 2


def train_language_model(examples: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", max_rows: int = 4000) -> LanguageModel:
    """Fit a model on at most about ``max_rows`` labelled rows, chosen by a hash of their key.

    Rows without a text or a language are left out.  Without any labelled row the model knows
    no language, and all texts are undetermined.
    """
    labelled = examples.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    share = min(1.0, max_rows / max(1, labelled.count()))
    rows = (labelled.where(F.pmod(F.xxhash64(F.lit("language"), key), F.lit(1_000_000)) < share * 1_000_000)
            .select(text, lang).collect())
    rows.sort(key=lambda row: (row[1], row[0]))
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    order = np.random.default_rng(1).permutation(len(rows))
    return fit([rows[k][0] for k in order], [rows[k][1] for k in order])


def predict_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per document: key, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Null, empty and letterless texts are ``und`` with score 0 and are not accepted.  Repeated
    rows each get their own result; other columns play no part.
    """
    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        names, scores = model.predict(list(texts_of(batch)))
        accepted = [name != UNDETERMINED and score >= model.least_score
                    for name, score in zip(names, scores)]
        return {"key": batch.column("key"), "lang_pred": names, "score": scores, "accepted": accepted}

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    return map_batches(slim, f"key {kind}, lang_pred string, score double, accepted boolean",
                       convert).withColumnRenamed("key", key)


def keep_recognised(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents, all columns unchanged, whose language the model accepts."""
    def convert(batches):
        for batch in batches:
            names, scores = model.predict(["" if v is None else v for v in batch.column(text).to_pylist()])
            yield batch.filter(pa.array([name != UNDETERMINED and bool(score >= model.least_score)
                                         for name, score in zip(names, scores)], pa.bool_()))
    return docs.mapInArrow(convert, docs.schema)


def _fold() -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    """Train on two of three folds of a documents table; the third stays unseen."""
    return train_language_model(docs.where(_fold() != 1))


def documents_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two of three folds."""
    docs = read_table(spark, tables_dir, "documents")
    found = predict_language(docs, learn_from_documents(docs))
    return found.select("doc_id", F.coalesce(_fold() == 1, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "accepted")
