"""Scans texts for secrets, and removes false positives with a random forest.

Any longer word with a digit or an assignment may be a secret, and so may any word that follows
the name of a credential, as in ``password: ...``.  The forest judges each candidate by
its length, its changes between kinds of characters, how much of it dictionary words cover,
its path and its neighbouring words.  It is trained on labelled findings.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.storage import stage

LEAST_LENGTH = 8
# A word that ends so announces a credential: the next word is a candidate, whatever it looks like.
ANNOUNCES = r"(?i)(password|passwd|passphrase|pwd|secret|token|api[_-]?key|credential)s?[\"']?[:=]+$"
_WRAPPING = "\"'`,;:.()[]{}<>"
# Where the kind of character changes, between lower case, upper case, digits and the rest.
_CHANGES = ("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
            "|(?<=[^a-zA-Z0-9])(?=[a-zA-Z0-9])")
NUMBERS = ["length", "changes", "digits", "capitals", "symbols", "hexadecimal", "coverage"]
WORDS = ["name", "before", "second_before", "after", "folder"]


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    path: str | None = None) -> DataFrame:
    """One row per candidate: ``key``, ``at`` (its word's number), ``value`` and its context.

    ``name`` is what the value is assigned to within the word; ``before``, ``second_before``
    and ``after`` are the neighbouring words.  Null and empty texts have no candidates, an empty
    table gives none, repeated rows give theirs each, and other columns play no part.
    """
    word_at = lambda k: F.coalesce(F.try_element_at("words", k), F.lit(""))
    likely = lambda word: (F.length(word) >= LEAST_LENGTH) & word.rlike("[0-9]|[^=]=[^=]|[^:]:[^:/]")
    announced = lambda k: (k > 1) & F.element_at("words", F.greatest(k - 1, F.lit(1))).rlike(ANNOUNCES)
    found = (docs.select(F.col(key).alias("key"), F.col(path).cast("string").alias("path") if path else F.lit("").alias("path"),
                         F.split(F.trim(text), r"\s+").alias("words"))
             .where(F.exists("words", lambda word: likely(word) | word.rlike(ANNOUNCES)))
             .withColumn("at", F.explode(F.filter(F.sequence(F.lit(1), F.size("words")),
                                                  lambda k: likely(F.element_at("words", k)) | announced(k))))
             .withColumn("word", F.btrim(F.element_at("words", F.col("at")), F.lit(_WRAPPING))))
    assigned = r"^([A-Za-z_.\-]+)[=:]+(.+)$"
    clean = lambda word: F.lower(F.btrim(word, F.lit(_WRAPPING)))
    return found.select(
        "key", "at",
        F.when(F.col("word").rlike(assigned), F.btrim(F.regexp_extract("word", assigned, 2), F.lit(_WRAPPING)))
        .otherwise(F.col("word")).alias("value"),
        F.lower(F.regexp_extract("word", assigned, 1)).alias("name"),
        F.when(F.col("at") > 1, clean(word_at(F.col("at") - 1))).otherwise("").alias("before"),
        F.when(F.col("at") > 2, clean(word_at(F.col("at") - 2))).otherwise("").alias("second_before"),
        clean(word_at(F.col("at") + 1)).alias("after"),
        F.lower(F.regexp_extract(F.coalesce("path", F.lit("")), r"^(?:.*/)?([^/]*?)[0-9]*/?[^/]*$", 1)).alias("folder"))


def corpus_dictionary(docs: DataFrame, text: str = "text", least_count: int = 50) -> DataFrame:
    """The words of three letters or more that stand at least so often in the texts."""
    return (docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("entry"))
            .where(F.length("entry").between(3, 30)).groupBy("entry").count()
            .where(F.col("count") >= least_count).select("entry"))


def _share(value: str, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.greatest(F.length(value), F.lit(1))


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Findings with the numbers and words that the forest judges; ``dictionary`` has ``entry``."""
    findings = findings.fillna("", ["value", *WORDS])
    runs = (findings.select("value").distinct()
            .select("value", F.explode(F.split(F.lower("value"), r"[^\p{L}]+")).alias("entry"))
            .where(F.length("entry") >= 3))
    covered = (runs.join(dictionary, "entry").groupBy("value")
               .agg(F.sum(F.length("entry")).alias("covered")))
    return findings.join(covered, "value", "left").withColumns({
        "length": F.length("value").cast("double"),
        "changes": _share("value", _CHANGES),
        "digits": _share("value", "[0-9]"),
        "capitals": _share("value", "[A-Z]"),
        "symbols": _share("value", "[^A-Za-z0-9]"),
        "hexadecimal": F.col("value").rlike("^[0-9a-f]+$").cast("double"),
        "coverage": F.coalesce("covered", F.lit(0)) / F.greatest(F.length("value"), F.lit(1))}).drop("covered")


def train_secret_filter(labelled: DataFrame, dictionary: DataFrame, label: str = "is_secret",
                        max_rows: int = 20_000, trees: int = 40, depth: int = 8, seed: int = 7) -> PipelineModel | None:
    """Fit the forest on at most about ``max_rows`` labelled findings, chosen by their hash.

    Without any example of a secret there is nothing to learn, and the result is None.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    share = min(1.0, max_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("value", "before", "key", "at"), F.lit(1_000_000)) < share * 1_000_000)
    rows = stage(with_features(chosen, dictionary).select(
        *NUMBERS, *WORDS, F.col(label).cast("double").alias("label")).orderBy(*NUMBERS, *WORDS), "findings")
    if rows.where("label = 1").isEmpty():
        return None
    return Pipeline(stages=[
        FeatureHasher(inputCols=WORDS, outputCol="context", numFeatures=256),
        VectorAssembler(inputCols=[*NUMBERS, "context"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird"),
    ]).fit(rows)


def judge_candidates(candidates: DataFrame, dictionary: DataFrame, forest: PipelineModel | None,
                     threshold: float = 0.5) -> DataFrame:
    """The candidates with ``score`` (0 to 1) and ``is_secret``; values are masked.

    Without a forest every candidate scores 0.
    """
    judged, score = with_features(candidates, dictionary), F.lit(0.0)
    if forest is not None:
        judged = forest.transform(judged)
        score = F.try_element_at(vector_to_array("probability"), F.lit(2))
    return judged.select(
        "key", "at", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("masked"),
        F.sha2("value", 256).alias("value_sha256"), "name", "before", "after",
        F.coalesce(score, F.lit(0.0)).alias("score"),
        F.coalesce(score >= threshold, F.lit(False)).alias("is_secret"))
