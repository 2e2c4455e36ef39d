"""The whole corpus preparation on small tables that the test builds."""

import random

import corpus_pipeline
from feedgate.llm.storage import stage

WORDS = {"en": "the river runs past old mills and quiet farms where people walk in spring".split(),
         "de": "der Fluss zieht an alten Höfen vorbei und die Leute gehen im Frühling dort".split()}
PASSAGE = "an item asks which metal is liquid at room temperature and why"


def write_tables(spark, folder, docs):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def test_pipeline_drops_copies_and_leaks_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(5)
    text = lambda lang: " ".join(rng.choice(WORDS[lang]) for _ in range(60))
    docs = [(k, text(lang), lang, f"s{k % 3}") for k in range(80) for lang in [("en", "de")[k % 2]]]
    docs += [(100, docs[0][1], "en", "s1"), (101, f"{text('en')} {PASSAGE} {text('en')}", "en", "s0"),
             (102, None, None, None), (103, "", "en", "s2"), (104, " \n ", "de", None), (103, "", "en", "s2")]
    write_tables(spark, tmp_path, [(*row, len(row[1] or "")) for row in docs])
    filtered = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:-1]:
        filtered = stage(apply(spark, filtered, str(tmp_path)), "filtered")
    texts = {row.doc_id: row.text for row in filtered.collect()}
    kept = set(texts)
    # Of the copy only an emptied document is left, which stands for all empty ones.
    assert texts[0] == docs[0][1] and texts[100] == ""
    assert kept == {*range(80), 100}
    # The mixture leaves out part of the sources that exceed their share, and all of none.
    mixed = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert mixed < kept and {k % 3 for k in mixed} == {0, 1, 2} and mixed >= {k for k in range(1, 80) if k % 3 == 0}


def test_pipeline_of_no_documents(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
