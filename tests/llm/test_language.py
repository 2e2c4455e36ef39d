import numpy as np

from feedgate.llm import language

WORDS = {"en": "the and with that from this have would there their about which could other".split(),
         "de": "der und nicht über schön gegen werden zwischen möglich straße durch haben".split()}


def sentences(name, count, seed):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS[name], rng.integers(4, 30))) for _ in range(count)]


def trained():
    texts = [(t, n) for n in WORDS for t in sentences(n, 150, 1)]
    order = np.random.default_rng(2).permutation(len(texts))
    return language.fit([texts[k][0] for k in order], [texts[k][1] for k in order])


def test_unseen_texts_are_recognised():
    model = trained()
    for name in WORDS:
        found, scores = model.predict(sentences(name, 50, 9))
        assert found == [name] * 50 and scores.min() > 0.5


def test_long_texts_score_like_their_parts():
    model = trained()
    text = sentences("de", 1, 3)[0] + " "
    whole, _ = model.logits([text * 500], chunk_bytes=1000)
    one, _ = model.logits([text * 500])
    assert np.allclose(whole, one, atol=0.05)


def test_odd_rows_and_filter(spark, documents, odd_rows):
    model = trained()
    rows = language.predict_language(documents(odd_rows), model).collect()
    assert len(rows) == len(odd_rows)
    assert all(r.lang_pred == "und" and not r.accepted and r.score == 0 for r in rows if r.doc_id in (1, 2, 3, 7))
    docs = documents(odd_rows + [(10, WORDS["de"][1] + " nicht über"), (11, "123")])
    kept = language.keep_recognised(docs, model)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 10 in ids and not ids & {1, 2, 3, 7, 11}
    assert language.predict_language(documents([]), model).count() == 0


def test_training_without_labels(documents):
    model = language.train_language_model(documents([]))
    assert model.predict(["some text"])[0] == ["und"]
