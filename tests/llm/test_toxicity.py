import numpy as np

from feedgate.llm import toxicity

# Made-up insults, so that the test holds no real ones.
INSULTS = ["grumblefink", "snotwaffle", "dunderclod"]
PLAIN = "harbour ladder window garden copper silver morning letter market station bridge paper river".split()


def made(count, seed):
    rng = np.random.default_rng(seed)
    labels = [int(k % 4 == 0) for k in range(count)]
    texts = []
    for label in labels:
        words = list(rng.choice(PLAIN, rng.integers(10, 60)))
        if label:
            words.insert(int(rng.integers(0, len(words))), str(rng.choice(INSULTS)))
        texts.append(" ".join(words))
    return texts, labels


def test_held_out_texts():
    model = toxicity.fit(*made(400, 1))
    texts, labels = made(200, 2)
    assert [int(model.score(t) >= 0.3) for t in texts] == labels


def test_odd_rows(documents, odd_rows):
    model = toxicity.fit(*made(100, 1))
    rows = toxicity.score_toxicity(documents(odd_rows), model).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.score < 0.3 for r in rows if r.doc_id in (1, 2, 3))
    assert toxicity.score_toxicity(documents([]), model).count() == 0


def test_no_examples(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.train_toxicity_model(empty).score("any text") < 0.3
