"""Digests, token counts and benchmark passages."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgate.llm import decontamination, digests, token_counts


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_digest_and_likeness():
    rng = random.Random(3)
    text = " ".join(rng.choice(["north", "south", "east", "west", "wind", "rain"]) for _ in range(400))
    own = digests.digest(text.encode())
    assert digests.likeness(own, digests.digest(text.encode(), piece=100)) == 1
    other = digests.digest(bytes(rng.randrange(256) for _ in range(3000)))
    assert 0 <= digests.likeness(own, other) < digests.likeness(own, digests.digest(text[:1200].encode())) <= 1


def test_next_document_by_descending_id(spark, documents):
    texts = {k: f"text {k} " * (k % 5) for k in range(40)}
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps several ranges in so small a table
    try:
        rows = digests.compare_with_next(documents(texts.items())).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    import hashlib
    assert len(rows) == 40
    for r in rows:
        after = texts[(r.doc_id - 1) % 40]
        edited = digests.spliced(texts[r.doc_id], after)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_next == digests.likeness(bytes.fromhex(r.fingerprint), digests.digest(after.encode()))
        assert len(r.edited_fingerprint) == len(r.fingerprint)


def test_digest_odd_rows(documents, odd_rows):
    assert digests.compare_with_next(documents(odd_rows)).count() == len(odd_rows)
    assert digests.compare_with_next(documents([])).count() == 0
    assert digests.compare_with_next(documents([(1, "alone")])).first().near_next == 1
    for kind in ("int", "string", "date"):
        keyed = documents([(None, "no id"), (None, "none")]).withColumn("doc_id", F.lit(None).cast(kind))
        assert digests.compare_with_next(keyed).count() == 2
    numbered = documents([(1, "one"), (2, "two")]).withColumn("doc_id", F.col("doc_id").cast("int"))
    assert sorted(r.doc_id for r in digests.compare_with_next(numbered).collect()) == [1, 2]


def test_token_counts_equal_the_tokenizers(documents, odd_rows):
    rng = random.Random(4)
    signs = "aB1 \n\t'é.ß中\x85  \x1c😀-"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(80))) for _ in range(400)]
    texts += ["it's we'll  a\n\n b", "x<|endoftext|> y<|endoftext|>", "<|endoftext", *(t or "" for _, t in odd_rows)]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    rows = token_counts.count_tokens(documents(enumerate(texts)), tokenizer_file()).collect()
    assert [(r.n_tokens, r.n_bytes) for r in sorted(rows, key=lambda r: r.doc_id)] == [
        (n, len(t.encode())) for n, t in zip(expected, texts)]


def test_benchmark_passages(spark, documents, odd_rows):
    long = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, long), (2, "Solo"), (3, "short item"), (4, None), (5, "..."), (1, long)],
                                  "item_id long, text string")
    docs = documents(odd_rows + [(20, f"x {long.upper()}! y"), (21, long[:40]), (22, "a short, item solo"), (23, "item short")])
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert (found[20].n_words, found[20].spans, found[20]["items"]) == (14, [[1, 13]], ["1"])
    assert found[21].spans == [] and found[23].spans == [] and found[1].n_words == 0
    assert (found[22].spans, found[22]["items"]) == ([[1, 4]], ["2", "3"])
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows) + 2
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).where("size(items) > 0").count() == 0


def test_benchmark_passages_equal_a_search_of_every_place(spark, documents):
    rng = random.Random(8)
    signs = ["a", "B", "é", "7", "x1"]
    text = lambda most: " ".join(rng.choice(signs) for _ in range(rng.randrange(most)))
    texts, items = {k: text(120) for k in range(150)}, {k: text(9) for k in range(60)}
    found = decontamination.find_benchmark_passages(
        documents(texts.items()), spark.createDataFrame(list(items.items()), "item_id long, text string"), size=5).collect()
    assert len(found) == len(texts)
    for r in found:
        words, hit, names = texts[r.doc_id].lower().split(), set(), set()
        for name, value in items.items():
            wanted = value.lower().split()
            n = min(5, len(wanted))
            for window in ([wanted[k:k + n] for k in range(len(wanted) - n + 1)] if n else []):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == window:
                        hit.update(range(at, at + n))
                        names.add(str(name))
        assert {k for first, behind in r.spans for k in range(first, behind)} == hit
        assert r["items"] == sorted(names) and r.n_words == len(words)


def test_short_texts_have_their_own_digests():
    cat, dog = digests.digest(b"cat"), digests.digest(b"dog")
    assert cat != dog and digests.likeness(cat, dog) < 1
    assert digests.digest(b"a longer text", piece=4) == digests.digest(b"a longer text")
