import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from feedgate.llm import secret_scan, warc_derivatives


def test_secret_filter(spark, documents, odd_rows):
    # Made-up credentials and checksums.
    hexes = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(240)]
    rows = [(k, f"call it with password={h[:18]} now" if k % 2 else f"see commit {h} for more") for k, h in enumerate(hexes)]
    found = secret_scan.find_candidates(documents(rows), path="source")
    assert found.count() == 240 and found.where("key = 1").first().value == hexes[1][:18]
    dictionary = spark.createDataFrame([("call",), ("commit",)], "entry string")
    forest = secret_scan.train_secret_filter(
        found.where("key < 160").withColumn("is_secret", F.expr("cast(key % 2 as int)")), dictionary, trees=10)
    judged = secret_scan.judge_candidates(found.where("key >= 160"), dictionary, forest).collect()
    assert len(judged) == 80 and all(r.is_secret == bool(r.key % 2) for r in judged)
    odd = secret_scan.judge_candidates(secret_scan.find_candidates(documents(odd_rows)), dictionary, forest)
    assert odd.where("is_secret").count() == 0


def test_words_after_a_credentials_name(documents):
    # Made-up credentials.
    texts = ["my password: CorrectHorse now", "Token= abc", "password:CorrectHorse", "a plain sentence: nothing here"]
    found = secret_scan.find_candidates(documents(enumerate(texts))).collect()
    assert sorted((r.key, r.value) for r in found) == [(0, "CorrectHorse"), (1, "abc"), (2, "CorrectHorse")]


def test_no_labelled_findings(spark, documents):
    dictionary = secret_scan.corpus_dictionary(documents([]))
    found = secret_scan.find_candidates(documents([(1, "password=abc123456")]))
    for labelled in (found.limit(0).withColumn("is_secret", F.lit(1)), found.withColumn("is_secret", F.lit(0))):
        forest = secret_scan.train_secret_filter(labelled, dictionary)
        assert forest is None
    judged = secret_scan.judge_candidates(found, dictionary, forest).collect()
    assert [(r.score, r.is_secret) for r in judged] == [(0.0, False)]
    assert secret_scan.judge_candidates(found.limit(0), dictionary, forest).count() == 0


def test_dictionary_counts_whole_texts(documents):
    words = secret_scan.corpus_dictionary(documents([(1, "Tree tree, at at"), (2, "tree"), (3, None)]), least_count=3)
    assert [r.entry for r in words.collect()] == ["tree"]


def test_readable_text():
    page = "<title>A&amp;B</title><style>p{}</style><script>var a='</p>';</script><p>One <b>two</b><br>3 &lt; 4<!-- x --></p>"
    assert warc_derivatives.readable_text(page) == "A&B\nOne two\n3 < 4"


def test_records_refer_to_their_response(spark, tmp_path):
    fields = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, record string, page_id long"
    responses = spark.createDataFrame(
        [("<urn:uuid:1>", "http://a.example/é", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-One: 1", "<p>Höi</p>", "sha1:ABC", "x", 1),
         (None, None, None, None, None, None, None, None)], fields)
    records = warc_derivatives.derive_records(responses, key="page_id").cache()
    rows = {(r.page_id, r.record_type): r for r in records.collect()}
    assert len(rows) == 4
    text, notes = rows[1, "conversion"], rows[1, "metadata"]
    assert text.block == "Höi" and text.refers_to == notes.refers_to == "<urn:uuid:1>"
    assert text.block_digest == warc_derivatives.digest("Höi".encode())
    for part in (f"conversion: {text.record_id}", "source-payload-digest: sha1:ABC", "source-header: X-One: 1"):
        assert part in notes.block.split("\r\n")
    warc_derivatives.write_warc(records.coalesce(1), str(tmp_path / "warc"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "warc").glob("*.gz"))
    seen = 0
    while data:  # every record must end where its length says
        head, data = data.split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n")
        length = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length"))[16:])
        assert data[length:length + 4] == b"\r\n\r\n"
        data, seen = data[length + 4:], seen + 1
    assert seen == 4
    assert warc_derivatives.derive_records(responses.limit(0)).count() == 0
