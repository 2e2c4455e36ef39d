import pytest
from pyspark.sql import functions as F

from feedgate.llm import mixture


def test_targets_share_the_excess():
    found = mixture.source_targets(110, {"a": 10, "b": 50, "c": 50}, {"a": 5, "b": 2, "c": 1})
    assert found == {"a": 30.0, "b": pytest.approx(80 * 2 / 3), "c": pytest.approx(80 / 3)}
    assert mixture.source_targets(0, {"a": 0}, {"a": 1}) == {"a": 0.0}


def test_flow_repeats_as_little_as_possible():
    # Group 0 serves both sources, so group 1 need not repeat.
    taken = mixture.route({0: (100, [0, 1]), 1: (50, [0]), 2: (10, [1])}, [100, 60])
    assert taken == {0: 100, 1: 50, 2: 10}
    assert mixture.route({0: (10, [0])}, [25]) == {0: 25}
    assert mixture.route({0: (10, [0])}, [99]) == {0: 30}


def test_sources_meet_their_targets(documents):
    docs = documents([(k, "word " * (k % 17 + 1)) for k in range(300) if k != 7])
    rows = mixture.mix_sources(docs, F.array("source"), slices=16).collect()
    assert len(rows) == 299
    for source in ("s0", "s1", "s2"):
        own = [r for r in rows if r.sources == [source]]
        assert sum(r.taken for r in own) == round(own[0].targets[0])
        assert sum(r["size"] for r in own) == own[0].source_sizes[0]
        assert all(r.taken <= 3 * r["size"] for r in own)
    again = mixture.mix_sources(docs.repartition(5), F.array("source"), slices=16).collect()
    assert sorted((r.key, r.taken) for r in rows) == sorted((r.key, r.taken) for r in again)


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    rows = mixture.mix_sources(docs, F.array("source")).collect()
    assert len(rows) == len(odd_rows)
    assert {r["size"] for r in rows if r.key in (1, 2, 3)} == {0}
    mixed = mixture.take_mixture(docs, F.array("source"))
    assert mixed.columns == [*docs.columns, "taken_words"] and mixed.where("taken_words = 0").count() == 0
    again = mixture.take_mixture(mixed, F.array("source"))
    assert again.columns == mixed.columns and again.count() > 0
    assert mixture.mix_sources(documents([]), F.array("source")).count() == 0
