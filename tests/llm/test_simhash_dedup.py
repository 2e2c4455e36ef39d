import random

import pytest
import xxhash

from feedgate.llm import components, simhash_dedup


def slow_simhash(text, size=4):
    words = text.encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + size]), 42) for k in range(max(1, len(words) - size + 1))]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups_of(links, members):
    """Least member that each member reaches, by union-find."""
    parent = {m: m for m in members}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {m: root(m) for m in members}


def test_fingerprint():
    rng = random.Random(1)
    for size in (0, 1, 3, 4, 5, 50, 300):
        text = " ".join(rng.choice(["Ab", "c", "é", "long-word"]) + str(rng.random())[:4] for _ in range(size))
        assert simhash_dedup.simhash(text) == slow_simhash(text) == simhash_dedup.simhash(text, piece=7)


@pytest.mark.parametrize("crowd", [2000, 3])
def test_links_connect_like_all_close_pairs(spark, crowd):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)} | {0}
    for start in list(values)[:12]:
        for _ in range(8):  # chains and dense clusters of near fingerprints
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(start)
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    links = simhash_dedup.close_links(spark.createDataFrame([(v,) for v in values], "print long"), crowd=crowd)
    assert groups_of([tuple(r) for r in links.collect()], values) == groups_of(close, values)


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {
        k: 0 if k <= 60 else 100 for k in [*range(1, 61), *range(101, 130)]}


def test_groups_and_filter(documents, odd_rows):
    docs = documents(odd_rows + [(20, "One two three four five"), (21, "one TWO three\nfour five"), (22, "quite another text")])
    groups = simhash_dedup.near_duplicate_groups(docs).collect()
    assert len(groups) == len(odd_rows) + 3
    assert {r.component for r in groups if r.key in (20, 21)} == {20}
    assert {r.component for r in groups if r.key in (1, 2, 3)} == {1}
    kept = simhash_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id for r in kept.collect()), key=str)
    assert found == sorted([1, 4, 5, 5, 5, 6, 7, 20, 22, None], key=str)
    assert simhash_dedup.near_duplicate_groups(documents([])).count() == 0
