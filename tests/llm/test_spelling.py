import random
from collections import Counter

import pytest

from feedgate.llm import spelling
from feedgate.llm.storage import stage


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute(counts, times=5):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b), default=None) for a, found in near.items()}
    form = {a: b if b and counts[b] >= times * counts[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return sorted((a, form[a], root(a), counts[a], len(near[a]), counts.get(form[a])) for a in counts)


def random_words(seed, letters, count):
    draw = random.Random(seed)
    return {"".join(draw.choices(letters, k=draw.randint(6, 9))): 5 ** draw.randint(0, 6) for _ in range(count)}


@pytest.mark.parametrize("seed, letters, count, block", [(1, "ab", 250, 20), (2, "abcé", 500, 100_000), (3, "xyz", 400, 7)])
def test_equals_comparing_all_pairs(spark, seed, letters, count, block):
    counts = random_words(seed, letters, count)
    words = stage(spark.createDataFrame(list(counts.items()), "word string, n long"), "words")
    assert sorted(map(tuple, spelling.group_variants(words, block_words=block).collect())) == brute(counts)


def test_words_of_whole_texts(documents, odd_rows):
    rows = [*odd_rows, (8, "Harbour harbour HARBOUR harbor Éclair éclair short x " * 5), (9, "harbor-harbour1harbour"),
            (10, "harbour " * 40)]
    counts = Counter({"harbour": 15 + 2 + 40, "harbor": 6})
    found = {r.word: tuple(r) for r in spelling.spelling_variants(documents(rows)).collect()}
    assert found["harbor"] == ("harbor", "harbour", "harbour", counts["harbor"], 1, counts["harbour"])
    assert found["harbour"][1:] == (None, "harbour", counts["harbour"], 1, None)
    assert found["Éclair"][3:5] == found["éclair"][3:5] == (5, 1)  # only A to Z change case
    assert spelling.spelling_variants(documents([])).isEmpty()
