import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedgate.llm import packing
from feedgate.llm.storage import stage

TOKENIZER_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER_FILE), reason="TOKENIZER_DIR has no word_bpe_49k.json")


@needs_tokenizer
def test_ids_equal_the_tokenizer_library():
    own, library = packing.WordTokenizer(TOKENIZER_FILE), Tokenizer.from_file(TOKENIZER_FILE)
    draw = random.Random(5)
    letters = [chr(code) for code in range(33, 0x180)] + list(" ' \n\t\x1c\x85　̧́Σİ가각😀﻿")
    texts = ["", " ", "It's DON'T ''s 12 34", "a<|endoftext|>B <|startoftext|>", "ΑΣ Σ", "x\x1cy \x1d z"]
    texts += ["".join(draw.choices([*letters, " ", "s", "'", "e"], k=40)) for _ in range(3000)]
    for text in texts:
        assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


@pytest.mark.parametrize("counts", [
    {}, {2048: 3}, {1: 5000}, {1500: 7, 548: 3, 549: 4, 274: 9}, {n: n % 5 for n in range(1, 2049)}, {700: 1, 600: 10 ** 12}])
def test_plan_places_every_piece_once(counts):
    slots = sorted(packing.plan_slots(counts))
    fill, total = defaultdict(list), sum(n * count for n, count in counts.items())
    ends = {(a[0], a[1]): b[1] for a, b in zip(slots, slots[1:]) if a[0] == b[0]}
    sequences = 0
    for length, rank, first, each, offset in slots:
        end = ends.get((length, rank), counts[length])
        sequences = max(sequences, first + -(-(end - rank) // each))
        for piece in range(min(end - rank, 20_000)):
            fill[first + piece // each].append((offset + piece % each * length, length))
    if sum(counts.values()) < 20_000:
        assert sum(map(len, fill.values())) == sum(counts.values())
        for places in fill.values():
            ends = [0, *(offset + length for offset, length in sorted(places))]
            assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert total / 2048 <= sequences <= 1.25 * total / 2048 + 1


@needs_tokenizer
def test_packed_sequences_hold_all_texts(spark, documents, odd_rows):
    rows = [*odd_rows, (8, "a longer text " * 2000), *((k, "copy of one text") for k in range(20, 60))]
    pieces = stage(packing.tokenize_in_pieces(documents(rows), TOKENIZER_FILE), "pieces")
    placed = packing.place_pieces(pieces).collect()
    sequences = {r.sequence_id: (r.length, bytes(r.ids)) for r in packing.join_sequences(packing.place_pieces(pieces)).collect()}
    assert all(length <= 2048 and len(ids) == 4 * length for length, ids in sequences.values())
    assert sum(length for length, _ in sequences.values()) == sum(r.length for r in placed)
    library = Tokenizer.from_file(TOKENIZER_FILE)
    whole = [np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for _, text in rows]
    found = defaultdict(dict)
    for r in placed:
        found[r.doc_id].setdefault(r.start, []).append(bytes(r.ids))
    assert b"".join(part for _, (part,) in sorted(found[8].items())) == whole[len(odd_rows)]
    assert sorted(found[5][0]) == sorted(ids for (key, _), ids in zip(rows, whole) if key == 5)
    assert sum(r.piece == 0 for r in placed) == len(rows)


@needs_tokenizer
def test_clashing_columns_and_no_rows(spark, documents):
    empty = stage(packing.tokenize_in_pieces(documents([]), TOKENIZER_FILE), "pieces")
    assert packing.place_pieces(empty).isEmpty()
    rows = stage(spark.createDataFrame([(1, 3, "x"), (2, 5, None)], "`rank` int, length int, `group` string"), "pieces")
    assert sorted(map(tuple, packing.place_pieces(rows, 8).collect())) == [(1, 3, "x", 0, 5), (2, 5, None, 0, 0)]
    with pytest.raises(ValueError, match="1 to 4"):
        packing.place_pieces(rows, 4)
