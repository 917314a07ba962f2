"""Alignment of two tokenizers, against aligning each text in plain Python."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from quill.llm.perfect_hash import PerfectHash
from quill.llm.token_pairs import COUNTS, TwoTokenizers, align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def both():
    contents = []
    for name in FILES:
        with open(name, "rb") as file:
            contents.append(file.read())
    return TwoTokenizers(*contents)


def whole(both, text):
    """Ids of a text encoded in one go; none if its bytes change."""
    a = both.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = both.b.encode(text) if text else []
    same = b"".join(both.sides[0].tokens[i] for i in a) == b"".join(both.sides[1].tokens[i] for i in b) == (" " + text).encode()
    return (a, b) if same else ([], [])


def groups(both, a, b):
    found, left, right = [], [], []
    b = list(b)
    for token in a:
        left.append(token)
        while sum(len(both.sides[1].tokens[i]) for i in right) < sum(len(both.sides[0].tokens[i]) for i in left):
            right.append(b.pop(0))
        if sum(len(both.sides[1].tokens[i]) for i in right) == sum(len(both.sides[0].tokens[i]) for i in left):
            found.append((left, right))
            left, right = [], []
    return found


def test_word_by_word_equals_whole_text(both):
    random.seed(8)
    texts = ["".join(random.choices("ab'sé \n\t,.1　\x1c<▁\x85中  ", k=random.randrange(16))) for _ in range(5000)]
    for text, ids in zip(texts, both.encode(texts)):
        assert tuple(np.frombuffer(x, side.kind).tolist() for x, side in zip(ids, both.sides)) == whole(both, text)


def test_alignment_equals_brute_force(spark, both):
    random.seed(9)
    words = ["unbelievable", "<|endoftext|>", "<s>", "naïve", "12345", "中文", "x=y;", "\n\n", "the", "tokenization"]
    texts = [" ".join(random.choices(words, k=random.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", texts[0], texts[0], "é" * 3000, "ab " * 400_000]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)] + [(None, "the", None, None)]
    got = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string, a_ids string, n_a int"), *FILES).collect()
    expected, counts, most = {}, Counter(), Counter()
    for i, text, *_ in rows:
        a, b = whole(both, text or "")
        found = groups(both, a, b) if len(a) < 10_000 else [([x], [y]) for x, y in zip(a, b)]
        expected[i] = a, b, found
        counts.update((x[-1], y[-1]) for x, y in found)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(got) == len(rows)
    for row in got:
        a, b, found = expected[row.doc_id]
        links = [(x[-1], y[-1]) for x, y in found]
        assert [row[c] for c in COUNTS] == [len(a), len(b), len(found), len(links), sum(counts[p] == most[p[1]] for p in links),
                                            sum(counts[p] for p in links)]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []


def test_each_key_has_its_own_place_and_unknown_keys_fail():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 20_000))
    index = PerfectHash(keys)
    assert sorted(index.places(keys)) == list(range(len(keys)))
    assert len(index.places(keys[:0])) == 0
    with pytest.raises(KeyError):
        index.places(np.array([2**62 + 1]))
