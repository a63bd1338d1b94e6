"""Collocations against counting every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from presswear.llm import collocations


def brute_force(rows, least, top):
    out = []
    for lang in {r[2] for r in rows}:
        counts, n = Counter(), 0
        for text in (r[1] for r in rows if r[2] == lang):
            for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
                words = re.findall(r"[^ \t]+", piece)
                n += len(words)
                counts.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        counts = {p: a for p, a in counts.items() if a >= least}
        inside = {p[i:j] for p, a in counts.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and counts[p[i:j]] <= a}
        found = []
        for p, a in counts.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang or "und", i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [collocations.BLOCK, 20])  # small blocks make many tries
def test_collocations(spark, block, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", block)
    draw = random.Random(13)
    phrases = ["New York city", "to be or not to be", "à la carte", "a a a a a a", "x y z", "\x1c odd \x00"]
    rows = [(i, "".join(draw.choice([*phrases, draw.choice("abcdefgh"), "w%d" % draw.randint(0, 30)]) + draw.choice([" ", " ", "\t", ", ", ".\n"])
                        for _ in range(draw.choice([0, 3, 80]))), draw.choice(["en", "fr", None]), 1, "p") for i in range(120)]
    rows += [(1, None, "en", 1, "p"), (None, "New York city " * 5000, "en", 1, "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, a int, phrase string").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, least=12, top=40).collect()))
    assert got == brute_force(rows, 12, 40) and len(got) > 60
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_tries_find_exactly_their_phrases():
    draw = np.random.default_rng(1)
    paths = np.unique(draw.integers(1, 60, (3000, 3)) ** 2, axis=0)
    text = np.concatenate([paths[draw.permutation(len(paths))[:500]].ravel(), draw.integers(0, 5000, 4000)])
    known = {tuple(p): i for i, p in enumerate(paths.tolist(), 1)}
    want = [known.get(tuple(text[i:i + 3].tolist()), 0) for i in range(len(text))]
    assert collocations.Trie(paths, np.arange(1, len(paths) + 1)).find(text).tolist() == want and max(want) > 0


def test_encoded_texts_stay_apart(spark):
    docs = spark.createDataFrame([("b a, b", "en"), ("", "en"), (None, None), ("a", "fr")], "text string, lang string").coalesce(1)
    known = spark.sparkContext.broadcast({"en": {b"a": 1, b"b": 2}})
    codes = [np.frombuffer(r.codes, np.int32).tolist() for r in collocations.encode(docs, [known]).collect()]
    assert codes == [[2, 1, 0, 2, 0], [0], [0], [0, 0]]
