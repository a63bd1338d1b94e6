"""The filter audit against trying every order on every document. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from presswear.llm import audit

DOCS = "doc_id long, text string, source string, mask int, n int, digest string"
LABELS = "doc_id long, quality int, toxic int, source string"


def test_audit_agrees_with_every_chain(spark):
    draw = random.Random(12)
    texts = [None, "", "w x ä", "Ä " * 300, "one two\tthree\x0bfour" * 90, "A" * 50_000]
    for _ in range(60):
        words = [draw.choice("ab AB é").strip() + str(draw.randint(0, draw.choice([40, 400]))) for _ in range(draw.choice([150, 250]))]
        texts.append(" ".join(words) + draw.choice(["", "", " $"]))
    rows = [(i, text, draw.choice(["a", "b", None]), 0, 0, "x") for i, text in enumerate(texts + draw.choices(texts, k=40))]
    rows += [(3, texts[3], "a", 0, 0, "x"), (None, texts[7], "b", 0, 0, "x")]  # a repeated row's text, a row without an id
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1]), "x") for i in range(0, len(rows), 2)]

    marks, kinds = {i: (q == 1, t == 1) for i, q, t, _ in labels}, Counter()
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), any(i is not None and j is not None and j < i and (t or "") == text for j, t, *_ in rows))
        kinds[source or "", "".join(f for f, bad in zip("ABCDE", failed) if bad), marks.get(i, (False, False))] += 1
    want, shapley = {}, Counter()
    for part in {k[0] for k in kinds}:
        for order in map("".join, permutations("ABCDE")):
            left = {k[1:]: n for k, n in kinds.items() if k[0] == part}
            for step, name in enumerate(order, 1):
                gone = {k: left.pop(k) for k in list(left) if name in k[0]}
                failing = sum(n for k, n in kinds.items() if k[0] == part and name in k[1])
                removed = sum(gone.values())
                shapley[part, name] += removed
                want[part, order, step] = (
                    sum(left.values()), removed, failing - removed, sum(n for k, n in kinds.items() if k[:2] == (part, name)),
                    sum(n for k, n in gone.items() if k[1][0]), sum(n for k, n in gone.items() if k[1][1]))
    docs, table = spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit.audit_filters(audit.count_masks(docs, table)).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert audit.audit_filters(audit.count_masks(docs.limit(0), table)).count() == 0
