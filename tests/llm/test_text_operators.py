"""The text operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests, odd and offensive ones included.
"""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from presswear.llm import contamination, exact, extraction, language, mixing, near, passages, quality, sharding, toxicity
from presswear.llm.components import connected_components
from presswear.llm.text import read, sift, store, store_only
from presswear.session import checkpoint_dir
from presswear.sources import storage

SCHEMA = "doc_id long, text string, lang string, source string, size int, record string, id int, _copy int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeiounrstlö") for _ in range(draw.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Null and empty texts, repeated rows and ids, copies, near copies, a shared passage, a very long text."""
    shared = prose(1, 60)
    texts = [None, "", "", "!!!", "One two.", "one TWO.", prose(2, 80), prose(2, 80) + " changed end", prose(3, 90),
             prose(4, 30) + " " + shared + " " + prose(5, 40), prose(6, 25) + "\n" + shared, prose(7, 90_000), "Äöü ß " * 80]
    out = [(i, t, "xx", f"s{i % 2}", 1, "r", 2, 3) for i, t in enumerate(texts)]
    return out + [out[6], out[6], (None, prose(8, 50), None, None, None, None, None, None), (3, prose(9, 50), "xx", "s1", 1, "r", 2, 3)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def ordered(found):
    return sorted(found, key=str)


@pytest.mark.parametrize("prime", [exact.PRIME, 3])  # with 3, most fingerprints are equal without equal texts
def test_exact_duplicates(docs, empty, rows, prime):
    got = exact.exact_duplicates(docs, prime, piece=1000).collect()
    by_text = {}
    for i, text, *_ in rows:
        by_text.setdefault(lower(text), []).append(i)
    want = []
    for i, text, *_ in rows:
        ids = by_text[lower(text)]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, hashlib.sha256(lower(text).encode()).hexdigest()))
    assert ordered(map(tuple, got)) == ordered(want)
    assert exact.exact_duplicates(empty).count() == 0


def test_fingerprints_compose():
    text = os.urandom(1000)
    parts = [exact.piece_fingerprint(x) for x in (text[:10], text[10:500], text[500:])]
    assert exact.combine(parts[0], exact.combine(parts[1], parts[2])) == exact.fingerprint(text, piece=64)


@pytest.mark.parametrize("wide", [passages.WIDE, 1])
def test_repeated_passages(docs, empty, rows, wide):
    texts = [(text or "").encode() for _, text, *_ in rows]
    starts = Counter(t[k:k + 200] for t in texts for k in range(len(t) - 199))
    want = []
    for (i, *_), text in zip(rows, texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if starts[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        left = bytes(b for b, g in zip(text, gone) if not g)
        want.append((i, len(text), sum(gone), hashlib.sha256(left).hexdigest()))
    got = passages.remove_repeats(docs, wide, unit=3).select("doc_id", "n_bytes", "n_removed", "kept_sha256")
    assert ordered(map(tuple, got.collect())) == ordered(want)
    assert sum(w[2] for w in want) > 1000
    assert passages.remove_repeats(empty).count() == 0


def shingle_set(text):
    found = WORD.findall(lower(text))
    return {tuple(found[k:k + 5]) for k in range(max(len(found) - 4, min(len(found), 1)))}


@pytest.mark.parametrize("block", [near.BLOCK, 200])  # small blocks spread one component over many units
def test_near_duplicates(spark, docs, empty, rows, block, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", block)
    copies = [(100 + k, " ".join([*prose(20, 120).split()[:119 - k % 6], f"end{k}"]), None, None, None, None, None, None) for k in range(12)]
    table = docs.union(spark.createDataFrame(copies, SCHEMA)).withColumn("row", F.monotonically_increasing_id()).cache()
    sets = {r["row"]: shingle_set(r["text"]) for r in table.collect()}
    similar = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    got = {r["row"]: r for r in near.near_duplicates(table, "row").collect()}
    assert {a: r["links"] for a, r in got.items()} == {a: len(x) for a, x in similar.items()}
    for a, others in similar.items():
        assert all(got[a]["class_id"] == got[b]["class_id"] for b in others)
        assert got[a]["class_id"] == a or others
    assert near.near_duplicates(empty).count() == 0


def test_connected_components(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7), (50, 50), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 100, 50: 50}


def test_contamination(spark, docs, empty, rows):
    items = [(1, prose(1, 60)), (2, prose(1, 60)[:150]), (3, "two"), (4, ""), (5, None), (None, prose(3, 12)), (6, prose(99, 30))]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for i, text in items:
        found = WORD.findall(lower(text))
        for k in range(max(len(found) - 9, min(len(found), 1))):
            windows.setdefault(tuple(found[k:k + 10]), set()).add(i)
    want = []
    for i, text, *_ in rows:
        found, hit, of = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    of |= windows[tuple(found[k:k + size])]
        want.append((i, len(found), len(hit), sorted(str(x) for x in of if x is not None)))
    index = contamination.build_index(docs)
    for most in (contamination.ITEM_BYTES, 1):  # all items at once, and one at a time
        got = contamination.search_index(index.cache(), table, item_bytes=most).collect()
        hits = [(r["doc_id"], r["n_words"], len({k for s in r["spans"] for k in range(s["first"], s["last"])}), r["items"]) for r in got]
        assert ordered(hits) == ordered(want)
        assert all(set(r["items"]) <= set(r["near"]) for r in got)
    assert contamination.search_index(contamination.build_index(empty), table).count() == 0
    assert contamination.search_index(index, table.limit(0)).where("size(spans) > 0").count() == 0


def test_sharding(docs, empty, rows):
    got = sharding.assign_shards(docs, 4, bucket_bytes=1000).collect()
    assert ordered(tuple(r["record"]) for r in got) == ordered(rows)
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 4
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.assign_shards(empty, 4).count() == 0


def test_mixing(spark, docs, empty, rows):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 == 0, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    mixed = mixing.mix_sources(many, {"a": 3, "b": 1})
    counts = Counter(r[0] for r in mixed.select("record.source").collect())
    assert counts["a"] == pytest.approx(15_000, rel=0.05) and counts["b"] == pytest.approx(5_000, rel=0.05) and None not in counts
    per_doc = Counter(Counter(r["doc_id"] for r in mixed.where("record.source = 'a'").select("record.doc_id").collect()).values())
    assert per_doc[7] / 2000 == pytest.approx(0.146, abs=0.03)  # Poisson with mean 7.5
    assert set(map(str, mixing.mix_sources(docs).select("record.*").distinct().collect())) <= set(map(str, docs.collect()))
    assert mixing.mix_sources(empty).count() == 0


def test_mixing_keeps_rows_without_own_id(spark):
    one_id = F.when(F.col("id") % 3 == 1, -1).when(F.col("id") % 3 == 2, F.col("id"))  # a third null, a third equal
    many = spark.range(15_000).select(one_id.alias("doc_id"), F.format_string("text %05d", "id").alias("text"), F.lit("a").alias("source"))
    mixed = mixing.mix_sources(many).select("record.*")
    for group in ("doc_id IS NULL", "doc_id = -1", "doc_id >= 0"):
        found = mixed.where(group)
        assert found.count() == pytest.approx(5_000, rel=0.06)
        assert found.distinct().count() / 5_000 == pytest.approx(0.632, abs=0.03)  # Poisson with mean 1


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article class="post"><h1>Title &amp; more</h1><p>First <b>bold</b>
      text<br>goes on<p>Second.<div class="ad">Buy</div><ul><li>Item</li></ul><form><p>Sign up</p></form></article>
      <section id="comments"><p>Nice!</p></section><aside>Related</aside><footer>&copy;</footer><script>x("</p>")</script></body>"""
    assert extraction.main_text(page) == "Title & more\n\nFirst bold text goes on\n\nSecond.\n\nItem"
    body = "A paragraph that is long enough to tell the text from what surrounds it on this page."
    unmarked = f"<body><div><a href=x>Home</a></div><div>{body}</div><div>{body}</div><div><a>Next</a></div><div><a>Top</a></div><div><a>Up</a></div><div>end</div>"
    assert extraction.main_text(unmarked) == f"{body}\n\n{body}"
    assert [extraction.main_text(x) for x in (None, "", "<p", "<script>a")] == ["", "", "", ""]


def test_short_articles_without_marks():
    assert extraction.main_text("<p>Short note.</p>") == "Short note."
    links = "<div><a href=x>Home</a></div>" * 3
    assert extraction.main_text(f"<body>{links}<h1>Title</h1><p>Short note.</p>{links}</body>") == "Title\n\nShort note."
    assert extraction.main_text(links) == ""


def test_class_names_of_the_article_stay():
    page = "<article><p>Text.</p>" + "".join(f'<div class="{c}">{c}</div>' for c in (
        "share-price", "search-results", "cookie-notice", "ad-container", "post", "social share-buttons")) + "</article>"
    assert extraction.main_text(page) == "Text.\n\nshare-price\n\nsearch-results\n\npost"


def test_line_blocks_find_the_marked_article(spark, small_dir):
    for row in read(spark, small_dir, "pages").collect():
        without = re.sub(r"(</?)(article|main)\b", r"\1div", row["html"])
        assert extraction.main_text(without) == extraction.main_text(row["html"])


def test_odd_pages(spark):
    long_page = "<p>" + "word " * 400_000
    rows = [(1, "u", long_page, 5), (2, None, None, 5), (2, None, None, 5), (None, "u", "<p>a&amp;b", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    assert ordered((r[0], r[3]) for r in extraction.extract_text(pages).collect()) == ordered([(1, 1_999_999), (2, 0), (2, 0), (None, 3)])
    assert extraction.extract_text(pages.limit(0)).count() == 0


def test_extraction_keeps_articles(spark, small_dir):
    pages = {r["page_id"]: r["html"] for r in read(spark, small_dir, "pages").collect()}
    for row in extraction.extract_pages(spark, small_dir).collect():
        article = re.search(r"<article>(.*)</article>", pages[row["page_id"]], re.S)[1]
        assert len(row["text"]) == row["n_chars"] > 0
        assert "".join(row["text"].split()) == "".join(extraction.main_text(f"<p>{re.sub('<[^>]*>', ' ', article)}", surge=0).split())


def accuracy(scored, truth, column, guess):
    joined = scored.where("held_out").join(truth.select("doc_id", column), "doc_id")
    return joined.agg(F.avg((F.col(column).cast("string") == F.col(guess).cast("string")).cast("int"))).first()[0]


def test_held_out_accuracy(spark, small_dir):
    middle = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = read(spark, middle, "labels")
    assert accuracy(language.identify_languages(spark, middle), read(spark, middle, "documents"), "lang", "lang_pred") > 0.98
    assert accuracy(quality.rate_quality(spark, middle), labels, "quality", "predicted") > 0.95
    assert accuracy(toxicity.rate_toxicity(spark, middle), labels, "toxic", "predicted") > 0.9


def test_models_take_odd_texts(docs, empty, rows):
    languages = language.fit_languages([(prose(k, 50), "xx") for k in range(5)] + [("日本語の文章です", "ja")] * 5)
    got = {(r["doc_id"], r["lang_pred"]) for r in language.predict_languages(docs, languages).collect()}
    assert {(0, "und"), (1, "und"), (3, "und"), (6, "xx")} <= got
    assert quality.score_quality(docs, quality.fit_quality([])).where("score BETWEEN 0 AND 1").count() == len(rows)
    model = toxicity.fit_toxicity([(prose(k, 30) + " vile" * (k % 2), k % 2) for k in range(200)], languages)
    scores = toxicity.score_toxicity(docs.where("length(text) IS NULL OR length(text) < 10000"), model)
    assert scores.where("_toxicity < 0.5").count() == len(rows) - 1
    assert toxicity.score_toxicity(docs, model).where("_toxicity BETWEEN 0 AND 1").count() == len(rows)
    assert toxicity.score_toxicity(empty, model).count() == language.predict_languages(empty, languages).count() == 0


def test_thresholds_come_from_the_counts(spark):
    languages = language.fit_languages([(prose(k, 50), "xx") for k in range(5)] + [("日本語の文章です", "ja")] * 5)
    texts = [(k, prose(k, 30) + " vile" * (k % 2), k % 2) for k in range(300)]  # every other one counts as toxic here
    model = toxicity.fit_toxicity([t[1:] for t in texts[:200]], languages)
    docs = spark.createDataFrame([*texts, (None, "vile", 1), (300, None, None)], "doc_id long, text string, toxic int")
    logits = {r["doc_id"]: r["logit"] for r in toxicity.judge(docs, model).collect()}
    found = toxicity.calibrate(docs.drop("toxic"), docs.select("doc_id", "toxic"), model, least=100)
    assert set(found) == {"", "xx"} and found[""] == found["xx"]
    assert max(logits[k] for k in range(0, 300, 2)) < found["xx"] <= min(logits[k] for k in range(1, 300, 2))
    assert set(toxicity.calibrate(docs.drop("toxic"), docs.select("doc_id", "toxic"), model, least=1000)) == {""}
    assert toxicity.calibrate(docs.drop("toxic").limit(0), docs.select("doc_id", "toxic"), model) == {}


def test_sift_spares_rows_without_keys(spark):
    rows = spark.range(20_000).select(F.col("id").alias("n"), F.lit(1).alias("bitmap"))
    for keys in (rows.where("n % 100 = 0").select("n"), rows.select("n").limit(0)):
        free, others = sift(rows, keys, "n")
        assert free.join(keys, "n").count() == 0 and free.columns == others.columns == rows.columns
        assert free.count() + others.count() == 20_000 and free.count() > 18_000


def test_intermediate_tables_are_deleted(spark):
    kept = store_only(spark, lambda: store(store(spark.range(5), "kept_first"), "kept_second").where("id > 1"), "kept_result")
    left = [name.split("-")[0] for name in storage.names(spark, checkpoint_dir(spark)) if name.startswith("kept_")]
    assert kept.count() == 3 and set(left) == {"kept_result"}


def test_pipeline(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    documents = read(spark, small_dir, "documents")
    assert result.columns == [*documents.columns, "shard", "slot"]
    kept = result.select("doc_id").distinct()
    assert 0 < kept.count() < documents.count() and kept.join(documents, "doc_id", "left_anti").count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs, empty, small_dir):
    docs = docs.withColumns({"_toxicity": F.lit("kept"), "_row_key": F.lit(7)})
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0
        got = stage(spark, docs, small_dir)
        assert got.where("_toxicity = 'kept' AND _row_key = 7").count() == got.count()
        assert set(docs.columns) <= set(got.columns) and got.count() > 0, name
        if name == "near_duplicates":  # of two equal rows and a near copy one stays, texts without words all do
            assert Counter(r["doc_id"] for r in got.collect() if r["doc_id"] in (0, 1, 2, 3, 6, 7)) in (
                {0: 1, 1: 1, 2: 1, 3: 2, 6: 1}, {0: 1, 1: 1, 2: 1, 3: 2, 7: 1})
