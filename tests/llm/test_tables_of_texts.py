"""Near duplicates, components, page text, archives and the pipeline on small tables."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from yearpanel.llm import graph, page_text, prefix_tree_join, warc


def brute_components(texts, n, percent):
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i, _ in texts}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_duplicate_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree_join, "BLOCK", 8)  # so that groups are cut
    rng = random.Random(6)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice((3, 12, 40, 90)))]
        for _ in range(rng.choice((1, 2, 14))):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(300)}"
            texts.append(" ".join(copy))
    texts += ["", None, "Hi", "hi", "  "]
    rng.shuffle(texts)
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in prefix_tree_join.duplicate_components(docs, 4, 85).collect()}
    assert got == brute_components([(i, t) for i, t, _ in rows], 4, 85)


def test_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert prefix_tree_join.duplicate_components(docs).count() == 0


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (200, 200)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 200: 200}


PAGE = (
    '<html><head><title>t</title></head><body><nav><a href="/">menu</a></nav><div class="cookie-notice">We use cookies</div>'
    "<article><h1>Title {0}</h1><p>First &amp; {0}\n  line<br>second<p><b>Bold</b>, end&#46;</article>"
    '<div id="comments"><p>A reader says {0}</p></div><form>Sign up</form><footer>{0} &copy;</footer>'
)


def test_page_text_keeps_the_article_only(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i), "x") for i in range(4)]
    rows += [(9, None, None, ""), (10, "http://b.example/", "", ""), (11, "http://[bad", "plain text", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in page_text.extract(pages).collect()}
    assert got[2].text == "Title 2\nFirst & 2 line\nsecond\nBold, end."
    assert got[9].text == got[10].text == "" and got[10].n_chars == 0
    assert got[11].text == "plain text"


def test_page_text_without_article_drops_what_all_pages_repeat(spark):
    page = "<body><div class=top>Site name</div><div class=story>Story {0}<p>More {0}</div></body>"
    rows = [(i, "http://c.example/", page.format(i)) for i in range(4)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Story {i}\nMore {i}" for i in range(4)}


def texts_of(spark, page, n=4):
    rows = [(i, "http://d.example/", page.format(i)) for i in range(n)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got)]


def test_page_text_is_not_misled_by_class_names(spark):
    menu = '<nav class="main-nav"><a>Menu {0}</a></nav>'
    plain = f'<body class="has-sidebar">{menu}<div class="content">Story {{0}}</div></body>'
    marked = f'<body>{menu}<div class="with-sidebar"><article>Story {{0}}</article></div></body>'
    role = f'<body>{menu}<div role="main">Story {{0}}</div><div>Other {{0}}</div></body>'
    both = f"<main>{marked}</main>"
    for page in (plain, marked, role, both):
        assert texts_of(spark, page) == [f"Story {i}" for i in range(4)]


def test_page_text_takes_the_slots_between_repeated_tags(spark):
    record = "<li class=r><div class=k>Price</div><div class=v>{0} euros</div></li>"
    pages = [(i, "http://e.example/", f"<div class=t>Shop</div><ul>{record.format(i) * (i + 2)}</ul>") for i in range(3)]
    got = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n") for r in got} == {i: [f"{i} euros"] * (i + 2) for i in range(3)}


def test_copied_pages_keep_their_text(spark):
    assert texts_of(spark, "<body><nav>{0}</nav><div>Same story</div></body>") == ["Same story"] * 4


def test_archives_read_back(spark, scratch):
    big = "WARC/1.1\r\n\r\n é" * 200
    pages = [(1, "http://b.example/x", big), (2, "http://a.example/", "small"), (3, "http://a.example/", "small")]
    pages += [(5, "http://b.example/x#top", big), (4, None, None), (5, "http://b.example/x#top", big)]
    folder = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    got = warc.read_index(spark, folder).orderBy("place").collect()
    assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
        (4, "response", None), (2, "response", None), (3, "response", None),
        (1, "revisit", 5), (5, "response", None), (5, "response", None),
    ]
    payloads = {i: (html or "").encode() for i, _, html in pages}
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(payloads[r.page_id]), hashlib.sha1(payloads[r.page_id]).hexdigest())


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(7)
    for k in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randrange(6))) for _ in range(k)]
        assert list(warc.merge(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "near duplicates", "benchmark decontamination", "segmentation"]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, f"{data_dir}/sf0.001")
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
