"""Neighbours, url rules, shards, mixing, quality and page wrappers on made-up rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwave.llm import mixing, neighbours, quality, shards, url_filter, wrappers

DOCS = "doc_id long, text string, lang string, source string"


def test_neighbours_reach_high_recall(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 32)) * 3
    vectors = (centres[rng.integers(0, 20, 3000)] + rng.standard_normal((3000, 32))).astype(np.float32)
    vectors[100:700] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3100, [0.0] * 32), (3200, [float("nan")] * 32), (3300, [1.0] * 5)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    exact = vectors.astype(np.float64)
    assert sorted(found) == list(range(0, 3000, 100))
    for query, got in found.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        hits += len(set(best) & {i for _, i in got})
        assert got == sorted(got) and len(got) == 10
        assert np.allclose([s for s, _ in got], distance[[i for _, i in got]], rtol=1e-12)
    assert hits >= 0.9 * 300
    few = neighbours.nearest(frame.where("vec_id in (0, 1, 2, 3000)"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_url_rules(spark):
    rules = url_filter.rules_table(spark, [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"),
                                           ("net", "/e", "block"), ("b.org", "/", "allow"), ("b.org", "/", "block")])
    urls = ["http://A.com/en/x?q", "https://www.a.com/en/", "https://x.www.a.com/en/1#t", "http://a.com/EN/", "http://ba.com/en/", "http://x.net/en",
            "http://net/d", "http://b.org/", "http://b.org", "a.com/en/", None, "", "x://y://a.com/en/"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id")
    assert [(r.host, r.path, r.rule, r.verdict) for r in got.collect()] == [
        ("a.com", "/en/x", "a.com/en/", "block"), ("www.a.com", "/en/", "www.a.com/en/", "allow"),
        ("x.www.a.com", "/en/1", "www.a.com/en/", "allow"), ("a.com", "/EN/", "com/", "allow"), ("ba.com", "/en/", "com/", "allow"),
        ("x.net", "/en", "net/e", "block"), ("net", "/d", None, "allow"), ("b.org", "/", "b.org/", "block"), ("b.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("y:", "//a.com/en/", None, "allow")]
    assert url_filter.judge_urls(spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string"), rules.limit(0)).count() == 1


def made_up_docs(n=600):
    rng = random.Random(2)
    rows = [(i, "ä b " * rng.randint(0, 60), rng.choice(["en", "de", None]), "big" if i % 3 else f"s{i % 7}") for i in range(n)]
    return rows + [(n, None, None, None), (n + 1, "", "en", "big"), rows[0]]


def test_shards_balance_bytes(spark):
    docs = made_up_docs()
    got = shards.assign_shards(spark.createDataFrame(docs, DOCS), 24).toPandas()
    assert sorted(zip(got["doc_id"], got["size"], got["text_crc32"])) == sorted(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _, _ in docs)
    assert sorted(set(got["shard"])) == list(range(24))
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 4 * got["size"].max()
    assert shards.assign_shards(spark.createDataFrame([], DOCS), 24).count() == 0


def test_mixing_meets_its_limits(spark):
    docs = spark.createDataFrame(made_up_docs(), DOCS)
    plan = mixing.mix_plan(docs, max_repeats=2.0).toPandas()
    assert plan["passes"].min() == pytest.approx(1) and plan["passes"].max() == pytest.approx(2, rel=1e-3)
    assert plan["weight"].sum() == pytest.approx(1)
    mixed = mixing.mix_sources(docs, max_repeats=2.0).toPandas()
    assert set(mixed["doc_id"]) == {r[0] for r in made_up_docs()}
    assert mixed.groupby("doc_id").size().drop(0).max() <= 2
    tokens = docs.select("source", mixing.token_count(F.col("text")).alias("n")).groupBy("source").agg(F.sum("n").alias("n")).toPandas()
    total = tokens["n"].sum()
    half = mixing.mix_sources(docs, max_repeats=None, min_entropy=1.5, budget=int(total // 2))
    used = half.agg(F.sum(mixing.token_count(F.col("text")))).first()[0]
    assert abs(used - total // 2) <= 130 * len(tokens)
    weights = mixing.mix_plan(docs, max_repeats=None, min_entropy=1.5).toPandas()["weight"]
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.5, abs=1e-3)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_scripts_without_blanks_count_by_letter(spark):
    texts = ["It's one  naïve\ttest.", "我们在学习", "ひらがな カナ", "ภาษาไทย", "GPU 加速", "\U00020000\U00020001", "Привет, мир", "한국어 문장", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r.n for r in frame.select("id", mixing.token_count(F.col("text")).alias("n")).orderBy("id").collect()]
    assert got == [5, 6, 7, 8, 4, 3, 3, 3, 1, 1]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(900):
        words = [rng.choice("the of and river house green walk seldom often table".split()) for _ in range(rng.randint(20, 60))]
        kind = i % 4
        if kind == 1:
            words = [w.upper() + "!!" for w in words]  # made-up junk
        if kind == 2:
            words[5] = "nastyword"  # stands for an insult
        docs.append((i, " ".join(words), "en", f"s{i % 5}"))
        if i < 600:
            labels.append((i, int(kind != 1), int(kind == 2)))
    docs += [(900, None, None, None), (901, "", "en", "s1")]
    frame = spark.createDataFrame(docs, DOCS)
    model = quality.train(frame, spark.createDataFrame(labels + [(5000, None, 1)], "doc_id long, quality int, toxic int"))
    got = {r.doc_id: r.accepted for r in quality.judge_quality(frame, model).collect()}
    assert len(got) == len(docs)
    right = [got[i] == (i % 4 in (0, 3)) for i in range(600, 900)]
    assert sum(right) >= 0.97 * len(right)


def test_sparse_sites_stay_near_the_mean(spark):
    rows = [("big", "a", 4.0)] * 300 + [("bad", "a", -4.0)] * 300 + [("tiny", "a", -4.0)]
    sites = quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, text_score double"), "host", "path")
    share = {r.host: r.path_share for r in sites.collect()}
    assert share["bad"] < 0.1 < share["tiny"] < share["big"]


def page(body):
    return f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body>{body}</body></html>"


def test_article_text(spark):
    marked = page("<nav><ul><li><a href=/>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; b</h1>"
                  "<p>One  <b>two</b><br>three<p>Four</p><ul><li>x<li>y</ul><aside>side</aside><section id='comments'><p>Nice!</p></section></article>"
                  "<footer>&copy; site</footer>")
    plain = [page(f"<div class=top>Our site</div><div><p>Story {i}.</p>{'<p>More.</p>' * i}</div><div>Imprint</div>") for i in range(3)]
    rows = [(1, "http://a.org/1", marked), (2, "http://a.org/2", None), (3, None, ""), *[(10 + i, f"http://b.org/{i}", p) for i, p in enumerate(plain)]]
    got = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & b\nOne two three\nFour\nx\ny", 2: "", 3: "", 10: "Story 0.", 11: "Story 1.\nMore.", 12: "Story 2.\nMore.\nMore."}


def texts_of(spark, *pages):
    """The articles of pages of one host, in order."""
    rows = [(i, f"http://a.org/{i}", p) for i, p in enumerate(pages)]
    got = wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in got.orderBy("page_id").collect()]


def test_pages_without_article_markup_beside_marked_ones(spark):
    marked = page("<div>Our site</div><article><p>Marked.</p></article>")
    plain = [page(f"<div>Our site</div><section><p>{word} story.</p></section>") for word in ("One", "Other")]
    assert texts_of(spark, marked, *plain) == ["Marked.", "One story.", "Other story."]


def test_copies_of_a_page_keep_their_text(spark):
    copy = page("<div>Our site</div><section><p>One story.</p><p>More.</p></section>")
    assert texts_of(spark, copy, copy, copy) == ["Our site\nOne story.\nMore."] * 3
    other = page("<div>Our site</div><section><h2>Other story.</h2></section>")
    assert texts_of(spark, copy, copy, other) == ["One story.\nMore."] * 2 + ["Other story."]


@pytest.mark.parametrize("around", [
    "<body class='right-sidebar'>{}</body>", "<body class='comments'>{}</body>", "<div class='overflow-hidden'>{}</div>",
    "<div class='elementor-widget-container'>{}</div>", "<div class='widget'>{}</div>", "<form action='/'>{}</form>",
    "<div class='related'>{}</div>"])
def test_marks_around_the_article_do_not_hide_it(around):
    body = ("<nav>Go to</nav><article><h1 class='main-title'>Title</h1><p>A story of some length.</p><div class='comment-list'>Nice!</div></article>"
            "<div class='sidebar'>Aside.</div><div class='site-footer'>Imprint</div>")
    assert [b.text for b in wrappers.article_blocks(wrappers.blocks(around.format(body)))] == ["Title", "A story of some length."]


@pytest.mark.parametrize("before", [
    "<script>for(i=0;i<n;i++){f(i)}</script>", "<script>var a = '<!--'</script>", "<script>if (a<b) x = '\"'</script>",
    "<style>a>b{content:'<'}</style>", "<SCRIPT src=x></SCRIPT >", "<script>a</scripts></script>", "<!-- <script> -->", "<svg/>"])
def test_scripts_do_not_hide_the_article(before):
    assert [b.text for b in wrappers.article_blocks(wrappers.blocks(before + "<article><p>A story.</p></article>"))] == ["A story."]


def test_long_sidebars_in_a_short_article_go():
    body = f"<article><h1>Title</h1><p>Short.</p><div class='sidebar'>{'Much beside it. ' * 9}</div><form class='newsletter'><p>Our letter, every day</p></form></article>"
    assert [b.text for b in wrappers.article_blocks(wrappers.blocks(body))] == ["Title", "Short."]


def test_wrapper_tells_template_from_marked_article(spark):
    """A box that all pages of a host have in their article, without any telling name, is found by the wrapper alone."""
    pages = [page(f"<article><p>Story {chr(97 + i)} of its own.</p><section>Thanks for reading our site today</section></article>") for i in range(20)]
    assert texts_of(spark, *pages) == [f"Story {chr(97 + i)} of its own." for i in range(20)]
    assert texts_of(spark, *pages[:3])[0].endswith("Thanks for reading our site today")  # too few pages to tell


def test_names_are_matched_as_a_whole():
    body = "<h1 class='main-title'>Title</h1><p class='ad-hoc'>A story of some length.</p><div id='cookieNotice'>Cookies</div><div class='search-box'>Find</div>"
    assert [b.text for b in wrappers.article_blocks(wrappers.blocks(body))] == ["Title", "A story of some length."]


def test_wrapper_states_options_repeats_and_slots():
    first, second = ([wrappers.Part(s, False, False, t) for s, t in parts] for parts in (
        [("h1", 1), ("p", 2), ("p", 3), ("foot", 9)], [("h1", 4), ("ad", 5), ("p", 2), ("foot", 9)]))
    wrapper = wrappers.align(wrappers.fold(first), wrappers.fold(second))
    assert wrappers.expression(wrapper) == "h1=#text ad? p=#text+ foot"
