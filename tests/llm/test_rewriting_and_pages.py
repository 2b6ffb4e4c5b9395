"""Infilling examples, whole-number clusters and page texts against brute-force
versions, on small made-up rows that include nulls, empty texts and repeats."""

import hashlib
import re

import numpy as np
import pytest

from riskbook.llm import centroids, infilling, pages

DOCS = "doc_id long, text string"

# --- infilling --------------------------------------------------------------

# Made-up texts: white space of all kinds, markers, rare scripts, very long words.
TEXTS = [None, "", " ", "\n\t ", "one", " one", "one ", "a b  c\n\nd\te ", "héé 中文 😀  x y", "has <M> inside",
         "< P> <S", "w" * 3000 + " end", "word " * 5000, " ".join("x" * (k * 37 % 400) for k in range(900)),
         "<P", "M> a b <", "tail\x0b\x0c\r"]
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = TOKEN.findall(text)
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_a_plain_version_and_give_the_text_back(spark):
    rows = [(k * len(TEXTS) + i, text) for k in range(12) for i, text in enumerate(TEXTS)] + [(None, "a b c"), (3, "x")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS + ", form string, n int")
    made = infilling.fill_in_middle(docs).withColumn("restored", infilling.restored("output", "form")).collect()
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made), key=repr)
    assert got == sorted(((i, *rearranged(i, text)) for i, text in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert sorted(r.restored for r in made) == sorted(text or "" for _, text in rows)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("error", [0, 3, 100])
def test_segments_stay_within_their_error(error):
    random = np.random.default_rng(5)
    for steps in (random.integers(1, 12, 20_000), random.integers(1, 3000, 500), np.full(9000, 5), np.zeros(0, int)):
        offsets = np.concatenate([[0], np.cumsum(steps)]).astype(np.int64)
        index = infilling.fit_rank_index(offsets, error)
        ranks = np.arange(len(offsets))
        assert (index.offsets(ranks) == offsets).all()
        assert np.abs(index.residuals).max() <= error + 1
    assert len(infilling.fit_rank_index(np.arange(9001) * 5, error).firsts) == 1


# --- whole-number clusters --------------------------------------------------

def clustered(rows, k, rounds):
    """The same clustering with plain whole numbers."""
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows]
    key = lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])
    centres = [v for _, v in sorted(kept, key=key)[:k]]
    near = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), number) for number, c in enumerate(centres))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(near(v)[1], []).append(v)
        centres = [[sum(column) // len(members[c]) for column in zip(*members[c])] if c in members else centre
                   for c, centre in enumerate(centres)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept), centres


def test_clusters_equal_a_plain_version(spark):
    random = np.random.default_rng(7)
    rows = [(i, [float(x) for x in random.normal(size=5) + 3 * (i % 4)]) for i in range(150)]
    rows += [(i, rows[0][1]) for i in range(200, 240)] + [(7, rows[7][1])]
    odd = [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [float("nan")] * 5),
           (905, [float("-inf")] * 5)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    for k in (6, 16):
        found, centres = centroids.cluster_vectors(vectors, k=k, dims=5)
        expected, expected_centres = clustered(rows, k, 3)
        assert centres == expected_centres
        assert sorted(map(tuple, found.collect())) == expected
    few, centres = centroids.cluster_vectors(vectors.where("vec_id in (1, 2, 900)"), dims=5)
    assert len(centres) == 2 and sorted(r.distance for r in few.collect()) == [0, 0]
    huge = spark.createDataFrame([(1, [1e300] * 64), (None, [-1e300] * 64)], "vec_id long, embedding array<double>")
    assert [r.distance for r in centroids.cluster_vectors(huge)[0].collect()] == [0, 0]
    none, centres = centroids.cluster_vectors(vectors.limit(0), dims=5)
    assert none.count() == 0 and centres == []


def test_sums_of_distances(spark, small_dir):
    found = centroids.vector_clusters(spark, small_dir).collect()
    assert len({r.inertia for r in found}) == 1 and found[0].inertia == sum(r.distance for r in found)
    for cluster in {r.cluster for r in found}:
        members = [r for r in found if r.cluster == cluster]
        assert {r.cluster_inertia for r in members} == {sum(r.distance for r in members)}


# --- page texts -------------------------------------------------------------

# Made-up running text.
LONG = "This is a sentence, with a comma, that says a good deal about it. It goes on for a while; then it ends."
BOILERPLATE = {
    "everything marked": (
        f"<title>t</title><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><h1>Title</h1><p>{LONG}"
        f"<p>Short.<ul><li>one<li><a href=x>two</a></ul></main><aside>{LONG}</aside><section id='comments'>"
        f"<article class=comment><p>{LONG}{LONG}</p></article></section><footer>{LONG}</footer>",
        f"Title\n{LONG}\nShort.\none\ntwo"),
    "nothing marked": (
        f"<div><a href=/>Home</a> <a href=/a>About us</a></div><div><h1>Title</h1><p>{LONG}</p><p>End.</p></div>"
        "<div>&copy; Site</div>", f"Title\n{LONG}\nEnd."),
    "a form around the page": (
        f"<form><div class='site-header'>Site</div><div id=content><h1>Title</h1><p>{LONG}<span class=ad>Buy</span> "
        f"more.</p></div><div class='cookie-notice'><p>{LONG}</p></div></form>", f"Title\n{LONG} more."),
    "a class that names a sidebar around the page": (
        f"<div class='page has-sidebar'><div class=sidebar>{LONG}</div><div class=post><h1>Title</h1>a<br>b"
        f"<p>{LONG}<script>if (a < b) '</p>'</script> tail</div></div>", f"Title\na b\n{LONG} tail"),
}


@pytest.mark.parametrize("name", BOILERPLATE)
def test_only_the_article_is_left(name):
    html, text = BOILERPLATE[name]
    assert pages.main_text(html) == text


def test_odd_pages(spark):
    rows = [(1, None, ""), (2, "", ""), (3, "<nav>a</nav>", ""), (4, "a  &lt;b&gt;&nbsp;\n&amp c &am", "a <b> & c &am"),
            (5, "<p>a<!-- b", "a"), (6, "<p>a <b", "a"), (7, "1 < 2 </ > <p title='>'>3", "1 < 2\n3"), (2, "", "")]
    found = pages.extract_pages(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == sorted((i, text) for i, _, text in rows)


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<p><b>", "<x ='", "<!--", "</", "<script>", "<li><ul>", "= <i ", "<p hidden"])
def test_broken_pages_take_linear_time(piece):
    import time

    start = time.monotonic()
    pages.main_text(piece * 50_000)
    assert time.monotonic() - start < 20


def test_articles_of_whole_pages(spark, small_dir):
    """All pages of the table mark their article; its text must come back whole."""
    from html import unescape

    found = pages.page_texts(spark, small_dir).join(spark.read.parquet(f"{small_dir}/pages.parquet"), ["page_id", "url"])
    for row in found.collect():
        article = re.search("<article>(.*?)</article>", row.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(row.text)
