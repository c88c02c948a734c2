"""Classifiers on held-out invented texts, page extraction, and vector search against brute force."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from cyclelens.llm import main_text, quality, toxicity, vectors
from cyclelens.llm.labels import held_out


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose; toxic texts hold a made-up insult, poor ones are lists of symbols."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(500):
        toxic, good = i % 5 == 0, i % 3 != 0
        text = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 90))]
        if toxic:
            for at in rng.sample(range(len(text)), 4):
                text[at] = rng.choice(["zogwurm", "zogwurms", "zoggwurm"])
        docs.append((i, " ".join(text) if good else " | ".join(w + "%%" for w in text), "x"))
        labels.append((i, int(good), int(toxic)))
    docs += [(1000, None, None), (1001, "", "x"), (None, "text", "x"), (1002, "lone zogwurmm " * 3, "x")]
    labels += [(1000, None, 1), (None, 1, 1), (5000, 1, 0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


@pytest.mark.parametrize(("scores", "label"), [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_held_out_accuracy(labelled, scores, label):
    docs, labels = labelled
    rows = scores(docs, labels).collect()
    truth = {r.doc_id: r[label] for r in labels.collect()}
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 1000]
    assert len(tested) > 60
    assert np.mean([r.predicted == truth[r.doc_id] for r in tested]) > 0.93


def test_unseen_misspellings_are_toxic():
    rng = random.Random(12)
    prose = [["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(40)] for _ in range(500)]
    insults = ["zogwurm", "plibbrak", "quorgel"]  # made-up words
    for i in range(0, 500, 4):
        prose[i][i % 40] = insults[i % 3]
    score = toxicity.fit([" ".join(words) for words in prose], [int(i % 4 == 0) for i in range(500)]).scorer()
    clean = [["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(40)] for _ in range(100)]
    assert sum(score(" ".join(words)) >= 0.5 for words in clean) <= 3
    unseen = ("zogwurmm", "zzogwurm", "plibbraks", "plibrak", "Quorgels", "quorgell")
    caught = [score(" ".join([*words[:9], word, *words[9:]])) >= 0.5 for word in unseen for words in clean]
    assert np.mean(caught) > 0.9


def test_scores_without_labels(labelled):
    docs, labels = labelled
    for scores in (toxicity.toxicity_scores, quality.quality_scores):
        assert {r.score for r in scores(docs.limit(3), labels.limit(0)).collect()} == {0.5}
        assert scores(docs.limit(0), labels).count() == 0


def test_held_out_needs_an_id(spark):
    df = spark.createDataFrame([(None,), (4,)], "doc_id long")
    expected = {None: False, 4: zlib.crc32(b"4") % 5 == 0}
    assert {r.doc_id: r.fold for r in df.select("doc_id", held_out(df.doc_id).alias("fold")).collect()} == expected


ARTICLE = "<h1>Title &amp; more</h1><p><b>First\n  line<br>goes on.<p>Same phrase.</p>"


def page(number: int, extra: str = "") -> str:
    return (
        f"<!DOCTYPE html><html><head><title>t</title><script>var a='</p>';</script></head><body class='with-sidebar'>"
        f"<nav><ul><li>Menu</li></ul></nav><div class='ad'>Buy <div>now</div></div><div>Site motto</div>"
        f"<div>{ARTICLE}<p>Page {number}</p></div>{extra}<div id=comments><p>Nice!</p></div><footer>&copy; us</footer>"
    )


def test_template_is_removed_per_host(spark):
    rows = [(i, f"http://One.example.com/{i}", page(i)) for i in range(6)]
    rows += [(10, "https://two.example.com/", page(10)), (11, None, None), (12, "x", ""), (13, "http://h/", "<article><p>A</article>B")]
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "Title & more\nFirst line goes on.\nSame phrase."
    assert found[3] == f"{article}\nPage 3"
    assert found[10] == f"Site motto\n{article}\nPage 10"  # one page does not make a template
    assert (found[11], found[12], found[13]) == ("", "", "A")


def test_copied_articles_keep_their_text(spark):
    html = f"<nav>Menu</nav><article>{ARTICLE}</article><aside>More</aside>"
    df = spark.createDataFrame([(i, f"http://one/{i}", html) for i in range(9)], "page_id long, url string, html string")
    assert {(r.text, r.n_chars) for r in main_text.main_texts(df).collect()} == {("Title & more\nFirst line goes on.\nSame phrase.", 45)}
    assert main_text.main_texts(df.limit(0)).count() == 0


def test_shared_parts_of_articles_are_not_template(spark):
    body = "<div><p>A long story that was posted again.</p><p>It ends here.</p></div>"
    table = "<table><tr><td>Shared figures</td></tr></table>"
    rows = [(i, f"http://copies/{i}", f"<h1>Story</h1>{body}") for i in range(9)]
    rows += [(10 + i, f"http://titles/{i}", f"<h1>Story {i}</h1>{body}") for i in range(9)]
    rows += [(20 + i, f"http://frame/{i}", f"<div><article><h1>Story</h1>{body}</article>End</div>Motto {i}") for i in range(9)]
    rows += [
        (100 + i, f"http://large/{i}", f"<div>Motto</div><p>Article number {i} of this site</p>{table if i < 6 else ''}") for i in range(60)
    ]
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "A long story that was posted again.\nIt ends here."
    assert (found[3], found[13], found[23]) == (f"Story\n{story}", f"Story 3\n{story}", f"Story\n{story}")
    assert found[103] == "Article number 3 of this site\nShared figures"


@pytest.mark.parametrize(
    "source",
    [
        "<p class=ad>Buy<p>One</p><p>Two</p>",
        "<ul><li class=ad>Buy<li>One</ul><p>Two",
        "<table><tr class=ad><td>Buy<td>now<tr><td>One</table><p>Two",
        "<table><tr><td class=ad>Buy<td>One</table>Two",
        "<div><nav><ul><li>Menu</div><p>One<p>Two",
        "<div><aside>More <b>here</div><div>One</div>Two",
        "<p>One <span class=ad>Buy</p><p>Two",
        "<h2 class=ad>Buy</h3><p>One<p>Two",
        "<head><title>t</title><body><p>One<p>Two",
        "<head><title>t</head><p>One<p>Two",
        "<svg><path d=''><p>One</p>Two",
        "<div class=ad><div>Buy <span>now</span></div> or <p>later</p> then</div>One<p>Two",
        "<template><div>Buy</div></template>One<nav><script>'</nav>'</script>Menu</nav>Two",
    ],
)
def test_left_out_elements_end_without_end_tags(source):
    blocks, _ = main_text.page_blocks(source)
    assert [text for text, _ in blocks] == ["One", "Two"]


@pytest.mark.parametrize(
    "source",
    [
        '<h2 id="related-work">One</h2><p>Two.</p>',
        '<h2>One</h2><section id="discussion"><p>Two.</section>',
        '<div class="section" id="discussion"><h2>One</h2><p>Two.</div>',
        '<div class="post-with-comments"><p>One</p><p>Two.</div><div class="comments">No</div>',
        '<p title="A hidden gem">One</p><p>Two.',
        "<p title=it's>One</p><p class='a'>Two.",
        '<!--><p>One</p><!-- No --><p>Two.',
        '<p class="a"">One<p data-x=">">Two.',
        '<p = a=b/ c>One</p><p hidden>No</p><p style="display: none">No</p><p>Two.',
        '<p>One</p><p>Two.</p><div id="sidebar-left">No</div><div role="navigation">No</div><p class="ad">No',
        '<div><p>One</p><p>Two.</p></div><div class="related"><article>No</article></div>',
    ],
)
def test_no_article_text_is_lost(source):
    assert [text for text, _ in main_text.page_blocks(source)[0]] == ["One", "Two."]


def test_inline_names_and_teasers_keep_the_line_and_the_story():
    source = '<p>Buy <a class="share">stock</a> <b id="menu">now</b>'
    assert [text for text, _ in main_text.page_blocks(source)[0]] == ["Buy stock now"]
    story = "A long story. " * 9
    source = f"<div><p>{story}</p></div><article>Teaser</article>"
    assert main_text.page_blocks(source)[0][0][0] == story.strip()


def test_template_removal_matches_a_direct_count(spark):
    """An invented site whose every third page has the same box; a second host has it on too few pages."""
    rows = []
    for host, pages, boxed in (("a.example", 30, 10), ("b.example", 30, 4)):
        for i in range(pages):
            box = "<div><p>Join our club</p></div>" if i < boxed else ""
            rows.append((len(rows), f"http://{host}/{i}", f"<p>Text {host} {i} with several words in it.</p>{box}"))
    found = main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    with_box = {r.url.split("/")[2] for r in found if "Join" in r.text}
    assert with_box == {"b.example"} and sum("Join" in r.text for r in found) == 4
    assert all("several words" in r.text and r.n_chars == len(r.text) for r in found)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(700, 24))
    data[50:60] = data[40]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (None, data[0].tolist()), (904, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vectors.nearest(df, df.where("vec_id % 20 = 0"), k=10).collect()
    scores = data @ data.T
    hits = 0
    for query in range(0, 700, 20):
        best = [i for i in np.lexsort((np.arange(700), -scores[query].round(9))) if i != query][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert [r[2] for r in mine] == pytest.approx([scores[query, r[1]] for r in mine])
        hits += len({r[1] for r in mine} & set(best))
    assert hits / 350 > 0.98
    assert len(vectors.nearest(df.where("vec_id < 3"), df.where("vec_id = 0"), k=10).collect()) == 2
    assert vectors.nearest(df.limit(0), df.limit(0)).count() == 0


def test_estimates_from_packed_bits_stay_within_their_bounds():
    rng = np.random.default_rng(3)
    many, asked = rng.normal(size=(3000, 64)), rng.normal(size=(40, 64))
    codes = vectors.Codes(*vectors.encode(many))
    inside, compared = [], []
    for query in asked:
        estimate, error = codes.estimate(query)
        inside.append(np.mean(np.abs(estimate - many @ query) <= error))
        compared.append(np.mean(estimate + error >= np.sort(estimate - error)[-20]))
    assert np.mean(inside) > 0.99
    assert np.mean(compared) < 0.5  # the others are ruled out without reading their vectors


def test_vectors_that_share_an_id_all_take_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (2, [0.0, 5.0]), (2, [0.0, 5.0]), (3, [2.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.nearest(df, df.where("vec_id < 3"), k=3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [
        (1, 1, 2, 3.0), (1, 2, 3, 2.0), (1, 3, 2, 0.0), (2, 1, 3, 5.0), (2, 1, 3, 6.0), (2, 2, 1, 0.0), (2, 2, 1, 3.0)
    ]
