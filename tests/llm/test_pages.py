"""The pages in these tests are fictional and handwritten, independent of the generator used for training data."""

import re
from html import unescape

import numpy as np
import pytest

from martwright.llm.pages import boosting
from martwright.llm.pages.dom import DomForest
from martwright.llm.pages.extraction import MainTextExtractor, generate_synthetic_pages
from martwright.llm.pages.features import NodeArrays
from martwright.llm.queries import read_table
from tests.llm.corpus import prose
from tests.support.tables import frame


def make_line(seed: int, n_words: int) -> str:
    return prose(seed, n_words).replace("\n", " ")


LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_line(n, 1)}</a>' for n in range(5))
    + "</ul>"
)
OTHER = make_line(20, 12)
LONG_OTHER = make_line(21, 90)
PAGE_TEMPLATES = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>@</article></main>"
    f"<aside><h3>More</h3><p>{LONG_OTHER}</p></aside><footer><p>{OTHER}</p></footer>",
    "named": f'<div id="cookie-banner">{OTHER}<button>OK</button></div><div class="topMenu">{LINKS}</div>'
    f'<div class="post-content">@</div><div id="sidebar"><p>{LONG_OTHER}</p></div><div class="foot">{OTHER}</div>',
    "anonymous": f'<div class="a1">{LINKS}</div><div class="b2">@</div><div class="c3">{OTHER}</div>',
    "comments": '<main><article>@</article><section id="comments"><h2>Replies</h2>'
    + f'<article class="comment"><b>Ann</b><p>{LONG_OTHER}</p></article>' * 8
    + f"<form><label>{OTHER}</label><textarea>Say it</textarea></form></section></main>",
    "comments within": f'<article>@<div class="comments"><div class="comment"><p>{LONG_OTHER}</div></div></article>',
    "advert within": f'<nav>{LINKS}</nav><article>@<div class="ad"><p>{OTHER}</p></div></article>',
    "table": f"<table><tr><td>{LINKS}<td>@</table><div>{OTHER}</div>",
    "misleading": f'<form id="page"><nav>{LINKS}</nav><div class="with-sidebar"><article>@</article></div></form>',
    "bare": "@",
}


@pytest.fixture(scope="module")
def extractor(spark) -> MainTextExtractor:
    return MainTextExtractor.train(generate_synthetic_pages(spark))


def parse(html: str) -> DomForest:
    forest = DomForest()
    forest.add_page(html)
    return forest


@pytest.mark.parametrize("paragraphs", [1, 4, 60])
@pytest.mark.parametrize("name", PAGE_TEMPLATES)
def test_extracts_article_from_unseen_layouts(extractor, name, paragraphs):
    title = make_line(1, 6)
    blocks = [make_line(n, (40, 2, 120, 15)[n % 4]) for n in range(paragraphs)]
    article = f"<h1>{title}</h1>" + "".join(f"<p>{block}</p>" for block in blocks)
    assert extractor.texts_of([PAGE_TEMPLATES[name].replace("@", article)]) == [
        " ".join([title, *blocks])
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, extractor, data_root):
    for row in extractor.extract(
        read_table(spark, str(data_root / "sf0.1"), "pages")
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        ("&lt;p&gt; &amp;amp; &#x1F600;&eacute;&nbsp;1 < 2", ["<p> &amp; 😀é 1 < 2"]),
        (
            "<title>t</title><SCRIPT>x='</p><p>'</script ><!-- <p>no -->a<style>p{}</style>b",
            ["ab"],
        ),
        ("<a title='1 > 0' href=it's>a</a></div></p>b<!-- open", ["a", "b"]),
        ("<ul><li>a<li>b</ul>c<script>never closed", ["a", "b", "c"]),
    ],
)
def test_html_parsing_matches_browser_behavior(html, blocks):
    assert list(parse(html).texts.values()) == blocks


def test_decode_never_selects_node_without_its_ancestors():
    nodes = NodeArrays(parse("<div>a</div><div>b</div><div>c</div>"))
    selected = nodes.decode(np.array([1, -1, 3, -3, 1, 2, -1]))
    assert selected == [True, True, True, False, False, True, False]


def test_boosting_learns_xor_feature_interaction():
    features = np.random.default_rng(1).random((5, 6_000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = boosting.fit(features[:, :4_000], labels[:4_000], count=30, depth=3)
    assert (
        np.mean(
            (boosting.predict_log_odds(trees, features[:, 4_000:]) > 0)
            == labels[4_000:]
        )
        > 0.96
    )


def test_handles_edge_case_pages(spark, extractor):
    long_html = "<article>" + f"<p>{OTHER}" * 20_000
    nested_html = "<div>" * 20_000 + f"<article><p>{LONG_OTHER}"
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        long_html: " ".join([OTHER] * 20_000),
        nested_html: LONG_OTHER,
    }
    pages_df = frame(
        spark,
        "page_id long, html string, text long",
        [(None, html, 1) for html in expected] * 2,
    )
    result = extractor.extract(pages_df).collect()
    assert len(result) == 10 and all(row.text == expected[row.html] for row in result)
    assert extractor.extract(pages_df.limit(0)).collect() == []
