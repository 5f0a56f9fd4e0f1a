"""Test main-text extraction on synthetic HTML pages."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from skygap.llm import queries
from skygap.llm.extraction import composed_pages, extract_main_text, train_extractor
from skygap.llm.extraction.boosting import fit_boosted_trees
from skygap.llm.extraction.dom import Forest
from skygap.llm.extraction.extractor import select_content_nodes, extract_main_texts
from skygap.llm.extraction.training_pages import TrainingPageGenerator
from tests.builders import frame, values
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_PARAGRAPHS = [
    "Harbour reopens after the storm",
    "The harbour opened again on Monday, three days after the storm had closed it. Ferries ran on time.",
    "It was quiet.",
    "Repairs to the outer wall will take until spring, the harbour master said, and cost more than planned.",
]
HEAD = f"<h1>{ARTICLE_PARAGRAPHS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in ARTICLE_PARAGRAPHS[1:])
NAV_MENU_HTML = "<ul>" + "<li><a href='/'>Section</a></li>" * 5 + "</ul>"
COMMENT_HTML = "<p>I was there last week, and I must say that nobody told us anything at all. It is a disgrace, really.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Daily</a></h1><nav>{NAV_MENU_HTML}</nav></header><main><article><header>{HEAD}</header>
        {BODY}<footer>Filed under weather</footer></article><section id=comments><h2>Comments</h2>
        <article>{COMMENT_HTML * 3}</article></section></main><aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>""",
    "named": f"""<div class="cookieBanner">{COMMENT_HTML}</div><div id="top-nav">{NAV_MENU_HTML}</div><div class="post-content">{HEAD}
        <div class="ad-slot">{COMMENT_HTML}</div>{BODY}</div><div class=comments><div class=comment>{COMMENT_HTML * 6}</div></div>
        <div class=sidebar>{COMMENT_HTML}{NAV_MENU_HTML}</div><form>{COMMENT_HTML}<input></form><div id=footer>No rights reserved</div>""",
    "nameless": f"<div>{NAV_MENU_HTML}</div><div><div>{HEAD}{BODY}</div><div>{NAV_MENU_HTML}</div></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{NAV_MENU_HTML}<td>{HEAD}{'<br><br>'.join(ARTICLE_PARAGRAPHS[1:])}<td class=ads>{COMMENT_HTML}</table>",
    "wrapped in a form": f"<form><div class=has-sidebar><nav>{NAV_MENU_HTML}</nav><article>{HEAD}{BODY}</article></div></form>",
    "comments inside": f"<article>{HEAD}{BODY}<div id=comments>{COMMENT_HTML * 8}</div></article>",
    "loose": f"<nav>{NAV_MENU_HTML}</nav>{HEAD}{BODY}<footer>{COMMENT_HTML}</footer>",
    "advert as a paragraph": f"<article>{HEAD}<p class=advert>Buy one, get one free, today only.</p>{BODY}</article>",
    "bare": HEAD + BODY,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(composed_pages(spark))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c &amp;lt; &#233;&nbsp;d<br>e<p>f",
            ["a bc &lt; é d", "e", "f"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><STYLE>p {}</STYLE>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<p title='a > b'>1 < 2 <3</p><a href=x", ["1 < 2 <3"]),
        (
            '<div hidden><p>a</div>b<span style="display: none"><span>c</span>d</span>e',
            ["be"],
        ),
        ("</div></p>a<svg/>b<svg><text>c</text></svg><script>never closed", ["ab"]),
        pytest.param(
            f"&#{'1' * 5000};", ["\N{REPLACEMENT CHARACTER}"], id="endless number"
        ),
    ],
)
def test_parses_text_blocks_from_edge_case_html(html, blocks):
    assert list(Forest([html]).texts.values()) == blocks


def test_content_node_selection_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        parents, log_odds = np.array(
            [0, *(rng.integers(node) for node in range(1, 8))]
        ), rng.normal(size=8)
        masks = (np.array(mask) for mask in product([False, True], repeat=8))
        best_mask = max(
            (mask for mask in masks if mask[parents][mask].all()), key=log_odds.dot
        )
        assert select_content_nodes(parents, log_odds).tolist() == best_mask.tolist()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(2).integers(0, 8, (6, 4000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[1] > 5)
    assert (
        (
            fit_boosted_trees(features[:, :3000], labels[:3000], trees=60).log_odds(
                features
            )
            > 0
        )
        == labels
    )[3000:].mean() > 0.99


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_main_texts([LAYOUTS[layout]], model) == [
        "\n".join(ARTICLE_PARAGRAPHS)
    ]


def test_preserves_all_article_content(model):
    html = f"""<nav>{NAV_MENU_HTML}</nav><article>{HEAD}{BODY}<h2>Times</h2>
        <table><tr><th>Day<th>Ferries<tr><td>Monday<td>12</table>
        <ul><li>One<ul><li>Two</ul></ul><p>See <a href=/r>the full report of the harbour master</a>.</p>
        <blockquote>No.</blockquote><pre>a  =  1</pre><p>It was quiet.</p></article><footer>{COMMENT_HTML}</footer>"""
    extra_blocks = "Times|Day|Ferries|Monday|12|One|Two|See the full report of the harbour master.|No.|a = 1|It was quiet."
    assert extract_main_texts([html], model) == [
        "\n".join(ARTICLE_PARAGRAPHS + extra_blocks.split("|"))
    ]


def test_drops_boilerplate_only_content_but_keeps_standalone_text(model):
    boilerplate_html = f"<nav>{NAV_MENU_HTML}</nav><div class=ad>{COMMENT_HTML}</div><article></article><footer>{COMMENT_HTML}</footer>"
    assert extract_main_texts(
        [boilerplate_html, ARTICLE_PARAGRAPHS[1], f"<p>{ARTICLE_PARAGRAPHS[2]}"], model
    ) == ["", ARTICLE_PARAGRAPHS[1], ARTICLE_PARAGRAPHS[2]]


def test_generalizes_to_held_out_layouts(model):
    pages = [TrainingPageGenerator(seed).page() for seed in range(10**6, 10**6 + 200)]
    correct_chars = extra_chars = missed_chars = 0
    for html, text in zip(
        pages,
        extract_main_texts(
            [re.sub(r' data-main="."', "", html) for html in pages], model
        ),
    ):
        forest = Forest([html])
        expected = {block for node, block in forest.texts.items() if forest.label[node]}
        actual = set(text.split("\n"))
        correct_chars += sum(map(len, expected & actual))
        extra_chars += sum(map(len, actual - expected))
        missed_chars += sum(map(len, expected - actual))
    assert max(extra_chars, missed_chars) < 0.02 * correct_chars


def test_returns_one_row_per_edge_case_page(spark, model):
    long_html = f"<article>{HEAD}{BODY * 10_000}</article>"
    nested_html = "<div>" * 20_000 + LAYOUTS["semantic"]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "u", f"<nav>{NAV_MENU_HTML}</nav>"),
        *[(3, "u", nested_html)] * 2,
        (4, "u", long_html),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows), "text", "N_CHARS"),
        model,
    )
    expected_texts = [
        "",
        "",
        "",
        *["\n".join(ARTICLE_PARAGRAPHS)] * 2,
        "\n".join(ARTICLE_PARAGRAPHS[:1] + ARTICLE_PARAGRAPHS[1:] * 10_000),
    ]
    assert values(result_df, "n_chars", "text") == [
        (len(text), text) for text in expected_texts
    ]


def test_empty_tables(spark, model):
    assert extract_main_text(frame(spark, PAGES_SCHEMA, []), model).count() == 0
    assert extract_main_texts(
        [LAYOUTS["bare"]], train_extractor(frame(spark, PAGES_SCHEMA, []))
    ) == [""]


def test_page_texts_query_extracts_every_article(spark, large_dir):
    def extract_expected_text(html):
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", article_html))
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = values(queries.read_table(spark, large_dir, "pages"), "page_id", "html")
    text_by_page_id = dict(
        values(queries.page_texts(spark, large_dir), "page_id", "text")
    )
    assert [
        page_id
        for page_id, html in pages
        if text_by_page_id[page_id] != extract_expected_text(html)
    ] == []
