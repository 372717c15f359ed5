"""Tests for main text extraction across page layouts and malformed HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from racelake.llm.main_text import (
    ANCESTOR_WEIGHTS,
    ScoredTree,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_df, get_physical_plan, rows

ONE, TWO, THREE, OTHER = (" ".join(generate_text(seed).split()) for seed in range(4))
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{seed}">{" ".join(generate_text(seed, 60).split())}</a>'
    for seed in range(9)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER}</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<div><div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint and contact</div></div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Imprint</table>",
        f"<main>{ARTICLE_HTML}<div id='userComments'>{ARTICLE_HTML * 3}</div><form><p>{OTHER}</form></main>",
        f"<div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{ARTICLE_HTML * 2}</div></div>",
        f"<article><section><p>{ONE}</section><div class='ad'>{OTHER}</div><section><p>{TWO}<p>{THREE}</article>",
        f"<form><div role=banner>{OTHER}</div><main>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul></main></form>",
        f"<title>{OTHER}</title><SCRIPT>s = '<p>{OTHER}'</SCRIPT><!-- <p>{OTHER} --><style>p {{}}</style>{ARTICLE_HTML}",
        f"<div><p title='a > b'><b>{ONE}<p hidden>{OTHER}<p>{TWO}</i></span><blockquote><p>{THREE}",
    ],
    ids="landmarks divs table comments sidebar sections form scripts broken".split(),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == f"{ONE} {TWO} {THREE}"


BOILERPLATE_TEMPLATE = f"<div><ul>{LINKS_HTML}</ul></div>{{}}<div class=sidebar><p>{OTHER}</div><div>Imprint, privacy and contact</div>"
COMMENTS_HTML = f"<div><b>A reader</b><p>{OTHER}</p></div>" * 12


@pytest.mark.parametrize(
    "page",
    [
        f"<form id=aspnetForm>{BOILERPLATE_TEMPLATE.format(f'<div><h2>Hi</h2>{ARTICLE_HTML}</div>')}</form>",
        f"<div class=content-sidebar-wrap>{BOILERPLATE_TEMPLATE.format(f'<div><h2>Hi</h2>{ARTICLE_HTML}</div>')}</div>",
        BOILERPLATE_TEMPLATE.format(
            f"<div class='site right-sidebar'><article><h2>Hi</h2>{ARTICLE_HTML}</article></div>"
        ),
        BOILERPLATE_TEMPLATE.format(
            f"<article class='post comments-open'><h2>Hi</h2>{ARTICLE_HTML}</article>"
        ),
        BOILERPLATE_TEMPLATE.format(
            f"<div class='widget Blog'><h3>Hi</h3><div>{ARTICLE_HTML}</div></div>"
        ),
        BOILERPLATE_TEMPLATE.format(
            f"<article><h1>Hi</h1><div class=elementor-widget-container>{ARTICLE_HTML}</div></article>"
        ),
        f"<article><h1>Hi</h1>{ARTICLE_HTML.replace('<p>', '<div class=text-widget><p>').replace('</p>', '</div>')}",
        f"<article><h1>Hi</h1><p>{ONE}<section id=related-work><p>{TWO}</section><section id=social-impact>{THREE}",
        f"<article><h1>Hi</h1><p>{ONE}<pre><code><span class='token comment'>{TWO}</span></code></pre><p>{THREE}",
        f"<article><h1>Hi</h1>{ARTICLE_HTML}<section id=discussion><h2>Discussion</h2>{COMMENTS_HTML}</section></article>",
        f"<article><section id=discussion><h2>Hi</h2><p>{ONE}</section><section id=end><h2>{TWO}</h2><p>{THREE}",
        f"<article><h1>Hi</h1>{ARTICLE_HTML}{COMMENTS_HTML.replace('div>', 'article>')}</article>",
        f"<div class=sponsored><div class=promo><h2>Hi</h2>{ARTICLE_HTML}<div class=ad-leaderboard>Buy now</div>",
    ],
    ids="form wrap site open blog builder widgets sections code discussion chapter nested sponsored".split(),
)
def test_extracts_full_article_despite_misleading_tags_and_attributes(page):
    assert main_text(page) == f"Hi {ONE} {TWO} {THREE}"


@settings(deadline=None)
@given(
    st.recursive(
        st.tuples(st.integers(1, 60), st.booleans()),
        lambda children: st.lists(children, min_size=1, max_size=3),
    )
)
def test_container_scores_match_recursive_reference(tree):
    """In the generated tree, a list represents a div and an (n_words, is_link) tuple represents a paragraph."""

    def make_text(n_words):
        return " ".join(generate_text(n_words, n_words).split())

    def render_html(node):
        if isinstance(node, list):
            return f"<div>{''.join(map(render_html, node))}</div>"
        return (
            f"<p><a href=x>{make_text(node[0])}</a></p>"
            if node[1]
            else f"<p>{make_text(node[0])}</p>"
        )

    def iter_paragraphs(node, depth=0):
        for child in node:
            yield from (
                iter_paragraphs(child, depth + 1)
                if isinstance(child, list)
                else [(depth, make_text(child[0]), child[1])]
            )

    def iter_expected_scores(node):
        features = [
            (ANCESTOR_WEIGHTS[depth], len(text), text.count(","))
            for depth, text, _ in iter_paragraphs(node)
            if depth < 5
        ]
        raw_score = sum(
            weight * min(length / 25, 1) * (1 + commas + min(length / 100, 3))
            for weight, length, commas in features
        )
        non_link_chars = sum(
            len(text) for _, text, is_link in iter_paragraphs(node) if not is_link
        )
        yield raw_score * non_link_chars / sum(
            len(text) for _, text, _ in iter_paragraphs(node)
        )
        yield from (
            score
            for child in node
            if isinstance(child, list)
            for score in iter_expected_scores(child)
        )

    scored_tree = ScoredTree(render_html([tree]))
    assert [
        scored_tree.score(element)
        for element in scored_tree.elements
        if element.tag == "div"
    ] == pytest.approx(list(iter_expected_scores([tree])))


def test_keeps_only_high_scoring_siblings():
    page = f"<div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML * 2}</div><div><p>We use biscuits.</div>"
    assert main_text(page) == " ".join([ONE, TWO, THREE] * 3)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<div class=ad>{OTHER}</div><article><h1>Hi</h1><p>A.</p></article>",
            "Hi A.",
        ),
        (
            "<p>un<b>believ</b>able, <a href=x>a link</a>.<p>\n next\t one ",
            "unbelievable, a link. next one",
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 &unknown;",
            "<b> &amp; ééé 1 < 2 &unknown;",
        ),
        ("<p>a&#" + "9" * 5000 + ";b", "a�b"),
        ("<article>first</article><div><article>other</article></div>", "first"),
        (f"<nav>{LINKS_HTML}</nav><footer>{OTHER}</footer>", ""),
        (
            "<header><h1>Site</h1></header><article><header><h1>Hi</h1></header><p>A.</article>",
            "Hi A.",
        ),
        ("no markup", "no markup"),
        ("<p>cut off <a href='x", "cut off"),
    ],
    ids="short inline references number tie furniture headline plain truncated".split(),
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "filler", ["<div>", "<b>", "</b>", "<p>", "<article><h1>", "<a href='x'></a>"]
)
def test_handles_deeply_nested_or_repetitive_markup(filler):
    assert main_text(filler * 30_000 + "end") == "end"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ /> <!-- = ' \" & p li td a main nav script h1 article x".split()
            + [" "]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_without_shuffle(spark):
    schema = "page_id bigint, url string, html string"
    input_rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>é😀"),
        (None, "u", "<p>é😀"),
        (3, "u", ARTICLE_HTML * 2000),
    ]
    long_text = " ".join([ONE, TWO, THREE] * 2000)
    result_df = extract_main_text(
        with_clashing_columns(make_df(spark, schema, input_rows)).selectExpr(
            "*", "1 AS text", "1 AS n_chars"
        )
    )
    assert rows(result_df) == [
        *[(None, "u", "é😀", 2)] * 2,
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", long_text, len(long_text)),
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert rows(extract_main_text(make_df(spark, schema, []))) == []
