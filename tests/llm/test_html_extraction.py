"""Tests for HTML article extraction. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import regexp_replace

from starsift.llm import queries
from starsift.llm.html_extraction import TagRatios
from tests.llm.corpus import generate_prose, with_clashing_columns
from tests.tables import make_df, table_rows, collect_tuples

article_of = TagRatios().article_of
extract_pages = TagRatios().extract_pages


def make_sentence(seed: int, n_words: int = 40) -> str:
    return " ".join(generate_prose(random.Random(seed), n_words).split())


BLOCKS = [
    "Headline",
    make_sentence(1),
    "Short.",
    "Subheading",
    make_sentence(2),
    make_sentence(3, 15),
    "End.",
]
HEADLINE = "<h1>Headline</h1>"
FIRST_HALF = f"<p>{BLOCKS[1]}</p><p>Short.</p>"
SECOND_HALF = f"<h2>Subheading</h2><p>{BLOCKS[4]}<ul><li>{BLOCKS[5]}<li>End.</ul>"
BODY = FIRST_HALF + SECOND_HALF
MENU = "<ul>" + '<li><a href="/x">Section</a></li>' * 6 + "</ul>"
NOTICE = make_sentence(4, 20)
COMMENT = make_sentence(5, 90)
COMMENTS = f'<div><a href="/u">reader</a><p>{COMMENT}</p></div>' * 3
ADVERT = '<a href="/buy"><img src="x"></a><span><b>Buy</b> <i>now</i></span><span>and save</span>'

LAYOUTS = {
    "semantic": f"""
        <title>Site</title><style>p {{}}</style><script>x = "</p><p>";</script>
        <header><h1>Site</h1>{NOTICE}</header><nav>{MENU}</nav><!-- <p>old</p> -->
        <main><article><header>{HEADLINE}</header>{FIRST_HALF}<aside>{NOTICE}</aside>{SECOND_HALF}
        <form><label>{NOTICE}</label><button>Go</button></form><footer>{NOTICE}</footer></article>
        <section id="comments"><article><p>{COMMENT * 3}</p></article></section></main>
        <footer>{NOTICE}</footer>""",
    "named": f"""
        <body class="has-sidebar"><div id="cookieBar">{NOTICE}</div><div class="top">{MENU}</div>
        <div class="story">{HEADLINE}{FIRST_HALF}<div class="ad-slot">{NOTICE}</div>{SECOND_HALF}
        <p hidden>{NOTICE}</p><div class="comment-list">{COMMENTS}</div></div>
        <div class="col sidebar"><p>{COMMENT}<p>{COMMENT}</div>""",
    "nameless": f"""
        <div>{NOTICE}</div><div>{MENU}</div><div><div>{HEADLINE}{BODY}</div>
        <div><h3>More</h3>{MENU}<p>{NOTICE}</p></div></div><div><h3>Readers</h3>{COMMENTS}</div>
        <div>&copy; Site <a href="/a">About</a></div>""",
    "table": f"""
        <table><tr><td colspan=2>Site<tr><td>{MENU}<td>{HEADLINE}{BODY}
        <tr><td>&copy; Site</table>""",
    "interrupted": f"""
        {MENU}<div>{HEADLINE}</div><div class="text">{FIRST_HALF}</div>
        <div><a href="/buy">{NOTICE}</a></div><div class="text">{SECOND_HALF}</div>
        <div>Site</div>""",
    "lead_and_body": f"""
        <div>{MENU}</div><div>{HEADLINE}{FIRST_HALF}<div>{SECOND_HALF}</div></div>
        <div>Site</div>""",
    "divs_as_paragraphs": f"""
        <div>{MENU}</div><div>{"".join(f"<div>{block}</div>" for block in BLOCKS)}</div>
        <div>Site</div>""",
    "line_breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>Site</div>",
    "page_wide_form": f"<form><nav>{MENU}</nav><div>{HEADLINE}{BODY}</div></form>",
    "flat": f"<body><div>{NOTICE}</div>{MENU}{HEADLINE}{BODY}<div><p>{NOTICE}</p></div>",
    "comments_in_the_frame": f"<div>{HEADLINE}{BODY}<div><h3>Readers</h3>{COMMENTS}</div></div>",
    "sections": f"""
        <div><h1>Site</h1></div>{MENU}
        <div>{HEADLINE}<div>{FIRST_HALF}</div><div>{SECOND_HALF}</div></div>
        <div>{COMMENTS}</div>""",
    "named_headers": f"""
        <div><div id="header"><h1>Site</h1><p>{NOTICE}</div>
        <div class="post"><div class="post-header">{HEADLINE}<p>Monday</div>{BODY}</div></div>""",
    "bare": HEADLINE + BODY,
    "unclosed_menu": f"<nav>{'<font>' * 5000}{MENU}</nav><article>{HEADLINE}{BODY}</article>",
    "state_in_the_class": f"""
        <header><h1>Site</h1></header>
        <article class="post comments-open"><h2>Headline</h2>{BODY}</article>""",
    "layout_in_the_class": f'{MENU}{HEADLINE}<div class="content sidebar-right">{BODY}</div>',
    "misnamed": f'{MENU}{HEADLINE}<div class="sidebar">{BODY}</div><div>&copy; Site</div>',
    "misnamed_and_alone": f'{MENU}<div class="widget"><h2>Headline</h2>{BODY}</div>{MENU}',
    "named_sections": f"""
        <article>{HEADLINE}<section id="related-work">{FIRST_HALF}</section>
        <section id="discussion">{SECOND_HALF}</section></article>""",
    "nested_articles": f"""
        <article>{HEADLINE}{BODY}{f"<article><p>{COMMENT}</p><p>{COMMENT}</p></article>" * 4}
        </article>""",
    "advert_at_the_end": f'<article>{HEADLINE}{BODY}<div class="x7">{ADVERT}</div></article>',
    "short_last_part": f"""
        <div>{HEADLINE}<div>{"".join(f"<p>{block}</p>" for block in BLOCKS[1:-2])}</div>
        <div><p>{BLOCKS[-2]}</p><p>End.</p></div></div>""",
    "endless_comments": f"""
        <div>{HEADLINE}{BODY}<ol class="comment-list">{f"<li>{COMMENT}" * 300}</ol></div>""",
    "advert_between": f"""
        <article>{HEADLINE}{FIRST_HALF}<div class="ad-300x250">{NOTICE}</div>{SECOND_HALF}
        <div class="related-stories"><p>{COMMENT}</p><p>{COMMENT}</p></div></article>""",
    "linked_headings": f"""
        <main><div class="part"><h2><a href="#top">Headline</a></h2>{FIRST_HALF}</div>
        <div class="part">{SECOND_HALF.replace("Subheading", "<a href=x>Subheading</a>")}</div>""",
    "form_without_headline": f"<form><nav>{MENU}</nav><div><h2>Headline</h2>{BODY}</div></form>",
    "long_form": f"<div>{HEADLINE}{BODY}<form>{f'<p>{COMMENT}</p>' * 3}</form></div>",
    "parts_in_the_body": f"""
        <body>{HEADLINE}<div class="a">{FIRST_HALF}</div><div class="b">{SECOND_HALF}</div>
        <div>{NOTICE}</div>""",
    "headline_in_the_first_part": f"""
        {MENU}<div><div>{HEADLINE}{FIRST_HALF}</div><div>{SECOND_HALF}</div></div>
        <div>{NOTICE}</div>""",
    "table_at_the_end": f"""
        <article>{"".join(f"<p>{block}</p>" for block in BLOCKS[:-1])}
        <div class="scroll"><table><tr><th>End.</table></div></article>""",
    "headed_comments": f"""
        <article>{HEADLINE}{BODY}<section><h2>Readers</h2><article>{NOTICE}</article></section>""",
    "comments_with_a_headline": f"""
        <article>{HEADLINE}{BODY}</article>
        <section class="comments"><h1>Readers</h1>{f"<p>{COMMENT}</p>" * 20}</section>""",
    "aside_with_a_headline": f"""
        <aside><h1>About us</h1>{f"<p>{COMMENT}</p>" * 3}</aside><article>{HEADLINE}{BODY}""",
    "unclosed_header": f"<header>{MENU}<main>{HEADLINE}{BODY}</main>",
    "headers_within": f"""
        {MENU}<article><header><h2><a href="/">Headline</a></h2><p>{BLOCKS[1]}<p>Monday</header>
        <p>Short.</p><section><header>{SECOND_HALF.replace("</h2>", "</h2></header>")}</section>""",
    "short_ends_in_boxes": f"""
        {MENU}<article><div class="lead"><p>Headline</p></div>
        <div class="text">{"".join(f"<p>{block}</p>" for block in BLOCKS[1:-1])}</div>
        <div class="closing"><p>End.</p></div><div class="x7"><p>{ADVERT}</p></div></article>""",
    "wrapped_code_at_the_end": f"""
        <article>{"".join(f"<p>{block}</p>" for block in BLOCKS[:-1])}
        <div class="python"><div class="coloured"><pre><b>End</b><i>.</i></pre></div></div>""",
    "nameless_sidebar": f"<div>{HEADLINE}{BODY}</div><div>{f'<p>{COMMENT}</p>' * 2}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert article_of(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b&nbsp; c </p>", "a b c"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F44D; AT&T", "<b> &amp; é👍 AT&T"),
        (
            '<P>un<B>broken</B> and <a href="/">linked</a> words</P>',
            "unbroken and linked words",
        ),
        ("<article><p><b>open<br><p>next</article><footer>no", "open\nnext"),
        ("<article><p>one</i></div><![odd[x]]><p>two<!-- never closed", "one\ntwo"),
        (
            '<article><h1><a href="/">Linked title</a></h1><p>text</article>',
            "Linked title\ntext",
        ),
        (
            '<p>See</p><p><a href="/">the source</a></p><p>too</p>',
            "See\nthe source\ntoo",
        ),
        (
            '<p>one <span class="share">$5</span> two<table><tr><td>3<td>4</table>',
            "one $5 two\n3\n4",
        ),
        (
            '<p>at <b class="share-price">5</b>, <a class="related" href="/">up</a> 2',
            "at 5, up 2",
        ),
        (f'<p>{COMMENT}</p><p><span class="ad">Buy it now!</span></p>', COMMENT),
        (f"<h1>Site</h1>{MENU}<article><h2>Title</h2><p>text</article>", "Title\ntext"),
        (
            f'<div class="a">Hi</div><div class="b">{COMMENT}</div><div class="c">Bye</div>',
            COMMENT,
        ),
        ("no markup at all", "no markup at all"),
        (f"<nav>{MENU}</nav><footer>{NOTICE}</footer>", ""),
        (f'{MENU}<div class="cookie-notice">{NOTICE}</div><article></article>', ""),
        ("<script>never closed", ""),
    ],
)
def test_extracts_block_text(page, text):
    assert article_of(page) == text


@pytest.mark.parametrize(
    "last_part",
    [
        f'<div class="closing"><p>{COMMENT}</p></div>',
        f'<div class="ad">{NOTICE}</div><div class="closing"><p>{COMMENT}</p><p>{COMMENT}</p></div>',
    ],
)
def test_keeps_dense_section_regardless_of_article_length(last_part):
    page = f'<div>{HEADLINE}<div class="text">{f"<p>{BLOCKS[1]}</p>" * 50}</div>{last_part}</div>'
    expected = ["Headline", *[BLOCKS[1]] * 50, *[COMMENT] * last_part.count(COMMENT)]
    assert article_of(page).split("\n") == expected


@pytest.mark.parametrize("body", [[], ["Yes."]])
def test_excludes_long_comments_from_short_article(body):
    article = f"<article>{HEADLINE}{'<p>'.join(body)}</article>"
    page = f'{MENU}<main>{article}<div id="comments">{f"<p>{COMMENT}</p>" * 6}</div></main>'
    assert article_of(page).split("\n") == ["Headline", *body]


def test_smoothing_keeps_low_ratio_line_in_prose_and_drops_isolated_line():
    ratios = np.array([0, 0, 30, 0, 0, 0, 200, 150, 2, 180, 90, 0])
    extractor = TagRatios()
    is_dense = extractor.cluster(extractor.smooth(ratios, np.zeros(len(ratios), bool)))
    assert np.flatnonzero(is_dense).tolist() == [6, 7, 8, 9, 10]


def test_handles_random_malformed_html():
    rng = random.Random(0)
    fragments = re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS.values())) + [
        "<",
        "&#",
        "<!",
        "<?",
        "</",
    ]
    for _ in range(1000):
        text = article_of("".join(rng.choices(fragments, k=30)))
        assert "" not in text.splitlines() and text == text.strip()


def test_extract_pages_handles_edge_case_rows(spark):
    paragraphs = [make_sentence(seed, 10) for seed in range(5000)]
    pages_df = make_df(
        spark,
        "page_id bigint, url string, html string, text string",
        [
            (None, None, None),
            (1, "u", ""),
            (2, "u", "<p>é👍"),
            (2, "u", "<p>é👍"),
            (3, "u", "<p>" + "<p>".join(paragraphs)),
            (4, "u", "<div>" * 20_000 + "deep"),
        ],
    )
    assert collect_tuples(extract_pages(with_clashing_columns(pages_df))) == [
        (None, None, "", 0),
        (1, "u", "", 0),
        (2, "u", "é👍", 2),
        (2, "u", "é👍", 2),
        (3, "u", "\n".join(paragraphs), len("\n".join(paragraphs))),
        (4, "u", "deep", 4),
    ]
    assert collect_tuples(extract_pages(pages_df.limit(0))) == []


@pytest.fixture(scope="module")
def articles(sample_folder) -> list[tuple]:
    expected = []
    for page in table_rows(sample_folder, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    return sorted(expected)


def test_query_returns_article_for_each_page(spark, sample_folder, articles):
    assert collect_tuples(queries.page_texts(spark, sample_folder)) == articles


def test_query_accuracy_requires_smoothing_and_clustering(
    spark, sample_folder, articles, tmp_path, monkeypatch
):
    class Unsmoothed(TagRatios):
        def smooth(self, ratios, starts_region):
            return np.log1p(np.minimum(ratios, 100))

    class Unclustered(TagRatios):
        def cluster(self, densities):
            return densities > 0

    def compute_accuracy(extractor_cls: type[TagRatios]) -> float:
        monkeypatch.setattr(queries, "TagRatios", extractor_cls)
        actual = collect_tuples(queries.page_texts(spark, str(tmp_path)))
        return len({*actual} & {*articles}) / len(articles)

    # Strip the ad's class and move it into the article so only its tag ratio can identify it.
    modified_html = regexp_replace(
        "html", '<div class="ad">([^<]*</div>)<article>', "<article><div>$1"
    )
    pages_df = queries.read_corpus_table(spark, sample_folder, "pages")
    pages_df.withColumn("html", modified_html).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert compute_accuracy(TagRatios) > 0.8
    assert compute_accuracy(Unsmoothed) < 0.3 and compute_accuracy(Unclustered) == 0
