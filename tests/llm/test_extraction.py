"""Tests for wrapper inference and main-text extraction on synthetic sites."""

import json
import random
import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    replace_random_words,
    huge_text,
    generate_words,
    read_sample_table,
)
from tests.support import collect_column, create_df, rows
from tillcast.llm import queries
from tillcast.llm.extraction import infer_wrappers, extract_main_text, with_main_text
from tillcast.llm.html_tokens import read_page
from tillcast.llm.wrappers import (
    compute_slot_stats,
    wrapper_from_json,
    wrapper_from_shape,
    generalise,
)

SEMANTIC_TEMPLATE = """<!DOCTYPE html><head><title>{title}</title><script>x = "</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul>{menu}</ul></nav>
<div class="cookie-notice">{noise}</div><div class="with-sidebar">
<main><article><header><h1>{title}</h1><p>{noise}</p></header>{body}<div class="adSlot">{noise}</div>
<section id="comments">{comments}</section></article></main><aside><p>{noise}</p></aside></div>
<form><label>{noise}</label></form><footer>{noise}</footer>"""
OPAQUE_CLASS_TEMPLATE = """<div class="q1"><div class="z"><ul>{menu}</ul></div><div class="k">{noise}</div><div class="v">
<h1>{title}</h1><div class="j">Please read our terms, which never change.</div>{body}<div class="m">{menu}</div></div>
<div class="t">{comments}</div><div class="w">All rights are kept by the owners of this site.</div></div>"""
BARE_TEMPLATE = """<div><ul>{menu}</ul></div><div>{noise}</div><div><h1>{title}</h1>{body}</div>
<div>{comments}</div><div>End</div>"""
TABLE_TEMPLATE = """<table><tr><td>{menu}<td class=c><h1>{title}</h1>{body}
<tr><td>The same closing words on every page.</table>"""
FRAGMENTS = [
    "<div>",
    "</div>",
    "<p>",
    "<h2>",
    "</h2>",
    "<ul>",
    "<li>",
    "</ul>",
    "a",
    "b",
    "<br>",
]


def build_wrapper(*html_pages):
    return reduce(
        generalise,
        (
            wrapper_from_shape(page.shape, compute_slot_stats(page))
            for page in map(read_page, html_pages)
        ),
    )


def name(number):
    """Return a unique CSS class name for a number, using letters because digits in class names are ignored."""
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def find_mismatched_urls(spark, sites):
    """Return the URLs of pages whose extracted text differs from the expected article."""
    pages = [
        (f"https://{host}/{i}", *page)
        for host in sites
        for i, page in enumerate(sites[host])
    ]
    extracted = rows(
        with_main_text(
            create_df(
                spark, "url string, html string, article string", pages
            ).repartition(3)
        )
    )
    assert len(extracted) == len(pages)
    return [row["url"] for row in extracted if row["text"] != row["article"]]


def generate_site(template, num_pages):
    """Yield (HTML, expected article text) pairs generated from one template."""
    rng = random.Random(num_pages)

    def generate_line(num_words):
        return " ".join(generate_words(rng, num_words))

    for _ in range(num_pages):
        title, blocks = generate_line(5), [
            generate_line(rng.randint(8, 60)) for _ in range(rng.randint(3, 9))
        ]
        block_templates = ["<p>{}</p>"] * 5 + [
            "<p><b>{}",
            "<h2>{}</h2>",
            "<ul><li>{}</ul>",
            "<blockquote><p>{}</p></blockquote>",
        ]
        sections = {
            "body": "".join(
                rng.choice(block_templates).format(block) for block in blocks
            ),
            "menu": "".join(
                f'<li><a href="/x">{generate_line(2)}</a></li>'
                for _ in range(rng.randint(2, 6))
            ),
            "comments": "".join(
                f"<div><h4>{generate_line(2)}</h4><p>{generate_line(30)}</p></div>"
                for _ in range(rng.randint(0, 7))
            ),
        }
        yield template.format(
            title=title, noise=generate_line(12), **sections
        ), "\n".join([title, *blocks])


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<p>a", "<p>a<p>b<p>c"], "(<p>#text</p>)+"),
        (["<h1>a</h1>", "<h1>b</h1><p>c<p>d"], "<h1>#text</h1>(<p>#text</p>)*"),
        (["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d"], "(<dt>#text</dt><dd>#text</dd>)+"),
        (["<p>a", "<p>a<h2>b</h2><p>c"], "((<p>#text</p>)?(<h2>#text</h2>)?)+"),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(pages, expression):
    assert (
        str(build_wrapper(*pages))
        == str(build_wrapper(*pages[::-1]))
        == f"<body>{expression}</body>"
    )


@pytest.mark.parametrize(
    "template",
    [SEMANTIC_TEMPLATE, OPAQUE_CLASS_TEMPLATE, BARE_TEMPLATE, TABLE_TEMPLATE],
    ids=["marked", "unmarked", "bare", "table"],
)
def test_separates_articles_from_boilerplate(template):
    html_pages, articles = zip(*generate_site(template, 40))
    wrapper = wrapper_from_json(json.dumps(build_wrapper(*html_pages[:25])))
    assert (
        tuple(extract_main_text(markup, wrapper) for markup in html_pages) == articles
    )


def test_removing_static_text_requires_wrapper():
    html_pages, articles = zip(*generate_site(OPAQUE_CLASS_TEMPLATE, 9))
    assert "our terms" in extract_main_text(html_pages[0], None)
    assert extract_main_text(html_pages[0], build_wrapper(*html_pages)) == articles[0]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain &amp; simple", "plain & simple"),
        (
            '<P title="a > b">x<i>y</i>\n z &lt;b&gt; &#233;&nbsp;1 < 2<!-- <p>no --></P>',
            "xy z <b> é 1 < 2",
        ),
        (
            "<article>a<br>b</div></p><p>c<style>p {}</style>d<p hidden>no<p>e<script>cut off",
            "a\nb\ncd\ne",
        ),
        ("<nav>only a menu</nav>", ""),
        (
            '<h1>Site</h1><article class="comments-open"><h1><a href=/>Title</a></h1>a story</article>',
            "Title\na story",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(7),
)
def test_handles_malformed_and_unusual_markup(markup, text):
    assert (
        extract_main_text(markup, None)
        == extract_main_text(markup, build_wrapper(*[markup] * 4))
        == text
    )


@pytest.mark.parametrize("depth", [3, 59, 70, 5000])
def test_labels_and_end_tags_apply_at_any_nesting_depth(depth):
    open_tags = "<div>" * depth
    close_tags = "</div>" * depth
    comment_thread = '<div class="reply"><p>no</p>' * depth + close_tags
    article_html = "<h1>Title</h1><p>one<p>two</p>"
    for markup in [
        f'<article><h1>Title</h1>{open_tags}<p>one<div class="ad">no</div><nav>no</nav><p>two{close_tags}</article>',
        f'<div class="comments">{open_tags}no{close_tags}no</div>{article_html}',
        f'<div class="main"><h1>Title</h1>{open_tags}one{close_tags}<p>two</div><p>no',
        f"{open_tags}no<article>{open_tags}{article_html}{comment_thread}{close_tags}</article>no",
        f'{open_tags}<div class="with-sidebar">{article_html}<div class="sidebar">{open_tags}no{close_tags}no</div></div>',
    ]:
        wrapper = wrapper_from_json(json.dumps(build_wrapper(markup, markup)))
        assert (
            extract_main_text(markup, None)
            == extract_main_text(markup, wrapper)
            == "Title\none\ntwo"
        )
    lines = [f"line {i}" for i in range(depth)]
    assert extract_main_text("<article><div>" + "<div>".join(lines), None) == "\n".join(
        lines
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30), min_size=2))
def test_alignment_preserves_all_slots(pages):
    *other_pages, page = map("".join, pages)
    page = read_page(page)
    aligned = generalise(
        build_wrapper(*other_pages),
        wrapper_from_shape(page.shape, compute_slot_stats(page), mark_own=True),
    )

    def collect_slot_indices(term):
        return (
            [index for part in term.parts for index in collect_slot_indices(part)]
            if term.parts
            else list(term.own)
        )

    assert sorted(collect_slot_indices(aligned)) == list(range(len(page.slots)))
    assert sorted(index for slot in page.slots for index in slot) == list(
        range(len(page.blocks))
    )


def test_handles_multiple_hosts_edge_cases_and_column_collisions_without_broadcast(
    spark, as_if_large
):
    sites = {
        "https://a.example": generate_site(OPAQUE_CLASS_TEMPLATE, 20),
        "https://B.example": generate_site(TABLE_TEMPLATE, 20),
    }
    pages = [
        (f"{host}/{i}", *page) for host in sites for i, page in enumerate(sites[host])
    ]
    long_text = "\n".join(["word"] * 30_000)
    pages += [
        pages[0],
        (None, "<p>no host", "no host"),
        ("http://a.example", None, ""),
        ("nonsense", "", ""),
    ]
    pages += [("http://c.example", "<p>" + long_text.replace("\n", "<p>"), long_text)]
    pages += [("http://d.example", "<p>" + huge_text(), huge_text())]
    df = create_df(
        spark,
        "url string, html string, host string, text int",
        [(*page, 1) for page in pages],
    )
    extracted = rows(with_main_text(df.repartition(3)))
    assert len(extracted) == len(pages) and all(
        row["text"] == row["host"] for row in extracted
    )
    single_partition_df, multi_partition_df = (
        infer_wrappers(df.repartition(num_partitions)) for num_partitions in (1, 7)
    )
    assert collect_column(single_partition_df, "wrapper", "host") == collect_column(
        multi_partition_df, "wrapper", "host"
    )
    assert rows(with_main_text(df.limit(0))) == []


@pytest.mark.parametrize("broadcast_bytes", [-1, 64 << 20])
def test_detects_static_text_on_hosts_with_hundreds_of_slots(
    spark, configure, broadcast_bytes
):
    configure("spark.tillcast.broadcastBytes", broadcast_bytes)
    menus = "".join(f'<nav class="{name(i)}">Menu {i}</nav>' for i in range(600))
    html_pages = [
        page.replace("q1", name(i % 80))
        for i, (page, _) in enumerate(generate_site(OPAQUE_CLASS_TEMPLATE, 320))
    ]
    per_layout_results = [
        (page, extract_main_text(page, build_wrapper(*html_pages[i % 80 :: 80])))
        for i, page in enumerate(html_pages)
    ]
    assert all(text and "our terms" not in text for _, text in per_layout_results)
    sites = {
        "menus.example": generate_site(menus + OPAQUE_CLASS_TEMPLATE, 6),
        "layouts.example": [*per_layout_results, (None, "")],
    }
    assert (
        find_mismatched_urls(
            spark, sites | {"small.example": generate_site(OPAQUE_CLASS_TEMPLATE, 9)}
        )
        == []
    )


def test_duplicates_and_near_duplicates_count_as_one_article(spark):
    rng = random.Random(0)
    base_words = generate_words(rng, 200)
    legal_text = " ".join(generate_words(rng, 2000))

    def build_page(title, body, noise=""):
        blocks = f"<p>{body}</p><pre>A block of its own</pre>"
        markup = OPAQUE_CLASS_TEMPLATE.format(
            title=title, body=blocks, noise=noise, menu="", comments=""
        )
        return markup, f"{title}\n{body}\nA block of its own"

    # Synthetic near-duplicates, each with a few words deliberately corrupted.
    bodies = [replace_random_words(rng, base_words, 3) for _ in range(300)]
    sites = {
        "rows.example": [
            *generate_site(OPAQUE_CLASS_TEMPLATE, 4),
            *[build_page("Title", bodies[0])] * 3,
        ],
        "tracked.example": [
            *generate_site(OPAQUE_CLASS_TEMPLATE, 4),
            *[build_page("Title", bodies[0], f"Visit {n}") for n in range(3)],
        ],
        "crowd.example": [
            *generate_site(OPAQUE_CLASS_TEMPLATE, 4),
            *[build_page("Title", body) for body in bodies],
        ],
        "near.example": [
            (f"<article><h1>Title</h1><p>{body}", f"Title\n{body}") for body in bodies
        ],
        "retitled.example": [
            (f"<h1>Title {n}</h1><p>{bodies[0]}", f"Title {n}\n{bodies[0]}")
            for n in range(5)
        ],
        "rare.example": [
            *generate_site(OPAQUE_CLASS_TEMPLATE, 40),
            *[
                build_page(f"Title {n}", " ".join(generate_words(rng, 99)))
                for n in range(3)
            ],
        ],
        "terms.example": generate_site(
            OPAQUE_CLASS_TEMPLATE.replace("All rights", f"<p>{legal_text}"), 9
        ),
    }
    assert find_mismatched_urls(spark, sites) == []


def assert_extracted(template):
    """Assert that all text except boilerplate (prefixed "NO") is extracted, with and without an eight-page wrapper."""
    rng = random.Random(0)
    html_pages = [
        re.sub("@", lambda _: " ".join(generate_words(rng, 25)), template)
        for _ in range(8)
    ]
    for markup in html_pages:
        blocks = re.split("<[^>]*>", re.sub("</?a( [^>]*)?>", "", markup))
        expected = "\n".join(
            block for block in blocks if block and not block.startswith("NO")
        )
        assert (
            extract_main_text(markup, build_wrapper(*html_pages))
            == extract_main_text(markup, None)
            == expected
        )


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "block",
    [
        '<section id="related-work"><h2>Related work</h2><p>@</p><p>@</p></section>',
        '<section id="binary-search"><p>@</p></section><section id="social-history"><p>@</p></section>',
        '<section id="discussion"><h2>Discussion</h2><p>@ @ @ @ @ @ @ @</p></section>',
        '<h2 class="section-header">@</h2><div class="section-header"><h3>Method</h3></div>',
        '<h2><a href="#s">@</a></h2><blockquote>See <a href="/x">@</a></blockquote>',
        '<p><a href="/x">@</a></p><ul><li><a href="/1">@</a></li><li><a href="/2">@</a></li></ul>',
        "<h2>Ingredients</h2><div><table><tr><th>Amount</th><th>Name</th></tr><tr><td>@</td></tr></table></div>",
        '<div><h2>Ingredients</h2></div><p class="serves">Serves four.</p>',
        '<div class="recipe-header"><h2>Method</h2></div><table><tr class="header"><th>Step</th></tr></table>',
        '<div class="ad-slot">NO @</div><div class="related-stories"><h3>NO</h3><p><a href="/x">NO @</a></p></div>',
        '<div class="reader-comments">'
        + "<div><h4>NO</h4><p>NO @</p></div>" * 3
        + "</div>",
    ],
    ids=range(11),
)
def test_drops_only_boilerplate_inside_article(container, block):
    assert_extracted(
        f"<nav>NO</nav><{container}><h1>@</h1><p>@</p>{block}<p>@</p></{container}><footer>NO</footer>"
    )


@pytest.mark.parametrize(
    "around",
    [
        '<article class="post tag-social">{}</article>',
        '<article class="post sponsored">{}</article>',
        '<div class="content has-sidebar"><article>{}</article><div class="sidebar"><p>NO @</p></div></div>',
        '<div class="content has-sidebar"><div>{}</div><aside><p>NO @</p></aside></div>',
        "<form><nav>NO</nav><article>{}</article><footer>NO @</footer></form>",
        "<form><nav>NO</nav><div>{}</div></form>",
        '<article>{}</article><div id="comments"><article><p>NO @ @ @ @ @ @ @ @ @</p></article></div>',
    ],
    ids=range(7),
)
def test_never_drops_container_of_sole_article(around):
    assert_extracted(
        "<header><h1>NO</h1></header>" + around.format("<h2>@</h2><p>@</p><p>@</p>")
    )


def test_article_includes_sections_and_post_header():
    assert_extracted(
        '<main><section id="intro"><p>@</p></section><section id="related-work"><p>@</p></section></main>'
    )
    assert_extracted(
        '<nav>NO</nav><div><div class="post-header"><h1>@</h1></div><div><p>@</p><p>@</p></div></div>'
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>One <svg><g><text>no</text></g><svg></svg></svg> line<svg/>, <button><div>no</div></button>too",
            None,
        ),
        ("<article><p>One line, too<button>no</p></article>", None),
        (
            '<article class="a">One line, too</article><article class="b">Just as heavy</article>',
            None,
        ),
        (f"<p>{huge_text()}", huge_text()),
    ],
    ids=["icons", "unclosed", "tie", "huge"],
)
def test_extracts_line_without_splitting_or_truncating(markup, text):
    assert extract_main_text(markup, None) == (text or "One line, too")


def test_text_repeated_within_one_article_is_not_static_text():
    markup = "<article>" + "".join(
        f"<p>Verse {i}</p><h2>Refrain</h2>" for i in range(4)
    )
    wrapper = build_wrapper(markup, "<article><p>Another story")
    assert extract_main_text(markup, wrapper) == "\n".join(
        f"Verse {i}\nRefrain" for i in range(4)
    )


def test_extracts_article_text_from_sample_pages(spark, corpus_dir):
    actual = {
        row["page_id"]: row for row in rows(queries.page_texts(spark, corpus_dir))
    }
    for page in read_sample_table(corpus_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        article = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            article,
            len(article),
        ]
