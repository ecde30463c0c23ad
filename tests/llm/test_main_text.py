"""Test the min-cut solver and main text extraction from HTML. All pages are synthetic."""

import itertools
import random
import time
from dataclasses import replace

import pytest

from quotelake.llm.html_features import Features
from quotelake.llm.main_text import BlockLabeller, extract_main_text
from quotelake.llm.min_cut import find_source_side
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import generate_text, table, with_conflicting_columns

RNG = random.Random(1)
FIRST, SECOND, REMARK, BLURB = (
    generate_text(RNG, length).capitalize() + "." for length in (60, 45, 40, 25)
)
LINES = ["A title", FIRST, "Part two", "Yes.", "one", "two", SECOND]
BODY = (
    f"<p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}</p>"
)
ARTICLE = f"<h1>A title</h1>{BODY}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE}</article>
        <section id="comments">{f"<article><p>{REMARK}</p></article>" * 9}</section></main>
        <aside><p>{BLURB}</p></aside><footer>{BLURB}</footer>""",
    "named divisions": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{BLURB}</p></div>
        <div class="content-sidebar-wrap"><div class="post">{ARTICLE}</div>
        <div class="sidebar"><p>{BLURB}</p></div></div>
        <div class="comment"><p>{REMARK}</p></div>""",
    "meaningless names": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">We use cookies.</div>
        <div class="x3">{ARTICLE}</div><div class="x4">{f'<div class="x5"><b>Ann</b><p>{REMARK}</p></div>' * 9}</div>
        <div class="x6"><p>{BLURB}</p></div>""",
    "no names": f"""<div><h1>Site</h1><ul>{LINKS}</ul></div><div>{ARTICLE}</div><div><p>{BLURB}</p></div>
        <div>&copy; 2024 Example. All rights reserved.</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<td>{BLURB}<tr><td>Powered by Example</table>",
    "form around all": f"<form><nav><ul>{LINKS}</ul></nav><div>{ARTICLE}</div><footer>{BLURB}</footer></form>",
    "title in a header": f"<article><header><h1>A title</h1></header><div>{BODY}</div><footer>Tags</footer></article>",
    "frame around the post": f"""<div class="widget"><div class="post"><div class="post-header"><h1>A title</h1></div>
        {BODY}</div></div><div class="widget"><p>{BLURB}</p></div>""",
    "divisions as paragraphs": f"<div>{BLURB}</div><div>{''.join(f'<div>{line}</div>' for line in LINES)}</div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(LINES)}</div><div>{BLURB}</div>",
    "comments after a heading": f"<div>{ARTICLE}<h3>2 Comments</h3><p>{REMARK}</p><p>{BLURB}</p></div>",
    "signed comments": f"<div>{ARTICLE}{f'<div><span>Ann, 3 May</span><p>{REMARK}</p></div>' * 9}</div>",
    "furniture inside": "<article>{}</article>".format(
        ARTICLE.replace(
            "<h2>",
            f"""<div class="ad-slot">{BLURB}</div><div><ul>{LINKS}</ul></div><form><p>{BLURB}</p></form>
            <p hidden>{BLURB}</p><noscript><p>{BLURB}</p></noscript><h2>""",
        )
    ),
}


def extract_content_lines(html, labeller=BlockLabeller()):
    return [block.text for block, is_content in labeller.label(html) if is_content]


def test_min_cut_returns_smallest_optimal_source_side():
    rng = random.Random(2)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(8)]
        edges = [(*rng.sample(range(8), 2), rng.randint(0, 5)) for _ in range(12)]
        scores = {
            mask: (
                sum(itertools.compress(gains, mask))
                - sum(w for a, b, w in edges if mask[a] != mask[b]),
                -sum(mask),
            )
            for mask in itertools.product([False, True], repeat=8)
        }
        assert tuple(find_source_side(gains, edges)) == max(scores, key=scores.get)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    assert extract_content_lines(LAYOUTS[layout]) == LINES


def test_neighbour_smoothing_keeps_link_rejected_by_classifier():
    page = f'<article><p>{FIRST}</p><p><a href="/">The full report of the committee.</a></p><p>{SECOND}</p></article>'
    assert extract_content_lines(page) == [
        FIRST,
        "The full report of the committee.",
        SECOND,
    ]
    assert extract_content_lines(
        page, replace(BlockLabeller(), adjacency=0, proximity=0)
    ) == [FIRST, SECOND]


def test_handles_entities_whitespace_and_malformed_html():
    page = """<title>No</title><script>let end = "</p>";</script><article><p><b>Caf&eacute; &amp;\n\t<i>t</i>ea&#33;<br>
        1 &lt; 2 <!-- no --> < 3<![if x]><p>A <button><div>no</div></button>b</span></p></b></div>c"""
    assert extract_content_lines(page) == ["Café & tea!", "1 < 2 < 3", "A b", "c"]


def test_fuzzed_html_does_not_raise():
    rng = random.Random(3)
    tags = "p div a li ul td tr table b article h1 form svg script html body br main".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "<a href>",
        "<p class>",
        "text ",
        "<",
        "&#",
        "<![",
    ]
    for _ in range(2000):
        extract_content_lines("".join(rng.choices(fragments, k=30)))


@pytest.mark.parametrize(
    ("start", "repeated"),
    [("<i><div>", "</i>"), ("<li><ul>", "<li></li>"), ("<a><div>", "<a></a>")],
)
def test_deeply_nested_unclosed_tags_parse_in_linear_time(start, repeated):
    start_time = time.process_time()
    assert extract_content_lines(
        start + "<b>" * 20_000 + repeated * 20_000 + FIRST
    ) == [FIRST]
    assert time.process_time() - start_time < 10


def test_fit_learns_from_labelled_pages(spark):
    training_df = table(
        spark,
        "html string, text string",
        [(page, "\n".join(LINES)) for page in LAYOUTS.values()] * 5,
    )
    untrained_labeller = BlockLabeller(Features(*[0.0] * len(Features._fields)))
    assert extract_content_lines(LAYOUTS["semantic"], untrained_labeller) == []
    assert (
        extract_content_lines(LAYOUTS["semantic"], untrained_labeller.fit(training_df))
        == LINES
    )


def test_handles_edge_case_rows(spark):
    long_page = "<p>Many words here.</p>" * 20_000
    deep_page = "<div>" * 20_000 + FIRST
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{FIRST}</nav>"),
        (4, long_page),
        (None, deep_page),
        (None, deep_page),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, html string", rows)
    ).selectExpr("*", "1 AS text")
    expected = [
        (None, FIRST),
        (None, FIRST),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n".join(["Many words here."] * 20_000)),
    ]
    assert (
        collect_sorted_tuples(extract_main_text(pages_df), "page_id", "text")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
