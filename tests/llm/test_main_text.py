"""Test main text extraction on hand-written HTML pages. All content is synthetic."""

import html
import re

from redletter.llm import queries
from redletter.llm.main_text import extract_main_text
from tests.llm.corpora import load_fixture_rows
from tests.support import create_df, get_test_data_dir

FIRST_PARAGRAPH = "The harbour froze early, and the ferries, all three of them, stayed in. Nobody minded."
SECOND_PARAGRAPH = "By March, the ice had gone; the timetable, however, took until May to recover. It did."
COMMENT_TEXT = "I was there, and, believe me, it was colder, longer, and far worse than this says. Truly. "
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News, views, and more.</a></ul>"

PAGES = {
    "marked furniture": (
        f"<title>Site</title><header><h1>Site</h1></header><nav>{MENU_HTML}</nav>"
        f"<div class='cookieNotice'>{COMMENT_TEXT}</div><main><article><header><h1>Ice</h1></header>{ARTICLE_HTML}"
        f"<div class='ad-slot'>{COMMENT_TEXT}</div><form><label>Your name, please.</label></form></article>"
        f"<section id='comments'><article><p>{COMMENT_TEXT * 9}</p></article></section></main>"
        f"<aside><p>{COMMENT_TEXT}</p></aside><footer>{COMMENT_TEXT}</footer>",
        f"Ice\n\n{ARTICLE_TEXT}",
    ),
    "names that say nothing": (
        f"<div id=a><div id=b>{MENU_HTML}</div><div id=c>Buy now.</div><div id=d><h2>Ice</h2>"
        f"<div id=e>{ARTICLE_HTML * 3}</div></div><div id=f><p>All rights kept, by us.</p></div></div>",
        f"Ice\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}",
    ),
    "short parts of the article": (
        f"<div>{ARTICLE_HTML}<ul><li>ice<li>snow</ul><blockquote>Brr</blockquote><table><tr><td>1<td>2"
        f"<tr><td>3</table><p><a href=/x>Source</a></p><ol><li><a href=/y>Also</a></ol></div>",
        f"{ARTICLE_TEXT}\n\nice\n\nsnow\n\nBrr\n\n1\n\n2\n\n3\n\nSource",
    ),
    "a marked wrapper": (
        f"<form><div class=with-sidebar><h1>Ice</h1>{ARTICLE_HTML}<div class=sidebar>x</div></div></form>",
        f"Ice\n\n{ARTICLE_TEXT}",
    ),
    "misleading names, and longer talk without any": (
        f"<main><article class=topic-social><h1>Ice</h1><h2 class=header>Thaw</h2>{ARTICLE_HTML}</article>"
        f"<section><article><p>{COMMENT_TEXT * 9}</p></article></section></main>",
        f"Ice\n\nThaw\n\n{ARTICLE_TEXT}",
    ),
    "no container": (
        f"<div>Menu</div><h1>Ice</h1>{ARTICLE_HTML}<div>End</div>",
        f"Ice\n\n{ARTICLE_TEXT}",
    ),
    "references and white space": (
        "<p> a &amp;lt; b&#233;\n\t<i>c</i>d<br>e &euro; </p>",
        "a &lt; bé cd e €",
    ),
    "what is not shown": (
        f"<script>var s='</p><p>no';</script><style>p{{}}</style><!-- <p>no</p> -->{ARTICLE_HTML}"
        "<p hidden>no</p><p style='display: none'>no</p><svg><text>no</text></svg>",
        ARTICLE_TEXT,
    ),
    "broken markup": (
        f"</div><article><p><b>{FIRST_PARAGRAPH}<br><p></b></i>{SECOND_PARAGRAPH}<![x <a href=",
        ARTICLE_TEXT,
    ),
    "furniture alone": (
        f"<nav>{MENU_HTML}</nav><article></article><footer>{COMMENT_TEXT}</footer>",
        "",
    ),
    "cut off": (f"{ARTICLE_HTML}" + "<a href='" * 50_001, ARTICLE_TEXT),
    "no such character": (f"a&#{'9' * 5000};b < c", "a\ufffdb < c"),
    "plain text": ("just words", "just words"),
    "deep": (
        "<div><span>" * 20_000 + FIRST_PARAGRAPH + "</i>" * 20_000,
        FIRST_PARAGRAPH,
    ),
    "long": (
        f"<article>{ARTICLE_HTML * 10_000}</article>",
        "\n\n".join([ARTICLE_TEXT] * 10_000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_extracts_main_text_from_each_page_type(spark):
    rows = [(name, markup, "old") for name, (markup, _) in PAGES.items()]
    pages_df = create_df(spark, rows * 2, "name STRING, html STRING, text STRING")
    extracted = extract_main_text(pages_df).select("name", "text").collect()
    assert len(extracted) == 2 * len(PAGES)
    assert {
        name: text[:500] for name, text in extracted if text != PAGES[name][1]
    } == {}


def test_main_text_query_returns_article_text_of_fixture_pages(spark):
    expected = set()
    for page in load_fixture_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [re.sub("<[^>]*>", " ", block) for block in re.split("<p>", article)]
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert (
        set(queries.main_text(spark, get_test_data_dir("sf0.01")).collect()) == expected
    )
