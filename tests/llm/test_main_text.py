"""Test main-text extraction on synthetic HTML pages with known article text."""

import html
import re

import pytest
from hypothesis import given, settings, strategies

from speedmend.llm.main_text import extract_main_text, main_text
from speedmend.llm.queries import page_main_texts, read_table
from tests.frames import make_df, collect_sorted
from tests.llm.texts import generate_words

ONE, TWO, THREE, ASIDE = (" ".join(generate_words(40, seed)) + "." for seed in range(4))
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>Yes.</p><p>{THREE}</p>"
STORY = f"<h1>Title</h1>{BODY}"
STORY_TEXT = f"Title {ONE} {TWO} Yes. {THREE}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a></li>' for word in generate_words(8, 9))
    + "</ul>"
)
COMMENTS = f"<div><b>Reader</b><p>{ASIDE}</p><p>{ASIDE}</p></div>" * 9
REPLY = f"<article>{f'<p>{ASIDE}</p>' * 6}</article>"
TAG_SOUP = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div h1 li td svg main article nav b form script".split()
]
TAG_SOUP += [
    "<a href=x>",
    "</a>",
    "<b hidden>",
    "<br/>",
    "<g/>",
    "<",
    '"',
    "<!--",
    " ",
    "x",
    ONE,
    "&#" + "9" * 5000,
]


@pytest.mark.parametrize(
    "page",
    [
        pytest.param(
            f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article>",
            id="semantic",
        ),
        pytest.param(
            f"<div>{LINKS}</div><div>{STORY}</div><div>{ASIDE}</div><div>{LINKS}</div>",
            id="bare divs",
        ),
        pytest.param(
            f"<table><tr><td>{LINKS}<td>{STORY}<td>Buy now<tr><td>(c) us</table>",
            id="table layout",
        ),
        pytest.param(
            f'<div>{STORY}</div><section id="comments">{COMMENTS}</section>',
            id="long comments",
        ),
        pytest.param(
            f'<div class="with-sidebar"><div>{STORY}</div><aside>{ASIDE}</aside></div>',
            id="wrapper",
        ),
        pytest.param(
            f"<form><div>{LINKS}</div><div>{STORY}</div><footer>{ASIDE}</footer></form>",
            id="page in a form",
        ),
        pytest.param(
            f'<article>{STORY}<div class="ad-slot">{ASIDE}</div>{LINKS}<form>Mail</form>',
            id="inserts",
        ),
        pytest.param(
            f"{LINKS}<div>{STORY.replace('</h1>', '</h1><div>')}</div></div>",
            id="title outside the body",
        ),
        pytest.param(
            f"{LINKS}<div>{re.sub('<[^>]*>', '<br>', STORY)}</div><div>Bye</div>",
            id="line breaks",
        ),
        pytest.param(
            f"<main>{STORY}</main><div><p>{ASIDE}</p><p>{ASIDE}</p></div>",
            id="prose outside main",
        ),
        pytest.param(
            f"<div>{STORY}</div><h2>More</h2>{LINKS}<p>Thanks.</p>",
            id="leftovers in the body",
        ),
        pytest.param(
            f'<main>{STORY}<p hidden>x</p><span style="display: none">y<span>z</span>z</span>',
            id="hidden",
        ),
        pytest.param(
            f'<title>t</title><script>"</p>"</script><style>p{{}}</style><!-- <p> -->{STORY}',
            id="code",
        ),
        pytest.param(
            f'<div>{STORY}</div><div class="readerComments">{COMMENTS}</div>',
            id="camel case",
        ),
        pytest.param(
            f'<article>{STORY}<DIV ID="SIDEBAR">{ASIDE}</DIV><P STYLE="DISPLAY:NONE">x',
            id="upper case",
        ),
        pytest.param(
            f"<div>{STORY}</div><div><h3>Comments</h3>{COMMENTS}</div>",
            id="titled comments",
        ),
        pytest.param(
            f"<article>{STORY}<h2>2 Replies</h2><p>{ASIDE}<h4>Reader</h4><p>{ASIDE}",
            id="counted comments",
        ),
        pytest.param(
            f'<article>{STORY}<div itemprop="comment">{ASIDE}</div></article>',
            id="microdata",
        ),
        pytest.param(
            f"<article>{STORY}<section>{REPLY}{REPLY}</section></article>",
            id="replies in the article",
        ),
        pytest.param(
            f"<article>{STORY}</article><section>{REPLY}{REPLY}</section>",
            id="replies after the article",
        ),
        pytest.param(
            f"<article>{STORY}</article><div>{f'<p>{ASIDE}' * 9}</div>",
            id="longer prose beside an article",
        ),
        pytest.param(
            f'<div role="main">{STORY}</div><div>{f"<p>{ASIDE}" * 9}</div>',
            id="longer prose beside main",
        ),
        pytest.param(
            f"<div>{STORY}</div><div><article><h1>Next</h1><p>Soon.</p></article></div>",
            id="teaser",
        ),
        pytest.param(
            f'<div class="post"><header><h1>Title</h1></header><div>{BODY}</div></div>',
            id="post header",
        ),
        pytest.param(
            f"{LINKS}<div><div><h1>Title</h1></div><div>{BODY}</div></div><div>Bye</div>",
            id="boxed title",
        ),
        pytest.param(
            f"<div><div><h1>Site</h1></div>{LINKS}<div>{STORY}</div></div>",
            id="boxed site name",
        ),
        pytest.param(
            f"<div><div><h1>Site</h1></div><div><h1>Title</h1><div>{BODY}</div></div></div>",
            id="two titles",
        ),
        pytest.param(
            STORY.replace(
                "Yes.", 'Yes. <span class="ad">Buy <span>it</span> now</span>'
            ),
            id="inline advert",
        ),
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(page) == STORY_TEXT


@pytest.mark.parametrize(
    ("section", "title"),
    [
        ('<h2 id="social-effects">Social effects</h2>{}', "Social effects"),
        (
            '<section id="related-work"><h2>2. Related work</h2>{}</section>',
            "2. Related work",
        ),
        ("<h2>Comments</h2>{}", "Comments"),
        (
            '<div class="recipe tag-cookies has-comments"><h2>Recipe</h2>{}</div>',
            "Recipe",
        ),
        ("<h2>Comments (1)</h2><p>First!</p><h2>Update</h2>{}", "Update"),
    ],
    ids=range(5),
)
def test_keeps_content_sections_with_boilerplate_keywords(section, title):
    assert (
        main_text(f"<article>{STORY}{section.format(f'<p>{ASIDE}</p>')}</article>")
        == f"{STORY_TEXT} {title} {ASIDE}"
    )


def test_keeps_both_halves_of_article_split_by_links():
    half = f"<div><p>{ONE}</p><p>{TWO}</p></div>"
    assert main_text(f"{LINKS}{half}{LINKS}{half}") == f"{ONE} {TWO} {ONE} {TWO}"


@pytest.mark.parametrize(
    "middle", ["<ul>{}</ul>", "<section>{}</section>", "<div><div>{}</div></div>"]
)
def test_keeps_short_paragraphs_around_densest_block(middle):
    page = f"{LINKS}<div><h1>Title</h1><p>First.</p>{middle.format(f'<li>{ONE}' * 9)}<p>Last.</p></div><div>Bye</div>"
    assert main_text(page) == " ".join(["Title First.", *[ONE] * 9, "Last."])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&#233; &lt;i&gt;\n\t c</p>", "a &amp; bé <i> c"),
        ("<P>un<B>bro</B>ken<BR>line<P>next", "unbroken line next"),
        (
            "<article><p>See <a href='x>y'>this</a>.</p><ul><li>one<li>two</ul></article>",
            "See this. one two",
        ),
        ("</div>1 < 2 </p> and <p class='cut", "1 < 2 and"),
        ("plain text", "plain text"),
        (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
        ("<a href=x>only a link</a>", ""),
        ("<!-- never closed <p>text", ""),
    ],
    ids=range(8),
)
def test_parses_markup_leniently(page, text):
    assert main_text(page) == text


def test_extracts_short_article_surrounded_by_long_boilerplate():
    page = f"<div>{ASIDE}</div><article><h1>Title</h1><p>Yes.</p></article><div>{ASIDE}</div>"
    assert main_text(page) == "Title Yes."


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(strategies.lists(strategies.sampled_from(TAG_SOUP), max_size=40))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + STORY) == STORY_TEXT
    assert main_text(f"<p>{ONE}" * 20_000) == " ".join([ONE] * 20_000)
    assert main_text(f"<div><p>{ONE}<p>{TWO}</div>" * 10_000) == " ".join(
        [ONE, TWO] * 10_000
    )


def test_selects_first_article_on_tie():
    assert (
        main_text(f"<article>{STORY}</article><article>{STORY.upper()}</article>")
        == STORY_TEXT
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input():
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "<p>x", None),
        (3, "<p>y", "old"),
        (3, "<p>y", "old"),
    ]
    pages = make_df("page_id bigint, html string, text string", rows)
    assert collect_sorted(extract_main_text(pages), "page_id", "text") == [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, "y"),
        (3, "y"),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_article_from_every_sample_page(spark, sample_folder):
    expected = []
    for page in read_table(spark, sample_folder, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert collect_sorted(page_main_texts(spark, sample_folder)) == sorted(expected)
