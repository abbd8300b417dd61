"""Main-text extraction from pages made up for the tests."""

import time

import pytest

from tierkit.llm.pages import extract_pages, main_text

ARTICLE = "<h1>A title</h1><p>First, some text &amp; more.</p><p>Second\n  part,   with <b>bold</b> words.</p>"
EXPECTED = "A title\nFirst, some text & more.\nSecond part, with bold words."
AROUND = {
    "menu": '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">All the latest news of today</a></li></ul></nav>',
    "header": "<header><p>The site of all sites, since ever.</p></header>",
    "footer": "<footer>&copy; Some company, all rights reserved. Read the terms.</footer>",
    "sidebar": '<div class="sidebar"><p>Popular: this, that, and something else entirely.</p></div>',
    "notice": '<div id="cookie-notice">We use cookies, as everyone does. Accept?</div>',
    "advert": "<div class='ad'>Buy this now, it is cheap!</div>",
    "form": "<form><p>Your name, please.</p><input name=q><button>Send</button></form>",
    "script": '<script>var t="</p><p>not text</p>";</script><style>p{margin:0}</style><!-- <p>gone</p> -->',
    "comments": '<section class="comments"><p>I read this, and I liked it very much. Thanks!</p></section>',
}


@pytest.mark.parametrize("name", AROUND)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_only_the_article_is_taken(name, tag):
    for html in (
        f"<html><head><title>T</title></head><body>{AROUND[name]}<{tag}>{ARTICLE}</{tag}></body></html>",
        f"<body><{tag}>{ARTICLE}</{tag}>{AROUND[name]}",
        f"<body><{tag}>{ARTICLE}{AROUND[name]}</{tag}>" if name != "header" else f"<{tag}>{ARTICLE}</{tag}>",
    ):
        assert main_text(html) == EXPECTED


@pytest.mark.parametrize("name", AROUND)
@pytest.mark.parametrize(
    "wrapper", ['body class="has-sidebar no-comments"', 'div class="content-widget"', "form id=form1", 'div style="display:none"']
)
def test_marks_on_wrappers_do_not_cost_the_article(name, wrapper):
    end = f"</{wrapper.split()[0]}>"
    assert main_text(f"<{wrapper}>{AROUND[name]}<div>{ARTICLE}</div>{end}") == EXPECTED
    rest = f"<article>{ARTICLE}</article>", "<p>Since 1999.</p>"
    plain = main_text(f"{AROUND[name]}<div>{rest[0]}</div>{rest[1]}")
    assert main_text(f"{AROUND[name]}<{wrapper}>{rest[0]}{end}{rest[1]}") == plain != ""


def test_marks_on_every_part_do_not_cost_the_article():
    parts = "".join(f'<div class="text-widget"><p>Part {i}, with text.</p></div>' for i in range(9))
    html = f'<body class="has-sidebar"><div class="widget sidebar"><p>Popular, too.</p></div><div>{parts}</div>'
    assert main_text(html) == "\n".join(f"Part {i}, with text." for i in range(9))


def test_long_comments_stay_out():
    comments = '<div class="comments">' + "<p>I liked it, very much so. Thanks!</p>" * 8 + "</div>"
    assert main_text(f'<body class="no-sidebar"><article>{ARTICLE}{comments}</article>') == EXPECTED


def test_attributes_count_by_their_whole_name():
    html = '<article><p>See <a href="/hidden-gems">these gems</a> and <a href="/p?id=search" data-role="menu">those</a>, too.</p></article>'
    assert main_text(html) == "See these gems and those, too."


def test_ids_made_of_titles_cost_no_text():
    html = (
        '<article><h1 id="search">A</h1><p>One, two.</p><h2 id="related-work">Related work</h2><p>Three, four.</p>'
        '<h2 id="discussion">Discussion</h2><section id="sharing-data"><h2>Sharing data</h2><p>Five, six.</p></section>'
        '<section id="comments"><p>I liked it.</p></section></article>'
    )
    assert main_text(html) == "A\nOne, two.\nRelated work\nThree, four.\nDiscussion\nSharing data\nFive, six."


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a '\"", "<script ", "<!", "<!--", "</", "</a ", "<a href='>"])
def test_a_page_of_unclosed_tags_is_read_once(part):
    started = time.process_time()
    assert main_text("<p>Text, first.</p>" + part * (1_000_000 // len(part))).startswith("Text, first.")
    assert time.process_time() - started < 10


def test_unclosed_tags_and_short_articles():
    assert main_text("<article><h1>T</h1><p><b>One.<br><p>Two<p>Three</article><footer>Foot, note.</footer>") == "T\nOne.\nTwo\nThree"
    assert main_text("<article><h1>Word</h1><p>Word</p></article>") == "Word\nWord"
    assert main_text("just text &lt;here&gt;") == "just text <here>"


def test_empty_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>Menu</nav>"), (None, "u", "<p>é &#233;</p>"), (5, "u", "<p>a " * 20000)]
    found = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i].text for i in (1, 2, 3, None)] == ["", "", "", "é é"]
    assert found[None].n_chars == 3 and found[5].n_chars == 39999
