"""Main texts of pages made up for the test, each with known surroundings."""

from __future__ import annotations

import pytest

from ledgerlens.llm.page_text import extract_pages, main_text

LONG = "The river rose again in spring, and the town, which had been warned, moved its market uphill. "
TEXT = ["The flood", LONG * 3 + "It stayed there.", LONG * 2 + "Nobody minded.", "Short end."]
ARTICLE = f"<h1>{TEXT[0]}</h1><p>{TEXT[1]}</p><p>{TEXT[2]}</p><p>{TEXT[3]}</p>"
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}, news</a></li>" for i in range(20)) + "</ul>"
COMMENT = f"<p>Well said, I think, and so does my neighbour. {LONG * 4}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>The flood</title></head><body><nav>{MENU}</nav><article>{ARTICLE}</article><footer>Imprint, 2024</footer>",
        f"<div id=top>{MENU}</div><div class='content has-sidebar'>{ARTICLE}</div><div class=sidebar>{LONG * 5}</div>",
        f"<form id=page><header><p>Daily News, {LONG}</p></header><main><section>{ARTICLE}</section></main></form>",
        f"<article>{ARTICLE}<div class='share'>Tell a friend, now</div></article><section id=comments><h2>2 comments</h2>{COMMENT * 4}</section>",
        f"<article>{ARTICLE}</article><div><h3>Comments (2)</h3>{COMMENT * 4}</div>",
        f"<div class='cookie-notice'><p>{LONG * 9}</p></div><div><div>{ARTICLE}</div></div><div class=advert><p>{LONG * 9}</p></div>",
        f"<body class=comments-open><article class=post>{ARTICLE}</article><script>if (a < b) document.write('<p>{LONG * 9}</p>')</script>",
        f"<article>{ARTICLE.replace('</p>', '')}</article><form><p>Sign up, please: <input name=mail></p></form>",
        f"<article><h1>{TEXT[0]}</h1><div><p>{TEXT[1]}</p></div><div><p>{TEXT[2]}</p><p>{TEXT[3]}</p></div></article>",
        f"<style>p {{ margin: 0 }}</style><!-- <p>{LONG * 9}</p> --><div>{ARTICLE}</div><div>{MENU}</div>",
        f"<div><h1>{TEXT[0]}</h1><div class=lead><p>{TEXT[1]}</p></div><div class=text><p>{TEXT[2]}</p><p>{TEXT[3]}</p></div></div>",
    ],
)
def test_surroundings_are_left_out(page):
    assert main_text(page).split("\n\n") == TEXT


def test_blocks_white_space_and_character_references():
    page = "<article><p> One&nbsp;&amp; <b>two\n\t</b>three<br>four &#233;&copy;&bogus; 5 < 6</p><ul><li>a<li>b</ul><pre>x\n  y</pre>" \
        "<table><tr><td>1<td>2</tr></table><blockquote>said</blockquote>tail</article>"
    assert main_text(page) == "One & two three four é©&bogus; 5 < 6\n\na\n\nb\n\nx y\n\n1 2\n\nsaid\n\ntail"


@pytest.mark.parametrize("page", [None, "", "   ", "<html></html>", "<script>var a = 1", "<!-- never closed <p>text</p>", "<nav>only a menu</nav>"])
def test_pages_without_text(page):
    assert main_text(page) == ""


def test_short_broken_and_odd_pages_keep_their_text():
    assert main_text("Hi.") == "Hi."
    assert main_text("<p>Hi.") == "Hi."
    assert main_text("<p title='a > b' class=\"x\"\">Hi.</b></div></p>") == "Hi."
    assert main_text("<![if x]><p>Hi.</p><![endif]><?php echo 1 ?>") == "Hi."
    assert main_text("<div class=modal><p>All there is.</p></div>") == "All there is."


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<a " * 200_000) == " ".join(["<a"] * 200_000)
    text = main_text("<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>")
    assert text == "\n\n".join([LONG.strip()] * 20_000)


def test_pages_of_a_table(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", "x"), (1, "u", None, None), (None, None, "é", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [tuple(r) for r in extract_pages(pages).collect()]
    text = "\n\n".join(TEXT)
    assert sorted(found, key=str) == sorted([(1, "u", text, len(text)), (1, "u", "", 0), (None, None, "é", 1)], key=str)
    assert extract_pages(pages.limit(0)).collect() == []
