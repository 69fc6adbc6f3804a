"""Main texts of made-up pages: what stays, what goes, and how blocks are written."""

from __future__ import annotations

import time

import pytest

from activity_segments.llm.main_text import extract_main_text, main_text

LONG = "The river rose again last night, and the people of the valley carried their chairs upstairs once more. "
TEXT = "\n".join(["Floods", (LONG * 3).strip(), "A short one.", (LONG * 2).strip()])
BODY = f"<h1>Floods</h1><p>{LONG * 3}</p><p>A short one.</p><p>{LONG}<br>{LONG}</p>"
MENU = "<nav><ul>" + "<li><a href='/x'>Section of the paper</a></li>" * 8 + "</ul></nav>"
OTHER = f"<p>{LONG * 4}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>{LONG}</title><style>p{{a:b}}</style><script>var t='</p>';</script></head><body>{MENU}<article>{BODY}</article><footer>{OTHER}</footer></body></html>",
        f"<body><header><h1>The Paper</h1>{MENU}</header><main>{BODY}</main><aside>{OTHER}</aside>",
        f"<div id='top-menu'>{OTHER}</div><div class='content'>{BODY}</div><div class='cookie-notice'>{OTHER}</div>",
        f"<div class=content>{BODY}<section id='comments'><article class='comment'>{OTHER}</article></section></div>",
        f"<article><header><h1>Floods</h1></header>{BODY[15:]}<div class='ad'>{OTHER}</div><form>{OTHER}<input></form></article>",
        f"<form action='/'><div><article>{BODY}</article></div></form>",
        f"<div><div class='x'><h1>Floods</h1><p>{LONG * 3}</p></div><div><p>A short one.</p><p>{LONG * 2}</p></div></div><div><a href='/'>Home</a> <a href='/b'>Back</a></div>",
        f"<ARTICLE>{BODY.upper().replace(LONG.upper(), LONG).replace('FLOODS', 'Floods').replace('A SHORT ONE', 'A short one')}",
    ],
)
def test_only_the_article_stays(page):
    assert main_text(page) == TEXT


def test_blocks_references_and_white_space():
    page = "<article><p>One&nbsp;&amp;\n two</p>three<div>fo<b>ur</b>\t<i>five</i></div><ul><li>six<li>seven</ul><p>a &lt; b < c<!-- no --></article>"
    assert main_text(page) == "One & two\nthree\nfour five\nsix\nseven\na < b < c"


def test_attributes_may_hold_mark_up():
    assert main_text("<article><p title=\"a > b\" class='intro'>Text</p><img alt='<p>no</p>'></article>") == "Text"


@pytest.mark.parametrize("page", [None, "", " \n", "<!DOCTYPE html>", f"{MENU}<footer>{OTHER}</footer>", "<script>never closed", "<!-- never closed <p>a</p>", '<p class="never closed>text</p>'])
def test_pages_without_text(page):
    assert main_text(page) == ""


@pytest.mark.parametrize("page", ["<div>" * 200_000 + "deep", "<a <b <i " * 100_000, "<li><b>x" * 100_000, "</p>" * 200_000, '<p a="' * 100_000, "<!--" * 200_000, "&" * 500_000])
def test_malformed_pages_take_linear_time(page):
    began = time.process_time()
    main_text(page)
    assert time.process_time() - began < 20


def test_one_row_a_page(spark):
    rows = [(1, "http://a.example/", f"<article>{BODY}</article>", "t", 5), (1, "http://a.example/", None, "t", 5), (None, None, "plain", "t", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = extract_main_text(pages).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "http://a.example/", TEXT, len(TEXT)), (1, "http://a.example/", "", 0), (None, None, "plain", 5)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
