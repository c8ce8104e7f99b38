"""Pages without article tags. All pages are made up for the tests."""

import pytest

from starlens.llm.main_text import main_text

TEN = [f"Paragraph {i} of the story, with commas, and enough words to count." for i in range(10)]
BODY = "".join(f"<p>{t}</p>" for t in TEN)
MENU = "<nav><a href=a>Home</a> <a href=b>News</a></nav>"


@pytest.mark.parametrize("inner", [f"<div>{BODY}</div>", f"<div><div>{BODY}</div></div>"])
def test_title_and_lead_beside_the_body_stay(inner):
    page = f"<body>{MENU}<div><h1>Title</h1><p>Lead</p>Bare text{inner}<p><a href=x>Share this</a></p></div></body>"
    assert main_text(page).split("\n") == ["Title", "Lead", "Bare text", *TEN]


@pytest.mark.parametrize(
    "start",
    ["<div class='content has-sidebar'>", "<div class='sidebar-layout'>", "<form id=f>", "<form><div class='page nav-open'>",
     "<div class='post with-comments'>"],
)
def test_a_wrapper_around_the_page_is_no_aside(start):
    page = f"<body>{start}{MENU}<h1>Title</h1>{BODY}<div class=sidebar><p>Other stories, that you may like, too.</div></form></div>"
    assert main_text(page).split("\n") == ["Title", *TEN]


@pytest.mark.parametrize("name", ["comments", "cookie-notice", "site-footer"])
def test_long_asides_stay_out(name):
    page = f"<body><div><h1>Title</h1><p>{TEN[0]}</p><p>{TEN[1]}</p></div><div class={name}>{BODY * 5}</div>"
    assert main_text(page).split("\n") == ["Title", *TEN[:2]]


@pytest.mark.parametrize(
    "start",
    ["<head><title>Site</title><meta name=a><body>", "<body><svg viewBox='0 0 1 1'/>", "<body><iframe src=x /><svg><path d=''/></svg>"],
)
def test_missing_and_self_closing_ends_lose_no_text(start):
    assert main_text(f"<html>{start}{MENU}<div><h1>Title</h1>{BODY}</div>").split("\n") == ["Title", *TEN]


def test_an_article_made_of_widgets_stays():
    parts = "".join(f"<div class='builder-widget text'><div class=widget><p>{t}</p></div></div>" for t in TEN)
    page = f"<body>{MENU}<div>{parts}</div><div class=sidebar><div class=widget><p>Other stories, that you may like.</div></div>"
    assert main_text(page).split("\n") == TEN


@pytest.mark.parametrize("start", ["<article><header>", "<main><header class=top>", "<div><div class='entry-header'>", "<div><header class=post-header>"])
def test_the_title_in_an_articles_own_header_stays(start):
    end = "</div>" if "<div class" in start else "</header>"
    page = f"<body><header><h1>Site</h1></header>{MENU}{start}<h1>Title</h1><p>By a writer, today</p>{end}{BODY}"
    assert main_text(page).split("\n") == ["Title", *TEN]
