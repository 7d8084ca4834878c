"""Main text of pages as sites write them, against answers written by hand; the pages are made up for the test."""

from __future__ import annotations

import time

import numpy as np
import pytest

from fleetlens.llm import main_text


@pytest.fixture(scope="module")
def extract():
    trees = main_text.train()

    def blocks(html: str) -> list[str]:
        nodes = main_text.parse(html)
        return main_text.kept_blocks(nodes, trees.log_odds(main_text.features(nodes)))
    return blocks


MENU = '<ul><li><a href="/">News</a></li><li><a href="/">Sport</a></li><li><a href="/">Weather</a></li></ul>'
STORY = "<h1>A bridge opens</h1><p>The new bridge opened on Monday, a year late.</p><p>Buses use it from today.</p>"
WANT = ["A bridge opens", "The new bridge opened on Monday, a year late.", "Buses use it from today."]
TALK = '<div id="comments"><div class="comment"><div class="comment-body"><p>I like the old one.</p></div></div></div>'


@pytest.mark.parametrize("page", [
    f'<article class="post category-social">{STORY}</article>',
    f'<article class="post social">{STORY}</article>',
    f'<form id="aspnetForm"><nav>{MENU}</nav><article>{STORY}</article><footer><p>All rights reserved.</p></footer></form>',
    f'<body class="has-sidebar"><div class="rail">{MENU}</div><article>{STORY}</article></body>',
    f'<div class="siteHeader">{MENU}</div><div class="entry-content">{STORY}{TALK}</div>',
    f'<main>{STORY}</main><aside><p>Subscribe to our letter, it is free.</p></aside>'])
def test_article_without_its_surroundings(extract, page):
    assert extract(page) == WANT


def test_quotes_open_a_value_only_after_an_equals_sign(extract):
    assert extract("<article><p title=Bob's>One is here.</p><p>Two.</p><p>It's three.</p></article>") == ["One is here.", "Two.", "It's three."]
    assert extract('<article><p class="a"">Text of it.</p><p title="a > b">More.</p><p data-x = \'"\'>Last.</p></article>') == ["Text of it.", "More.", "Last."]


def test_text_with_angle_brackets_stays_and_an_unfinished_tag_goes():
    nodes = main_text.parse('<p>1 < 2, a <3 b</p><p>end</p><div class="x')
    assert main_text.kept_blocks(nodes, np.ones(len(nodes))) == ["1 < 2, a <3 b", "end"]


@pytest.mark.parametrize("part", ["<a ", "</b></div>", "</script ", "<p x='", '<a ="', "<!--", "a < b ", "<div></p>", "<li>x"])
def test_time_grows_with_length_only(part):
    started = time.monotonic()
    main_text.parse(part * 30_001)
    assert time.monotonic() - started < 5
