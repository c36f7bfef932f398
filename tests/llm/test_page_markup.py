"""Articles in markup of real sites' habits; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from adtally.llm.html_text import article_blocks

TEXT = "<h1>Title</h1><p>One</p><p>Two</p>"


@pytest.mark.parametrize(
    "page, blocks",
    [
        (f'<body><div class="layout has-sidebar">{TEXT}<div class="sidebar">Side</div></div>', ["Title", "One", "Two"]),
        (f'<body><div class="elementor-widget">{TEXT}</div>', ["Title", "One", "Two"]),
        (f'<article><p class="share">Share it{TEXT}</article>', ["Title", "One", "Two"]),
        ('<article><ul><li class="social">Follow<li>One<li>Two</ul><p>Three</article>', ["One", "Two", "Three"]),
        ('<article><ul><li class="social"><ul><li>a<li>b</ul><li>One</ul>Two</article>', ["One", "Two"]),
        ('<article><ul><li class="social"><ul><li>a</li></ul></li>One<li>Two</li></ul></article>', ["One", "Two"]),
        ('<article><ul><li>One<li class="social">Follow</ul><p>Two</article>', ["One", "Two"]),
        ('<article><p class="share">Share <b>it</b></p>One</article>', ["One"]),
        ('<article><p>We <span class="search">search</span> here</p></article>', ["We search here"]),
        ('<article><p>One</p><div class="share-buttons"><p>Share<div>x</div></div><p>Two</p></article>', ["One", "Two"]),
    ],
)
def test_articles_are_kept(page, blocks):
    assert article_blocks(page) == blocks
