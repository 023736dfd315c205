"""Whole main texts of pages whose layouts differ from those that the page model learns from.

All pages are made up for these tests.  ``[text]`` marks what belongs to the main text.
"""

from __future__ import annotations

import itertools
import re
from math import exp

import pytest

from eddy.llm import page_text
from eddy.llm.labelled_pages import labelled_pages

LONG = "The ferry left the harbour at six, and the children waved until it had passed the old lighthouse. " * 3
LAYOUTS = {
    "text in body": "<body><h1>[Title]</h1><p>[Short one.]</p><p>[" + LONG + "]</p></body>",
    "no tags but paragraphs": "<p>[One line.]<p>[" + LONG + "]<p>[Another line.]",
    "main with sign-up box": "<main><p>[First paragraph.]</p><p>[Second paragraph.]</p><div class='newsletter-box'>Get our letter every week</div></main>",
    "article with sign-up": "<article><h1>[Title]</h1><p>[" + LONG + "]</p><div class='newsletter'>Get our letter</div><p>[The end.]</p></article>",
    "blog": "<div id='page'><div id='masthead'><a href='/'>My blog</a></div><div id='primary' class='content-area'><div class='hentry'><h2>[A day out]</h2>"
            "<div class='entry-content'><p>[" + LONG + "]</p><p>[We came home late.]</p></div></div><div id='respond'><h3>Leave a reply</h3><p>Your address is not shown.</p></div>"
            "</div><div id='secondary' class='widget-area'><h3>Archive</h3><ul><li><a href='/1'>May</a></li><li><a href='/2'>June</a></li></ul></div></div>",
    "unknown names": "<div class='x1k'><div class='q9 z'><a href='/'>Home</a><a href='/b'>All</a><a href='/c'>About</a></div><div class='m7r'><h1>[Title]</h1><p>["
                     + LONG + "]</p><p>[" + LONG + "]</p></div></div>",
    "news": "<header><nav><a href='/'>World</a> <a href='/s'>Sport</a></nav></header><main><article><header><h1>[Storm nears]</h1></header><figure><img src='s'>"
            "<figcaption>[The pier on Monday]</figcaption></figure><p>[" + LONG + "]</p><aside class='related-stories'><h4>More</h4><ul><li><a href='/x'>Flood</a></li></ul></aside>"
            "<p>[" + LONG + "]</p></article></main><footer>All rights reserved</footer>",
    "handbook": "<nav class='toctree'><ul><li><a href='a'>Install</a></li><li><a href='b'>Use</a></li></ul></nav><div role='main' class='documentwrapper'><section id='install'>"
                "<h1>[Install]</h1><p>[Run this:]</p><pre>[make all]</pre><ol><li>[Wait.]</li><li>[Start it.]</li></ol></section></div><div class='footer'>Built in May</div>",
    "table layout": "<table><tr><td class='menu'><a href='/'>Home</a><br><a href='/n'>News</a></td><td><h1>[Title]</h1><p>[" + LONG + "]</p><p>[" + LONG + "]</p></td></tr></table>",
    "cookie bar in body": "<body><div class='cookie-banner'><p>We use cookies to make this site better for you.</p><button>Fine</button></div><h1>[Title]</h1><p>[" + LONG
                          + "]</p><div id='footer'>Copyright</div></body>",
    "sections": "<div class='site'><section class='story-body'><h1>[Title]</h1><p>[" + LONG + "]</p></section><section class='comments-list'><div><p>" + LONG
                + "</p></div><div><p>I agree.</p></div></section></div>",
    "advert between paragraphs": "<article><p>[" + LONG + "]</p><div class='ad-slot'>" + LONG + "</div><p>[Then it rained.]</p></article>",
    "recipe": "<main><h1>[Soup]</h1><dl><dt>[Time]</dt><dd>[One hour]</dd></dl><ul><li>[Two leeks]</li><li>[Salt]</li></ul><blockquote><p>[Best served hot.]</p></blockquote></main>",
}


@pytest.fixture(scope="module")
def model():
    return page_text.fit(labelled_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_whole_text_of_other_layouts(model, layout):
    marked = LAYOUTS[layout]
    expected = [" ".join(x.split()) for x in re.findall(r"\[(.*?)\]", marked)]
    assert page_text.main_text(re.sub(r"[\[\]]", "", marked), model).split("\n") == expected


def _enumerated(model: page_text.TreeModel, nodes: list[page_text.Node]) -> list[float]:
    """Each node's probability to be content, summed over all states of the whole tree."""
    weight, total = [0.0] * len(nodes), 0.0
    for states in itertools.product((0, 1), repeat=len(nodes)):
        w = exp(model.start * states[0])
        for node, state in zip(nodes, states, strict=True):
            w *= exp(state * sum(model.seen.get(e, 0.0) for e in page_text.evidence(node)))
            if node.parent >= 0:
                w *= (model.edge.get(node.tag) or model.edge["div"])[states[node.parent]][state]
        total += w
        weight = [x + w * s for x, s in zip(weight, states, strict=True)]
    return [x / total for x in weight]


@pytest.mark.parametrize("layout", ["text in body", "main with sign-up box", "advert between paragraphs"])
def test_messages_give_exact_marginals(model, layout):
    nodes = page_text.page_nodes(LAYOUTS[layout])
    got = [1 / (1 + exp(-x)) for x in model.content(nodes)]
    assert got == pytest.approx(_enumerated(model, nodes), rel=1e-6, abs=1e-9)
