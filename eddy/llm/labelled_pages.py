"""Web pages whose elements say what is main text, to learn the page model from.

The pages are made up, from a fixed seed: sites differ in which elements and
names they use, how deep the article lies, and what stands around and inside
it.  ``data-main`` marks where main text begins (``yes``) and where something
else interrupts it (``no``).
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

PAGES = 1000
#: Names that sites give to the main text, and names that say nothing about it.
MAIN_NAMES = "article content post entry story body text main prose news markdown document".split()
PLAIN_NAMES = "box wrapper container page layout row col column inner outer block group section grid unit panel item site left right center".split()
#: What else is on a page: elements that stand for it, and names of other elements that do.
OTHERS = {
    "menu": ("nav", "nav navbar menu navigation breadcrumb breadcrumbs pagination pager toolbar tabs skip"),
    "top": ("header", "header masthead top banner logo branding"),
    "bottom": ("footer", "footer bottom copyright legal colophon imprint"),
    "side": ("aside", "sidebar side aside rail widget widgets related recommended trending popular more teaser"),
    "notice": ("aside dialog", "cookie cookies consent gdpr privacy notice alert announcement popup modal overlay dialog disclaimer"),
    "advert": ("aside", "ad ads advert adverts advertisement sponsored sponsor promo promotion commercial"),
    "form": ("form", "newsletter subscribe subscription signup login search register donate contact form"),
    "share": ("aside", "share sharing social follow tags"),
    "comments": ("", "comments comment discussion replies reply responses respond reactions"),
}
AROUND = ["menu", "menu", "top", "bottom", "bottom", "side", "notice", "advert", "form", "share"]
INSIDE = ["advert", "side", "notice", "form", "share", "menu", "bottom", "comments", "comments"]


class Site:
    """Writes one page; ``pick`` is its source of chance."""

    def __init__(self, pick: Random):
        self.pick = pick

    def words(self, least: int, most: int) -> str:
        return "word " * int(least * (most / least) ** self.pick.random()) + "end."

    def link(self) -> str:
        return f'<a href="/">{self.words(1, 4)}</a>'

    def named(self, names: list[str], chance: float = 1.0) -> str:
        """A class or id that holds one of ``names``, perhaps beside one that says nothing."""
        if self.pick.random() >= chance:
            return ""
        name = self.pick.choice(names)
        if self.pick.random() < 0.4:
            name = self.pick.choice([f"{name}-{self.pick.choice(PLAIN_NAMES)}", f"{self.pick.choice(PLAIN_NAMES)} {name}"])
        return f' {self.pick.choice(["class", "class", "id"])}="{name}"'

    def heading(self, tags: str = "h2 h3 h4") -> str:
        tag = self.pick.choice(tags.split())
        return f"<{tag}>{self.words(1, 8)}</{tag}>"

    def menu(self) -> str:
        links = [self.link() for _ in range(self.pick.randint(2, 7))]
        return self.pick.choice(["<ul><li>" + "</li><li>".join(links) + "</li></ul>", " ".join(links), "<div>" + "</div><div>".join(links) + "</div>"])

    def other(self, kind: str) -> str:
        """Something that is not main text."""
        tags, names = OTHERS[kind]
        own = self.pick.choice(tags.split() or ["section"])
        tag = self.pick.choice([own, own, "div", "div", "section", "p"])
        inner = [f"<p>{self.words(2, 120)}</p>", f"<div>{self.words(2, 60)}</div>", self.words(2, 60), f"{self.heading('h2 h3 h3 h4 h4 h5')}{self.menu()}"]
        if kind == "menu":
            inner = [self.menu()]
        elif kind == "form":
            inner = [f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 3)}</button>", f"<p>{self.words(3, 30)}</p><form><button>{self.words(1, 3)}</button></form>"]
        elif kind == "comments":
            one = self.pick.choice(["div", "article", "li"])
            inner = [self.heading("h2 h3 h3 h4 h4 h5") + "".join(f"<{one}{self.named(['comment', 'reply'], 0.7)}><p>{self.words(3, 150)}</p></{one}>" for _ in range(self.pick.randint(1, 4)))]
        text = self.words(2, 60) if tag == "p" else "".join(self.pick.sample(inner, self.pick.randint(1, min(2, len(inner)))))
        return f'<{tag} data-main="no"{self.named(names.split(), 0.4 if tag == own and tags else 1.0)}>{text}</{tag}>'

    def block(self, depth: int = 0) -> str:
        """A part of the main text."""
        p = lambda: f"<p>{self.words(3, 200)}</p>"
        kind = self.pick.choice(["p"] * 8 + ["h2", "list", "quote", "table", "pre", "figure", "terms", "loose", "part", "part"])
        if kind == "part" and depth < 2:
            tag = self.pick.choice(["div", "section"])
            return f"<{tag}{self.named(PLAIN_NAMES + MAIN_NAMES, 0.4)}>" + "".join(self.block(depth + 1) for _ in range(self.pick.randint(1, 4))) + f"</{tag}>"
        return {
            "h2": lambda: self.heading() + p(),
            "list": lambda: f"<{(t := self.pick.choice(['ul', 'ol']))}>" + "".join(f"<li>{self.words(1, 30)}</li>" for _ in range(3)) + f"</{t}>",
            "quote": lambda: f"<blockquote>{p()}</blockquote>",
            "table": lambda: f"<table><tr><th>{self.words(1, 4)}</th><td>{self.words(1, 9)}</td></tr><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 20)}</td></tr></table>",
            "pre": lambda: f"<pre>{self.words(3, 60)}</pre>",
            "figure": lambda: f'<figure><img src="x"><figcaption>{self.words(3, 20)}</figcaption></figure>',
            "terms": lambda: f"<dl><dt>{self.words(1, 3)}</dt><dd>{self.words(3, 30)}</dd></dl>",
            "loose": lambda: self.words(5, 100),
        }.get(kind, lambda: f"<p>{self.words(3, 200)} {self.link()}</p>" if self.pick.random() < 0.2 else p())()

    def article(self) -> str:
        title = self.heading("h1 h1 h1 h2 h2 h3")
        parts = [self.block() for _ in range(self.pick.randint(1, 9))]
        for _ in range(self.pick.choice([0, 0, 1, 1, 2])):
            parts.insert(self.pick.randint(1, len(parts)), self.other(self.pick.choice(INSIDE)))
        text = "".join(parts)
        if self.pick.random() < 0.3:
            text = f"<div{self.named(MAIN_NAMES, 0.8)}>{text}</div>"
        return self.pick.choice([title, title, title, f"<header>{title}</header>", ""]) + text

    def page(self) -> str:
        before, after = ("".join(self.other(self.pick.choice(AROUND)) for _ in range(self.pick.randint(0, 3))) for _ in range(2))
        if self.pick.random() < 0.35:  # the article stands directly in the page
            return f'<html><body data-main="yes">{before}{self.article()}{after}</body></html>'
        tag = self.pick.choice(["article", "article", "main", "div", "div", "section", "td"])
        names = MAIN_NAMES if self.pick.random() < 0.7 else PLAIN_NAMES
        body = f'<{tag} data-main="yes"{self.named(names, 0.4 if tag in ("article", "main") else 0.8)}>{self.article()}</{tag}>'
        if tag == "td":
            body = f"<table><tr>{body}</tr></table>"
        for _ in range(self.pick.choice([0, 0, 1, 2, 3])):
            near = self.other(self.pick.choice(INSIDE)) if self.pick.random() < 0.3 else ""
            outer = "main" if tag == "article" and self.pick.random() < 0.3 else "div"
            body = f"<{outer}{self.named(PLAIN_NAMES, 0.7)}>{body}{near}</{outer}>"
        return f"<html><body>{before}{body}{after}</body></html>"


def labelled_pages(pages: int = PAGES) -> Iterator[str]:
    """The same ``pages`` pages at every call."""
    site = Site(Random(7))
    return (site.page() for _ in range(pages))
