"""Labelled web pages for training: layouts drawn at random, every part marked as main text or not.

The words are invented.  An element with ``data-main="1"`` holds main text, one with
``data-main="0"`` does not; what lies inside has the label of the closest marked element.
"""

from __future__ import annotations

import random

MAIN, OTHER = ' data-main="1"', ' data-main="0"'
#: Elements that hold the main text in common page designs.
HOLDERS = [
    "article", "main", 'div id="content"', 'div class="post-body"', 'div class="entry-content"', 'section class="story"',
    "div", "section", 'div class="article-text"', 'div id="main"', 'td class="text"', 'div class="container"',
]
#: Elements around it.
MENUS = ["nav", 'ul class="menu"', 'div class="navbar"', 'div id="nav"', 'div class="breadcrumbs"']
HEADS = ["header", 'div class="header"', 'div id="top"', 'div class="masthead"']
FEET = ["footer", 'div class="footer"', 'div id="bottom"', 'div class="copyright"']
SIDES = ["aside", 'div class="sidebar"', 'div id="right-column"', 'div class="related"', 'div class="widget"']
NOTICES = ['div class="cookie-notice"', 'div class="banner"', 'div id="consent"', 'div class="alert"', 'div role="alert"', 'div class="popup"']
ADVERTS = ['div class="ad"', 'div class="advert"', 'div class="sponsored"', 'div id="ad-1"', 'div class="promo"', 'aside class="ads"']
FORMS = ["form", 'form class="search"', 'div class="newsletter-signup"', 'form id="login"']
REMARKS = ['section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="discussion"', 'div class="reader-comments"']


class Layouts:
    """A seeded source of labelled pages."""

    def __init__(self, seed: int = 11):
        self.rng = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        """A sentence of invented words."""
        r = self.rng
        made = ["".join(r.choice("bcdfglmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(r.randint(least, most))]
        return " ".join(made).capitalize()

    def prose(self, most: int = 5) -> str:
        return " ".join(self.words(1, 25) + r for r in (self.rng.choice([".", ".", ".", "!", "?"]) for _ in range(self.rng.randint(1, most))))

    def element(self, tag: str, inside: str, mark: str = "") -> str:
        return f"<{tag}{mark}>{inside}</{tag.split()[0]}>"

    def links(self) -> str:
        return "".join(f'<li><a href="/{k}">{self.words(1, 3)}</a></li>' for k in range(self.rng.randint(2, 8)))

    def main(self) -> str:
        """Heading, paragraphs and now and then a list, a quotation or something foreign."""
        r = self.rng
        parts = [self.element(r.choice(["h1", "h1", "h2"]), self.words(2, 9))] if r.random() < 0.85 else []
        for _ in range(r.randint(1, 8)):
            kind = r.random()
            if kind < 0.75:
                parts.append(r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>"]).format(self.prose() if r.random() < 0.8 else self.words(1, 3) + "."))
            elif kind < 0.82:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 12)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.88:
                parts.append(self.element("blockquote", self.element("p", self.prose(2))))
            else:
                parts.append(self.other(r.choice([ADVERTS, SIDES, NOTICES, FORMS, REMARKS])))
        return "".join(parts)

    def other(self, kinds: list[str]) -> str:
        """An element that is no main text, with what is usual in it."""
        r, tag = self.rng, self.rng.choice(kinds)
        if kinds is MENUS:
            inside = self.links() if tag.startswith("ul") else f"<ul>{self.links()}</ul>"
        elif kinds is REMARKS:
            inside = "".join(r.choice(["<p>{}</p>", "<div>{}</div>", "<li>{}</li>"]).format(self.prose(3)) for _ in range(r.randint(1, 5)))
        elif kinds is FORMS:
            inside = f"<label>{self.words(1, 3)}</label><input><p>{self.words(2, 8)}</p><button>{self.words(1, 2)}</button>"
        elif kinds is HEADS and r.random() < 0.3:
            inside = self.element(r.choice(["h1", "h1", "h2", "div", "p"]), self.words(1, 5))
        elif r.random() < 0.5:
            inside = self.prose(2)
        else:
            inside = r.choice([f"<p>{self.prose(2)}</p>", f"<h3>{self.words(1, 3)}</h3><ul>{self.links()}</ul>", f"&copy; {self.words(1, 4)}"])
        return self.element(tag, inside, OTHER)

    def page(self) -> str:
        r = self.rng
        before = [self.other(k) for k in (NOTICES, HEADS, MENUS, ADVERTS, FORMS) if r.random() < 0.5]
        after = [self.other(k) for k in (REMARKS, SIDES, ADVERTS, FORMS, FEET) if r.random() < 0.5]
        holder = r.choice(HOLDERS)
        if r.random() < 0.3:
            # Remarks and the like often sit inside the element that holds the text.
            text = self.element(holder, self.main() + (after.pop(0) if after else ""), MAIN)
        else:
            text = self.element(holder, self.main(), MAIN)
        if r.random() < 0.3:
            text = self.element(r.choice(["div", 'div class="wrapper"', "main", 'div id="page"']), text)
        body = OTHER
        if r.random() < 0.2:
            # Plain pages have no element around their text.
            text, body = self.main(), MAIN
            if r.random() < 0.5:
                before, after = [], []
                text = r.choice([text, self.prose(), f"<p>{self.prose()}</p>"])
        return f"<html><head><title>{self.words(2, 6)}</title></head><body{body}>{''.join(before)}{text}{''.join(after)}</body></html>"
