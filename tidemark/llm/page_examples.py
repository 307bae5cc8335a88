"""Labelled pages from which ``main_text`` learns what belongs to an article.

All pages and their wording are made up by rule.  They mix the usual parts of
a page, with and without telling element and class names, around an article
whose paragraphs are long, short or a single word.
"""

from __future__ import annotations

import random

_SYLLABLES = "an ber cor den el fin gar hol in jun kel lor men nor ol pas qui ran sol tan um vel win xen yor zan".split()
#: Ways in which sites mark up the parts of a page: telling elements, telling classes, or neither.
_MARKUP = {
    "menu": [("nav", ""), ("div", "main-menu"), ("ul", "navigation"), ("div", "")],
    "header": [("header", ""), ("div", "site-header"), ("div", "")],
    "notice": [("div", "cookie-notice"), ("div", "alert"), ("div", "")],
    "advert": [("div", "ad"), ("div", "advert"), ("aside", ""), ("section", "sponsored")],
    "sidebar": [("aside", ""), ("div", "sidebar"), ("div", "related")],
    "form": [("form", ""), ("form", "newsletter"), ("form", "search")],
    "comments": [("section", "comments"), ("div", "comment-list"), ("div", "user-comments")],
    "footer": [("footer", ""), ("div", "site-footer"), ("div", "")],
    "article": [("article", ""), ("main", ""), ("div", "post-content"), ("div", ""), ("div", "")],
}


def example_pages(n: int = 1200, seed: int = 7) -> list[tuple[str, list[str]]]:
    """``n`` pages as (html, texts of the blocks that are its article)."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high)))
    sentence = lambda low, high: words(low, high).capitalize() + "."
    link = lambda text: f'<a href="/{word()}">{text}</a>'

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f"<li>{link(words(1, 4))}</li>" for _ in range(rng.randint(low, high))) + "</ul>"

    def part(kind: str, content: str) -> str:
        name, label = ("div", "") if bare else rng.choice(_MARKUP[kind])
        return f'<{name} class="{label}">{content}</{name}>' if label else f"<{name}>{content}</{name}>"

    pages = []
    for _ in range(n):
        main: list[str] = []
        bare = rng.random() < 0.25  # nothing but the text itself tells the parts of such a page

        def own(text: str, tag: str = "p") -> str:
            main.append(text)
            if rng.random() < 0.3:  # an article links some of its words
                shown = text.split(" ")
                a = rng.randrange(len(shown))
                b = rng.randint(a + 1, min(len(shown), a + 4))
                text = " ".join([*shown[:a], link(" ".join(shown[a:b])), *shown[b:]])
            return f"<{tag}>{text}</{tag}>"

        paragraphs = [own(words(3, 12).capitalize(), "h1")]
        for _ in range(rng.randint(2, 14)):
            low, high = rng.choice([(1, 4), (8, 30), (25, 90), (60, 200)])
            paragraphs.append(own(sentence(low, high), rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote"])))
        if rng.random() < 0.2:
            paragraphs.insert(rng.randint(1, len(paragraphs)), part("advert", f"<p>{sentence(3, 20)}</p>"))
        comments = part("comments", "".join(f"<p>{word()}</p><p>{sentence(4, 60)}</p>" for _ in range(rng.randint(1, 6))))
        inside = rng.random() < 0.3
        article = part("article", "".join(paragraphs) + (comments if inside else ""))
        before = [
            part("header", f"<p>{link(words(1, 3))}</p><p>{words(2, 6)}</p>"), part("menu", links(4, 10)), part("notice", f"<p>{sentence(5, 20)} {link(words(1, 2))}</p>"),
            part("advert", sentence(3, 20)), part("form", f"<label>{words(1, 3)}</label>"),
        ]
        after = [part("sidebar", f"<h3>{words(1, 3)}</h3>{links(3, 8)}"), part("form", f"<p>{words(3, 9)}</p>"), part("advert", sentence(3, 20))]
        share = rng.choice([0, 0.3, 0.6, 0.9])  # some pages are hardly more than their article
        some = lambda parts: "".join(p for p in parts if rng.random() < share)
        footer = part("footer", f"<p>&copy; {words(1, 4)} {link(words(1, 3))} {link(words(1, 3))}</p>")
        html = f"<html><body>{some(before)}{article}{'' if inside or rng.random() < 0.5 else comments}{some(after)}{some([footer])}</body></html>"
        pages.append((html, main))
    return pages
