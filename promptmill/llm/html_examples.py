"""Synthetic labelled training data for the default block classifier.

Pages are generated from common components in three markup styles: semantic tags, descriptive
class names, and bare ``div`` elements. The classifier uses no lexical features, so all text is
filler.
"""

import random

_MARKUP_STYLES = ("tags", "classes", "bare")
# Maps each page component to its semantic tag, if it has one, and a typical class name.
_MARKUP = {
    "article": ("article", "post-content"),
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "advert"),
    "comments": (None, "comments"),
}


def generate_example_pages(count: int = 180, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    return [
        _PageBuilder(rng, _MARKUP_STYLES[i % len(_MARKUP_STYLES)]).build()
        for i in range(count)
    ]


class _PageBuilder:
    def __init__(self, rng: random.Random, style: str):
        self._chance, self._style = rng, style
        self._main_blocks = []

    def build(self) -> tuple[str, str]:
        before = self._some("header", "menu", "notice", "advert", "sidebar")
        article = self._wrap("article", self._article())
        after = self._some("advert", "comments", "form", "sidebar", "teaser", "footer")
        return f"<html><body>{before}{article}{after}</body></html>", "\n".join(
            self._main_blocks
        )

    def _article(self) -> str:
        parts = [self._main("h1", 1, 14)]
        if self._style == "bare":
            parts.append(self._main("p", 45, 150))
        for _ in range(self._chance.randint(0, 12)):
            kind = self._chance.choice(
                ["long"] * 4 + ["short"] * 3 + ["heading", "list", "inset"]
            )
            if kind == "heading":
                parts.append(self._main("h2", 1, 8))
            elif kind == "list":
                parts.append(
                    f"<ul>{self._main('li', 1, 15)}{self._main('li', 1, 15)}</ul>"
                )
            elif kind == "inset":
                parts.append(self._inset())
            else:
                parts.append(
                    self._main("p", *((12, 400) if kind == "long" else (1, 12)))
                )
        return "".join(parts)

    def _inset(self) -> str:
        """Generate boilerplate to embed in the article: a link list, advert or promo."""
        ads = [self._part("advert"), f'<p class="promo">{self._words(2, 80)}</p>']
        return self._chance.choice(
            [self._links(8), *(ads if self._style != "bare" else [])]
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate and record a main-text block, with up to 60% of its words inside a link."""
        words = self._words(min_words, max_words, "text").split()
        self._main_blocks.append(" ".join(words))
        n_link_words = int(
            len(words) * self._chance.choice([0, 0, 0.6]) * self._chance.random()
        )
        link_text = " ".join(words[:n_link_words])
        plain_text = " ".join(words[n_link_words:])
        return f'<{tag}><a href="/">{link_text}</a> {plain_text}</{tag}>'

    def _some(self, *kinds: str) -> str:
        return "".join(
            self._part(kind) for kind in kinds if self._chance.random() < 0.6
        )

    def _part(self, kind: str) -> str:
        if kind == "menu":
            inner_html = self._links(2)
        elif kind == "sidebar":
            inner_html = f"<h3>{self._words(1, 3)}</h3>{self._links(10)}<p>{self._words(3, 25)}</p>"
        elif kind == "comments":
            comments = range(self._chance.randint(1, 3))
            inner_html = "".join(
                f"<div><p>{self._words(2, 40)}</p></div>" for _ in comments
            )
        elif kind == "header":
            inner_html = f"<h1>{self._words(1, 3)}</h1><p>{self._words(2, 10)}</p>"
        else:
            inner_html = self._words(2, 35) + self._chance.choice(
                ["", ' <a href="/">more</a>']
            )
        return self._wrap(kind, inner_html)

    def _wrap(self, kind: str, inner_html: str) -> str:
        if self._style == "bare" or kind not in _MARKUP:
            return f"<div>{inner_html}</div>"
        tag, class_name = _MARKUP[kind]
        if tag and self._style == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _links(self, max_words: int) -> str:
        labels = [self._words(1, max_words) for _ in range(self._chance.randint(1, 5))]
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{label}</a></li>' for label in labels)
            + "</ul>"
        )

    def _words(self, min_words: int, max_words: int, word: str = "filler") -> str:
        """Generate filler text with a log-uniform word count, so short texts are more likely."""
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self._chance.random())
        )
