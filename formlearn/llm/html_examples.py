"""Synthetic labelled pages for training the extractor when no other training data is available.

Pages are generated from filler words and have the typical sections of a news or blog page. There
are five markup styles: semantic tags, descriptive class names, plain divs, table cells, and flat
markup without containers. The flat style simulates hand-written pages, which have no comment
section. Some pages use semantic markup only for the article, and some have little boilerplate.
"""

import random
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession

from formlearn.sources.storage import create_small_table

_STYLES = (
    "tags",
    "names",
    "tags",
    "boxes",
    "names",
    "cells",
    "tags",
    "boxes",
    "cells",
    "flat",
)
# Maximum word counts, shared by paragraphs and comments so length alone cannot distinguish them.
_PROSE_LENGTHS = (12, 30, 30, 80, 80, 80, 300)
# Maps each page section to its semantic tag and commonly used class names.
_PARTS = {
    "article": (
        "article",
        "post entry-content story article-body content beitrag texte",
    ),
    "advert": (
        "div",
        "ad ads ad-slot advert advertisement banner promo sponsored werbung",
    ),
    "comments": (
        "section",
        "comments commentlist comments-area disqus_thread replies responses kommentare "
        "leserkommentare comentarios reacties",
    ),
    "footer": ("footer", "footer site-footer foot contentinfo copyright legal"),
    "form": ("form", "newsletter subscribe signup login search form"),
    "header": ("header", "header site-header masthead topbar"),
    "links": (
        "div",
        "related related-posts recommended share social sharing tags pagination",
    ),
    "menu": ("nav", "menu nav navbar navigation main-menu breadcrumbs"),
    "notice": ("dialog", "cookie-notice cookies consent gdpr alert modal popup notice"),
    "sidebar": ("aside", "sidebar side aside widget complementary"),
}
# Words from those class names that also appear in article and section topics.
_TOPICS = tuple(
    "side social legal related search share cookie menu form foot alert consent notice".split()
)
_WRAPPERS = "page container wrapper has-sidebar layout-with-menu comments-open".split()


def labelled_pages(
    spark: SparkSession, n_pages: int = 1800, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages as `html`, each labelled with its expected `main_text`."""
    rng = random.Random(seed)
    pages = [
        _PageGenerator(rng, _STYLES[i % len(_STYLES)]).page() for i in range(n_pages)
    ]
    return create_small_table(spark, pages, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str):
        self._draws = rng
        self._style = style
        self._main = []
        self._fullness = rng.choice([1, 1, 1, 0.3])
        self._paragraph_tag = "div" if rng.random() < 0.15 else "p"
        self._filler = map("w{}".format, count())

    @property
    def _is_marked(self) -> bool:
        return self._style in ("tags", "names")

    def page(self) -> dict[str, str]:
        comments = self._maybe(
            0 if self._style == "flat" else 0.6, "comments", self._comments()
        )
        inner_comments, outer_comments = (
            (comments, "") if self._is_marked and self._chance(0.5) else ("", comments)
        )
        main_html = (
            self._article(inner_comments)
            + self._maybe(0.3, "advert", self._aside(8, 40))
            + outer_comments
        )
        if self._style == "tags" and self._chance(0.4):
            main_html = f"<main>{main_html}</main>"
        if self._is_marked and self._chance(0.25):
            self._style = "boxes"
        left_sidebar, right_sidebar = self._draws.sample(
            [self._maybe(0.7, "sidebar", self._teasers()), ""], 2
        )
        footer = self._links(self._draws.choice([0, 0, 2, 4]), 2) + self._aside(4, 22)
        parts = [
            self._maybe(0.4, "notice", self._aside(10, 30, link_words=2)),
            self._maybe(0.8, "header", self._site_name() + self._aside(2, 12)),
            self._maybe(
                0.9 / self._fullness, "menu", self._links(self._draws.randint(3, 9), 2)
            ),
            self._maybe(0.5, "advert", self._aside(3, 16)),
            left_sidebar + main_html + right_sidebar,
            self._maybe(0.3, "form", self._aside(2, 12)),
            self._maybe(0.7, "footer", footer),
        ]
        body = "".join(parts)
        if self._is_marked and "<h1" in main_html and self._chance(0.4):
            tag = self._draws.choice(["div", "div", "form"])
            body = f"<{tag} class={self._draws.choice(_WRAPPERS)}>{body}</{tag}>"
        return {
            "html": f"<html><body>{body}</body></html>",
            "main_text": "\n".join(self._main),
        }

    def _article(self, comments: str) -> str:
        if self._chance(0.07):
            return self._part("article", self._content("p", 50, 500) + comments)
        headline = self._content("h1", 1, 25) if self._chance(0.65) else ""
        if headline and self._style == "tags" and self._chance(0.25):
            headline = f"<header>{headline}{self._content('p', 5, 40)}</header>"
        elif self._chance(0.3):
            return headline + self._part("article", self._sections() + comments)
        return self._part("article", headline + self._sections() + comments)

    def _sections(self) -> str:
        if self._style == "flat" or self._chance(0.55):
            body = self._prose(self._draws.choice([1, 1, 2, 3, 5, 8, 12]))
        else:
            has_headings = self._chance(0.5)
            body = "".join(
                self._section(has_headings) for _ in range(self._draws.randint(2, 4))
            )
        label = self._line(1, 3) if self._chance(0.5) else ""
        links = self._links(self._draws.randint(2, 5), 8)
        return body + self._maybe(0.4, "links", label + links)

    def _section(self, has_heading: bool) -> str:
        heading = self._content("h2", 1, 8) if has_heading else ""
        inner_html = (
            heading + self._paragraph(20) + self._prose(self._draws.randint(0, 2))
        )
        tag = self._draws.choice(["section", "div"]) if self._style == "tags" else "div"
        section_id = (
            self._draws.choice(["text", self._topic(), self._topic()])
            if self._is_marked
            else ""
        )
        caption = self._content("figcaption", 1, 15) if self._chance(0.3) else ""
        return (
            f'<{tag} id="{section_id}">{inner_html}</{tag}><figure>{caption}</figure>'
        )

    def _prose(self, n_paragraphs: int) -> str:
        parts = []
        for _ in range(n_paragraphs):
            random_value = self._draws.random() if parts else 1
            if random_value < 0.15:
                parts.append(self._content("h2", 1, 8))
            elif random_value < 0.23:
                parts.append(
                    f"<ul>{''.join(self._content('li', 1, 14) for _ in range(3))}</ul>"
                )
            elif random_value < 0.27:
                cells = "".join(self._content("td", 1, 4) for _ in range(4))
                parts.append(f"<table><tr>{cells}</table>")
            elif random_value < 0.4:
                boilerplate = (
                    self._aside(3, 40) if self._is_marked else self._links(1, 9)
                )
                role = self._draws.choice(
                    ["advert", "advert", "form", "sidebar", "footer"]
                )
                parts.append(self._part(role, boilerplate))
            parts.append(
                self._content("p", 1, 8) if self._chance(0.2) else self._paragraph()
            )
        return "".join(parts)

    def _paragraph(self, min_words: int = 8) -> str:
        half_bounds = (
            min_words // 2,
            max(min_words, self._draws.choice(_PROSE_LENGTHS)) // 2,
        )
        prefix = self._words(*half_bounds)
        link = self._words(1, 8)
        suffix = self._words(*half_bounds)
        self._main.append(f"{prefix} {link} {suffix}")
        link = f"<a href=/>{link}</a>" if self._chance(0.4) else link
        return (
            f"<{self._paragraph_tag}>{prefix} {link} {suffix}</{self._paragraph_tag}>"
        )

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        return f"<{tag}>{self._main[-1]}</{tag}>"

    def _site_name(self) -> str:
        name = self._words(1, 3)
        return self._draws.choice(
            [f"<h1>{name}</h1>", f"<h1><a href=/>{name}</a></h1>", ""]
        )

    def _comments(self) -> str:
        has_byline = not self._is_marked or self._chance(0.6)
        tag = self._draws.choice(["div", "li", "article"]) if self._is_marked else "div"
        comments = (
            self._line(1, 4, link_words=self._draws.randint(0, 1)) * has_byline
            + self._line(4, self._draws.choice(_PROSE_LENGTHS))
            + self._links(self._draws.randint(0, 1), 1)
            for _ in range(self._draws.randint(1, 3))
        )
        heading = self._draws.choice(
            [f"<h3>{self._words(1, 3)}</h3>", self._line(1, 2), ""]
        )
        return heading + "".join(f"<{tag}>{comment}</{tag}>" for comment in comments)

    def _teasers(self) -> str:
        if self._chance(0.3):
            return self._aside(8, 35)
        description = self._aside(8, 35) if self._chance(0.4) else ""
        heading = self._draws.choice(
            [self._line(1, 3), f"<h3>{self._words(1, 3)}</h3>", ""]
        )
        return heading + description + self._links(self._draws.randint(2, 6), 9)

    def _maybe(self, probability: float, role: str, inner_html: str) -> str:
        return (
            self._part(role, inner_html)
            if self._chance(probability * self._fullness)
            else ""
        )

    def _part(self, role: str, inner_html: str) -> str:
        if self._style == "flat":
            return inner_html
        if self._style == "cells":
            return f"<table><tr><td>{inner_html}</table>"
        tag, class_names = _PARTS[role]
        tag = tag if self._style == "tags" else "div"
        class_name = self._draws.choice(class_names.split())
        is_class_optional = tag not in ("div", "section") or role == "links"
        if self._style == "boxes" or is_class_optional and self._chance(0.5):
            class_name = ""
        elif role == "article" and self._chance(0.5):
            class_name += f" {self._topic()}"
        tag = "main" if tag == "article" and self._chance(0.3) else tag
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _topic(self) -> str:
        suffix = "".join(self._draws.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        return f"{self._draws.choice(_TOPICS)}-{suffix}"

    def _aside(self, min_words: int, max_words: int, link_words: int = 0) -> str:
        """Generate boilerplate text, which may be paragraph-length if the markup identifies it."""
        if self._is_marked and self._chance(0.4):
            return self._line(min_words, 120)
        if self._style == "cells":
            return self._words(min_words, max_words)
        return self._line(min_words, max_words, link_words)

    def _links(self, n_links: int, max_words: int) -> str:
        items = (
            f"<li><a href=/>{self._words(1, max_words)}</a></li>"
            for _ in range(n_links)
        )
        return f"<ul>{''.join(items)}</ul>"

    def _line(self, min_words: int, max_words: int, link_words: int = 0) -> str:
        link = (
            f" <a href=/>{self._words(link_words, link_words)}</a>"
            if link_words
            else ""
        )
        tag = self._draws.choice(["p", "p", "div", "div", "dd"])
        return f"<{tag}>{self._words(min_words, max_words)}{link}</{tag}>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(islice(self._filler, self._draws.randint(min_words, max_words)))

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability
