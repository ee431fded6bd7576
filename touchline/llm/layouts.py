"""Generate labelled pages for an unlabelled corpus by rendering known text in random layouts.

Content and boilerplate share the same sentences, and their class names share tokens. This forces
a model to learn the features that actually distinguish them: an element's position, link density
and class name structure.
"""

import html
import random
from collections.abc import Callable, Sequence

# Realistic class names and ids for article content and boilerplate.
NEUTRAL_CLASSES = [
    "",
    "",
    "wrap",
    "container",
    "row",
    "col-md-8",
    "inner",
    "x7",
    "page has-sidebar",
]
CONTENT_CLASSES = [
    "",
    "post",
    "entry-content",
    "story",
    "text",
    "post tag-share",
    "entry category-cookies",
]
TOPICS = [
    "history",
    "methods",
    "side dishes",
    "related species",
    "social life",
    "market share",
]
TOPICS += ["advertising history", "cookie dough", "foot care", "results and discussion"]
PARAGRAPH_CLASSES = [
    "block-text",
    "builder-widget",
    "widget-text",
    "two-side-layout",
    "para",
]
INSERT_CLASSES = [
    "ad",
    "ads-box",
    "advert-inline",
    "sponsored",
    "promo",
    "newsletter-box",
    "cookie-bar",
]
PAGE_CHROME_CLASSES = [
    "share",
    "social-share",
    "related",
    "notice",
    "alert",
    "sidebar",
    "widget",
    "footer",
]
LINK_LIST_CLASSES = [
    "",
    "related-posts",
    "share-buttons",
    "side-links",
    "more",
    "tag-list",
    "main-menu",
]
COMMENT_CLASSES = ["comments", "comment-list", "replies", "disqus-thread"]


class PageGenerator:
    """Generates pages from a pool of ``sentences``. The layout depends only on the seed."""

    def __init__(self, sentences: Sequence[str], seed: int):
        self._sentences = sentences
        self._draw = random.Random(seed)
        self._wording = random.Random(seed)
        self._blocks: list[str] = []
        self._count = 0

    def page(self) -> tuple[str, list[str]]:
        """Generate a page and return its HTML and main text blocks."""
        self._blocks = []
        if self._chance(0.05):
            return self._draw.choice([self._line, self._note])(), self._blocks
        article = self._note() if self._chance(0.15) else self._article()
        main = article + self._some(0.3, self._thread, self._teasers, self._link_box)
        main = self._wrap(self._draw.choice(["main", "div"]), NEUTRAL_CLASSES, main)
        before = self._some(0.5, self._masthead, self._link_box, self._insert)
        after = self._some(0.5, self._side, self._furniture, self._imprint)
        return self._wrap("body", NEUTRAL_CLASSES, before + main + after), self._blocks

    def _note(self) -> str:
        headline = self._kept("h1", 4) if self._chance(0.7) else ""
        return f"<article>{headline}{self._kept('p', self._draw.choice([1, 5, 9]))}</article>"

    def _article(self) -> str:
        tag = self._draw.choice(["article", "article", "div"])
        parts = [self._kept("h1", 6)] if self._chance(0.8) else []
        wrapper_classes = (
            [self._draw.choice(PARAGRAPH_CLASSES)] if self._chance(0.25) else None
        )
        parts += [self._kept("p", 60), self._kept("p", 40)]
        for _ in range(self._draw.randint(1, 4)):
            part = self._draw.choice([self._paragraph, self._section, self._list])()
            parts.append(
                self._wrap("div", wrapper_classes, part) if wrapper_classes else part
            )
            parts.append(
                self._some(
                    0.2, self._line, self._insert, self._furniture, self._link_box
                )
            )
        if tag == "article":
            parts.append(self._some(0.3, self._thread))
        return self._wrap(tag, CONTENT_CLASSES, "".join(parts))

    def _line(self) -> str:
        return self._kept("p", self._draw.randint(1, 5))

    def _paragraph(self) -> str:
        return self._kept("p", self._draw.choice([15, 25, 40, 70]))

    def _section(self) -> str:
        topic = self._draw.choice(TOPICS)
        has_heading = self._chance(0.7) or topic.startswith(("advert", "cookie"))
        self._blocks += [topic.title()] * has_heading
        text = "".join(self._paragraph() for _ in range(self._draw.randint(1, 3)))
        heading = f"<h2>{topic.title()}</h2>" * has_heading
        return self._wrap("section", [topic.replace(" ", "-")], heading + text)

    def _list(self) -> str:
        items = "".join(self._kept("li", self._draw.randint(1, 9)) for _ in range(5))
        return f"<ul>{items}</ul>"

    def _insert(self) -> str:
        tag, classes = ("form", [""]) if self._chance(0.2) else ("div", INSERT_CLASSES)
        return self._wrap(
            tag, classes, self._clutter("p", self._draw.choice([5, 20, 60]))
        )

    def _furniture(self) -> str:
        if self._chance(0.5):
            return self._wrap(
                "div",
                PAGE_CHROME_CLASSES,
                self._clutter("p", self._draw.choice([3, 25])),
            )
        return self._wrap(
            "div",
            [f"{name}-bar" for name in PAGE_CHROME_CLASSES],
            self._clutter("p", 3),
        )

    def _link_box(self) -> str:
        links = (
            f"<li>{self._clutter('a', 3)}</li>" for _ in range(self._draw.randint(3, 6))
        )
        heading = self._clutter("h3", 1) * self._chance(0.5)
        return self._wrap(
            "div", LINK_LIST_CLASSES, f"{heading}<ul>{''.join(links)}</ul>"
        )

    def _thread(self) -> str:
        """Generate comments, identifiable by their section's class or their ``article`` tags."""
        has_class = self._chance(0.5)
        tag = self._draw.choice(["div", "article"]) if has_class else "article"
        lengths = self._draw.choices([8, 30, 120], k=self._draw.choice([1, 3, 8]))
        comments = "".join(
            f"<{tag}>{self._clutter('p', num_words)}</{tag}>" for num_words in lengths
        )
        if not has_class and self._chance(0.3):
            return comments
        return self._wrap(
            "section",
            COMMENT_CLASSES if has_class else [""],
            self._clutter("h2", 1) + comments,
        )

    def _teasers(self) -> str:
        teasers = (self._clutter("a", 4) + self._clutter("p", 15) for _ in range(2))
        return "".join(f"<article>{teaser}</article>" for teaser in teasers)

    def _masthead(self) -> str:
        return f"<header>{self._clutter('h1', 2)}</header><nav>{self._link_box()}</nav>"

    def _side(self) -> str:
        return f"<aside>{self._clutter('p', 40)}</aside>"

    def _imprint(self) -> str:
        return self._clutter(
            self._draw.choice(["footer", "div", "p"]), self._draw.choice([3, 12])
        )

    def _text(self, num_words: int) -> str:
        """Sample ``num_words`` words and append a counter to keep blocks unique within a page."""
        words: list[str] = []
        while len(words) < num_words:
            words += self._wording.choice(self._sentences).split(maxsplit=num_words)[
                :num_words
            ]
        self._count += 1
        return " ".join([*words[:num_words], str(self._count)])

    def _kept(self, tag: str, num_words: int) -> str:
        self._blocks.append(self._text(num_words))
        return f"<{tag}>{html.escape(self._blocks[-1])}</{tag}>"

    def _clutter(self, tag: str, num_words: int) -> str:
        return f"<{tag}>{html.escape(self._text(num_words))}</{tag}>"

    def _wrap(self, tag: str, classes: Sequence[str], inner_html: str) -> str:
        return f'<{tag} class="{self._draw.choice(classes)}">{inner_html}</{tag}>'

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
