"""A starter model for crawls that have no labelled pages.

The model is trained on synthetic pages in common layouts: with semantic tags, with descriptive class names, and
with neither. Words are randomly generated to keep the model language-independent.
"""

import random
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.llm.html_extraction import TreeModel, train_tree_model
from rotorwatch.sources.tables import create_small_dataframe

SYNTHETIC_PAGE_COUNT = 400

# Maps each page section to its semantic tag and common class names.
PAGE_SECTIONS = {
    "advert": ("aside", ("ad", "advert", "sponsored", "promo-box")),
    "article": ("article", ("post", "entry-content", "story", "article-body")),
    "comments": ("section id=comments", ("comments", "comment-list", "discussion")),
    "footer": ("footer", ("footer", "site-footer", "legal")),
    "form": ("form", ("newsletter", "search", "login")),
    "header": ("header", ("header", "masthead", "topbar")),
    "main": ("main", ("main", "content", "page", "row")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs", "share", "related")),
    "notice": ("dialog", ("cookie-banner", "notice", "consent")),
    "sidebar": ("aside", ("sidebar", "widget", "side")),
}


class _PageWriter:
    """Generates one synthetic page and records its article's text blocks as ground truth."""

    def __init__(self, seed: int) -> None:
        self.random, self.blocks = random.Random(seed), []
        self.style = self.one_of(
            "tags", "tags", "classes", "classes", "mixed", "bare", "bare"
        )
        self.plain_tag = self.one_of("div", "td") if self.style == "bare" else "div"
        self.title_tag, self.paragraph_tag = self.one_of(
            *["h1"] * 6, "h2", "div"
        ), self.one_of(*["p"] * 5, "div")

    def one_of(self, *choices):
        return self.random.choice(choices)

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.random.choices(
            range(2, 9), k=self.random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.random.choices("aeioulnrstdm", k=length)) for length in lengths
        )

    def prose(self, max_sentences: int) -> str:
        return " ".join(
            f"{self.words(2, 18).capitalize()}."
            for _ in range(self.random.randint(1, max_sentences))
        )

    def some(self, generate: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def part(self, section: str, inner_html: str, always_named: bool = False) -> str:
        tag, classes = PAGE_SECTIONS[section]
        style = (
            self.one_of("tags", "classes", "bare")
            if self.style == "mixed"
            else self.style
        )
        if style == "tags":
            return f"<{tag}>{inner_html}</{tag.split()[0]}>"
        if style == "classes" or always_named:
            tag = "div" if "<" in inner_html else self.one_of("div", "p", "span")
            return f'<{tag} class="{self.one_of(*classes)}">{inner_html}</{tag}>'
        return f"<{self.plain_tag}>{inner_html}</{self.plain_tag}>"

    def links(self) -> str:
        if self.random.random() < 0.3:
            return self.some(lambda: f'<a href="/">{self.words(1, 3)}</a> | ', 2, 7)
        return (
            "<ul>"
            + self.some(lambda: f'<li><a href="/">{self.words(1, 6)}</a></li>', 2, 7)
            + "</ul>"
        )

    def remark(self) -> str:
        return f"<p>{self.prose(5)}</p>"

    def furniture(self, section: str, always_named: bool = False) -> str:
        button = f"<button>{self.words(1, 2)}</button>"
        inner_html = {
            "advert": lambda: self.one_of(
                "{}", "{}", "<p>{}</p>", '<a href="/">{}</a>'
            ).format(self.prose(5)),
            "comments": lambda: self.some(
                lambda: f"<div><b>{self.words(1, 2)}</b>{self.remark()}</div>", 1, 9
            ),
            "footer": lambda: self.some(self.links, 0, 1)
            + self.one_of("&copy; ", "")
            + self.prose(2),
            "form": lambda: f"<p>{self.prose(2)}</p><label>{self.words(1, 2)}</label>{button}",
            "header": lambda: self.one_of("<h1>{}</h1>", "<p>{}</p>").format(
                self.words(1, 4)
            )
            + self.links(),
            "menu": self.links,
            "notice": lambda: f"{self.words(2, 8)} cookies {self.prose(2)}{self.one_of('', button)}",
            "sidebar": lambda: f"<h3>{self.words(1, 3)}</h3>{self.some(self.remark, 0, 2)}{self.links()}",
        }[section]()
        return self.part(section, inner_html, always_named)

    def maybe(
        self, probability: float, *sections: str, always_named: bool = False
    ) -> str:
        return "".join(
            self.furniture(name, always_named)
            for name in sections
            if self.random.random() < probability
        )

    def block(self, tag: str, text: str) -> str:
        link_text = (
            self.words(1, 4) if tag == "p" and self.random.random() < 0.2 else ""
        )
        self.blocks.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def passage(self) -> str:
        generators = [
            lambda: self.block(self.paragraph_tag, self.prose(7)),
            lambda: self.block(
                self.paragraph_tag,
                self.words(1, self.one_of(2, 60)) + self.one_of("", "."),
            ),
            lambda: self.block(self.one_of("div", "blockquote", "pre"), self.prose(4)),
            lambda: self.block("h2", self.words(1, 7)),
            lambda: f"<ul>{self.some(lambda: self.block('li', self.words(1, 12)), 2, 4)}</ul>",
            lambda: f"<table><tr>{self.some(lambda: self.block('td', self.words(1, 4)), 2, 4)}</tr></table>",
            lambda: f"<section>{self.some(lambda: self.block('p', self.prose(5)), 1, 3)}</section>",
        ]
        passage_html = self.random.choices(generators, [12, 3, 2, 2, 1, 1, 1])[0]()
        return passage_html + self.maybe(
            0.04, "advert", "advert", "menu", "form", "sidebar", always_named=True
        )

    def page(self) -> tuple[str, str]:
        title = self.block(self.title_tag, self.words(1, 10))
        body = self.some(self.passage, 1, self.one_of(2, 12))
        body += self.maybe(0.15, "footer", "comments", always_named=True)
        title_outside_article = self.title_tag == "h1" and self.random.random() < 0.2
        outer_title, article_html = (
            (title, body) if title_outside_article else ("", title + body)
        )
        content = (
            outer_title
            + self.part("article", article_html)
            + self.maybe(0.4, "comments", "sidebar")
        )
        if self.style != "bare" and self.title_tag == "h1" and not outer_title:
            content += self.some(
                lambda: f"<div><h3>{self.words(1, 3)}</h3>{self.some(self.remark, 1, 2)}</div>",
                0,
                1,
            )
        content = self.part("main", content) if self.random.random() < 0.4 else content
        page_html = self.maybe(0.6, "notice", "header", "menu", "advert") + content
        page_html += self.maybe(0.5, "sidebar", "form", "footer")
        return (
            f"<table><tr>{page_html}</table>" if self.plain_tag == "td" else page_html
        ), " ".join(self.blocks)


def generate_synthetic_pages(
    spark: SparkSession, count: int = SYNTHETIC_PAGE_COUNT, first: int = 0
) -> DataFrame:
    """Generate ``html`` pages and their ``main_text`` labels, using consecutive seeds starting at ``first``."""
    pages = [_PageWriter(seed).page() for seed in range(first, first + count)]
    return create_small_dataframe(spark, pages, "html STRING, main_text STRING")


@cache
def starter_tree_model(spark: SparkSession) -> TreeModel:
    """Train the starter model on synthetic pages, caching the result per Spark session."""
    return train_tree_model(generate_synthetic_pages(spark))
