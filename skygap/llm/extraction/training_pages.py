"""Annotated training pages for the extractor, for use when no labelled data is available.

Crawled pages with simple semantic markup are labelled automatically. They do not cover harder layouts, so synthetic
pages are also generated from common page components, with descriptive, misleading or neutral class names.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_count,
    replace,
    xxhash64,
)

from skygap.llm.extraction.dom import LABEL_ATTRIBUTE
from skygap.llm.extraction.markup import ATTRIBUTE_KEYWORDS
from skygap.llm.support.frames import with_kernel_columns

_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_OTHER = f' {LABEL_ATTRIBUTE}="0"'
# An article that opens with the headline and has only paragraphs, headings and emphasis, all without attributes.
_PLAIN_ARTICLE_PATTERN = (
    r"<article>\s*<h1>(?:[^<]++|</?(?:p|h[1-6]|br|b|i|em|strong)>)*+</article>"
)
_SEMANTIC_TAGS = {
    "menu": "nav",
    "top": "header",
    "bottom": "footer",
    "side": "aside",
    "signup": "form",
}
_BRAND_TEMPLATES = (
    "<h1><a href=/>{}</a></h1>",
    "<a href=/>{}</a>",
    "<div>{}</div>",
    "<h1>{}</h1>",
)
_NEUTRAL_NAMES = (
    "",
    "",
    "box",
    "col",
    "container",
    "inner",
    "row",
    "wrapper",
    "x1",
    "css-1k9",
)
_MISLEADING_NAMES = (
    "has-sidebar",
    "content-sidebar-wrap",
    "nav-open",
    "with-ads",
    "fixed-header",
    "comments-open",
)


def self_annotated_pages(
    pages: DataFrame, count: int = 200, max_bytes: int = 100_000
) -> DataFrame:
    """Sample ``count`` pages of up to ``max_bytes`` by hash; label and return those with one plain ``<article>``."""
    is_plain = col("html").rlike(_PLAIN_ARTICLE_PATTERN) & (
        regexp_count("html", lit("<article")) == 1
    )
    sample = (
        pages.select("html")
        .filter(octet_length("html") <= max_bytes)
        .orderBy(xxhash64("html"))
        .limit(count)
    )
    annotated = replace("html", lit("<article>"), lit(f"<article{_MAIN}>"))
    return sample.filter(is_plain).select(annotated.alias("html"))


def composed_pages(
    spark: SparkSession, count: int = 2500, first_seed: int = 0
) -> DataFrame:
    """Generate the ``html`` of ``count`` synthetic pages with filler text and random layouts."""

    def generate(seeds: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [TrainingPageGenerator(int(seed)).page() for seed in seeds.to_pylist()],
                pa.string(),
            )
        ]

    seeds = spark.range(first_seed, first_seed + count)
    return with_kernel_columns(
        seeds, col("id").cast("string"), "html string", lambda: generate
    ).select("html")


class TrainingPageGenerator:
    """Generates one annotated page. The seed sets how often it uses semantic tags and descriptive class names."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._semantic = self._random.choice((0.0, 0.0, 0.5, 1.0))
        self._named = self._random.choice((0.0, 0.5, 0.9, 1.0))
        self._has_story = self._maybe(0.96)
        self._stop_chance = self._random.choice((0.0, 0.05, 0.1, 0.15, 0.2, 0.3))

    def page(self) -> str:
        """Generate a full page, or occasionally a text-only fragment."""
        if self._maybe(0.03):
            template = self._random.choice(("<p{}>{}</p>", "<div{}>{}</div>"))
            return "".join(
                template.format(_MAIN, self._prose(60))
                for _ in range(self._random.randint(1, 3))
            )
        column = (
            self._some(0.25, "menu", "advert", "notice")
            + self._story() * self._has_story
        )
        column += self._some(0.3, "social", "side", "advert")
        column += self._some(0.45, "comments") + self._some(0.2, "signup")
        if self._maybe(0.6):
            column = (
                self._element("content", column, "main")
                if self._maybe(0.6)
                else self._wrapped(column)
            )
        columns = [self._some(0.2, "side"), column, self._some(0.5, "side")]
        if self._maybe(0.12):
            layout = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns)
                + "</tr></table>"
            )
        elif self._maybe(0.08):
            layout = f'<div class="{self._random.choice(_MISLEADING_NAMES)}">{"".join(columns)}</div>'
        else:
            layout = (
                self._element("content", "".join(columns))
                if self._maybe(0.2)
                else self._wrapped("".join(columns))
            )
        header = (
            self._some(0.3, "notice")
            + self._some(0.7, "top", "menu")
            + self._some(0.3, "advert")
        )
        body = self._wrapped(
            header + layout + self._some(0.85, "bottom") + self._some(0.2, "notice")
        )
        return f"<html><body>{f'<form>{body}</form>' if self._maybe(0.04) else body}</body></html>"

    def _story(self) -> str:
        """Generate the article: a headline, an optional byline and text blocks, possibly mixed with boilerplate."""
        rng = self._random
        heading_tag = rng.choice(("h1", "h1", "h1", "h1", "h2"))
        header = (
            f"<{heading_tag}{_MAIN}>{self._words(1, 14)}</{heading_tag}>"
            if self._maybe(0.9)
            else ""
        )
        header += self._some(0.25, "meta", inside=True)
        if self._maybe(0.2):
            header = self._element("top", header)

        template = rng.choice(
            ("<p>{}</p>",) * 6 + ("<p>{}", "<div>{}</div>", "{}<br><br>")
        )
        max_words = rng.choice((8, 40, 120, 300))
        blocks = [template.format(self._prose(max_words))]
        for _ in range(rng.choice((0, 1, 2, 4, 6, 10, 16, 40))):
            blocks.append(
                template.format(self._prose(max_words))
                if self._maybe(0.8)
                else self._feature()
            )
            if self._maybe(0.06):
                blocks.append(
                    self._part(
                        rng.choice(("advert", "advert", "side", "signup", "notice")),
                        inside=True,
                    )
                )
        if self._maybe(0.2):
            step = rng.randint(1, 4)
            tag = rng.choice(("div", "section"))
            blocks = [
                f"<{tag}>{''.join(blocks[i : i + step])}</{tag}>"
                for i in range(0, len(blocks), step)
            ]

        body = "".join(blocks)
        footer = self._some(
            0.12, "social", "meta", "side", "comments", "bottom", inside=True
        )
        if len(blocks) > 3 and self._named and self._maybe(0.12):
            halves = header + "".join(blocks[: len(blocks) // 2]), "".join(
                blocks[len(blocks) // 2 :]
            )
            name = rng.choice(ATTRIBUTE_KEYWORDS["content"].split())
            return self._part("advert", inside=True).join(
                f'<div class="{name}"{_MAIN}>{half}</div>' for half in halves
            )
        if "<h1" in header and self._maybe(0.06):
            return f'<article class="post {rng.choice(_MISLEADING_NAMES)}"{_MAIN}>{header}{body}{footer}</article>'
        if self._maybe(0.15):
            return header + self._element("content", body + footer, "article", _MAIN)
        if self._maybe(0.35):
            body = self._element("content", body)
        return self._element(
            "content",
            header + body + footer,
            rng.choice(("article", "article", "main")),
            _MAIN,
        )

    def _feature(self) -> str:
        """Generate an article block other than a plain paragraph, such as a list, table or quote."""
        indices = range(self._random.randint(2, 5))
        match self._random.randrange(10):
            case 0:
                return (
                    "<ul>"
                    + "".join(f"<li>{self._prose(25)}</li>" for _ in indices)
                    + "</ul>"
                )
            case 1:
                rows = (
                    "".join(f"<td>{self._words(1, 5)}</td>" for _ in indices)
                    for _ in indices
                )
                return (
                    "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
                )
            case 2:
                return f"<blockquote><p>{self._prose(60)}</p></blockquote>"
            case 3:
                return f"<figure><img src=a.png><figcaption>{self._words(2, 20)}</figcaption></figure>"
            case 4:
                return f"<pre>{self._words(3, 60)}</pre>"
            case 5:
                return f"<p>{self._words(1, 3) * self._maybe(0.6)} <a href=/x>{self._words(2, 12)}</a></p>"
            case 6:
                items = (
                    f"<li><a href=/x>{self._words(1, 6)}</a> {self._words(1, 12)}"
                    for _ in indices
                )
                return f"<ol>{''.join(items)}</ol>"
            case 7:
                return (
                    "<dl>"
                    + "".join(
                        f"<dt>{self._words(1, 3)}<dd>{self._prose(25)}" for _ in indices
                    )
                    + "</dl>"
                )
        return f"<h2>{self._words(1, 9)}</h2>"

    def _some(self, probability: float, *roles: str, inside: bool = False) -> str:
        return "".join(
            self._part(role, inside) for role in roles if self._maybe(probability)
        )

    def _part(self, role: str, inside: bool = False) -> str:
        """Generate a boilerplate element.

        Inside the article it gets a descriptive tag or class unless it is mostly links, since nothing else would
        distinguish it from the main content.
        """
        if self._maybe(0.15 * self._named):
            attrs = f' class="{self._random.choice(ATTRIBUTE_KEYWORDS[role].split())}"{_OTHER}'
            items = "".join(f"<li>{self._prose(40)}</li>" for _ in range(3))
            return (
                f"<p{attrs}>{self._prose(60)}</p>"
                if self._maybe(0.7)
                else f"<ul{attrs}>{items}</ul>"
            )
        heading = f"<h3>{self._words(1, 4)}</h3>" if self._maybe(0.5) else ""
        text = self._random.choice(("{}", "<p>{}</p>")).format(
            self._prose(self._random.choice((15, 40, 80)))
        )
        links_only = role in ("menu", "social") or role == "side" and self._maybe(0.5)
        if links_only:
            content = heading * (role != "menu") + self._links(
                10 if role == "side" else 2
            )
        elif role == "top":
            brand_template = self._random.choice(_BRAND_TEMPLATES)
            content = (
                brand_template.format(self._words(1, 3))
                + text * self._maybe(0.3)
                + self._some(0.5, "menu")
            )
        elif role == "comments":
            content = heading + self._comments() + self._some(0.3, "signup")
        elif role == "signup":
            content = (
                heading
                + text * self._maybe(0.6)
                + f"<label>{self._words(1, 3)}</label><input name=q>"
            )
        elif role == "meta":
            content = self._prose(8)
        elif role == "side":
            content = heading + "".join(
                f"<p>{self._prose(70)}</p>" for _ in range(self._random.randint(1, 3))
            )
            content += self._some(0.3, "advert", "menu")
        else:
            content = text + self._links(3) * self._maybe(
                0.5 if role == "bottom" else 0.15
            )
        needs_role_hint = (inside or not self._has_story) and not links_only
        return self._element(
            role, self._wrapped(content), label=_OTHER, telling=needs_role_hint
        )

    def _comments(self) -> str:
        rng = self._random
        tag = rng.choice(("div", "div", "li", "article" if self._semantic else "div"))
        item_class, body_class = (
            rng.choice(("comment", "")),
            rng.choice(("comment-body", "text", "content", "")),
        )
        item_class, body_class = (
            (item_class, body_class) if self._maybe(self._named) else ("", "")
        )
        author = rng.choice(
            ("<b>{}</b>", "<div><a href=/u>{}</a></div>", "<h4>{}</h4>", "")
        )
        wrapper = f'<div class="{body_class}">%s</div>'
        body = rng.choice(("<p>{}</p>", wrapper % "<p>{}</p>", wrapper % "{}"))
        reply = "<a href=#r>reply</a>" * self._maybe(0.4)
        return "".join(
            f'<{tag} class="{item_class}">{author.format(self._words(1, 3))}{body.format(self._prose(120))}{reply}</{tag}>'
            for _ in range(rng.choice((1, 2, 3, 5, 10)))
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/x>{self._words(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 8))
        ]
        if self._maybe(0.6):
            return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._random.choice((" ", " | ", "<br>")).join(links)

    def _element(
        self,
        role: str,
        content: str,
        tag: str | None = None,
        label: str = "",
        telling: bool = False,
    ) -> str:
        tag = (
            (tag or _SEMANTIC_TAGS.get(role, "div"))
            if self._maybe(self._semantic)
            else "div"
        )
        use_role_class = (
            self._maybe(self._named if tag == "div" else self._named / 2)
            or telling
            and tag == "div"
        )
        name = self._random.choice(
            ATTRIBUTE_KEYWORDS[role].split() if use_role_class else _NEUTRAL_NAMES
        )
        if use_role_class and self._maybe(0.15):
            name += " " + self._random.choice(ATTRIBUTE_KEYWORDS["content"].split())
        return f'<{tag} class="{name}"{label}>{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        while self._maybe(0.3):
            content = f"<div>{content}</div>"
        return content

    def _prose(self, max_words: int) -> str:
        text = self._words(1, max_words)
        return (
            f"{text} <a href=/x>{self._words(1, 4)}</a> {self._words(2, 12)}"
            if self._maybe(0.2)
            else text
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(
            min_words * (max_words / min_words) ** self._random.random() ** 0.7
        )
        return " ".join(
            "w" * self._random.randint(1, 10) + "." * self._maybe(self._stop_chance)
            for _ in range(count)
        )

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability
