"""Train the main-text model without hand-labelled pages.

Words from a bounded sample of pages fill synthetic layouts whose main text is known. The layouts use semantic tags,
descriptive class names, misleading class names, or no markup cues. They can be combined with real labelled pages.
"""

import random
import re
from collections.abc import Iterator
from html import escape, unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.llm.extraction import extract_main_text, fit_block_model

LABELLED_PAGES = 1000

# Maps each page section to its semantic tag and common class names.
PAGE_SECTIONS = {
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs", "pagination"]),
    "header": ("header", ["header", "masthead", "site-header"]),
    "footer": ("footer", ["footer", "site-footer", "legal"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget", "share"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "modal"]),
    "advert": ("div", ["ad", "ad-slot", "sponsored", "promo", "banner"]),
    "form": ("form", ["newsletter", "search", "login"]),
    "comments": ("section", ["comments", "comment-list", "discussion"]),
    "content": ("article", ["content", "post", "entry-content", "story", "main"]),
}


class SyntheticPage:
    """Generates one synthetic page, collecting its article blocks in ``main_text`` as ground truth."""

    def __init__(self, words: list[str], seed: int) -> None:
        self.words = words
        self.random = random.Random(seed)
        self.main_text = []
        self.in_article = True
        self.style = self.random.choice(
            ["semantic", "semantic", "named", "named", "plain", "plain"]
        )
        self.clutter = self.random.choice([0, 0.5, 1, 1, 1, 1.3])

    def phrase(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self.random.choices(
                    self.words, k=self.random.randint(min_words, max_words)
                )
            )
        )

    def prose(self) -> str:
        min_words, max_words = self.random.choice(
            [(1, 3), (3, 12), (10, 40), (10, 40), (30, 140)]
        )
        return self.phrase(min_words, max_words) + self.random.choice(
            [".", ".", ".", "?", "#"]
        )

    def links(self) -> str:
        links = [
            f'<a href="/x">{self.phrase(1, 4)} »</a>'
            for _ in range(self.random.randint(1, 5))
        ]
        return self.random.choice(
            [" | ".join(links), "<ul><li>" + "</li><li>".join(links) + "</li></ul>"]
        )

    def topic(self) -> str:
        """Generate a slug that contains a misleading page section keyword."""
        keyword = self.random.choice(
            self.random.choice(list(PAGE_SECTIONS.values()))[1]
        )
        return "-".join(
            self.random.sample(
                [keyword, self.random.choice(["acme", "binary", "work"])], 2
            )
        )

    def wrap(self, section: str, inner_html: str) -> str:
        (tag, classes), choice = PAGE_SECTIONS[section], self.random.choice
        if self.style == "plain" and tag != "form":
            return f'<div class="c{self.random.randrange(99)}">{inner_html}</div>'
        modifier = (
            choice(["", "", f"{choice(['has', 'tag'])}-{self.topic()}"])
            if section == "content"
            else ""
        )
        if (
            self.style == "semantic"
            and tag not in ("div", "section")
            or tag == "form"
            and self.style == "plain"
        ):
            tag = (
                choice(["article", "article", "main"]) if section == "content" else tag
            )
            return f'<{tag} class="{modifier}">{inner_html}</{tag}>'
        tag = choice(["div", "div", "section", "p" if "<" not in inner_html else "div"])
        if (
            tag == "section"
            and section != "content"
            and not self.in_article
            and self.random.random() < 0.4
        ):
            return f'<section id="acme-{choice(classes)}">{inner_html}</section>'
        return f'<{tag} class="{choice(classes)} {modifier}">{inner_html}</{tag}>'

    def boilerplate(self, section: str) -> str:
        choice = self.random.choice
        text = self.phrase(3, 20) + "." if self.style == "plain" else self.prose()
        filler = choice([text, f"<p>{text}</p>"])
        if section == "comments":
            tag = choice(
                ["div", "li", "article" if self.style == "semantic" else "div"]
            )
            author = choice(["", f'<div><a href="/u">{self.phrase(1, 2)}:</a></div>'])
            comments = (
                f"<{tag}>{author}<p>{self.prose()}</p></{tag}>"
                for _ in range(self.random.randint(1, 4))
            )
            return self.wrap(
                section,
                choice(["", "<h3>Comments</h3>", "<h2>3 comments</h2>"])
                + "".join(comments),
            )
        heading = choice(["h2", "h3", "h4"])
        variants = {
            "menu": [self.links(), self.links(), self.links() + filler],
            "header": [
                f"<h1>{self.phrase(1, 3)}™</h1>{filler}",
                filler + self.links(),
                filler,
            ],
            "footer": [f"© {text}", filler, f"<p>Copyright {text}</p>{self.links()}"],
            "sidebar": [
                f"<{heading}>{self.phrase(1, 3)}:</{heading}>{choice([self.links(), filler])}",
                filler,
            ],
            "notice": [f"<p>We use cookies. {text}</p>", filler],
            "advert": [
                filler,
                filler,
                f'<a href="/ad">{text}</a>',
                f"Advertisement {text}",
            ],
            "form": [
                f'<label>Subscribe {self.phrase(1, 5)}</label><input name="q">',
                filler,
            ],
        }
        return self.wrap(section, choice(variants[section]))

    def some(self, probability: float, *sections: str) -> str:
        return "".join(
            self.boilerplate(name)
            for name in sections
            if self.random.random() < probability * self.clutter
        )

    def content(self, tag: str, text: str) -> str:
        self.main_text.append(unescape(text))
        words = text.split(" ")
        if self.random.random() < 0.15:
            n_link_words = self.random.randint(1, 4)
            text = " ".join(
                [
                    f'<a href="/y">{" ".join(words[:n_link_words])}</a>',
                    *words[n_link_words:],
                ]
            )
        if self.style != "plain" and self.random.random() < 0.04:
            text += f' <span class="{self.random.choice(PAGE_SECTIONS["advert"][1])}">{self.phrase(2, 12)}</span>'
        return f"<{tag}>{text}</{tag}>" if tag else f"{text}<hr>"

    def article(self, title: str) -> str:
        choice = self.random.choice
        has_cues = self.style != "plain"
        headline = (
            self.content(choice(["h1", "h1", "h1", "h2"]), title)
            if self.random.random() < 0.7
            else ""
        )
        paragraph_tag = choice(["p"] * 6 + ["div", ""])
        body = ""
        for _ in range(choice([1, 1, 1, 2, 3, 5, 7, 9])):
            kind = choice(
                ["paragraph"] * 9
                + [
                    "heading",
                    "list",
                    "quote",
                    "table",
                    "figure",
                    "inset",
                    "inset",
                    "part",
                ]
            )
            if kind == "heading":
                body += self.content(choice(["h2", "h3", "h4"]), self.phrase(1, 7))
            elif kind == "list":
                outer, item = choice(
                    [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("dl", "dt")]
                )
                body += f"<{outer}>{''.join(self.content(item, self.phrase(1, 14)) for _ in range(3))}</{outer}>"
            elif kind == "quote":
                quote = self.content(
                    tag := choice(["blockquote", "pre", "p"]), self.prose()
                )
                body += f"<blockquote>{quote}</blockquote>" if tag == "p" else quote
            elif kind == "table":
                cells = "".join(
                    self.content(cell_tag, self.phrase(1, 5))
                    for cell_tag in ("th", "td", "td")
                )
                body += f"<table><tr>{cells}</tr></table>"
            elif kind == "figure":
                body += f'<figure><img src="a.png">{self.content("figcaption", self.phrase(2, 12))}</figure>'
            elif kind == "part" and has_cues:
                heading = choice(["", "", "Related ", "Privacy "]) + self.phrase(1, 3)
                inner_html = self.content("h2", heading) + self.content(
                    paragraph_tag, self.prose()
                )
                body += f'<section id="{self.topic()}">{inner_html}</section>'
            elif kind == "inset" and has_cues:
                body += self.boilerplate(
                    choice(["advert", "advert", "sidebar", "form", "notice", "menu"])
                )
            if kind in ("paragraph", "heading") or self.random.random() < 0.6:
                text = self.content(paragraph_tag, self.prose())
                body += choice(
                    [text] * 9 + [f"<section>{text}</section>", f"<div>{text}</div>"]
                )
        if self.random.random() < (0.2 if self.clutter else 0.6):
            return headline + body
        if has_cues and headline and self.random.random() < 0.2:
            headline = self.wrap("header", headline)
        elif self.random.random() < 0.15:
            return headline + self.wrap("content", body)
        body = choice([body, body, f"<div>{body}</div>"])
        return self.wrap(
            "content",
            headline
            + body
            + self.some(0.15 * has_cues, "sidebar", "footer", "comments"),
        )

    def page(self) -> str:
        title = self.phrase(1, 11)
        choice = self.random.choice
        article = (
            self.article(title)
            if self.style == "plain" or self.random.random() < 0.93
            else ""
        )
        self.in_article = False
        main_html = (
            self.some(0.25, "sidebar", "advert")
            + article
            + self.some(0.35, "comments", "sidebar", "form")
        )
        cells = self.random.sample(
            [main_html, self.links(), self.some(0.5, "advert")], 3
        )
        main_html = choice(
            [main_html] * 3
            + [
                f"<div>{main_html}</div>",
                f"<table><tr><td>{'<td>'.join(cells)}</table>",
            ]
        )
        if self.style != "plain" and self.random.random() < 0.25:
            main_html = f"<main>{main_html}</main>"
        body = (
            self.some(0.55, "notice", "header", "menu", "advert")
            + main_html
            + self.some(0.6, "advert", "footer")
        )
        if article:
            body = choice(
                [body] * 18
                + [f"<form>{body}</form>", f'<div class="with-sidebar">{body}</div>']
            )
        page_title = choice(
            [title, f"{title} - {self.phrase(1, 2)}", self.phrase(1, 4)]
        )
        return (
            f"<html><head><title>{page_title}</title></head><body>{body}</body></html>"
        )


def _generate_layouts(
    batches: Iterator[pd.DataFrame], n_layouts: int
) -> Iterator[pd.DataFrame]:
    htmls = [html or "" for batch in batches for html in batch["html"]]
    vocabularies = [
        re.findall(r"[^\W\d_]+", re.sub(r"<[^<>]*>", " ", html)) for html in htmls
    ]
    rows = []
    for seed in range(n_layouts if htmls else 0):
        # Pad with numbered words so a small vocabulary doesn't produce identical content and boilerplate blocks.
        layout = SyntheticPage(
            sorted({*vocabularies[seed % len(htmls)], *(f"w{n}" for n in range(200))}),
            seed,
        )
        rows.append((layout.page(), "\n".join(layout.main_text)))
    yield pd.DataFrame(rows, columns=["html", "main_text"])


def generate_labelled_pages(
    pages: DataFrame, sample_size: int = 100, n_layouts: int = LABELLED_PAGES
) -> DataFrame:
    """Generate ``n_layouts`` synthetic ``(html, main_text)`` rows using words from at most ``sample_size`` pages."""
    # Pre-filter so that each task doesn't send a full sample to the single task that generates the layouts.
    sample_key = F.xxhash64("page_id") / 2.0**64 + 0.5
    sample = (
        pages.where(sample_key * pages.count() <= 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    htmls = sample.select(F.make_valid_utf8("html").alias("html"))
    return htmls.mapInPandas(
        lambda batches: _generate_layouts(batches, n_layouts),
        "html string, main_text string",
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page with a model trained on synthetic layouts built from a page sample."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    return extract_main_text(
        pages, fit_block_model(generate_labelled_pages(pages), max_pages=LABELLED_PAGES)
    )
