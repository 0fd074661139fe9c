"""Synthetic pages with known main text, used as training data for the block labeller.

Crawled pages provide labels only where their markup identifies the page sections. These pages add
common sections in typical positions, in three styles: semantic tags, ``div`` elements with
descriptive classes, and bare ``div`` elements.
"""

import random
import string

# For each section: its semantic tag, CSS class, and sample boilerplate phrases.
PAGE_SECTIONS = {
    "notice": (
        "dialog",
        "cookie-notice",
        ["We use cookies. Accept all cookies", "Privacy policy"],
    ),
    "header": ("header", "site-header", ["Welcome", "Log in", "Skip to content"]),
    "menu": ("nav", "menu", ["Home", "About us", "Contact", "Next page"]),
    "advert": ("aside", "ad", ["Advertisement", "Sponsored", "Buy now and save"]),
    "sidebar": ("aside", "sidebar", ["Related articles", "Most popular", "Share this"]),
    "form": (
        "form",
        "newsletter",
        ["Subscribe to our newsletter", "Your email address"],
    ),
    "comments": (
        "section",
        "comments",
        ["Comments", "Leave a reply", "Posted 3 days ago"],
    ),
    "footer": ("footer", "footer", ["Copyright. All rights reserved.", "Terms of use"]),
}

# HTML templates for article blocks; the paragraph is repeated to reflect its real-world frequency.
ARTICLE_BLOCKS = ["<p>{}</p>"] * 14 + [
    "<p><b>{}</b>",
    "<p><a href=#>{}</a></p>",
    "<div>{}</div>",
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<h4>{}</h4>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<dl><dd>{}</dd></dl>",
    "<pre>{}</pre>",
    "<blockquote><p>{}</p></blockquote>",
    "<section><p>{}</p></section>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<table><tbody><tr><td>{}</td></tr></tbody></table>",
    "<table><tr><th>{}</th></tr></table>",
]

# HTML templates for link lists, as (container, item) pairs.
LINK_LISTS = [("<ul>{}</ul>", "<li><a href=#>{}</a></li>")] * 2 + [
    ("{}", "<a href=#>{}</a> | "),
    ("{}", "<div><a href=#>{}</a></div>"),
    ("{}", "<p><a href=#>{}</a></p>"),
]


class SyntheticPage:
    """A page generated from a random seed, with its ``html`` and its ``main`` block texts."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.style = ("semantic", "named", "bare")[seed % 3]
        self.main: list[str] = []
        self._in_tables = self._chance(0.1)
        body = self._fragment() if self._chance(0.06) else self._full_page()
        self.html = f"<div>{body}</div>" if self._chance(0.4) else body

    def _fragment(self) -> str:
        paragraphs = [
            f"<p>{self._main_text(1, 80)}</p>" for _ in range(self._between(1, 4) - 1)
        ]
        return "".join(paragraphs) or self._main_text(1, 40)

    def _full_page(self) -> str:
        content = self._article() + self._some("comments advert form sidebar", 0.35)
        if self._chance(0.5):
            content = self._wrap(
                "main", "content", self._some("menu advert notice", 0.2) + content
            )
        top = self._some("notice header menu advert", 0.6) + self._some(
            "sidebar form", 0.15
        )
        return (
            top
            + content
            + self._some("sidebar notice", 0.3)
            + self._some("footer", 0.85)
        )

    def _article(self) -> str:
        if self.style != "bare" and self._chance(0.05):
            return ""
        html = f"<h1>{self._main_text(2, 12)}</h1>" if self._chance(0.85) else ""
        if self.style != "bare" and self._chance(0.2):
            html = self._wrap(
                "header", "entry-header", f"{html}<p>{self._text(2, 6)}</p>"
            )
        body = ""
        templates = ["<div>{}</div>"] if self._chance(0.1) else ARTICLE_BLOCKS
        for _ in range(self._between(1, 16)):
            body += self._random.choice(templates).format(self._main_text(1, 160))
            if self.style != "bare":
                body += self._some(
                    "advert sidebar form notice menu", 0.02, always_marked=True
                )
        html += f"<div>{body}</div>" if self._chance(0.25) else body
        if self.style != "bare":
            html += self._some("footer comments", 0.15, always_marked=True)
        if self._chance(0.1):
            return self._random.choice(["{}", "<div>{}</div>"]).format(html)
        return self._wrap("article" if self._chance(0.8) else "main", "post", html)

    def _some(
        self, sections: str, probability: float, always_marked: bool = False
    ) -> str:
        sampled = [section for section in sections.split() if self._chance(probability)]
        return "".join(self._part(section, always_marked) for section in sampled)

    def _part(self, section: str, always_marked: bool) -> str:
        tag, css_class, phrases = PAGE_SECTIONS[section]
        heading_tag = self._random.choice(
            ["h1", "p"] if section == "header" else ["h2", "h3", "p", "div"]
        )
        html = (
            f"<{heading_tag}>{self._random.choice(phrases)}</{heading_tag}>"
            if self._chance(0.6)
            else ""
        )
        use_class = self.style != "bare" and (
            section == "comments" or self._chance(0.3)
        )
        if section == "comments" or section == "sidebar" and use_class:
            item_markup = self._random.choice(
                ["div", "li", "article" if self.style != "bare" else "div"]
            )
            for _ in range(self._between(1, 6)):
                author = f"<div>{self._text(1, 3)}</div>" if self._chance(0.8) else ""
                html += f"<{item_markup}>{author}<p>{self._text(3, 120)}</p></{item_markup}>"
        elif (
            section == "menu"
            or section in ("sidebar", "footer", "header")
            and self._chance(0.6)
        ):
            container_markup, item_markup = self._random.choice(LINK_LISTS)
            links = (
                item_markup.format(self._text(1, 6)) for _ in range(self._between(2, 9))
            )
            html += container_markup.format("".join(links))
        else:
            html += self._random.choice(["{}", "<p>{}</p>"]).format(self._text(3, 60))
        if use_class:
            tag = self._random.choice(["div", "section", "ol"])
            return f'<{tag} class="{css_class}">{html}</{tag}>'
        is_marked = always_marked or self.style != "semantic" or self._chance(0.85)
        return self._wrap(tag, css_class, html) if is_marked else f"<div>{html}</div>"

    def _wrap(self, tag: str, css_class: str, html: str) -> str:
        html = f"<div>{html}</div>" if self._chance(0.15) else html
        if self.style == "semantic":
            return f"<{tag}>{html}</{tag}>"
        class_attr = f'class="{css_class if self.style == "named" else ""}"'
        if self._in_tables:
            return f"<table><tr><td {class_attr}>{html}</td></tr></table>"
        return f"<div {class_attr}>{html}</div>"

    def _main_text(self, min_words: int, max_words: int) -> str:
        self.main.append(
            self._text(min_words if self._chance(0.4) else max_words // 6, max_words)
        )
        return self.main[-1]

    def _text(self, min_words: int, max_words: int) -> str:
        n_chars = 6 * self._between(min_words, max_words)
        chars = self._random.choices(string.ascii_lowercase + " " * 5, k=n_chars)
        words = "".join(["A", *chars]).split()
        return " ".join(words) + "." * self._chance(0.85 if max_words > 12 else 0.2)

    def _between(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
