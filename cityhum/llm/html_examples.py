"""Small training set for the default extractor: synthetic pages in common layouts, labelled with their main text.

The classifier ignores wording except in comment section titles and copyright notices, so one placeholder word is
used for all main text and another for everything else. A quarter of the pages are unstructured, and others have
misleading names, so their blocks can only be classified by their own and their neighbours' word counts and links.
"""

import random

_MAIN, _OTHER = "story", "other"
# Markup styles for page sections: semantic tags, descriptive class or id names, generic divs, or no structure.
_STYLES = ("tags", "names", "none", "flat")


class _ExamplePage:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = _STYLES[seed % len(_STYLES)]
        self._clutter = self._random.choice([0.1, 0.7, 0.9])
        self._main_blocks = []
        self.html = f"<html><body>{self._flat_page() if self._style == 'flat' else self._boxed_page()}</body></html>"
        self.text = "\n\n".join(self._main_blocks)

    def _boxed_page(self) -> str:
        before = self._some(self._notice, self._masthead, self._menu, self._advert)
        after = self._some(
            self._related,
            self._comments,
            self._form,
            self._sidebar,
            self._advert,
            self._footer,
        )
        return before + self._article() + after

    def _flat_page(self) -> str:
        """Build a page where all blocks are siblings and all but the headings use the same tag."""
        tag = self._random.choice(["p", "div"])

        def link(max_words: int = 4) -> str:
            return f"<{tag}>{self._link(max_words)}</{tag}>"

        def menu() -> str:
            return self._several(0, 1, lambda: self._other(tag, 4, 0)) + self._several(
                2, 6, link
            )

        def teasers() -> str:
            return (
                link()
                + link(20)
                + self._several(1, 3, lambda: self._other(tag, 14) + link(20))
                + link()
            )

        def comments() -> str:
            title_tag = self._random.choice(["h2", "h3", tag])
            texts = self._several(
                1,
                3,
                lambda: self._some(link)
                + self._other(tag, self._random.choice([30, 160])),
            )
            return f"<{title_tag}>2 comments</{title_tag}>{texts}"

        def passage() -> str:
            build_middle = self._random.choice(
                [str, str, lambda: self._main("h2", 9, 0.2), lambda: self._cited(tag)]
            )
            return (
                self._main(tag, 160, 0.9, 0.2)
                + self._prose(tag)
                + build_middle()
                + self._prose(tag)
            )

        headline = self._main("h1", 14, 0.3) if self._random.random() < 0.6 else ""
        article = headline + self._prose(tag) + self._several(0, 3, passage)
        footer = self._some(
            menu,
            teasers,
            comments,
            lambda: self._other(tag, 25).replace(">", ">© ", 1),
            menu,
        )
        return self._some(menu, teasers) + article + footer

    def _some(self, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < self._clutter
        )

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _mark(self, tag: str, class_name: str, inner_html: str) -> str:
        """Wrap HTML in the page's markup style, or sometimes in a generic div, as even well-structured pages do."""
        style = self._style if self._random.random() < 0.8 else "none"
        if style == "tags" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{self._meaningless() if style == "none" else class_name}">{inner_html}</div>'

    def _meaningless(self) -> str:
        return self._random.choice(["", f"x{self._random.randrange(1_000)}"])

    def _words(self, word: str, max_words: int, period_prob: float) -> list[str]:
        words = [word] * max(1, round(max_words * self._random.random() ** 2))
        words[-1] += "." * (self._random.random() < period_prob)
        return words

    def _other(self, tag: str, max_words: int, period_prob: float = 0.7) -> str:
        return f"<{tag}>{' '.join(self._words(_OTHER, max_words, period_prob))}</{tag}>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{" ".join(self._words(_OTHER, max_words, 0.2))}</a>'

    def _links(self, max_words: int) -> str:
        if self._random.random() < 0.3:
            return (
                f"<p>{self._several(2, 6, lambda: f'{self._link(max_words)} | ')}</p>"
            )
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _some_links(self) -> str:
        return self._several(0, 1, lambda: self._links(3))

    def _main(
        self, tag: str, max_words: int, period_prob: float, link_prob: float = 0.0
    ) -> str:
        words = self._words(_MAIN, max_words, period_prob)
        self._main_blocks.append(" ".join(words))
        n_linked = (
            int(len(words) * self._random.uniform(0, 0.7))
            if self._random.random() < link_prob
            else 0
        )
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def _prose(self, tag: str, prefix: str = "", wrapper: str = "{}") -> str:
        self._main_blocks.append(
            prefix + " ".join([_MAIN] * 14 + self._words(_MAIN, 120, 0.9))
        )
        return f"<{tag}>{wrapper.format(self._main_blocks[-1])}</{tag}>"

    def _cited(self, tag: str) -> str:
        """Build an article paragraph consisting of a single link, optionally followed by a period."""
        link_text = " ".join(self._words(_MAIN, 20, 0.3))
        period = self._random.choice(["", "."])
        self._main_blocks.append(link_text + period)
        return f'<{tag}><a href="/">{link_text}</a>{period}</{tag}>'

    def _misnamed_section(self) -> str:
        tag = self._random.choice(["section", "div"])
        heading = self._several(0, 1, lambda: self._main("h2", 5, 0))
        paragraphs = self._prose("p") + self._several(
            0, 2, lambda: self._main("p", 160, 0.85, 0.2)
        )
        return f'<{tag} id="discussion">{heading}{paragraphs}</{tag}>'

    def _share_box(self) -> str:
        builder = self._random.choice(
            [
                lambda: self._other("p", 4, 0.2) + self._links(2),
                lambda: self._other("p", 9),
            ]
        )
        return f'<div class="share">{builder()}</div>'

    def _body(self) -> str:
        is_semantic = self._style != "none"
        tag, wrapper = self._random.choice(
            [("p", "{}")] * 8 + [("div", "{}"), ("p", "<div>{}</div>")]
        )
        builders = {
            lambda: wrapper.format(self._main(tag, 160, 0.85, 0.3)): 20,
            lambda: self._main("h2", 9, 0.2)
            + wrapper.format(self._main(tag, 160, 0.85)): 3,
            lambda: self._main("blockquote", 50, 0.8): 1,
            lambda: self._main("pre", 40, 0.1): 1,
            lambda: f"<ul>{self._several(2, 5, lambda: self._main('li', 20, 0.4, 0.2))}</ul>": 2,
            lambda: f"<table><tr>{self._several(2, 4, lambda: self._main('td', 5, 0.1))}</tr></table>": 1,
            lambda: self._several(0, 1, lambda: self._other("h3", 3, 0))
            + self._links(20): 2,
            lambda: f'<div class="advert">{self._other("p", 40)}</div>': 2
            * is_semantic,
            lambda: f"<div>{self._several(1, 3, lambda: self._main('p', 80, 0.85, 0.3))}</div>": 2
            * is_semantic,
            lambda: self._main("p", 160, 1)
            + self._cited("p")
            + self._main("p", 160, 0.85): 2,
            lambda: self._prose("p", "© "): is_semantic,
            self._misnamed_section: 2 * is_semantic,
            self._share_box: 2 * is_semantic,
        }
        body = self._several(
            1,
            10,
            lambda: self._random.choices(list(builders), list(builders.values()))[0](),
        )
        return body + wrapper.format(self._main(tag, 160, 1))

    def _divided_body(self, has_headline: bool) -> str:
        introduction = self._several(0, has_headline, lambda: self._main("p", 160, 1))
        return introduction + self._several(
            1, 3, lambda: f'<div class="part">{self._body()}</div>'
        )

    def _article(self) -> str:
        headline = self._main("h1", 14, 0.3) if self._random.random() < 0.9 else ""
        if self._style != "none" and self._random.random() < 0.3:
            headline = f"<header>{headline}{self._other('p', 8, 0.2)}</header>"
        body = (
            self._divided_body(bool(headline))
            if self._random.random() < 0.3
            else self._body()
        )
        if self._style == "none":
            return self._random.choice(["<div>{}</div>", "<div>{}</div>", "{}"]).format(
                headline + body
            )
        if self._random.random() < 0.3:
            body += f'<section class="comments">{self._other("h3", 3, 0)}{self._several(1, 3, self._comment)}</section>'
        tag, attribute = (
            ("article", "") if self._style == "tags" else ("div", 'id="post"')
        )
        return f"<{tag} {attribute}>{headline}{body}</{tag}>"

    def _notice(self) -> str:
        text = self._other(self._random.choice(["p", "span"]), 45)
        return self._mark("dialog", "cookie-notice", text + self._link(2))

    def _masthead(self) -> str:
        return self._mark(
            "header", "masthead", f"<h1>{self._link(3)}</h1>{self._other('p', 10, 0.4)}"
        )

    def _menu(self) -> str:
        return self._mark("nav", "menu", self._links(2))

    def _advert(self) -> str:
        return self._mark("", "advert", self._other("span", 25))

    def _related(self) -> str:
        return self._mark("aside", "related", self._other("h3", 3, 0) + self._links(20))

    def _comment(self) -> str:
        author = self._some(lambda: self._link(2)) + self._other("span", 4, 0)
        text = self._several(
            1, 2, lambda: self._other("p", self._random.choice([30, 30, 160]))
        )
        return f"<div><div>{author}</div>{text}</div>"

    def _comments(self) -> str:
        title = self._random.choice([self._other("h2", 3, 0), "<h2>Comments</h2>"])
        class_name = self._random.choice(["comments", "discussion"])
        return self._mark("", class_name, title + self._several(1, 4, self._comment))

    def _form(self) -> str:
        return f"<form>{self._other('p', 20)}{self._other('label', 3, 0)}<input></form>"

    def _sidebar(self) -> str:
        class_name = self._random.choice(["sidebar", "widget"])
        return self._mark(
            "aside",
            class_name,
            self._other("h3", 3, 0) + self._other("p", 90) + self._some_links(),
        )

    def _footer(self) -> str:
        return self._mark(
            "footer",
            "footer",
            self._some_links() + self._other(self._random.choice(["p", "span"]), 35),
        )


def generate_example_pages(count: int = 1_200) -> list[tuple[str, str]]:
    """Generate a deterministic list of (HTML, main text) pairs."""
    return [(page.html, page.text) for page in map(_ExamplePage, range(count))]
