"""Generate synthetic pages with known main text, for training an extractor without hand-labelled data.

The features depend on structure and text length rather than wording, so placeholder text is enough. Markup quality
varies as on real sites: pages may use semantic tags, descriptive class names or neither, and some names are misleading.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from martwright.llm.pages.dom import HINTS, LABEL_ATTRIBUTE

MAIN = f' {LABEL_ATTRIBUTE}="yes"'
NOT_MAIN = f' {LABEL_ATTRIBUTE}="no"'


class RandomPageLayout(Random):
    """A seeded random generator for one page.

    Passing ``told=True`` forces a region to carry a hint, either as a semantic tag or as a class name.
    """

    def __init__(self, seed: int):
        super().__init__(seed)
        hint_probs = self.choice((0, 0.5, 1, 1)), self.choice((0, 0.3, 0.8, 1))
        self.semantic, self.named = hint_probs if self.random() < 0.75 else (0, 0)

    def page(self) -> str:
        if self.random() < 0.12:
            return self.bare_page()
        centre = self.some(0.15, self.menu, self.advert, self.notice)
        if self.random() < 0.96 or not self.named:
            centre += self.article() + self.some(
                0.3, self.tools, self.advert, self.sidebar, self.comments, self.form
            )
        centre = self.maybe(
            0.4,
            lambda inner: self.region(self.choice(("main", "content")), inner),
            centre,
        )
        columns = [
            centre,
            *(self.sidebar() for _ in range(self.choice((0, 0, 1, 1, 2)))),
        ]
        self.shuffle(columns)
        if self.random() < 0.08:
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        middle = self.maybe(0.3, self.wrapper, "".join(columns))
        top = self.some(0.5, self.notice, self.header, self.menu, self.advert)
        bottom = self.some(
            0.2, self.comments, self.advert, self.form, self.notice
        ) + self.some(0.8, self.footer)
        return f"<body>{self.maybe(0.3, self.wrapper, top + middle + bottom)}</body>"

    def bare_page(self) -> str:
        """Generate a page with minimal boilerplate and its main text, if any, directly in the body."""
        with_headline = f"<h1>{self.words()}</h1>{self.paragraphs()}"
        main = self.choice(
            (
                with_headline,
                self.article(),
                self.paragraphs(),
                self.blurb(10),
                self.words(),
                "",
            )
        )
        top = self.some(
            0.25, lambda: self.header(told=True), lambda: self.menu(told=True)
        )
        bottom = self.some(
            0.25,
            self.insert,
            lambda: self.comments(told=True),
            lambda: self.footer(told=True),
        )
        return f"<body{MAIN}>{top}{main}{bottom}</body>"

    def article(self) -> str:
        headline = (
            f"<h1{MAIN}>{self.words(50)}</h1>"
            if self.random() < 0.65
            else self.some(0.4, self.heading)
        )
        if self.random() < 0.15:
            headline = self.region(
                "header", headline + self.some(0.5, self.tools), told=True
            )
        if self.random() < 0.15:
            body = self.repeat(
                5, lambda: self.box(self.some(0.7, self.heading) + self.paragraphs())
            )
        else:
            body = self.maybe(
                0.25, lambda inner: self.region("content", inner), self.paragraphs()
            )
        ending = self.some(
            0.08,
            lambda: self.footer(told=True),
            lambda: self.comments(told=True),
            self.tools,
        )
        kind = self.choice(("article", "article", "article", "main", "content"))
        return self.region(kind, headline + body + ending, MAIN)

    def paragraphs(self) -> str:
        tag = self.choice(("p",) * 6 + ("div", "br"))
        size = self.choice((30, 120, 300, 600))

        def make_block() -> str:
            if self.random() < 0.12:
                return self.insert() + make_block()
            if self.random() < 0.15:
                return (
                    self.choice((self.heading, self.listing, self.table, self.quote))()
                    + make_block()
                )
            link = (
                self.link(self.choice((15, 60))) + self.some(0.7, self.words)
                if self.random() < 0.2
                else ""
            )
            text = self.maybe(0.2, "<b>{}</b>".format, self.words(size)) + link
            return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

        return self.repeat(self.choice((1, 3, 8, 8, 30)), make_block)

    def insert(self) -> str:
        """Generate boilerplate to embed in an article. It has a markup hint unless it consists of links."""
        if self.random() < 0.2:
            hidden = f"<div hidden{NOT_MAIN}>{self.words()}</div>"
            return self.choice(
                (
                    hidden,
                    f"<button{NOT_MAIN}>x</button>",
                    f"<div{NOT_MAIN}>{self.links()}</div>",
                )
            )
        return self.choice(
            (self.advert, self.advert, self.notice, self.sidebar, self.menu, self.form)
        )(told=True)

    def menu(self, told: bool = False) -> str:
        return self.foreign(
            "menu", self.links() if self.random() < 0.9 else self.blurb(30), told
        )

    def header(self, told: bool = False) -> str:
        site_name = self.choice((self.link, self.words))(self.choice((15, 40)))
        title = self.choice(
            ("<h1>{}</h1>", "<h1>{}</h1>", "<div>{}</div>", "{}")
        ).format(site_name)
        return self.foreign(
            "header", title + self.some(0.4, self.blurb, self.menu, self.form), told
        )

    def footer(self, told: bool = False) -> str:
        return self.foreign(
            "footer", self.some(0.4, self.links, self.blurb) + self.blurb(), told
        )

    def sidebar(self, told: bool = False) -> str:
        def make_teaser() -> str:
            return self.region(
                self.choice(("article", "content")),
                f"<h3>{self.link(40)}</h3>{self.blurb(120)}",
            )

        factory = self.choice(
            (self.links, self.blurb, make_teaser, lambda: self.blurb(300))
        )
        return self.foreign(
            "sidebar", self.some(0.5, self.heading) + self.repeat(3, factory), told
        )

    def comments(self, told: bool = False) -> str:
        size = self.choice((60, 200, 600))
        wrapper_kind = self.choice(("comment", "comment", "article", "content", None))
        author = self.choice(
            (
                "",
                "<b>xxxxxx</b> ",
                "<div>xxxxxxxxxxxx</div>",
                f"<p>{self.link()} xxxxxx</p>",
            )
        )

        def make_comment() -> str:
            inner = author + self.repeat(2, lambda: self.blurb(size))
            return (
                self.region(wrapper_kind, inner)
                if wrapper_kind
                else f"<li>{inner}</li>"
            )

        thread = (
            self.repeat(6, make_comment)
            if self.random() < 0.85
            else self.repeat(4, lambda: self.blurb(size))
        )
        return self.foreign(
            "comment",
            self.some(0.6, self.heading) + thread + self.some(0.2, self.form),
            told,
        )

    def advert(self, told: bool = False) -> str:
        return self.foreign(
            "advert",
            self.blurb(self.choice((40, 80, 250))) + self.some(0.3, self.link),
            told,
        )

    def notice(self, told: bool = False) -> str:
        return self.foreign(
            "notice",
            self.blurb(120) + self.choice(("", self.link(), "<button>xx</button>")),
            told,
        )

    def form(self, told: bool = True) -> str:
        return self.foreign(
            "form",
            self.some(0.5, self.heading, self.blurb) + "<input><button>xxxx</button>",
            told,
        )

    def tools(self) -> str:
        return self.foreign("tools", self.choice((self.links, self.words))(), told=True)

    def wrapper(self, inner: str) -> str:
        """Wrap a large part of the page in a container that may carry a misleading boilerplate hint."""
        if "<h1" in inner and self.random() < 0.2:
            return self.region(
                self.choice(("sidebar", "form", "comment", "advert", "menu")),
                inner,
                told=True,
            )
        return self.box(inner)

    def foreign(self, kind: str, inner: str, told: bool = False) -> str:
        return self.region(kind, self.maybe(0.15, self.box, inner), NOT_MAIN, told)

    def region(self, kind: str, inner: str, label: str = "", told: bool = False) -> str:
        tags, keywords = (names.split() for names in HINTS[kind])
        tag = tags[0] if tags and self.random() < self.semantic else "div"
        class_name = (
            self.choice(keywords)
            if self.random() < self.named or told and tag == "div"
            else "plain"
        )
        if class_name != "plain" and self.random() < 0.2:
            class_name = self.choice(("post-{}", "{}-content", "main-{}")).format(
                class_name
            )
        return f'<{tag} class="{class_name}"{label}>{inner}</{tag}>'

    def links(self) -> str:
        if self.random() < 0.6:
            return f"<ul>{self.repeat(7, lambda: f'<li>{self.link()}</li>')}<li>{self.link()}</ul>"
        return self.repeat(7, lambda: f"{self.link()} | ") + self.link()

    def listing(self) -> str:
        return f"<ul>{self.repeat(5, lambda: f'<li>{self.words()}{self.some(0.1, self.link)}</li>')}</ul>"

    def table(self) -> str:
        return f"<table>{self.repeat(3, lambda: f'<tr><td>{self.words(10)}<td>{self.words()}')}</table>"

    def quote(self) -> str:
        tag = self.choice(("blockquote", "figure", "div"))
        return f"<{tag}>{self.blurb(150)}</{tag}>"

    def heading(self) -> str:
        return f"<h2>{self.words(25)}</h2>"

    def blurb(self, size: int = 60) -> str:
        return self.maybe(0.6, "<p>{}</p>".format, self.words(size))

    def link(self, size: int = 10) -> str:
        return f"<a href=/>{self.words(size)}</a>"

    def words(self, size: int = 40) -> str:
        return "x" * (1 + int(size * self.lognormvariate(0, 0.9)))

    def box(self, inner: str) -> str:
        return f"<div>{inner}</div>"

    def repeat(self, max_count: int, factory: Callable[[], str]) -> str:
        return "".join(factory() for _ in range(self.randint(1, max_count)))

    def some(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(
            factory() for factory in factories if self.random() < probability
        )

    def maybe(self, probability: float, wrap: Callable[[str], str], inner: str) -> str:
        return wrap(inner) if self.random() < probability else inner
