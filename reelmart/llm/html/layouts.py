"""Data augmentation: render a labelled page's text in synthetic layouts so the model does not overfit to one.

Layouts mix semantic tags, descriptive class names and generic markup. Boilerplate text is sampled from the
article's own words, so only structure distinguishes it from content.
"""

from __future__ import annotations

from html import escape
from random import Random

from reelmart.llm.html.cues import ROLE_OF_TAG, ROLE_WORDS


def render_synthetic_page(text: str, seed: int) -> str:
    """Render an HTML page whose main content is exactly the lines of `text`."""
    return _LayoutGenerator(text, seed).page()


class _LayoutGenerator:
    def __init__(self, text: str, seed: int) -> None:
        self._random = Random(f"{seed} {text[:100]}")
        self._lines = [escape(line) for line in text.split("\n") if line]
        # The tilde suffix prevents a boilerplate line from matching an article line.
        self._words = [f"{word}~" for word in escape(text).split()] or ["filler"]
        self._semantic, self._named = self._random.choice(
            [0.9, 0.5, 0.0, 0.0]
        ), self._chance(0.65)
        self._flat = self._chance(self._named / 8)

    def page(self) -> str:
        main_column = self._some(0.2, "menu", "advert", "notice") + self._article()
        main_column += self._some(
            0.35, "social", "sidebar", "advert", "comments", "form"
        )
        columns = [self._wrap(main_column, "content"), self._some(0.6, "sidebar")]
        self._random.shuffle(columns)
        top = self._some(0.6, "notice", "header", "menu", "advert")
        bottom = self._some(0.25, "comments", "form", "notice") + self._some(
            0.8, "footer"
        )
        body = top + self._wrap("".join(columns), "content") + bottom
        if self._chance(0.08):
            top, bottom = (
                self._random.choice([part, self._phrase(12)]) for part in (top, bottom)
            )
            body = f"<table><tr><td>{top}</tr><tr><td>{'</td><td>'.join(columns)}</tr><tr><td>{bottom}</table>"
        wrappers = ["{}"] * 6 + [
            "<div>{}</div>",
            "<form>{}</form>",
            '<div class="has-sidebar">{}</div>',
        ]
        return self._random.choice(wrappers).format(body)

    def _article(self) -> str:
        lines, title = list(self._lines), ""
        if len(lines) > 1 and self._chance(0.85):
            title = self._random.choice(["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>"]).format(
                lines.pop(0)
            )
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br>"]
        )
        blocks = []
        while lines:
            blocks.append(self._block(lines, paragraph_template))
            if self._named and self._chance(0.1):
                blocks.append(
                    self._furniture(
                        self._random.choice(
                            ["advert", "social", "sidebar", "form", "notice"]
                        )
                    )
                )
        if self._chance(0.2):
            section = self._random.choice(
                ["<section>{}</section>", "<div>{}</div>", "<div><div>{}</div></div>"]
            )
            step = self._random.choice([1, 1, 2, 4])
            blocks = [
                section.format("".join(blocks[start : start + step]))
                for start in range(0, len(blocks), step)
            ]
        body = self._wrap("".join(blocks), "content")
        footer = self._some(0.15, "menu", "footer", "comments") if self._named else ""
        if self._flat:
            return title + body
        if self._chance(self._semantic):
            return f"<article>{f'<header>{title}</header>' if self._chance(0.3) else title}{body}{footer}</article>"
        return self._box("content", title + body + footer)

    def _block(self, lines: list[str], template: str) -> str:
        """Pop and render the next line, or the next few lines as a list or table."""
        if self._chance(0.1):
            tag, item_template = self._random.choice(
                [("ul", "<li>{}"), ("ol", "<li>{}"), ("table", "<tr><td>{}")]
            )
            items = [
                item_template.format(lines.pop(0))
                for _ in range(min(len(lines), self._random.randint(2, 4)))
            ]
            return f"<{tag}>{''.join(items)}</{tag}>"
        words = lines.pop(0).split(" ")
        if len(words) < 10 and self._chance(0.4):
            template = self._random.choice(["<h2>{}</h2>", "<h3>{}</h3>"])
        elif self._chance(0.1):
            template = self._random.choice(
                ["<blockquote><p>{}</blockquote>", "<pre>{}</pre>"]
            )
        elif self._chance(0.25):
            start = self._random.randrange(len(words))
            stop = start + self._random.randint(1, 8)
            words[start:stop] = [f'<a href="#">{" ".join(words[start:stop])}</a>']
        return template.format(" ".join(words))

    def _furniture(self, role: str) -> str:
        heading = f"<h3>{self._phrase(3)}</h3>" if self._chance(0.4) else ""
        prose = self._random.choice(["<p>{}.</p>", "{}.", "<div>{}</div>"]).format(
            self._phrase(30)
        )
        if role in ("menu", "social"):
            return self._box(role, self._links(3))
        if role == "header":
            title = self._random.choice(
                [
                    '<h1><a href="/">{}</a></h1>',
                    "<div>{}</div>",
                    "<p>{}</p>",
                    "<h1>{}</h1>",
                ]
            )
            return self._box(
                role, title.format(self._phrase(4)) + self._some(0.4, "menu", "form")
            )
        if role == "comments":
            templates = [self._box(role, "{}"), "<div>{}</div>", "<li>{}</li>"]
            template = (
                "<article>{}</article>"
                if self._chance(self._semantic / 3)
                else self._random.choice(templates)
            )
            comments = [
                self._remark(template) for _ in range(self._random.randint(1, 5))
            ]
            return self._box(role, heading + "".join(comments))
        if self._chance(self._named / 6):
            return f'<p class="{self._name(role)}">{self._phrase(30)}.</p>'
        return self._box(
            role,
            heading
            + self._random.choice(
                [prose, prose, self._links(8), prose + self._links(8)]
            ),
        )

    def _remark(self, template: str) -> str:
        author = self._random.choice(
            ["<div>{}</div>", '<a href="#">{}</a>', ""]
        ).format(self._phrase(2))
        comment = f"{author}<p>{self._phrase(90)}.</p>"
        return template.format(comment)

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="#">{self._phrase(max_words)}</a>'
            for _ in range(self._random.randint(1, 5))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _box(self, role: str, inner_html: str) -> str:
        tags = [
            tag
            for tag, tag_role in ROLE_OF_TAG.items()
            if tag_role == role and tag != "article"
        ]
        if tags and self._chance(self._semantic):
            tag = self._random.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{self._name(role) if self._named else ""}">{inner_html}</{tag}>'

    def _name(self, role: str) -> str:
        return self._random.choice(ROLE_WORDS[role].split())

    def _wrap(self, inner_html: str, role: str) -> str:
        if self._flat:
            return inner_html
        return self._random.choice(
            [
                inner_html,
                inner_html,
                f"<div>{inner_html}</div>",
                self._box(role, inner_html),
            ]
        )

    def _some(self, probability: float, *roles: str) -> str:
        return "".join(
            self._furniture(role) for role in roles if self._chance(probability)
        )

    def _phrase(self, max_words: int) -> str:
        return " ".join(
            self._random.choices(self._words, k=self._random.randint(1, max_words))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
