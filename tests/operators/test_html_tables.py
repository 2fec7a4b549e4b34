"""Test the HTML table operators against Python's HTMLParser on randomly generated pages."""

import random
from html.parser import HTMLParser

from pyspark.sql import functions as F

from statloom.operators.html_tables import row_cells, extract_table_rows, with_table
from tests.support import create_df, rows

CLASSES = ["data", "sortable"]
TEXTS = [
    "1,234",
    "Côte",
    " ",
    "\n",
    "&nbsp;",
    "&#160;",
    "&amp;",
    "&amp;lt;",
    "&lt;td&gt;",
    "—",
]
TEXTS += [
    "&mdash;",
    "&#x27;",
    "&eacute;",
    "&#151;",
    "\u2003",
    "😀",
    "a b",
    "<br />",
    "$1\\",
]
ATTRIBUTES = [
    "",
    "",
    ' id="a b"',
    '\n  title="class=" colspan="2"',
    ' data-class="data sortable"',
]


class FirstTableParser(HTMLParser):
    """Collect cell text from the first closed table that has every CSS class in ``CLASSES``."""

    def __init__(self, page: str):
        super().__init__()
        self.found = None
        self.rows = []
        self.cell = ""
        self.footnote_depth = 0
        self.is_wanted = False
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        if tag == "table":
            self.rows = []
            self.is_wanted = set(CLASSES) <= set(
                dict(attributes).get("class", "").split()
            )
        elif tag == "tr":
            self.rows.append([])
        elif tag in ("td", "th"):
            self.cell = ""
        self.footnote_depth += tag == "sup"

    def handle_endtag(self, tag):
        if tag == "table" and self.is_wanted and self.found is None:
            self.found = self.rows
        elif tag in ("td", "th"):
            self.rows[-1].append(self.cell.strip())
        self.footnote_depth -= tag == "sup"

    def handle_data(self, data):
        if not self.footnote_depth:
            self.cell += data


def make_random_page(rng: random.Random) -> str:
    def repeat(factory, max_count: int, separator: str = "") -> str:
        return separator.join(factory() for _ in range(rng.randint(0, max_count)))

    def make_element(tag: str, content: str, class_attr: str = "") -> str:
        return f"<{tag}{rng.choice(ATTRIBUTES)}{class_attr}>{content}</{tag}>"

    def make_inline() -> str:
        if rng.random() < 0.7:
            return rng.choice(TEXTS)
        tag = rng.choice(["sup", "sup", "a", "abbr", "span", "track"])
        return make_element(tag, repeat(make_inline, 3))

    def make_row() -> str:
        cells = repeat(
            lambda: make_element(rng.choice(["td", "th"]), repeat(make_inline, 4)),
            4,
            "\n",
        )
        return make_element("tr", cells)

    def make_table() -> str:
        classes = " ".join(rng.sample([*CLASSES, "Data", "data-x"], rng.randint(2, 4)))
        content = make_element("thead", repeat(make_row, 1)) + make_element(
            "tbody", repeat(make_row, 4)
        )
        return make_element("table", content, f' class="{classes}"')

    page = repeat(make_table, 3, "<p>text</p>")
    return page[: rng.randint(0, len(page))] if rng.random() < 0.2 else page


def test_extracted_cells_match_reference_parser(spark):
    rng = random.Random(17)
    pages = list(enumerate(make_random_page(rng) for _ in range(1000)))
    tables_df = with_table(
        create_df(spark, "id INT, html STRING", pages), F.col("html"), CLASSES
    )
    actual = rows(
        tables_df.select(
            "id", F.transform(extract_table_rows(F.col("table")), row_cells)
        )
    )
    assert actual == [
        (page_id, FirstTableParser(page).found) for page_id, page in pages
    ]
    assert sum(bool(cells) for _, cells in actual) > 300
