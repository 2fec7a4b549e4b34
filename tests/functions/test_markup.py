import html
from html.entities import html5

from statloom.functions import markup
from tests.support import evaluate_column_function


def test_decode_entities_matches_stdlib(spark):
    named = [f"a&{name}b" for name in html5 if name.endswith(";")]
    codes = [
        0,
        9,
        38,
        60,
        128,
        129,
        151,
        160,
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ]
    numeric = [
        fmt.format(code)
        for code in codes
        for fmt in ("&#{};", "&#x{:x};", "&#X{:08X} ")
    ]
    edge_cases = [
        "",
        "&",
        "&&amp;",
        "&#;",
        "&#x;",
        "&unknown;",
        "a & b",
        "&amp;nbsp;",
        "&amp;#38;",
    ]
    texts = named + numeric + edge_cases
    assert evaluate_column_function(spark, markup.decode_entities, texts) == list(
        map(html.unescape, texts)
    )


def test_cell_text(spark):
    cases = {
        "1,234": "1,234",
        "\u00a0 two  words\u2003\n": "two  words",
        '<span class="flag"><img src="x" /></span>&nbsp;<a href="/a">Name</a>': "Name",
        '<sup class="note"><a href="#n">&#91;1&#93;</a></sup>2025<sup>b</sup >': "2025",
        "a<sup>1<sup>2<sup>3</sup></sup>4</sup>b": "ab",
        "<support>kept</support>": "kept",
        "&lt;b&gt;not a tag&lt;/b&gt;": "<b>not a tag</b>",
        "1 < 2 > 0": "1 < 2 > 0",
        "&#160;&#32;": "",
        "\u200bzero width": "\u200bzero width",
        None: None,
    }
    assert evaluate_column_function(spark, markup.cell_text, cases) == list(
        cases.values()
    )


def test_plain_text_preserves_footnotes_and_whitespace(spark):
    assert evaluate_column_function(
        spark, markup.plain_text, [" <b>a</b><sup>1</sup>&nbsp;\n"]
    ) == [" a1\u00a0\n"]


def test_extract_first_element_requires_exact_match_on_all_classes(spark):
    cases = {
        '<table class="a b">1</table><table class="a b">2</table>': "1",
        '<table class="a">1</table><table id="x" class="c\tb\na">2</table>': "2",
        '<table class="a b"></table>': "",
        '<table class="a-b ab A B">1</table>': None,
        '<table data-class="a b" title="a b">1</table>': None,
        '<tablet class="a b">1</tablet>': None,
        '<table class="a b">cut off': None,
        '<!-- <table class="a b">1</table> --><table class="b a">2</table>': "2",
        None: None,
    }

    def extract_table(page):
        return markup.extract_first_element(
            markup.strip_comments(page), "table", ["a", "b"]
        )

    assert evaluate_column_function(spark, extract_table, cases) == list(cases.values())


def test_extract_first_element_does_not_truncate_long_content(spark):
    content = "<tr><td>1</td></tr>" * 100_000
    actual = evaluate_column_function(
        spark,
        lambda page: markup.extract_first_element(page, "table"),
        [f"<table>{content}</table>"],
    )
    assert actual == [content]


def test_invalid_or_missing_colspan_defaults_to_one(spark):
    row = "".join(
        f'<th colspan="{span}">x</th>' for span in ("3", "0", "-2", "two", "1.5", "02")
    )
    spans = evaluate_column_function(
        spark, lambda cells: markup.extract_colspans(cells, "th"), [row + "<th>x</th>"]
    )
    assert spans == [[3, 1, 1, 1, 1, 2, 1]]
