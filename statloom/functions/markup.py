"""Extract elements and text from machine-generated HTML.

The expressions expect lower-case tag and attribute names, double-quoted attribute values
without angle brackets, and end tags on the elements being extracted. An element nested in
another with the same tag, such as a table in a table, ends the outer match early. Footnotes are
the exception: they can nest to any depth.
"""

import re
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.expressions import collection_literal, let
from statloom.functions.text import strip_white_space

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_TAG = r"<[A-Za-z/!?][^<>]*>"
_INNERMOST_FOOTNOTE = r"<sup[\s>][^<]*+(?:<(?!/?sup[\s>])[^<]*+)*+</sup\s*>"
_ENTITY_OR_TEXT = r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z0-9]+;?)?|[^&]+"

# Spark map lookups are linear scans, so sort by code point to put the common entities first.
_NAMED_ENTITIES = {f"&{name}": html5[name] for name in sorted(html5, key=html5.get)}

# HTML decodes the numeric entities 128 to 159 as Windows-1252 wherever it defines a character.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}


def strip_comments(markup: Column) -> Column:
    """Remove HTML comments so that commented-out elements are not matched."""
    cleaned = F.regexp_replace(markup, _COMMENT, "")
    return F.when(markup.contains("<!--"), cleaned).otherwise(markup)


def extract_elements(markup: Column, tag: str, classes: Sequence[str] = ()) -> Column:
    """Return the inner HTML of every closed element that matches ``tag`` and has all ``classes``.

    ``tag`` is a regular expression, so ``t[dh]`` matches both data and header cells.
    """
    attributes_pattern = ""
    if classes:
        class_lookaheads = "".join(
            rf'(?=(?:[^"]*\s)?{re.escape(class_name)}[\s"])' for class_name in classes
        )
        attributes_pattern = rf'(?>[^>"]|"[^"]*")*?\sclass\s*=\s*"{class_lookaheads}'
    # One atomic group per tag avoids a regex stack overflow on long content.
    content_pattern = "(?>[^<]*)(?><[^<]*)*?"
    pattern = (
        rf"<{tag}(?=[\s>]){attributes_pattern}[^>]*>({content_pattern})</{tag}\s*>"
    )
    return F.regexp_extract_all(markup, F.lit(pattern), 1)


def extract_first_element(
    markup: Column, tag: str, classes: Sequence[str] = ()
) -> Column:
    """Return the inner HTML of the first matching element, or null if there is none."""
    return F.get(extract_elements(markup, tag, classes), 0)


def extract_colspans(row: Column, tag: str) -> Column:
    """Return the ``colspan`` of each cell in a row, defaulting to 1 if not a positive integer."""
    colspan_pattern = r'\A(?>[^"]|"[^"]*")*?\scolspan\s*=\s*"\s*0*([1-9][0-9]*)\s*"'
    start_tags = F.regexp_extract_all(row, F.lit(rf"<{tag}(?=[\s>])[^>]*>"), 0)
    return F.transform(
        start_tags,
        lambda start_tag: F.coalesce(
            F.regexp_extract(start_tag, colspan_pattern, 1).try_cast("double"),
            F.lit(1.0),
        ),
    )


def drop_footnotes(markup: Column) -> Column:
    """Remove ``sup`` elements and their content, innermost first if they are nested."""
    passes = F.array_repeat(F.lit(0), F.regexp_count(markup, F.lit("<sup")))
    cleaned = F.aggregate(
        passes, markup, lambda acc, _: F.regexp_replace(acc, _INNERMOST_FOOTNOTE, "")
    )
    return F.when(markup.contains("<sup"), cleaned).otherwise(markup)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities exactly once, leaving unknown names unchanged."""
    entity_map = collection_literal(_NAMED_ENTITIES, "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            F.when(~token.startswith("&"), token)
            .when(
                token.startswith("&#"),
                let(_parse_code_point(token), _code_point_to_char),
            )
            .otherwise(F.coalesce(entity_map[token], token))
        )

    def decode_remaining_entities(value: Column) -> Column:
        tokens = F.regexp_extract_all(value, F.lit(_ENTITY_OR_TEXT), 0)
        decoded = F.array_join(F.transform(tokens, decode_token), "")
        return F.when(value.contains("&"), decoded).otherwise(value)

    # Fast path: most strings have no entities besides non-breaking spaces and can skip tokenising.
    return let(
        F.regexp_replace(text, "&(?:nbsp|#160);", "\N{NO-BREAK SPACE}"),
        decode_remaining_entities,
    )


def plain_text(markup: Column) -> Column:
    """Strip tags and decode entities, preserving footnote text and whitespace."""
    return decode_entities(F.regexp_replace(markup, _TAG, ""))


def cell_text(markup: Column) -> Column:
    """Return a cell's text without footnotes or leading and trailing whitespace."""
    has_markup = markup.contains("<") | markup.contains("&")
    text = F.when(has_markup, plain_text(drop_footnotes(markup))).otherwise(markup)
    return strip_white_space(text)


def _parse_code_point(entity: Column) -> Column:
    digits = F.btrim(entity, F.lit("&#xX;"))
    # Every code point fits in six hex digits; longer numbers could overflow the conversion.
    hex_value = F.conv(F.regexp_extract(digits, r"\A0*(.{1,6})\z", 1), 16, 10)
    is_hex = entity.startswith("&#x") | entity.startswith("&#X")
    return F.when(is_hex, hex_value).otherwise(digits).try_cast("int")


def _code_point_to_char(code: Column) -> Column:
    # Prepend a byte order mark (BOM) so that U+FEFF itself is not consumed as one.
    encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    character = F.translate(
        F.decode(encoded, "UTF-32"),
        "".join(_WINDOWS_1252),
        "".join(_WINDOWS_1252.values()),
    )
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")
