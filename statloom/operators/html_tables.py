"""Table extraction from a column of HTML pages. No step requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions import markup
from statloom.functions.expressions import let, array_drop_first
from statloom.operators.layout import with_column_computed_once


def with_table(pages: DataFrame, html: Column, classes: Sequence[str]) -> DataFrame:
    """Add ``table``: the inner HTML of the first closed table with all ``classes``, or null."""
    table = markup.extract_first_element(markup.strip_comments(html), "table", classes)
    return with_column_computed_once(pages, "table", table)


def extract_table_rows(table: Column, skip_rows: int = 0) -> Column:
    """Return the HTML of each table row, skipping the first ``skip_rows``."""
    return array_drop_first(markup.extract_elements(table, "tr"), skip_rows)


def row_cells(row: Column) -> Column:
    """Return the cleaned text of each data and header cell in a row. ``colspan`` is ignored."""
    return F.transform(markup.extract_elements(row, "t[dh]"), markup.cell_text)


def parse_table_header(table: Column, row_class: str) -> Column:
    """Parse a two-row header into ``(source, name)`` per column, or null if a row is missing.

    The first header cell in the top row names the first column. Each of the others links to a
    source and spans header cells in the bottom row, which name the remaining columns.
    """

    def parse_columns(top_row: Column, bottom_row: Column) -> Column:
        headers = markup.extract_elements(top_row, "th")
        names = F.concat(
            F.array(F.get(headers, 0)), markup.extract_elements(bottom_row, "th")
        )
        repeated_links = F.zip_with(
            array_drop_first(headers, 1),
            array_drop_first(markup.extract_colspans(top_row, "th"), 1),
            lambda header, colspan: F.array_repeat(
                markup.extract_first_element(markup.drop_footnotes(header), "a"),
                F.least(colspan, F.size(names)).cast("int"),
            ),
        )
        links = F.concat(F.array(F.lit(None).cast("string")), F.flatten(repeated_links))
        text_pairs = F.zip_with(
            F.slice(links, 1, F.size(names)),
            names,
            lambda link, name: F.transform(F.array(link, name), markup.cell_text),
        )
        return F.transform(
            text_pairs,
            lambda pair: F.struct(pair[0].alias("source"), pair[1].alias("name")),
        )

    return let(
        markup.extract_elements(table, "tr", classes=[row_class]),
        lambda rows: F.when(F.size(rows) >= 2, parse_columns(rows[0], rows[1])),
    )
