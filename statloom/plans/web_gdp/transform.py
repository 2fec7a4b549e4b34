"""Transform fetched pages into validated, ranked country rows.

Each page remains a single row, with its table as an array, through validation and ranking. This
avoids a shuffle and keeps the HTML available for rejected pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import array_drop_first
from statloom.functions.numbers import (
    PLAIN_DECIMAL,
    nullable_int,
    parse_number,
    scale_round,
)
from statloom.functions.text import empty_as_null, expand_missing
from statloom.operators.html_tables import row_cells, extract_table_rows, with_table
from statloom.operators.layout import with_column_computed_once
from statloom.operators.lookups import with_lookup_map
from statloom.operators.ranking import best_per_group
from statloom.plans.regions import build_name_lookup

# Source table layout: two header rows and a world total, then one row per country with a GDP
# value in millions and a year from each source. A single dash marks both as missing.
TABLE_CLASSES = ("wikitable", "sortable")
HEADER_ROW_CLASS = "static-row-header"
ROWS_BEFORE_COUNTRIES = 3
N_SOURCES = 3
MISSING_VALUE_MARKER = "\N{EM DASH}"
MILLIONS_PER_BILLION = 1000

# Matches an integer from 0 to 9999 in plain decimal notation.
_YEAR_PATTERN = r"(?:0*[0-9]{1,4}|-0+)(?:\.0+)?"

HTTP_OK = 200
PAGE_VERSION_COLUMNS = ("fetched_at", "page_id")


def with_fetched_table(pages: DataFrame) -> DataFrame:
    """Add ``table``, the HTML of the GDP table; null if it is missing or the fetch failed."""
    return with_table(
        pages, F.when(F.col("http_status") == HTTP_OK, F.col("html")), TABLE_CLASSES
    )


def parse_row_values(cells: Column) -> Column:
    """Return a row's country name, GDP values and years as strings, with nulls for missing data."""
    return expand_missing(cells, MISSING_VALUE_MARKER, 2)


def get_row_error(values: Column) -> Column:
    """Return ``bad_width`` or ``bad_number`` if a row doesn't match the layout, otherwise null."""
    numbers = F.replace(
        F.array_join(array_drop_first(values, 1), " ", null_replacement="0"), F.lit(",")
    )
    row_pattern = " ".join([PLAIN_DECIMAL, _YEAR_PATTERN] * N_SOURCES)
    error = F.when(F.size(values) != 1 + 2 * N_SOURCES, "bad_width")
    return error.when(~numbers.rlike(rf"\A{row_pattern}\z"), "bad_number")


def get_source_value(values: Column, source_no: Column | int = 1) -> Column:
    """Return the GDP value for source ``source_no`` (1-based) from a valid row."""
    return parse_number(values[2 * source_no - 1])


def year(values: Column, source_no: Column | int = 1) -> Column:
    """Return the year for source ``source_no`` (1-based) from a valid row."""
    return nullable_int(parse_number(values[2 * source_no]))


def validate_pages(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each page's ``table``, ``rows`` as ``(values, region, fault)``, and validation result.

    ``reason`` is null for an accepted page. One invalid row rejects the whole page, since a
    missing country would make the ranks wrong; ``row_no`` is then the first invalid row's index.
    """
    rows = extract_table_rows(F.col("table"), ROWS_BEFORE_COUNTRIES)
    values = F.transform(rows, lambda row: parse_row_values(row_cells(row)))
    pages = with_column_computed_once(with_fetched_table(pages), "rows", values)

    # Map known countries with no region to an empty string, so null always means a lookup miss.
    region_lookup = build_name_lookup(regions).select(
        "country", F.coalesce("region", F.lit(""))
    )
    country_names = F.transform("rows", lambda row: F.get(row, 0))
    pages = with_lookup_map(pages, "page_id", country_names, region_lookup, "region_of")
    row_regions = F.transform(
        country_names, lambda name: F.try_element_at("region_of", name)
    )
    pages = with_column_computed_once(
        pages, "rows", F.zip_with("rows", row_regions, _validate_row)
    )

    errors = F.col("rows.fault")
    reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(F.col("rows").isNull(), "no_table")
        .when(F.size("rows") == 0, "no_rows")
        .otherwise(F.get(F.array_compact(errors), 0))
    )
    first_error_pos = F.array_position(
        F.transform(errors, lambda error: error.isNotNull()), True
    )
    validation_columns = {"reason": reason, "row_no": F.nullifzero(first_error_pos) - 1}
    return pages.withColumns(validation_columns).drop("region_of")


def transform_pages(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per page: ranked ``countries`` if accepted, else error details and HTML."""
    reason = F.col("reason")
    stage = F.when(reason.isin("http_error", "no_table"), "EXTRACT").otherwise(
        "TRANSFORM"
    )
    return validate_pages(pages, regions).select(
        "page_id",
        "url",
        "fetched_at",
        F.when(reason.isNotNull(), stage).alias("stage"),
        "reason",
        "row_no",
        F.when(reason.isNotNull(), F.col("html")).alias("html"),
        F.when(reason.isNull(), _rank_countries(F.col("rows"))).alias("countries"),
    )


def accepted(pages: DataFrame) -> DataFrame:
    """Filter validated or transformed pages to those that passed validation."""
    return pages.filter(F.col("reason").isNull())


def rejected(transformed: DataFrame) -> DataFrame:
    """Return rejected pages with their error details and HTML for the quarantine table."""
    return transformed.filter(F.col("reason").isNotNull()).drop("countries")


def get_latest_accepted_pages(transformed: DataFrame) -> DataFrame:
    """Return the latest accepted page for each URL."""
    return best_per_group(
        accepted(transformed), ["url"], [F.desc(name) for name in PAGE_VERSION_COLUMNS]
    )


def build_country_rows(transformed: DataFrame, *page_columns: str) -> DataFrame:
    """Explode accepted pages into one GDP table row per country, using the first source's value."""
    return transformed.select(*page_columns, "page_id", F.inline("countries"))


def _validate_row(values: Column, region: Column) -> Column:
    error = F.coalesce(
        get_row_error(values), F.when(region.isNull(), "unknown_country")
    )
    return F.struct(
        values.alias("values"),
        empty_as_null(region).alias("region"),
        error.alias("fault"),
    )


def _rank_countries(rows: Column) -> Column:
    def build_sort_key(gdp: Column, row_no: Column) -> Column:
        negated_gdp = -scale_round(gdp, MILLIONS_PER_BILLION)
        return F.struct(
            gdp.isNull(), negated_gdp, row_no.alias("row_no"), gdp.alias("gdp")
        )

    def build_output_row(entry: Column, index: Column) -> Column:
        row = rows[entry["row_no"]]
        return F.struct(
            index.cast("bigint").alias("index"),
            row["values"][0].alias("country"),
            row["region"].alias("region"),
            entry["gdp"].alias("gdp"),
            year(row["values"]).alias("year"),
            scale_round(entry["gdp"], MILLIONS_PER_BILLION).alias("gdp_usd_billion"),
        )

    gdp_values = F.transform(rows, lambda row: get_source_value(row["values"]))
    return F.transform(
        F.sort_array(F.transform(gdp_values, build_sort_key)), build_output_row
    )
