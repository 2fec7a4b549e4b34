"""Audit queries on the fetched pages for validating and troubleshooting the load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import let
from statloom.functions.markup import plain_text
from statloom.operators.html_tables import (
    row_cells,
    parse_table_header,
    extract_table_rows,
    with_table,
)
from statloom.operators.joins import exclude_keys
from statloom.operators.layout import with_column_computed_once
from statloom.operators.lookups import with_fuzzy_match
from statloom.operators.sequences import scan_groups
from statloom.plans.web_gdp import transform
from statloom.sources.scratch import checkpointed


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return the cleaned cells of every country row along with their expanded values."""
    rows = extract_table_rows(F.col("table"), transform.ROWS_BEFORE_COUNTRIES)
    cells = with_table(pages, F.col("html"), transform.TABLE_CLASSES).select(
        "page_id", F.posexplode(F.transform(rows, row_cells)).alias("row_no", "cells")
    )
    return cells.withColumns(
        {
            "row_no": F.col("row_no").cast("bigint"),
            "expanded": transform.parse_row_values(F.col("cells")),
        }
    )


def extract_table_headers(pages: DataFrame) -> DataFrame:
    """Return the name and source organisation of every column in each page's table."""
    header = parse_table_header(F.col("table"), transform.HEADER_ROW_CLASS)
    return (
        with_table(pages, F.col("html"), transform.TABLE_CLASSES)
        .select("page_id", F.posexplode(header).alias("position", "column"))
        .select("page_id", F.col("position").cast("bigint"), "column.*")
    )


def table_texts(pages: DataFrame) -> DataFrame:
    """Return the table of each successfully fetched page as plain text."""
    tables = transform.with_fetched_table(pages).dropna(subset=["table"])
    text = plain_text(F.col("table"))
    return tables.select("page_id", "url", "fetched_at", text.alias("table_text"))


def unpivot_source_values(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Unpivot the GDP values to one row per country row and source organisation."""
    valid_pages = transform.accepted(transform.validate_pages(pages, regions))
    header = parse_table_header(F.col("table"), transform.HEADER_ROW_CLASS)
    per_source = _explode_sources(
        with_column_computed_once(valid_pages, "header", header)
    ).select(
        "page_id",
        "source_no",
        F.get("header", 2 * F.col("source_no") - 1)["source"].alias("source"),
        "rows",
    )
    values = F.col("row.values")
    source_no = F.col("source_no")
    return per_source.select("*", F.posexplode("rows").alias("row_no", "row")).select(
        "page_id",
        F.col("row_no").cast("bigint"),
        source_no.cast("bigint"),
        "source",
        values[0].alias("country"),
        "row.region",
        transform.get_source_value(values, source_no).alias("gdp"),
        transform.year(values, source_no).alias("year"),
    )


def reconcile_world_totals(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Compare the sum of country GDP values with the stated world total, per page and source."""
    valid_pages = transform.accepted(transform.validate_pages(pages, regions))
    total_row = extract_table_rows(F.col("table"))[transform.ROWS_BEFORE_COUNTRIES - 1]
    valid_pages = with_column_computed_once(
        valid_pages, "world", transform.parse_row_values(row_cells(total_row))
    )

    source_no = F.col("source_no")
    world_values = F.col("world")
    gdp_values = F.transform(
        "rows", lambda row: transform.get_source_value(row["values"], source_no)
    )
    listed_total = F.aggregate("figures", F.lit(0.0), lambda acc, gdp: acc + gdp)
    stated_total = F.when(
        transform.get_row_error(world_values).isNull(),
        transform.get_source_value(world_values, source_no),
    )
    totals = with_column_computed_once(
        _explode_sources(valid_pages), "figures", F.array_compact(gdp_values)
    ).select(
        "page_id",
        source_no.cast("bigint"),
        F.size("figures").cast("bigint").alias("n_figures"),
        F.when(F.size("figures") > 0, listed_total).alias("listed_total"),
        stated_total.alias("stated_total"),
    )
    return totals.withColumn("ratio", F.try_divide("listed_total", "stated_total"))


def find_unmatched_names(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Return country names missing from the region lookup, each with its closest fuzzy match."""
    cells = extract_table_cells(pages.filter(F.col("http_status") == transform.HTTP_OK))
    names = with_column_computed_once(cells, "name", F.get("expanded", 0)).dropna(
        subset=["name"]
    )
    unmatched = (
        exclude_keys(names, ["name"], regions)
        .groupBy("name")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("page_id").alias("n_pages"))
    )
    return with_fuzzy_match(unmatched, "name", regions.select("name", "line_no"))


def detect_page_changes(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the countries added, removed or revised between consecutive valid pages of a URL."""
    page_versions = transform.accepted(
        transform.transform_pages(pages, regions)
    ).select(
        "url",
        *transform.PAGE_VERSION_COLUMNS,
        let(F.col("countries"), _build_country_map).alias("figures")
    )
    version_pairs = scan_groups(
        checkpointed(page_versions),
        ["url"],
        transform.PAGE_VERSION_COLUMNS,
        preceding={"previous": F.struct("page_id", "figures")},
    )
    value_pairs = F.map_zip_with(
        "previous.figures",
        "figures",
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    old, new = F.col("both.old"), F.col("both.new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return (
        version_pairs.withColumn("previous_page_id", F.col("previous.page_id"))
        .select(
            "page_id",
            "previous_page_id",
            F.explode(value_pairs).alias("country", "both"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "page_id",
            "country",
            "previous_page_id",
            change_type.alias("change"),
            old["gdp"].alias("old_gdp"),
            new["gdp"].alias("new_gdp"),
            old["year"].alias("old_year"),
            new["year"].alias("new_year"),
        )
    )


def _explode_sources(pages: DataFrame) -> DataFrame:
    source_numbers = F.sequence(F.lit(1), F.lit(transform.N_SOURCES))
    return pages.withColumn("source_no", F.explode(source_numbers))


def _build_country_map(countries: Column) -> Column:
    """Build a map from each country name to the ``(gdp, year)`` of its highest-ranked row."""

    def build_entry(names: Column, name: Column) -> Column:
        row = F.element_at(countries, F.array_position(names, name).cast("int"))
        return F.struct(
            name, F.struct(row["gdp"].alias("gdp"), row["year"].alias("year"))
        )

    return let(
        countries["country"],
        lambda names: F.map_from_entries(
            F.transform(F.array_distinct(names), lambda name: build_entry(names, name))
        ),
    )
