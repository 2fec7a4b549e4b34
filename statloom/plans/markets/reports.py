"""Cross-source reports as transformations of loaded tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.joins import join_lookup
from statloom.operators.lookups import lookup_strict
from statloom.operators.ranking import best_per_group, rank_in_group, top_n_per_group
from statloom.operators.time_joins import join_latest
from statloom.plans.gdp_reports import LARGE_ECONOMY_BILLIONS
from statloom.plans.regions import build_name_lookup, normalize_regions
from statloom.plans.service_gdp.decode import GDP_INDICATOR
from statloom.plans.web_gdp.transform import MILLIONS_PER_BILLION
from statloom.sources.scratch import checkpointed, materialize_parquet


def reconcile_sources(
    page_rows: DataFrame, indicator_values: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compare each scraped GDP value with the latest API value as of the page's fetch time.

    Pages only load if all their countries are in the region table, so a country missing from
    ``regions`` means the wrong table was passed, and the job fails.
    """
    valid_rows = page_rows.filter("gdp IS NOT NULL AND year IS NOT NULL")
    scraped = (
        lookup_strict(
            valid_rows, normalize_regions(regions).drop("region"), "country", "line_no"
        )
        .withColumn("page_billion", F.col("gdp") / MILLIONS_PER_BILLION)
        .select(
            "page_id", "index", "country", "code", "year", "page_billion", "fetched_at"
        )
    )
    # The scraped rows are read several times; checkpointing is cheaper than reparsing the pages.
    scraped = checkpointed(scraped)
    join_keys = ["code", "year"]
    api_values = indicator_values.filter(
        (F.col("indicator") == GDP_INDICATOR) & F.col("value").isNotNull()
    )
    # Filter out keys that appear on no page to avoid sorting values that cannot match.
    scraped_keys = materialize_parquet(scraped.select(*join_keys).distinct())
    api_values = join_lookup(api_values, scraped_keys, join_keys, "left_semi")
    api_values = best_per_group(
        api_values, [*join_keys, "fetched_at"], [F.desc("payload_id")]
    )
    api_values = api_values.selectExpr(
        "code",
        "year",
        "fetched_at AS reported_at",
        "payload_id",
        "value AS api_billion",
    )
    joined = join_latest(scraped, api_values, join_keys, "fetched_at", "reported_at")
    ratio = F.try_divide("page_billion", "api_billion").alias("ratio")
    return joined.select(*scraped.columns, "payload_id", "api_billion", ratio).drop(
        "fetched_at"
    )


def summarize_large_markets(
    latest_values: DataFrame,
    regions: DataFrame,
    customers: DataFrame,
    sales: DataFrame,
    year: int,
) -> DataFrame:
    """Aggregate customers, orders and revenue per country with GDP above 100 billion in ``year``.

    ``sales`` is the result of :func:`statloom.plans.trading.revenue.aggregate_by_customer`.
    """
    large_economies = latest_values.filter(
        (F.col("indicator") == GDP_INDICATOR)
        & (F.col("year") == year)
        & (F.col("value") > LARGE_ECONOMY_BILLIONS)
    ).selectExpr("code", "value AS gdp_usd_billion")
    country_sales = (
        customers.join(sales, "customer_id", "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    totals = (F.zeroifnull(name).alias(name) for name in country_sales.columns[1:])
    markets = (
        build_name_lookup(regions)
        .join(large_economies, "code")
        .join(country_sales, "country", "left")
    )
    return markets.select("country", "code", "region", "gdp_usd_billion", *totals)


def compute_top_customer_mean_by_region(
    customers: DataFrame, sales: DataFrame, regions: DataFrame, n: int = 5
) -> DataFrame:
    """Compute the mean revenue of each region's top ``n`` customers, including the null region."""
    top_customers = top_n_per_group(
        _get_customers_with_revenue(customers, sales, regions),
        ["region"],
        _revenue_sort_order(),
        n,
    )
    return top_customers.groupBy("region").agg(
        F.count("*").alias("n_customers"),
        F.min_by("customer_id", "rank").alias("top_customer_id"),
        (F.sum("revenue").cast("double") / F.count("*")).alias("avg_revenue"),
    )


def rank_customers_by_region(
    customers: DataFrame, sales: DataFrame, regions: DataFrame
) -> DataFrame:
    """Rank customers with non-null revenue within each region, starting from 1."""
    # Ranking samples its input first, so checkpoint to avoid running the joins again.
    customer_revenue = checkpointed(
        _get_customers_with_revenue(customers, sales, regions)
    )
    return rank_in_group(customer_revenue, ["region"], _revenue_sort_order())


def _get_customers_with_revenue(
    customers: DataFrame, sales: DataFrame, regions: DataFrame
) -> DataFrame:
    customer_revenue = customers.join(sales.dropna(subset=["revenue"]), "customer_id")
    with_region = join_lookup(customer_revenue, build_name_lookup(regions), ["country"])
    return with_region.select("region", "customer_id", "revenue")


def _revenue_sort_order() -> list[Column]:
    return [F.desc("revenue"), F.asc("customer_id")]
