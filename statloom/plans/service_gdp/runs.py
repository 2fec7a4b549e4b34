"""Validate the three payloads of each extract run and rank its countries by GDP."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.numbers import scale_round
from statloom.operators.joins import join_lookup
from statloom.operators.lookups import enrich
from statloom.plans.regions import build_code_lookup
from statloom.plans.service_gdp import decode

ACCEPTED = "accepted"


def validate_runs(payloads: DataFrame) -> DataFrame:
    """Return one row per run with its ``outcome`` and, if accepted, its ``gdp`` by code and year.

    ``groups`` and ``regions`` hold the non-country codes returned by those endpoints in the run.
    """

    def first_for_endpoint(endpoint: str, value: Column) -> Column:
        return F.first(F.when(F.col("endpoint") == endpoint, value), ignorenulls=True)

    gdp = first_for_endpoint(
        decode.VALUES, F.try_element_at("values", F.lit(decode.GDP_INDICATOR))
    )
    outcome = (
        F.when(F.count("endpoint") < len(decode.ENDPOINTS), "missing_endpoint")
        .when(F.bool_or(F.col("status") != decode.STATUS_OK), "bad_payload")
        .when(gdp.isNull(), "no_indicator")
        .otherwise(ACCEPTED)
    )
    decoded = decode.decode_payloads(_get_latest_fetches(payloads))
    return decoded.groupBy("run_id").agg(
        outcome.alias("outcome"),
        F.when(outcome == ACCEPTED, gdp).alias("gdp"),
        first_for_endpoint(decode.GROUPS, F.map_keys("labels")).alias("groups"),
        first_for_endpoint(decode.REGIONS, F.map_keys("labels")).alias("regions"),
    )


def build_country_rows(runs: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the GDP table rows, ranking each accepted run's countries within each year."""
    country_gdp = (
        _explode_codes(runs)
        .filter(F.col("kind") == "country")
        .select(
            "run_id",
            F.col("code").alias("country"),
            F.explode("years").alias("year", "value"),
        )
        .withColumn("year", F.col("year").cast("bigint"))
    )
    # Each run and year comes from a single payload, so a window partition is bounded by one input row.
    window = Window.partitionBy("run_id", "year")
    rank = F.row_number().over(
        window.orderBy(F.desc_nulls_last("value"), "country", "line_no")
    )
    return enrich(country_gdp, build_code_lookup(regions), "country", "code").select(
        "run_id",
        "year",
        (rank - 1).cast("bigint").alias("index"),
        "country",
        scale_round(F.col("value")).alias("gdp_usd_billion"),
        "region",
    )


def audit_runs(runs: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each run's outcome and, if accepted, its code counts by category."""
    known_codes = (
        build_code_lookup(regions)
        .select("code", F.lit(True).alias("listed"))
        .distinct()
    )
    kind = F.col("kind")
    count_conditions = {
        "n_codes": kind.isNotNull(),
        "n_groups": kind == "group",
        "n_regions": kind == "region",
        "n_matched": (kind == "country") & F.col("listed"),
        "n_unmatched": (kind == "country") & F.col("listed").isNull(),
    }
    counts = (
        F.when(F.col("outcome") == ACCEPTED, F.count_if(condition)).alias(name)
        for name, condition in count_conditions.items()
    )
    return (
        join_lookup(_explode_codes(runs), known_codes, ["code"])
        .groupBy("run_id", "outcome")
        .agg(*counts)
    )


def _get_latest_fetches(payloads: DataFrame) -> DataFrame:
    """Return three rows per run: the latest payload for each endpoint, or nulls if there is none.

    Partial aggregation removes retries and duplicates before the shuffle. The result is partitioned
    by run, so grouping by run again needs no second shuffle.
    """
    version = F.struct(*decode.PAYLOAD_VERSION_COLUMNS)
    latest_fetches = (
        F.max_by(
            F.struct("endpoint", "payload"),
            F.when(F.col("endpoint") == endpoint, version),
        )
        for endpoint in decode.ENDPOINTS
    )
    fetches_by_run = payloads.groupBy("run_id").agg(
        F.array(*latest_fetches).alias("fetches")
    )
    return fetches_by_run.select("run_id", F.inline("fetches"))


def _explode_codes(runs: DataFrame) -> DataFrame:
    """Explode ``gdp`` to one row per ``code`` with ``kind`` and ``years``; nulls if a run has none."""
    code = F.col("code")
    kind = (
        F.when(F.array_contains("groups", code), "group")
        .when(F.array_contains("regions", code), "region")
        .when(code.isNotNull(), "country")
    )
    codes = runs.select("*", F.explode_outer("gdp").alias("code", "years"))
    return codes.select("run_id", "outcome", "code", kind.alias("kind"), "years")
