"""Decode, validate and flatten stored API payloads.

Each payload is double-encoded: a JSON string whose content is itself JSON. The inner document is
keyed by endpoint name and holds either ``{indicator: {code: {year: number}}}`` for ``values``, or
``{code: {"label": text}}`` for a code list such as ``groups`` and ``regions``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions import strict_json
from statloom.functions.expressions import let
from statloom.operators.joins import exclude_keys, join_lookup
from statloom.operators.layout import repartition_small_scan, with_column_computed_once
from statloom.sources.scratch import materialize_parquet

ENDPOINTS = VALUES, GROUPS, REGIONS = "values", "groups", "regions"
STATUS_OK = "ok"
PAYLOAD_VERSION_COLUMNS = ("fetched_at", "payload_id")

# The API's indicator code for GDP in billions of dollars.
GDP_INDICATOR = "NGDPD"


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``payload_id``.

    Duplicate ids are found by scanning only the id column, then materialized. As long as that set
    is small enough for Spark to broadcast, only the duplicated payloads are shuffled.
    """
    duplicate_ids = materialize_parquet(
        payloads.groupBy("payload_id").count().filter("count > 1").drop("count")
    )
    duplicate_rows = join_lookup(payloads, duplicate_ids, ["payload_id"], "left_semi")
    unique_rows = exclude_keys(
        repartition_small_scan(payloads, "payload_id"), ["payload_id"], duplicate_ids
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(["payload_id"]))


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Replace the ``payload`` column with ``status``, ``body``, ``values`` and ``labels``.

    The status is ``missing``, ``not_string``, ``not_json``, ``wrong_shape`` or ``ok``. ``body`` is
    the inner JSON text. ``values`` and ``labels`` are nested maps, set only for ``ok`` payloads.
    """
    endpoint = F.col("endpoint")
    payload = F.col("payload")
    body = F.col("body")
    content = F.struct(
        F.when(endpoint == VALUES, _parse_values(body)).alias("values"),
        F.when(endpoint != VALUES, _parse_labels(body, endpoint)).alias("labels"),
    )
    status = (
        F.when(payload.isNull(), "missing")
        .when(body.isNull(), "not_string")
        .when(F.isnull("content"), "not_json")
        .when(F.isnull("content.values") & F.isnull("content.labels"), "wrong_shape")
        .otherwise(STATUS_OK)
    )
    unquoted = with_column_computed_once(
        payloads, "body", strict_json.unquote_json(payload)
    )
    parsed = with_column_computed_once(
        unquoted, "content", F.when(strict_json.is_json(body), content)
    )
    return parsed.select("*", status.alias("status"), "content.*").drop(
        "payload", "content"
    )


def extract_indicator_values(payloads: DataFrame) -> DataFrame:
    """Flatten each valid ``values`` payload to one row per indicator, code and year."""
    return (
        decode_payloads(payloads.filter(F.col("endpoint") == VALUES))
        .select("*", F.explode("values").alias("indicator", "codes"))
        .select("*", F.explode("codes").alias("code", "years"))
        .select("*", F.explode("years").alias("year", "value"))
        .withColumn("year", F.col("year").cast("bigint"))
        .select(
            "payload_id", "indicator", "code", "year", "value", "run_id", "fetched_at"
        )
    )


def extract_code_labels(payloads: DataFrame) -> DataFrame:
    """Flatten each valid ``groups`` or ``regions`` payload to one row per code."""
    return (
        decode_payloads(payloads.filter(F.col("endpoint").isin(GROUPS, REGIONS)))
        .select("*", F.explode("labels").alias("code", "entry"))
        .select("payload_id", "endpoint", "code", "entry.label", "fetched_at")
    )


def _parse_values(body: Column) -> Column:
    def has_valid_year_keys(years: Column) -> Column:
        return F.forall(F.map_keys(years), lambda year: year.rlike(r"\A[0-9]{4}\z"))

    def validate_indicators(indicators: Column) -> Column:
        # A null in place of an object makes the predicate null, which also fails validation.
        is_valid = F.forall(
            F.map_values(indicators),
            lambda codes: F.forall(F.map_values(codes), has_valid_year_keys),
        )
        return F.when(is_valid, indicators)

    schema = "map<string,map<string,map<string,double>>>"
    return let(strict_json.parse_json_field(body, VALUES, schema), validate_indicators)


def _parse_labels(body: Column, endpoint: Column) -> Column:
    def is_valid_entry(entry: Column) -> Column:
        return entry.isNotNull() & strict_json.is_string_or_null(entry["label"])

    def validate_codes(codes: Column) -> Column:
        is_valid = F.forall(F.map_values(codes), is_valid_entry)
        return F.when(is_valid, codes.try_cast("map<string,struct<label:string>>"))

    # Keep labels as variants until validated, since a cast would coerce any value to a string.
    # Where an object is expected, anything else is cast to null.
    codes_by_endpoint = F.try_parse_json(body).try_cast(
        "map<string,map<string,struct<label:variant>>>"
    )
    return let(F.try_element_at(codes_by_endpoint, endpoint), validate_codes)
