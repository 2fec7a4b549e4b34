"""Enrichment from lookup tables of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.expressions import collection_literal
from statloom.operators.joins import join_lookup

# Map lookups in Spark are linear scans, so larger lookup tables are better joined.
MAX_INLINE_ENTRIES = 2000


def first_per_key(dim_df: DataFrame, key: str, order: str) -> DataFrame:
    """Deduplicate to the row with the lowest ``order`` per non-null key, dropping that column."""
    value_cols = [name for name in dim_df.columns if name not in (key, order)]
    first_row = F.min_by(F.struct(*value_cols), order).alias("first")
    return (
        dim_df.dropna(subset=[key]).groupBy(key).agg(first_row).select(key, "first.*")
    )


def enrich(df: DataFrame, dim_df: DataFrame, key: str, dim_key: str) -> DataFrame:
    """Left join a dimension table. Unmatched rows get nulls; duplicate dimension keys fan out."""
    return join_lookup(df, dim_df.withColumnRenamed(dim_key, key), [key])


def lookup_strict(df: DataFrame, dim_df: DataFrame, key: str, order: str) -> DataFrame:
    """Add the columns of the first matching dimension row, failing the job on an unmatched key.

    A dimension row whose other columns are null still counts as a match.
    """
    deduped_df = first_per_key(dim_df, key, order).withColumn("_listed", F.lit(True))
    error = F.raise_error(
        F.concat_ws(" ", F.lit(f"unknown {key}:"), F.col(key).cast("string"))
    )
    # Use a filter so the check still runs if the caller selects none of the new columns.
    return (
        join_lookup(df, deduped_df, [key])
        .filter(F.coalesce("_listed", error))
        .drop("_listed")
    )


def with_lookup_map(
    df: DataFrame, row_id: str, lookup_keys: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add a map containing at least the entries whose key is in the row's ``lookup_keys`` array.

    This lets callers look up array elements without exploding the row. ``lookup_df`` has two string
    columns: a unique key and a value. A small table is inlined as a literal, avoiding a shuffle;
    a large one is joined, and each row gets only the entries for its own keys.
    """
    lookup_df = lookup_df.toDF("key", "value")
    entries = lookup_df.take(MAX_INLINE_ENTRIES + 1)
    if len(entries) <= MAX_INLINE_ENTRIES:
        return df.withColumn(
            name, collection_literal(dict(entries), "map<string,string>")
        )

    keys_df = df.select(row_id, F.explode(F.array_distinct(lookup_keys)).alias("key"))
    maps_df = (
        join_lookup(keys_df, lookup_df, ["key"], "inner")
        .groupBy(row_id)
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias(name))
    )
    empty_map = collection_literal({}, "map<string,string>")
    return df.join(maps_df, row_id, "left").withColumn(
        name, F.coalesce(name, empty_map)
    )


def with_fuzzy_match(df: DataFrame, text: str, choices: DataFrame) -> DataFrame:
    """Add the ``suggestion`` with the smallest Levenshtein ``distance`` to each row's text.

    ``choices`` has two columns: a string and a rank, where the lowest rank wins ties. The rows of
    ``df`` must be distinct. Choices are hash-bucketed into arrays of bounded size, and the best
    match is selected within each bucket and then across buckets. A small table uses one bucket.
    """
    choices = choices.toDF("suggestion", "rank").dropna(subset=["suggestion"])
    n_buckets = choices.count() // MAX_INLINE_ENTRIES + 1
    buckets = choices.groupBy(
        F.pmod(F.hash("suggestion", "rank"), n_buckets).alias("_pack")
    ).agg(F.collect_list(F.struct("rank", "suggestion")).alias("_choices"))

    def score_choice(choice: Column) -> Column:
        distance = F.levenshtein(text, choice["suggestion"]).cast("bigint")
        return F.struct(distance.alias("distance"), choice.alias("choice"))

    replicated_df = df.withColumn(
        "_pack", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return (
        join_lookup(replicated_df, buckets, ["_pack"])
        .groupBy(*df.columns)
        .agg(F.min(F.array_min(F.transform("_choices", score_choice))).alias("_best"))
        .select(*df.columns, "_best.choice.suggestion", "_best.distance")
    )
