"""Validation of primary and foreign key constraints, which Parquet tables don't enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """Raised when a primary key is, or could become, null or duplicated."""


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``n_rows`` and the ``problem``."""
    has_null = F.array_contains(F.array(*map(F.isnull, keys)), True)
    problem = F.when(has_null, "null_key").when(F.col("n_rows") > 1, "repeated")
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return counts.withColumn("problem", problem).dropna(subset=["problem"])


def check_primary_key(df: DataFrame, key: str, table_name: str) -> int | None:
    """Return the maximum key value, raising :class:`KeyViolation` on null or duplicate keys."""
    counts = df.groupBy(F.col(key).alias("value")).agg(F.count("*").alias("n_rows"))
    violation_expr = F.when(
        F.expr("value IS NULL OR n_rows > 1"), F.struct("value", "n_rows")
    )
    max_key, violation = counts.agg(F.max("value"), F.min(violation_expr)).first()
    if violation:
        raise KeyViolation(
            f"{table_name}.{key} is {violation.value} in {violation.n_rows} row(s)"
        )
    return max_key


def find_orphan_rows(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent."""
    return child_df.dropna(subset=[key]).join(parent_df.select(key), key, "left_anti")
