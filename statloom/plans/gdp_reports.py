"""Source-independent reports on a loaded GDP table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.numbers import format_amount
from statloom.operators.ranking import top_n_mean

LARGE_ECONOMY_BILLIONS = 100
TOP_ECONOMIES = 5


def large_economies(
    gdp_df: DataFrame,
    threshold: float = LARGE_ECONOMY_BILLIONS,
    thousands: bool = False,
) -> DataFrame:
    """Return rows strictly above ``threshold`` billion, with GDP formatted as ``gdp_text``."""
    gdp_billions = F.col("gdp_usd_billion")
    above_threshold = gdp_df.filter(gdp_billions > threshold)
    return above_threshold.withColumn(
        "gdp_text", format_amount(gdp_billions, thousands)
    )


def compute_region_top_n_mean(
    gdp_df: DataFrame,
    snapshot_cols: Sequence[str],
    rank_by: str = "gdp_usd_billion",
    n: int = TOP_ECONOMIES,
    keep_null_region: bool = True,
) -> DataFrame:
    """Compute the mean GDP of each region's ``n`` largest economies.

    The table holds multiple snapshots of the country list, such as one per fetched page, each
    identified by ``snapshot_cols``.
    """
    keys = [*snapshot_cols, "region"]
    means = top_n_mean(gdp_df, keys, "gdp_usd_billion", n, rank_by, keep_null_region)
    return means.withColumnsRenamed(
        {"n_kept": "n_countries", "mean": "avg_gdp_usd_billion"}
    )
